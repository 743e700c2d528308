"""Countries against their districts: do both levels report the same deaths?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwatch import schema as S


def country_against_districts(observations: DataFrame) -> DataFrame:
    """Per country code and year, the country's own deaths, its districts' deaths and their difference.

    ``observations`` has one row per (entity, code, year). A code with a hyphen
    is a district's, and what stands before the first hyphen is its country's
    code. Rows without a country code are left out. A level without reports has
    null deaths, and then so has the difference.
    """
    district = F.contains(F.col(S.CODE), F.lit("-"))
    totals = (observations.withColumn("country_code", F.substring_index(S.CODE, "-", 1))
              .filter("country_code <> ''").groupBy("country_code", S.YEAR)
              .agg(F.sum(F.when(~district, F.col(S.REPORTED))).alias("country_deaths"),
                   F.sum(F.when(district, F.col(S.REPORTED))).alias("district_deaths"),
                   F.count_if(district).alias("districts")))
    return totals.withColumn("difference", F.col("country_deaths") - F.col("district_deaths"))
