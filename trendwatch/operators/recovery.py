"""Recovery of rejected reports whose missing name or code follows from valid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwatch import schema as S
from trendwatch.operators.messages import validity_reason

#: Percent of a value's valid observations that must agree on the other field.
AGREEMENT = 90


def settled_partners(pairs: DataFrame, known: str, wanted: str) -> DataFrame:
    """For each value of ``known`` the value of ``wanted`` that at least ``AGREEMENT`` percent of its observations carry.

    ``pairs`` counts the valid observations (column n) of every pair of the two.
    """
    top = F.max_by(F.col(wanted), F.struct("n", wanted))
    return (pairs.groupBy(known).agg(top.alias("settled"), F.max("n").alias("most"), F.sum("n").alias("total"))
            .filter(F.col("most") * 100 >= F.col("total") * AGREEMENT).select(known, "settled"))


def recover_reports(valid: DataFrame, rejected: DataFrame) -> DataFrame:
    """``rejected`` with settled names and codes put in, and ``repaired`` naming the field that was replaced.

    ``repaired`` is null for records that stay rejected; these are unchanged.
    Only valid observations settle anything, recovered ones do not.
    """
    pairs = valid.groupBy(S.ENTITY, S.CODE).agg(F.count(F.lit(1)).alias("n"))
    codes = settled_partners(pairs, S.ENTITY, S.CODE).withColumnRenamed("settled", "_code")
    names = settled_partners(pairs, S.CODE, S.ENTITY).withColumnRenamed("settled", "_entity")
    # A field is only looked up when it is the one that failed; all others must pass once it is replaced.
    name_failed, code_failed = F.col("reason") == "entity", F.col("reason") == "code"
    entity = F.when(name_failed, F.col("_entity")).otherwise(F.col(S.ENTITY))
    code = F.when(code_failed, F.col("_code")).otherwise(F.col(S.CODE))
    passes = validity_reason(entity, code, F.col(S.YEAR), F.col(S.REPORTED)).isNull()
    repaired = F.when((name_failed | code_failed) & passes, F.col("reason"))
    found = rejected.join(codes, S.ENTITY, "left").join(names, S.CODE, "left").withColumn("repaired", repaired)
    return found.select(*[
        F.when(F.col("repaired") == name, F.col(f"_{name}")).otherwise(F.col(name)).alias(name)
        if name in (S.ENTITY, S.CODE) else F.col(name) for name in rejected.columns], "repaired")
