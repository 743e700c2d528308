"""trendwatch: Spark-native analytics for yearly counts per area.

The library ingests landed CSV snapshots and JSON report messages, validates
them, fits regularised linear trends per batch, stores scored rows and
computes the report's indicators, all as lazy Spark DataFrames.
"""

__version__ = "0.1.0"
