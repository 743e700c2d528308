"""Sources and sinks: topic records, landed snapshots, the prediction store."""

from trendwatch.sources.tables import read_table

__all__ = ["read_table"]
