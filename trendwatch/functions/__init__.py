"""Column expressions used inside the operators (all JVM-side built-ins)."""

from trendwatch.functions.parsing import (
    cell_whole_int,
    json_number_whole_int,
    json_string,
    naive_iso_time,
)
from trendwatch.functions.numeric import clip_below, relative_error, train_flag

__all__ = [
    "cell_whole_int",
    "json_number_whole_int",
    "json_string",
    "naive_iso_time",
    "clip_below",
    "relative_error",
    "train_flag",
]
