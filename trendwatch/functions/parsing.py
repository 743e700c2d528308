"""Typing of raw text: JSON fields, CSV cells and send times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647

# A naive ISO-8601 send time with an optional fraction of up to 6 digits.
ISO_NAIVE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# The text of a JSON number (surrounding white space allowed); text such as
# "12d" or "0x1F", which a plain cast to double would also accept, is not one.
NUMBER_PATTERN = r"^\s*-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"

# A decimal number as a CSV cell, with an optional sign, fraction and exponent.
NUMBER_CELL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Digits that fit a 32-bit integer whatever they are.
SHORT_INT_PATTERN = r"\A-?[0-9]{1,9}\z"


def json_string(variant: Column) -> Column:
    """The value of a JSON string field; any other JSON value gives null."""
    return F.when(F.schema_of_variant(variant) == F.lit("STRING"),
                  F.variant_get(variant, "$", "string"))


def json_number_whole_int(text: Column) -> Column:
    """A JSON number (or a string holding one) as an int when it is whole.

    ``text`` is the field as JSON text (numbers keep their literal form).
    NaN, infinities, fractions and values outside the 32-bit range give null.
    """
    number = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    whole = (~F.isnan(number)) & (number == F.floor(number)) & number.between(INT_MIN, INT_MAX)
    # Most numbers are short plain integers, which need no floating-point checks.
    return F.when(text.rlike(SHORT_INT_PATTERN), text.try_cast("int")).otherwise(F.when(whole, number.cast("int")))


def cell_whole_int(cell: Column) -> Column:
    """A CSV cell as an int when it is a decimal number with a whole value, such as ``12``, ``12.0`` or ``1e3``.

    Surrounding white space is ignored. Blank cells, ``NaN``, ``1,234``,
    ``12.5``, header text and values outside the 32-bit range give null.
    """
    trimmed = F.regexp_replace(cell, r"^\s+|\s+$", "")
    number = F.when(trimmed.rlike(NUMBER_CELL_PATTERN), trimmed.try_cast("decimal(38,18)"))
    whole = F.when((number == F.floor(number)) & number.between(INT_MIN, INT_MAX), number.cast("int"))
    # Most cells are short plain integers, which need no decimal arithmetic.
    return F.when(cell.rlike(SHORT_INT_PATTERN), cell.try_cast("int")).otherwise(whole)


def naive_iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` as a naive timestamp, else null."""
    return F.when(text.rlike(ISO_NAIVE_PATTERN), text.try_cast("timestamp_ntz"))
