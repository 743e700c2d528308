"""Report messages: encode rows as JSON, decode topic records, validate.

Decoding never infers a schema: the message fields are fixed. Numbers are read
leniently (a JSON number or a string holding one, ``12.0`` accepted), names
are kept exactly, and every record gets either a null ``reason`` (a valid
observation) or the first rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwatch import schema as S
from trendwatch.functions.parsing import (
    cell_whole_int,
    json_number_whole_int,
    json_string,
    naive_iso_time,
)

#: Text layout of the send time stamped on each message.
SEND_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def message_id(partition: Column, offset: Column) -> Column:
    """Record id of a topic record: partition times 2^40 plus offset."""
    return F.shiftleft(partition.cast("bigint"), 40) + offset.cast("bigint")


def validity_reason(entity: Column, code: Column, year: Column, count: Column,
                    malformed: Column | None = None) -> Column:
    """The first failed row rule, or null for a valid observation.

    The rules mirror the store's constraints: entity present and at most 100
    characters, code present and at most 10, year and count present.
    """
    checks = []
    if malformed is not None:
        checks.append((malformed, "malformed"))
    checks += [
        (entity.isNull() | (F.char_length(entity) > S.MAX_ENTITY_CHARS), "entity"),
        (code.isNull() | (F.char_length(code) > S.MAX_CODE_CHARS), "code"),
        (year.isNull(), "year"),
        (count.isNull(), "count"),
    ]
    first_cond, first_reason = checks[0]
    expr = F.when(first_cond, F.lit(first_reason))
    for cond, reason in checks[1:]:
        expr = expr.when(cond, F.lit(reason))
    return expr


def decode_messages(records: DataFrame, value_col: str = "value",
                    keep: tuple[str, ...] = ("msg_id",),
                    trailing: tuple[str, ...] = ("broker_ts",)) -> DataFrame:
    """Decode topic records into typed report fields plus a ``reason``.

    A value that is null, empty, not UTF-8, not a JSON object or truncated is
    'malformed' and all its fields are null. Entity and code keep JSON strings
    exactly; JSON null, NaN or any non-string give null. Year and count accept
    a JSON number or a string holding one and keep it when it is a whole
    32-bit value. ``timestamp`` becomes ``sent_at`` when it is naive ISO-8601.
    Output columns: ``keep``, entity, code, year, reported_deaths, sent_at,
    ``trailing``, reason.
    """
    value = F.col(value_col)
    text = F.col("_text")
    with_text = records.select(*keep, value_col, value.cast("string").alias("_text"), *trailing)
    # Read as an array that must hold one object: text after the object then counts as a second element or an error.
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"ARRAY<STRUCT<{S.WIRE_PARSE_SCHEMA}>>",
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
                          "allowSingleQuotes": "false"})
    bad_bytes = (value.isNull() | ~F.is_valid_utf8(value)
                 | ~(text.endswith("}") | text.rlike(r"\}\s*$")))
    staged = with_text.select(*keep, bad_bytes.alias("_bad_bytes"), parsed.alias("_all"), *trailing)
    staged = staged.select(*keep, (F.col("_bad_bytes") | (F.size("_all") != 1)).alias("_bad_bytes"),
                           F.get("_all", F.lit(0)).alias("_m"), *trailing)
    malformed = (F.col("_bad_bytes") | F.col("_m").isNull()
                 | F.col("_m._corrupt_record").isNotNull())
    fields = staged.select(
        *keep,
        malformed.alias("_malformed"),
        json_string(F.col(f"_m.`{S.WIRE_ENTITY}`")).alias(S.ENTITY),
        json_string(F.col(f"_m.`{S.WIRE_CODE}`")).alias(S.CODE),
        json_number_whole_int(F.col(f"_m.`{S.WIRE_YEAR}`")).alias(S.YEAR),
        json_number_whole_int(F.col(f"_m.`{S.WIRE_COUNT}`")).alias(S.REPORTED),
        naive_iso_time(F.col(f"_m.`{S.WIRE_SENT}`")).alias("sent_at"),
        *trailing,
    )
    bad = F.col("_malformed")
    typed = [F.when(~bad, F.col(c)).alias(c)
             for c in (S.ENTITY, S.CODE, S.YEAR, S.REPORTED, "sent_at")]
    reason = validity_reason(F.col(S.ENTITY), F.col(S.CODE), F.col(S.YEAR),
                             F.col(S.REPORTED), malformed=bad)
    # The decoded fields leave through a one-row generator: a later filter on
    # them (such as "valid rows only") then stays above the parse instead of
    # being pushed below it with the JSON parsing copied into the condition.
    record = F.struct(*typed, reason.alias("reason"))
    out = fields.select(*keep, *trailing, F.inline(F.array(record)))
    return out.select(*keep, S.ENTITY, S.CODE, S.YEAR, S.REPORTED, "sent_at", *trailing, "reason")


def valid_observations(decoded: DataFrame) -> DataFrame:
    """Rows of a decoded feed that passed every rule."""
    return decoded.filter(F.col("reason").isNull()).drop("reason")


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Rows of a decoded feed that broke a rule, with their reason."""
    return decoded.filter(F.col("reason").isNotNull())


def split_invalid(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid observations, rejected records) of a decoded feed."""
    return valid_observations(decoded), rejected_records(decoded)


def type_snapshot_cells(cells: DataFrame) -> DataFrame:
    """Type the text cells of landed snapshot rows and flag valid ones.

    entity and code are kept exactly; year and count become ints when the
    cell is a whole 32-bit number (white space ignored, ``12.0`` and ``1e3`` allowed).
    ``valid`` applies the same rules as the message decoder.
    """
    year = cell_whole_int(F.col(S.YEAR))
    count = cell_whole_int(F.col(S.REPORTED))
    others = [c for c in cells.columns if c not in (S.ENTITY, S.CODE, S.YEAR, S.REPORTED)]
    typed = cells.select(S.ENTITY, S.CODE, year.alias(S.YEAR), count.alias(S.REPORTED), *others)
    reason = validity_reason(F.col(S.ENTITY), F.col(S.CODE), F.col(S.YEAR), F.col(S.REPORTED))
    return typed.withColumn("valid", reason.isNull())


def stamp_send_time(df: DataFrame, at: Column | str | None = None) -> DataFrame:
    """Add the send time as naive ISO-8601 text in the ``timestamp`` field.

    ``at`` fixes the time (a timestamp column or ISO text); by default it is
    the current local time of the query.
    """
    if at is None:
        moment = F.localtimestamp()
    elif isinstance(at, str):
        moment = F.lit(at).cast("timestamp_ntz")
    else:
        moment = at.cast("timestamp_ntz")
    return df.withColumn(S.WIRE_SENT, F.date_format(moment, SEND_TIME_FORMAT))


def encode_snapshot_messages(cells: DataFrame, sent_col: str = S.WIRE_SENT) -> DataFrame:
    """Serialise snapshot rows as keyless UTF-8 JSON report messages.

    Expects the text cells (entity, code, year, reported_deaths) and the send
    time text in ``sent_col``. Year and count are written as JSON integers
    when the cell parses as a whole number, otherwise as the cell text, and as
    null when blank. Returns the input columns plus ``key`` (always null) and
    ``value`` (binary JSON).
    """
    def number_or_text(cell: str) -> Column:
        parsed = cell_whole_int(F.col(cell))
        return (F.when(parsed.isNotNull(), parsed.cast("variant"))
                 .when(F.col(cell).isNotNull(), F.col(cell).cast("variant")))

    payload = F.struct(
        F.col(S.ENTITY).alias(S.WIRE_ENTITY),
        F.col(S.CODE).alias(S.WIRE_CODE),
        number_or_text(S.YEAR).alias(S.WIRE_YEAR),
        number_or_text(S.REPORTED).alias(S.WIRE_COUNT),
        F.col(sent_col).alias(S.WIRE_SENT),
    )
    value = F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary")
    return cells.withColumn("key", F.lit(None).cast("binary")).withColumn("value", value)
