"""Column names and schemas shared by every job.

A report message carries the wire fields below; the prediction store uses the
snake-case names. Column names are parameters of the operators, so any
``(entity, code, year, count)`` panel fits, but these are the defaults.
"""

from pyspark.sql import types as T

# Field names of a report message, as the producers write them.
WIRE_ENTITY = "Entity"
WIRE_CODE = "Code"
WIRE_YEAR = "Year"
WIRE_COUNT = "Reported cholera deaths"
WIRE_SENT = "timestamp"
WIRE_FIELDS = (WIRE_ENTITY, WIRE_CODE, WIRE_YEAR, WIRE_COUNT)

# Stored column names.
ENTITY = "entity"
CODE = "code"
YEAR = "year"
REPORTED = "reported_deaths"
PREDICTED = "predicted_deaths"
CREATED_AT = "created_at"
RMSE = "model_rmse"
R2 = "model_r2"
METHOD = "method"
BATCH_ID = "batch_id"

#: Columns of a report row, in the store's current layout order.
REPORT_COLUMNS = (ENTITY, CODE, YEAR, REPORTED, PREDICTED, CREATED_AT, RMSE, R2)

REPORT_SCHEMA = T.StructType([
    T.StructField(ENTITY, T.StringType()),
    T.StructField(CODE, T.StringType()),
    T.StructField(YEAR, T.IntegerType()),
    T.StructField(REPORTED, T.IntegerType()),
    T.StructField(PREDICTED, T.DoubleType()),
    T.StructField(CREATED_AT, T.TimestampNTZType()),
    T.StructField(RMSE, T.DoubleType()),
    T.StructField(R2, T.DoubleType()),
])

#: Message fields as the decoder parses them. Entity and code are kept as
#: variants so that a JSON string can be told apart from a number or ``NaN``;
#: numbers are kept as their JSON text and typed afterwards.
WIRE_PARSE_SCHEMA = (
    f"`{WIRE_ENTITY}` VARIANT, `{WIRE_CODE}` VARIANT, `{WIRE_YEAR}` STRING, "
    f"`{WIRE_COUNT}` STRING, `{WIRE_SENT}` STRING, `_corrupt_record` STRING"
)

#: Columns of a topic record (the layout of Kafka's source, plus msg_id).
TOPIC_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("broker_ts", T.TimestampType()),
])

#: Cells of a landed snapshot file, all text, in file column order.
SNAPSHOT_CELL_SCHEMA = T.StructType([
    T.StructField(ENTITY, T.StringType()),
    T.StructField(CODE, T.StringType()),
    T.StructField(YEAR, T.StringType()),
    T.StructField(REPORTED, T.StringType()),
])

#: Header line of a snapshot file.
SNAPSHOT_HEADER = (WIRE_ENTITY, WIRE_CODE, WIRE_YEAR, WIRE_COUNT)

#: Row-validity limits of the prediction store: entity at most 100
#: characters, code at most 10.
MAX_ENTITY_CHARS = 100
MAX_CODE_CHARS = 10

#: Rejection reasons, in the order they are checked.
REASONS = ("malformed", "entity", "code", "year", "count")

#: A decoded topic record (valid observations have a null reason).
DECODED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField(ENTITY, T.StringType()),
    T.StructField(CODE, T.StringType()),
    T.StructField(YEAR, T.IntegerType()),
    T.StructField(REPORTED, T.IntegerType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])
