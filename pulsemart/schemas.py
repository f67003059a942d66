"""Schema definitions and validation for the library's input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()

# Service names. APP refers to both services combined.
FEED = "feed"
MESSENGER = "messenger"
APP = "app"

# Chat notification types.
FEED_REPORT = "feed_report"
APP_REPORT = "app_report"
ALERT = "alert"


def make_schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema, *make_schema(**columns)])


_USER_ATTRIBUTES = {"gender": INT, "age": INT, "os": STRING, "source": STRING}

FEED_EVENT_SCHEMA = make_schema(
    user_id=BIGINT, time=TIMESTAMP, action=STRING, **_USER_ATTRIBUTES
)
MESSAGE_EVENT_SCHEMA = make_schema(
    user_id=BIGINT, receiver_id=BIGINT, time=TIMESTAMP, **_USER_ATTRIBUTES
)
EVENT_SCHEMAS = {FEED: FEED_EVENT_SCHEMA, MESSENGER: MESSAGE_EVENT_SCHEMA}

FEED_LOG_SCHEMA = extend_schema(FEED_EVENT_SCHEMA, loaded_at=TIMESTAMP)
MESSAGE_LOG_SCHEMA = extend_schema(MESSAGE_EVENT_SCHEMA, loaded_at=TIMESTAMP)

MART_KEY = ("event_date", "dimension", "dimension_value")
MART_MEASURES = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
MART_SCHEMA = make_schema(
    event_date=DATE,
    dimension=STRING,
    dimension_value=STRING,
    **dict.fromkeys(MART_MEASURES, DOUBLE),
)

DUMP_LINES_SCHEMA = make_schema(
    line_id=BIGINT, file_name=STRING, service=STRING, line=STRING
)
RECEIPTS_SCHEMA = make_schema(
    notice_id=BIGINT,
    kind=STRING,
    period_start=TIMESTAMP,
    metric=STRING,
    chat=STRING,
    sent_at=TIMESTAMP,
)
CHART_POINTS_SCHEMA = make_schema(
    chart_key=STRING,
    position=INT,
    **dict.fromkeys(("title", "x_label", "y_label", "legend"), STRING),
    x=TIMESTAMP,
    y=DOUBLE,
)
BAND_CANDIDATES_SCHEMA = make_schema(
    candidate_id=BIGINT, metric=STRING, a=DOUBLE, n=INT
)

_UPCASTABLE_TYPES = {
    INT: ("tinyint", "smallint"),
    BIGINT: ("tinyint", "smallint", "int"),
    DOUBLE: ("tinyint", "smallint", "int", "float"),
}


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_schema(df: DataFrame, expected_schema: StructType, table_name: str) -> None:
    """Validate ``df``, raising ``SchemaMismatch`` that lists every missing or mistyped column.

    Extra columns are allowed, so that producers can add fields without breaking the jobs.
    """
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatch(f"{table_name}: {'; '.join(errors)}")


def upcast_to_schema(
    df: DataFrame, expected_schema: StructType, table_name: str
) -> DataFrame:
    """Apply lossless upcasts, validate against ``expected_schema`` and select its columns."""
    actual_types = dict(df.dtypes)
    casts = {
        field.name: df[field.name].cast(field.dataType)
        for field in expected_schema
        if actual_types.get(field.name) in _UPCASTABLE_TYPES.get(field.dataType, ())
    }
    df = df.withColumns(casts)
    require_schema(df, expected_schema, table_name)
    return df.select(*expected_schema.names)
