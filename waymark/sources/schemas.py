"""Schema definitions and schema validation for input and output tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()


def build_schema(*base_fields: StructField, **field_types: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in field_types.items()),
        ]
    )


EVENTS = build_schema(
    event_type=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    event=build_schema(
        message_id=LONG,
        message_from=LONG,
        message_to=LONG,
        message=STRING,
        datetime=STRING,
        message_ts=STRING,
        reaction_from=STRING,
        subscription_user=STRING,
        subscription_channel=LONG,
    ),
)
# The marts do not require load dates; only the delivery reports need them.
DATED_EVENTS = build_schema(*EVENTS, load_date=DATE)

RAW_PLACES = build_schema(id=STRING, city=STRING, lat=STRING, lng=STRING)
TIMEZONES = build_schema(city=STRING, timezone=STRING)
TEXT_LINES = build_schema(line_no=LONG, line=STRING)
REVIEWS = build_schema(review_id=LONG, user_id=LONG, reviewed_on=DATE, verdict=STRING)

ENRICHED = build_schema(
    message_id=STRING,
    user_id=STRING,
    event_time=TIMESTAMP,
    lat_msg=DOUBLE,
    lon_msg=DOUBLE,
    city_id=INT,
    city_name=STRING,
    timezone=STRING,
    message_to=STRING,
    message_text=STRING,
)
USER_MART = build_schema(
    user_id=STRING,
    act_city=INT,
    act_city_name=STRING,
    local_time=TIMESTAMP,
    travel_count=LONG,
    travel_array=ArrayType(STRING),
    home_city_id=INT,
    home_city_name=STRING,
)
ZONE_MART = build_schema(
    month=INT,
    week=INT,
    zone_id=INT,
    week_message=LONG,
    week_reaction=LONG,
    week_subscription=LONG,
    week_user=LONG,
    month_message=LONG,
    month_reaction=LONG,
    month_subscription=LONG,
    month_user=LONG,
)
RECOMMENDATIONS = build_schema(
    user_left=STRING,
    user_right=STRING,
    processed_dttm=TIMESTAMP,
    zone_id=INT,
    local_time=TIMESTAMP,
)


class SchemaError(ValueError):
    """Raised when a required field is missing or has an incompatible type."""


def require_fields(df: DataFrame, expected_schema: StructType, source: str) -> None:
    """Raise ``SchemaError`` listing every required field that is missing or mistyped. Extra fields are allowed."""
    errors = list(_find_schema_errors(df.schema, expected_schema))
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the columns of ``schema``, in schema order, and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def _find_schema_errors(
    actual: StructType, expected: StructType, prefix: str = ""
) -> Iterator[str]:
    for field in expected:
        field_path = prefix + field.name
        if field.name not in actual.names:
            yield f"{field_path} is missing"
            continue
        actual_type = actual[field.name].dataType
        if isinstance(actual_type, StructType) and isinstance(
            field.dataType, StructType
        ):
            yield from _find_schema_errors(
                actual_type, field.dataType, f"{field_path}."
            )
        elif not _is_compatible_type(actual_type, field.dataType):
            yield f"{field_path} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if expected in (STRING, LONG):
        return isinstance(actual, StringType | IntegralType)
    return (
        isinstance(actual, NumericType)
        if expected == DOUBLE
        else actual.simpleString() == expected.simpleString()
    )
