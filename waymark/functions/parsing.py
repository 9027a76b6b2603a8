"""Parsers for the loosely formatted strings in the event log and the city list. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    regexp_extract,
    translate,
    try_to_timestamp,
    when,
)

from waymark.functions.columns import ColumnOrName, as_column

# Message timestamp format: a date and time separated by one space, at the start of the string.
WHOLE_SECOND_PATTERN = r"^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})"
FULL_DATE_PATTERN = r"^\s*\d{4}-\d{1,2}-\d{1,2}"


def get_payload_field(name: str) -> Column:
    """Return a field of the nested ``event`` struct."""
    return col(f"event.{name}")


def as_id(value: ColumnOrName) -> Column:
    """Cast an id to string without trimming, so that numeric and string id fields compare consistently."""
    return as_column(value).cast("string")


def parse_decimal_comma(text: ColumnOrName) -> Column:
    """Parse a number that uses a comma or a dot as its decimal separator."""
    return translate(text, ",", ".").try_cast("double")


def extract_datetime_prefix(text: ColumnOrName) -> Column:
    """Extract the leading date and time without fractional seconds or offset, or an empty string if there is none."""
    return regexp_extract(text, WHOLE_SECOND_PATTERN, 1)


def parse_message_time(primary: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Return the first parseable timestamp, truncated to seconds. 'T'-separated and date-only formats are rejected."""
    return coalesce(
        *(
            try_to_timestamp(extract_datetime_prefix(text))
            for text in (primary, fallback)
        )
    )


def parse_activity_time(text: ColumnOrName) -> Column:
    """Parse a reaction or subscription time as a SQL timestamp, keeping fractional seconds and applying the offset.

    A full date is required, since a plain cast would assign the run date to a time-only value.
    """
    return when(as_column(text).rlike(FULL_DATE_PATTERN), try_to_timestamp(text))
