"""Lenient parsers: invalid input becomes null, regardless of session ANSI mode or time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_QUANTITY_PATTERN = r"\A[0-9]{1,18}\z"
_LOCAL_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
)
_ZONE_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)"


def parse_decimal_comma(text: Column | str) -> Column:
    """Parse ``8,125`` as 8.125. Thousands separators are unsupported: ``1.234,5`` returns null."""
    return F.replace(text, F.lit(","), F.lit(".")).try_cast("double")


def parse_day(text: Column | str) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_quantity(text: Column | str) -> Column:
    """Parse an unsigned integer of up to 18 digits, allowing dots as thousands separators."""
    digits = F.replace(text, F.lit("."), F.lit(""))
    return F.when(digits.rlike(_QUANTITY_PATTERN), digits.try_cast("bigint"))


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp as a UTC ``timestamp_ntz``, assuming UTC if it has no offset."""
    text_with_offset = F.when(
        text.rlike(_LOCAL_TIME_PATTERN + _ZONE_OFFSET_PATTERN + r"\z"), text
    ).when(text.rlike(_LOCAL_TIME_PATTERN + r"\z"), F.concat(text, F.lit("Z")))
    return as_utc(text_with_offset.try_cast("timestamp"))


def as_utc(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def utc_literal(utc_datetime: datetime) -> Column:
    """Convert a naive UTC datetime to ``timestamp_ntz``. Plain ``lit`` would assume local time."""
    return F.lit(utc_datetime.isoformat()).cast("timestamp_ntz")


def day_before(as_of: date | None = None) -> Column:
    """Return the calendar day before ``as_of`` (default today) as a ``yyyy-MM-dd`` string."""
    return F.date_add(F.current_date() if as_of is None else F.lit(as_of), -1).cast(
        "string"
    )


def is_finite(number: Column) -> Column:
    """Check whether a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")


def is_percentage(number: Column) -> Column:
    """Check whether a number is a valid portfolio weight (0 to 100 inclusive)."""
    return number.between(0, 100)
