"""Parsers for the bodies of S3 object-created notifications."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weightbook.functions.parsing import parse_utc_time

_BODY_SCHEMA = """struct<Records: array<struct<
    eventName: string,
    eventTime: string,
    s3: struct<object: struct<key: string, size: bigint, eTag: string>>
>>>"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INVALID_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def form_decode(text: Column) -> Column:
    """URL-decode ``+`` and ``%XX`` once. Return null for truncated escapes or invalid UTF-8."""
    # The decoder maps invalid bytes to U+FFFD, so mask any U+FFFD already in the input.
    masked_text = F.regexp_replace(text, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    is_malformed = text.rlike(_INVALID_ESCAPE_PATTERN) | F.try_url_decode(
        masked_text
    ).contains(_REPLACEMENT_CHARACTER)
    return F.when(~is_malformed, F.try_url_decode(text))


def parse_body(body: Column) -> Column:
    """Parse a JSON body into the array that ``notification_records`` expects."""
    # Spark ignores text after the first JSON value. Wrapping in an array makes that a parse error.
    return F.from_json(
        F.concat(F.lit("["), body, F.lit(",{}]")),
        f"array<{_BODY_SCHEMA}>",
        _STRICT_JSON_OPTIONS,
    )


def notification_records(parsed_body: Column) -> Column:
    """Return the ``Records`` array, or null if it is missing or the body was invalid JSON."""
    return F.when(F.size(parsed_body) == 2, F.get(parsed_body, 0)["Records"])


def parse_event_record(record: Column) -> list[Column]:
    """Extract event_name, event_time, object_key, size_bytes and etag from an event record."""
    s3_object = record["s3"]["object"]
    return [
        record["eventName"].alias("event_name"),
        parse_utc_time(record["eventTime"]).alias("event_time"),
        form_decode(s3_object["key"]).alias("object_key"),
        s3_object["size"].alias("size_bytes"),
        s3_object["eTag"].alias("etag"),
    ]
