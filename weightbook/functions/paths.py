"""Partition values in object keys. All keys and locations are relative to a table's root."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A raw partition value must match this to be registered. It need not be a valid calendar date.
RAW_DATE_PATTERN = "[0-9-]+"
ANY_VALUE_PATTERN = "[^/]+"

# The placeholder that Spark and Hive use in paths for null and empty partition values.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"


def partition_path_pattern(
    keys: Sequence[str], value_pattern: str = ANY_VALUE_PATTERN
) -> str:
    """Build an unanchored regex matching ``key=value/`` for each key in order, capturing values."""
    return "".join(f"{key}=({value_pattern})/" for key in keys)


def data_file_pattern(keys: Sequence[str]) -> str:
    """Build a regex for the full key of a non-hidden file directly under a partition directory."""
    return rf"\A{partition_path_pattern(keys)}[^/_.][^/]*\z"


def partition_values(path: Column, pattern: str, keys: Sequence[str]) -> list[Column]:
    """Extract one column per partition key, still escaped; empty if the pattern does not match."""
    return [
        F.regexp_extract(path, pattern, group).alias(key)
        for group, key in enumerate(keys, start=1)
    ]


def partition_location(keys: Sequence[str]) -> Column:
    """Build a ``key=value/`` path from partition columns whose values are already escaped."""
    return F.concat(*(F.concat(F.lit(f"{key}="), key, F.lit("/")) for key in keys))


def unescape_folder_value(spelled: Column) -> Column:
    """Unescape a partition value: ``A%2FB`` becomes ``A/B``; the default partition becomes null."""

    def decode_segment(segment: Column) -> Column:
        character = F.char(F.conv(F.substring(segment, 2, 2), 16, 10).cast("int"))
        decoded = F.concat(character, F.substr(segment, F.lit(4)))
        return F.when(segment.rlike(rf"\A{_ESCAPE_PATTERN}"), decoded).otherwise(
            segment
        )

    segments = F.split(spelled, f"(?={_ESCAPE_PATTERN})")
    return F.when(
        spelled.contains("%"), F.array_join(F.transform(segments, decode_segment), "")
    ).when(spelled != HIVE_DEFAULT_PARTITION, spelled)


def relative_object_key(file_uri: Column, root_depth: int) -> Column:
    """Extract the object key from a file URI, relative to a root of ``root_depth`` segments."""
    encoded_key = F.regexp_replace(
        file_uri, rf"\A[^:/]+:(//[^/]*)?(/[^/]+){{{root_depth}}}/", ""
    )
    return F.url_decode(F.replace(encoded_key, F.lit("+"), F.lit("%2B")))
