"""Explicit schemas and partition layouts. Nothing in the library relies on schema inference."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per security in an uploaded portfolio file. ``date`` comes from the partition path.
RAW_SCHEMA = _build_schema(
    segment=IntegerType(),
    cod=StringType(),
    asset=StringType(),
    type=StringType(),
    part=StringType(),
    partAcum=IntegerType(),
    theoricalQty=StringType(),
    date=StringType(),
)

# Raw rows with source file metadata.
UPLOADED_SCHEMA = StructType(
    [*RAW_SCHEMA, *_build_schema(object_key=StringType(), landed_at=TimestampNTZType())]
)

REFINED_SCHEMA = _build_schema(
    code=StringType(),
    reference_date=StringType(),
    ticker=StringType(),
    type=StringType(),
    part=DoubleType(),
    theoricalQty=StringType(),
    initial_date=StringType(),
    mean_part_7_days=DoubleType(),
    median_part_7_days=DoubleType(),
    std_part_7_days=DoubleType(),
    max_part_7_days=DoubleType(),
    min_part_7_days=DoubleType(),
)

# A storage inventory, with object keys relative to the table root.
OBJECT_LISTING_SCHEMA = _build_schema(
    object_key=StringType(),
    size_bytes=LongType(),
    last_modified=TimestampNTZType(),
    etag=StringType(),
)

RAW_PARTITIONS_SCHEMA = _build_schema(
    date=StringType(), location=StringType(), registered_at=TimestampNTZType()
)

REFINED_PARTITIONS_SCHEMA = _build_schema(
    code=StringType(),
    reference_date=StringType(),
    location=StringType(),
    registered_at=TimestampNTZType(),
)

NOTIFICATIONS_SCHEMA = _build_schema(
    delivery_id=LongType(), received_at=TimestampNTZType(), body=StringType()
)

WATCHLIST_SCHEMA = _build_schema(code=StringType())

# Sender-provided mapping from each file to its portfolio.
PORTFOLIO_FILES_SCHEMA = _build_schema(object_key=StringType(), portfolio_id=LongType())

TRADING_CALENDAR_SCHEMA = _build_schema(date=StringType())

HOLDINGS_SCHEMA = _build_schema(
    portfolio_id=LongType(),
    reference_date=DateType(),
    code=StringType(),
    part=DoubleType(),
    object_key=StringType(),
)

RAW_PARTITION_KEYS = ("date",)

# The two partition layouts of the refined table. The first writes about one file per row, so it
# only suits small universes of securities.
PARTITION_BY_CODE_AND_DATE = ("code", "reference_date")
PARTITION_BY_DATE = ("reference_date",)
