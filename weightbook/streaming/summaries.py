"""Streaming summaries of raw rows: an upload ledger, daily totals and latest statistics.

Late rows are always accepted, so there is no watermark to evict state. State is persisted in
tables instead, and each batch reads only the partitions that it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weightbook import schemas
from weightbook.functions.parsing import is_percentage, parse_day, parse_decimal_comma
from weightbook.operators.cleaning import filter_computed
from weightbook.operators.ranking import last_n_per_group
from weightbook.operators.rolling import compute_array_statistics
from weightbook.operators.skew import repartition_by_key
from weightbook.plans.refine import (
    ESSENTIAL_COLUMNS,
    FRAME_ROWS,
    STATISTIC_COLUMNS,
    STATISTIC_TEMPLATE,
)
from weightbook.plans.series import dated_rows
from weightbook.session import SMALL_SCAN_PARTITION_CONF, preferring
from weightbook.sources.folders import (
    PartitionedDataset,
    build_partition_filter_from_df,
)
from weightbook.streaming.sinks import (
    StreamingSummary,
    UpsertTable,
    MergeOnReadTable,
    make_upsert_merge,
)


class UploadLedger(StreamingSummary):
    """One row per upload with its date and row count, including misplaced and late files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = UpsertTable(
            spark,
            root,
            "object_key string, landed_at timestamp_ntz, date string, row_count bigint",
            shard=F.trunc(F.col("landed_at").cast("date"), "week"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        def aggregate_by_upload(df: DataFrame) -> DataFrame:
            return df.groupBy("object_key", "landed_at").agg(
                F.min("date").alias("date"), F.sum("row_count").alias("row_count")
            )

        self._table.upsert(
            aggregate_by_upload(batch_df.withColumn("row_count", F.lit(1))),
            batch_id,
            aggregate_by_upload,
        )


class DailyTotals(StreamingSummary):
    """Totals of valid, deduplicated rows per trading day.

    Distinct rows are stored by date, and totals for the dates in a batch are recomputed from them.
    Appending only unseen rows is idempotent, so a failure between the two writes is safe to retry.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        key_schema = StructType(
            [schemas.RAW_SCHEMA[name] for name in ESSENTIAL_COLUMNS]
        )
        self._seen = PartitionedDataset(
            spark, f"{root}/distinct_rows", key_schema, schemas.RAW_PARTITION_KEYS
        )
        self._table = UpsertTable(
            spark,
            f"{root}/totals",
            "reference_date date, row_count bigint, code_count bigint, "
            "total_part double, max_part double",
            shard=F.trunc("reference_date", "month"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        def deduplicate(df: DataFrame) -> DataFrame:
            return df.groupBy(*ESSENTIAL_COLUMNS).agg(
                F.bool_and("is_new").alias("is_new")
            )

        reference_date = parse_day("date")
        weight = parse_decimal_comma("part")
        partition_filter = build_partition_filter_from_df(batch_df, "date")
        non_null_df = batch_df.filter(
            F.col("cod").isNotNull() & reference_date.isNotNull()
        )
        valid_df = filter_computed(
            non_null_df.withColumn("weight", weight), "weight", is_percentage
        )

        incoming_df = valid_df.select(*ESSENTIAL_COLUMNS, F.lit(True).alias("is_new"))
        existing_df = (
            self._seen.read()
            .filter(partition_filter)
            .withColumn("is_new", F.lit(False))
        )
        # Most rows are distinct, so map-side aggregation would only buffer each entire input split.
        unparsed_df = batch_df.select(*ESSENTIAL_COLUMNS).unionByName(
            existing_df.drop("is_new")
        )
        combined_df = repartition_by_key(
            incoming_df.unionByName(existing_df),
            ESSENTIAL_COLUMNS,
            deduplicate,
            unparsed_df,
        )
        self._seen.append(deduplicate(combined_df).filter("is_new").drop("is_new"))

        grouped_by_date = self._seen.read().filter(partition_filter).groupBy("date")
        totals_df = grouped_by_date.agg(
            reference_date.alias("reference_date"),
            F.count("*").alias("row_count"),
            F.count_distinct("cod").alias("code_count"),
            F.sum(weight).alias("total_part"),
            F.max(weight).alias("max_part"),
        )
        with preferring(totals_df.sparkSession, SMALL_SCAN_PARTITION_CONF):
            self._table.upsert(
                totals_df.drop("date"), batch_id, make_upsert_merge("reference_date")
            )


class LatestStatistics(StreamingSummary):
    """Each security's latest rolling statistics, stored with their seven-row window frame.

    The latest seven rows overall are always among the stored rows and the batch's latest seven.
    A batch writes only its own codes, and the full state is compacted every ``fold_every`` batches.
    """

    _ORDER = ("reference_date", "part", "ticker")

    def __init__(self, spark: SparkSession, root: str, fold_every: int = 64) -> None:
        row_ddl = "reference_date date, part double, ticker string"
        statistics_ddl = ", ".join(f"{name} double" for name in STATISTIC_COLUMNS)
        self._table = MergeOnReadTable(
            spark,
            root,
            f"code string, {row_ddl}, frame_rows bigint, {statistics_ddl}, frame array<struct<{row_ddl}>>",
            key="code",
            slots=fold_every,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = last_n_per_group(
            dated_rows(batch_df), ["code"], self._ORDER, FRAME_ROWS
        )
        frames_df = latest_df.groupBy("code").agg(
            F.collect_list(F.struct(*self._ORDER)).alias("frame")
        )
        self._table.upsert(frames_df, batch_id, self._merge_frames)

    def read(self) -> DataFrame:
        columns = (
            "code",
            "reference_date",
            "ticker",
            "part",
            "frame_rows",
            *STATISTIC_COLUMNS,
        )
        return super().read().select(*columns)

    def _merge_frames(self, df: DataFrame) -> DataFrame:
        newest_first = F.sort_array(F.flatten(F.collect_list("frame")), asc=False)
        frames_df = (
            df.groupBy("code")
            .agg(F.slice(newest_first, 1, FRAME_ROWS).alias("frame"))
            .withColumns({name: F.col("frame")[0][name] for name in self._ORDER})
            .withColumn("frame_rows", F.size("frame").cast("long"))
            .withColumn("parts", F.array_compact("frame.part"))
        )
        return compute_array_statistics(
            frames_df, "parts", STATISTIC_TEMPLATE, FRAME_ROWS
        )
