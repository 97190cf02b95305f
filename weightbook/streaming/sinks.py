"""Streaming query startup, and Parquet sinks that apply each micro-batch exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from weightbook.operators.joins import filter_by_values
from weightbook.sources.folders import PartitionedDataset
from weightbook.workspace import materialize, scope

_BATCH_ID_COL = "batch_id"
_SHARD_COL = "shard"
_BASE_NAME = "base"

MergeFunction = Callable[[DataFrame], DataFrame]


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a query. Trigger at an interval like ``1 minute``, or stop when caught up."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def make_upsert_merge(key: str) -> MergeFunction:
    """Return a merge function that keeps the row from the latest batch for each key."""

    def keep_latest(df: DataFrame) -> DataFrame:
        value_cols = df.drop(key, _BATCH_ID_COL, _SHARD_COL).columns
        return df.groupBy(key).agg(
            *(F.max_by(name, _BATCH_ID_COL).alias(name) for name in value_cols)
        )

    return keep_latest


@dataclass(frozen=True)
class UpsertTable:
    """A sharded, keyed table in which a batch rewrites only the shards containing its keys.

    ``shard`` is a non-null function of the key. A table is tied to one stream's checkpoint
    directory, since it detects replays by batch ID.
    """

    spark: SparkSession
    root: str
    columns: str
    shard: Column

    @property
    def folder(self) -> PartitionedDataset:
        return _get_sharded_dataset(self.spark, self.root, self.columns)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.folder.read().drop(_BATCH_ID_COL, _SHARD_COL)

    def upsert(
        self, changes_df: DataFrame, batch_id: int, merge_fn: MergeFunction
    ) -> None:
        """Upsert a batch's ``changes_df``, which must have one row per key.

        ``merge_fn`` reduces the existing and new rows to one per key. It need not be idempotent:
        each shard records the ID of the batch that wrote it and is skipped when that batch replays.
        """
        dataset = self.folder
        dataset.finish_interrupted_rewrite()
        metadata_cols = {
            _BATCH_ID_COL: F.lit(batch_id).cast("long"),
            _SHARD_COL: self.shard.cast("string"),
        }
        with scope():
            new_df = materialize(changes_df.withColumns(metadata_cols))
            affected_shards = set(_get_last_batch_id_by_shard(new_df))
            existing_df = dataset.read().filter(F.col(_SHARD_COL).isin(affected_shards))
            last_batch_ids = _get_last_batch_id_by_shard(existing_df)
            pending_shards = {
                shard
                for shard in affected_shards
                if last_batch_ids.get(shard) != batch_id
            }
            combined_df = existing_df.unionByName(new_df, allowMissingColumns=True)
            merged_df = merge_fn(
                combined_df.filter(F.col(_SHARD_COL).isin(pending_shards))
            ).withColumns(metadata_cols)
            if pending_shards & last_batch_ids.keys():
                dataset.rewrite_partitions(merged_df)
            elif pending_shards:
                dataset.replace_partitions(merged_df.select(*dataset.schema.names))


@dataclass(frozen=True)
class MergeOnReadTable:
    """A keyed table for batches with scattered keys: each batch writes only the rows it changes.

    Batches are written round-robin to ``slots`` partitions, and reads take the latest row per key.
    Before a partition with uncompacted rows is reused, all are compacted into a base partition.
    """

    spark: SparkSession
    root: str
    columns: str
    key: str
    slots: int

    @property
    def folder(self) -> PartitionedDataset:
        return _get_sharded_dataset(self.spark, self.root, self.columns)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return make_upsert_merge(self.key)(self.folder.read())

    def upsert(
        self, changes_df: DataFrame, batch_id: int, merge_fn: MergeFunction
    ) -> None:
        """Upsert as in ``UpsertTable.upsert``. A replay ignores its previous attempt's output."""
        dataset = self.folder
        slot = str(batch_id % self.slots)
        batch_id_col = F.lit(batch_id).cast("long")
        dataset.finish_interrupted_rewrite()

        def read_prior_batches() -> DataFrame:
            return dataset.read().filter(F.col(_BATCH_ID_COL) < batch_id)

        last_batch_ids = _get_last_batch_id_by_shard(
            read_prior_batches().filter(F.col(_SHARD_COL).isin(slot, _BASE_NAME))
        )
        if last_batch_ids.get(slot, -1) > last_batch_ids.get(_BASE_NAME, -1):
            metadata_cols = {
                _BATCH_ID_COL: batch_id_col - 1,
                _SHARD_COL: F.lit(_BASE_NAME),
            }
            dataset.rewrite_partitions(
                make_upsert_merge(self.key)(read_prior_batches()).withColumns(
                    metadata_cols
                )
            )
        with scope():
            new_df = materialize(changes_df)
            existing_df = make_upsert_merge(self.key)(
                filter_by_values(
                    read_prior_batches(), self.key, new_df.select(self.key)
                )
            )
            merged_df = merge_fn(
                existing_df.unionByName(new_df, allowMissingColumns=True)
            )
            output_df = merged_df.withColumns(
                {_BATCH_ID_COL: batch_id_col, _SHARD_COL: F.lit(slot)}
            )
            dataset.replace_partitions(output_df.select(*dataset.schema.names))


class StreamingSummary(ABC):
    """A persisted aggregate whose final result is independent of batching, order and replays."""

    _table: UpsertTable | MergeOnReadTable

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the summary."""

    def follow(
        self, stream_df: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that merges each micro-batch of the stream into the summary."""
        return start(
            stream_df.writeStream.foreachBatch(self.absorb), checkpoint_dir, interval
        )

    def read(self) -> DataFrame:
        """Return the summary of all rows processed so far."""
        return self._table.read()


def _get_sharded_dataset(
    spark: SparkSession, root: str, columns_ddl: str
) -> PartitionedDataset:
    schema = StructType.fromDDL(
        f"{columns_ddl}, {_BATCH_ID_COL} bigint, {_SHARD_COL} string"
    )
    return PartitionedDataset(spark, root, schema, [_SHARD_COL])


def _get_last_batch_id_by_shard(df: DataFrame) -> dict[str, int]:
    """Return the latest batch ID for each shard in ``df``."""
    return dict(df.groupBy(_SHARD_COL).max(_BATCH_ID_COL).collect())
