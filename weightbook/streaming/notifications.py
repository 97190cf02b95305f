"""Streaming jobs that record storage notifications as refresh requests and sessionize them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weightbook import schemas
from weightbook.operators.running import add_running_totals
from weightbook.streaming.sinks import StreamingSummary, UpsertTable, start


class RefreshRequests:
    """Stores one refresh request per delivered notification, with its body unchanged."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def follow(
        self, stream_df: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Stream notifications to Parquet. The file sink's metadata log makes this exactly-once."""
        requests_df = stream_df.select(*schemas.NOTIFICATIONS_SCHEMA.names)
        writer = requests_df.writeStream.format("parquet").option("path", self._root)
        return start(writer, checkpoint_dir, interval)

    def read(self) -> DataFrame:
        """Return the requests stored so far."""
        return self._spark.read.schema(schemas.NOTIFICATIONS_SCHEMA).parquet(self._root)


class NotificationSessions(StreamingSummary):
    """Sessions of notifications with no gap above ``gap_seconds``, each needing only one refresh.

    A late notification can merge two sessions, so no session is ever final. The table stores only
    the first timestamp, last timestamp and count per tumbling window of ``gap_seconds``, whose
    notifications all belong to one session. State therefore grows with time, not event volume.
    """

    def __init__(self, spark: SparkSession, root: str, gap_seconds: int = 300) -> None:
        self._gap_seconds = gap_seconds
        self._table = UpsertTable(
            spark,
            root,
            "slot timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz, deliveries long",
            shard=F.trunc(F.col("slot").cast("date"), "month"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        def aggregate_by_window(df: DataFrame) -> DataFrame:
            return df.groupBy("slot").agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("deliveries").alias("deliveries"),
            )

        deliveries_df = batch_df.select(
            F.window("received_at", f"{self._gap_seconds} seconds")["start"].alias(
                "slot"
            ),
            F.col("received_at").alias("started_at"),
            F.col("received_at").alias("ended_at"),
            F.lit(1).alias("deliveries"),
        )
        self._table.upsert(
            aggregate_by_window(deliveries_df), batch_id, aggregate_by_window
        )

    def read(self) -> DataFrame:
        """Return the sessions so far. A session can only extend across adjacent windows."""
        gap = F.make_dt_interval(secs=F.lit(self._gap_seconds))
        windows_df = super().read()
        previous_df = windows_df.select(
            (F.col("slot") + gap).alias("slot"),
            (F.col("ended_at") + gap).alias("open_until"),
        )
        continues_session = (F.col("started_at") <= F.col("open_until")).eqNullSafe(
            True
        )
        joined_df = windows_df.join(previous_df, "slot", "left")
        return (
            add_running_totals(
                joined_df, [], ["slot"], {"burst": (~continues_session).cast("int")}
            )
            .groupBy("burst")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("deliveries").alias("deliveries"),
            )
            .drop("burst")
        )
