"""Structured Streaming ingest of play-file deliveries.

Deliveries land as files in a folder (one or more files per delivery, with
the play_log columns). A file-source stream picks them up in arrival order
(oldest first, ``files_per_batch`` at a time). Each micro-batch:

1. parses the lines; bad lines go to a quarantine table;
2. keeps one copy of each (file_name, line_no) in the batch, with its
   earliest arrival;
3. drops lines stored by an earlier batch (re-sent files, repeats). Only
   the partitions of the batch's listening days are read: the stored
   tables are partitioned by ``file_date`` and ``batch_id``;
4. appends the new lines and hands them to the consumers (running counts,
   listener maxima), which keep their own batch-partitioned tables.

Every table is written with dynamic partition overwrite of the batch's own
partitions, so a batch replayed after a failure rewrites exactly what it
wrote before: with the stream's checkpoint (which records the files of each
batch) the result is exactly once, and a stopped stream resumes from its
saved progress. No state lives in executor memory: the stored tables are the
state, so it survives lost executors and restarts and grows on disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import lines as L
from ..session import path_exists
from ..sources import play_log as P

PLAY_LOG_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

PLAY_COLUMNS = ["file_name", "line_no", "split", "user_id", "item_id", "plays", "arrived_at"]

# Stored tables are read with declared schemas: a batch may write no rows.
PLAYS_TABLE = ("file_name string, line_no bigint, split string, user_id string, item_id string, "
               "plays double, arrived_at timestamp, file_date date, batch_id int")
QUARANTINE_TABLE = "file_name string, line_no bigint, line string, file_date date, batch_id int"
IDS_TABLE = "id string, batch_id int"
COUNTS_TABLE = "n_ratings bigint, n_users bigint, n_items bigint, batch_id int"
MAXIMA_TABLE = "user_id string, max_plays double, n_lines bigint, batch_id int"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _write_batch(df: DataFrame, path: str, partitions: Sequence[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partitions).parquet(path))


def delivery_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """A stream over the delivery files in ``landing``, oldest files first."""
    return (spark.readStream.schema(PLAY_LOG_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .option("maxFileAge", "36500d")
            .parquet(landing))


class PlaysConsumer:
    """Receives each batch's new good lines; writes its own batch-partitioned table."""

    def apply(self, new_plays: DataFrame, batch_id: int) -> None:
        raise NotImplementedError


class RatingCounts(PlaysConsumer):
    """Running counts of distinct lines, listeners and songs.

    Per batch it stores the ids not seen before (the stored ids are first
    reduced to those in the batch with a semi-join, which adaptive execution
    runs as a broadcast when the batch's ids are small) and one row of new
    counts; the totals are the sums of those rows.
    """

    def __init__(self, path: str):
        self.path = path

    def _new_ids(self, spark: SparkSession, ids: DataFrame, kind: str, batch_id: int) -> int:
        path = f"{self.path}/{kind}"
        fresh = ids.distinct()
        if path_exists(spark, path):
            stored = (_read(spark, path, IDS_TABLE).where(F.col("batch_id") < batch_id)
                      .select("id").join(fresh, "id", "left_semi"))
            fresh = fresh.join(stored, "id", "left_anti")
        fresh = fresh.withColumn("batch_id", F.lit(batch_id)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_batch(fresh, path, ["batch_id"])
            return fresh.count()
        finally:
            fresh.unpersist()

    def apply(self, new_plays: DataFrame, batch_id: int) -> None:
        spark = new_plays.sparkSession
        n_users = self._new_ids(spark, new_plays.select(F.col("user_id").alias("id")), "users", batch_id)
        n_items = self._new_ids(spark, new_plays.select(F.col("item_id").alias("id")), "items", batch_id)
        counts = new_plays.agg(F.count(F.lit(1)).alias("n_ratings")).select(
            "n_ratings", F.lit(n_users).cast("long").alias("n_users"),
            F.lit(n_items).cast("long").alias("n_items"), F.lit(batch_id).alias("batch_id"))
        _write_batch(counts, f"{self.path}/counts", ["batch_id"])

    def totals(self, spark: SparkSession) -> DataFrame:
        counts = _read(spark, f"{self.path}/counts", COUNTS_TABLE)
        return counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                            for c in ("n_ratings", "n_users", "n_items")])


class ListenerMaxima(PlaysConsumer):
    """Each listener's maximum count and line count, updated per delivery.

    Per batch one delta row per listener is stored; the current table is
    the merge of the deltas (greatest maximum, summed counts), an aggregate
    that combines on the map side.
    """

    def __init__(self, path: str):
        self.path = path

    def apply(self, new_plays: DataFrame, batch_id: int) -> None:
        delta = (new_plays.groupBy("user_id")
                 .agg(F.max("plays").alias("max_plays"), F.count(F.lit(1)).alias("n_lines"))
                 .withColumn("batch_id", F.lit(batch_id)))
        _write_batch(delta, self.path, ["batch_id"])

    def current(self, spark: SparkSession) -> DataFrame:
        deltas = _read(spark, self.path, MAXIMA_TABLE)
        return deltas.groupBy("user_id").agg(
            F.greatest(F.max("max_plays"), F.lit(0.0)).alias("max_plays"),
            F.sum("n_lines").cast("long").alias("n_lines"))


class PlayLogIngest:
    """The micro-batch processor: parse, de-duplicate, append, hand on."""

    def __init__(self, out_dir: str, prefix: str | None = None,
                 consumers: Sequence[PlaysConsumer] = ()):
        self.plays_path = f"{out_dir}/plays"
        self.quarantine_path = f"{out_dir}/quarantine"
        self.prefix = prefix
        self.consumers = list(consumers)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = P.in_split(batch, self.prefix)
        parsed = P.with_fields(rows).withColumn("file_date", L.file_date(F.col("file_name")))
        good = (parsed.where("good").groupBy("file_name", "line_no").agg(
                    F.min("arrived_at").alias("arrived_at"),
                    F.first("fields").alias("fields"), F.first("file_date").alias("file_date"))
                .select("file_name", "line_no", L.split_of(F.col("file_name")).alias("split"),
                        L.field(F.col("fields"), 0).alias("user_id"),
                        L.field(F.col("fields"), 1).alias("item_id"),
                        L.plays_value(F.col("fields")).alias("plays"), "arrived_at", "file_date"))
        good = good.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = [r[0] for r in good.select("file_date").distinct().collect()]
            new = good
            if days and path_exists(spark, self.plays_path):
                stored = (_read(spark, self.plays_path, PLAYS_TABLE)
                          .where(F.col("file_date").isin(days) & (F.col("batch_id") < batch_id))
                          .select("file_name", "line_no"))
                new = good.join(stored, ["file_name", "line_no"], "left_anti")
            new = new.withColumn("batch_id", F.lit(batch_id)).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                _write_batch(new, self.plays_path, ["file_date", "batch_id"])
                bad = (parsed.where(~F.col("good"))
                       .groupBy("file_name", "line_no").agg(F.first("line").alias("line"),
                                                            F.first("file_date").alias("file_date")))
                bad_days = [r[0] for r in bad.select("file_date").distinct().collect()]
                if bad_days and path_exists(spark, self.quarantine_path):
                    seen = (_read(spark, self.quarantine_path, QUARANTINE_TABLE)
                            .where(F.col("file_date").isin(bad_days) & (F.col("batch_id") < batch_id))
                            .select("file_name", "line_no"))
                    bad = bad.join(seen, ["file_name", "line_no"], "left_anti")
                _write_batch(bad.withColumn("batch_id", F.lit(batch_id)), self.quarantine_path,
                             ["file_date", "batch_id"])
                for consumer in self.consumers:
                    consumer.apply(new.drop("batch_id", "file_date"), batch_id)
            finally:
                new.unpersist()
        finally:
            good.unpersist()

    def plays(self, spark: SparkSession) -> DataFrame:
        """The ingested plays, one row per (file_name, line_no)."""
        return _read(spark, self.plays_path, PLAYS_TABLE).select(*PLAY_COLUMNS)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Bad lines, one row per (file_name, line_no)."""
        return _read(spark, self.quarantine_path, QUARANTINE_TABLE).select("file_name", "line_no", "line")


def run_stream(spark: SparkSession, landing: str, checkpoint: str, processor: PlayLogIngest,
               files_per_batch: int = 1, max_batches: int | None = None) -> None:
    """Process the files in ``landing`` not yet recorded in ``checkpoint``.

    Runs until every available file is processed (``availableNow``), or,
    with ``max_batches``, stops after that many micro-batches (a stop that a
    later call resumes from the checkpoint).
    """
    stream = delivery_stream(spark, landing, files_per_batch)
    writer = stream.writeStream.foreachBatch(processor).option("checkpointLocation", checkpoint)
    if max_batches is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while True:
            progress = query.recentProgress
            done = sum(1 for p in progress if p.get("numInputRows", 0) > 0)
            if done >= max_batches or not query.isActive:
                break
            query.awaitTermination(0.2)
    finally:
        query.stop()
