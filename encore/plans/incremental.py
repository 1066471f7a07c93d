"""Keep a stored ratings table current as play-file deliveries land.

The store is a sequence of applied batches. A batch holds its new lines and, for
listeners whose maximum it changed, their earlier lines rated anew; these replace what
earlier batches hold of them. So a listener's current rows are those written since the
batch that last changed their maximum. The last thing a batch writes is one small file that
names it with the deliveries it applied. A batch that stopped before that
doesn't count, and its deliveries are applied again; nothing stored is ever
moved or overwritten. Deliveries, not days, are recorded, so one that lands
late on a day already applied is still read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ratings import rating_of, user_max_plays
from ..session import path_exists, run_folder, stored
from ..sources import play_log as P
from ..sources import tables

RATING_COLUMNS = ["file_name", "line_no", "user_id", "item_id", "plays", "rating"]
DELIVERY = ["file_name", "arrived_at"]
LINE_KEY = ["file_name", "line_no"]


def normalize_ratings(plays: DataFrame) -> DataFrame:
    """Ratings of plays that have their listener's ``max_plays`` beside them."""
    return plays.withColumn("rating", rating_of("plays", "max_plays")).select(*RATING_COLUMNS)


class RatingsStore:
    def __init__(self, path: str):
        self.path = path

    def _applied(self, spark: SparkSession) -> DataFrame:
        """The applied deliveries with their batch's number and folder."""
        if path_exists(spark, f"{self.path}/applied"):
            return spark.read.parquet(f"{self.path}/applied")
        return spark.createDataFrame([], "file_name string, arrived_at timestamp, batch int, folder string")

    def _batches(self, spark: SparkSession) -> list:
        """(number, folder) of each applied batch that changed ratings."""
        rows = self._applied(spark).where("folder is not null").select("batch", "folder").distinct().collect()
        return sorted((r["batch"], r["folder"]) for r in rows)

    def waiting(self, play_log: DataFrame) -> DataFrame:
        """Rows of training deliveries not applied yet."""
        rows = P.in_split(play_log, P.TRAIN)
        # There are far fewer deliveries than lines, so the lines stay where they are.
        return rows.join(F.broadcast(self._applied(play_log.sparkSession).select(*DELIVERY)), DELIVERY, "left_anti")

    def _written(self, spark: SparkSession) -> DataFrame | None:
        """All rows of all batches, replaced ones included, with their batch."""
        folders = [f"{folder}/ratings" for _, folder in self._batches(spark)]
        return spark.read.parquet(*folders).select(*RATING_COLUMNS, "batch") if folders else None

    def _maxima(self, spark: SparkSession) -> DataFrame:
        """Each listener's maximum and the batch since which their rows are current: user_id, old_max, since."""
        folders = [f"{folder}/listeners" for _, folder in self._batches(spark)]
        return spark.read.parquet(*folders).groupBy("user_id").agg(F.max("max_plays").alias("old_max"), F.max("batch").alias("since"))

    def ratings(self, spark: SparkSession) -> DataFrame:
        """Every applied good line with its current rating."""
        rows = self._written(spark)
        if rows is None:
            return spark.createDataFrame([], "file_name string, line_no bigint, user_id string, item_id string, "
                                             "plays double, rating double")
        since = stored(self._maxima(spark).select("user_id", "since"), "current-since")
        return rows.join(since, "user_id").where("batch >= since").select(*RATING_COLUMNS)

    def _new_lines(self, rows: DataFrame, written: DataFrame | None) -> DataFrame:
        """Good plays of ``rows`` that no earlier batch has. Only lines of files delivered before are compared."""
        lines = stored(P.good_plays(rows, P.TRAIN), "delivered-plays")
        if written is None:
            return lines
        again = stored(self._applied(rows.sparkSession).select("file_name").distinct()
                       .join(rows.select("file_name").distinct(), "file_name", "left_semi"), "files-sent-again")
        if again.isEmpty():
            return lines
        again = F.broadcast(again)
        known = written.select(*LINE_KEY).join(again, "file_name", "left_semi")
        added = lines.join(again, "file_name", "left_semi").join(known, LINE_KEY, "left_anti")
        return lines.join(again, "file_name", "left_anti").unionByName(stored(added, "added-plays"))

    def apply(self, rows: DataFrame) -> None:
        """Apply one batch: play_log rows of whole deliveries."""
        spark = rows.sparkSession
        number = 1 + (self._applied(spark).agg(F.max("batch")).first()[0] or 0)
        batch = F.lit(number).alias("batch")
        written = self._written(spark)
        lines = self._new_lines(rows, written)
        folder = None
        if not lines.isEmpty():
            folder = f"{self.path}/batches/{run_folder(spark, 'batch').rsplit('/', 1)[1]}"
            maxima = user_max_plays(lines).select("user_id", "max_plays")
            if written is None:
                maxima = maxima.withColumns({"old_max": F.lit(None).cast("double"), "since": F.lit(None).cast("int")})
            else:
                maxima = maxima.join(self._maxima(spark), "user_id", "left")
            maxima = stored(maxima.withColumn("max_plays", F.greatest("max_plays", "old_max")), "listener-maxima")
            changed = maxima.where("old_max is null or max_plays > old_max")
            changed.select("user_id", "max_plays", batch).write.parquet(f"{folder}/listeners")
            plays = lines.join(maxima.select("user_id", "max_plays"), "user_id")
            if written is not None:
                risen = changed.where("since is not null").select("user_id", "since", "max_plays")
                earlier = written.join(risen, "user_id").where("batch >= since")
                plays = plays.unionByName(earlier.select(*plays.columns))
            normalize_ratings(plays).withColumn("batch", batch).write.parquet(f"{folder}/ratings")
        # One file, so that the batch is applied either as a whole or not at all.
        (rows.select(*DELIVERY).distinct()
         .select(*DELIVERY, batch, F.lit(folder).cast("string").alias("folder"))
         .coalesce(1).write.mode("append").parquet(f"{self.path}/applied"))


def utc_day(ts: str):
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def arrival_days(play_log: DataFrame) -> list:
    """Distinct UTC arrival days of training deliveries, oldest first (one per calendar day)."""
    days = (P.in_split(play_log, P.TRAIN).select(utc_day("arrived_at").alias("day"))
            .distinct().orderBy("day").collect())
    return [r[0] for r in days]


def refresh(spark: SparkSession, play_log: DataFrame, store: RatingsStore, batch_days: int = 14,
            until=None) -> None:
    """Apply, in arrival order and ``batch_days`` arrival days at a time, every
    delivery not yet in the store (up to the day ``until``)."""
    todo = [d for d in arrival_days(store.waiting(play_log)) if until is None or d <= until]
    for start in range(0, len(todo), batch_days):
        days = todo[start:start + batch_days]
        # A range on the arrival time itself reaches the Parquet scan, so row
        # groups outside it are skipped.
        first = dt.datetime.combine(days[0], dt.time(), tzinfo=dt.timezone.utc)
        after = dt.datetime.combine(days[-1], dt.time(), tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        rows = play_log.where((F.col("arrived_at") >= F.lit(first)) & (F.col("arrived_at") < F.lit(after)))
        store.apply(store.waiting(rows))


def refresh_ratings_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the training deliveries day by day to a stored ratings table,
    stopping halfway and resuming from the saved progress; returns the table."""
    log = tables.play_log(spark, folder)
    path = run_folder(spark, "ratings-store")
    days = arrival_days(log)
    refresh(spark, log, RatingsStore(path), until=days[len(days) // 2] if days else None)
    refresh(spark, log, RatingsStore(path))
    return RatingsStore(path).ratings(spark)
