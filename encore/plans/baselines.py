"""Baseline predictors and their metrics: the bar every model must clear.

All use the hash holdout of prepared training ratings: buckets 20-99 train,
10-19 validation, 0-9 test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import md5_key28
from ..operators import collaborative as CF
from ..operators import metrics as M
from ..operators import splits as S
from ..sources import tables
from . import inputs

METRIC_COLUMNS = ("n", "mse", "rmse", "mae", "magnitude_mae")


def _holdout(spark: SparkSession, folder: str) -> DataFrame:
    return S.with_bucket(inputs.prepared_ratings(spark, folder))


def global_mean_baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The mean training rating as the prediction for every held-out rating.

    The mean is one number, computed first and used as a literal in the
    scoring aggregate.
    """
    labelled = _holdout(spark, folder)
    mean = labelled.where(F.col("bucket") >= 20).agg(F.avg("rating")).first()[0]
    test = labelled.where(F.col("bucket") < 10)
    scored = test.withColumn("prediction", F.lit(mean).cast("double"))
    return M.error_metrics(scored, "rating", "prediction", METRIC_COLUMNS)


def user_mean_baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's mean training rating as the prediction for their held-out ratings."""
    labelled = _holdout(spark, folder)
    means = (labelled.where(F.col("bucket") >= 20).groupBy("user_id")
             .agg(F.avg("rating").alias("prediction")))
    test = labelled.where(F.col("bucket") < 10)
    return M.error_metrics(test.join(means, "user_id"), "rating", "prediction", METRIC_COLUMNS)


def join_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out ratings paired with one stand-in prediction per pair (the song's
    mean training rating); unscored pairs drop out and repeats never multiply."""
    labelled = _holdout(spark, folder)
    song_means = (labelled.where(F.col("bucket") >= 20).groupBy("item_id")
                  .agg(F.avg("rating").alias("prediction")).where(F.col("prediction").isNotNull()))
    test = labelled.where(F.col("bucket") < 10).select("user_id", "item_id", "rating")
    predictions = test.select("user_id", "item_id").distinct().join(song_means, "item_id")
    return M.join_predictions(test, predictions).select("user_id", "item_id", "rating", "prediction")


def tune_user_mean_shrinkage(spark: SparkSession, folder: str) -> DataFrame:
    """The tuning loop with a shrunken listener mean ``S / (c + reg_param)``.

    All candidates are scored in one aggregate: each candidate's squared
    error is one column (the candidate list is small and fixed), then the
    lowest validation MSE wins, earliest position on ties.
    """
    grid = tables.tuning_grid(spark, folder)
    cands = grid.orderBy("grid_pos").collect()
    labelled = _holdout(spark, folder)
    sums = (labelled.where(F.col("bucket") >= 20).groupBy("user_id")
            .agg(F.sum("rating").alias("s"), F.count("rating").alias("c")))
    val = labelled.where((F.col("bucket") >= 10) & (F.col("bucket") < 20) & F.col("rating").isNotNull())
    joined = val.join(sums, "user_id", "left").select(
        "rating", F.coalesce("s", F.lit(0.0)).alias("s"), F.coalesce("c", F.lit(0)).alias("c"))
    sq = []
    for r in cands:
        p = F.try_divide(F.col("s"), F.col("c") + F.lit(float(r["reg_param"])))
        sq.append(F.avg((F.col("rating") - p) * (F.col("rating") - p)).alias(f"mse_{r['grid_pos']}"))
    agg = joined.agg(F.count(F.lit(1)).alias("val_n"), *sq)
    stacked = agg.select("val_n", F.explode(F.array(*[
        F.struct(F.lit(int(r["grid_pos"])).alias("grid_pos"), F.col(f"mse_{r['grid_pos']}").alias("val_mse"))
        for r in cands])).alias("x")).select("val_n", "x.grid_pos", "x.val_mse")
    scores = grid.join(stacked, "grid_pos").select("grid_pos", "rank", "reg_param", "max_iter",
                                                   "val_n", "val_mse")
    return M.mark_best(scores).select("grid_pos", "rank", "reg_param", "max_iter", "val_n", "val_mse",
                                      "is_best").orderBy("grid_pos")


def stand_in_factors(ids: DataFrame, id_col: str, dims: int = 4) -> DataFrame:
    """Deterministic factors from an id's 28-bit key: ((k >> 7i) & 127) / 127 - 0.5."""
    k = md5_key28(F.col(id_col))
    vals = [F.shiftright(k, 7 * i).bitwiseAND(127).cast("double") / 127.0 - 0.5 for i in range(dims)]
    return ids.select(F.col(id_col).alias("id"), F.array(*vals).alias("features"))


def predict_fixed_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Dot products of stored listener and song factors for held-out pairs;
    pairs with an unknown listener or song are omitted."""
    train = inputs.train_plays(spark, folder)
    users = stand_in_factors(train.select("user_id").distinct(), "user_id")
    items = stand_in_factors(train.select("item_id").distinct(), "item_id")
    test = inputs.test_plays(spark, folder).select("user_id", "item_id")
    return CF.predict_from_factors(test, users, items, "user_id", "item_id").select(
        "user_id", "item_id", "prediction")
