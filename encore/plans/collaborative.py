"""ALS jobs: fit, score, tune, recommend, save and reload, and the hybrid
comparison with content-enhanced training.

Ratings are normalised within their split; rows without a rating are not
used for fitting. Ids are encoded with a dense dictionary built from the
training ratings and saved beside the model, and test ids are encoded with
that same dictionary (never extended), so unseen ids get no key and drop out
of scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import collaborative as CF
from ..operators import content as C
from ..operators import ids as I
from ..operators import metrics as M
from ..operators import ratings as R
from ..operators import splits as S
from ..operators.intervals import error_intervals
from ..session import run_folder, stored
from ..sources import play_log as P
from ..sources import tables
from . import inputs
from .ratings import rated_play_files

KINDS = {"user": "user_id", "item": "item_id"}
RANK, REG, ITERS, SEED = 8, 1.0, 10, CF.DEFAULT_SEED


def train_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rated training rows: user_id, item_id, plays, rating."""
    return inputs.rated(inputs.ratings(spark, folder, P.TRAIN))


def test_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows rated within the test split (rating may be NULL)."""
    return inputs.ratings(spark, folder, P.TEST)


def dictionary_for(ratings: DataFrame, path: str) -> DataFrame:
    """Dense id keys for the listeners and songs of ``ratings``, saved at ``path``."""
    return I.save_dictionary(I.build_dictionary(I.ids_by_kind(ratings, KINDS)), path)


def encoded(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Adds user_key and item_key; rows with an id outside the dictionary are dropped."""
    out = I.encode_pairs(df, dictionary)
    return out.where(F.col("user_key").isNotNull() & F.col("item_key").isNotNull())


def fit_on(ratings: DataFrame, work: str, rank: int = RANK, reg: float = REG, iters: int = ITERS,
           seed: int = SEED):
    """(model, dictionary) fitted on ``ratings``; the dictionary is saved under ``work``.

    The ratings are persisted while the dictionary is built and the model
    fitted (both read them); the model's factors and the saved dictionary do
    not depend on them afterwards.
    """
    ratings = ratings.select("user_id", "item_id", "rating").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dictionary = dictionary_for(ratings, f"{work}/dictionary")
        model = CF.fit_als(encoded(ratings, dictionary), rank, reg, iters, seed)
    finally:
        ratings.unpersist()
    return model, dictionary


def factors_by_id(model, dictionary: DataFrame) -> DataFrame:
    """side ('user' / 'item'), id, factor for every id the model has a factor for."""
    return named_factors(*CF.factor_tables(model), dictionary)


def named_factors(users: DataFrame, items: DataFrame, dictionary: DataFrame) -> DataFrame:
    """side ('user' / 'item'), id, factor, from tables of keys and features."""
    parts = []
    for side, table in (("user", users), ("item", items)):
        d = dictionary.where(F.col("kind") == side).select("id", F.col("key").alias("__k"))
        parts.append(table.join(d, table["id"] == d["__k"])
                     .select(F.lit(side).alias("side"), d["id"], F.col("features").alias("factor")))
    return parts[0].unionByName(parts[1])


def als_fit(spark: SparkSession, folder: str) -> DataFrame:
    """ALS (rank 8, lambda 1, 10 iterations, seed 12345) on training ratings: the factors."""
    model, dictionary = fit_on(train_ratings(spark, folder), run_folder(spark, "als-fit"))
    return factors_by_id(model, dictionary)


def als_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out lines scored by the fitted model; unseen listeners or songs omitted."""
    model, dictionary = fit_on(train_ratings(spark, folder), run_folder(spark, "als-predict"))
    pairs = encoded(test_ratings(spark, folder), dictionary)
    return CF.predict(model, pairs).select("user_id", "item_id", "rating", "prediction")


def als_model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the model over an earlier one at the same path, reload it, and
    score the same held-out pairs with both."""
    work = run_folder(spark, "als-roundtrip")
    train = stored(train_ratings(spark, folder).select("user_id", "item_id", "rating"), "ratings")
    dictionary = dictionary_for(train, f"{work}/dictionary")
    keyed = stored(encoded(train, dictionary).select("user_key", "item_key", "rating"), "keyed-ratings")
    path = f"{work}/model"
    CF.save_model(CF.fit_als(keyed, rank=2, reg_param=REG, max_iter=1, seed=SEED), path)
    model = CF.fit_als(keyed, RANK, REG, ITERS, SEED)
    CF.save_model(model, path)
    pairs = encoded(inputs.test_plays(spark, folder).select("user_id", "item_id").distinct(), dictionary)
    before = CF.predict(model, pairs, prediction_col="before")
    return CF.predict(CF.load_model(path), before, prediction_col="after").select("user_id", "item_id", "before", "after")


def grid_rows(spark: SparkSession, folder: str) -> list[dict]:
    """The candidate grid (a small fixed table) as a list of rows."""
    return [r.asDict() for r in tables.tuning_grid(spark, folder).orderBy("grid_pos").collect()]


def tune(ratings: DataFrame, grid: list[dict], work: str):
    """Grid search on training ratings: (scores, best model, dictionary).

    The ids are encoded once for all candidates, and only keys and ratings are kept for the fits.
    """
    rated = S.with_bucket(ratings).select("user_id", "item_id", "rating", "bucket").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dictionary = dictionary_for(rated, f"{work}/dictionary")
        keyed = stored(encoded(rated, dictionary).select("user_key", "item_key", "rating", "bucket"), "keyed-ratings")
    finally:
        rated.unpersist()
    parts = (keyed.where(part).drop("bucket") for part in ("bucket >= 10", "bucket < 10"))
    scores, models = CF.grid_search(*parts, grid, SEED)
    return scores, next(iter(models.values()), None), dictionary


def als_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Validation error of one ALS model per grid candidate, and the winner."""
    scores, _, _ = tune(train_ratings(spark, folder), grid_rows(spark, folder), run_folder(spark, "als-grid"))
    return scores.select("grid_pos", "rank", "reg_param", "max_iter", "val_n", "val_mse",
                         "is_best").orderBy("grid_pos")


def recommend_top_songs(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` songs with the highest predicted rating for every training listener."""
    model, dictionary = fit_on(train_ratings(spark, folder), run_folder(spark, "als-recommend"))
    recs = CF.recommend_top(model, k)
    users = dictionary.where(F.col("kind") == "user").select(F.col("id").alias("user_id"),
                                                             F.col("key").alias("user_key"))
    items = dictionary.where(F.col("kind") == "item").select(F.col("id").alias("item_id"),
                                                             F.col("key").alias("item_key"))
    # Keys are numbered in the order of ids, so that equal predictions go by song id.
    return recs.join(users, "user_key").join(items, "item_key").select("user_id", "position", "item_id", "prediction")


def collaborative_filter_run(spark: SparkSession, folder: str, model_path: str | None = None
                             ) -> tuple[DataFrame, DataFrame]:
    """The collaborative filtering pipeline.

    Prepares train and test ratings, encodes ids with a saved dictionary,
    tunes ALS over the grid on the training part (validation: the 10% hash
    sample), saves the best model to ``model_path`` (replacing any earlier
    one), reloads it, checks it predicts the same, and scores it on test.
    Returns (metrics row, per-split rating counts).
    """
    work = run_folder(spark, "collaborative")
    model_path = model_path or f"{work}/best-model"
    train = train_ratings(spark, folder)
    test = inputs.rated(test_ratings(spark, folder))
    counts = (R.rating_stats(train).withColumn("split", F.lit("train"))
              .unionByName(R.rating_stats(test).withColumn("split", F.lit("test"))))
    counts.write.mode("overwrite").parquet(f"{work}/split_counts")
    scores, best, dictionary = tune(train, grid_rows(spark, folder), work)
    loaded = saved_and_reloaded(best, model_path)
    scored = CF.predict(loaded, encoded(test, dictionary))
    best_row = scores.where("is_best").first()
    metrics = M.error_metrics(scored, "rating", "prediction")
    out = metrics.select(F.lit(best_row["grid_pos"]).cast("int").alias("best_grid_pos"),
                         F.lit(best_row["val_mse"]).cast("double").alias("val_mse"),
                         "n", "mse", "rmse", "mae", "magnitude_mae")
    return out, spark.read.parquet(f"{work}/split_counts")


def saved_and_reloaded(model, path: str):
    """Save a tuned model, replacing any earlier one at ``path``, and return it as read from there."""
    if model is None:
        raise RuntimeError("no grid candidate produced a finite validation error")
    CF.save_model(model, path)
    loaded = CF.load_model(path)
    if not same_factors(model, loaded):
        raise RuntimeError("the reloaded model predicts differently from the saved one")
    return loaded


def train_from_play_files(spark: SparkSession, train_path: str, test_path: str, model_path: str | None = None,
                          reg_params: Sequence[float] = (1.0, 10.0, 5.0)) -> DataFrame:
    """Tune, test and save a model, from plain text play files alone.

    Each path names the files of one split. Ratings are normalised within their split, and listeners
    without plays are left out. One model per regularisation in ``reg_params`` learns from the
    training ratings outside the 10% validation sample; the one with the lowest validation
    error is saved to ``model_path``, reloaded and scored on the test ratings. One row: counts of
    both splits, the choice and its validation error, and the test errors.
    """
    work = run_folder(spark, "play-file-model")
    rated = stored(inputs.rated(rated_play_files(spark, train_path, test_path)), "ratings")
    splits = {split: rated.where(F.col("split") == split) for split in ("train", "test")}
    grid = [{"grid_pos": i, "rank": RANK, "reg_param": reg, "max_iter": ITERS} for i, reg in enumerate(reg_params)]
    scores, best, dictionary = tune(splits["train"], grid, work)
    loaded = saved_and_reloaded(best, model_path or f"{work}/best-model")
    errors = M.error_metrics(CF.predict(loaded, encoded(splits["test"], dictionary)), columns=("n", "mse", "rmse", "mae"))
    out = scores.where("is_best").select("reg_param", "val_n", "val_mse").crossJoin(errors)
    for split in ("test", "train"):
        counts = R.rating_stats(splits[split]).toDF(f"{split}_ratings", f"{split}_users", f"{split}_songs")
        out = counts.crossJoin(out)
    return out


def same_factors(model, other) -> bool:
    """True when both models hold identical factors, so they predict identically."""
    for a, b in ((model.userFactors, other.userFactors), (model.itemFactors, other.itemFactors)):
        if a.exceptAll(b).limit(1).count() or b.exceptAll(a).limit(1).count():
            return False
    return True


def collaborative_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Tune ALS over the grid, score the best model on test, and save it."""
    return collaborative_filter_run(spark, folder)[0]


def content_filled_pairs(train: DataFrame, test: DataFrame, clusters: DataFrame) -> DataFrame:
    """Each held-out pair filled from training rows only (first exact rating,
    else the listener's cluster mean); pairs with neither or no cluster are dropped."""
    train_c = C.append_cluster(train, clusters)
    pairs = C.mask_ratings(C.append_cluster(test.select("user_id", "item_id").distinct(), clusters))
    filled = C.content_fill(pairs, train_c, source_col=None)
    return (filled.where(F.col("rating").isNotNull() & F.col("cluster").isNotNull())
            .select("user_id", "item_id", "rating"))


def hybrid_predictions(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(training ratings, test ratings with the predictions of two models in columns named like them).

    'als' learns from the training ratings, 'content_enhanced' also from content-filled test
    pairs. Test ratings count if the training ratings have their listener and song.
    """
    work = run_folder(spark, "hybrid")
    train = stored(inputs.rated(inputs.prepared_ratings(spark, folder)), "train")
    test = stored(inputs.rated(test_ratings(spark, folder)), "test")
    filled = stored(content_filled_pairs(train, test, inputs.clusters(spark, folder)), "filled")
    base = train.select("user_id", "item_id", "rating")
    augmented = base.unionByName(filled)
    dictionary = dictionary_for(augmented, f"{work}/dictionary")
    known_users = train.select("user_id").distinct()
    known_items = train.select("item_id").distinct()
    scored = encoded(test.join(known_users, "user_id", "left_semi").join(known_items, "item_id", "left_semi"),
                     dictionary)
    for method, rows in (("als", base), ("content_enhanced", augmented)):
        model = CF.fit_als(encoded(rows, dictionary), RANK, REG, ITERS, SEED)
        scored = CF.predict(model, scored, prediction_col=method)
    return train, scored


def hybrid_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Plain ALS against ALS trained with content-filled test pairs added,
    both scored on the same held-out rows."""
    scored = stored(hybrid_predictions(spark, folder)[1].select("rating", "als", "content_enhanced"), "predictions")
    plain, enhanced = (M.error_metrics(scored, "rating", method, ("n", "rmse", "mae")).withColumn("method", F.lit(method))
                       for method in ("als", "content_enhanced"))
    return plain.unionByName(enhanced).select("method", "n", "rmse", "mae")


def method_error_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out errors of both models and of the listener's mean rating, with 95% intervals, to tell
    whether they differ by more than chance."""
    train, scored = hybrid_predictions(spark, folder)
    means = stored(train.groupBy("user_id").agg(F.avg("rating").alias("user_mean")), "listener-means")
    return error_intervals(scored.join(means, "user_id"), ("als", "content_enhanced", "user_mean"), baseline="als")


def als_fixed_start(spark: SparkSession, folder: str, rank: int = 4, reg_param: float = REG,
                    sweeps: int = 5) -> DataFrame:
    """ALS from md5-derived starting song factors for a fixed number of sweeps:
    a factor model that is the same on every run and cluster."""
    train = stored(train_ratings(spark, folder).select("user_id", "item_id", "rating"), "ratings")
    dictionary = dictionary_for(train, f"{run_folder(spark, 'als-fixed-start')}/dictionary")
    keyed = stored(encoded(train, dictionary).select("user_key", "item_key", "rating"), "keyed-ratings")
    songs = dictionary.where(F.col("kind") == "item").select("id", "key")
    start = CF.start_factors(songs, "id", rank).join(songs, "id").select(F.col("key").alias("id"), "features")
    users, items = CF.als_sweeps(keyed, start, rank, reg_param, sweeps, "user_key", "item_key")
    return named_factors(users, items, dictionary)


def recommendation_coverage(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """How much of the catalogue the top-``k`` ALS recommendations reach: one
    row of listeners served, distinct songs and stored clusters recommended,
    and their shares of the catalogue - a measure of popularity bias."""
    recs = recommend_top_songs(spark, folder, k)
    catalogue = tables.song_meta(spark, folder).select(F.col("song_id").alias("item_id")).distinct()
    clusters = (inputs.clusters(spark, folder).where(F.col("cluster").isNotNull())
                .select(F.col("song_id").alias("item_id"), "cluster").distinct())
    recs = recs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        served = recs.agg(F.count_distinct("user_id").alias("listeners"),
                          F.count_distinct("item_id").alias("songs")).first()
        songs = recs.select("item_id").distinct()
        known = songs.join(catalogue, "item_id", "left_semi").count()
        reached = songs.join(clusters, "item_id").agg(F.count_distinct("cluster")).first()[0]
    finally:
        recs.unpersist()
    n_catalogue = catalogue.count()
    n_clusters = clusters.agg(F.count_distinct("cluster")).first()[0]
    # A report of a few counts: each is one number, assembled into one row.
    row = (served["listeners"], served["songs"], known, n_catalogue,
           known / n_catalogue if n_catalogue else None, reached, n_clusters,
           reached / n_clusters if n_clusters else None)
    return spark.createDataFrame([row], "n_listeners bigint, n_songs bigint, "
                                        "n_catalogue_songs_recommended bigint, catalogue_songs bigint, "
                                        "song_coverage double, n_clusters bigint, stored_clusters bigint, "
                                        "cluster_coverage double")
