"""Id encoding and catalogue id translation.

* Hash keys: 28-bit md5 keys, stable but not collision-free
  (:func:`hash_key_collisions` finds the ids that would be merged).
* Dense dictionary: keys 0..n-1 per kind, collision-free and small enough
  for ALS's ``int`` ids. A key is the id's position in a parallel sort, so no
  task numbers more than its own range of ids.
  The dictionary is saved and reused, never extended from test data.
* Translation: "first matching line" lookups (song to track and back) as a
  grouped ``min_by`` on the file position, then one left join for the whole
  column, instead of one lookup per id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import md5_key28
from .quality import with_global_position


def ids_by_kind(df: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Distinct (kind, id) rows, e.g. ``{'user': 'user_id', 'item': 'item_id'}``.

    One pass over ``df``: each row yields one (kind, id) per kind.
    """
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(col).alias("id")) for kind, col in kinds.items()])
    out = df.select(F.inline(pairs))
    return out.where(F.col("id").isNotNull()).distinct()


def hash_keys(ids: DataFrame, id_col: str = "id", key_col: str = "key") -> DataFrame:
    return ids.withColumn(key_col, md5_key28(F.col(id_col)))


def hash_key_collisions(ids: DataFrame) -> DataFrame:
    """(kind, key) held by two or more distinct ids: kind, key, n_ids, ids (sorted)."""
    keyed = hash_keys(ids)
    return (keyed.groupBy("kind", "key")
            .agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("n_ids") >= 2))


def build_dictionary(ids: DataFrame) -> DataFrame:
    """Dense keys for distinct (kind, id) rows: kind, id, key (0..n-1 per kind, in the ids' order)."""
    placed = with_global_position(ids.select("kind", "id").distinct(), ["kind", "id"])
    first = placed.groupBy("kind").agg(F.min("position").alias("__first"))
    return (placed.join(F.broadcast(first), "kind")
            .select("kind", "id", (F.col("position") - F.col("__first")).cast("int").alias("key")))


def save_dictionary(dictionary: DataFrame, path: str) -> DataFrame:
    """Write the dictionary (partitioned by kind) and return it read back."""
    dictionary.write.mode("overwrite").partitionBy("kind").parquet(path)
    return load_dictionary(dictionary.sparkSession, path)


def load_dictionary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("kind", "id", "key")


def apply_dictionary(df: DataFrame, dictionary: DataFrame, kind: str, id_col: str,
                     key_col: str) -> DataFrame:
    """Adds ``key_col``: the id's key of that kind, NULL for ids not in it."""
    d = (dictionary.where(F.col("kind") == kind)
         .select(F.col("id").alias("__did"), F.col("key").alias(key_col)))
    return df.join(d, df[id_col] == d["__did"], "left").drop("__did")


def encode_pairs(df: DataFrame, dictionary: DataFrame, user_col: str = "user_id",
                 item_col: str = "item_id") -> DataFrame:
    """Adds user_key and item_key from the dictionary (NULL when unseen)."""
    out = apply_dictionary(df, dictionary, "user", user_col, "user_key")
    return apply_dictionary(out, dictionary, "item", item_col, "item_key")


def first_match(mapping: DataFrame, from_col: str, to_col: str, order_col: str = "line_no") -> DataFrame:
    """One row per ``from_col`` value: the ``to_col`` of its first line."""
    return (mapping.groupBy(from_col)
            .agg(F.min_by(F.col(to_col), F.struct(F.col(order_col), F.col(to_col))).alias(to_col)))


def translate(df: DataFrame, mapping: DataFrame, id_col: str, from_col: str, to_col: str,
              order_col: str = "line_no", out_col: str | None = None) -> DataFrame:
    """Adds ``out_col`` (default ``to_col``): the translation of ``id_col`` by the
    mapping's first matching line, NULL when none matches (the row is kept)."""
    out_col = out_col or to_col
    first = first_match(mapping, from_col, to_col, order_col).select(
        F.col(from_col).alias("__from"), F.col(to_col).alias(out_col))
    return df.join(first, df[id_col] == first["__from"], "left").drop("__from")


def map_conflicts(mapping: DataFrame, key_col: str = "track_id", value_col: str = "song_id",
                  order_col: str = "line_no") -> DataFrame:
    """Keys listed with two or more distinct values, with the first-match value."""
    return (mapping.groupBy(key_col)
            .agg(F.count_distinct(value_col).alias("n_songs"),
                 F.array_sort(F.collect_set(value_col)).alias("song_ids"),
                 F.min_by(F.col(value_col), F.struct(F.col(order_col), F.col(value_col))).alias("first_song_id"))
            .where(F.col("n_songs") >= 2))


def unmapped(catalogue: DataFrame, mapping: DataFrame, id_col: str = "song_id",
             map_col: Sequence[str] | str = "song_id") -> DataFrame:
    """Catalogue rows whose id matches no mapping line exactly."""
    keys = mapping.select(F.col(map_col).alias("__m")).distinct()
    return catalogue.join(keys, catalogue[id_col] == keys["__m"], "left_anti")
