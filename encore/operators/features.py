"""Song feature vectors from track metadata.

The default features are the artist's hotness and familiarity, in that
order. Both belong to the artist, so the tracks of a song (and all songs of
an artist) share them. NaN and NULL both mean "missing"; a missing feature
becomes 0.0 before it enters a vector.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOTNESS = "artist_hotttnesss"
FAMILIARITY = "artist_familiarity"
DEFAULT_FEATURES = (HOTNESS, FAMILIARITY)


def zero_if_missing(c: Column) -> Column:
    """NULL and NaN become 0.0; other values are unchanged."""
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def is_missing(c: Column, is_double: bool) -> Column:
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def select_features(meta: DataFrame, features: Sequence[str] = DEFAULT_FEATURES,
                    id_col: str = "song_id") -> DataFrame:
    """The id and the chosen feature columns, values unchanged."""
    return meta.select(id_col, *features)


def fill_missing_features(df: DataFrame, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Replace NULL and NaN in the feature columns with 0.0."""
    return df.withColumns({f: zero_if_missing(F.col(f)) for f in features})


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no missing value (NULL, or NaN in a double column) in ``subset``
    (default: every column)."""
    cols = list(subset or df.columns)
    kinds = dict(df.dtypes)
    cond = None
    for c in cols:
        term = ~is_missing(F.col(c), kinds[c] in ("double", "float"))
        cond = term if cond is None else cond & term
    return df.where(cond) if cond is not None else df


def song_feature_rows(meta: DataFrame, features: Sequence[str] = DEFAULT_FEATURES,
                      id_col: str = "song_id", order_col: str = "track_id") -> DataFrame:
    """One row per song from its track with the smallest ``order_col``, features
    zero-filled, as separate columns (id_col, *features)."""
    picked = (meta.groupBy(id_col)
              .agg(F.min_by(F.struct(*[F.col(f) for f in features]), F.col(order_col)).alias("__v")))
    return picked.select(id_col, *[zero_if_missing(F.col(f"__v.{f}")).alias(f) for f in features])


def assemble_features(rows: DataFrame, features: Sequence[str] = DEFAULT_FEATURES,
                      id_col: str = "song_id", out_col: str = "features") -> DataFrame:
    """id_col and an array<double> of the feature columns, in order."""
    return rows.select(id_col, F.array(*[F.col(f).cast("double") for f in features]).alias(out_col))


def feature_vector_groups(meta: DataFrame, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """One row per distinct zero-filled vector with track, song and artist counts."""
    names = ["hotness", "familiarity"] if tuple(features) == DEFAULT_FEATURES else list(features)
    filled = meta.select(*[zero_if_missing(F.col(f)).alias(n) for f, n in zip(features, names)],
                         "song_id", "artist_id")
    return (filled.groupBy(*names)
            .agg(F.count(F.lit(1)).alias("n_tracks"),
                 F.count_distinct("song_id").alias("n_songs"),
                 F.count_distinct("artist_id").alias("n_artists")))
