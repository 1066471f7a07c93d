"""Bounded samples of documents for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(docs: DataFrame, size: int, id_col: str = "doc_id") -> DataFrame:
    """Up to ``size`` documents, the same ones each time: those whose ids have the lowest hashes.

    Only ids are ranked; the texts are read for the chosen rows alone. All rows
    of a chosen id are in the sample.
    """
    chosen = docs.select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(size)
    return docs.join(F.broadcast(chosen), id_col, "left_semi")


def may_learn_from(id_col: str = "doc_id"):
    """False for the quarter of documents whose labels are kept for testing."""
    return F.crc32(F.col(id_col).cast("string")) % 4 != 2
