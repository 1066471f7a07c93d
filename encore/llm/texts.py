"""Run a function over whole texts in Spark's Python workers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the text of every document, a null text as the empty one; no other column."""
    return docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def slices(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The same rows in smaller batches, so that results made from long texts stay small.

    Between batches, Arrow returns the memory that it would keep for later.
    """
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows].reset_index(drop=True)
        pa.default_memory_pool().release_unused()


def map_texts(docs: DataFrame, rows_of: Callable[[], Callable[[str], Iterable]], schema: str,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, then the values that the function returns for its text.

    ``rows_of`` is called once per task and returns that function.
    """
    texts = id_and_text(docs, id_col, text_col)
    kind = texts.schema[id_col].dataType.simpleString()
    names = [id_col, *[part.split()[0] for part in schema.split(", ")]]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values_of = rows_of()
        for batch in slices(batches):
            columns = list(zip(*map(values_of, batch["text"]))) or [()] * (len(names) - 1)
            yield pd.DataFrame(dict(zip(names, [batch[id_col], *map(list, columns)])))

    return texts.mapInPandas(run, f"`{id_col}` {kind}, {schema}")
