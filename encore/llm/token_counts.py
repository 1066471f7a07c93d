"""Token counts of whole texts by a two-tier lookup on the map side.

A text is the sum of its words' token counts (see ``words``). The counts of the
corpus's most frequent words are broadcast as one compact table; a worker
encodes any other word itself and keeps the result in its own cache. Words are
never exchanged between tasks. What finds the frequent words is a bounded
summary of each task's words; summaries are merged a few dozen at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import map_texts
from .words import MAX_WORD, TextEncoder, WordCache, kept_for_tasks, split_words, text_encoder

FREQUENT_WORDS = 4096
_HELD = 300_000
_MERGED_AT_ONCE = 64


def frequent_words(docs: DataFrame, text_col: str = "text", size: int = FREQUENT_WORDS) -> list[str]:
    """About the ``size`` most frequent words of all texts, most frequent first.

    Each task counts every word it reads and hands on its ``size`` most
    frequent ones that occur more than once. An empty table has none.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(split_words(text))
                if len(counts) > _HELD:
                    counts = Counter(dict(counts.most_common(_HELD // 2)))
        top = [(w, n) for w, n in counts.most_common(size) if n > 1 and 0 < len(w) <= MAX_WORD]
        yield pd.DataFrame({"words": [[w for w, _ in top]], "counts": [[n for _, n in top]]})

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        counts: Counter = Counter()
        for words, found in zip(group["words"], group["counts"]):
            counts.update(dict(zip(words, found)))
        top = counts.most_common(size)
        return pd.DataFrame({"task": [group["task"].iloc[0]], "words": [[w for w, _ in top]],
                             "counts": [[n for _, n in top]]})

    summaries = (texts.mapInPandas(count, "words array<string>, counts array<long>")
                 .select(F.spark_partition_id().alias("task"), "words", "counts"))
    left = texts.rdd.getNumPartitions()
    while left > 1:
        left = -(-left // _MERGED_AT_ONCE)
        summaries = (summaries.withColumn("task", F.col("task") % left).groupBy("task")
                     .applyInPandas(merge, "task int, words array<string>, counts array<long>"))
    row = summaries.first()
    return list(row["words"]) if row else []


def _counter_of_rare_words(tokenizer_json: str) -> tuple[TextEncoder, WordCache]:
    encoder = TextEncoder(tokenizer_json)
    return encoder, WordCache(lambda word: len(encoder.ids(word)) // 4)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Each document's id, n_bytes (UTF-8) and n_tokens, as the ``tokenizers`` library counts them.

    Begin, end and other added tokens aren't counted; a special token's string
    inside a text counts as that token, which is the library's default. A null
    or empty text has 0 of both. Repeated rows are counted each; other columns
    of ``docs`` are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    encoder = text_encoder(tokenizer_json)
    lengths = {word: len(encoder.ids(word)) // 4 for word in frequent_words(docs, text_col, frequent)}
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, lengths))

    def counter():
        tokenizer, common = shared.value
        own, rare = kept_for_tasks(("counts", tokenizer), lambda: _counter_of_rare_words(tokenizer))

        def count(text: str) -> tuple[int, int]:
            size = len(text.encode())
            if any(mark in text for mark in own.special):
                return size, len(own.ids(text)) // 4
            return size, sum([common[w] if w in common else rare[w] for w in split_words(text)])

        return count

    return map_texts(docs, counter, "n_bytes long, n_tokens long", id_col, text_col)
