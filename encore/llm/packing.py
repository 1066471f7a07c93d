"""Pack tokenised documents into sequences of a fixed length with little padding.

Best-two-fit: a sequence is filled greedily, always with the longest document
that still fits. If a gap is left, the sequence's shortest document is taken
out again and replaced by the two unpacked documents that fill the larger gap
best, where two such documents fill it better.

Documents are dealt by hash into groups of a few thousand, and each group is
packed by one task; only a group's last sequences are left with larger gaps.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import id_and_text, slices
from .words import text_encoder

GROUP_SIZE = 4096


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Sequences, as lists of positions in ``lengths``, none longer than ``capacity``."""
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for at in reversed(range(len(lengths))):
        waiting[lengths[at]].append(at)
    counts = np.array([len(x) for x in waiting])
    sizes = np.arange(capacity + 1)

    def take(length: int) -> int:
        counts[length] -= 1
        return waiting[length].pop()

    sequences, left = [], len(lengths)
    while left:
        chosen: list[int] = []
        gap = capacity
        while gap and len(fitting := np.flatnonzero(counts[:gap + 1])):
            chosen.append(take(int(fitting[-1])))
            gap -= int(lengths[chosen[-1]])
        left -= len(chosen)
        if gap and left > 1:
            shortest = int(lengths[chosen[-1]])
            room = gap + shortest
            there = counts[:room + 1] > 0
            longest = np.maximum.accumulate(np.where(there, sizes[:room + 1], 0))
            first = np.flatnonzero(there)
            second = longest[room - first]
            alone = (second == first) & (counts[first] < 2)
            second[alone] = longest[np.maximum(first[alone] - 1, 0)]
            total = np.where(second > 0, first + second, 0)
            best = int(total.argmax()) if len(total) else 0
            if len(total) and total[best] > shortest:
                waiting[shortest].append(chosen.pop())
                counts[shortest] += 1
                chosen += [take(int(first[best])), take(int(second[best]))]
                left -= 1
        sequences.append(chosen)
    return sequences


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text", group_size: int = GROUP_SIZE) -> DataFrame:
    """Every document's ids and ``end_id``, placed in sequences of at most ``capacity`` ids.

    Returns per piece: the id, piece (from 0), start (the document's ids before
    it), length, ids (little-endian unsigned 32-bit), sequence_id, and offset
    (the piece's place there, without gaps). Only documents longer than
    ``capacity`` are cut: the first piece has what is left over, the others are
    full. A null or empty text is the end id alone. Repeated rows are packed
    each; an empty table gives no rows.
    """
    texts = id_and_text(docs, id_col, text_col)
    kind = texts.schema[id_col].dataType.simpleString()
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    groups = max(1, -(-docs.count() // group_size))
    end = struct.pack("<I", end_id)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(shared.value)
        width = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4"
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch[id_col], batch["text"]):
                ids = np.frombuffer(encoder.ids(text) + end, "<u4").astype(width)
                starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                rows += [(doc_id, piece, start, stop - start, ids[start:stop].tobytes())
                         for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
            yield pd.DataFrame(rows, columns=[id_col, "piece", "start", "length", "ids"])

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values([id_col, "piece"], kind="stable", ignore_index=True)
        sequences = best_two_fit(group["length"].to_numpy(), capacity)
        order = [at for sequence in sequences for at in sequence]
        placed = group.iloc[order].reset_index(drop=True)
        number = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
        placed["sequence_id"] = (int(key[0]) << 32) + number
        placed["offset"] = placed.groupby(number)["length"].cumsum() - placed["length"]
        placed["ids"] = [np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4").tobytes()
                         for ids, n in zip(placed["ids"], placed["length"])]
        return placed[[id_col, "piece", "start", "length", "ids", "sequence_id", "offset"]]

    pieces = texts.mapInPandas(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")
    group = F.pmod(F.xxhash64(id_col, "piece"), F.lit(groups))
    return pieces.groupBy(group.alias("group")).applyInPandas(
        pack, f"`{id_col}` {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long")
