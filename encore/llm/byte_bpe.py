"""Byte-level BPE encoding in linear time, and decoding, from a file of token ranks.

A sequence of tokens is what the merges produce exactly if every two
neighbours are what the merges make of those two tokens' bytes. So the encoder
walks through a piece taking the longest token first, checks only whether each
token may follow the one before it (an answer that it remembers), and steps
back where none may. No position is left twice, so the time is linear in the
piece's length. All tokens that start at a position come from one pass of an
Aho-Corasick automaton, which reads bytes as Latin-1 characters.
"""

from __future__ import annotations

import base64
import functools
import struct

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from .texts import map_texts
from .words import SPLIT_PATTERN, WordCache, split_words


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class BytePairEncoder:
    """Encodes texts by token ranks; a lower rank merges first, and the rank is the id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        self.last_merge = functools.cache(self._last_merge)
        self.may_follow = functools.lru_cache(maxsize=300_000)(self._may_follow)
        self.words = WordCache(self._encode_word)

    def _last_merge(self, token: int) -> tuple[int, ...]:
        """The two tokens merged last into this one; () for one byte; one entry if merges never make it."""
        parts = [bytes([byte]) for byte in self.tokens[token]]
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, token) for a, b in zip(parts, parts[1:])]
            at = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[at] >= token:
                return (token,)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return tuple(self.ranks[part] for part in parts) if len(parts) == 2 else ()

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' bytes gives these two tokens again.

        Goes back in time from the finished tokens, always undoing the later
        merge, and looks for a merge across their border that would have come
        before the border's symbols were used up.
        """
        if len(self.last_merge(right)) == 1:
            return False
        used_up = len(self.tokens) + 1
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], used_up) < used_up:
                return False
            if left > right and self.last_merge(left):
                used_up, left = left, self.last_merge(left)[1]
            elif self.last_merge(right):
                used_up, right = right + 1, self.last_merge(right)[0]
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        starting: list[list[tuple[int, int]]] = [[] for _ in piece]
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            starting[end + 1 - token[1]].append(token)
        closed = bytearray(len(piece) + 1)
        path: list[tuple[int, int]] = []
        at = 0
        while at < len(piece):
            choices = starting[at]
            while choices:
                token, size = choices.pop()
                if not closed[at + size] and (self.may_follow(path[-1][0], token) if path
                                              else len(self.last_merge(token)) != 1):
                    path.append((token, size))
                    at += size
                    break
            else:
                closed[at] = 1
                at -= path.pop()[1]
        return [token for token, _ in path]

    def _encode_word(self, word: str) -> bytes:
        ids = [i for piece in self.pattern.findall(word) for i in self.encode_piece(piece.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.words.__getitem__, split_words(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def byte_pair_encoder(data: bytes) -> BytePairEncoder:
    """The process's encoder for a file of ranks, whose caches outlive single tasks."""
    return BytePairEncoder(read_ranks(data))


def encode_and_decode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Each document's id, its token ``ids`` (little-endian unsigned 32-bit) and their ``decoded`` bytes.

    No special tokens are added or recognised. A null or empty text has no ids.
    Repeated rows are encoded each; other columns of ``docs`` are ignored.
    """
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def coder():
        encoder = byte_pair_encoder(shared.value)

        def code(text: str) -> tuple[bytes, bytes]:
            ids = encoder.encode(text)
            return ids, encoder.decode(ids)

        return code

    return map_texts(docs, coder, "ids binary, decoded binary", id_col, text_col)
