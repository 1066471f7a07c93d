"""Token ids of whole texts, and caches for their space-delimited words.

Byte-level tokenizers split a text before they merge bytes, and a space that
follows or precedes a visible character always starts a new piece. A word with
the space before it therefore has the same ids wherever it stands, and can be
looked up. Only texts with longer runs of white space are cut
more carefully, with a pattern that leaves such runs whole.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable

# A space between two white-space characters (or at the end after one) belongs
# to the run around it, so the text can't be cut there.
_INSIDE_RUN = re.compile(r" (?!\S)(?<=\s )")
_SAFE_CUT = re.compile(r"(?<=\S)(?= )|(?= \S)")

MAX_WORD = 100

# How byte-level tokenizers split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Up to here characters have the same classes in every version of Unicode.
_NOT_LATIN = re.compile("[^\0-\u024f]")


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in kept]
    return {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(moved)}


def split_words(text: str) -> list[str]:
    """Cut a text into parts whose ids don't depend on each other; joined, they are the text."""
    if _INSIDE_RUN.search(text):
        return [part for part in _SAFE_CUT.split(text) if part]
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


class WordCache(dict):
    """Remembers ``encode(word)`` for the words used last, between ``size`` and twice as many.

    Words longer than MAX_WORD are encoded each time.
    """

    def __init__(self, encode: Callable[[str], object], size: int = 200_000):
        super().__init__()
        self.encode = encode
        self.size = size
        self.older: dict = {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.encode(word)
        if len(word) <= MAX_WORD:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[word] = value
        return value


class TextEncoder:
    """Encodes texts with a byte-level ``tokenizers`` file, as its library does.

    ``ids`` returns the ids as little-endian unsigned 32-bit integers. Merging
    is left to ``tiktoken``, which takes half the time and needs the file's
    ids to rise in the order of its merges. The file's own library splits texts
    of other than Latin scripts, and encodes those that hold a special token's string.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        model = json.loads(tokenizer_json)["model"]
        merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the tokenizer's ids don't follow the order of its merges")
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["vocab"].items() if token not in self.special}
        self.merger, self.piece_merger = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
            for name, pattern in (("texts", SPLIT_PATTERN), ("pieces", "(?s).+")))

    def ids(self, text: str) -> bytes:
        if any(mark in text for mark in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif _NOT_LATIN.search(text):
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ids = [i for _, (start, end) in pieces for i in self.piece_merger.encode_ordinary(text[start:end])]
        else:
            ids = self.merger.encode_ordinary(text)
        return array("I", ids).tobytes()


_kept: dict = {}


def kept_for_tasks(key: object, make: Callable[[], object]):
    """What ``make`` returned when the process first asked for this key.

    It outlives single tasks, so that they share a cache. Asking for another key
    drops it: a worker that goes on to another stage holds that stage's cache only.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The process's encoder for a tokenizer."""
    return kept_for_tasks(("encoder", tokenizer_json), lambda: TextEncoder(tokenizer_json))
