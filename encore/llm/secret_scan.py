"""Find credentials in texts: fixed patterns, and a small character network for the rest.

Three patterns find assignments of a password or key, cloud access keys and
long hexadecimal strings. Every other long run of key characters is a candidate.
A convolutional network reads each candidate in overlapping windows, with the
characters before and after them, and adds the candidate where the highest calibrated
probability reaches a threshold. The network is trained on the patterns' findings against
the other candidates that don't look like keys. Half of the time the text before a value is
taken from another candidate, so that the network learns what such values look like
and not only what introduces them. The threshold is set on findings without their own
introduction, because the patterns already find those that have one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .texts import map_texts, slices

KINDS = ["assign", "access", "hex", "learned"]

_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
_DIGIT = re.compile(r"[0-9]")
_UNBROKEN = re.compile(r"[A-Za-z0-9]{12,}")
_ONE_KIND = re.compile(r"[a-z]+|[A-Z]+|[0-9]+")

BEFORE, VALUE, AFTER = 24, 40, 12  # characters that the network reads before a window, of the candidate, and after that
STEP = 20  # characters from one window of a candidate to the next
TRAINING_FINDINGS = 4_000  # of either label
RECALL = 0.98
USUAL_THRESHOLD = 0.5


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns' findings; those of one kind don't overlap."""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def candidate_spans(text: str, secrets: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Runs of at least 12 key characters that overlap none of the secrets, which are in order."""
    starts = [start for start, _, _ in secrets]
    furthest = list(accumulate((end for _, end, _ in secrets), max, initial=0))
    runs = (m.span() for m in _CANDIDATE.finditer(text))
    return [(start, end) for start, end in runs if furthest[bisect_left(starts, end)] <= start]


def looks_like_key(value: str) -> bool:
    """Whether letters and digits are mixed as in random keys: they change kind at every fourth character or more often."""
    return any(_DIGIT.search(run) and 4 * len(_ONE_KIND.findall(run)) > len(run) for run in _UNBROKEN.findall(value))


def character_windows(text: str, spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the characters in and around each window of the spans, and the position of each window's span.

    A window has up to VALUE characters of its span; together they cover all of
    it, and one starts at every long run of letters and digits. Code 0 is
    padding, 1 any non-ASCII character.
    """
    windows = [(start, min(start + VALUE, end), at) for at, (begin, end) in enumerate(spans)
               for start in sorted({*range(begin, max(begin + 1, end - VALUE + STEP), STEP),
                                    *(m.start() for m in _UNBROKEN.finditer(text, begin, end))})]
    start, stop, owner = np.array(windows, dtype=np.int64).reshape(-1, 3).T
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    padded = np.pad(np.where(codes > 127, 1, codes).astype(np.uint8), (BEFORE, VALUE + AFTER))
    read = padded[start[:, None] + np.arange(BEFORE + VALUE)]
    read[:, BEFORE:][np.arange(VALUE) >= (stop - start)[:, None]] = 0
    return np.hstack([read, padded[BEFORE + stop[:, None] + np.arange(AFTER)]]), owner


@dataclass
class CharacterNetwork:
    """Embedding, one convolution, pooling and a logistic output, with its calibration and threshold."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = USUAL_THRESHOLD

    WIDTH = 5

    @classmethod
    def new(cls, seed: int = 0, size: int = 8, filters: int = 16) -> CharacterNetwork:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.3, (128, size)), rng.normal(0, 0.2, (cls.WIDTH * size, filters)),
                   np.zeros(filters), rng.normal(0, 0.1, 2 * filters + 1))

    def _layers(self, codes: np.ndarray) -> tuple:
        characters = self.embedding[codes]
        patches = np.lib.stride_tricks.sliding_window_view(characters, self.WIDTH, axis=1)
        patches = patches.transpose(0, 1, 3, 2).reshape(len(codes), -1, self.filters.shape[0])
        hidden = np.maximum(patches @ self.filters + self.bias, 0)
        strongest = hidden.argmax(axis=1)
        pooled = np.hstack([np.take_along_axis(hidden, strongest[:, None], 1)[:, 0], hidden[:, BEFORE:BEFORE + VALUE].mean(axis=1),
                            np.ones((len(codes), 1))])
        return patches, hidden, strongest, pooled

    def logits(self, codes: np.ndarray) -> np.ndarray:
        return self._layers(codes)[3] @ self.output

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probabilities that the candidates are secrets."""
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(codes) + self.shift, -50, 50)))

    def gradients(self, codes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """Of the weighted log loss, for embedding, filters, bias and output."""
        patches, hidden, strongest, pooled = self._layers(codes)
        error = (1 / (1 + np.exp(-np.clip(pooled @ self.output, -50, 50))) - labels) * weights / len(labels)
        n = len(self.bias)
        to_hidden = np.zeros_like(hidden)
        to_hidden[:, BEFORE:BEFORE + VALUE] = (error[:, None] * self.output[n:2 * n])[:, None] / VALUE
        rows = np.arange(len(codes))[:, None]
        to_hidden[rows, strongest, np.arange(n)] += error[:, None] * self.output[:n]
        to_hidden *= hidden > 0
        to_patches = (to_hidden @ self.filters.T).reshape(*hidden.shape[:2], self.WIDTH, -1)
        to_embedding = np.zeros_like(self.embedding)
        for k in range(self.WIDTH):
            np.add.at(to_embedding, codes[:, k:k + hidden.shape[1]], to_patches[:, :, k])
        return [to_embedding, np.einsum("nlp,nlf->pf", patches, to_hidden, optimize=True),
                to_hidden.sum(axis=(0, 1)), pooled.T @ error]


def train_network(codes: np.ndarray, labels: np.ndarray, recall: float = RECALL, epochs: int = 12,
                  seed: int = 0) -> CharacterNetwork | None:
    """Fit on four fifths of labelled findings; calibrate and set the threshold on the last fifth.

    The threshold is one half, or higher if held-out candidates that are no secrets
    reach that, but never so high that more than 1 - ``recall`` of the held-out secrets
    are lost when other candidates' text stands before them. None if either label
    has under ten findings.
    """
    if min((labels == 1).sum(), (labels == 0).sum()) < 10:
        return None
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held = np.concatenate([order[labels[order] == label][::5] for label in (0, 1)])
    used = np.setdiff1d(order, held)

    def introduced_by_others(rows: np.ndarray, chosen: np.ndarray, among: np.ndarray) -> np.ndarray:
        shown = codes[rows]
        shown[chosen, :BEFORE] = codes[rng.choice(among[labels[among] == 0], chosen.sum()), :BEFORE]
        return shown

    network = CharacterNetwork.new(seed)
    balance = np.where(labels == 1, 0.5 / labels[used].mean(), 0.5 / (1 - labels[used].mean()))
    parameters = [network.embedding, network.filters, network.bias, network.output]
    first, second, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    for _ in range(max(epochs, 3000 // len(used))):
        for batch in np.array_split(rng.permutation(used), -(-len(used) // 64)):
            shown = introduced_by_others(batch, rng.random(len(batch)) < 0.5, used)
            step += 1
            for p, g, m, v in zip(parameters, network.gradients(shown, labels[batch], balance[batch]), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.005 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    truth = labels[held]
    tested = introduced_by_others(held, truth == 1, held)
    scores = network.logits(tested)
    for _ in range(500):  # a logistic fit of the label on the score, drawn towards no change
        error = 1 / (1 + np.exp(-np.clip(network.scale * scores + network.shift, -50, 50))) - truth
        network.scale -= 0.05 * ((error * scores).mean() + 0.01 * (network.scale - 1))
        network.shift -= 0.05 * (error.mean() + 0.01 * network.shift)
    chances = network.probabilities(tested)
    secrets, others = np.sort(chances[truth == 1]), chances[truth == 0]
    keeps_recall = float(secrets[int((1 - recall) * len(secrets))])
    network.threshold = min(keeps_recall, max(USUAL_THRESHOLD, float(others.max()) + 1e-6))
    return network


def labelled_windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of a text's candidates that don't look like secrets, and of the patterns' findings."""
    secrets = pattern_spans(text)
    others = [(a, b) for a, b in candidate_spans(text, secrets) if not looks_like_key(text[a:b])]
    # An assignment's value is what follows its separator.
    values = [(_ASSIGN.match(text, a).start(2) if kind == "assign" else a, b) for a, b, kind in secrets]
    return character_windows(text, others)[0], character_windows(text, values)[0]


def labelled_findings(docs: DataFrame, text_col: str = "text", findings: int = TRAINING_FINDINGS) -> tuple:
    """Character codes and labels of up to ``findings`` distinct findings of each label in all documents.

    Those with the lowest hashes are chosen; each task returns no more than that many.
    """
    width = BEFORE + VALUE + AFTER
    factors = np.random.default_rng(0).integers(1, 1 << 63, width, dtype=np.uint64) | np.uint64(1)

    def hashes_of(codes: np.ndarray) -> np.ndarray:
        return (codes @ factors >> np.uint64(1)).astype(np.int64)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chosen = [np.empty((0, width), np.uint8)] * 2
        for batch in slices(batches):
            found = [labelled_windows(text) for text in batch["text"]]
            for label in (0, 1):
                codes = np.concatenate([chosen[label], *[windows[label] for windows in found]])
                first = np.unique(hashes_of(codes), return_index=True)[1]
                chosen[label] = codes[first[:findings]]
        for label, codes in enumerate(chosen):
            yield pd.DataFrame({"label": label, "hash": hashes_of(codes), "window": [c.tobytes() for c in codes]})

    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"))
    found = stored(texts.mapInPandas(find, "label int, hash long, window binary").distinct(), "findings")
    rows = [r for label in (1, 0) for r in found.where(F.col("label") == label).orderBy("hash", "window").limit(findings).collect()]
    codes = np.frombuffer(b"".join(bytes(r["window"]) for r in rows), np.uint8).reshape(-1, width)
    return codes, np.array([r["label"] for r in rows], dtype=float)


def secret_scanner(network: CharacterNetwork | None) -> Callable[[str], list[tuple[int, int, str]]]:
    """A function from a text to its secrets: (start, end, kind), in order."""

    def scan(text: str) -> list[tuple[int, int, str]]:
        spans = pattern_spans(text)
        others = candidate_spans(text, spans) if network else []
        if others:
            codes, owner = character_windows(text, others)
            chances = np.concatenate([network.probabilities(codes[i:i + 256]) for i in range(0, len(codes), 256)])
            spans += [(*others[i], "learned") for i in np.unique(owner[chances >= network.threshold])]
            spans.sort(key=lambda span: (span[0], KINDS.index(span[2])))
        return spans

    return scan


def find_secrets(docs: DataFrame, network: CharacterNetwork | None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Each document's id and its ``spans``: kind, start and end (code points, end exclusive), in order.

    The patterns' findings are always there. The network adds candidates of
    kind ``learned`` that overlap none of them. Null and empty texts have no
    spans; repeated rows are scanned each; other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def scanner():
        scan = secret_scanner(shared.value)
        return lambda text: ([{"kind": kind, "start": start, "end": end} for start, end, kind in scan(text)],)

    return map_texts(docs, scanner, "spans array<struct<kind:string,start:int,end:int>>", id_col, text_col)


def redact(text: str, spans: list[tuple[int, int]], mark: str = "[REDACTED]") -> str:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    parts, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, network: CharacterNetwork | None, text_col: str = "text") -> DataFrame:
    """The documents with every secret in their text replaced, and null texts kept as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        scan = secret_scanner(shared.value)
        return pd.Series([None if text is None else redact(text, [(a, b) for a, b, _ in scan(text)])
                          for text in texts.astype(object).where(texts.notna(), None)], dtype=object)

    return docs.withColumn(text_col, clean(text_col))
