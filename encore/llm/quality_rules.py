"""Decide by their lines whether texts are kept: a conditional random field tells content from boilerplate.

Each line has a few features; the field scores them and how the two labels
follow each other, and Viterbi decoding finds a text's likeliest sequence. A
text stays if enough of its words are in lines of content. Before that, plain limits
on length and repetition apply.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import may_learn_from, sample_rows
from .texts import map_texts
from .words import WordCache, kept_for_tasks

WINDOW = 5  # words
LEAST_WORDS = 10
MOST_REPEATED = 20  # per cent of words
LEAST_CONTENT = 0.5  # share of words
TRAINING_DOCUMENTS = 3_000
RUN = 40  # lines
FEATURES = ["any", "sentence end", "under five words", "no capitals only", "capitals only", "symbols", "bars",
            "repeated words", "earlier line", "long words", "digits"]
_SPACES = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in runs of five that the text has at least twice."""
    if len(words) <= WINDOW:
        return 0
    hashes = kept_for_tasks("word hashes", lambda: WordCache(xxhash.xxh3_64_intdigest))
    numbers = np.array([hashes[word] for word in words], dtype=np.uint64)
    count = len(words) - WINDOW + 1
    runs = np.zeros(count, dtype=np.uint64)
    for start in range(WINDOW):
        runs = (runs ^ numbers[start:start + count]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(31)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    found = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges = np.bincount(found, minlength=len(words) + 1) - np.bincount(found + WINDOW, minlength=len(words) + 1)
    return int(np.count_nonzero(np.cumsum(edges)))


def line_features(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """FEATURES (0 or 1) and the number of words of every line that has a word."""
    rows, sizes, seen = [], [], set()
    for line in lines:
        words = line.split()
        if not words:
            continue
        count = len(words)
        upper = line.isupper()
        rows.append((1, line.rstrip()[-1] in ".!?:;\"'", count < 5, not upper, upper,
                     sum(map(line.count, "#*$%&<>")) * 5 > count, line.count("|") * 5 > count,
                     len(set(words)) * 2 < count, line in seen, len(line) > 12 * count,
                     sum(word.isdigit() for word in words) * 3 > count))
        sizes.append(count)
        seen.add(line)
    return np.array(rows, dtype=float).reshape(-1, len(FEATURES)), np.array(sizes, dtype=float)


@dataclass
class LineField:
    """Weights of the features for the label content, against boilerplate, and of each label after another."""

    weights: np.ndarray
    follows: np.ndarray  # [earlier label, label]; label 1 is content

    def content(self, features: np.ndarray) -> np.ndarray:
        """The likeliest labels of a text's lines, 1 for content; ties go to content."""
        (stay, leave), (enter, remain) = ((float(x) for x in row) for row in self.follows)
        boilerplate, content, came = 0.0, 0.0, []
        for at, score in enumerate((features @ self.weights).tolist()):
            if at:
                to_boilerplate, to_content = content + enter > boilerplate + stay, content + remain >= boilerplate + leave
                came.append((to_boilerplate, to_content))
                boilerplate, content = (max(content + enter, boilerplate + stay),
                                        max(content + remain, boilerplate + leave))
            content += score
        labels = [content >= boilerplate]
        for step in reversed(came):
            labels.append(step[labels[-1]])
        return np.array(labels[::-1][:len(features)], dtype=bool)


def fit_field(texts: list[tuple[np.ndarray, np.ndarray]], steps: int = 150) -> LineField:
    """Fit to the features and labels of texts' lines.

    Climbs the likelihood, with expectations from the forward and backward
    sums over label sequences; texts of equal length are summed together.
    """
    field = LineField(np.zeros(len(FEATURES)), np.zeros((2, 2)))
    groups: dict[int, list] = {}
    for features, labels in texts:
        groups.setdefault(len(features), []).append((features, labels))
    blocks = [(np.stack([f for f, _ in group]), np.stack([labels for _, labels in group])) for group in groups.values()]
    lines = sum(f.shape[0] * f.shape[1] for f, _ in blocks)
    moved_w, moved_f = np.zeros_like(field.weights), np.zeros_like(field.follows)
    for _ in range(steps if lines else 0):
        slope_w, slope_f = -0.01 * field.weights * lines / 100, -0.01 * field.follows * lines / 100
        for features, labels in blocks:
            n, length, _ = features.shape
            score = np.zeros((n, length, 2))
            score[:, :, 1] = features @ field.weights
            ahead, behind = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for t in range(1, length):
                ahead[:, t] = score[:, t] + np.logaddexp(ahead[:, t - 1, :1] + field.follows[0], ahead[:, t - 1, 1:] + field.follows[1])
            for t in range(length - 2, -1, -1):
                later = score[:, t + 1] + behind[:, t + 1]
                behind[:, t] = np.logaddexp(later[:, :1] + field.follows[:, 0], later[:, 1:] + field.follows[:, 1])
            total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
            expected = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None])
            slope_w += np.einsum("nl,nlf->f", labels - expected, features)
            for a in (0, 1):
                for b in (0, 1):
                    pairs = np.exp(ahead[:, :-1, a] + field.follows[a, b] + score[:, 1:, b] + behind[:, 1:, b] - total[:, None])
                    slope_f[a, b] += ((labels[:, :-1] == a) & (labels[:, 1:] == b)).sum() - pairs.sum()
        moved_w, moved_f = 0.9 * moved_w + slope_w / lines, 0.9 * moved_f + slope_f / lines
        field.weights += 0.5 * moved_w
        field.follows += 0.5 * moved_f
    return field


def unusual_lines(good: list[np.ndarray], bad: list[np.ndarray]) -> list[np.ndarray]:
    """For each text of ``bad``, which lines look as lines of good texts rarely do.

    Lines are alike if their features are. In a text without any such line, all are taken.
    """
    usual, unusual = (Counter(line.tobytes() for features in texts for line in features) for texts in (good, bad))
    share = (usual.total() + 1) / (unusual.total() + 1)
    found = [np.array([unusual[line.tobytes()] * share > 2 * usual[line.tobytes()] for line in features]) for features in bad]
    return [lines if lines.any() else ~lines for lines in found]


def fit_partly_labelled(texts: list[tuple[np.ndarray, int]], rounds: int = 2) -> LineField:
    """Fit to the features of texts' lines where only the texts are labelled, good or bad.

    Lines of good texts are content. Those of bad texts may be either: they start
    as boilerplate where good texts rarely have such lines, and each round labels them anew by the
    last fit. A text that would lose all its boilerplate keeps the labels that it had.
    """
    good, bad = ([features for features, label in texts if label == kind] for kind in (1, 0))
    content = [~lines for lines in unusual_lines(good, bad)]
    for _ in range(rounds):
        field = fit_field([(features, np.ones(len(features))) for features in good] +
                          [(features, labels.astype(float)) for features, labels in zip(bad, content)])
        found = [field.content(features) for features in bad]
        content = [new if not new.all() else old for new, old in zip(found, content)]
    return field


def fit_line_field(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "quality") -> LineField:
    """Learn from the lines of up to ``documents`` documents labelled good or bad.

    Long texts are learned from in runs of RUN lines. Without labels every line counts as content.
    """
    usable = labels.where(may_learn_from(id_col) & F.col(label_col).isNotNull()).select(
        id_col, F.col(label_col).cast("int").alias("label"))
    sample = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("text")).join(
        F.broadcast(sample_rows(usable, documents, id_col)), id_col)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(features[start:start + RUN].astype(np.uint8).tobytes(), label)
                     for text, label in zip(batch["text"], batch["label"])
                     for features in [line_features(text.split("\n"))[0]] for start in range(0, len(features), RUN)]
            yield pd.DataFrame(found, columns=["features", "label"])

    rows = sample.select("text", "label").mapInPandas(measure, "features binary, label int").collect()
    return fit_partly_labelled([
        (np.frombuffer(r["features"], np.uint8).reshape(-1, len(FEATURES)).astype(float), r["label"])
        for r in sorted(rows, key=lambda r: (bytes(r["features"]), r["label"])) if r["features"]])


def apply_rules(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, content_share,
    base_failed (too few or too often repeated words) and kept.

    Words are separated by ASCII white space. A null or empty text has none and
    fails. Repeated rows are judged each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def judge():
        model = shared.value

        def values(text: str) -> tuple:
            words = text.encode().split()
            lines = text.split("\n")
            with_words = [line for line in lines if line.strip(_SPACES)]
            repeated = repeated_words(words)
            features, sizes = line_features(lines)
            share = float(sizes[model.content(features)].sum() / sizes.sum()) if len(sizes) else 0.0
            failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED * len(words)
            return (len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, _SYMBOLS)),
                    len(with_words) - len(set(with_words)), repeated, share, failed,
                    not failed and share >= LEAST_CONTENT)

        return values

    return map_texts(docs, judge, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                     "n_repeat_words long, content_share double, base_failed boolean, kept boolean", id_col, text_col)
