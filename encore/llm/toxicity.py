"""Score texts for toxicity with a weighted finite-state grammar over clauses.

An automaton of insulting and threatening stems finds the clauses worth
reading. In such a clause every word becomes a symbol (insult, threat, target,
negation, report or other), and three transducers composed into one rewrite the
symbols in context: an insult or threat is *denied* shortly after a negation,
*quoted* after a verb of speech, and *aimed* where the clause names a person.
A text's score is a logistic sum over the matches of each kind; the weights
start from fixed values and are fitted to labels, and so are further stems.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import may_learn_from, sample_rows

INSULTS = """idiot moron stupid dumb loser trash garbage scum pathetic worthless disgusting clown fool jerk
    imbecile bastard dummkopf trottel abschaum arschloch wertlos connard crétin débile ordure minable
    estúpido imbécil basura asqueroso inútil""".split()
THREATS = "kill murder strangle destroy umbringen töten tuer massacrer matar destruir".split()
TARGETS = """you your you're u he she they him her them his their du dich dir dein ihr euch er sie tu toi vous votre
    il elle ils tú te ti usted ustedes él ella ellos""".split()
NEGATIONS = """not no never isn't aren't wasn't don't doesn't didn't without nicht kein keine nie niemals pas jamais
    aucun nunca jamás ningún sin""".split()
REPORTS = """said says saying wrote writes called calls claimed quoted sagte sagt schrieb nannte dit disait écrit
    appelé dijo dice escribió llamó""".split()

SYMBOLS = ("insult", "threat", "target", "negation", "report", "other")
MATCHES = ("insult", "threat", "aimed insult", "aimed threat", "denied", "quoted")
STARTING_WEIGHTS = np.array([2.0, 2.0, 1.0, 1.0, 0.3, 0.5, -3.0])  # of MATCHES, then of no match

TRAINING_DOCUMENTS = 10_000
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")
_STEM = range(4, 9)  # letters of a learned stem
_TARGETED = {"insult": "aimed insult", "threat": "aimed threat"}


@dataclass
class Transducer:
    """States with arcs (state, symbol) -> (state, output); a symbol without an arc passes unchanged."""

    arcs: dict = field(default_factory=dict)
    start: object = 0

    def step(self, state, symbol: str) -> tuple:
        return self.arcs.get((state, symbol), (state, symbol))

    def then(self, other: Transducer, symbols=SYMBOLS) -> Transducer:
        """The transducer that feeds this one's output to the other."""
        start = (self.start, other.start)
        arcs, waiting, seen = {}, [start], {start}
        while waiting:
            a, b = waiting.pop()
            for symbol in symbols:
                next_a, middle = self.step(a, symbol)
                next_b, output = other.step(b, middle)
                arcs[(a, b), symbol] = ((next_a, next_b), output)
                if (next_a, next_b) not in seen:
                    seen.add((next_a, next_b))
                    waiting.append((next_a, next_b))
        return Transducer(arcs, start)


def _negation(reach: int = 3) -> Transducer:
    """An insult or threat up to ``reach`` words after a negation is denied."""
    arcs = {(0, "negation"): (reach, "other")}
    for left in range(1, reach + 1):
        arcs |= {(left, symbol): (left - 1, symbol) for symbol in SYMBOLS}
        arcs |= {(left, "negation"): (reach, "other"), (left, "insult"): (left - 1, "denied"),
                 (left, "threat"): (left - 1, "denied")}
    return Transducer(arcs)


_REPORTED = Transducer({(0, "report"): (1, "other"), (1, "insult"): (1, "quoted"), (1, "threat"): (1, "quoted")})
_TARGET = Transducer({(0, "target"): (1, "other"), (1, "insult"): (1, "aimed insult"), (1, "threat"): (1, "aimed threat")})
GRAMMAR = _negation().then(_REPORTED).then(_TARGET)


@dataclass
class ToxicityModel:
    """Stems of insults and threats, and the weights of the grammar's matches."""

    insults: list[str]
    weights: np.ndarray

    def __post_init__(self):
        self.stems = None
        self.symbols = {word: kind for kind, words in
                        (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for word in words}

    def _automaton(self) -> ahocorasick.Automaton:
        if self.stems is None:
            self.stems = ahocorasick.Automaton()
            for kind, words in (("insult", self.insults), ("threat", THREATS)):
                for word in words:
                    self.stems.add_word(word, (len(word), kind))
            self.stems.make_automaton()
        return self.stems

    def matches(self, text: str) -> np.ndarray:
        """How many matches of each kind the text's clauses hold; aimed ones count as plain ones too."""
        text = text.lower()
        hits = {}
        for end, (size, kind) in self._automaton().iter(text):
            start = end + 1 - size
            if not start or not text[start - 1].isalpha():
                hits[start] = kind
        found: Counter = Counter()
        read_to = 0
        for start in sorted(hits):
            if start < read_to:
                continue
            begin = max(text.rfind(mark, read_to, start) for mark in ".!?;:\n") + 1 or read_to
            stop = _CLAUSE_END.search(text, start)
            read_to = stop.end() if stop else len(text)
            state, named = GRAMMAR.start, False
            outputs = []
            for word in _WORD.finditer(text, begin, read_to):
                symbol = hits.get(word.start()) or self.symbols.get(word[0], "other")
                named |= symbol == "target"
                state, output = GRAMMAR.step(state, symbol)
                outputs.append(output)
            # A person named after the insult is its target too.
            found.update(_TARGETED[output] for output in outputs if named and output in _TARGETED)
            found.update(output for output in outputs)
            found.update(output.removeprefix("aimed ") for output in outputs if output.startswith("aimed "))
        return np.array([found[kind] for kind in MATCHES], dtype=float)

    def score(self, text: str) -> float:
        """Between 0 and 1, higher for likelier toxic texts."""
        return float(_chances(np.append(np.log1p(self.matches(text)), 1.0)[None], self.weights)[0])


def _chances(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def learned_stems(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> list[str]:
    """Word beginnings that mostly toxic documents have, and more of them than chance explains."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        clean, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                words = {word for word in _WORD.findall(text.lower()) if len(word) >= _STEM[0]}
                (toxic if label else clean).update({word[:n] for word in words for n in _STEM if n <= len(word)})
        stems = list(clean.keys() | toxic.keys())
        yield pd.DataFrame({"stem": pd.Series(stems, dtype=object), "toxic": [toxic[s] for s in stems], "clean": [clean[s] for s in stems]})

    rows = labelled.select(F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).alias("label"))
    share = rows.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < share < 1:
        return []
    # How far a stem's share of toxic documents is from the usual one; of a
    # million stems, fewer than one gets this far by chance.
    part = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    distance = (F.col("toxic") * F.log(part / share)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - part) / (1 - share))).otherwise(0.0))
    counts = (rows.mapInPandas(count, "stem string, toxic long, clean long").groupBy("stem")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where((F.col("toxic") > 0) & (part >= 0.6) & (distance >= np.log(1e6))))
    found = {r["stem"]: r["toxic"] for r in counts.collect()}
    # The longest form of a stem that nearly as many documents have says most; longer ones add nothing.
    longer = Counter()
    for stem, n in found.items():
        longer[stem[:-1]] = max(longer[stem[:-1]], n)
    kept = {stem for stem, n in found.items() if longer[stem] < 0.95 * n}
    return sorted(stem for stem in kept if not any(stem[:n] in kept for n in range(_STEM[0], len(stem))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn stems and weights from up to ``documents`` labelled documents.

    Documents kept for testing (see ``may_learn_from``) are never used. Without
    usable labels the model keeps its fixed insults and starting weights.
    """
    usable = labels.where(may_learn_from(id_col) & F.col(label_col).isNotNull()).select(id_col, label_col)
    chosen = sample_rows(usable, documents, id_col)
    sample = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).persist()
    try:
        model = ToxicityModel(sorted({*INSULTS, *learned_stems(sample, "text", label_col)}), STARTING_WEIGHTS)

        def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"found": [model.matches(text or "").tolist() for text in batch["text"]],
                                    "label": batch["label"]})

        rows = (sample.select("text", F.col(label_col).cast("double").alias("label"))
                .mapInPandas(match, "found array<double>, label double").groupBy("found", "label").count().collect())
    finally:
        sample.unpersist()
    if not rows:
        return model
    features = np.array([[*np.log1p(r["found"]), 1.0] for r in rows])
    truth, counts = np.array([r["label"] for r in rows]), np.array([r["count"] for r in rows], dtype=float)
    weights = STARTING_WEIGHTS.copy()
    for _ in range(50):  # Newton's steps; the weights are drawn to where they started
        chances = _chances(features, weights)
        slope = features.T @ (counts * (chances - truth)) + (weights - STARTING_WEIGHTS)
        curve = (features * (counts * chances * (1 - chances))[:, None]).T @ features + np.eye(len(weights))
        weights -= np.clip(np.linalg.solve(curve, slope), -1, 1)
    model.weights = weights
    return model


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """The score of each text; a null text scores like an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) for text in texts], dtype=float)

    return score(F.coalesce(text, F.lit("")))
