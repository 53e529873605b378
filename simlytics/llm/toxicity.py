"""Toxicity of texts by a weighted lexicon with exception phrases.

Texts are folded first: case, accents, letters of other scripts that look
Latin, and digits or signs that stand for letters.  An Aho-Corasick automaton
finds the lexicon's entries at word starts.  An exception is a longer phrase
that begins with an entry and makes it harmless.  The sum of the weights found
is set against the length of the text.

The lexicon is learned from labelled texts: beginnings of words that are much
more frequent in toxic texts than in others.  Half of the texts choose the
entries by which the other half is scored when the final weights are fitted.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlytics.functions.executors import ship_package
from simlytics.llm.labelled import fit_logistic, logistic, training_texts

ENTRY_LENGTHS = (4, 5, 6, 7, 8)
MIN_TEXTS = 4
MIN_LIFT = 6.0
MAX_ENTRIES = 5_000

#: Cyrillic and Greek letters, each over the Latin letter that it looks like.
LOOKALIKES = dict(zip("авеікмнорсстухјѕԁԛԝαβεικνορτυχ", "abeikmhopcctyxjsdqwabeiknoptux"))
#: Digits and signs, each over the letter that it stands for within a word.
SUBSTITUTES = str.maketrans("01345678@$", "oieasgtbas")
SUBSTITUTED = re.compile(r"[0-9@$]+(?=[a-z])")


class _Folding(dict):
    """Translation of single characters, worked out when first met."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        if c in "0123456789@$":
            out = c
        else:
            c = unicodedata.normalize("NFKD", c.lower())[:1]
            c = LOOKALIKES.get(c, c)
            out = c if c.isalpha() else " "
        self[code] = out
        return out


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """Words of ``text`` in plain lower case, separated by single spaces, with one before the first."""
    text = unicodedata.normalize("NFC", text or "").translate(_FOLDING)
    text = SUBSTITUTED.sub(lambda m: m[0].translate(SUBSTITUTES), text)
    return " " + " ".join(text.split())


@dataclass
class Lexicon:
    """Weights of word beginnings and the fitted scale of their sum."""

    weights: dict[str, float]
    scale: np.ndarray

    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            machine.add_word(" " + entry, weight)
        machine.make_automaton()
        return machine


def evidence(folded: str, machine: ahocorasick.Automaton) -> tuple[float, float, float]:
    """What a text shows: sum of weights, the same by length, and length."""
    found = sum(weight for _, weight in machine.iter_long(folded)) if len(machine) else 0.0
    words = folded.count(" ")
    return float(np.log1p(found)), found / (words + 10) ** 0.5, float(np.log1p(words))


def _entry_counts(texts: DataFrame) -> DataFrame:
    """Texts that hold a word beginning, by entry, fold and label."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for text, label, half in zip(batch["text"], batch["label"], batch["fold"]):
                words = set(fold(text).split())
                seen.update((w, half, label) for w in {w[:n] for w in words for n in ENTRY_LENGTHS if len(w) >= n})
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["entry", "fold", "label", "n"])

    counted = texts.mapInPandas(count, "entry string, fold int, label int, n long")

    def of(half: int, label: int) -> Column:
        return F.sum(F.when((F.col("fold") == half) & (F.col("label") == label), F.col("n")).otherwise(0))

    return counted.groupBy("entry").agg(*[of(h, y).alias(f"n{h}{y}") for h in (0, 1) for y in (0, 1)])


def _weights(counts: Iterable[tuple[str, int, int]], clean: int, toxic: int) -> dict[str, float]:
    """Log ratios of entries; those under the lift are exceptions, with weight 0, where they extend another."""
    ratio = {e: ((t + 0.5) / (toxic + 1)) / ((c + 0.5) / (clean + 1)) for e, c, t in counts if c + t >= MIN_TEXTS}
    weights = {e: float(np.log(r)) for e, r in ratio.items() if r >= MIN_LIFT}
    extends = {e: 0.0 for e, r in ratio.items()
               if r < MIN_LIFT and any(e[:n] in weights for n in ENTRY_LENGTHS if n < len(e))}
    return weights | extends


def learn_lexicon(docs: DataFrame, labels: DataFrame, exceptions: Iterable[str] = ()) -> Lexicon:
    """Fit a lexicon on labelled documents (``labels``: doc_id, toxic 0 or 1).

    ``exceptions`` are phrases in which an entry is harmless; further ones are
    learned.  Without labels of both kinds the lexicon is empty and scores are
    the share of toxic texts.
    """
    ship_package(docs.sparkSession)
    texts = training_texts(docs, labels, "toxic")
    sizes = {(r.fold, r.label): r["count"] for r in texts.groupBy("fold", "label").count().collect()}
    toxic, clean = (sum(n for (_, y), n in sizes.items() if y == label) for label in (1, 0))
    counts = _entry_counts(texts)
    # Any entry worth a weight is more frequent in toxic texts; the rest matter only where they extend one.
    lift = ((F.col("n01") + F.col("n11") + 0.5) / (toxic + 1)) / ((F.col("n00") + F.col("n10") + 0.5) / (clean + 1))
    common = counts.where(F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11") >= MIN_TEXTS)
    table = common.withColumn("lift", lift).where(F.col("lift") >= 1).orderBy(
        F.desc(F.col("lift") * F.sqrt(F.col("n01") + F.col("n11"))), "entry").limit(MAX_ENTRIES).collect()

    def weights(halves: tuple[int, ...]) -> dict[str, float]:
        rows = [(r.entry, sum(r[f"n{h}0"] for h in halves), sum(r[f"n{h}1"] for h in halves)) for r in table]
        return _weights(rows, *(sum(sizes.get((h, y), 0) for h in halves) for y in (0, 1)))

    by_other_half = {half: weights((1 - half,)) for half in (0, 1)}

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machines = {half: Lexicon(w, np.zeros(4)).automaton() for half, w in by_other_half.items()}
        for batch in batches:
            rows = [(*evidence(fold(t), machines[h]), y) for t, h, y in zip(batch["text"], batch["fold"], batch["label"])]
            yield pd.DataFrame(rows, columns=["a", "b", "c", "label"])

    seen = np.array([tuple(r) for r in texts.mapInPandas(measure, "a double, b double, c double, label int").collect()])
    seen = seen.reshape(-1, 4)
    final = weights((0, 1)) | {fold(phrase).strip(): 0.0 for phrase in exceptions}
    return Lexicon(final, fit_logistic(seen[:, :3], seen[:, 3]))


def _scores(texts: Iterable[str | None], lexicon: Lexicon, machine: ahocorasick.Automaton) -> np.ndarray:
    seen = np.array([evidence(fold(text), machine) for text in texts]).reshape(-1, 3)
    return logistic(seen @ lexicon.scale[:3] + lexicon.scale[3])


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score) per row of ``docs`` (doc_id, text): the probability of being toxic.

    The whole text counts; a NULL or empty one has the score of a text without findings.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = lexicon.automaton()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": _scores(batch["text"], lexicon, machine)})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more; all columns stay."""
    ship_package(docs.sparkSession)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = lexicon.automaton()
        for batch in batches:
            scores = _scores(batch.column("text").to_pylist(), lexicon, machine)
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(keep, docs.schema)
