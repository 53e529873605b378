"""Document quality by a linear-chain conditional random field over lines.

Every line is good or bad.  Its label depends on measures of the line, of the
lines before and after it, and on the neighbours' labels.  A document's quality
is the mean probability of its lines being good, weighted by their length.
"""

from __future__ import annotations

import math
import operator
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from simlytics.functions.executors import ship_package
from simlytics.llm.labelled import fit_logistic, logistic, training_texts

MAX_LABELLED = 4_000
STEPS = 150
GROUP = 250
#: Runs of digits and runs of marks.
RUNS = re.compile(r"\d+|[^\w\s]+")


def measure_line(line: str) -> list[float]:
    """Measures of one line, each about 0 to 1."""
    words, size = line.split(), max(1, len(line))
    n = max(1, len(words))
    counts = Counter(words)
    runs = RUNS.findall(line)
    digits = sum(len(r) for r in runs if r[0].isdigit())
    marks = sum(map(len, runs)) - digits
    lettered = max(0, len(line) - marks - digits - n + 1)
    return [
        min(math.log1p(len(line)) / 8, 2.0), min(lettered / n / 12, 2.0), lettered / size,
        sum(map(str.isupper, words)) / n, digits / size,
        marks / n / 3, sum(len(r) > 1 and not r[0].isdigit() for r in runs) / n, sum(map(str.isalpha, words)) / n,
        len(counts) / n, max(counts.values(), default=0) / n, sum(map(operator.eq, words, words[1:])) / n,
        line.count("|") / n, float(line.rstrip().endswith((".", "!", "?", ":", "…", "\""))),
        float(line[:1].isupper()), float(max(map(len, words), default=0) > 25), float(n < 4)]


MEASURES = len(measure_line(""))


def measure_text(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(lines x features, line lengths): each line's measures and those of its neighbours.

    Blank lines are left out; a text without others is one empty line.  Repeats
    of earlier lines in the text are measured too.
    """
    lines = [line for line in (text or "").split("\n") if line.strip()] or [""]
    seen: set[str] = set()
    repeated = []
    for line in lines:
        repeated.append(float(line in seen))
        seen.add(line)
    own = np.column_stack([np.array([measure_line(line) for line in lines], np.float64), repeated])
    edge = np.zeros((1, own.shape[1]))
    before, after = np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])
    ends = np.zeros((len(lines), 3))
    ends[:, 0], ends[0, 1], ends[-1, 2] = 1, 1, 1
    return np.hstack([own, before, after, ends]), np.array([max(1, len(line)) for line in lines], np.float64)


FEATURES = 3 * (MEASURES + 1) + 3


@dataclass
class LineField:
    """Weights of a line being good, and of labels that follow each other."""

    line: np.ndarray
    change: np.ndarray  # (label before, label after)
    scale: np.ndarray  # from the log odds of a text's good share to those of the text being good


def _chains(scores: np.ndarray, change: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over chains of equal padded length, in logarithms.

    ``scores`` is chains x lines, of the label good (bad has 0); ``real`` marks
    lines that exist.  Returns the marginal of good per line, the expected label
    changes per chain, and the log of each chain's total.
    """
    chains, length = scores.shape
    local = np.stack([np.zeros_like(scores), scores], axis=2)
    ahead = np.zeros((length, chains, 2))
    back = np.zeros((length, chains, 2))
    ahead[0] = local[:, 0]
    for t in range(1, length):
        step = np.logaddexp(ahead[t - 1][:, :1] + change[0], ahead[t - 1][:, 1:] + change[1]) + local[:, t]
        ahead[t] = np.where(real[:, t, None], step, ahead[t - 1])
    for t in range(length - 2, -1, -1):
        after = back[t + 1] + local[:, t + 1]
        step = np.logaddexp(after[:, :1] + change[:, 0], after[:, 1:] + change[:, 1])
        back[t] = np.where(real[:, t + 1, None], step, back[t + 1])
    total = np.logaddexp(ahead[-1][:, 0], ahead[-1][:, 1])
    good = np.exp(ahead[:, :, 1] + back[:, :, 1] - total).T
    pairs = np.zeros((chains, 2, 2))
    for t in range(1, length):
        joint = ahead[t - 1][:, :, None] + change + (local[:, t] + back[t])[:, None, :] - total[:, None, None]
        pairs += np.where(real[:, t, None, None], np.exp(joint), 0)
    return good * real, pairs, total


def _padded(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    length = max(map(len, texts))
    real = np.arange(length) < np.array([len(x) for x in texts])[:, None]
    features = np.zeros((len(texts), length, texts[0].shape[1]), np.float32)
    features[real] = np.concatenate(texts)
    return features, real


def fit_field(texts: list[np.ndarray], labels: np.ndarray, penalty: float = 1e-3, steps: int = STEPS) -> LineField:
    """Maximise the likelihood of the line labels, where a text's label holds for all of its lines.

    Each text counts alike, whatever its number of lines.  The method is
    gradient ascent with a step size per weight (Adam).
    """
    order = np.argsort([len(x) for x in texts], kind="stable")
    groups = [_padded([texts[i] for i in part]) + (labels[part],)
              for part in np.array_split(order, max(1, len(order) // GROUP)) if len(part)]
    weights = np.zeros(FEATURES + 4)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = np.zeros_like(weights)
        for features, real, good in groups:
            share = 1 / real.sum(axis=1)
            marginal, pairs, _ = _chains(features @ weights[:FEATURES], weights[FEATURES:].reshape(2, 2), real)
            missed = (good[:, None] * real - marginal) * share[:, None]
            slope[:FEATURES] += np.einsum("ct,ctf->f", missed, features)
            steady = np.zeros_like(pairs)
            steady[np.arange(len(good)), good, good] = real.sum(axis=1) - 1
            slope[FEATURES:] += ((steady - pairs) * share[:, None, None]).sum(axis=0).ravel()
        slope = slope / max(1, len(texts)) - penalty * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights += 0.15 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return LineField(weights[:FEATURES], weights[FEATURES:].reshape(2, 2), np.array([1.0, 0.0]))


def good_share(field: LineField, measured: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Log odds of the share of each measured text, by length, that lies in good lines."""
    out = np.zeros(len(measured))
    order = np.argsort([len(sizes) for _, sizes in measured], kind="stable")
    for part in np.array_split(order, len(order) // GROUP + 1):
        if len(part):
            length = len(measured[part[-1]][1])
            scores, weights = np.zeros((len(part), length)), np.zeros((len(part), length))
            for row, i in enumerate(part):
                features, sizes = measured[i]
                scores[row, :len(sizes)], weights[row, :len(sizes)] = features @ field.line, sizes
            good, _, _ = _chains(scores, field.change, weights > 0)
            out[part] = (good * weights).sum(axis=1) / weights.sum(axis=1)
    out = out.clip(1e-6, 1 - 1e-6)
    return np.log(out / (1 - out))


def text_quality(field: LineField, texts: Iterable[str | None]) -> np.ndarray:
    """Probability of each text being good."""
    return logistic(good_share(field, [measure_text(text) for text in texts]) * field.scale[0] + field.scale[1])


def learn_quality(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> LineField:
    """Fit the field on up to ``limit`` labelled documents (``labels``: doc_id, quality 0 or 1).

    Lines are measured by the tasks, and the measures are gathered for the fit.
    The share of good lines is then scaled to the probability of the text being
    good.  Without labels all weights are 0 and every text scores one half.
    """
    ship_package(docs.sparkSession)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            measured = [measure_text(text) for text in batch["text"]]
            yield pd.DataFrame({"lines": [lines.astype(np.float32).tobytes() for lines, _ in measured],
                                "sizes": [sizes.tobytes() for _, sizes in measured], "label": batch["label"]})

    rows = training_texts(docs, labels, "quality", limit).mapInPandas(
        measure, "lines binary, sizes binary, label int").collect()
    measured = [(np.frombuffer(r.lines, np.float32).reshape(-1, FEATURES), np.frombuffer(r.sizes)) for r in rows]
    good = np.array([r.label for r in rows], int)
    field = fit_field([lines for lines, _ in measured], good)
    field.scale = fit_logistic(good_share(field, measured), good)
    return field


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """(doc_id, score) per row of ``docs`` (doc_id, text): the quality of the whole text, 0 to 1."""
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": text_quality(field, batch["text"])})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")
