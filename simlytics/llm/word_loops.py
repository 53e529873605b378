"""Word loops: stretches of a text that repeat one sequence of words three times or more.

Such loops come from templates, broken crawls and language models that got stuck.
Short periods are found by comparing the text with itself, a few words shifted.
For longer ones a text is compared only at some of its positions, chosen by the
hashes of the words that follow (a string synchronising set, Kempa and Kociumaka,
2019): equal surroundings are chosen alike, so two rounds of a loop meet at
matching positions and propose their distance as a period.  That is done once for
every power of two.  Where a shorter loop fills the surroundings no position is
chosen; these places are known from the step before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlytics.functions.executors import ship_package

ROUNDS = 3
MIN_WORDS = 24
#: Periods under twice this are found by shifting; it is the first scale of chosen positions.
FIRST_SCALE = 4
#: Words that are searched together; a longer text is searched alone.
TOGETHER = 1_000_000
NEVER = np.uint64(2**64 - 1)

LOOPS = "doc_id long, words long, loops array<struct<start:long,length:long,period:long>>, text string"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit hashes of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _twice_as_long(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all stretches of 2 * ``width`` words from those of ``width`` words."""
    return _mixed(hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` + 1 neighbours; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:-1], values[1:])


def _shifted(words: np.ndarray, period: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of the loops of one period, by comparing every word with the one ``period`` later."""
    alike = np.concatenate([[False], words[period:] == words[:-period], [False]])
    edges = np.flatnonzero(alike[1:] != alike[:-1])
    starts, ends = edges[::2], edges[1::2] + period
    long = ends - starts >= ROUNDS * period
    return [(s, e, period) for s, e in zip(starts[long].tolist(), ends[long].tolist())]


def _chosen(hashes: np.ndarray, width: int, found: dict[tuple[int, int], int]) -> np.ndarray:
    """Positions whose choice depends on the next 2 * ``width`` words only, about two in every ``width``."""
    filled = np.zeros(len(hashes) + 1, np.int32)
    for (start, end), period in found.items():
        if period * 3 <= width <= end - start:
            filled[start] += 1
            filled[end - width + 1] -= 1
    ranks = np.where(np.cumsum(filled[:-1]) > 0, NEVER, hashes)
    low = _smallest(ranks, width)
    return np.flatnonzero((low != NEVER) & ((low == ranks[:-width]) | (low == ranks[width:])))


def _proposed(places: np.ndarray, surroundings: np.ndarray, width: int) -> np.ndarray:
    """(period, place) rows: chosen places with equal surroundings, 2 to 4 ``width`` apart."""
    order = np.argsort(surroundings, kind="stable")
    places, surroundings = places[order], surroundings[order]
    pairs = [np.empty((0, 2), np.int64)]
    for ahead in range(1, len(places)):
        apart = places[ahead:] - places[:-ahead]
        near = (surroundings[ahead:] == surroundings[:-ahead]) & (apart < 4 * width)
        if not near.any():
            break
        near &= apart >= 2 * width
        pairs.append(np.column_stack([apart[near], places[:-ahead][near]]))
    pairs = np.concatenate(pairs)
    return pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two sequences share from their start on."""
    at, step = 0, 64
    end = min(len(left), len(right))
    while at < end:
        differ = left[at:min(end, at + step)] != right[at:min(end, at + step)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 4
    return end


def find_loops(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every loop in ``words`` (word numbers), by start and period.

    A loop is as long as its smallest period lets it be, at least ``ROUNDS``
    periods and ``MIN_WORDS`` words.
    """
    found: dict[tuple[int, int], int] = {}
    for period in range(1, min(2 * FIRST_SCALE, len(words))):
        for start, end, _ in _shifted(words, period):
            found.setdefault((start, end), period)
    hashes, width = _mixed(words.astype(np.uint64) + np.uint64(1)), 1
    while 2 * ROUNDS * width <= len(words):
        longer = _twice_as_long(hashes, width)
        if width >= FIRST_SCALE:
            places = _chosen(hashes, width, found)
            places = places[places < len(longer)]
            seen, seen_period = 0, 0
            for period, place in _proposed(places, longer[places], width).tolist():
                if period == seen_period and place + period < seen:
                    continue
                end = place + period + _agreeing(words[place:], words[place + period:])
                start = place - _agreeing(words[:place][::-1], words[:place + period][::-1])
                seen, seen_period = end, period
                if end - start >= ROUNDS * period:
                    found[start, end] = min(period, found.get((start, end), period))
        hashes, width = longer, 2 * width
    return sorted((s, e - s, p) for (s, e), p in found.items() if e - s >= MIN_WORDS)


def _groups(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Texts to search together: of similar length, and not too many words at once."""
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] >= MIN_WORDS]
    first, total = 0, 0
    for at, n in enumerate(sizes[order]):
        if at > first and (total + n > TOGETHER or n > 2 * sizes[order[first]]):
            yield order[first:at]
            first, total = at, 0
        total += n
    if first < len(order):
        yield order[first:]


def loops_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The loops of every text, given as its words."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    sizes = np.array([len(words) for words in texts], np.int64)
    for group in _groups(sizes):
        joined = np.empty(int(sizes[group].sum()), object)
        firsts = np.concatenate([[0], np.cumsum(sizes[group])])
        for n, i in enumerate(group):
            joined[firsts[n]:firsts[n + 1]] = texts[i]
        numbers = pd.factorize(joined)[0]
        # A word of its own after each text keeps loops from running into the next one.
        numbers = np.insert(numbers, firsts[1:], len(numbers) + np.arange(len(group)))
        firsts += np.arange(len(firsts))
        for start, length, period in find_loops(numbers):
            n = int(np.searchsorted(firsts, start, "right")) - 1
            out[group[n]].append((start - int(firsts[n]), length, period))
    return out


def _first_rounds(words: list[bytes], loops: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without the later rounds of any loop."""
    later = bytearray(len(words))
    for start, length, period in loops:
        later[start + period:start + length] = b"\x01" * (length - period)
    return [word for word, gone in zip(words, later) if not gone] if loops else words


def collapse_loops(docs: DataFrame) -> DataFrame:
    """Find the word loops of every text and leave one round of each.

    ``docs`` needs doc_id and text; other columns are ignored.  Words are separated
    by ASCII white space.  Returns one row per row of ``docs``: doc_id, its number of
    words, its loops (start counts words from 0) and the text without their later
    rounds, words joined by one space.  A word that is in the later rounds of one loop
    goes, also if it is in the first round of another.  NULL, empty and blank texts
    have no words and give an empty text; repeated rows are treated alike.
    """
    ship_package(docs.sparkSession)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(text or "").encode().split() for text in batch["text"]]
            loops = loops_of_texts(texts)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "words": [len(words) for words in texts],
                "loops": [[{"start": s, "length": n, "period": p} for s, n, p in own] for own in loops],
                "text": [b" ".join(_first_rounds(words, own)).decode() for words, own in zip(texts, loops)]})

    return docs.select(docs["doc_id"].cast("long"), "text").mapInPandas(search, LOOPS)


def loop_digests(docs: DataFrame) -> DataFrame:
    """One row per document: how many loops it has, its most repeated one, and checksums.

    The most repeated loop has the greatest length for its period, ties to the
    smallest start, then period; it is NULL where there is none.  The checksums
    are of all loops, and of the text with one round of each.
    """
    def better(best: Column, loop: Column) -> Column:
        more = loop["length"] * best["period"] > best["length"] * loop["period"]
        return F.when(best.isNull() | more, loop).otherwise(best)

    found = collapse_loops(docs)
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    rows = found.withColumn("most", F.reduce("loops", none, better))
    lines = F.transform("loops", lambda loop: F.concat(F.concat_ws(",", loop["start"], loop["length"], loop["period"]),
                                                       F.lit("\n")))
    return rows.select(
        "doc_id", F.size("loops").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
