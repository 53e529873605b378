"""Word loops against a search that compares every word with every later one."""

import random

import numpy as np
import pytest

from simlytics.llm.word_loops import collapse_loops, find_loops, loop_digests


def every_loop(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


@pytest.mark.parametrize("seed", range(8))
def test_finds_what_a_full_comparison_finds(seed):
    rng = random.Random(seed)
    for _ in range(60):
        words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(1, 260))]
        for _ in range(rng.randrange(4)):
            start, period = rng.randrange(len(words)), rng.randrange(1, 60)
            for i in range(start + period, min(len(words), start + rng.randrange(5 * period))):
                words[i] = words[i - period]
        assert find_loops(np.array(words)) == every_loop(words)


def test_loops_collapse_to_one_round(spark):
    # Made-up texts that repeat themselves.
    nested = ("a a a a a a a a a a b " * 4).strip()
    rows = [(1, "x " + "one two\tthree " * 9 + "end"), (2, None), (3, ""), (4, "  \n"), (5, nested),
            (6, "same " * 23), (6, "same " * 24), (None, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as words", "2 as loops")
    found = sorted(((r.doc_id, r.words, [tuple(x) for x in r.loops], r.text) for r in collapse_loops(docs).collect()),
                   key=lambda r: (r[0] or 0, r[1]))
    assert found == [
        (None, 2, [], "one two"), (1, 29, [(1, 27, 3)], "x one two three end"), (2, 0, [], ""), (3, 0, [], ""),
        (4, 1, [], " "), (5, 44, [(0, 44, 11)], "a a a a a a a a a a b"), (6, 23, [], " ".join(["same"] * 23)),
        (6, 24, [(0, 24, 1)], "same")]
    assert collapse_loops(docs.limit(0)).count() == 0
    most = {r.doc_id: (r.n_runs, r.start, r.exponent_milli) for r in loop_digests(docs.where("doc_id < 6")).collect()}
    assert most == {1: (1, 1, 9000), 2: (0, None, None), 3: (0, None, None), 4: (0, None, None), 5: (1, 0, 4000)}
