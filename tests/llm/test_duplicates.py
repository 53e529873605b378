"""Near copies, exact copies and repeated passages against plain Python on small rows."""

import hashlib
import random

import numpy as np
import pytest

from simlytics.llm import fuse_filter
from simlytics.llm.components import connected_components
from simlytics.llm.exact_dedup import find_copies
from simlytics.llm.near_dedup import drop_near_duplicates, near_duplicates
from simlytics.llm.repeated_lines import drop_repeated_lines
from simlytics.llm.shingles import BinnedMinHash, shingle_set

TEXTS = "doc_id long, text string"


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def edited(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        text[rng.randrange(len(text))] = f"x{rng.randrange(10**6)}"
    return text


def corpus():
    """Made-up documents: groups of edited copies, exact copies, short, blank and missing texts."""
    rng = random.Random(3)
    texts = []
    for group in range(12):
        base = words(rng, rng.choice([8, 40, 200, 900]))
        texts += [base, base] + [edited(rng, base, rng.randrange(1, 1 + max(2, len(base) // 40))) for _ in range(6)]
    rows = [" ".join(t) for t in texts] + [None, "", " \n\t", "one", "one", "ONE", "one two"]
    rng.shuffle(rows)
    return [(3 * i, t) for i, t in enumerate(rows)]


def brute_components(rows, width, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, width, percent):
    rows = corpus()
    docs = spark.createDataFrame(rows, TEXTS)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, width, percent).collect()}
    assert found == brute_components(rows, width, percent)


def test_near_duplicates_among_many_groups_of_a_bucket(spark):
    """Made-up texts: edited copies that share most buckets, of which only a few pairs are similar."""
    rng = random.Random(5)
    base = words(rng, 300)
    rows = []
    for i in range(610):
        places = rng.sample(range(1, 299, 3), 6 if i < 600 else 4)
        rows.append((i, " ".join(f"x{i}x{k}" if k in places else word for k, word in enumerate(base))))
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
             for r in near_duplicates(spark.createDataFrame(rows, TEXTS), 3, 85).collect()}
    assert found == brute_components(rows, 3, 85)


def test_near_duplicates_odd_input(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(1, text, 5), (1, text, 5), (None, text, 6), (2, text, None)],
                                 "doc_id long, text string, bucket int")
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert [f[0] for f in found] == [0, 1, 1, 2]
    assert [f[1:] for f in found[1:]] == [(1, True), (1, True), (1, False)]
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 1]
    assert near_duplicates(spark.createDataFrame([], TEXTS)).count() == 0


def test_signature_agreement_estimates_similarity():
    rng = random.Random(1)
    binned = BinnedMinHash(128)
    for size in (12, 3000):
        base = words(rng, size)
        a, b = shingle_set(" ".join(base), 1), shingle_set(" ".join(base[size // 4:] + words(rng, size // 4)), 1)
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs((binned.signature(a) == binned.signature(b)).mean() - true) < (0.35 if size < 100 else 0.15)


def test_components_of_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {i: 0 for i in range(61)} | {100 + i: 100 for i in range(30)}


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000, 60000])
def test_fuse_filter_holds_all_keys(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64))
    seed, table = fuse_filter.build(keys)
    assert fuse_filter.may_contain(keys, len(keys), seed, table).all()
    others = np.random.default_rng(1).integers(1 << 63, (1 << 64) - 1, 20000, dtype=np.uint64)
    assert fuse_filter.may_contain(others, len(keys), seed, table).mean() < 0.02
    assert n < 10_000 or len(table) < 1.5 * n


def test_exact_copies_across_and_within_batches(spark):
    texts = ["a", "b", "a", None, "", "A", "a ", "b", "c", "ü", "a"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, TEXTS)
    for cut in (0, 4, 11):
        found = {r.doc_id: tuple(r)[1:] for r in find_copies(docs.where(f"doc_id < {cut}"),
                                                             docs.where(f"doc_id >= {cut}")).collect()}
        for i, text in rows:
            same = [j for j, other in rows if (other or "") == (text or "")]
            assert found[i] == (max(same), len(same), i == max(same), hashlib.sha256((text or "").encode()).hexdigest())


def test_exact_copies_without_and_with_repeated_ids(spark):
    old = spark.createDataFrame([(None, "a"), (1, "b"), (1, "c")], TEXTS)
    new = spark.createDataFrame([(5, "a"), (6, "b"), (7, "c"), (None, "d")], TEXTS)
    found = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in find_copies(old, new).collect())
    assert found == [("1", "6", 2, False), ("1", "7", 2, False), ("5", "5", 2, True), ("6", "6", 2, True),
                     ("7", "7", 2, True), ("None", "5", 2, False), ("None", "None", 1, True)]


def test_repeated_passages_go_but_the_first(spark):
    passage = "p one\np two\np three\np four"
    rows = [(1, f"own a\n{passage}\nown b"), (2, f"own c\n\n{passage}\nown d\nown e"), (3, passage), (4, None), (5, ""),
            (6, "p one\np two"), (7, "x\nx\nx\nx\nx\nx"), (None, passage), (8, "own f\nown g\nown h\nown i")]
    docs = spark.createDataFrame([(*r, "s", 1) for r in rows], "doc_id long, text string, positions string, key int")
    out = drop_repeated_lines(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == dict(rows) | {2: "own c\n\nown d\nown e", 3: "", 7: "x\nx\nx"}
    assert 3 not in {r.doc_id for r in drop_repeated_lines(docs, keep_emptied=False).collect()}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_passages_inside_longer_lines_go(spark):
    passage = "One came early, two came late. Three never came, as far as we know."
    rows = [(1, f"Own a. {passage} Own b."), (2, f"Own c, own d. {passage}\nOwn e."), (3, f"Own f.\n{passage} Own g.\n"),
            (4, f"Own h.\n{passage}\n\nOwn i."), (5, "On Monday, June 5, 2020, it rained."),
            (6, "On Monday, June 5, 2020, it snowed.")]
    left = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, TEXTS)).collect()}
    assert left == dict(rows) | {2: "Own c, own d.\nOwn e.", 3: "Own f.\nOwn g.\n", 4: "Own h.\n\nOwn i."}
