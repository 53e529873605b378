"""Near-duplicate documents by word-shingle similarity.

A document is reduced to a binned MinHash signature.  Bands of the signature
put similar documents into common buckets, and in each bucket every document is
paired with one centre only, so a bucket of n documents gives n - 1 pairs.  The
centre is the document that shares most buckets with others: among edited
copies that is their common original, to which each copy is closer than the
copies are to each other.  Pairs are confirmed on the full shingle sets, and
confirmed links are followed to connected components.

Two edited copies can be similar though one of them is too far from the centre.
So where different groups meet in a bucket, all pairs of documents across them that
can be similar are found by a join.  With shingles in one common order, rare ones
first, similar sets share one of their first few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlytics.functions.executors import ship_package
from simlytics.llm.components import connected_components
from simlytics.llm.lookup import rows_of
from simlytics.llm.shingles import BinnedMinHash, fold_columns, shingle_set
from simlytics.plans.workspace import materialize

BANDS, ROWS = 32, 4
#: Documents of which one is read to learn frequent shingles, and how many of these are told apart.
SAMPLED, FREQUENT = 64, 20_000


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and the bands of each text."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        binned = BinnedMinHash(BANDS * ROWS)
        salts = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text, width)
                if len(shingles) == 0:
                    rows.append((doc_id, 0, None, None))
                    continue
                grid = binned.signature(shingles).reshape(BANDS, ROWS)
                bands = fold_columns([salts, *grid.T]).view(np.int64)
                rows.append((doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), bands))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _shared_buckets(sketches: DataFrame) -> DataFrame:
    """(bucket, doc_id, n_shingles, members) of the buckets that hold several documents."""
    rows = sketches.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    return materialize(rows.join(shared, "bucket"), "buckets")


def _pairs_with(members: DataFrame, centres: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of each bucket's members with its centres, where their set sizes allow a link.

    ``centres`` has bucket and centre, a struct of doc_id and n_shingles.
    """
    fits = (F.least("n_shingles", "centre.n_shingles") * 100
            >= F.greatest("n_shingles", "centre.n_shingles") * percent)
    return members.join(centres, "bucket").where(fits & (F.col("doc_id") != F.col("centre.doc_id")))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("doc_id", "centre.doc_id").alias("a"),
                        F.greatest("doc_id", "centre.doc_id").alias("b")).distinct()


def _star_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs: each document of a bucket with the one that shares most buckets with others."""
    reach = members.groupBy("doc_id").agg(F.sum("members").alias("reach"))
    centres = members.join(reach, "doc_id").groupBy("bucket").agg(
        F.max_by(F.struct("doc_id", "n_shingles"), F.struct("reach", -F.col("doc_id"))).alias("centre"))
    return _ordered(_pairs_with(members, centres, percent))


def _frequent_shingles(sets: DataFrame) -> np.ndarray:
    """Shingles that several sampled documents have, the most frequent last."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shingles in batch["shingles"]:
                yield pd.DataFrame({"shingle": np.frombuffer(shingles, np.int64)})

    sample = sets.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
    counts = sample.mapInPandas(each, "shingle long").groupBy("shingle").count().where("count > 1")
    top = counts.orderBy(F.desc("count"), "shingle").limit(FREQUENT).collect()
    return np.array([row["shingle"] for row in reversed(top)], np.int64).view(np.uint64)


def _first_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """doc_id, n and the shingles of each set of which every similar set has one among its own.

    The order of shingles decides only how many pairs share one, not which similar pairs do.
    """
    frequent = _frequent_shingles(sets)
    by_value = np.argsort(frequent)
    values = frequent[by_value]

    def firsts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, shingles in zip(batch["doc_id"], batch["shingles"]):
                x = np.frombuffer(shingles, np.uint64)
                _, here, at = np.intersect1d(x, values, assume_unique=True, return_indices=True)
                x = np.concatenate([np.delete(x, here), frequent[np.sort(by_value[at])]])
                rows.append((doc_id, len(x), x[:len(x) - -(-percent * len(x) // 100) + 1].view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "firsts"])

    return sets.mapInPandas(firsts, "doc_id long, n long, firsts array<long>")


def _pairs_across(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) between groups that meet in a bucket, but those that cannot be similar."""
    members = members.join(groups, "doc_id")
    mixed = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = members.join(mixed.where("low != high"), "bucket", "left_semi").select("doc_id").distinct()
    firsts = _first_shingles(rows_of(sets, materialize(apart, "apart")), percent).join(groups, "doc_id")
    places = materialize(firsts.select("doc_id", "component", "n", F.posexplode("firsts").alias("at", "shingle")), "places")
    # Within a group nothing is compared: of each shingle, the documents outside its largest group meet the others.
    largest = (places.groupBy("shingle", "component").count().groupBy("shingle")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1").select("shingle", "largest"))
    left = places.join(largest, "shingle").where("component != largest").alias("l")
    pairs = left.join(places.alias("r"), "shingle").where(
        "l.component != r.component and (r.component = largest or l.doc_id < r.doc_id)")
    # What two sets can share from their first common shingle on.
    pairs = pairs.where(F.least(F.expr("l.n - l.at"), F.expr("r.n - r.at")) * (100 + percent)
                        >= F.expr("l.n + r.n") * percent)
    return pairs.select(F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b")).distinct()


def _shingle_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The full shingle sets (doc_id, shingles) of the wanted documents."""
    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, width).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": sets})

    return materialize(rows_of(docs, wanted).select(F.col("doc_id").cast("long"), "text")
                       .mapInPandas(full_sets, "doc_id long, shingles binary"), "shingles")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            similar = []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.loc[similar, ["a", "b"]]

    sets = rows_of(sets, pairs.select(F.explode(F.array("a", "b"))))
    return materialize(pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
                       .select("a", "b", "left", "right").mapInPandas(compare, "a long, b long"), "similar")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (doc_id, component) after joining the groups that ``links`` connect."""
    ends = links.join(groups.toDF("a", "from"), "a").join(groups.toDF("b", "to"), "b")
    roots = connected_components(ends.select(F.col("from").alias("a"), F.col("to").alias("b")))
    groups = groups.join(roots.toDF("component", "root"), "component", "left")
    return materialize(groups.select("doc_id", F.coalesce("root", "component").alias("component")), "groups")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose ``width``-word shingle sets are similar.

    ``docs`` needs doc_id and text; other columns are ignored.  Two documents are
    linked when 100 * intersection >= ``percent`` * union.  Returns one row per
    row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id that
    links reach, itself included) and kept (whether the row is that document).

    NULL, empty and blank texts have no shingles and are linked with nothing.
    A doc_id names one text; rows that repeat both share their result.  A row
    without doc_id is linked with nothing: its component_id is NULL and it is kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sketches = materialize(_sketches(docs, width), "sketches")
    sets = (sketches.where("doc_id is not null and set_key is not null")
            .groupBy("set_key").agg(F.min("doc_id").alias("first_id")))
    sets = materialize(sets, "sets")
    first = sketches.join(sets, (sketches.set_key == sets.set_key) & (sketches.doc_id == sets.first_id),
                          "left_semi").dropDuplicates(["doc_id", "set_key"])
    members = _shared_buckets(first)
    ids = materialize(members.select("doc_id").distinct(), "candidates")
    shingles = _shingle_sets(docs, ids, width)
    groups = ids.select("doc_id", F.col("doc_id").alias("component"))
    stars = materialize(_star_pairs(members, percent), "pairs")
    groups = _merged(groups, _confirmed(stars, shingles, percent))
    across = _pairs_across(members, groups, shingles, percent).join(stars, ["a", "b"], "left_anti")
    groups = _merged(groups, _confirmed(materialize(across, "pairs"), shingles, percent))
    groups = groups.toDF("first_id", "component_id")
    # Documents with equal sets hang on the first of them; only the firsts take part in the components.
    out = sketches.join(sets, "set_key", "left").withColumn("first_id", F.coalesce("first_id", "doc_id"))
    out = out.join(groups, "first_id", "left")
    component = F.coalesce("component_id", "first_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id."""
    groups = near_duplicates(docs, width, percent)
    return rows_of(docs, groups.where("not kept").select("doc_id"), leave_out=True)
