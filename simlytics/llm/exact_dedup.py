"""Exact duplicates between a fixed snapshot of documents and a new batch.

The snapshot's digests are kept as static filters, one per shard of the digest
range.  They screen the digests of a batch, so that only probable repeats meet
the snapshot's rows, where the texts themselves are compared.  Repeats within
the batch are grouped on their own.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlytics.functions.executors import ship_package
from simlytics.functions.joins import bounded_broadcast
from simlytics.llm import fuse_filter
from simlytics.plans.workspace import materialize

KEYS_PER_SHARD = 250_000


def _digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))


def _groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows (doc_id, digest) and one group per digest (digest, last_id, members)."""
    rows = materialize(docs.select("doc_id", _digest().alias("digest")), "digests")
    groups = rows.groupBy("digest").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("members"))
    return rows, materialize(groups, "digest_groups")


def _keys(groups: DataFrame, shards: int) -> DataFrame:
    key = F.xxhash64("digest")
    return groups.select(key.alias("key"), F.pmod(key, F.lit(shards)).alias("shard")).distinct()


def build_filters(groups: DataFrame, shards: int) -> DataFrame:
    """One filter per shard of the digests: shard, n_keys, seed, slots."""
    def build(keys: pd.DataFrame) -> pd.DataFrame:
        seed, slots = fuse_filter.build(keys["key"].to_numpy().view(np.uint64))
        return pd.DataFrame({"shard": keys["shard"][:1], "n_keys": [len(keys)], "seed": [seed], "slots": [slots]})

    return _keys(groups, shards).groupBy("shard").applyInPandas(
        build, "shard long, n_keys long, seed long, slots binary")


def screen(groups: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """Keys of the digests that may be in the filtered snapshot."""
    def test(keys: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if keys.empty or found.empty:
            return pd.DataFrame({"key": pd.Series([], dtype="int64")})
        f = found.iloc[0]
        hit = fuse_filter.may_contain(keys["key"].to_numpy().view(np.uint64), int(f.n_keys), int(f.seed), f.slots)
        return keys.loc[hit, ["key"]]

    return (_keys(groups, shards).groupBy("shard").cogroup(filters.groupBy("shard"))
            .applyInPandas(test, "key long"))


def find_copies(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Group equal texts of ``snapshot`` and ``batch`` (doc_id, text; others ignored).

    Returns one row per row of both: doc_id, keep_id (the largest doc_id with
    this text), group_size, kept and text_sha256.  A NULL text counts as empty.
    Texts are equal when their bytes are.  Rows that repeat a doc_id are members
    of their group each and are kept or dropped together; a row without doc_id
    is kept only if its group has no other.  Either side may be empty.
    """
    ship_package(snapshot.sparkSession)
    old_rows, old = _groups(snapshot)
    new_rows, new = _groups(batch)
    shards = max(1, ceil(max(old.count(), new.count()) / KEYS_PER_SHARD))
    maybe = screen(new, build_filters(old, shards), shards)
    met = (new.withColumn("key", F.xxhash64("digest")).join(maybe, "key", "left_semi").drop("key")
           .toDF("digest", "new_id", "new_members")
           .join(old.toDF("digest", "old_id", "old_members"), "digest"))
    met = materialize(met, "met_digests")
    wanted = bounded_broadcast(met.select("digest"))

    def texts(docs: DataFrame, name: str) -> DataFrame:
        rows = docs.select(_digest().alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
        return rows.join(wanted, "digest", "left_semi").groupBy("digest").agg(F.min("text").alias(name))

    same = met.join(texts(snapshot, "old_text"), "digest").join(texts(batch, "new_text"), "digest")
    same = same.where("old_text = new_text")
    both = materialize(same.select("digest", F.greatest("old_id", "new_id").alias("both_id"),
                                   (F.col("old_members") + F.col("new_members")).alias("both_members")), "both")

    def members(rows: DataFrame, groups: DataFrame) -> DataFrame:
        merged = groups.join(both, "digest", "left").select(
            "digest", F.coalesce("both_id", "last_id").alias("keep_id"),
            F.coalesce("both_members", "members").alias("group_size"))
        return rows.join(merged, "digest").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))

    return members(old_rows, old).union(members(new_rows, new))
