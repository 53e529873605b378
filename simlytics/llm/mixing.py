"""Mixing of sources towards target weights by Pareto order sampling.

Sources share the corpus' words by weight, each up to a multiple of what it
has.  A document's expected number of copies is its source's target over its
size; the whole part is taken for certain.  For one more copy, documents are
ranked by random odds over inclusion odds, and the first of them are taken
until the source's target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simlytics.plans.workspace import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
STEPS = 1024


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    Sources in code-point order, NULL last, get the weights in turn.  A target
    stops at ``max_copies`` times the source's size; what it leaves goes to the
    others by weight.  Taken by falling need per weight, the first source whose
    share stays below its limit sets the share per weight of all that follow.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("need", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("need", F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(turn, F.lit(len(weights))))
    limit = F.col("source_size") * float(max_copies)
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / F.sum("weight").over(onward)
    rows = (sizes.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("need", F.col("limit") / F.col("weight")).withColumn("share", share))
    place = F.row_number().over(Window.orderBy("need", F.col("source").asc_nulls_last()))
    rows = rows.withColumn("place", place)
    level = F.min(F.when(F.col("share") <= F.col("need"), F.struct("place", "share"))).over(everything)["share"]
    target = F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
                seed: int = 1) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` needs doc_id, source and text.  Returns one row per row of it:
    doc_id, source, size (words, 0 for a NULL text), source_size, target (words
    of the source in the mix), copies (0 to ``max_copies``) and taken (words).
    A source's taken words differ from its target by half a document at most.
    The draw depends on ``seed`` and doc_id only, so reruns agree.  Documents
    without a source form one of their own.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / float(1 << 53)
    docs = materialize(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
        .cast("long").alias("size"), draw.alias("draw")), "sizes")
    sources = materialize(source_targets(
        docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies)
        .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))), "sources")
    certain = F.floor(F.col("rate") + 1e-9)
    chance = F.greatest(F.col("rate") - certain, F.lit(1e-12))
    rows = (docs.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
            .select("doc_id", "d.source", "size", "source_size", "target", certain.alias("certain"),
                    (_log_odds(F.col("draw")) - _log_odds(chance)).alias("rank")))
    rows = rows.withColumn("step", F.floor(F.col("rank") * STEPS))
    # Words by step of the rank show in which step a source meets its target; only that step is sorted.
    so_far = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = (rows.groupBy("source", "step", "target", "source_size", "certain").agg(F.sum("size").alias("words"))
             .withColumn("missing", F.col("target") - F.col("certain") * F.col("source_size")
                         - F.coalesce(F.sum("words").over(so_far), F.lit(0))))
    last = materialize(steps.where("missing > 0").groupBy("source").agg(
        F.max(F.struct("step", "missing")).alias("last")).select("source", "last.*"), "last_steps")
    rows = rows.alias("r").join(last.toDF("of", "last_step", "missing"),
                                F.col("r.source").eqNullSafe(F.col("of")), "left").drop("of")
    order = Window.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    fits = F.coalesce(F.sum("size").over(order), F.lit(0)) + F.col("size") / 2 <= F.col("missing")
    edge = rows.where("step = last_step").withColumn("extra", fits.cast("long"))
    rest = rows.where("last_step is null or step != last_step").withColumn(
        "extra", F.coalesce(F.col("step") < F.col("last_step"), F.lit(False)).cast("long"))
    copies = F.least(F.col("certain") + F.col("extra"), F.lit(max_copies))
    return rest.unionByName(edge).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
        (copies * F.col("size")).alias("taken"))


def draw_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
             seed: int = 1) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as ``mix_sources`` takes it."""
    copies = (mix_sources(docs, weights, max_copies, seed).where("copies > 0")
              .select(F.col("doc_id").alias("key"), "copies").dropDuplicates(["key"]))
    rows = docs.select(F.col("doc_id").alias("key"), F.struct("*").alias("row"))
    rows = rows.join(copies.withColumnRenamed("key", "of"), F.col("key").eqNullSafe(F.col("of")))
    rows = rows.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies").cast("long"))))
    return rows.select("row.*")
