"""Near-duplicate vectors by cosine similarity, compared within cells of spherical k-means.

Centres are learned per label from a bounded sample, and every vector belongs to the
cell of its nearest centre.  Two similar vectors can lie on both sides of the border
between two cells, so a vector also visits each cell whose border is within reach.
Cells are cut into blocks, and each pair of blocks is one product of matrices, of
which only counts and the links that hold its groups together leave the task.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlytics.functions.executors import ship_package
from simlytics.llm.components import connected_components
from simlytics.plans.workspace import materialize

#: Vectors that a cell and a block hold on average.  The centres, not the result, depend on it.
CELL = 2_000
#: Vectors sampled to learn the centres of all labels, and the most centres there are in total.
SAMPLE, MOST_CELLS = 50_000, 2_000
STEPS = 10
ROUNDING = 1e-7

UNIT = "vec_id long, kind string, unit binary"
PLACED = "vec_id long, kind string, unit binary, cell int, visits boolean"


def spherical_centres(units: np.ndarray, count: int) -> np.ndarray:
    """``count`` unit vectors, each the mean direction of the vectors nearest to it."""
    centres = units[np.linspace(0, len(units) - 1, count).astype(int)]
    for _ in range(STEPS):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


def distances(centres: np.ndarray) -> np.ndarray:
    """Distance of every centre to every other one."""
    return np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))


def cells_in_reach(units: np.ndarray, centres: np.ndarray, gaps: np.ndarray,
                   similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each vector, and which lower cells may hold a vector similar to it.

    ``gaps`` are the distances between the centres.  Similar unit vectors are at
    most sqrt(2 - 2 * similarity) apart, so one of them is at most that far from the
    plane between their cells.
    """
    near = units @ centres.T
    own = near.argmax(axis=1)
    lead = near[np.arange(len(units)), own][:, None] - near
    reach = sqrt(max(0.0, 2 - 2 * similarity)) + ROUNDING
    return own, (lead <= reach * gaps[own] + ROUNDING) & (np.arange(len(centres)) < own[:, None])


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """The comparable vectors at length 1; ``kind`` tells labels and widths apart."""
    def scale(batches):
        for batch in batches:
            rows = []
            for vec_id, label, vector in zip(batch["vec_id"], batch["label"], batch["embedding"]):
                x = np.asarray(vector, np.float64)
                top = np.abs(x).max() if len(x) else 0.0
                if 0 < top < np.inf:
                    x = x / top
                    rows.append((vec_id, f"{len(x)} {label}", (x / np.linalg.norm(x)).tobytes()))
            yield pd.DataFrame(rows, columns=["vec_id", "kind", "unit"])

    return vectors.mapInPandas(scale, UNIT)


def _centres(units: DataFrame, cell: int) -> dict[str, np.ndarray]:
    """Centres of each kind with more vectors than one cell holds, from a sample of all."""
    sizes = {r["kind"]: r["count"] for r in
             units.groupBy("kind").count().where(F.col("count") > cell).orderBy(F.desc("count")).limit(MOST_CELLS).collect()}
    total = sum(sizes.values())
    if not total:
        return {}
    share = F.lit(min(1.0, SAMPLE / total) * 2**32)
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(2**32)) < share
    sample = units.where(drawn & F.col("kind").isin(*sizes)).orderBy(F.xxhash64("vec_id")).limit(2 * SAMPLE).toPandas()
    out = {}
    for kind, rows in sample.groupby("kind"):
        matrix = np.frombuffer(b"".join(rows["unit"])).reshape(len(rows), -1)
        count = min(len(matrix), -(-sizes[kind] // cell), max(1, MOST_CELLS * sizes[kind] // total))
        out[kind] = spherical_centres(matrix, count)
    return out


def _placed(units: DataFrame, centres: dict[str, np.ndarray], similarity: float) -> DataFrame:
    """Each vector in its own cell, and as a visitor in the lower cells within reach."""
    shared = units.sparkSession.sparkContext.broadcast(centres)

    def place(batches):
        for batch in batches:
            for kind, rows in batch.groupby("kind"):
                rows = rows.reset_index(drop=True)
                if kind not in shared.value:
                    yield rows.assign(cell=0, visits=False)
                    continue
                centres = shared.value[kind]
                gaps = distances(centres)
                for at in range(0, len(rows), 1000):
                    part = rows.iloc[at:at + 1000].reset_index(drop=True)
                    matrix = np.frombuffer(b"".join(part["unit"])).reshape(len(part), -1)
                    own, near = cells_in_reach(matrix, centres, gaps, similarity)
                    yield part.assign(cell=own, visits=False)
                    who, where = np.nonzero(near)
                    yield part.iloc[who].assign(cell=where, visits=True)

    return units.mapInPandas(place, PLACED)


def _in_block_pairs(placed: DataFrame, cell: int) -> DataFrame:
    """Rows dealt to pairs of blocks (low, high), so that residents meet each other and all visitors once."""
    sizes = placed.groupBy("kind", "cell").agg(
        F.ceil(F.count_if(~F.col("visits")) / cell).cast("int").alias("own"),
        F.ceil(F.count_if("visits") / cell).cast("int").alias("guests"))
    rows = placed.join(sizes.where("own > 0"), ["kind", "cell"])
    number = F.when(F.col("visits"), F.col("own") + F.pmod(F.xxhash64("vec_id"), F.col("guests")))
    rows = rows.withColumn("block", number.otherwise(F.pmod(F.xxhash64("vec_id"), F.col("own"))).cast("int"))
    lower = F.transform(F.sequence(F.lit(0), F.least("block", F.col("own") - 1)),
                        lambda b: F.struct(b.alias("low"), F.col("block").alias("high")))
    higher = F.transform(F.sequence(F.col("block"), F.col("own") + F.col("guests") - 1),
                         lambda b: F.struct(F.col("block").alias("low"), b.alias("high")))
    pairs = F.when(F.col("visits"), lower).otherwise(F.array_union(lower, higher))
    return rows.withColumn("pair", F.explode(pairs)).select(
        "kind", "cell", "pair.low", "pair.high", "vec_id", "unit", (F.col("block") == F.col("pair.low")).alias("first"))


def spanning_links(similar: np.ndarray) -> list[tuple[int, int]]:
    """Links (row, column) that connect what the matrix connects, fewer than rows and columns together."""
    links = []
    rows_left, columns_left = similar.any(axis=1), np.ones(similar.shape[1], bool)
    while rows_left.any():
        frontier = np.array([rows_left.argmax()])
        rows_left[frontier] = False
        while len(frontier):
            met = similar[frontier] & columns_left
            columns = np.flatnonzero(met.any(axis=0))
            if not len(columns):
                break
            links += zip(frontier[met[:, columns].argmax(axis=0)].tolist(), columns.tolist())
            columns_left[columns] = False
            back = similar[:, columns] & rows_left[:, None]
            frontier = np.flatnonzero(back.any(axis=1))
            links += zip(frontier.tolist(), columns[back[frontier].argmax(axis=1)].tolist())
            rows_left[frontier] = False
    return links


def _compare(similarity: float):
    """Counts of similar partners (b is NULL), and links (a, b), of one pair of blocks."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows["first"].to_numpy(bool)
        ids = rows["vec_id"].to_numpy(np.int64)
        matrix = np.frombuffer(b"".join(rows["unit"])).reshape(len(rows), -1)
        within = bool(first.all()) and rows["low"].iloc[0] == rows["high"].iloc[0]
        left, right = (ids, ids) if within else (ids[first], ids[~first])
        similar = matrix @ matrix.T if within else matrix[first] @ matrix[~first].T
        similar = similar >= similarity
        if within:
            np.fill_diagonal(similar, False)
        counts = pd.concat([pd.DataFrame({"a": left, "n": similar.sum(axis=1)})]
                           + ([] if within else [pd.DataFrame({"a": right, "n": similar.sum(axis=0)})]))
        links = np.array(spanning_links(similar), np.int64).reshape(-1, 2)
        links = pd.DataFrame({"a": left[links[:, 0]], "b": right[links[:, 1]]})
        return pd.concat([counts[counts["n"] > 0], links]).astype({"a": "Int64", "b": "Int64", "n": "Int64"})[["a", "b", "n"]]

    return compare


def similar_vectors(vectors: DataFrame, similarity: float = 0.98, cell: int = CELL) -> DataFrame:
    """Group vectors of one label whose cosine is at least ``similarity``.

    ``vectors`` needs vec_id, label and embedding; other columns are ignored.  Returns
    one row per vec_id: n_links (other vectors linked directly), component_id (the
    smallest vec_id that links reach, itself included) and kept (whether the row is
    that vector, the representative of its group).

    No link is missed, whatever the cells.  Vectors without label, and those that are
    NULL, empty, zero or hold NULL or non-finite components, are linked with nothing;
    nor are vectors of different lengths.  Of rows with the same vec_id one is used, the
    smallest by label and embedding.  Rows without vec_id are left out.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.where("vec_id is not null").groupBy(F.col("vec_id").cast("long")).agg(
        F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    ids = rows.select("vec_id")
    whole = F.col("label").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x))
    units = materialize(_unit_vectors(rows.where(whole)), "unit_vectors")
    placed = materialize(_placed(units, _centres(units, cell), similarity), "cells")
    found = (_in_block_pairs(placed, cell).groupBy("kind", "cell", "low", "high")
             .applyInPandas(_compare(similarity), "a long, b long, n long"))
    found = materialize(found, "similar")
    groups = connected_components(found.where("b is not null").select("a", "b")).toDF("vec_id", "component")
    counts = found.where("b is null").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    component = F.coalesce("component", "vec_id")
    return ids.join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
