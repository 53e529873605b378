"""Exact nearest vectors by inner product, with a table of distances to pivots.

By the triangle inequality, the distances of two vectors to one pivot bound
the distance between them from below, and so their inner product from above.
Candidates are evaluated by falling bound until no bound can reach the results
found; nothing is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simlytics.functions.executors import ship_package, spread
from simlytics.plans.workspace import materialize

PIVOTS = 32
BLOCK = 4096
CHUNK = 256
BLOCKS_PER_SLOT = 4
QUERY_BLOCKS_PER_SLOT = 64


def quantise(vector: np.ndarray, scale: int) -> np.ndarray | None:
    """floor(scale * x) per component, or None where a component is no finite number."""
    x = np.floor(np.asarray(vector, dtype=np.float64) * scale)
    return x if np.isfinite(x).all() else None


def _blocks(vectors: DataFrame, scale: int, pivots: np.ndarray, size: int) -> DataFrame:
    """The vectors in packed blocks with their distances to the pivots."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, quantise(v, scale)) for i, v in zip(batch["vec_id"], batch["embedding"])
                    if v is not None and not pd.isna(i)]
            rows = [(i, x) for i, x in rows if x is not None]
            for width in sorted({len(x) for _, x in rows}):
                alike = [(i, x) for i, x in rows if len(x) == width]
                for at in range(0, len(alike), size):
                    ids, block = zip(*alike[at:at + size])
                    matrix = np.stack(block)
                    use = pivots if pivots.shape[1] == width else np.zeros((1, width))
                    far = np.linalg.norm(matrix[:, None, :] - use[None], axis=2)
                    yield pd.DataFrame({"width": [width], "ids": [np.array(ids, np.int64).tobytes()],
                                        "vectors": [matrix.tobytes()], "distances": [far.tobytes()]})

    return vectors.select("vec_id", "embedding").mapInPandas(
        pack, "width int, ids binary, vectors binary, distances binary")


def best_in_block(query: np.ndarray, query_far: np.ndarray, own_id: int, ids: np.ndarray, block: np.ndarray,
                  far: np.ndarray, squares: np.ndarray, k: int,
                  best: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best of a block and of ``best``, ties to smaller ids.

    ``far`` has a row per pivot.  Without enough results yet, the candidates with the
    highest bounds come first; of the others, only those whose bound reaches the results.
    """
    scores, found = best or (np.zeros(0), np.zeros(0, np.int64))
    nearest = np.abs(far - query_far[:, None]).max(axis=0)
    bound = (squares + query @ query - nearest ** 2) / 2
    bound += 1e-6 * (1 + np.abs(bound))
    bound[ids == own_id] = -np.inf
    while True:
        if len(scores) == k:
            part = np.flatnonzero(bound >= scores[-1])
        else:
            part = np.argpartition(-bound, CHUNK)[:CHUNK] if len(bound) > CHUNK else np.arange(len(bound))
        part = part[bound[part] > -np.inf]
        if not len(part):
            return scores, found
        last = len(scores) == k
        products = (block @ query)[part] if 2 * len(part) > len(block) else block[part] @ query
        scores, found = np.append(scores, products), np.append(found, ids[part])
        if len(scores) > k:
            reach = np.partition(scores, -k)[-k]
            scores, found = scores[scores >= reach], found[scores >= reach]
        order = np.lexsort((found, -scores))[:k]
        scores, found = scores[order], found[order]
        if last:
            return scores, found
        bound[part] = -np.inf


def _pivots(vectors: DataFrame, scale: int) -> np.ndarray:
    """Vectors far from each other, out of a bounded sample; they affect speed only."""
    sample = [quantise(r.embedding, scale) for r in vectors.where("embedding is not null").limit(1000).collect()
              if None not in r.embedding]
    sample = [x for x in sample if x is not None and len(x)]
    if not sample:
        return np.zeros((1, 1))
    sample = np.stack([x for x in sample if len(x) == len(sample[0])])
    chosen, gap = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(PIVOTS, len(sample)):
        chosen.append(int(np.argmax(gap)))
        gap = np.minimum(gap, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def _dealt(blocks: DataFrame, own: str, slots: int, other: str, copies: int) -> DataFrame:
    """Each block in one of ``slots`` places of ``own``, repeated for all ``copies`` places of ``other``."""
    places = F.sequence(F.lit(0), F.lit(copies - 1))
    return blocks.withColumn(own, F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int")).withColumn(other, F.explode(places))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for every query.

    Both tables hold vec_id and embedding; components become floor(scale * x).
    Returns query_id, rank (from 1), vec_id and score, ties to smaller vec_id; a
    query with fewer candidates has fewer rows.  A query's own vec_id is no
    candidate.  Vectors that are NULL or hold NULL or non-finite components take
    no part, and vectors of different lengths do not meet.  Scores are exact up
    to 2**53.  Queries and candidates meet in a grid whose cells hold a bounded
    number of blocks of each, so neither table is ever whole in one place.
    """
    ship_package(vectors.sparkSession)
    pivots = _pivots(vectors, scale)
    table = materialize(_blocks(vectors, scale, pivots, BLOCK), "pivot_table")
    asked = materialize(_blocks(queries, scale, pivots, CHUNK), "query_blocks")

    def search(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        blocks = []
        for row in candidates.itertuples():
            ids = np.frombuffer(row.ids, np.int64)
            block = np.frombuffer(row.vectors).reshape(len(ids), row.width)
            far = np.ascontiguousarray(np.frombuffer(row.distances).reshape(len(ids), -1).T)
            blocks.append((ids, block, far, (block ** 2).sum(axis=1)))
        out = []
        for row in wanted.itertuples() if blocks else []:
            own = np.frombuffer(row.ids, np.int64)
            asked_for = np.frombuffer(row.vectors).reshape(len(own), row.width)
            asked_far = np.frombuffer(row.distances).reshape(len(own), -1)
            best = [None] * len(own)
            for block in blocks:
                best = [best_in_block(asked_for[n], asked_far[n], own[n], *block, k, best[n]) for n in range(len(own))]
            out += [pd.DataFrame({"query_id": q, "vec_id": found, "score": scores.astype(np.int64)})
                    for q, (scores, found) in zip(own, best) if len(found)]
        return pd.concat(out) if out else pd.DataFrame(columns=["query_id", "vec_id", "score"], dtype=np.int64)

    # Every block of queries meets every block of candidates in one cell of the grid.
    blocks, tasks = table.count(), 4 * vectors.sparkSession.sparkContext.defaultParallelism
    rows = max(ceil(blocks / BLOCKS_PER_SLOT), min(blocks, tasks), 1)
    columns = max(ceil(asked.count() / QUERY_BLOCKS_PER_SLOT), 1)
    cell = ["width", "row", "column"]
    table = _dealt(table, "row", rows, "column", columns)
    asked = _dealt(asked, "column", columns, "row", rows)
    found = (spread(table, *cell).groupBy(*cell).cogroup(spread(asked, *cell).groupBy(*cell))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
