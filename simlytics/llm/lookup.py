"""Picking out or leaving out the rows of some documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids of 8 bytes each that every executor may hold.
BROADCAST_IDS = 1_000_000


def rows_of(docs: DataFrame, ids: DataFrame, leave_out: bool = False) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``ids`` (one long column), or is not.

    Up to a million ids are sent to every executor, so that texts need no shuffle
    to be left out; more are joined by shuffle.  Rows without doc_id are in no list.
    """
    ids = ids.toDF("listed_id").distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, docs["doc_id"] == ids["listed_id"], "left_anti" if leave_out else "left_semi")
