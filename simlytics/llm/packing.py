"""Packing of tokenised documents into training sequences of balanced cost.

The cost of a piece is estimated as a linear term plus a quadratic one for
attention within the piece.  Documents in descending length go to the sequence
of lowest cost that has room; what fits nowhere whole is cut over the rooms left.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from simlytics.functions.executors import ship_package

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 0
#: Strings that are one token each; their ids follow those of the vocabulary.
ADDED_TOKENS = ("<|endoftext|>",)
BLOCK_TOKENS = 1 << 20
LINEAR, QUADRATIC = 1.0, 1.0 / 1024

Piece = tuple[int, int, int, int, int]  # document, start, length, sequence, offset


def pack(lengths: np.ndarray, capacity: int) -> list[Piece]:
    """Cut documents into pieces and place them in sequences of ``capacity`` tokens.

    Only the space that the documents' total length leaves in the last sequence
    stays empty, spread over the sequences.
    """
    pieces = [(doc, at, capacity) for doc, n in enumerate(lengths) for at in range(0, n - capacity + 1, capacity)]
    placed = [(doc, at, n, sequence, 0) for sequence, (doc, at, n) in enumerate(pieces)]
    rests = lengths % capacity
    count = -(-int(rests.sum()) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)

    def place(doc: int, at: int, n: int, sequence: int) -> None:
        placed.append((doc, at, n, len(pieces) + sequence, int(capacity - room[sequence])))
        room[sequence] -= n
        cost[sequence] += LINEAR * n + QUADRATIC * n * n

    homeless = []
    for doc in np.argsort(-rests, kind="stable"):
        n = int(rests[doc])
        if n == 0:
            break
        open_cost = np.where(room >= n, cost, np.inf)
        best = int(np.argmin(open_cost))
        if open_cost[best] < np.inf:
            place(int(doc), int(lengths[doc]) - n, n, best)
        else:
            homeless.append(int(doc))
    for doc in homeless:
        at, end = int(lengths[doc] - rests[doc]), int(lengths[doc])
        while at < end:
            best = int(np.argmin(np.where(room > 0, cost, np.inf)))
            n = min(end - at, int(room[best]))
            place(doc, at, n, best)
            at += n
    return placed


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text; others ignored) and pack them.

    ``vocabulary`` is the path of a file of byte-level BPE ranks, read where the
    job is started.  Each document is its tokens and an end token, 0; a NULL or
    empty text is the end token alone.  Returns one row per piece: doc_id, start
    (in the document), length, ids (unsigned 32-bit little-endian), doc_tokens,
    sequence_id and offset (in the sequence).  Documents are packed in blocks of
    about a million tokens as they are read, so memory does not grow with the
    input; rows that repeat are packed each.  A retried task gives the same
    sequences.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def tokenised(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray]]:
        added = {token: len(shared.value) + i for i, token in enumerate(ADDED_TOKENS)}
        encoding = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens=added)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                yield doc_id, np.append(encoding.encode_to_numpy(text or "", allowed_special="all"),
                                        END_OF_TEXT).astype("<u4")

    def packed(block: list[tuple[int, np.ndarray]], first: int) -> pd.DataFrame:
        rows = [(block[d][0], at, n, block[d][1][at:at + n].tobytes(), len(block[d][1]), first + sequence, offset)
                for d, at, n, sequence, offset in pack(np.array([len(ids) for _, ids in block]), capacity)]
        return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, block, size = TaskContext.get().partitionId() << 40, [], 0
        for doc in tokenised(batches):
            block.append(doc)
            size += len(doc[1])
            if size >= BLOCK_TOKENS:
                rows = packed(block, first)
                first, block, size = int(rows["sequence_id"].max()) + 1, [], 0
                yield rows
        if block:
            yield packed(block, first)

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
