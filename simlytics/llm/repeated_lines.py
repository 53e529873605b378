"""Removal of passages that repeat across documents, by windows of pieces.

A piece ends at a line break or at punctuation before white space.  Every run of
three consecutive pieces is hashed.  A run that occurs again, in another document
or later in the same one, is removed at every occurrence but the first;
overlapping runs merge, so a repeated passage goes as a whole, also where it sits
inside longer lines.  A few short pieces can agree by chance ("June 5, 2020,"), so
what goes has at least eight words or spans three lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 3
MIN_WORDS = 8
#: Cuts lose no character: a piece keeps the line break or the white space before it.
CUT = r"(?=\s)(?:(?=\n)|(?<=[.!?,;:])(?=[^\S\n]+\S))"
#: Pieces have a line break at their start only, so a line break and a letter can stand for other things.
BREAK, GONE = "\nb", "\ng"


def _filled(pieces: Column) -> Column:
    """Positions of the pieces that hold more than white space."""
    at = F.transform(pieces, lambda piece, i: F.when(piece.rlike(r"\S"), i))
    return F.filter(at, lambda i: i.isNotNull())


def _windows(docs: DataFrame) -> DataFrame:
    """doc_id, start (counting filled pieces) and the hash pair of each run of pieces."""
    pieces = F.transform(F.split("text", CUT), lambda piece: F.trim(F.ltrim(piece, F.lit("\n"))))
    hashes = F.transform(F.filter(pieces, lambda piece: piece.rlike(r"\S")),
                         lambda piece: F.struct(F.xxhash64(piece).alias("x"), F.xxhash64(piece, F.lit(1)).alias("y")))
    docs = docs.where("doc_id is not null").select("doc_id", hashes.alias("pieces"))

    def run(i: Column) -> Column:
        pieces = [F.get("pieces", i + k) for k in range(WINDOW)]
        return F.struct(i.alias("start"), F.xxhash64(*[piece["x"] for piece in pieces]).alias("x"),
                        F.xxhash64(*[piece["y"] for piece in pieces]).alias("y"))

    starts = F.sequence(F.lit(0), F.size("pieces") - WINDOW)
    runs = docs.where(F.size("pieces") >= WINDOW).select("doc_id", F.explode(F.transform(starts, run)).alias("run"))
    return runs.select("doc_id", "run.*")


def repeated_pieces(docs: DataFrame) -> DataFrame:
    """(doc_id, positions) of the pieces in repeated runs; positions count filled pieces from 0, in order.

    The first occurrence of a run is the one with the smallest (doc_id, start).
    Where a run repeats within itself, the pieces of its first occurrence stay.
    """
    place = F.struct("doc_id", "start")
    windows = _windows(docs).withColumn("first", F.min(place).over(Window.partitionBy("x", "y")))
    later = windows.where(place != F.col("first"))
    own_end = F.when(F.col("doc_id") == F.col("first.doc_id"), F.col("first.start") + WINDOW).otherwise(0)
    covered = F.sequence(F.greatest("start", own_end), F.col("start") + WINDOW - 1)
    return later.select("doc_id", F.explode(covered).alias("at")).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("at")).alias("positions"))


def _stretches() -> Column:
    """(first, last) piece of each unbroken stretch of ``positions``."""
    starts = F.filter("positions", lambda at, i: (i == 0) | (F.get("positions", i - 1) != at - 1))
    ends = F.filter("positions", lambda at, i: F.coalesce(F.get("positions", i + 1) != at + 1, F.lit(True)))
    return F.transform(F.arrays_zip(starts.alias("first"), ends.alias("last")), lambda s: F.struct(
        F.get("filled", s["first"]).alias("first"), F.get("filled", s["last"]).alias("last")))


def _is_passage(stretch: Column) -> Column:
    text = F.array_join(F.slice("pieces", stretch["first"] + 1, stretch["last"] - stretch["first"] + 1), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return (F.size(lines) >= 3) | (F.size(F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), " ")) >= MIN_WORDS)


def _text_left() -> Column:
    """The text without ``passages``; a line that had nothing else goes with its line break."""
    def coded(first: Column, after: Column) -> Column:
        return F.replace(F.array_join(F.slice("pieces", first + 1, after - first), ""), F.lit("\n"), F.lit(BREAK))

    def gone(piece: Column) -> Column:
        mark = F.when(piece.startswith("\n"), BREAK + GONE).otherwise(GONE)
        return F.when(piece.rlike(r"\S"), mark).otherwise(F.replace(piece, F.lit("\n"), F.lit(BREAK)))

    def up_to_end(passage: Column, i: Column) -> Column:
        before = F.when(i == 0, 0).otherwise(F.get("passages", i - 1)["last"] + 1)
        taken = F.slice("pieces", passage["first"] + 1, passage["last"] - passage["first"] + 1)
        return F.concat(coded(before, passage["first"]), F.array_join(F.transform(taken, gone), ""))

    rest = coded(F.element_at("passages", -1)["last"] + 1, F.size("pieces"))
    lines = F.split(F.concat(F.array_join(F.transform("passages", up_to_end), ""), rest), BREAK)
    lines = F.filter(lines, lambda line: ~line.rlike(f"^({GONE})+$"))
    return F.array_join(F.transform(lines, lambda line: F.replace(
        F.regexp_replace(line, rf"^({GONE})+\s*", ""), F.lit(GONE), F.lit(""))), "\n")


def drop_repeated_lines(docs: DataFrame, keep_emptied: bool = True) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``; its columns are as before.

    ``docs`` needs doc_id and text.  Pieces are compared without the white space
    around them; blank lines do not count and stay.  A document that consists of
    repeated passages only is left with the empty text, or dropped unless
    ``keep_emptied``.  Rows without doc_id or
    text, texts of fewer than three pieces and texts without repeats are returned
    unchanged.
    """
    found = repeated_pieces(docs.select("doc_id", "text")).toDF("key", "positions")
    rows = docs.select(F.col("doc_id").alias("key"), F.struct("*").alias("row")).join(found, "key", "left")
    # The pieces are a column of their own, so that the text is split once and not for every piece.
    rows = rows.withColumn("pieces", F.when(F.col("positions").isNotNull(), F.split("row.text", CUT)))
    rows = rows.withColumn("filled", _filled(F.col("pieces")))
    rows = rows.withColumn("stretches", _stretches())
    rows = rows.withColumn("passages", F.filter("stretches", _is_passage))
    rows = rows.withColumn("left", F.when(F.size("passages") > 0, _text_left()))
    nothing = F.coalesce(~F.col("left").rlike(r"\S"), F.lit(False))
    if not keep_emptied:
        # A filter would move below the columns above and compute them anew for every piece.
        rows = rows.withColumn("stays", F.explode(F.when(nothing, F.array().cast("array<int>")).otherwise(F.array(F.lit(1)))))
    text = F.when(nothing, "").otherwise(F.coalesce("left", "row.text"))
    return rows.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
