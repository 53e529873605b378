"""Repair of damaged conversations with the fewest edits.

A sound conversation is an optional system turn and then user and assistant in turn.
Blank and repeated turns must go; others are kept, given another role or deleted, and
missing turns are put in empty.  The cheapest way is found turn by turn, with the best
edits so far for each place in the pattern.  Edits form chains that share their
beginnings.  Where two chains cost the same, the alphabetically smaller one wins; the
first difference is found by jumps back over powers of two and hashes of what lies
before.  Spark finds the faults and puts the texts together, and only one short code a
conversation passes through Python.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simlytics.functions.executors import ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED = 1
#: Which role may follow each last role, and whether a conversation may end there.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
PRIME, BASE = (1 << 61) - 1, 911_382_323

SPACE = " \t\n\x0b\f\r"
EDITS = "cost long, audit string, turns array<int>, roles array<string>"


class Edits:
    """A chain of edits, known by its last one; ``back[k]`` is the chain 2**k edits shorter."""

    __slots__ = ("cost", "edit", "role", "length", "hash", "back")

    def __init__(self, before: Edits | None, edit: str, role: str, cost: int):
        self.edit, self.role = edit, role
        if before is None:
            self.cost, self.length, self.hash, self.back = 0, 0, 0, []
            return
        self.cost, self.length = before.cost + cost, before.length + 1
        self.hash = (before.hash * BASE + ord(edit)) % PRIME
        self.back = [before]
        while len(self.back) <= len(self.back[-1].back):
            self.back.append(self.back[-1].back[len(self.back) - 1])


    def up_to(self, length: int) -> Edits:
        """This chain's first ``length`` edits."""
        edits = self
        while edits.length > length:
            edits = edits.back[(edits.length - length).bit_length() - 1]
        return edits


def _parting(x: Edits, y: Edits, differ: Callable[[Edits, Edits], bool]) -> tuple[Edits, Edits]:
    """The first edits in which two chains of one length differ."""
    for k in reversed(range(len(x.back))):
        if k < len(x.back) and differ(x.back[k], y.back[k]):
            x, y = x.back[k], y.back[k]
    return x, y


def precedes(x: Edits, y: Edits) -> bool:
    """Whether ``x`` comes before ``y`` in the alphabet.

    Both lead to the same place at the same cost, so neither is the beginning of
    the other.  Edits decide the roles, so equal beginnings are one chain; where they
    are not, two hashes were equal by chance and the chains themselves are compared.
    """
    length = min(x.length, y.length)
    x, y = x.up_to(length), y.up_to(length)
    a, b = _parting(x, y, lambda x, y: x.hash != y.hash)
    if a.back[0] is not b.back[0]:
        a, b = _parting(x, y, lambda x, y: x is not y)
    return a.edit < b.edit


def _offer(best: dict[str, Edits], last: str, edits: Edits) -> None:
    now = best.get(last)
    if now is None or edits.cost < now.cost or (edits.cost == now.cost and precedes(edits, now)):
        best[last] = edits


def _with_inserts(best: dict[str, Edits]) -> dict[str, Edits]:
    """The places in the pattern that up to two new turns lead to; more would come back to one."""
    for _ in range(2):
        for last, edits in list(best.items()):
            for role in set(FOLLOWS[last]) & set(ROLES):
                _offer(best, role, Edits(edits, INSERT, role, COST[INSERT]))
    return best


def cheapest_edits(turns: str) -> Edits:
    """The edits that repair a conversation, of all cheapest ones the first in the alphabet.

    ``turns`` has two characters a turn: the initial of its role (``-`` if it is no
    known one) and its fault (``x`` must go, ``t`` truncated, ``-`` none).
    """
    best = _with_inserts({"": Edits(None, "", "", 0)})
    for at in range(0, len(turns), 2):
        initial, fault = turns[at], turns[at + 1]
        after: dict[str, Edits] = {}
        for last, edits in best.items():
            _offer(after, last, Edits(edits, DELETE, "", COST[DELETE]))
            if fault == "x":
                continue
            extra = TRUNCATED if fault == "t" else 0
            for role in FOLLOWS[last]:
                if role == initial:
                    _offer(after, role, Edits(edits, KEEP, "", COST[KEEP] + extra))
                if role in ROLES:
                    _offer(after, role, Edits(edits, REROLE, role, COST[REROLE] + extra))
        best = _with_inserts(after)
    found: dict[str, Edits] = {}
    for last in ENDS:
        if last in best:
            _offer(found, "", best[last])
    return found[""]


def _listed(edits: Edits) -> tuple[int, str, list[int], list[str | None]]:
    """Cost, initials, and the turn (-1 if new) and new role (None if as before) of what is left."""
    chain, at = [], edits
    while at.length:
        chain.append(at)
        at = at.back[0]
    turns, roles, turn = [], [], 0
    for edit in reversed(chain):
        if edit.edit != DELETE:
            turns.append(-1 if edit.edit == INSERT else turn)
            roles.append(ROLES.get(edit.role))
        turn += edit.edit != INSERT
    return edits.cost, "".join(edit.edit for edit in reversed(chain)), turns, roles


def _repairs(turns: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_listed(cheapest_edits(code)) for code in turns], columns=["cost", "audit", "turns", "roles"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the edits that repair it and the repaired turns.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.  Turns are
    taken by number, those without one first, ties by role and text.  Counted are numbers
    missing between the first and the last (``gaps``), blank and repeated turns, turns that
    do not end in a full stop, question or exclamation mark (each turn counts for its first
    fault only), and roles that follow each other out of order (``illegal``).

    ``audit`` has one letter per edit: K keeps a turn, R gives it another role, D deletes
    it, I puts in an empty one.  NULL roles and texts count as empty.  A conversation is
    handled as a whole, as its repaired turns are one value.
    """
    ship_package(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    first = F.substring("role", 1, 1)
    initial = F.when(first.isin("s", "u", "a"), first).otherwise("-")
    rows = rows.select("*", F.row_number().over(in_order).alias("at"), initial.alias("initial"),
                       F.concat(F.lag(initial).over(in_order), initial).alias("step"),
                       F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)).alias("end"))
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("at")
    fault = (F.when(F.col("end") == "", "blank").when(F.row_number().over(alike) > 1, "duplicate")
             .when(~F.col("end").isin(".", "!", "?"), "truncated").otherwise(""))
    rows = rows.withColumn("fault", fault)
    numbers = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    whole = rows.groupBy("conv_id").agg(
        F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("step").isin("su", "ua", "au")).alias("illegal"),
        F.sort_array(F.collect_list(F.struct("at", "role", "text", "initial", "fault"))).alias("rows"))
    codes = F.transform("rows", lambda row: F.concat(
        row["initial"], F.when(row["fault"] == "", "-").when(row["fault"] == "truncated", "t").otherwise("x")))
    whole = whole.withColumn("edits", F.pandas_udf(_repairs, EDITS)(F.array_join(codes, "")))
    repaired = F.transform(F.arrays_zip("edits.turns", "edits.roles"), lambda edit: F.struct(
        F.coalesce(edit["roles"], F.get("rows", edit["turns"])["role"]).alias("role"),
        F.coalesce(F.get("rows", edit["turns"])["text"], F.lit("")).alias("text")))
    return whole.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "edits.cost", "edits.audit",
                        repaired.alias("repaired"))


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a checksum of the repaired text for every conv_id in ``conversations``.

    A conversation without turns has no faults and no text.
    """
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    text = F.coalesce(F.array_join(lines, "\n"), F.lit(""))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = conversations.select("conv_id").distinct().join(repair_conversations(turns), "conv_id", "left")
    return found.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.sha2(text.cast("binary"), 256).alias("repaired_sha256"))
