"""Conversation repair against a search that tries every sequence of edits."""

import random
import re

from simlytics.llm.chat_repair import cheapest_edits, precedes, Edits, repair_conversations, repair_digests

TURNS = "conv_id long, turn int, role string, text string"


def every_repair(turns, most=2):
    """(cost, audit) of the best of all edit sequences with up to ``most`` new turns in one place."""
    found = []

    def go(at, roles, audit, cost, new):
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        if new < most:
            for role in "ua":
                go(at, roles + role, audit + "I", cost + 2, new + 1)
        if at < len(turns):
            initial, fault = turns[at:at + 2]
            go(at + 2, roles, audit + "D", cost + 3, 0)
            if fault != "x":
                extra = fault == "t"
                go(at + 2, roles + initial, audit + "K", cost + extra, 0)
                for role in "ua":
                    go(at + 2, roles + role, audit + "R", cost + 2 + extra, 0)

    go(0, "", "", 0, 0)
    return min(found)


def audit_of(edits):
    return "" if not edits.length else audit_of(edits.back[0]) + edits.edit


def test_cheapest_and_first_of_all_repairs():
    rng = random.Random(5)
    for _ in range(80):
        turns = "".join(rng.choice("suauaua-") + rng.choice("---xt") for _ in range(rng.randrange(4)))
        best = cheapest_edits(turns)
        assert (best.cost, audit_of(best)) == every_repair(turns)


def test_equal_hashes_do_not_decide():
    start = Edits(None, "", "", 0)
    x = Edits(Edits(start, "D", "", 3), "K", "", 0)
    y = Edits(Edits(start, "K", "", 0), "D", "", 3)
    assert precedes(x, y) and not precedes(y, x)
    x.back[0].hash = y.back[0].hash
    assert precedes(x, y) and not precedes(y, x)


def test_faults_and_repaired_text(spark):
    # Made-up conversations with damaged turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "user", "And"),
            (1, 5, None, " \t"), (2, None, None, None), (3, 7, "tool", "Result!  ")]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "0 as at", "'x' as fault")
    found = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert tuple(found[1])[1:8] == (2, 1, 1, 1, 3, 9, "KKDRD")
    assert [tuple(t) for t in found[1].repaired] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "And")]
    assert tuple(found[2])[1:] == (0, 1, 0, 0, 0, 3, "D", [])
    assert tuple(found[3])[1:8] == (0, 0, 0, 0, 0, 3, "D")
    digests = repair_digests(turns.where("conv_id = 2"), turns).orderBy("conv_id").collect()
    assert [(r.conv_id, r.cost, r.audit) for r in digests] == [(1, 0, ""), (2, 3, "D"), (3, 0, "")]
    assert repair_conversations(turns.limit(0)).count() == 0


def test_long_conversation():
    assert audit_of(cheapest_edits("u-a-" * 200)) == "K" * 400
