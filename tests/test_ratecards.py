"""Carrier matching against a comparison of all names, and rate-card merges by hand."""

import random

import pytest

from simlytics.functions.similarity import lcs_dp
from simlytics.operators import ratecards as V

CARD = "country string, country_code string, carrier string, plmn string, alder_price double, birch_price double"


def test_matches_are_those_of_a_full_comparison(spark):
    rng = random.Random(2)
    parts = ["tele", "com", "mobil", "net", "wire", "cell", "ünï", "中国", "x", ""]

    def name():
        return "".join(rng.choice(parts) for _ in range(rng.randrange(5))) + rng.choice(["", " ltd", "é" * 70])

    probes = [(i, rng.choice(["AA", "BB", None]), rng.choice([name(), None, ""]) if i % 9 == 0 else name()) for i in range(150)]
    cards = [(rng.choice(["AA", "AA", "BB"]), name(), f"c{i % 40}", str(i)) for i in range(120)]
    expected = {}
    for i, code, probe in probes:
        best = min(((-200 * lcs_dp(probe, n) / (len(probe) + len(n)), n) for c, n, *_ in cards if c == code and probe and n),
                   default=(0, None))
        found = -best[0] >= 50
        carrier = min((carrier, plmn) for c, n, carrier, plmn in cards if (c, n) == (code, best[1]))[0] if found else None
        expected[i] = (pytest.approx(-best[0]) if found else None, carrier, code if found else None)
    probes = spark.createDataFrame(probes, "probe_id long, country_code string, name string")
    cards = spark.createDataFrame(cards, "country_code string, name string, carrier string, plmn string")
    assert {r.probe_id: tuple(r)[1:] for r in V.best_matches(probes, cards, 50).collect()} == expected
    small = V.promising_pairs(probes, cards, 50, size=7)
    assert sorted(small.collect()) == sorted(V.promising_pairs(probes, cards, 50).collect())
    every = V.similarity_pairs(probes, cards).count()
    assert small.count() < every / 5


def test_matched_prices_join_the_card(spark):
    card = spark.createDataFrame([("Aland", "AA", "Tel", "001", 1.0, None), ("Aland", "AA", "Net", "002", None, 2.0)], CARD)
    cedar = spark.createDataFrame([(1, "Aland", "AA", "TEL.", 5.0), (2, "Aland", "AA", "Zzz", 6.0)],
                                  "row_id long, country string, country_code string, carrier string, cedar_price double")
    matches = spark.createDataFrame([(1, 90.0, "Tel", "AA"), (2, None, None, None)],
                                    "row_id long, score double, matched_carrier string, matched_country_code string")
    found = {(r.carrier, r.plmn, r.alder_price, r.birch_price, r.cedar_price)
             for r in V.merge_matched_feed(card, cedar, matches).collect()}
    assert found == {("Tel", "001", 1.0, None, 5.0), ("Net", "002", None, 2.0, None), ("Zzz", None, None, None, 6.0)}


def test_banded_prices_join_the_card(spark):
    card = spark.createDataFrame([("Aland", "AA", "Aland Tel", "001", 1.0, None, 5.0)], CARD + ", cedar_price double")
    banded = spark.createDataFrame([("Aland", "Tel AA", 3.0, 2.0, 1.0, "AA"), ("Bland", "Tel", 9.0, None, None, "BB")],
                                   "country string, carrier string, price_lt_100k double, price_100k_400k double, "
                                   f"{V.DOGWOOD_BANDS[2][0]} double, country_code string")
    found = {(r.country, r.carrier, r.plmn, r.cedar_price, r.price_lt_100k, r.price_100k_400k)
             for r in V.merge_banded_feed(card, banded).collect()}
    assert found == {("Aland", "Aland Tel", "001", 5.0, 3.0, 2.0), ("Bland", "Tel", None, None, 9.0, None)}


def test_first_listed_code_that_the_card_knows(spark):
    sheets = spark.createDataFrame(
        [(1, "elm", None, "E1", "009, 002,001", None, None, 4.0, "USD"), (2, "elm", None, "E2", "777", None, None, 5.0, "USD"),
         (3, "elm", None, "Not Found", "001", None, None, 6.0, "USD")],
        "row_id long, vendor string, country string, carrier string, plmns string, availability string, band string, "
        "price double, currency string")
    prices = ", ".join(f"{c} double" for c in V.PRICE_COLUMNS)
    rest = [None] * (len(V.PRICE_COLUMNS) - 1)
    card = spark.createDataFrame([("B", "BB", "Net", "002", 2.0, *rest), ("A", "AA", "Tel", "001", 1.0, *rest),
                                  ("A", "AA", "Old", "002", 3.0, *rest), ("C", "CC", "Own", None, 7.0, *rest)],
                                 f"country string, country_code string, carrier string, plmn string, {prices}")
    first = V.first_list_match(sheets, card)
    assert {(r.elm_row_id, r.matched_plmn, r.card_carrier, r.alder_price) for r in first.collect()} == {
        (1, "002", "Old", 3.0), (2, None, None, None)}
    merged = V.merge_list_feed(sheets, card, first)
    assert {(r.elm_row_id, r.matched_plmn, r.card_carrier) for r in merged.collect()} == {
        (1, "002", "Old"), (2, None, None), (None, None, "Own")}
