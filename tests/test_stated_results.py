"""Results worked out by hand for rows that the tests make up."""

import datetime as dt

import pytest

from simlytics.functions import periods
from simlytics.operators import cost, ratecards, usage
from simlytics.operators import sims as sim_operators
from simlytics.sources.tables import SCHEMAS


def test_known_local_name_wins_over_null(spark):
    rows = [("001", "AA", "Aland", None), ("002", "AA", "Aland", "Ålo"), ("003", "BB", None, "b")]
    found = usage.country_names(spark.createDataFrame(rows, SCHEMAS["networks"])).collect()
    assert sorted(map(tuple, found)) == [("AA", "Aland", "Ålo"), ("BB", None, "b")]


def test_price_changes_between_loads(spark):
    def line(i, vendor, plmns, price, carrier="c"):
        return (i, vendor, "x", carrier, plmns, None, None, price, "USD")

    new = [line(1, "alder", "20801", 2.0), line(2, "alder", "20801", 1.0), line(3, "birch", "30101/30102", 0.3495),
           line(4, "elm", "40101, 40102", 5.0), line(5, "elm", "40103", 5.0, "Not Found"), line(6, "alder", "20802", None)]
    last, before = dt.date(2026, 12, 1), dt.date(2026, 11, 1)
    old = [line(1, "alder", "20801", 0.5), line(2, "birch", "30101", 0.3495), line(3, "elm", "40101", 6.0),
           line(4, "alder", "20802", 3.0)]
    archive = [(r[0], last, *r[1:]) for r in old] + [(9, before, *line(9, "alder", "20801", 1.0)[1:])]
    found = ratecards.vendor_price_changes(spark.createDataFrame(new, SCHEMAS["rate_sheets"]),
                                           spark.createDataFrame(archive, SCHEMAS["rate_sheet_archive"]))
    assert {tuple(r) for r in found.collect()} == {
        ("20801", "alder", 0.5, 1.0, "raised"), ("30102", "birch", None, 0.04544, "added"),
        ("40101", "elm", 6.0, 5.0, "lowered"), ("40102", "elm", None, 5.0, "added"),
        ("20802", "alder", 3.0, None, "withdrawn")}


def test_rate_sheet_lines_fail_for_their_first_reason(spark):
    def line(i, vendor, carrier, plmns, price):
        return (i, vendor, "x", carrier, plmns, None, None, price, "USD")

    rows = [line(1, "alder", "c", "20801", 1.0), line(2, "alder", "c", "20801", 1.0), line(3, "alder", " ", None, None),
            line(4, "birch", "c", "20801/208", 1.0), line(5, "elm", "c", "20801, 208013", 1.0),
            line(6, "elm", "c", "20801", 0.0), line(7, "alder", "c", "20801\n", 1.0), line(8, "cedar", "c", None, 1.0)]
    found = ratecards.rate_sheet_checks(spark.createDataFrame(rows, SCHEMAS["rate_sheets"])).collect()
    assert {r.row_id: r.reason for r in found} == {
        1: None, 2: "duplicate_line", 3: "missing_carrier", 4: "bad_plmn", 5: None, 6: "missing_price",
        7: "bad_plmn", 8: None}


def test_sourcing_cost_takes_the_smallest_quote_of_an_mcc(spark):
    lines = [(i, vendor, "x", "c", plmns, None, None, price, "USD") for i, (vendor, plmns, price) in enumerate(
        [("alder", "20801", 0.02), ("alder", "20802", 0.01), ("elm", "20901,20801", 0.03), ("elm", "30101", 0.5)])]
    used = spark.createDataFrame([("AA", "208", False, 1.5), ("AA", "208", False, 0.5), ("AA", "209", False, 1.0),
                                  ("AA", "208", True, 9.0), ("BB", "999", False, 1.0)],
                                 "country_code string, mcc string, is_local boolean, usage_gb double")
    found = ratecards.vendor_sourcing_cost(used, spark.createDataFrame(lines, SCHEMAS["rate_sheets"])).collect()
    assert {(r.country_code, r.vendor): (r.usage_gb, r.covered_gb, round(r.cost_usd, 6)) for r in found} == {
        ("AA", "alder"): (3.0, 2.0, 20.48), ("AA", "elm"): (3.0, 3.0, 92.16)}


def test_sims_churn_once_a_month(spark):
    def change(imsi, product, start, end, status, day):
        return (imsi, product, start, end, status, dt.datetime(2026, 12, day))

    nov, dec, jan = dt.date(2026, 11, 20), dt.date(2026, 12, 19), dt.date(2027, 1, 20)
    cards = spark.createDataFrame([
        change("1", "p", nov, dec, "active", 1), change("1", "q", nov, dec, "suspended", 2),
        change("2", "p", nov, dec, "active", 1), change("3", None, nov, dec, "active", 1),
        change("4", "p", dec, jan, None, 1)], SCHEMAS["sim_cards"])
    history = spark.createDataFrame([("2", "p", dec, None)], SCHEMAS["cycle_history"])
    archive = spark.createDataFrame([("5", "p", nov, dec, None), ("4", "p", nov, dec, None)], SCHEMAS["sim_archive"])
    period = periods.period(dt.date(2027, 1, 25))
    found = sim_operators.sim_churn(sim_operators.deactivations(cards),
                                    sim_operators.lapses(cards, history, archive, period)).collect()
    december = dt.date(2026, 12, 1)
    assert {tuple(r) for r in found} == {("p", december, 1, 1, 2), ("q", december, 0, 1, 1), (None, december, 0, 1, 1),
                                         ("p", dt.date(2027, 1, 1), 0, 1, 1)}


def test_usage_is_held_against_every_cycle_of_its_sim(spark):
    def day(n):
        return dt.date(2027, 1, n)

    cards = [("1", "p", day(1), day(10), "active", dt.datetime(2027, 1, 1)), ("1", "p", day(1), day(10), "idle", dt.datetime(2027, 1, 2)),
             ("2", "p", day(9), day(3), "active", dt.datetime(2027, 1, 1)), ("3", "p", None, day(30), "active", dt.datetime(2027, 1, 1))]
    cycles = sim_operators.sim_cycles(
        spark.createDataFrame(cards, SCHEMAS["sim_cards"]),
        spark.createDataFrame([("1", "q", day(11), day(15)), ("1", "p", day(4), None)], SCHEMAS["cycle_history"]),
        spark.createDataFrame([("1", "p", day(2), day(3), dt.datetime(2027, 1, 4))], SCHEMAS["sim_archive"]))
    used = [("1", "p", day(10)), ("1", "p", day(14)), ("1", "q", day(14)), ("1", "p", day(15)), ("1", "q", day(1)),
            ("2", "p", day(5)), ("3", "p", day(5)), ("4", "p", day(5))]
    days = spark.createDataFrame(used, "imsi string, product_id string, event_date date")
    found = {tuple(r)[:3]: r.coverage for r in sim_operators.cycle_coverage(days, cycles).collect()}
    assert [found[u] for u in used] == ["covered", "other_product", "covered", "no_cycle", "other_product",
                                        "no_cycle", "no_cycle", "unknown_sim"]


def test_sims_move_to_the_cheapest_package_that_still_fits(spark):
    packages = [("own", "o", "AA", 30.0, 50.0), ("small", "s", "AA", 5.0, 2.0), ("twin", "t", "AA", 5.0, 2.0),
                ("dear", "d", "AA", 9.0, 1.0), ("mid", "m", "AA", 10.0, 20.0), ("trial", "Test one", "AA", 1.0, 99.0),
                ("nameless", None, "AA", 1.0, 99.0), ("abroad", "a", "BB", 1.0, 99.0), ("free", "f", "AA", None, 99.0)]
    packages = spark.createDataFrame(packages, "product_id string, product_name string, home_country_code string, "
                                               "month_usd double, month_gb double")
    used = [("own", "1", 2.0), ("own", "2", None), ("own", "3", 2.5), ("own", "4", 21.0), ("small", "5", 1.0), ("mid", "6", 0.5)]
    found = cost.package_rightsizing(spark.createDataFrame(used, "product_id string, imsi string, usage_gb double"), packages)
    assert sorted(map(tuple, found.collect())) == [
        ("mid", "small", 1, 0.5, 10.0, 5.0, 5.0), ("own", "mid", 1, 2.5, 30.0, 10.0, 20.0),
        ("own", "small", 2, 2.0, 60.0, 10.0, 50.0)]
