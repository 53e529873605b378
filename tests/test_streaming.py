"""Streaming jobs: restart after a stop gives the same final result, and the
result equals a brute-force computation over all rows.  All records below are
made up for the test."""

import datetime as dt
import os
from collections import defaultdict

from simlytics.operators.sims import SIM_COLUMNS
from simlytics.sources.tables import SCHEMAS
from simlytics.streaming import usage as ST

T = dt.datetime
D = dt.date
GB = 2 ** 30

# cdr_id, imsi, product_id, mcc, up, down, is_local, event_ts, received_ts
RECORDS = [
    (1, "s1", "p1", "214", GB, 0, False, T(2027, 1, 3, 10), T(2027, 1, 3, 11)),
    (1, "s1", "p1", "214", GB, 0, False, T(2027, 1, 3, 10), T(2027, 1, 3, 11)),        # copy
    (1, "s1", None, "214", GB, 0, False, T(2027, 1, 3, 10), T(2027, 1, 4, 9)),         # damaged re-send
    (2, "s1", "p1", "214", 0, GB // 2, False, T(2027, 1, 3, 23, 59), T(2027, 1, 5, 23, 59)),  # exactly 48 h
    (3, "s1", "p1", "214", GB, GB, False, T(2027, 1, 3, 12), T(2027, 1, 5, 12, 0, 1)),  # late by 1 s
    (4, "s2", None, "208", GB, 0, True, T(2027, 1, 4, 1), T(2027, 1, 4, 2)),           # NULL product
    (5, "s2", "p1", None, None, GB, True, T(2027, 1, 4, 3), T(2027, 1, 4, 4)),         # NULL mcc and bytes
    (6, "s2", "p2", "208", GB, GB, True, T(2027, 1, 6, 8), T(2027, 1, 6, 9)),
    (6, "s2", "p2", "208", GB, GB, True, T(2027, 1, 6, 8), T(2027, 1, 7, 9)),          # re-send, next file
    (7, "s3", "p2", "208", 3 * GB, 0, True, T(2027, 1, 7, 1), T(2027, 1, 7, 2)),
    (8, "s1", "p1", "214", GB, GB, False, T(2027, 1, 7, 5), T(2027, 1, 7, 6)),
]


def _write_files(spark, folder, rows, prefix="arrivals"):
    """One Parquet file per arrival day, in arrival order."""
    by_day = defaultdict(list)
    for r in rows:
        by_day[r[8].date()].append(r)
    for i, day in enumerate(sorted(by_day)):
        df = spark.createDataFrame(by_day[day], SCHEMAS["usage_records"])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{prefix}-{i:03d}"))
    return len(by_day)


def _expected_usage(rows):
    first = {}
    for r in sorted(rows, key=lambda r: r[8]):
        first.setdefault(r[0], r)
    out = defaultdict(lambda: [0, None])
    for r in first.values():
        if r[8] - r[7] > dt.timedelta(hours=48):
            continue
        key = (r[7].date(), r[2], r[3])
        out[key][0] += 1
        if r[4] is not None and r[5] is not None:
            out[key][1] = (out[key][1] or 0.0) + (r[4] + r[5]) / GB
    return {k: (v[0], v[1]) for k, v in out.items()}


def _usage_rows(df):
    return {(r.event_date, r.product_id, r.mcc): (r.records, r.usage_gb) for r in df.collect()}


def _stage(spark, tmp_path, name, rows):
    folder = str(tmp_path / name)
    _write_files(spark, folder, rows)
    return folder


def test_stream_usage_resumes_to_the_same_result(spark, tmp_path):
    files = sorted({r[8].date() for r in RECORDS})
    early = [r for r in RECORDS if r[8].date() <= files[2]]
    # the same arrival files, delivered in two runs with a stop in between
    landing = str(tmp_path / "landing")
    _write_files(spark, landing, early)
    source = os.path.join(landing, "*")
    ST.run_stream_usage(spark, source, max_files_per_trigger=1)
    _write_files(spark, landing, [r for r in RECORDS if r[8].date() > files[2]], prefix="later")
    resumed = _usage_rows(ST.run_stream_usage(spark, source, max_files_per_trigger=1))
    one_shot = _usage_rows(ST.run_stream_usage(spark, os.path.join(_stage(spark, tmp_path, "once", RECORDS), "*")))
    want = _expected_usage(RECORDS)
    assert resumed == one_shot == want
    assert want[(D(2027, 1, 3), "p1", "214")] == (2, 1.5)   # late record 3 and the re-send excluded


def test_rerunning_a_finished_stream_changes_nothing(spark, tmp_path):
    source = os.path.join(_stage(spark, tmp_path, "in", RECORDS), "*")
    first = _usage_rows(ST.run_stream_usage(spark, source))
    again = _usage_rows(ST.run_stream_usage(spark, source))
    assert first == again


def _breach_inputs(spark):
    sims = spark.createDataFrame(
        [("s1", "p1", D(2027, 1, 1), D(2027, 1, 31), "active", T(2027, 1, 1)),
         ("s2", "p2", D(2027, 1, 5), D(2027, 2, 4), "active", T(2027, 1, 5)),
         ("s3", "p2", None, None, "active", T(2027, 1, 1))], SIM_COLUMNS)
    products = spark.createDataFrame(
        [("p1", 2.0, 0), ("p2", 1.5, 0)], "product_id string, allowance_gb double, package_type int")
    return sims, products


def _expected_breaches(rows, sims, allowance):
    first = {}
    for r in sorted(rows, key=lambda r: r[8]):
        first.setdefault(r[0], r)
    out = {}
    for imsi, (product, start, end) in sims.items():
        if start is None:
            continue
        recs = sorted((r for r in first.values() if r[1] == imsi and start <= r[7].date() <= end
                       and r[4] is not None and r[5] is not None), key=lambda r: (r[7], r[0]))
        total, crossed = 0.0, None
        for r in recs:
            total += (r[4] + r[5]) / GB
            if crossed is None and total > allowance[product]:
                crossed = r[7]
        if crossed is not None:
            out[imsi] = (product, start, allowance[product], total, crossed)
    return out


def test_breach_stream_alerts_once_and_matches_brute_force(spark, tmp_path):
    sims, products = _breach_inputs(spark)
    landing = str(tmp_path / "landing")
    early = [r for r in RECORDS if r[8] < T(2027, 1, 6)]
    _write_files(spark, landing, early)
    source = os.path.join(landing, "*")
    ST.run_breach_stream(spark, source, sims, products, max_files_per_trigger=1)
    late = [r for r in RECORDS if r[8] >= T(2027, 1, 6)]
    _write_files(spark, landing, late, prefix="later")
    got = {r.imsi: (r.product_id, r.cycle_start, r.allowance_gb, r.usage_gb, r.breach_ts)
           for r in ST.run_breach_stream(spark, source, sims, products, max_files_per_trigger=1).collect()}
    want = _expected_breaches(RECORDS, {"s1": ("p1", D(2027, 1, 1), D(2027, 1, 31)),
                                        "s2": ("p2", D(2027, 1, 5), D(2027, 2, 4)),
                                        "s3": ("p2", None, None)}, {"p1": 2.0, "p2": 1.5})
    assert got == want
    assert set(want) == {"s1", "s2"}
    log = ST.alerts(spark, source).toPandas()
    assert sorted(log["imsi"]) == ["s1", "s2"]          # each breaching SIM alerted once


def test_renewed_sim_starts_its_total_anew_and_is_alerted_again(spark, tmp_path):
    products = spark.createDataFrame([("p1", 1.5, 0)], "product_id string, allowance_gb double, package_type int")

    def sims(start, end):
        return spark.createDataFrame([("s1", "p1", start, end, "active", T(2027, 1, 1))], SIM_COLUMNS)

    def record(i, day, size):
        return (i, "s1", "p1", "214", size, 0, False, T(2027, 1, day, 1), T(2027, 1, day, 2))

    source = str(tmp_path / "landing" / "*")
    _write_files(spark, str(tmp_path / "landing"), [record(1, 3, 2 * GB)])
    assert ST.run_breach_stream(spark, source, sims(D(2027, 1, 1), D(2027, 1, 10)), products).count() == 1
    _write_files(spark, str(tmp_path / "landing"), [record(2, 12, GB)], prefix="renewed")
    renewed = sims(D(2027, 1, 11), D(2027, 1, 20))
    assert ST.run_breach_stream(spark, source, renewed, products).count() == 0
    _write_files(spark, str(tmp_path / "landing"), [record(3, 13, GB)], prefix="third")
    assert [r.usage_gb for r in ST.run_breach_stream(spark, source, renewed, products).collect()] == [2.0]
    assert sorted(ST.alerts(spark, source).toPandas()["cycle_start"]) == [D(2027, 1, 1), D(2027, 1, 11)]


def test_ledger_has_few_files_per_date(spark, tmp_path):
    rows = spark.range(4000).repartition(8).selectExpr("id as cdr_id", "date_add(date'2027-01-01', cast(id % 5 as int)) as event_date")
    ST.Ledger(spark, str(tmp_path / "ledger")).write(rows, 0)
    assert len(list((tmp_path / "ledger").glob("*/*/*.parquet"))) == 5
    assert spark.read.parquet(str(tmp_path / "ledger")).count() == 4000


def test_stream_folder_does_not_depend_on_the_working_folder(spark, tmp_path, monkeypatch):
    here = ST.stream_dir(spark, "job", "hdfs://store/usage/*")
    monkeypatch.chdir(tmp_path)
    assert ST.stream_dir(spark, "job", "hdfs://store/usage/*") == here
