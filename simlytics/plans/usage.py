"""Usage and capacity jobs over one data folder.

``as_of`` is the run date; the jobs report the day before.  Each job returns
the DataFrame of its result; ``utilization_snapshot`` and
``utilization_backfill`` also write the partitioned utilization table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simlytics.functions.periods import ReportingPeriod, period
from simlytics.operators import sims as S
from simlytics.operators import usage as U
from simlytics.plans.workspace import (folder_exists, materialize, replace_partition, replace_partitions,
                                       table_dir)
from simlytics.sources.tables import Tables

RUN_DATE = dt.date(2027, 1, 25)


def stage(method):
    """Build a stage's DataFrame once per run, so that every consumer shares one
    plan object (Spark then reuses its exchanges instead of recomputing it)."""
    name = method.__name__

    def wrapper(self):
        cache = self.__dict__.setdefault("_stages", {})
        if name not in cache:
            cache[name] = method(self)
        return cache[name]

    wrapper.__name__ = name
    wrapper.__doc__ = method.__doc__
    return wrapper


class UsageRun:
    """All usage and capacity stages of one run date, built once and shared."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date | str = RUN_DATE,
                 tables: Tables | None = None, dates: ReportingPeriod | DatedPeriod | None = None,
                 **known: DataFrame):
        """``known`` names stages whose result is there already."""
        self.t = tables or Tables(spark, data_dir)
        self.p = dates or period(as_of)
        self._stages = dict(known)

    # --- usage -------------------------------------------------------------------
    @stage
    def billable(self) -> DataFrame:
        t = self.t
        return U.billable_usage(t.usage_records, t.products, t.networks, t.billing_rules, self.p)

    @stage
    def totals(self) -> DataFrame:
        """Month-to-date totals per product, country and locality.  Small, and
        read by every usage stage, so written once: the usage records are then
        scanned once per run."""
        return materialize(U.usage_totals(self.billable()), "usage_totals")

    @stage
    def roaming(self) -> DataFrame:
        return U.roaming_usage(self.totals())

    @stage
    def product_usage(self) -> DataFrame:
        return U.product_usage(self.totals())

    @stage
    def local(self) -> DataFrame:
        return U.local_usage(self.totals())

    # --- capacity ----------------------------------------------------------------
    @stage
    def current(self) -> DataFrame:
        return S.current_sims(self.t.sim_cards)

    @stage
    def terms(self) -> DataFrame:
        return U.billing_terms(self.t.products, self.p)

    @stage
    def cohorts(self) -> DataFrame:
        """SIM cohorts per product and cycle; small and read by every capacity
        and cost stage, so written once (SIM state is folded once per run)."""
        return materialize(U.cycle_cohorts(self.current(), self.t.products, self.t.billing_rules, self.p),
                           "cycle_cohorts")

    @stage
    def aligned(self) -> DataFrame:
        return U.aligned_capacity(self.cohorts())

    @stage
    def carryover(self) -> DataFrame:
        return U.carryover_cohorts(self.t.cycle_history, self.cohorts(), self.p)

    @stage
    def capacity(self) -> DataFrame:
        return U.purchased_capacity(self.cohorts(), self.aligned(), self.carryover(), self.p)

    # --- snapshot ----------------------------------------------------------------
    @stage
    def allocation(self) -> DataFrame:
        return U.roaming_allocation(self.roaming(), self.product_usage(), self.capacity())

    @stage
    def labels(self) -> DataFrame:
        return U.label_countries(self.roaming(), self.local(), self.t.networks, self.t.billing_rules)

    @stage
    def snapshot(self) -> DataFrame:
        return U.utilization_rows(self.allocation(), self.local(), self.capacity(),
                                  self.t.networks, self.t.billing_rules, self.p)


def billable_usage(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """The reporting month's billable usage records with country and GB."""
    return UsageRun(spark, data_dir, as_of).billable()


def roaming_usage(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Month-to-date roaming GB per product and visited country."""
    return UsageRun(spark, data_dir, as_of).roaming()


def product_usage(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Month-to-date GB per product."""
    return UsageRun(spark, data_dir, as_of).product_usage()


def local_usage(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Month-to-date local GB per product, credited to its top country."""
    return UsageRun(spark, data_dir, as_of).local()


def billing_terms(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Cycle length, month factor and capped allowance per product."""
    return UsageRun(spark, data_dir, as_of).terms()


def cycle_cohorts(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """SIM cohorts touching the reporting month."""
    return UsageRun(spark, data_dir, as_of).cohorts()


def aligned_capacity(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Full-month GB of products with at most two cohorts."""
    return UsageRun(spark, data_dir, as_of).aligned()


def carryover_cohorts(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Finished cycles of staggered products reaching into the month."""
    return UsageRun(spark, data_dir, as_of).carryover()


def purchased_capacity(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Purchased GB in the month per product."""
    return UsageRun(spark, data_dir, as_of).capacity()


def roaming_allocation(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Roaming countries' share of purchased GB."""
    return UsageRun(spark, data_dir, as_of).allocation()


def label_countries(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Product-country rows with English and local names, overrides applied."""
    return UsageRun(spark, data_dir, as_of).labels()


def read_snapshot(spark: SparkSession, path: str, snapshot_date: dt.date) -> DataFrame:
    df = spark.read.parquet(path).filter(F.col("snapshot_date") == F.lit(snapshot_date))
    return df.select(*U.SNAPSHOT_COLUMNS)


def utilization_snapshot(spark: SparkSession, data_dir: str, as_of=RUN_DATE,
                         path: str | None = None) -> DataFrame:
    """Daily job: compute yesterday's utilization snapshot and write it as that
    date's partition of the utilization table (a rerun replaces it)."""
    run = UsageRun(spark, data_dir, as_of)
    path = path or table_dir(spark, data_dir, "utilization")
    replace_partition(run.snapshot(), path, "snapshot_date", run.p.snapshot_date)
    return read_snapshot(spark, path, run.p.snapshot_date)


def daily_usage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily usage, local usage, active SIMs and records per visited country, all dates."""
    t = Tables(spark, data_dir)
    billable = U.billable_records(t.usage_records, t.products, t.networks, t.billing_rules, None, None)
    return U.daily_country_usage(billable)


def approx_active_sims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active SIMs per visited country and day."""
    t = Tables(spark, data_dir)
    return U.approx_country_sims(
        U.billable_records(t.usage_records, t.products, t.networks, t.billing_rules, None, None))


def run_dates(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


FIRST_BACKFILL = dt.date(2026, 11, 21)


def utilization_backfill(spark: SparkSession, data_dir: str, first_run: dt.date | str = FIRST_BACKFILL,
                         last_run: dt.date | str = RUN_DATE, path: str | None = None) -> DataFrame:
    """Rebuild the utilization snapshots of every run date in [first_run, last_run]."""
    path = path or table_dir(spark, data_dir, "utilization")
    return backfill(spark, data_dir, first_run, last_run, path, "snapshot_date",
                    lambda **known: UsageRun(spark, data_dir, last_run, **known).snapshot()).select(*U.SNAPSHOT_COLUMNS)


class DatedTables(Tables):
    """The input tables, with products and their rules repeated for every day of a range."""

    def __init__(self, spark: SparkSession, data_dir: str, first: dt.date, last: dt.date):
        super().__init__(spark, data_dir)
        plain = Tables(spark, data_dir)
        self.products = on_days(plain.products, F.lit(first), F.lit(last))
        self.billing_rules = on_days(plain.billing_rules, F.lit(first), F.lit(last))


class DatedPeriod:
    """The reporting dates of rows whose product_id comes from ``on_days``."""

    snapshot_date = property(lambda self: F.col("product_id.day"))

    @property
    def live_date(self) -> Column:
        day = self.snapshot_date
        return F.when(day == F.last_day(day), day).otherwise(F.date_add(day, 1))


def on_days(rows: DataFrame, first: Column, last: Column) -> DataFrame:
    """Repeat ``rows`` for each day from ``first`` to ``last``; the day becomes a part of product_id.

    Every usage and cost stage works per product, so with such ids one plan
    reports all days, each by itself.
    """
    days = rows.where(first <= last).withColumn("_day", F.explode(F.sequence(first, last)))
    return days.withColumn("product_id", F.struct(F.col("_day").alias("day"), F.col("product_id").alias("id"))).drop("_day")


def backfill(spark: SparkSession, data_dir: str, first_run: dt.date | str, last_run: dt.date | str, path: str,
             column: str, rebuild: Callable[..., DataFrame]) -> DataFrame:
    """Rebuild the daily partitions that the runs of [first_run, last_run] wrote to the table at ``path``.

    All days are worked out by one plan.  ``rebuild(tables=..., dates=..., totals=...,
    cohorts=..., carryover=...)`` returns the rows of a run whose product ids hold the
    day too (``on_days``).  The usage records are aggregated once into daily totals,
    which count for all later days of their month; SIM cohorts are counted once a month.

    The rows are written to a work folder first and then replace the partitions in one
    go.  If a backfill stops while it replaces them, the next call does only that again;
    otherwise every call works from the tables as they are then, late records included.
    """
    first, last = period(first_run), period(last_run)
    work = f"{path}_backfill_{first.as_of:%Y%m%d}_{last.as_of:%Y%m%d}"
    days = [d - dt.timedelta(days=1) for d in run_dates(first.as_of, last.as_of)]
    if _step(spark, work) != "computed":
        t = Tables(spark, data_dir)
        _mark(spark, work, "computing")
        billable = U.billable_records(t.usage_records, t.products, t.networks, t.billing_rules,
                                      first.month_start, last.snapshot_date)
        daily = materialize(U.daily_usage_totals(billable), "daily_usage")
        until = F.least(F.last_day("event_date"), F.lit(last.snapshot_date))
        totals = U.usage_totals(on_days(daily, F.greatest("event_date", F.lit(first.snapshot_date)), until))
        current = materialize(S.current_sims(t.sim_cards), "current_sims")
        cohorts, carryover = [], []
        for start in sorted({d.replace(day=1) for d in days}):
            of_month = [d for d in days if d.replace(day=1) == start]
            run = UsageRun(spark, data_dir, of_month[-1] + dt.timedelta(days=1), current=current)
            for tables, rows in ((cohorts, run.cohorts()), (carryover, run.carryover())):
                tables.append(on_days(rows, F.lit(of_month[0]), F.lit(of_month[-1])))
        rows = rebuild(tables=DatedTables(spark, data_dir, days[0], days[-1]), dates=DatedPeriod(),
                       totals=materialize(totals, "usage_totals"),
                       cohorts=materialize(reduce(DataFrame.union, cohorts), "cycle_cohorts"),
                       carryover=materialize(reduce(DataFrame.union, carryover), "carryover"))
        rows.withColumn("product_id", F.col("product_id.id")).write.mode("overwrite").parquet(f"{work}/rows")
        _mark(spark, work, "computed")
    replace_partitions(spark.read.parquet(f"{work}/rows"), path, column, days)
    _mark(spark, work, "written")
    return spark.read.parquet(path).filter(F.col(column).between(F.lit(days[0]), F.lit(days[-1])))


def _step(spark: SparkSession, work: str) -> str | None:
    """How far the last backfill in this work folder came."""
    if not folder_exists(spark, f"{work}/step/_SUCCESS"):
        return None
    return spark.read.schema("step string").parquet(f"{work}/step").first().step


def _mark(spark: SparkSession, work: str, step: str) -> None:
    spark.createDataFrame([(step,)], "step string").coalesce(1).write.mode("overwrite").parquet(f"{work}/step")


def usage_restatement(spark: SparkSession, data_dir: str, first_run: dt.date | str = FIRST_BACKFILL,
                      last_run: dt.date | str = RUN_DATE) -> DataFrame:
    """How far each published month-to-date usage figure has moved since, because records arrived late."""
    t, first, last = Tables(spark, data_dir), period(first_run), period(last_run)
    billable = U.billable_records(t.usage_records, t.products, t.networks, t.billing_rules,
                                  first.month_start, last.snapshot_date, with_arrival=True)
    return U.usage_restatement(billable, first.snapshot_date, last.snapshot_date)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the usage queries return for the default run date 2027-01-25: the
# reporting month is January 2027 up to and including 2027-01-24, and each
# record is its earliest arrival.
KEPT_PRODUCTS_SQL = """
SELECT product_id FROM products p
WHERE product_id NOT IN (SELECT product_id FROM billing_rules
                         WHERE rule = 'exclude_product' AND product_id IS NOT NULL)
  AND (supplier_id IS NULL
       OR supplier_id NOT IN (SELECT supplier_id FROM billing_rules
                              WHERE rule = 'exclude_supplier' AND supplier_id IS NOT NULL))
"""

# Among rows with the same latest updated_at, non-NULL and larger values win.
CURRENT_SIMS_SQL = """
SELECT imsi, product_id, cycle_start, cycle_end, status, updated_at
FROM sim_cards
QUALIFY row_number() OVER (
    PARTITION BY imsi
    ORDER BY updated_at DESC, product_id DESC NULLS LAST, cycle_start DESC NULLS LAST,
             cycle_end DESC NULLS LAST, status DESC NULLS LAST) = 1
"""

# Billable records of every event date.
BILLABLE_RECORDS_SQL = f"""
WITH rec AS (
    SELECT cdr_id, imsi, product_id, mcc, up_bytes, down_bytes, is_local,
           CAST(timezone('UTC', event_ts) AS DATE) AS event_date
    FROM usage_records
    QUALIFY row_number() OVER (PARTITION BY cdr_id ORDER BY received_ts) = 1),
kept_products AS ({KEPT_PRODUCTS_SQL}),
mcc_country AS (
    SELECT mcc, min(country_code) AS country_code FROM networks GROUP BY mcc)
SELECT r.cdr_id, r.imsi, r.product_id, r.mcc, m.country_code, r.event_date, r.is_local,
       CAST(r.up_bytes + r.down_bytes AS DOUBLE) / 1073741824 AS usage_gb
FROM rec r
JOIN kept_products k ON r.product_id = k.product_id
JOIN mcc_country m ON r.mcc = m.mcc
"""

BILLABLE_USAGE_SQL = f"""
SELECT * FROM ({BILLABLE_RECORDS_SQL}) b
WHERE event_date BETWEEN DATE '2027-01-01' AND DATE '2027-01-24'
"""

ROAMING_USAGE_SQL = f"""
SELECT product_id, country_code, sum(usage_gb) AS usage_gb
FROM ({BILLABLE_USAGE_SQL}) b
WHERE is_local = false
GROUP BY product_id, country_code
"""

PRODUCT_USAGE_SQL = f"""
SELECT product_id, sum(usage_gb) AS usage_gb
FROM ({BILLABLE_USAGE_SQL}) b
GROUP BY product_id
"""

BILLING_TERMS_SQL = """
SELECT product_id, billing_cycle, package_type, cycle_days,
       CAST(dim AS DOUBLE) / cycle_days AS month_factor, allowance_gb
FROM (
    SELECT product_id, billing_cycle, package_type, dim,
           CAST(CASE billing_cycle WHEN '1月' THEN dim WHEN '30天' THEN 30
                                   WHEN '90天' THEN 90 WHEN '28天' THEN 28 END AS INTEGER) AS cycle_days,
           CASE WHEN allowance_gb > 60 THEN 60.0 ELSE allowance_gb END AS allowance_gb
    FROM products, (SELECT day(last_day(DATE '2027-01-24')) AS dim) d) t
"""

CYCLE_COHORTS_SQL = f"""
WITH cur AS ({CURRENT_SIMS_SQL}),
terms AS ({BILLING_TERMS_SQL}),
g AS (
    SELECT product_id, cycle_start, cycle_end, count(DISTINCT imsi) AS sims
    FROM cur
    WHERE product_id IS NOT NULL AND cycle_start IS NOT NULL AND cycle_end IS NOT NULL
      AND product_id IN ({KEPT_PRODUCTS_SQL})
      AND ((cycle_start >= DATE '2026-12-01' AND cycle_start < DATE '2027-01-01'
            AND cycle_end >= DATE '2027-01-01' AND cycle_end < DATE '2027-02-01')
        OR (cycle_start >= DATE '2027-01-01' AND cycle_start < DATE '2027-02-01'
            AND cycle_end >= DATE '2027-01-01' AND cycle_end < DATE '2027-03-01'))
    GROUP BY product_id, cycle_start, cycle_end),
c AS (
    SELECT g.*, t.cycle_days, t.month_factor, t.allowance_gb,
           CAST(CASE WHEN g.cycle_start < DATE '2027-01-01' THEN day(g.cycle_end)
                     ELSE 31 - day(g.cycle_start) + 1 END AS INTEGER) AS covered_days
    FROM g JOIN terms t ON t.product_id = g.product_id)
SELECT product_id, cycle_start, cycle_end, sims, cycle_days, month_factor, allowance_gb,
       covered_days,
       CAST(covered_days AS DOUBLE) / cycle_days * allowance_gb * sims AS cohort_gb,
       count(*) OVER (PARTITION BY product_id) AS cohorts
FROM c
"""

ALIGNED_CAPACITY_SQL = f"""
SELECT product_id, sum(sims) AS sims,
       min(allowance_gb) * sum(sims) * min(month_factor) AS capacity_gb
FROM ({CYCLE_COHORTS_SQL}) c
WHERE cohorts IN (1, 2)
GROUP BY product_id
"""

CARRYOVER_COHORTS_SQL = f"""
WITH stag AS (SELECT DISTINCT product_id FROM ({CYCLE_COHORTS_SQL}) c WHERE cohorts > 2),
terms AS ({BILLING_TERMS_SQL}),
h AS (
    SELECT DISTINCT imsi, product_id, cycle_start, renewal_date FROM cycle_history
    WHERE product_id IN (SELECT product_id FROM stag)
      AND cycle_start >= DATE '2026-12-01' AND cycle_start < DATE '2027-01-01'
      AND renewal_date >= DATE '2027-01-01' AND renewal_date < DATE '2027-02-01'),
g AS (
    SELECT product_id, cycle_start, renewal_date, count(DISTINCT imsi) AS sims
    FROM h GROUP BY product_id, cycle_start, renewal_date)
SELECT g.product_id, g.cycle_start, g.renewal_date, g.sims,
       CAST(day(g.renewal_date) - 1 AS INTEGER) AS covered_days,
       CAST(day(g.renewal_date) - 1 AS DOUBLE) / t.cycle_days * t.allowance_gb * g.sims AS cohort_gb
FROM g JOIN terms t ON t.product_id = g.product_id
"""

PURCHASED_CAPACITY_SQL = f"""
SELECT product_id, 'aligned' AS kind, sims, capacity_gb FROM ({ALIGNED_CAPACITY_SQL}) a
UNION ALL
SELECT product_id, 'staggered' AS kind, sum(sims) AS sims, sum(cohort_gb) AS capacity_gb
FROM (
    SELECT product_id, sims, cohort_gb FROM ({CYCLE_COHORTS_SQL}) c
    WHERE cohorts > 2 AND cycle_start <= DATE '2027-01-25' AND cycle_end >= DATE '2027-01-25'
    UNION ALL
    SELECT product_id, sims, cohort_gb FROM ({CARRYOVER_COHORTS_SQL}) k) s
GROUP BY product_id
"""

LOCAL_USAGE_SQL = f"""
WITH l AS (
    SELECT product_id, country_code, sum(usage_gb) AS s
    FROM ({BILLABLE_USAGE_SQL}) b WHERE is_local
    GROUP BY product_id, country_code)
SELECT product_id, country_code AS top_country, total AS usage_gb
FROM (SELECT *, sum(s) OVER (PARTITION BY product_id) AS total,
             row_number() OVER (PARTITION BY product_id
                                ORDER BY s DESC NULLS LAST, country_code DESC) AS rn
      FROM l) r
WHERE rn = 1
"""

ROAMING_ALLOCATION_SQL = f"""
WITH j AS (
    SELECT r.product_id, r.country_code, r.usage_gb,
           coalesce(CASE WHEN pc.capacity_gb = 0 THEN NULL ELSE pu.usage_gb / pc.capacity_gb END,
                    1.0) AS ratio
    FROM ({ROAMING_USAGE_SQL}) r
    JOIN ({PURCHASED_CAPACITY_SQL}) pc ON pc.product_id = r.product_id
    LEFT JOIN ({PRODUCT_USAGE_SQL}) pu ON pu.product_id = r.product_id)
SELECT product_id, country_code, usage_gb, ratio,
       CASE WHEN ratio = 0 THEN NULL ELSE usage_gb / ratio END AS capacity_gb
FROM j
"""

# One override per product: the rule with the smallest rule_id.
COUNTRY_OVERRIDES_SQL = """
SELECT product_id, country_code, country_name, local_name FROM billing_rules
WHERE rule = 'override_country' AND product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY rule_id) = 1
"""

# Names per code: smallest country_name (NULL last), then smallest local_name (NULL last).
COUNTRY_NAMES_SQL = """
SELECT country_code, country_name, local_name FROM networks
WHERE country_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country_code
                           ORDER BY country_name NULLS LAST, local_name NULLS LAST) = 1
"""

LABEL_COUNTRIES_SQL = f"""
WITH x AS (
    SELECT product_id, 'roaming' AS source, country_code FROM ({ROAMING_USAGE_SQL}) r
    UNION ALL
    SELECT product_id, 'local' AS source, top_country FROM ({LOCAL_USAGE_SQL}) l),
ov AS ({COUNTRY_OVERRIDES_SQL}),
nm AS ({COUNTRY_NAMES_SQL})
SELECT x.product_id, x.source,
       CASE WHEN ov.product_id IS NOT NULL THEN ov.country_code ELSE x.country_code END AS country_code,
       CASE WHEN ov.product_id IS NOT NULL THEN ov.country_name ELSE nm.country_name END AS country_name,
       CASE WHEN ov.product_id IS NOT NULL THEN ov.local_name ELSE nm.local_name END AS local_name
FROM x
LEFT JOIN ov ON ov.product_id = x.product_id
LEFT JOIN nm ON nm.country_code = x.country_code
"""

UTILIZATION_SNAPSHOT_SQL = f"""
WITH x AS (
    SELECT product_id, country_code, false AS is_local, usage_gb, capacity_gb
    FROM ({ROAMING_ALLOCATION_SQL}) r
    UNION ALL
    SELECT l.product_id, l.top_country, true, l.usage_gb, pc.capacity_gb
    FROM ({LOCAL_USAGE_SQL}) l
    LEFT JOIN ({PURCHASED_CAPACITY_SQL}) pc ON pc.product_id = l.product_id),
ov AS ({COUNTRY_OVERRIDES_SQL}),
nm AS ({COUNTRY_NAMES_SQL})
SELECT DATE '2027-01-24' AS snapshot_date, x.product_id,
       CASE WHEN ov.product_id IS NOT NULL THEN ov.country_code ELSE x.country_code END AS country_code,
       CASE WHEN ov.product_id IS NOT NULL THEN ov.country_name ELSE nm.country_name END AS country_name,
       CASE WHEN ov.product_id IS NOT NULL THEN ov.local_name ELSE nm.local_name END AS local_name,
       x.is_local, x.usage_gb, x.capacity_gb
FROM x
LEFT JOIN ov ON ov.product_id = x.product_id
LEFT JOIN nm ON nm.country_code = x.country_code
"""

DAILY_USAGE_SERIES_SQL = f"""
SELECT country_code, event_date, sum(usage_gb) AS usage_gb,
       sum(CASE WHEN is_local THEN usage_gb END) AS local_gb,
       count(DISTINCT imsi) AS active_sims, count(*) AS records
FROM ({BILLABLE_RECORDS_SQL}) b
GROUP BY country_code, event_date
"""

USAGE_RESTATEMENT_SQL = f"""
WITH runs AS (
    SELECT CAST(d AS DATE) AS snapshot_date
    FROM generate_series(DATE '2026-11-20', DATE '2027-01-24', INTERVAL 1 DAY) g(d)),
arrived AS (SELECT cdr_id, min(received_ts) AS received_ts FROM usage_records GROUP BY cdr_id),
b AS (SELECT r.*, a.received_ts FROM ({BILLABLE_RECORDS_SQL}) r JOIN arrived a USING (cdr_id))
SELECT s.snapshot_date, b.product_id, count(*) AS records,
       count(*) FILTER (WHERE timezone('UTC', b.received_ts) >= s.snapshot_date + 1) AS late_records,
       coalesce(sum(b.usage_gb) FILTER (WHERE timezone('UTC', b.received_ts) < s.snapshot_date + 1), 0) AS published_gb,
       coalesce(sum(b.usage_gb), 0) AS restated_gb
FROM runs s JOIN b ON b.event_date BETWEEN date_trunc('month', s.snapshot_date) AND s.snapshot_date
GROUP BY s.snapshot_date, b.product_id
"""
