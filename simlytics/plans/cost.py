"""Cost jobs: flat-package and pooled-tier month-to-date cost.

The snapshot-driven stages read the utilization snapshot of the period; the
daily ``month_to_date_cost`` job reads the *written* snapshot partition and
writes its own ``product_cost`` partition, replacing that period on a rerun.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlytics.functions.periods import period
from simlytics.operators import cost as C
from simlytics.plans.usage import (ALIGNED_CAPACITY_SQL, BILLABLE_RECORDS_SQL, BILLING_TERMS_SQL,
                                   CARRYOVER_COHORTS_SQL, CYCLE_COHORTS_SQL, FIRST_BACKFILL,
                                   KEPT_PRODUCTS_SQL, PURCHASED_CAPACITY_SQL, RUN_DATE,
                                   UTILIZATION_SNAPSHOT_SQL, UsageRun, backfill, on_days, read_snapshot, stage)
from simlytics.sources.rules import billable_products
from simlytics.plans.workspace import has_partition, materialize, replace_partition, table_dir


class CostRun(UsageRun):
    """Cost stages of one run date on top of its usage and capacity stages."""

    def __init__(self, spark, data_dir, as_of=RUN_DATE, snapshot: DataFrame | None = None, **kw):
        super().__init__(spark, data_dir, as_of, **kw)
        self._snapshot = snapshot

    @stage
    def snap(self) -> DataFrame:
        return self._snapshot if self._snapshot is not None else self.snapshot()

    def use_snapshot(self, snapshot: DataFrame) -> None:
        """Cost from ``snapshot`` (for example the written partition) while
        sharing this run's other stages; call before any cost stage is built."""
        self._snapshot = snapshot

    @stage
    def prices(self) -> DataFrame:
        return C.package_price_usd(self.t.products)

    @stage
    def pooled(self) -> DataFrame:
        return C.pooled_volume(self.snap(), self.cohorts(), self.t.products)

    @stage
    def normalized(self) -> DataFrame:
        return C.normalize_tariffs(self.t.tariffs, self.t.networks, self.t.products)

    @stage
    def tiers(self) -> DataFrame:
        return C.country_tiers(self.normalized())

    @stage
    def tiered(self) -> DataFrame:
        return C.tiered_cost(self.pooled(), self.tiers())

    @stage
    def aligned_cost(self) -> DataFrame:
        return C.aligned_cost(self.cohorts(), self.aligned(), self.prices())

    @stage
    def staggered_cost(self) -> DataFrame:
        return C.staggered_cost(self.cohorts(), self.carryover(), self.prices(), self.p)

    @stage
    def package_cost(self) -> DataFrame:
        return C.package_cost(self.aligned_cost(), self.staggered_cost(), self.capacity())

    @stage
    def allocated(self) -> DataFrame:
        return C.allocate_cost(self.package_cost(), self.snap())

    @stage
    def mtd_cost(self) -> DataFrame:
        return C.month_to_date_cost(self.allocated(), self.tiered(), self.p)


def pooled_volume(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Yesterday's snapshot capacity per product and country of volume-billed products."""
    return CostRun(spark, data_dir, as_of).pooled()


def normalize_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tariff rows per listed MCC with country, per-GB rate and cleaned bounds."""
    return CostRun(spark, data_dir).normalized()


def country_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier table per pooled product and country."""
    return CostRun(spark, data_dir).tiers()


def tiered_cost(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Graduated volume charge per pooled product and country."""
    return CostRun(spark, data_dir, as_of).tiered()


def package_price_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD price of one package of each product."""
    return CostRun(spark, data_dir).prices()


def aligned_cost(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Month-to-date package cost of products with at most two cohorts."""
    return CostRun(spark, data_dir, as_of).aligned_cost()


def staggered_cost(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Month-to-date package cost of staggered products."""
    return CostRun(spark, data_dir, as_of).staggered_cost()


def package_cost(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Purchased capacity and flat-package cost per product."""
    return CostRun(spark, data_dir, as_of).package_cost()


def allocate_cost(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Package cost split over snapshot countries by capacity."""
    return CostRun(spark, data_dir, as_of).allocated()


def month_to_date_cost(spark: SparkSession, data_dir: str, as_of=RUN_DATE,
                       snapshot_path: str | None = None, cost_path: str | None = None) -> DataFrame:
    """Daily job: cost yesterday's written snapshot and write the period's
    partition of the product_cost table (a rerun replaces it).

    The snapshot is made here only if ``utilization_snapshot`` has not written it."""
    snapshot_path = snapshot_path or table_dir(spark, data_dir, "utilization")
    cost_path = cost_path or table_dir(spark, data_dir, "product_cost")
    run = CostRun(spark, data_dir, as_of)
    if not has_partition(spark, snapshot_path, "snapshot_date", run.p.snapshot_date):
        replace_partition(run.snapshot(), snapshot_path, "snapshot_date", run.p.snapshot_date)
    run.use_snapshot(read_snapshot(spark, snapshot_path, run.p.snapshot_date))
    replace_partition(run.mtd_cost(), cost_path, "period", run.p.snapshot_date)
    out = spark.read.parquet(cost_path).filter(F.col("period") == F.lit(run.p.snapshot_date))
    return out.select("period", "product_id", "country_code", "pricing_model", "cost")


def cost_backfill(spark: SparkSession, data_dir: str, first_run: dt.date | str = FIRST_BACKFILL,
                  last_run: dt.date | str = RUN_DATE, path: str | None = None) -> DataFrame:
    """Rebuild the month-to-date cost partitions of every run date in [first_run, last_run].

    Each date's utilization is worked out anew, not read from written snapshots,
    so late records count.
    """
    path = path or table_dir(spark, data_dir, "product_cost")
    days = [F.lit(period(run).snapshot_date) for run in (first_run, last_run)]

    def rebuild(**known: DataFrame) -> DataFrame:
        run = CostRun(spark, data_dir, last_run, tiers=on_days(CostRun(spark, data_dir).tiers(), *days), **known)
        run.use_snapshot(materialize(run.snapshot(), "utilization_snapshot"))
        return run.mtd_cost()

    return backfill(spark, data_dir, first_run, last_run, path, "period", rebuild) \
        .select("period", "product_id", "country_code", "pricing_model", "cost")


def cost_per_gb(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Month-to-date cost per used GB for each product and country."""
    run = CostRun(spark, data_dir, as_of)
    snap = materialize(run.snapshot(), "utilization_snapshot")
    run.use_snapshot(snap)
    return C.cost_per_gb(run.mtd_cost(), snap)


def package_rightsizing(spark: SparkSession, data_dir: str, as_of=dt.date(2027, 1, 1)) -> DataFrame:
    """SIMs that would cost less on another package that still covers their month.

    Run on the first of a month, so that the finished month counts whole.
    """
    run = CostRun(spark, data_dir, as_of)
    sim_usage = run.billable().groupBy("product_id", "imsi").agg(F.sum("usage_gb").alias("usage_gb"))
    packages = C.month_packages(billable_products(run.t.products, run.t.billing_rules), run.terms(), run.prices())
    return C.package_rightsizing(sim_usage, packages)


def tariff_validation(spark: SparkSession, data_dir: str, quarantine_path: str | None = None,
                      clean_path: str | None = None) -> DataFrame:
    """Flag tariff rows for quarantine; clean rows are written for tier normalization."""
    t = CostRun(spark, data_dir).t.tariffs
    issues = C.tariff_issues(t)
    quarantine_path = quarantine_path or table_dir(spark, data_dir, "tariff_quarantine")
    clean_path = clean_path or table_dir(spark, data_dir, "tariffs_clean")
    issues.write.mode("overwrite").parquet(quarantine_path)
    flagged = spark.read.parquet(quarantine_path)
    t.join(flagged.select("fee_id").distinct(), "fee_id", "left_anti") \
        .write.mode("overwrite").parquet(clean_path)
    return flagged.select("fee_id", "product_id", "mccs", "issue")


# Reference SQL (DuckDB, tables registered as views under their names), for
# the default run date: the reporting day is 2027-01-24.
PACKAGE_PRICE_USD_SQL = """
SELECT product_id,
       coalesce(price_usd, CASE WHEN balance_currency = 'USD' THEN price * balance_rate
                                ELSE price * settle_rate END) AS price_usd
FROM products
"""

NORMALIZE_TARIFFS_SQL = """
WITH m AS (SELECT mcc, min(country_code) AS country_code FROM networks
           WHERE mcc IS NOT NULL GROUP BY mcc),
r AS (SELECT fee_id, product_id, unnest(string_split(mccs, ',')) AS mcc, fee, tier_start,
             tier_end, unit
      FROM tariffs)
SELECT r.fee_id, r.product_id, r.mcc, m.country_code, r.fee,
       p.settle_rate * r.fee * CASE WHEN r.unit = 'MB' THEN 1024.0 ELSE 1.0 END AS rate,
       r.tier_start AS raw_start,
       CASE WHEN r.tier_start < 0 THEN 0.0 ELSE r.tier_start END AS tier_start,
       CASE WHEN r.tier_end < 0 THEN 999999999.0 ELSE r.tier_end END AS tier_end
FROM r
LEFT JOIN m ON m.mcc = r.mcc
LEFT JOIN products p ON p.product_id = r.product_id
"""

COUNTRY_TIERS_SQL = f"""
WITH n AS ({NORMALIZE_TARIFFS_SQL}),
k AS (SELECT *, max(fee) OVER (PARTITION BY product_id, country_code, raw_start) AS top FROM n)
SELECT product_id, country_code, tier_start, tier_end, avg(rate) AS rate
FROM k
WHERE fee = top OR top IS NULL
GROUP BY product_id, country_code, tier_start, tier_end
"""

ALIGNED_COST_SQL = f"""
SELECT c.product_id, sum(c.month_factor * c.sims * pr.price_usd) AS cost
FROM ({CYCLE_COHORTS_SQL}) c
JOIN ({ALIGNED_CAPACITY_SQL}) a ON a.product_id = c.product_id AND a.capacity_gb > 0
LEFT JOIN ({PACKAGE_PRICE_USD_SQL}) pr ON pr.product_id = c.product_id
WHERE c.cohorts <= 2
GROUP BY c.product_id
"""

STAGGERED_COST_SQL = f"""
WITH c AS ({CYCLE_COHORTS_SQL}),
d AS (SELECT product_id, max(cycle_days) AS cycle_days FROM c WHERE cohorts > 2 GROUP BY product_id),
parts AS (
    SELECT product_id, sims, covered_days, cycle_days, cohort_gb FROM c
    WHERE cohorts > 2 AND cycle_start <= DATE '2027-01-25' AND cycle_end >= DATE '2027-01-25'
    UNION ALL
    SELECT k.product_id, k.sims, k.covered_days, d.cycle_days, k.cohort_gb
    FROM ({CARRYOVER_COHORTS_SQL}) k JOIN d ON d.product_id = k.product_id)
SELECT p.product_id, sum(CAST(p.covered_days AS DOUBLE) / p.cycle_days * p.sims * pr.price_usd) AS cost
FROM parts p LEFT JOIN ({PACKAGE_PRICE_USD_SQL}) pr ON pr.product_id = p.product_id
WHERE p.cohort_gb > 0
GROUP BY p.product_id
"""

PACKAGE_COST_SQL = f"""
SELECT c.product_id, pc.capacity_gb, c.cost
FROM (SELECT product_id, sum(cost) AS cost
      FROM (SELECT product_id, cost FROM ({ALIGNED_COST_SQL}) a
            UNION ALL
            SELECT product_id, cost FROM ({STAGGERED_COST_SQL}) s) u
      GROUP BY product_id) c
LEFT JOIN ({PURCHASED_CAPACITY_SQL}) pc ON pc.product_id = c.product_id
"""

POOLED_VOLUME_SQL = f"""
WITH flat AS (
    SELECT DISTINCT c.product_id FROM ({CYCLE_COHORTS_SQL}) c
    JOIN products p ON p.product_id = c.product_id
    WHERE p.package_type = 0)
SELECT product_id, country_code, sum(capacity_gb) AS volume_gb
FROM ({UTILIZATION_SNAPSHOT_SQL}) s
WHERE product_id NOT IN (SELECT product_id FROM flat)
GROUP BY product_id, country_code
"""

TIERED_COST_SQL = f"""
WITH j AS (
    SELECT v.product_id, v.country_code, v.volume_gb, t.tier_start, t.tier_end, t.rate,
           t.tier_end - t.tier_start AS width
    FROM ({POOLED_VOLUME_SQL}) v
    JOIN ({COUNTRY_TIERS_SQL}) t ON t.product_id = v.product_id AND t.country_code = v.country_code),
w AS (
    SELECT *, coalesce(sum(width) OVER (PARTITION BY product_id, country_code
                                        ORDER BY tier_start, tier_end
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM j),
g AS (
    SELECT product_id, country_code, max(volume_gb) AS volume_gb, min(width) AS min_width,
           sum(CASE WHEN volume_gb > tier_start
                    THEN rate * greatest(0.0, least(width, volume_gb - before)) END) AS cost
    FROM w GROUP BY product_id, country_code)
SELECT product_id, country_code, volume_gb, cost FROM g
WHERE volume_gb IS NOT NULL AND min_width >= 0 AND cost > 0
"""

ALLOCATE_COST_SQL = f"""
WITH caps AS (
    SELECT product_id, country_code, sum(capacity_gb) AS cap
    FROM ({UTILIZATION_SNAPSHOT_SQL}) s GROUP BY product_id, country_code),
j AS (
    SELECT pc.product_id, caps.country_code, pc.cost, caps.cap,
           CASE WHEN caps.product_id IS NOT NULL THEN 1 ELSE 0 END AS present
    FROM ({PACKAGE_COST_SQL}) pc LEFT JOIN caps ON caps.product_id = pc.product_id),
k AS (
    SELECT *, sum(present) OVER (PARTITION BY product_id) AS n,
           sum(cap) OVER (PARTITION BY product_id) AS total
    FROM j)
SELECT product_id, country_code,
       CASE WHEN n >= 2 THEN cost * CASE WHEN total = 0 THEN NULL ELSE cap / total END
            ELSE cost END AS cost
FROM k
"""

MONTH_TO_DATE_COST_SQL = f"""
SELECT DATE '2027-01-24' AS period, product_id, country_code, 'Regular' AS pricing_model, cost
FROM ({ALLOCATE_COST_SQL}) a
UNION ALL
SELECT DATE '2027-01-24', product_id, country_code, 'Pooling', cost
FROM ({TIERED_COST_SQL}) t
"""

COST_PER_GB_SQL = f"""
WITH c AS (SELECT product_id, country_code, sum(cost) AS cost
           FROM ({MONTH_TO_DATE_COST_SQL}) m GROUP BY product_id, country_code),
u AS (SELECT product_id, country_code, sum(usage_gb) AS usage_gb
      FROM ({UTILIZATION_SNAPSHOT_SQL}) s GROUP BY product_id, country_code)
SELECT c.product_id, c.country_code, c.cost, u.usage_gb,
       CASE WHEN u.usage_gb = 0 THEN NULL ELSE c.cost / u.usage_gb END AS cost_per_gb
FROM c LEFT JOIN u ON u.product_id = c.product_id
                  AND u.country_code IS NOT DISTINCT FROM c.country_code
"""

TARIFF_VALIDATION_SQL = """
WITH t AS (
    SELECT fee_id, product_id, mccs, fee, unit,
           CASE WHEN tier_start < 0 THEN 0.0 ELSE tier_start END AS s,
           CASE WHEN tier_end < 0 THEN 999999999.0 ELSE tier_end END AS e,
           count(*) OVER (PARTITION BY product_id, mccs, tier_start, tier_end, unit) AS dups
    FROM tariffs),
row_issues AS (
    SELECT fee_id, product_id, mccs, 'null_fee' AS issue FROM t WHERE fee IS NULL
    UNION ALL
    SELECT fee_id, product_id, mccs, 'bad_unit' FROM t WHERE unit IS NULL OR unit NOT IN ('GB', 'MB')
    UNION ALL
    SELECT fee_id, product_id, mccs, 'negative_width' FROM t WHERE e < s
    UNION ALL
    SELECT fee_id, product_id, mccs, 'duplicate_tier' FROM t WHERE dups > 1),
seq AS (
    SELECT *, lag(e) OVER w AS prev_e, row_number() OVER w AS i
    FROM (SELECT DISTINCT product_id, mccs, s, e FROM t) pairs
    WINDOW w AS (PARTITION BY product_id, mccs ORDER BY s, e)),
seq_issues AS (
    SELECT product_id, mccs, s, e,
           CASE WHEN i = 1 THEN CASE WHEN s > 0 THEN 'gap' END
                WHEN s > prev_e THEN 'gap'
                WHEN s < prev_e THEN 'overlap' END AS issue
    FROM seq)
SELECT fee_id, product_id, mccs, issue FROM row_issues
UNION ALL
SELECT t.fee_id, t.product_id, t.mccs, q.issue
FROM t JOIN seq_issues q
  ON q.product_id = t.product_id AND q.mccs = t.mccs AND q.s = t.s AND q.e = t.e
WHERE q.issue IS NOT NULL
"""

# December has as many days as the January of the billing terms.
PACKAGE_RIGHTSIZING_SQL = f"""
WITH p AS (
    SELECT product_id, product_name, home_country_code, t.month_factor * u.price_usd AS usd,
           t.month_factor * t.allowance_gb AS gb
    FROM products JOIN ({BILLING_TERMS_SQL}) t USING (product_id) JOIN ({PACKAGE_PRICE_USD_SQL}) u USING (product_id)
    WHERE products.package_type = 0 AND product_id IN ({KEPT_PRODUCTS_SQL})),
s AS (
    SELECT product_id, imsi, coalesce(sum(usage_gb), 0) AS usage_gb FROM ({BILLABLE_RECORDS_SQL}) b
    WHERE event_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-31' GROUP BY product_id, imsi),
m AS (
    SELECT s.product_id, s.imsi, s.usage_gb, o.usd AS own, c.product_id AS better_product_id, c.usd AS better
    FROM s JOIN p o USING (product_id)
    JOIN p c ON c.home_country_code = o.home_country_code AND c.gb >= s.usage_gb AND c.usd < o.usd
    WHERE c.product_name IS NOT NULL AND lower(c.product_name) NOT LIKE '%test%'
    QUALIFY row_number() OVER (PARTITION BY s.product_id, s.imsi ORDER BY c.usd, c.product_id) = 1)
SELECT product_id, better_product_id, count(*) AS sims, sum(usage_gb) AS usage_gb, sum(own) AS current_usd,
       sum(better) AS better_usd, sum(own) - sum(better) AS saving_usd
FROM m GROUP BY product_id, better_product_id
"""
