"""Month-to-date usage and purchased capacity (the daily utilization snapshot).

The CDR fact is scanned once per run: records of the reporting month are
filtered by a pushed timestamp range, joined to the (broadcast, size-checked)
product and network dimensions, deduplicated by cdr_id and reduced to one row
per (product, country, locality).  Roaming, product and local totals are all
derived from that small aggregate, so a hot product only ever meets partial
aggregation.  SIM cohorts are computed once and feed both capacity and cost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simlytics.functions.dates import ts_in_dates, utc_date
from simlytics.functions.joins import bounded_broadcast
from simlytics.functions.periods import ReportingPeriod
from simlytics.sources.rules import billable_products, country_overrides

GB = float(2 ** 30)
ALLOWANCE_CAP_GB = 60.0

# Billing-cycle labels as stored on products: one calendar month, or a fixed
# number of days.  Any other label (or NULL) has no cycle length.
MONTHLY_LABEL = "1月"
DAY_LABELS = {"30天": 30, "90天": 90, "28天": 28}


def bytes_to_gb(up: Column, down: Column) -> Column:
    """(up + down) / 2^30; NULL when either count is NULL."""
    return (up + down) / F.lit(GB)


def mcc_countries(networks: DataFrame) -> DataFrame:
    """One country per MCC; where an MCC repeats, the smallest country_code wins."""
    return (networks.filter(F.col("mcc").isNotNull())
            .groupBy("mcc").agg(F.min("country_code").alias("country_code")))


RECORD_COLUMNS = ["cdr_id", "imsi", "product_id", "mcc", "up_bytes", "down_bytes", "is_local",
                  "event_ts", "received_ts"]


def earliest_arrivals(usage: DataFrame, with_copies: bool = False,
                      columns: list[str] | None = None) -> DataFrame:
    """Each cdr_id once, as its earliest arrival (smallest received_ts).

    Re-sends of a record normally agree, but a damaged copy may not; taking
    the earliest arrival keeps the choice deterministic.  One grouped ``min``
    over a (received_ts, ...) struct aggregates partially on every executor
    before the shuffle on cdr_id, so a record with many copies costs one row
    per map task.  ``columns`` limits the carried columns; ``with_copies``
    adds the number of stored copies.
    """
    keep = columns or RECORD_COLUMNS
    rest = [c for c in keep if c not in ("cdr_id", "received_ts")]
    aggs = [F.min(F.struct("received_ts", *rest)).alias("r")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    g = usage.groupBy("cdr_id").agg(*aggs)
    cols = ["cdr_id", *[F.col(f"r.{c}").alias(c) for c in rest], F.col("r.received_ts").alias("received_ts")]
    if with_copies:
        cols.append("copies")
    return g.select(*cols)


def billable_records(usage: DataFrame, products: DataFrame, networks: DataFrame,
                     rules: DataFrame, first: dt.date | None, last: dt.date | None,
                     with_arrival: bool = False) -> DataFrame:
    """Usage records with event date in [first, last] that can be billed.

    Each cdr_id once, as its earliest arrival; product must be a billable product and the MCC a known
    network (exact comparisons).  Columns: cdr_id, imsi, product_id, mcc,
    country_code, event_date, is_local, usage_gb, and received_ts if asked for.
    """
    cols = ["cdr_id", "imsi", "product_id", "mcc", "up_bytes", "down_bytes", "is_local", "event_ts"]
    recs = (earliest_arrivals(usage.filter(ts_in_dates("event_ts", first, last)), columns=cols)
            .filter(F.col("product_id").isNotNull() & F.col("mcc").isNotNull()))
    prods = bounded_broadcast(billable_products(products, rules).select("product_id").distinct())
    nets = bounded_broadcast(mcc_countries(networks))
    joined = recs.join(prods, "product_id").join(nets, "mcc")
    return joined.select(
        "cdr_id", "imsi", "product_id", "mcc", "country_code",
        utc_date("event_ts").alias("event_date"), "is_local",
        bytes_to_gb(F.col("up_bytes"), F.col("down_bytes")).alias("usage_gb"),
        *(["received_ts"] if with_arrival else []))


def billable_usage(usage: DataFrame, products: DataFrame, networks: DataFrame,
                   rules: DataFrame, p: ReportingPeriod) -> DataFrame:
    """The reporting month's billable records, up to and including the snapshot day."""
    return billable_records(usage, products, networks, rules, p.month_start, p.snapshot_date)


def usage_totals(billable: DataFrame) -> DataFrame:
    """GB per (product_id, country_code, is_local); the one aggregate of the fact."""
    return (billable.groupBy("product_id", "country_code", "is_local")
            .agg(F.sum("usage_gb").alias("usage_gb")))


def daily_usage_totals(billable: DataFrame) -> DataFrame:
    """GB per (event_date, product_id, country_code, is_local).

    Records are deduplicated by cdr_id and each has one event date, so daily
    totals add up to any date range; backfills aggregate the fact once into this
    table and derive every day's month-to-date totals from it.
    """
    return (billable.groupBy("event_date", "product_id", "country_code", "is_local")
            .agg(F.sum("usage_gb").alias("usage_gb")))


def roaming_usage(totals: DataFrame) -> DataFrame:
    """Month-to-date roaming GB per (product, country); NULL is_local is not roaming."""
    return (totals.filter(F.col("is_local") == F.lit(False))
            .groupBy("product_id", "country_code").agg(F.sum("usage_gb").alias("usage_gb")))


def product_usage(totals: DataFrame) -> DataFrame:
    """Month-to-date GB per product, local and roaming together."""
    return totals.groupBy("product_id").agg(F.sum("usage_gb").alias("usage_gb"))


def local_usage(totals: DataFrame) -> DataFrame:
    """All local GB of a product, credited to its top local country.

    The top country has the largest month-to-date local sum; ties go to the
    greatest code and NULL sums rank last.
    """
    local = (totals.filter(F.col("is_local") == F.lit(True))
             .groupBy("product_id", "country_code").agg(F.sum("usage_gb").alias("usage_gb")))
    key = F.struct(F.col("usage_gb").isNotNull().alias("k"), F.col("usage_gb").alias("u"),
                   F.col("country_code").alias("c"))
    agg = local.groupBy("product_id").agg(F.max(key).alias("top"), F.sum("usage_gb").alias("usage_gb"))
    return agg.select("product_id", F.col("top.c").alias("top_country"), "usage_gb")


def billing_terms(products: DataFrame, p: ReportingPeriod,
                  cap_gb: float = ALLOWANCE_CAP_GB) -> DataFrame:
    """Cycle length, month factor and capped allowance of each product."""
    bc = F.col("billing_cycle")
    days = F.when(bc == MONTHLY_LABEL, F.lit(p.days_in_month))
    for label, n in DAY_LABELS.items():
        days = days.when(bc == label, F.lit(n))
    a = F.col("allowance_gb")
    return products.select(
        "product_id", "billing_cycle", "package_type",
        days.cast("int").alias("cycle_days"),
        (F.lit(float(p.days_in_month)) / days).alias("month_factor"),
        F.when(a > F.lit(cap_gb), F.lit(cap_gb)).otherwise(a).alias("allowance_gb"))


def cycle_cohorts(current: DataFrame, products: DataFrame, rules: DataFrame,
                  p: ReportingPeriod) -> DataFrame:
    """SIMs sharing (product, cycle start, cycle end) whose cycle touches the month.

    A cycle qualifies if it starts last month and ends this month, or starts this
    month and ends this month or next.  ``current`` holds one row per SIM, so a
    grouped count equals the distinct SIM count.
    """
    start, end = F.col("cycle_start"), F.col("cycle_end")
    in_prev = (start >= F.lit(p.prev_month_start)) & (start < F.lit(p.month_start))
    in_cur = (start >= F.lit(p.month_start)) & (start < F.lit(p.next_month_start))
    ends_cur = (end >= F.lit(p.month_start)) & (end < F.lit(p.next_month_start))
    ends_cur_or_next = (end >= F.lit(p.month_start)) & (end < F.lit(p.month_after_next_start))
    kept = (current.filter(F.col("product_id").isNotNull() & start.isNotNull() & end.isNotNull())
            .filter((in_prev & ends_cur) | (in_cur & ends_cur_or_next)))
    grouped = (kept.groupBy("product_id", "cycle_start", "cycle_end")
               .agg(F.count(F.lit(1)).alias("sims")))
    terms = billing_terms(billable_products(products, rules), p).drop("billing_cycle", "package_type")
    cohorts = grouped.join(terms, "product_id")
    covered = F.when(start < F.lit(p.month_start), F.dayofmonth(end)) \
        .otherwise(F.lit(p.days_in_month) - F.dayofmonth(start) + 1)
    cohorts = cohorts.withColumn("covered_days", covered.cast("int"))
    return cohorts.select(
        "product_id", "cycle_start", "cycle_end", "sims", "cycle_days", "month_factor",
        "allowance_gb", "covered_days",
        (F.col("covered_days") / F.col("cycle_days") * F.col("allowance_gb") * F.col("sims"))
        .alias("cohort_gb"),
        F.count(F.lit(1)).over(Window.partitionBy("product_id")).alias("cohorts"))


def aligned_capacity(cohorts: DataFrame) -> DataFrame:
    """Full-month GB of products with one or two cohorts: allowance x SIMs x month factor."""
    g = (cohorts.filter(F.col("cohorts") <= 2)
         .groupBy("product_id")
         .agg(F.sum("sims").alias("sims"), F.max("allowance_gb").alias("a"),
              F.max("month_factor").alias("f")))
    return g.select("product_id", "sims", (F.col("a") * F.col("sims") * F.col("f")).alias("capacity_gb"))


def carryover_cohorts(history: DataFrame, cohorts: DataFrame, p: ReportingPeriod) -> DataFrame:
    """Finished cycles of staggered products that started last month and renewed this month.

    The renewal day itself is not covered.  Repeated history rows count once.
    """
    staggered = (cohorts.filter(F.col("cohorts") > 2)
                 .groupBy("product_id")
                 .agg(F.max("cycle_days").alias("cycle_days"), F.max("allowance_gb").alias("allowance_gb")))
    start, renew = F.col("cycle_start"), F.col("renewal_date")
    h = history.filter(renew.isNotNull()
                       & (start >= F.lit(p.prev_month_start)) & (start < F.lit(p.month_start))
                       & (renew >= F.lit(p.month_start)) & (renew < F.lit(p.next_month_start)))
    g = (h.join(staggered.select("product_id"), "product_id", "left_semi")
         .groupBy("product_id", "cycle_start", "renewal_date")
         .agg(F.count_distinct("imsi").alias("sims")))
    g = g.join(staggered, "product_id").withColumn("covered_days", (F.dayofmonth(renew) - 1).cast("int"))
    return g.select(
        "product_id", "cycle_start", "renewal_date", "sims", "covered_days",
        (F.col("covered_days") / F.col("cycle_days") * F.col("allowance_gb") * F.col("sims"))
        .alias("cohort_gb"))


def live_cohorts(cohorts: DataFrame, p: ReportingPeriod) -> DataFrame:
    """Cohorts of staggered products whose cycle spans the live date (both ends inclusive)."""
    live = F.lit(p.live_date)
    return cohorts.filter((F.col("cohorts") > 2) & (F.col("cycle_start") <= live)
                          & (F.col("cycle_end") >= live))


def purchased_capacity(cohorts: DataFrame, aligned: DataFrame, carryover: DataFrame,
                       p: ReportingPeriod) -> DataFrame:
    """One row per product: aligned capacity, or live plus carried-over cohorts."""
    a = aligned.select("product_id", F.lit("aligned").alias("kind"), "sims", "capacity_gb")
    parts = (live_cohorts(cohorts, p).select("product_id", "sims", "cohort_gb")
             .unionByName(carryover.select("product_id", "sims", "cohort_gb")))
    s = (parts.groupBy("product_id")
         .agg(F.sum("sims").alias("sims"), F.sum("cohort_gb").alias("capacity_gb"))
         .select("product_id", F.lit("staggered").alias("kind"), "sims", "capacity_gb"))
    return a.unionByName(s)


def roaming_allocation(roaming: DataFrame, products_usage: DataFrame,
                       capacity: DataFrame) -> DataFrame:
    """Each roaming country's share of purchased GB, scaled by the utilization ratio."""
    cap = capacity.select("product_id", F.col("capacity_gb").alias("product_capacity_gb"))
    pu = products_usage.select("product_id", F.col("usage_gb").alias("product_usage_gb"))
    j = roaming.join(cap, "product_id").join(pu, "product_id", "left")
    ratio = F.coalesce(F.try_divide(F.col("product_usage_gb"), F.col("product_capacity_gb")),
                       F.lit(1.0))
    j = j.withColumn("ratio", ratio)
    return j.select("product_id", "country_code", "usage_gb", "ratio",
                    F.try_divide(F.col("usage_gb"), F.col("ratio")).alias("capacity_gb"))


def country_names(networks: DataFrame) -> DataFrame:
    """Names per country_code: the row with the smallest country_name (NULL last),
    ties by the smallest local_name (NULL last)."""
    key = F.struct(F.col("country_name").isNull().alias("n"), F.col("country_name").alias("cn"),
                   F.col("local_name").isNull().alias("m"), F.col("local_name").alias("ln"))
    return (networks.filter(F.col("country_code").isNotNull())
            .groupBy("country_code").agg(F.min(key).alias("k"))
            .select("country_code", F.col("k.cn").alias("country_name"),
                    F.col("k.ln").alias("local_name")))


def label_rows(rows: DataFrame, networks: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace country_code by a product's override and attach English and local names.

    An override replaces code and both names together, NULLs included.  Other
    rows take names from the networks table; unknown codes get NULL names.
    """
    ov = country_overrides(rules).select(
        "product_id", F.lit(True).alias("_ov"), F.col("country_code").alias("_ov_code"),
        F.col("country_name").alias("_ov_name"), F.col("local_name").alias("_ov_local"))
    names = country_names(networks)
    j = rows.join(ov, "product_id", "left").join(names, "country_code", "left")
    has = F.col("_ov").isNotNull()
    labelled = (j.withColumn("country_code", F.when(has, F.col("_ov_code")).otherwise(F.col("country_code")))
                .withColumn("country_name", F.when(has, F.col("_ov_name")).otherwise(F.col("country_name")))
                .withColumn("local_name", F.when(has, F.col("_ov_local")).otherwise(F.col("local_name"))))
    return labelled.drop("_ov", "_ov_code", "_ov_name", "_ov_local")


def label_countries(roaming: DataFrame, local: DataFrame, networks: DataFrame,
                    rules: DataFrame) -> DataFrame:
    """Roaming and local (product, country) rows with names; repeats are kept."""
    rows = (roaming.select("product_id", F.lit("roaming").alias("source"), "country_code")
            .unionByName(local.select("product_id", F.lit("local").alias("source"),
                                      F.col("top_country").alias("country_code"))))
    return label_rows(rows, networks, rules).select(
        "product_id", "source", "country_code", "country_name", "local_name")


SNAPSHOT_COLUMNS = ["snapshot_date", "product_id", "country_code", "country_name", "local_name",
                    "is_local", "usage_gb", "capacity_gb"]


def utilization_rows(allocation: DataFrame, local: DataFrame, capacity: DataFrame,
                     networks: DataFrame, rules: DataFrame, p: ReportingPeriod) -> DataFrame:
    """Roaming rows plus one local row per product, labelled and dated yesterday.

    The local row carries the product's whole purchased capacity (NULL if none);
    rows are not merged afterwards, so (product, country) may repeat.
    """
    roam = allocation.select("product_id", "country_code", F.lit(False).alias("is_local"),
                             "usage_gb", "capacity_gb")
    loc = (local.join(capacity.select("product_id", "capacity_gb"), "product_id", "left")
           .select("product_id", F.col("top_country").alias("country_code"),
                   F.lit(True).alias("is_local"), "usage_gb", "capacity_gb"))
    labelled = label_rows(roam.unionByName(loc), networks, rules)
    return labelled.select(F.lit(p.snapshot_date).alias("snapshot_date"), *SNAPSHOT_COLUMNS[1:])


def daily_country_usage(billable: DataFrame) -> DataFrame:
    """Daily usage, local usage, active SIMs and records per visited country."""
    local_gb = F.when(F.col("is_local") == F.lit(True), F.col("usage_gb"))
    return (billable.groupBy("country_code", "event_date")
            .agg(F.sum("usage_gb").alias("usage_gb"), F.sum(local_gb).alias("local_gb"),
                 F.count_distinct("imsi").alias("active_sims"), F.count(F.lit(1)).alias("records")))


def approx_country_sims(billable: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct SIMs per (visited country, day) by HyperLogLog++.

    ``billable`` holds the records of the daily series, so both have the same rows.
    """
    return (billable.groupBy("country_code", "event_date")
            .agg(F.approx_count_distinct("imsi", rsd).alias("active_sims")))


def usage_restatement(billable: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Month-to-date usage per product as published on each day from ``first`` to ``last``, and as known now.

    A record was published with a day's figure if it had arrived by the end of
    that day; otherwise it is late.  Records are reduced to totals per event and
    arrival day first, so only these few rows are repeated for the days of the
    month whose figures they belong to.
    """
    totals = (billable.groupBy("product_id", "event_date", utc_date("received_ts").alias("arrived"))
              .agg(F.count("*").alias("n"), F.sum("usage_gb").alias("gb")))
    from_day = F.greatest("event_date", F.lit(first))
    to_day = F.least(F.last_day("event_date"), F.lit(last))
    days = (totals.filter(from_day <= to_day)
            .withColumn("snapshot_date", F.explode(F.sequence(from_day, to_day))))
    late = F.col("arrived") > F.col("snapshot_date")
    nothing = F.lit(0.0)
    return days.groupBy("snapshot_date", "product_id").agg(
        F.sum("n").alias("records"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late_records"),
        F.coalesce(F.sum(F.when(~late, F.col("gb"))), nothing).alias("published_gb"),
        F.coalesce(F.sum("gb"), nothing).alias("restated_gb"))
