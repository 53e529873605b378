"""SIM state and per-SIM usage.

``current_sims`` folds SIM change rows into one current row per SIM.  It is a
grouped ``max`` over ``(updated_at, ...)`` structs, so it aggregates partially on
each executor before the shuffle, is independent of arrival order and is
idempotent: applying the same changes twice gives the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simlytics.functions.dates import ts_in_dates, utc_date
from simlytics.functions.periods import ReportingPeriod
from simlytics.operators.usage import earliest_arrivals

SIM_COLUMNS = ["imsi", "product_id", "cycle_start", "cycle_end", "status", "updated_at"]


def current_sims(sim_cards: DataFrame) -> DataFrame:
    """One row per imsi: its change row with the greatest updated_at."""
    latest = (sim_cards.groupBy("imsi")
              .agg(F.max(F.struct("updated_at", "product_id", "cycle_start", "cycle_end", "status"))
                   .alias("s")))
    return latest.select("imsi", "s.product_id", "s.cycle_start", "s.cycle_end", "s.status",
                         "s.updated_at")


def merge_sim_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert change rows into a current-state table (both keyed by imsi)."""
    return current_sims(state.select(*SIM_COLUMNS).unionByName(changes.select(*SIM_COLUMNS)))


def distinct_records(usage: DataFrame, columns: list[str]) -> DataFrame:
    """Each cdr_id once, as its earliest arrival, keeping ``columns``."""
    cols = ["cdr_id"] + [c for c in columns if c not in ("cdr_id", "received_ts")]
    return earliest_arrivals(usage, columns=cols).select(*cols)


def sim_cycle_usage(sims: DataFrame, usage: DataFrame, products: DataFrame) -> DataFrame:
    """Usage of each SIM within its current cycle against its product allowance.

    Records are matched to the SIM by imsi and UTC event date within the cycle,
    whatever product they carry.  Records are first reduced to one row per
    (imsi, day) with partial aggregation, so a SIM with a huge number of records
    never reaches the join as more than one row per day.
    """
    live = sims.filter(F.col("cycle_start").isNotNull() & F.col("cycle_end").isNotNull()
                       & (F.col("cycle_start") <= F.col("cycle_end")))
    daily = (distinct_records(usage, ["imsi", "up_bytes", "down_bytes", "event_ts"])
             .select("imsi", utc_date("event_ts").alias("event_date"),
                     ((F.col("up_bytes") + F.col("down_bytes")) / F.lit(float(2 ** 30))).alias("gb"))
             .groupBy("imsi", "event_date")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("gb").alias("gb")))
    matched = (live.select("imsi", "cycle_start", "cycle_end")
               .join(daily, "imsi")
               .filter(F.col("event_date").between(F.col("cycle_start"), F.col("cycle_end")))
               .groupBy("imsi")
               .agg(F.sum("n").alias("records"), F.sum("gb").alias("gb")))
    allowance = products.select("product_id", "allowance_gb")
    out = (live.join(matched, "imsi", "left")
           .join(allowance, "product_id", "left"))
    usage_gb = F.coalesce(F.col("gb"), F.lit(0.0))
    return out.select(
        "imsi", "product_id", "cycle_start", "cycle_end",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        usage_gb.alias("usage_gb"),
        F.col("allowance_gb"),
        F.try_divide(usage_gb, F.col("allowance_gb")).alias("used_share"))


def idle_sims(sims: DataFrame, usage: DataFrame, p: ReportingPeriod) -> DataFrame:
    """Active SIMs in a live cycle with no usage record since the cycle began.

    Any record counts, valid or not.  A SIM is idle exactly when its latest
    event date up to the snapshot day falls before its cycle start, so records
    collapse to one ``max`` per imsi (partially aggregated, skew-proof) before
    they meet the SIM table.  Records before the earliest live cycle are not read.
    """
    s = p.snapshot_date
    live = sims.filter((F.col("status") == "active") & (F.col("cycle_start") <= F.lit(s))
                       & (F.col("cycle_end") >= F.lit(s)))
    earliest = live.agg(F.min("cycle_start")).first()[0]
    last_seen = (usage.filter(ts_in_dates("event_ts", earliest, s))
                 .groupBy("imsi").agg(F.max(utc_date("event_ts")).alias("last_date")))
    joined = live.join(last_seen, "imsi", "left")
    idle = joined.filter(F.col("last_date").isNull() | (F.col("last_date") < F.col("cycle_start")))
    return idle.select("imsi", "product_id", "cycle_start", "cycle_end",
                       (F.datediff(F.lit(s), F.col("cycle_start")) + 1).cast("int").alias("idle_days"))


def top_sims(per_sim: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The ``k`` heaviest SIMs of each product (ties by smallest imsi).

    A hot product may hold a large share of all SIMs, so ranking runs in two
    steps: first inside (product, hash bucket of imsi) partitions, keeping ``k``
    per bucket, then over at most ``k x buckets`` survivors per product.
    """
    order = [F.col("usage_gb").desc(), F.col("imsi").asc()]
    bucketed = per_sim.withColumn("_b", F.pmod(F.xxhash64("imsi"), F.lit(buckets)))
    w1 = Window.partitionBy("product_id", "_b").orderBy(*order)
    pre = bucketed.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy("product_id").orderBy(*order)
    ranked = pre.withColumn("rank", F.row_number().over(w2)).filter(F.col("rank") <= k)
    return ranked.select("product_id", F.col("rank").cast("int"), "imsi", "usage_gb")


def sim_month_usage(billable: DataFrame) -> DataFrame:
    """Month-to-date GB per (product, SIM); pairs whose sum is NULL are left out."""
    return (billable.groupBy("product_id", "imsi").agg(F.sum("usage_gb").alias("usage_gb"))
            .filter(F.col("usage_gb").isNotNull()))


def usage_quantiles(per_sim: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact SIM count and approximate 0.5, 0.95, 0.99 quantiles per product.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot product
    is summarised partially on every executor; the returned values are actual
    SIM totals within 1/accuracy of the requested rank.
    """
    q = F.percentile_approx("usage_gb", [0.5, 0.95, 0.99], accuracy)
    agg = per_sim.groupBy("product_id").agg(F.count(F.lit(1)).alias("sims"), q.alias("q"))
    return agg.select("product_id", "sims", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))


def deactivations(sim_cards: DataFrame) -> DataFrame:
    """(imsi, product_id, month) of each change from active to another status.

    The product is that of the SIM's row before the change.
    """
    w = Window.partitionBy("imsi").orderBy("updated_at")
    changes = (sim_cards.select("imsi", "product_id", "status", "updated_at").distinct()
               .select("imsi", "status", "updated_at", F.lag("product_id").over(w).alias("product_id"),
                       F.lag("status").over(w).alias("before")))
    return (changes.filter("before = 'active' and status != 'active'")
            .select("imsi", "product_id", F.trunc(utc_date("updated_at"), "month").alias("month")))


def lapses(sim_cards: DataFrame, history: DataFrame, archive: DataFrame, p: ReportingPeriod) -> DataFrame:
    """(imsi, product_id, month) of each cycle that ended before the snapshot day and was a SIM's last."""
    starts = (sim_cards.select("imsi", "cycle_start").unionByName(history.select("imsi", "cycle_start"))
              .unionByName(archive.select("imsi", "cycle_start"))
              .groupBy("imsi").agg(F.max("cycle_start").alias("last_start")))
    cycle = ["imsi", "product_id", "cycle_start", "cycle_end"]
    ended = (current_sims(sim_cards).select(*cycle).unionByName(archive.select(*cycle))
             .filter((F.col("cycle_start") <= F.col("cycle_end")) & (F.col("cycle_end") < F.lit(p.snapshot_date))))
    return (ended.join(starts, "imsi").filter("cycle_start = last_start")
            .select("imsi", "product_id", F.trunc("cycle_end", "month").alias("month")))


def sim_churn(deactivated: DataFrame, lapsed: DataFrame) -> DataFrame:
    """SIMs per product and month that were deactivated, that lapsed, or either.

    Events are first reduced to one row per SIM, so a product with most of the
    SIMs only meets partial sums.
    """
    events = (deactivated.withColumn("deactivated", F.lit(1)).withColumn("lapsed", F.lit(0))
              .unionByName(lapsed.withColumn("deactivated", F.lit(0)).withColumn("lapsed", F.lit(1))))
    per_sim = events.groupBy("product_id", "month", "imsi").agg(
        F.max("deactivated").alias("deactivated"), F.max("lapsed").alias("lapsed"))
    return per_sim.groupBy("product_id", "month").agg(
        F.sum("deactivated").alias("deactivated"), F.sum("lapsed").alias("lapsed"), F.count("*").alias("churned"))


STATE = ["product_id", "cycle_start", "cycle_end", "status"]


def sim_periods(changes: DataFrame) -> DataFrame:
    """Every SIM change with the validity of the period that it belongs to.

    A period starts with a change to another state and lasts until the next one
    starts (NULL: still open).  Changes that only repeat the state are kept, as a
    change that arrives later may fall before them and split their period.
    """
    states = changes.groupBy("imsi", "updated_at").agg(F.max(F.struct(*STATE)).alias("state"))
    up = Window.partitionBy("imsi").orderBy("updated_at")
    down = Window.partitionBy("imsi").orderBy(F.desc("updated_at")).rowsBetween(Window.unboundedPreceding, -1)
    starts = ~F.col("state").eqNullSafe(F.lag("state").over(up))
    rows = states.withColumn("start", F.when(starts, F.col("updated_at")))
    return (rows.withColumn("valid_from", F.max("start").over(up)).withColumn("valid_to", F.min("start").over(down))
            .select("imsi", "state.*", "updated_at", "valid_from", "valid_to"))


def sim_cycles(sim_cards: DataFrame, history: DataFrame, archive: DataFrame) -> DataFrame:
    """Every cycle that a SIM ever had (imsi, product_id, cycle_start, last_day).

    last_day is NULL where a bound is missing or inverted: such a cycle holds no day.
    """
    cycle = ["imsi", "product_id", "cycle_start"]
    cycles = (sim_cards.select(*cycle, F.col("cycle_end").alias("last_day"))
              .unionByName(archive.select(*cycle, F.col("cycle_end").alias("last_day")))
              .unionByName(history.select(*cycle, F.date_sub("renewal_date", 1).alias("last_day"))))
    valid = F.when(F.col("cycle_start") <= F.col("last_day"), F.col("last_day"))
    return cycles.groupBy(*cycle).agg(F.max(valid).alias("last_day"))


def cycle_coverage(usage_days: DataFrame, cycles: DataFrame) -> DataFrame:
    """Add to each (imsi, product_id, event_date) row which purchased cycle stands behind it.

    covered: a cycle of the same product holds the day; other_product: another
    cycle of the SIM does; no_cycle: the SIM is known; unknown_sim.  A day is held
    when the latest end of all cycles begun by then has not passed, so days and
    cycles are sorted together and never paired.
    """
    rows = usage_days.withColumn("day", F.col("event_date")).unionByName(
        cycles.select("imsi", "product_id", F.col("cycle_start").alias("day"), "last_day", F.lit(True).alias("known")),
        allowMissingColumns=True)
    begun = F.max("last_day")
    of_sim, of_product = Window.partitionBy("imsi"), Window.partitionBy("imsi", "product_id")
    coverage = (F.when(begun.over(of_product.orderBy("day")) >= F.col("day"), "covered")
                .when(begun.over(of_sim.orderBy("day")) >= F.col("day"), "other_product")
                .when(F.max("known").over(of_sim), "no_cycle").otherwise("unknown_sim"))
    return (rows.withColumn("coverage", coverage).filter("event_date is not null")
            .select(*usage_days.columns, "coverage"))


def usage_per_sim_day(records: DataFrame) -> DataFrame:
    return records.groupBy("imsi", "product_id", "event_date").agg(
        F.count("*").alias("records"), F.sum("usage_gb").alias("usage_gb"))


def usage_reconciliation(covered_days: DataFrame) -> DataFrame:
    """Records, SIMs and usage per month, product and coverage."""
    return (covered_days.groupBy(F.trunc("event_date", "month").alias("month"), "product_id", "coverage")
            .agg(F.sum("records").alias("records"), F.count_distinct("imsi").alias("sims"),
                 F.sum("usage_gb").alias("usage_gb")))
