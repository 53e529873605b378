"""Month-to-date cost: flat packages prorated by cohort, pooled products by tiers.

Flat packages cost ``month factor x SIMs x package price`` for products whose
SIMs form at most two cohorts, and ``covered days / cycle days x SIMs x price``
over live and carried-over cohorts otherwise.  The cost of a product is split
over its snapshot countries in proportion to their capacity.  Pooled products
are charged by graduated volume tiers: a prefix sum over each (product,
country)'s ordered tiers replaces a row-by-row loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simlytics.functions.joins import bounded_broadcast
from simlytics.functions.periods import ReportingPeriod
from simlytics.operators.usage import live_cohorts, mcc_countries

OPEN_TIER_END = 999999999.0
MB_PER_GB = 1024.0


def pooled_volume(snapshot: DataFrame, cohorts: DataFrame, products: DataFrame) -> DataFrame:
    """Snapshot capacity per (product, country) of products billed by volume.

    A product is dropped if any of its cohorts belongs to a flat package
    (package_type 0); products without cohorts are kept.  Repeated keys are
    summed; a NULL country forms its own row.
    """
    flat = (cohorts.select("product_id").distinct()
            .join(products.filter(F.col("package_type") == 0).select("product_id"), "product_id"))
    kept = snapshot.join(flat, "product_id", "left_anti")
    return (kept.groupBy("product_id", "country_code")
            .agg(F.sum("capacity_gb").alias("volume_gb")))


def normalize_tariffs(tariffs: DataFrame, networks: DataFrame, products: DataFrame) -> DataFrame:
    """One row per tariff row and listed MCC, with country, per-GB rate and cleaned bounds.

    MCC list elements are not trimmed.  The rate is settle_rate x fee, times
    1024 for per-MB fees; bounds are cleaned (negative start 0, negative end
    open) but never converted between units.
    """
    rows = tariffs.select("fee_id", "product_id", F.explode(F.split("mccs", ",")).alias("mcc"),
                          "fee", "tier_start", "tier_end", "unit")
    j = (rows.join(mcc_countries(networks), "mcc", "left")
         .join(products.select("product_id", "settle_rate"), "product_id", "left"))
    unit_factor = F.when(F.col("unit") == "MB", F.lit(MB_PER_GB)).otherwise(F.lit(1.0))
    start, end = F.col("tier_start"), F.col("tier_end")
    return j.select(
        "fee_id", "product_id", "mcc", "country_code", "fee",
        (F.col("settle_rate") * F.col("fee") * unit_factor).alias("rate"),
        start.alias("raw_start"),
        F.when(start < 0, F.lit(0.0)).otherwise(start).alias("tier_start"),
        F.when(end < 0, F.lit(OPEN_TIER_END)).otherwise(end).alias("tier_end"))


def country_tiers(normalized: DataFrame) -> DataFrame:
    """Tier table per (product, country): the dearest stored fee wins per raw start,
    tied rates are averaged.  A group of only NULL fees keeps them all."""
    w = Window.partitionBy("product_id", "country_code", "raw_start")
    top = normalized.withColumn("_max", F.max("fee").over(w))
    kept = top.filter((F.col("fee") == F.col("_max")) | F.col("_max").isNull())
    return (kept.groupBy("product_id", "country_code", "tier_start", "tier_end")
            .agg(F.avg("rate").alias("rate")))


def tiered_cost(volume: DataFrame, tiers: DataFrame) -> DataFrame:
    """Graduated charge per (product, country).

    Tiers are ordered by start, then end; ``before`` is the summed width of
    earlier tiers and each tier charges ``rate x max(0, min(width, volume -
    before))`` once the volume exceeds its start.  Volume past the last finite
    tier is free.  Pairs with a negative width, NULL volume, no tiers or a
    non-positive total give no row.
    """
    j = volume.join(tiers, ["product_id", "country_code"])
    order = Window.partitionBy("product_id", "country_code").orderBy("tier_start", "tier_end")
    width = F.col("tier_end") - F.col("tier_start")
    j = (j.withColumn("_width", width)
         .withColumn("_before", F.coalesce(
             F.sum("_width").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))))
    v = F.col("volume_gb")
    part = F.when(v > F.col("tier_start"),
                  F.col("rate") * F.greatest(F.lit(0.0), F.least(F.col("_width"), v - F.col("_before"))))
    g = (j.groupBy("product_id", "country_code")
         .agg(F.max("volume_gb").alias("volume_gb"), F.sum(part).alias("cost"),
              F.min("_width").alias("_min_width")))
    return (g.filter(F.col("volume_gb").isNotNull() & (F.col("_min_width") >= 0) & (F.col("cost") > 0))
            .select("product_id", "country_code", "volume_gb", "cost"))


def package_price_usd(products: DataFrame) -> DataFrame:
    """USD price of one package: stored USD price, else converted list price."""
    converted = F.when(F.col("balance_currency") == "USD", F.col("price") * F.col("balance_rate")) \
        .otherwise(F.col("price") * F.col("settle_rate"))
    return products.select("product_id", F.coalesce(F.col("price_usd"), converted).alias("price_usd"))


def aligned_cost(cohorts: DataFrame, aligned: DataFrame, prices: DataFrame) -> DataFrame:
    """Cost of products with one or two cohorts and positive aligned capacity.

    Cohorts are summed as a bag: two cohorts of equal size both count.
    """
    pos = aligned.filter(F.col("capacity_gb") > 0).select("product_id")
    c = (cohorts.filter(F.col("cohorts") <= 2).join(pos, "product_id", "left_semi")
         .join(prices, "product_id", "left"))
    term = F.col("month_factor") * F.col("sims") * F.col("price_usd")
    return c.groupBy("product_id").agg(F.sum(term).alias("cost"))


def staggered_cost(cohorts: DataFrame, carryover: DataFrame, prices: DataFrame,
                   p: ReportingPeriod) -> DataFrame:
    """Prorated cost of staggered products over live and carried-over cohorts
    with positive capacity."""
    days = (cohorts.filter(F.col("cohorts") > 2).groupBy("product_id")
            .agg(F.max("cycle_days").alias("cycle_days")))
    live = live_cohorts(cohorts, p).select("product_id", "sims", "covered_days", "cycle_days", "cohort_gb")
    carried = carryover.join(days, "product_id").select(
        "product_id", "sims", "covered_days", "cycle_days", "cohort_gb")
    parts = live.unionByName(carried).filter(F.col("cohort_gb") > 0).join(prices, "product_id", "left")
    term = F.col("covered_days") / F.col("cycle_days") * F.col("sims") * F.col("price_usd")
    return parts.groupBy("product_id").agg(F.sum(term).alias("cost"))


def package_cost(aligned: DataFrame, staggered: DataFrame, capacity: DataFrame) -> DataFrame:
    """Flat-package cost and purchased capacity per product (bag union, then sum)."""
    costs = (aligned.select("product_id", "cost").unionByName(staggered.select("product_id", "cost"))
             .groupBy("product_id").agg(F.sum("cost").alias("cost")))
    return (costs.join(capacity.select("product_id", "capacity_gb"), "product_id", "left")
            .select("product_id", "capacity_gb", "cost"))


def allocate_cost(costs: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Split each product's cost over its snapshot countries by capacity share.

    With two or more countries each gets cost x capacity / total (NULL when the
    total is 0 or NULL); a single country gets the whole cost; a product without
    snapshot rows keeps its cost under a NULL country.
    """
    per_country = (snapshot.groupBy("product_id", "country_code")
                   .agg(F.sum("capacity_gb").alias("cap"), F.lit(True).alias("_present")))
    j = costs.select("product_id", "cost").join(per_country, "product_id", "left")
    w = Window.partitionBy("product_id")
    j = (j.withColumn("_n", F.count("_present").over(w))
         .withColumn("_total", F.sum("cap").over(w)))
    share = F.col("cost") * F.try_divide(F.col("cap"), F.col("_total"))
    return j.select("product_id", "country_code",
                    F.when(F.col("_n") >= 2, share).otherwise(F.col("cost")).alias("cost"))


def month_to_date_cost(allocated: DataFrame, tiered: DataFrame, p: ReportingPeriod) -> DataFrame:
    """Regular (flat package) and Pooling (tiered) cost rows, dated yesterday."""
    reg = allocated.select("product_id", "country_code", F.lit("Regular").alias("pricing_model"), "cost")
    pool = tiered.select("product_id", "country_code", F.lit("Pooling").alias("pricing_model"), "cost")
    return reg.unionByName(pool).select(F.lit(p.snapshot_date).alias("period"), "product_id",
                                        "country_code", "pricing_model", "cost")


def cost_per_gb(mtd_cost: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Cost per used GB per (product, country); NULL codes match each other here."""
    cost = mtd_cost.groupBy("product_id", "country_code").agg(F.sum("cost").alias("cost"))
    used = (snapshot.groupBy("product_id", "country_code").agg(F.sum("usage_gb").alias("usage_gb"))
            .withColumnsRenamed({"product_id": "_p", "country_code": "_c"}))
    j = cost.join(used, (F.col("product_id") == F.col("_p"))
                  & F.col("country_code").eqNullSafe(F.col("_c")), "left")
    return j.select("product_id", "country_code", "cost", "usage_gb",
                    F.try_divide(F.col("cost"), F.col("usage_gb")).alias("cost_per_gb"))


def month_packages(products: DataFrame, terms: DataFrame, prices: DataFrame) -> DataFrame:
    """Flat packages with their price and allowance for the whole month."""
    month = terms.select("product_id", "month_factor", F.col("allowance_gb").alias("_gb"))
    return (products.filter("package_type = 0").select("product_id", "product_name", "home_country_code")
            .join(month, "product_id").join(prices, "product_id")
            .select("product_id", "product_name", "home_country_code",
                    (F.col("month_factor") * F.col("price_usd")).alias("month_usd"),
                    (F.col("month_factor") * F.col("_gb")).alias("month_gb")))


def package_rightsizing(sim_usage: DataFrame, packages: DataFrame) -> DataFrame:
    """SIMs that another package of their home country would serve for less, per pair of packages.

    Of a country's packages by price, only those matter that allow more than every
    cheaper one.  Each of them is the cheapest choice for one range of usage, so a
    SIM meets a single candidate however many packages there are.
    """
    offered = packages.filter("month_usd is not null and month_gb is not null and not lower(product_name) like '%test%'")
    cheaper = (Window.partitionBy("home_country_code").orderBy("month_usd", "product_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    above = F.coalesce(F.max("month_gb").over(cheaper), F.lit(float("-inf")))
    choices = offered.withColumn("above_gb", above).filter("month_gb > above_gb").select(
        "home_country_code", "above_gb", "month_gb", F.col("product_id").alias("better_product_id"),
        F.col("month_usd").alias("better_usd"))
    own = packages.select("product_id", "home_country_code", "month_usd")
    sims = (sim_usage.withColumn("usage_gb", F.coalesce("usage_gb", F.lit(0.0)))
            .join(bounded_broadcast(own), "product_id").join(bounded_broadcast(choices), "home_country_code")
            .filter("usage_gb > above_gb and usage_gb <= month_gb and better_usd < month_usd"))
    moved = sims.groupBy("product_id", "better_product_id").agg(
        F.count("*").alias("sims"), F.sum("usage_gb").alias("usage_gb"),
        F.first("month_usd").alias("own"), F.first("better_usd").alias("better"))
    return moved.select("product_id", "better_product_id", "sims", "usage_gb",
                        (F.col("sims") * F.col("own")).alias("current_usd"),
                        (F.col("sims") * F.col("better")).alias("better_usd"),
                        (F.col("sims") * (F.col("own") - F.col("better"))).alias("saving_usd"))


TARIFF_ISSUES = ["null_fee", "bad_unit", "negative_width", "duplicate_tier", "gap", "overlap"]


def tariff_issues(tariffs: DataFrame) -> DataFrame:
    """One row per (fee_id, issue) found in the tariff table.

    Row checks: NULL fee, unit other than GB/MB, cleaned end below cleaned start,
    and a repeated tier (same product, MCC list, stored bounds and unit).  Tier
    sequence checks run over the distinct cleaned (start, end) pairs of each
    (product, MCC list): the first pair starting above 0 is a gap, later pairs
    are gaps or overlaps against the previous pair's end.
    """
    start = F.when(F.col("tier_start") < 0, F.lit(0.0)).otherwise(F.col("tier_start"))
    end = F.when(F.col("tier_end") < 0, F.lit(OPEN_TIER_END)).otherwise(F.col("tier_end"))
    t = tariffs.select("fee_id", "product_id", "mccs", "fee", "unit", "tier_start", "tier_end",
                       start.alias("s"), end.alias("e"))
    dup_w = Window.partitionBy("product_id", "mccs", "tier_start", "tier_end", "unit")
    t = t.withColumn("_dups", F.count(F.lit(1)).over(dup_w))
    row_issues = F.array(
        F.when(F.col("fee").isNull(), F.lit("null_fee")),
        F.when(~F.coalesce(F.col("unit").isin("GB", "MB"), F.lit(False)), F.lit("bad_unit")),
        F.when(F.col("e") < F.col("s"), F.lit("negative_width")),
        F.when(F.col("_dups") > 1, F.lit("duplicate_tier")))
    per_row = (t.select("fee_id", "product_id", "mccs", F.explode(row_issues).alias("issue"))
               .filter(F.col("issue").isNotNull()))

    pairs = t.select("product_id", "mccs", "s", "e").distinct()
    pw = Window.partitionBy("product_id", "mccs").orderBy("s", "e")
    pairs = pairs.withColumn("_prev_e", F.lag("e").over(pw)).withColumn("_i", F.row_number().over(pw))
    seq_issue = (F.when(F.col("_i") == 1, F.when(F.col("s") > 0, F.lit("gap")))
                 .when(F.col("s") > F.col("_prev_e"), F.lit("gap"))
                 .when(F.col("s") < F.col("_prev_e"), F.lit("overlap")))
    flagged = pairs.withColumn("issue", seq_issue).filter(F.col("issue").isNotNull())
    per_pair = (t.join(flagged.select("product_id", "mccs", "s", "e", "issue"),
                       ["product_id", "mccs", "s", "e"])
                .select("fee_id", "product_id", "mccs", "issue"))
    return per_row.unionByName(per_pair).distinct()
