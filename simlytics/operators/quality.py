"""Raw usage-record validation and data-quality counts.

A record is identified by cdr_id and represented by its earliest arrival
(``usage.earliest_arrivals``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlytics.functions.dates import utc_date
from simlytics.operators.usage import RECORD_COLUMNS, earliest_arrivals, mcc_countries

LATE_AFTER_HOURS = 48
def arrival_delay_exceeds(hours: int = LATE_AFTER_HOURS) -> Column:
    """received_ts more than ``hours`` after event_ts (exact, in microseconds)."""
    return (F.unix_micros("received_ts") - F.unix_micros("event_ts")) > F.lit(hours * 3600 * 1_000_000)


def _flags(records: DataFrame, products: DataFrame, networks: DataFrame) -> DataFrame:
    known_p = products.select("product_id").distinct().withColumn("_known_product", F.lit(True))
    known_m = mcc_countries(networks).select("mcc").withColumn("_known_mcc", F.lit(True))
    return records.join(known_p, "product_id", "left").join(known_m, "mcc", "left")


def ingest_checks(usage: DataFrame, products: DataFrame, networks: DataFrame) -> DataFrame:
    """Earliest copy of each record with the first failing reason (NULL when accepted)."""
    recs = _flags(earliest_arrivals(usage), products, networks)
    null_field = (F.col("product_id").isNull() | F.col("mcc").isNull() | F.col("up_bytes").isNull()
                  | F.col("down_bytes").isNull() | F.col("is_local").isNull())
    negative = (F.col("up_bytes") < 0) | (F.col("down_bytes") < 0)
    reason = (F.when(null_field, "null_field").when(negative, "negative_bytes")
              .when(F.col("_known_product").isNull(), "unknown_product")
              .when(F.col("_known_mcc").isNull(), "unknown_mcc"))
    return recs.select(*RECORD_COLUMNS, utc_date("event_ts").alias("event_date"), reason.alias("reason"))


def quality_summary(usage: DataFrame, products: DataFrame, networks: DataFrame) -> DataFrame:
    """Per UTC event date: stored rows, distinct records and per-record problem counts."""
    recs = _flags(earliest_arrivals(usage, with_copies=True), products, networks)

    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    g = recs.groupBy(utc_date("event_ts").alias("event_date")).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        n(F.col("product_id").isNull()).alias("null_product"),
        n(F.col("product_id").isNotNull() & F.col("_known_product").isNull()).alias("unknown_product"),
        n(F.col("mcc").isNotNull() & F.col("_known_mcc").isNull()).alias("unknown_mcc"),
        n(F.col("up_bytes").isNull() | F.col("down_bytes").isNull()).alias("null_bytes"),
        n((F.col("up_bytes") < 0) | (F.col("down_bytes") < 0)).alias("negative_bytes"),
        n(arrival_delay_exceeds()).alias("late_records"))
    return g.select("event_date", "rows", "records", (F.col("rows") - F.col("records")).alias("repeated_rows"),
                    "null_product", "unknown_product", "unknown_mcc", "null_bytes", "negative_bytes",
                    "late_records")
