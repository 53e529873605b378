"""Ingest and data-quality jobs for raw usage records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlytics.operators import quality as Q
from simlytics.plans.workspace import table_dir
from simlytics.sources.tables import Tables


def cdr_ingest(spark: SparkSession, data_dir: str, clean_path: str | None = None,
               quarantine_path: str | None = None) -> DataFrame:
    """Validate raw usage records: accepted records land partitioned by event date,
    rejected ones go to a quarantine table with their reason.  Both tables are
    replaced on a rerun."""
    t = Tables(spark, data_dir)
    checked = Q.ingest_checks(t.usage_records, t.products, t.networks).checkpoint()
    clean_path = clean_path or table_dir(spark, data_dir, "usage_clean")
    quarantine_path = quarantine_path or table_dir(spark, data_dir, "usage_quarantine")
    (checked.filter(F.col("reason").isNull()).drop("reason")
     .write.mode("overwrite").partitionBy("event_date").parquet(clean_path))
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    out = spark.read.parquet(clean_path)
    return out.select(*Q.RECORD_COLUMNS, "event_date")


def cdr_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data-quality counts of raw usage records."""
    t = Tables(spark, data_dir)
    return Q.quality_summary(t.usage_records, t.products, t.networks)


# Reference SQL (DuckDB, tables registered as views under their names) for the
# daily data-quality counts; each record is its earliest arrival.
CDR_QUALITY_SUMMARY_SQL = """
WITH dated AS (
    SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM usage_records),
per_record AS (
    SELECT cdr_id, event_date, product_id, mcc,
           up_bytes IS NULL OR down_bytes IS NULL AS null_bytes,
           up_bytes < 0 OR down_bytes < 0 AS negative_bytes,
           received_ts AS first_received, event_ts
    FROM dated
    QUALIFY row_number() OVER (PARTITION BY cdr_id ORDER BY received_ts) = 1),
stored AS (
    SELECT event_date, count(*) AS rows FROM dated GROUP BY event_date)
SELECT r.event_date, s.rows, count(*) AS records, s.rows - count(*) AS repeated_rows,
       count(*) FILTER (WHERE r.product_id IS NULL) AS null_product,
       count(*) FILTER (WHERE r.product_id IS NOT NULL
                        AND r.product_id NOT IN (SELECT product_id FROM products)) AS unknown_product,
       count(*) FILTER (WHERE r.mcc IS NOT NULL
                        AND r.mcc NOT IN (SELECT mcc FROM networks)) AS unknown_mcc,
       count(*) FILTER (WHERE r.null_bytes) AS null_bytes,
       count(*) FILTER (WHERE coalesce(r.negative_bytes, false)) AS negative_bytes,
       count(*) FILTER (WHERE r.first_received > r.event_ts + INTERVAL 48 HOUR) AS late_records
FROM per_record r JOIN stored s ON s.event_date = r.event_date
GROUP BY r.event_date, s.rows
"""

# Accepted records: each cdr_id's earliest arrival, when it passes every check.
CDR_INGEST_SQL = """
WITH rec AS (
    SELECT * FROM usage_records
    QUALIFY row_number() OVER (PARTITION BY cdr_id ORDER BY received_ts) = 1)
SELECT cdr_id, imsi, product_id, mcc, up_bytes, down_bytes, is_local, event_ts, received_ts,
       CAST(timezone('UTC', event_ts) AS DATE) AS event_date
FROM rec
WHERE product_id IS NOT NULL AND mcc IS NOT NULL AND up_bytes IS NOT NULL
  AND down_bytes IS NOT NULL AND is_local IS NOT NULL
  AND up_bytes >= 0 AND down_bytes >= 0
  AND product_id IN (SELECT product_id FROM products)
  AND mcc IN (SELECT mcc FROM networks)
"""
