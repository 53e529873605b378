"""Declared schemas and readers for the input tables.

Tables are Parquet files named ``<table>.parquet`` under one data folder.  Reads
always pass the declared schema, so a changed file layout fails loudly instead
of drifting silently, and Spark never samples files to infer types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
DT, TS = T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "usage_records": _schema(
        ("cdr_id", L), ("imsi", S), ("product_id", S), ("mcc", S), ("up_bytes", L),
        ("down_bytes", L), ("is_local", B), ("event_ts", TS), ("received_ts", TS)),
    "sim_cards": _schema(
        ("imsi", S), ("product_id", S), ("cycle_start", DT), ("cycle_end", DT),
        ("status", S), ("updated_at", TS)),
    "cycle_history": _schema(
        ("imsi", S), ("product_id", S), ("cycle_start", DT), ("renewal_date", DT)),
    "sim_archive": _schema(
        ("imsi", S), ("product_id", S), ("cycle_start", DT), ("cycle_end", DT), ("archived_at", TS)),
    "products": _schema(
        ("product_id", S), ("product_name", S), ("supplier_id", I), ("home_country_code", S),
        ("allowance_gb", D), ("billing_cycle", S), ("package_type", I), ("price", D),
        ("price_usd", D), ("balance_currency", S), ("balance_rate", D), ("settle_rate", D)),
    "networks": _schema(
        ("mcc", S), ("country_code", S), ("country_name", S), ("local_name", S)),
    "tariffs": _schema(
        ("fee_id", L), ("product_id", S), ("mccs", S), ("fee", D), ("tier_start", D),
        ("tier_end", D), ("unit", S)),
    "rate_sheets": _schema(
        ("row_id", L), ("vendor", S), ("country", S), ("carrier", S), ("plmns", S),
        ("availability", S), ("band", S), ("price", D), ("currency", S)),
    "rate_sheet_archive": _schema(
        ("row_id", L), ("loaded_on", DT), ("vendor", S), ("country", S), ("carrier", S), ("plmns", S),
        ("availability", S), ("band", S), ("price", D), ("currency", S)),
    "country_aliases": _schema(("alias", S), ("country_code", S), ("country_name", S)),
    "billing_rules": _schema(
        ("rule_id", I), ("rule", S), ("supplier_id", I), ("product_id", S),
        ("country_code", S), ("country_name", S), ("local_name", S)),
    "daily_demand": _schema(
        ("country_code", S), ("year", I), ("month", I), ("day", I), ("usage", D), ("peak", D),
        ("active_sims", D), ("new_sims", D), ("avg_price", D), ("promo", I)),
    "forecast_runs": _schema(
        ("country_code", S), ("target", S), ("run_date", DT), ("written_at", TS), ("ds", DT),
        ("split", S), ("actual", D), ("prediction", D)),
    "sim_inventory": _schema(
        ("country_code", S), ("product_id", S), ("product_name", S), ("supplier", S),
        ("is_local", B), ("is_pooled", B), ("package_gb", D), ("unit_cost_usd", D),
        ("sim_count", L)),
    "purchase_plans": _schema(
        ("plan_id", L), ("line_no", I), ("country_code", S), ("product_id", S), ("cards", L),
        ("usage_gb", D), ("peak_gb", D), ("inflate", D), ("best_product_id", S),
        ("submitted_at", TS)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
