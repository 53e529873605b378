"""Streaming jobs over arriving usage records.

Both jobs read usage-record files as a stream and keep a *ledger*: a Parquet
table of the records counted so far, each cdr_id once, partitioned by event
date and micro-batch id.  Every micro-batch runs in ``foreachBatch``:

1. reduce the batch to each record's earliest arrival (``earliest_arrivals``);
2. drop records already in the ledger from earlier batches, reading only the
   ledger partitions of the event dates the batch touches;
3. write the new records under this batch's id with dynamic partition
   overwrite, so a batch replayed after a failure rewrites the same rows
   instead of adding them twice.

The stream's checkpoint and the ledger live under the session's shared folder
(``spark.checkpoint.dir``), keyed by the source path, so a stopped job resumes
where it stopped and produces the same final result.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from simlytics.functions.dates import utc_date
from simlytics.operators.quality import arrival_delay_exceeds
from simlytics.operators.sims import current_sims
from simlytics.operators.usage import bytes_to_gb, earliest_arrivals
from simlytics.plans.workspace import shared_dir
from simlytics.sources.tables import SCHEMAS, Tables

LEDGER_COLUMNS = ["cdr_id", "imsi", "product_id", "mcc", "up_bytes", "down_bytes", "event_ts"]


def usage_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Usage records as a stream from a folder or glob of Parquet files."""
    reader = spark.readStream.schema(SCHEMAS["usage_records"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stream_dir(spark: SparkSession, job: str, source: str) -> str:
    """Shared folder of one job over one source: checkpoint, ledger, outputs.

    The source is taken as it is written, so the folder is the same wherever
    the job is started.
    """
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "streams", f"{job}-{key}")


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class Ledger:
    """Records counted by a streaming job, partitioned by event_date and batch_id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def earlier(self, batch_id: int, first_date, last_date) -> DataFrame | None:
        """Rows written by batches before ``batch_id`` with event_date in range."""
        t = read_table(self.spark, self.path)
        if t is None:
            return None
        return t.filter((F.col("batch_id") < batch_id) & F.col("event_date").between(first_date, last_date))

    def through(self, batch_id: int) -> DataFrame | None:
        t = read_table(self.spark, self.path)
        return None if t is None else t.filter(F.col("batch_id") <= batch_id)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write each date in a few files of bounded size, not one from every task."""
        (rows.hint("rebalance", "event_date").withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date", "batch_id").parquet(self.path))


def _new_records(batch: DataFrame, ledger: Ledger, batch_id: int) -> DataFrame:
    """Records of this batch (already reduced to earliest arrivals and cached)
    that no earlier batch counted."""
    span = batch.agg(F.min("event_date").alias("a"), F.max("event_date").alias("b")).first()
    if span["a"] is None:
        return batch
    earlier = ledger.earlier(batch_id, span["a"], span["b"])
    if earlier is None:
        return batch
    return batch.join(earlier.select("cdr_id"), "cdr_id", "left_anti")


# ---------------------------------------------------------------------------
# usage per day, product and visited MCC
# ---------------------------------------------------------------------------

def count_usage_batch(ledger: Ledger, late_after_hours: int = 48):
    """foreachBatch function: count each on-time record once into the ledger."""

    def run(batch: DataFrame, batch_id: int) -> None:
        on_time = batch.filter(~arrival_delay_exceeds(late_after_hours))
        first = (earliest_arrivals(on_time, columns=LEDGER_COLUMNS + ["received_ts"])
                 .withColumn("event_date", utc_date("event_ts")).persist())
        try:
            ledger.write(_new_records(first, ledger, batch_id).drop("received_ts"), batch_id)
        finally:
            first.unpersist()

    return run


def daily_usage(counted: DataFrame) -> DataFrame:
    """Records and GB per (event_date, product_id, mcc) of counted records."""
    gb = bytes_to_gb(F.col("up_bytes"), F.col("down_bytes"))
    return (counted.groupBy("event_date", "product_id", "mcc")
            .agg(F.count(F.lit(1)).alias("records"), F.sum(gb).alias("usage_gb")))


def run_stream_usage(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                     late_after_hours: int = 48) -> DataFrame:
    """Process every file now in ``source`` (resuming from the checkpoint) and
    return usage per day, product and MCC over everything counted so far."""
    base = stream_dir(spark, "cdr_stream_usage", source)
    ledger = Ledger(spark, os.path.join(base, "ledger"))
    q = (usage_stream(spark, source, max_files_per_trigger).writeStream
         .trigger(availableNow=True)
         .option("checkpointLocation", os.path.join(base, "checkpoint"))
         .foreachBatch(count_usage_batch(ledger, late_after_hours))
         .start())
    q.awaitTermination()
    counted = read_table(spark, ledger.path)
    if counted is None:
        return spark.createDataFrame([], "event_date date, product_id string, mcc string, "
                                         "records bigint, usage_gb double")
    return daily_usage(counted.select(*LEDGER_COLUMNS, "event_date"))


# ---------------------------------------------------------------------------
# allowance breach alerts
# ---------------------------------------------------------------------------

BREACH_COLUMNS = ["imsi", "product_id", "cycle_start", "allowance_gb", "usage_gb", "breach_ts"]


def capped_sims(sim_state: DataFrame, products: DataFrame) -> DataFrame:
    """SIMs with both cycle dates whose product has package type 0 and a positive allowance."""
    prods = products.filter((F.col("package_type") == 0) & (F.col("allowance_gb") > 0)) \
        .select("product_id", "allowance_gb")
    live = sim_state.filter(F.col("cycle_start").isNotNull() & F.col("cycle_end").isNotNull())
    return live.select("imsi", "product_id", "cycle_start", "cycle_end").join(prods, "product_id")


def breaches(counted: DataFrame, sims: DataFrame) -> DataFrame:
    """SIMs whose cycle total exceeds the allowance, with the event time of the
    record (in event_ts, cdr_id order) that first took the running total above it.

    ``counted``: ledger rows; those outside the SIM's current cycle do not count,
    so a renewal starts the total anew.  The running
    sum is a window per imsi, so each SIM's cycle is ordered in one task; a
    cycle is bounded by its days, not by the number of SIMs.
    """
    rows = (counted.filter(F.col("gb").isNotNull())
            .join(sims.select("imsi", "allowance_gb", "cycle_start", "cycle_end"), "imsi")
            .filter(F.col("event_date").between(F.col("cycle_start"), F.col("cycle_end"))))
    w = Window.partitionBy("imsi").orderBy("event_ts", "cdr_id")
    run = rows.withColumn("_run", F.sum("gb").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per_sim = (run.groupBy("imsi")
               .agg(F.sum("gb").alias("usage_gb"),
                    F.min(F.when(F.col("_run") > F.col("allowance_gb"),
                                 F.struct("event_ts", "cdr_id"))).alias("_first")))
    hit = per_sim.filter(F.col("_first").isNotNull())
    return (hit.join(sims, "imsi")
            .select("imsi", "product_id", "cycle_start", "allowance_gb", "usage_gb",
                    F.col("_first.event_ts").alias("breach_ts")))


def breach_batch(ledger: Ledger, alerts_path: str, sims: DataFrame):
    """foreachBatch function: count records once and append an alert for every
    SIM that crossed its allowance and was not alerted in this cycle before."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = earliest_arrivals(batch, columns=LEDGER_COLUMNS + ["received_ts"])
        matched = (first.withColumn("event_date", utc_date("event_ts"))
                   .select("cdr_id", "imsi", "event_ts", "event_date",
                           bytes_to_gb(F.col("up_bytes"), F.col("down_bytes")).alias("gb"))
                   .persist())
        try:
            ledger.write(_new_records(matched, ledger, batch_id), batch_id)
        finally:
            matched.unpersist()
        touched = ledger.through(batch_id)
        if touched is None:
            return
        affected = touched.filter(F.col("batch_id") == batch_id).select("imsi").distinct()
        found = breaches(touched.join(affected, "imsi", "left_semi"), sims)
        before = read_table(spark, alerts_path)
        if before is not None:
            found = found.join(before.filter(F.col("batch_id") < batch_id).select("imsi", "cycle_start"),
                               ["imsi", "cycle_start"], "left_anti")
        (found.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(alerts_path))

    return run


def run_breach_stream(spark: SparkSession, source: str, sim_state: DataFrame, products: DataFrame,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now in ``source`` and return one row per SIM over its
    allowance, computed from all records counted so far.

    Alerts are appended once per SIM and cycle to the ``alerts`` table beside the ledger
    at the batch where the SIM first crossed; the returned rows restate them
    with the current cycle total.
    """
    base = stream_dir(spark, "allowance_breach_stream", source)
    ledger = Ledger(spark, os.path.join(base, "ledger"))
    alerts_path = os.path.join(base, "alerts")
    sims = capped_sims(sim_state, products)
    q = (usage_stream(spark, source, max_files_per_trigger).writeStream
         .trigger(availableNow=True)
         .option("checkpointLocation", os.path.join(base, "checkpoint"))
         .foreachBatch(breach_batch(ledger, alerts_path, sims))
         .start())
    q.awaitTermination()
    counted = read_table(spark, ledger.path)
    if counted is None:
        return spark.createDataFrame([], "imsi string, product_id string, cycle_start date, "
                                         "allowance_gb double, usage_gb double, breach_ts timestamp")
    return breaches(counted, sims).select(*BREACH_COLUMNS)


def alerts(spark: SparkSession, source: str) -> DataFrame | None:
    """The alert log of the breach stream over ``source`` (one row per SIM and cycle)."""
    return read_table(spark, os.path.join(stream_dir(spark, "allowance_breach_stream", source), "alerts"))


# ---------------------------------------------------------------------------
# jobs over a data folder
# ---------------------------------------------------------------------------

def usage_source(data_dir: str) -> str:
    """Stream source of a data folder: its usage-record Parquet files."""
    return os.path.join(data_dir, "usage_records*.parquet")


def cdr_stream_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming job: usage per day, product and visited MCC, duplicates and
    records arriving over 48 hours after their event excluded."""
    return run_stream_usage(spark, usage_source(data_dir))


def allowance_breach_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming alert: SIMs over their cycle allowance, with the crossing time."""
    t = Tables(spark, data_dir)
    return run_breach_stream(spark, usage_source(data_dir), current_sims(t.sim_cards), t.products)
