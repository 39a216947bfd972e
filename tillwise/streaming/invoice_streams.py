"""Streaming jobs over invoice lines arriving as Parquet files.

Both jobs count each source line once, however late its copy arrives: a
streaming de-duplication on ``line_no`` keeps the keys it has seen in the
state store, which is saved with the query's checkpoint. The streams keep it
in RocksDB, so state larger than memory spills to local disk and is
snapshotted to the checkpoint folder.

Restarting a query from its checkpoint neither loses nor repeats a line: the
file source records which files each micro-batch read, the file sink commits
each batch's files in its own log, and the running totals are written as a
new folder per batch, of which readers take the newest complete one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.columns import with_sale_ts
from tillwise.sources.staging import STAGING_COLUMNS
from tillwise.sources.tables import INVOICE_SCHEMA


DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                     file_glob: str = "*.parquet") -> DataFrame:
    """Invoice lines as a stream of Parquet files in the folder ``source`` whose names match ``file_glob``.

    Streams started in this session from here on keep their state on disk.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", DISK_STATE_STORE)
    reader = spark.readStream.schema(INVOICE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_line_dedup(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None,
                     file_glob: str = "*.parquet") -> StreamingQuery:
    """Append each source line once, parsed like the staging table, to a Parquet sink."""
    lines = read_line_stream(spark, source, max_files_per_trigger, file_glob)
    staged = with_sale_ts(lines).dropDuplicates(["line_no"]).select(*STAGING_COLUMNS)
    writer = (staged.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)


def country_day_totals(lines: DataFrame) -> DataFrame:
    """Running sales and line counts per country and sale date over valid customer lines."""
    valid = lines.where(F.col("customer_id").isNotNull() & (F.col("quantity") > 0) & (F.col("unit_price") > 0))
    dated = with_sale_ts(valid).withColumn("sale_date", F.to_date("sale_ts"))
    return (dated.dropDuplicates(["line_no"])
            .groupBy("country", "sale_date")
            .agg(F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)").alias("total_sales"),
                 F.count(F.lit(1)).alias("n_lines")))


def _start_snapshots(totals: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        # A re-run of a batch after a restart writes a new attempt beside the
        # old one; nothing already written is replaced or removed.
        batch.write.parquet(f"{sink}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}")

    writer = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(write_snapshot))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_country_day_sales(spark: SparkSession, source: str, sink: str, checkpoint: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None,
                            file_glob: str = "*.parquet") -> StreamingQuery:
    """Keep the complete running totals, written as one snapshot folder per micro-batch."""
    totals = country_day_totals(read_line_stream(spark, source, max_files_per_trigger, file_glob))

    return _start_snapshots(totals, sink, checkpoint, available_now)


def read_latest_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The newest snapshot that a stream of complete results wrote to ``sink``.

    Every completed attempt of a batch holds the same totals; one is taken.
    An attempt that failed before committing left no data files, so it is not seen.
    """
    snapshots = spark.read.parquet(sink)
    latest = snapshots.groupBy("batch").agg(F.min("attempt").alias("attempt")) \
        .orderBy(F.desc("batch")).limit(1)
    return snapshots.join(F.broadcast(latest), ["batch", "attempt"]).drop("batch", "attempt")


def customer_sessions(lines: DataFrame, pause: str = "86401 seconds") -> DataFrame:
    """Orders of each customer that follow each other without a pause, over valid lines that count once.

    A session ends when nothing follows for ``pause``, the first time too long by a
    second. There is no watermark: a line counts however late it arrives, and can join
    two sessions. Invoices are counted by their first line, which keeps no list of
    invoices for customers who order all the time.
    """
    valid = with_sale_ts(lines.where(
        F.col("customer_id").isNotNull() & (F.col("quantity") > 0) & (F.col("unit_price") > 0)))
    sales = (F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)")
    counted = valid.dropDuplicates(["line_no"]).select(
        "customer_id", "sale_ts", sales.alias("sales"), F.lit(1).alias("lines"), F.lit(0).alias("invoices"))
    invoices = valid.select("customer_id", "sale_ts", "invoice_no").dropDuplicates().select(
        "customer_id", "sale_ts", F.lit(0).cast("decimal(38,4)").alias("sales"), F.lit(0).alias("lines"), F.lit(1).alias("invoices"))
    return counted.unionByName(invoices).groupBy("customer_id", F.session_window("sale_ts", pause)).agg(
        F.min("sale_ts").alias("session_start"), F.max("sale_ts").alias("session_end"),
        F.sum("invoices").alias("n_invoices"), F.sum("lines").alias("n_lines"),
        F.sum("sales").cast("decimal(38,4)").alias("total_sales")).drop("session_window")


def start_customer_sessions(spark: SparkSession, source: str, sink: str, checkpoint: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None,
                            file_glob: str = "*.parquet") -> StreamingQuery:
    """Keep all sessions as they stand, written as one snapshot folder per micro-batch."""
    sessions = customer_sessions(read_line_stream(spark, source, max_files_per_trigger, file_glob))
    return _start_snapshots(sessions, sink, checkpoint, available_now)
