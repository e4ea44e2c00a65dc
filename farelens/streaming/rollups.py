"""Continuously updated daily rollups kept as Parquet tables.

A streaming aggregation keeps the running totals per key in Spark's state
store and, in ``update`` mode, emits the keys each micro-batch changed. Those
rows are merged into a table partitioned by day: only the days that changed
are rewritten (dynamic partition overwrite), each with its untouched keys
plus the new totals. A late row therefore updates its own day, as a full
recomputation would; nothing is dropped as late. After a restart the stream
resumes from its checkpoint (state and processed files) and a replayed batch
rewrites the same rows.

No watermark is set because no row may be discarded; state grows by one
entry per key per day (routes x horizons, or routes, per day), which is
small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farelens.functions.money import as_cents
from farelens.sources.schemas import FARES, FETCH_LOG

FARE_ROLLUP_KEYS = ["fetch_date", "origin", "destination", "days_ahead"]
FARE_ROLLUP = T.StructType(
    [
        T.StructField("fetch_date", T.DateType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("days_ahead", T.IntegerType()),
        T.StructField("sum_fare", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("min_fare", T.DoubleType()),
        T.StructField("max_fare", T.DoubleType()),
    ]
)

HEALTH_KEYS = ["log_date", "route"]
HEALTH_ROLLUP = T.StructType(
    [
        T.StructField("log_date", T.DateType()),
        T.StructField("route", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("successful", T.LongType()),
        T.StructField("errors", T.LongType()),
        T.StructField("saved", T.LongType()),
    ]
)


def daily_fare_rollup(fares: DataFrame) -> DataFrame:
    """Daily totals per route and horizon (works on a stream or a batch)."""
    return fares.groupBy(F.to_date("fetched_at").alias("fetch_date"), "origin", "destination", "days_ahead").agg(
        F.sum(as_cents(F.col("price_total"))).alias("sum_cents"),
        F.count(as_cents(F.col("price_total"))).alias("n"),
        F.count("*").alias("n_rows"),
        F.min("price_total").alias("min_fare"),
        F.max("price_total").alias("max_fare"),
    ).select(
        *FARE_ROLLUP_KEYS,
        F.col("sum_cents").cast("double").alias("sum_fare"),
        "n",
        "n_rows",
        "min_fare",
        "max_fare",
    )


def daily_route_health(log: DataFrame) -> DataFrame:
    """Requests, successes, errors and offers saved per logging day and route."""
    return log.groupBy(F.to_date("fetched_at").alias("log_date"), "route").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("status") == "success").alias("successful"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.sum(F.coalesce(F.col("n_records"), F.lit(0))).cast("long").alias("saved"),
    )


def read_rollup(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The rollup table as written so far, columns in schema order."""
    return spark.read.schema(schema).parquet(table_dir).select(*schema.fieldNames())


def merge_updates(spark: SparkSession, updates: DataFrame, table_dir: str, schema: T.StructType, keys: list[str]) -> None:
    """Replace the changed keys' rows, rewriting only the days they fall on.

    The merged rows are checkpointed before the write, because the write
    overwrites the very partitions they were read from.
    """
    day = keys[0]
    changed = updates.select(*[f.name for f in schema.fields]).checkpoint()
    days = changed.select(day).distinct()
    kept = (
        read_rollup(spark, table_dir, schema)
        .join(F.broadcast(days), day, "left_semi")
        .join(changed.select(*keys), keys, "left_anti")
    )
    merged = kept.unionByName(changed).checkpoint()
    (
        merged.hint("rebalance", day)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day)
        .parquet(table_dir)
    )


def _init_table(spark: SparkSession, table_dir: str, schema: T.StructType, day: str) -> None:
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(day).parquet(table_dir)


def _start(
    spark: SparkSession,
    stream: DataFrame,
    rollup,
    table_dir: str,
    schema: T.StructType,
    keys: list[str],
    checkpoint_dir: str,
    available_now: bool,
) -> StreamingQuery:
    _init_table(spark, table_dir, schema, keys[0])

    def process(batch: DataFrame, epoch_id: int) -> None:
        merge_updates(batch.sparkSession, batch, table_dir, schema, keys)

    writer = (
        rollup(stream)
        .writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    file_pattern: str | None,
    max_files: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def start_daily_rollup(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``table_dir`` holding the daily fare rollup of the landed fare files."""
    stream = file_stream(spark, landing_dir, FARES, file_pattern, max_files_per_trigger)
    return _start(spark, stream, daily_fare_rollup, table_dir, FARE_ROLLUP, FARE_ROLLUP_KEYS, checkpoint_dir, available_now)


def start_health_rollup(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``table_dir`` holding the daily health per route of the landed log files."""
    stream = file_stream(spark, landing_dir, FETCH_LOG, file_pattern, max_files_per_trigger)
    return _start(spark, stream, daily_route_health, table_dir, HEALTH_ROLLUP, HEALTH_KEYS, checkpoint_dir, available_now)
