"""The stored tables: fare observations, the fetch log and the offer counts of ingested requests, as Parquet.

All tables share one layout, partitioned by ``fetch_date`` (the UTC date of
``fetched_at``) and ``batch_id``:

* ``fetch_date`` lets date-bounded reports prune partitions;
* ``batch_id`` tells which ingest run added the rows: it is the smallest
  request id of the run.

Plain appends use ``batch_id = -1`` and keep repeats, as an append-only table
does. Required columns are checked inside the write: a NULL there raises in
the task, the job aborts and its staged files are never committed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.sources.schemas import FARE_COLUMNS, FARES, FETCH_LOG, FETCH_LOG_COLUMNS

PARTITION_COLUMNS = ["fetch_date", "batch_id"]
APPEND_BATCH = -1

OFFER_COUNTS = ["offers_ok", "offers_missing", "offers_unparseable"]
_COUNTS_SCHEMA = T.StructType([T.StructField(name, T.LongType()) for name in ["id", *OFFER_COUNTS]])

FARES_REQUIRED = ["fetched_at", "origin", "destination", "departure_date", "days_ahead"]
FETCH_LOG_REQUIRED = ["fetched_at", "route", "days_ahead", "status"]


def _stored_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(
        schema.fields
        + [
            T.StructField("fetch_date", T.DateType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )


@dataclass(frozen=True)
class FareStore:
    """Locations of the fares and fetch_log tables under one root folder."""

    root: str

    @property
    def fares_path(self) -> str:
        return f"{self.root.rstrip('/')}/fares"

    @property
    def fetch_log_path(self) -> str:
        return f"{self.root.rstrip('/')}/fetch_log"

    @property
    def counts_path(self) -> str:
        return f"{self.root.rstrip('/')}/offer_counts"

    def init_tables(self, spark: SparkSession) -> FareStore:
        """Create the tables if absent; existing rows are left alone."""
        for path, schema in (
            (self.fares_path, FARES),
            (self.fetch_log_path, FETCH_LOG),
            (self.counts_path, _COUNTS_SCHEMA),
        ):
            empty = spark.createDataFrame([], _stored_schema(schema))
            empty.write.mode("ignore").partitionBy(*PARTITION_COLUMNS).parquet(path)
        return self

    def read_fares(self, spark: SparkSession, with_layout: bool = False) -> DataFrame:
        """The fares table with its fixed schema."""
        df = spark.read.schema(_stored_schema(FARES)).parquet(self.fares_path)
        return df if with_layout else df.select(*FARE_COLUMNS)

    def read_fetch_log(self, spark: SparkSession, with_layout: bool = False) -> DataFrame:
        """The fetch_log table with its fixed schema."""
        df = spark.read.schema(_stored_schema(FETCH_LOG)).parquet(self.fetch_log_path)
        return df if with_layout else df.select(*FETCH_LOG_COLUMNS)

    def append_fares(self, fares: DataFrame, batch_id: int = APPEND_BATCH) -> None:
        """Append fare rows; repeats are kept and an empty batch writes nothing."""
        _write(prepare_fares(fares, batch_id), self.fares_path, PARTITION_COLUMNS)

    def append_fetch_log(self, log: DataFrame, batch_id: int = APPEND_BATCH) -> None:
        """Append fetch log rows with defaults ``n_records = 0``, ``message = ''``."""
        _write(prepare_fetch_log(log, batch_id), self.fetch_log_path, PARTITION_COLUMNS)

    def append_offer_counts(self, counts: DataFrame, batch_id: int) -> None:
        """Append the offer counts of requests, one row each, with the ``fetch_date`` of the request."""
        _write(counts.withColumn("batch_id", F.lit(batch_id).cast("long")), self.counts_path, PARTITION_COLUMNS)

    def read_offer_counts(self, spark: SparkSession) -> DataFrame:
        """Usable, missing and unparseable offers of every ingested request."""
        return spark.read.schema(_stored_schema(_COUNTS_SCHEMA)).parquet(self.counts_path)


def _required(columns: list[str], table: str) -> list[Column]:
    checked = []
    for name in columns:
        message = F.lit(f"{table}.{name} must not be NULL")
        checked.append(F.when(F.col(name).isNull(), F.raise_error(message)).otherwise(F.col(name)).alias(name))
    return checked


def prepare_fares(fares: DataFrame, batch_id: int) -> DataFrame:
    """Fare rows in stored layout, failing on a NULL required column."""
    cols = []
    for name in FARE_COLUMNS:
        if name in FARES_REQUIRED:
            cols.extend(_required([name], "fares"))
        else:
            cols.append(F.col(name).cast(FARES[name].dataType).alias(name))
    return fares.select(*cols).select(
        "*",
        F.to_date("fetched_at").alias("fetch_date"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    )


def prepare_fetch_log(log: DataFrame, batch_id: int) -> DataFrame:
    """Log rows in stored layout with defaults, failing on a NULL required column."""
    cols = []
    for name in FETCH_LOG_COLUMNS:
        if name in FETCH_LOG_REQUIRED:
            cols.extend(_required([name], "fetch_log"))
        elif name == "n_records":
            cols.append(F.coalesce(F.col(name).cast("int"), F.lit(0)).alias(name))
        elif name == "message":
            cols.append(F.coalesce(F.col(name), F.lit("")).alias(name))
        else:
            cols.append(F.col(name).cast(FETCH_LOG[name].dataType).alias(name))
    return log.select(*cols).select(
        "*",
        F.to_date("fetched_at").alias("fetch_date"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    )


def _write(df: DataFrame, path: str, partitions: list[str]) -> None:
    # Rebalance on the partition columns: adaptive execution then packs small
    # days into few files and splits a large day over several tasks, instead
    # of every task writing a small file for every day it holds.
    df.hint("rebalance", *partitions).write.partitionBy(*partitions).mode("append").parquet(path)
