"""Incremental collection: ingest newly landed search responses as they arrive.

The landing folder is read as a file stream with the fixed schema; the file
source's checkpoint records which files were processed, so a restart picks
up exactly the files not yet seen. Each micro-batch goes through the same
``ingest_batch`` as the daily job: requests already in the fetch log are
skipped (a request landed again later adds nothing), and only rows whose ids
are not stored yet are written. A batch replayed after a failure therefore
adds just what is missing, and the final tables equal the batch job's over
the same input.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelens.plans.collection import ingest_batch
from farelens.sources.schemas import SEARCH_RESPONSES
from farelens.sources.store import FareStore

# Landed files per micro-batch: bounds each batch (and the ids it probes the
# log with) when a large backlog is ingested after a pause.
DEFAULT_FILES_PER_BATCH = 1000


def start_incremental_ingest(
    spark: SparkSession,
    landing_dir: str,
    quotes: DataFrame,
    store: FareStore,
    checkpoint_dir: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has landed, then stops.

    ``file_pattern`` (a glob on file names, such as ``search_responses*``)
    selects the landed files inside ``landing_dir``.
    """
    reader = spark.readStream.schema(SEARCH_RESPONSES)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = reader.parquet(landing_dir)
    store.init_tables(spark)

    def process(batch: DataFrame, epoch_id: int) -> None:
        ingest_batch(batch.sparkSession, batch, quotes, store)

    writer = landed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName(f"farelens_ingest_{zlib.crc32(checkpoint_dir.encode()):08x}").start()


def run_incremental_ingest(
    spark: SparkSession,
    landing_dir: str,
    quotes: DataFrame,
    store: FareStore,
    checkpoint_dir: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Process all landed files not yet ingested, then return the fares table."""
    query = start_incremental_ingest(
        spark, landing_dir, quotes, store, checkpoint_dir, file_pattern, max_files_per_trigger, available_now=True
    )
    query.awaitTermination()
    return store.read_fares(spark)
