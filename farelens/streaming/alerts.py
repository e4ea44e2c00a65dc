"""Price alerts kept current as fares arrive: the days on which a route's fare fell to a record low.

The stream's state holds the cheapest offer of each route, horizon and day.
Every micro-batch finds the record days anew from that state and appends what
changed to the alerts table: new and corrected alerts, and withdrawn ones. So a
late fare can add a record, change later ones or withdraw them, in whatever
order fares arrive, and the table still tells which alert was valid when. A run
that stops while it writes is completed by the next one, which repeats its last
batch and appends what is still missing.

No fare is dropped as late, so no watermark is set. State grows by one row per
route, horizon and day, and the alerts are fewer still. A table and its stream's
progress folder belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.operators.trends import ROUTE_HORIZON, below_earlier_days
from farelens.sources.schemas import FARES
from farelens.sources.workspace import shared_root
from farelens.streaming.rollups import file_stream

KEYS = [*ROUTE_HORIZON, "fetch_date"]
VALUES = ["min_fare", "prev_low", "drop", "id", "airline", "departure_date"]
CHANGES = (
    "origin string, destination string, days_ahead int, fetch_date date, min_fare double, prev_low double, "
    "drop double, id long, airline string, departure_date date, withdrawn boolean, revision long"
)


def cheapest_by_day(fares: DataFrame) -> DataFrame:
    """The cheapest offer of each route, horizon and day, the smallest id on ties (works on a stream or a batch)."""
    offer = F.struct(F.col("price_total").alias("min_fare"), "id", "airline", "departure_date")
    return (
        fares.where("price_total is not null")
        .groupBy(*ROUTE_HORIZON, F.to_date("fetched_at").alias("fetch_date"))
        .agg(F.min(offer).alias("best"))
        .select(*KEYS, "best.*")
    )


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The record-low days that are valid now, one row each."""
    changes = spark.read.schema(CHANGES).parquet(table_dir)
    latest = changes.groupBy(*KEYS).agg(F.max_by(F.struct(*VALUES, "withdrawn"), "revision").alias("last"))
    return latest.where("not last.withdrawn").select(*KEYS, *[f"last.{name}" for name in VALUES])


def append_changes(days: DataFrame, revision: int, table_dir: str) -> None:
    """Bring the alerts in line with the cheapest offers of all ``days``."""
    valid = below_earlier_days(days).select(*KEYS, *VALUES).checkpoint()
    stored = read_alerts(days.sparkSession, table_dir)
    changed = valid.subtract(stored).withColumn("withdrawn", F.lit(False))
    withdrawn = stored.join(valid, KEYS, "left_anti").withColumn("withdrawn", F.lit(True))
    changes = changed.unionByName(withdrawn).withColumn("revision", F.lit(revision).cast("long"))
    changes.write.mode("append").parquet(table_dir)


def start_record_lows(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the alerts in ``table_dir`` in line with the landed fare files."""
    shared_root(spark)
    spark.createDataFrame([], CHANGES).write.mode("ignore").parquet(table_dir)
    fares = file_stream(spark, landing_dir, FARES, file_pattern, max_files_per_trigger)
    writer = (
        cheapest_by_day(fares)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda days, epoch_id: append_changes(days, epoch_id, table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
