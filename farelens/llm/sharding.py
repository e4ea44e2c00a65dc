"""Put documents into shards of near-equal bytes, equal texts together.

Longest processing time first: groups of equal texts, largest first, each go
to the shard with the least bytes so far, which a heap finds. Only groups with
a notable share of all bytes are scheduled one by one. The others are first
bundled by hash into a fixed number of bundles, so the schedule has a bounded
length however large the corpus is.

Null texts form one group, empty texts another. Repeated rows belong to one
group like any equal texts. An empty table gives an empty result. Existing
columns named ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.tables import written

ROW_BYTES = 8
BUNDLES = 1 << 14
# A group is scheduled alone when it has more than this part of one shard's fair share.
ALONE = 1 / 256
SLOT_BLOCK = 256


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus a fixed cost for the row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def longest_first(sizes: list[tuple[int, object]], n_shards: int) -> dict[object, int]:
    """Shard of each unit: the largest goes first, always to the least-loaded shard."""
    heap = [(0, shard) for shard in range(n_shards)]
    shard_of = {}
    for size, unit in sorted(sizes, key=lambda x: (-x[0], x[1])):
        load, shard = heapq.heappop(heap)
        shard_of[unit] = shard
        heapq.heappush(heap, (load + size, shard))
    return shard_of


def schedule(sizes: DataFrame, n_shards: int) -> tuple[DataFrame, DataFrame]:
    """Shards of the large groups and of the bundles, from rows of (``_group``, ``_size``).

    At most ``n_shards / ALONE`` groups can exceed their threshold, so both
    tables have a proven bound.
    """
    spark = sizes.sparkSession
    groups = sizes.groupBy("_group").agg(F.sum("_size").alias("_size"))
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    alone = F.col("_size") > total / n_shards * ALONE
    units = (
        groups.select(
            alone.alias("alone"),
            F.when(alone, F.col("_group")).otherwise(F.pmod("_group", F.lit(BUNDLES))).alias("unit"),
            "_size",
        )
        .groupBy("alone", "unit")
        .agg(F.sum("_size").alias("size"))
        .collect()
    )
    shard_of = longest_first([(r["size"], (r["alone"], r["unit"])) for r in units], n_shards)
    large = [(unit, shard) for (is_alone, unit), shard in shard_of.items() if is_alone]
    bundles = [(unit, shard) for (is_alone, unit), shard in shard_of.items() if not is_alone]
    return (
        spark.createDataFrame(large, "_group long, _alone int"),
        spark.createDataFrame(bundles, "_bundle long, _bundled int"),
    )


def with_shard(rows: DataFrame, plan: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Add ``shard`` to rows that have ``_group``; only the two bounded tables move."""
    large, bundles = plan
    return (
        rows.withColumn("_bundle", F.pmod("_group", F.lit(BUNDLES)))
        .join(F.broadcast(large), "_group", "left")
        .join(F.broadcast(bundles), "_bundle", "left")
        .withColumn("shard", F.coalesce("_alone", "_bundled"))
        .drop("_alone", "_bundled", "_bundle")
    )


def shard_documents(docs: DataFrame, n_shards: int, text: str = "text") -> DataFrame:
    """``docs`` with the ``shard`` of each row."""
    grouped = docs.withColumn("_group", F.xxhash64(text))
    plan = schedule(grouped.select("_group", text_size(F.col(text)).alias("_size")), n_shards)
    return with_shard(grouped, plan).drop("_group")


def shard_table(docs: DataFrame, n_shards: int) -> DataFrame:
    """Where each document goes: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``slot`` numbers a shard's rows from 0 without gaps. Rows are numbered in
    small blocks, whose counts are then summed, so no shard is sorted as a
    whole. ``grown_shard`` is null: adding a shard reschedules everything.
    """
    digest = written(
        docs.select(
            "doc_id",
            text_size(F.col("text")).alias("_size"),
            F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
            F.xxhash64("text").alias("_group"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "shard-sizes",
    )
    blocks = max(1, digest.count() // (n_shards * SLOT_BLOCK))
    placed = with_shard(digest, schedule(digest.select("_group", "_size"), n_shards)).withColumn(
        "_block", F.pmod(F.xxhash64("_row"), F.lit(blocks))
    )
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "_block")
        .agg(F.count("*").alias("_n"))
        .select("shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    in_block = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_row"))
    return (
        placed.withColumn("_nth", in_block)
        .join(offsets, ["shard", "_block"])
        .select(
            "doc_id",
            F.col("_size").alias("size"),
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("_offset") + F.col("_nth") - 1).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )
