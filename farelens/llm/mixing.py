"""Mix sources to target weights, counted in words.

Every document gets a hash-random key. Within each source the documents in
key order are taken until the source's budget is reached; a budget above the
source's own size first repeats it whole. Word counts are summed per key range, the
range that holds the cut is found from running sums over the ranges, and only
that range is summed document by document. No source is sorted as a whole.

The document at the cut is taken if at least half of it fits. Null texts have
no words. Documents of a null source form a source of their own, last in
order. Rows that are equal in id and text share a key and are taken or left
together. A source without words has target 0 and gives no documents to the
mix. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.tables import written

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
# Keys are 64-bit; their ten leading bits name one of 1,024 equal ranges.
RANGE_SHIFT = 54


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame) -> DataFrame:
    """Budget per source from rows of (``source``, ``source_size``).

    Weights repeat over the sources in code-point order. All budgets add up to
    all sizes. None exceeds MOST_EPOCHS times its source: what is cut off goes
    to the others by weight. That settles at ``min(limit, weight * level)``
    with one common level, which running sums over the sources in order of
    ``limit / weight`` give. One row per source passes through one task.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    by_level = Window.orderBy("_full", "_nth")
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("_total") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    return (
        sizes.withColumn("_nth", F.row_number().over(ordered))
        .withColumn("_weight", F.get(weights, (F.col("_nth") - 1) % len(WEIGHTS)))
        .withColumn("_limit", F.col("source_size") * float(MOST_EPOCHS))
        .withColumn("_full", F.col("_limit") / F.col("_weight"))
        .withColumn("_total", F.sum("source_size").over(Window.partitionBy()).cast("double"))
        .withColumn("_level", level)
        # The level rises while sources are cut off and falls after that, so the highest one holds for all.
        .withColumn("_level", F.max("_level").over(Window.partitionBy()))
        .select(
            "source",
            "source_size",
            F.least("_limit", F.col("_weight") * F.col("_level")).alias("target"),
        )
    )


def row_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def mix_plan(digest: DataFrame) -> DataFrame:
    """How much of each source to take, from rows of (``source``, ``_key``, ``size``).

    Returns source, source_size, target, the number of whole ``_epochs``, and
    the key (``_range``, ``_cut``) up to which documents are taken once more.
    """
    ranges = digest.groupBy("source", F.shiftright("_key", RANGE_SHIFT).alias("_range")).agg(F.sum("size").alias("_n"))
    ranges = written(ranges, "mix-ranges")
    wanted = targets(ranges.groupBy("source").agg(F.sum("_n").alias("source_size"))).withColumn(
        "_epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    wanted = written(wanted.withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size")), "mix-targets")
    running = Window.partitionBy("source").orderBy("_range")
    reached = ranges.withColumn("_through", F.sum("_n").over(running))
    w, r = wanted.alias("w"), reached.alias("r")
    cut_range = (
        r.join(w, F.col("r.source").eqNullSafe(F.col("w.source")))
        .where((F.col("_through") > F.col("_rest")) & (F.col("_through") - F.col("_n") <= F.col("_rest")))
        .select(F.col("r.source").alias("source"), "_range", (F.col("_rest") - F.col("_through") + F.col("_n")).alias("_left"))
    )
    cut_range = written(cut_range, "mix-cuts")
    d, c = digest.alias("d"), cut_range.alias("c")
    keys = (
        d.join(
            c,
            F.col("d.source").eqNullSafe(F.col("c.source")) & (F.shiftright("d._key", RANGE_SHIFT) == F.col("c._range")),
        )
        .groupBy("c.source", "_range", "_key", "_left")
        .agg(F.sum("size").alias("_n"))
    )
    through = F.sum("_n").over(Window.partitionBy("source").orderBy("_key"))
    fits = keys.withColumn("_through", through).where(F.col("_through") - F.col("_n") / 2 <= F.col("_left"))
    cuts = fits.groupBy("source").agg(F.max("_key").alias("_cut")).alias("f")
    plan = (
        w.join(c, F.col("w.source").eqNullSafe(F.col("c.source")), "left")
        .join(cuts, F.col("w.source").eqNullSafe(F.col("f.source")), "left")
        .select(F.col("w.source").alias("_source"), "source_size", "target", "_epochs", "_range", "_cut")
    )
    return written(plan, "mix-plan")


def copies() -> Column:
    """How often the mix takes a row that has its source's plan beside it."""
    at = F.shiftright("_key", RANGE_SHIFT)
    once_more = (at < F.col("_range")) | ((at == F.col("_range")) & (F.col("_key") <= F.col("_cut")))
    return F.least(F.lit(MOST_EPOCHS), F.col("_epochs").cast("int") + F.coalesce(once_more, F.lit(False)).cast("int"))


def mix_table(docs: DataFrame, seed: int = 7) -> DataFrame:
    """What the mix takes: doc_id, size, source_size, target and taken words, one row per document."""
    digest = written(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row_key(seed).alias("_key")), "mix-sizes"
    )
    return digest.join(mix_plan(digest), F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "doc_id", "size", "source_size", "target", (copies() * F.col("size")).cast("long").alias("taken")
    )


def mix_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it."""
    keyed = docs.withColumn("_key", row_key(seed))
    digest = written(keyed.select("source", "_key", word_count(F.col("text")).alias("size")), "mix-sizes")
    plan = mix_plan(digest).drop("source_size", "target")
    return (
        keyed.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("_copies", copies())
        .where("_copies > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )
