"""Compact document fingerprints: one-permutation MinHash over 5-word n-grams.

Each n-gram is hashed once. The leading bits of the hash name one of BINS bins,
and each bin keeps its smallest hash. An empty bin borrows from a bin that it
draws by its own fixed sequence of random bins (optimal densification), so two
texts that share n-grams tend to borrow alike. Of each bin the BITS low bits
are stored; the share of equal bins then includes chance matches, which the
likeness corrects for.

Words are separated by white space. The last four positions of a text give the
shorter n-grams that end there, so texts of fewer than five words count too.
Null texts count as empty; texts without words have an empty fingerprint, like
each other (likeness 1) and unlike all others (0). Equal texts have equal
fingerprints. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.tables import written

GRAM = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
BITS = 8
DRAWS = 4


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with ``name``: BINS times BITS bits of the fingerprint of column ``text``, in hexadecimal."""
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), "\t\n\x0b\f\r", "     ")
    bin_of = lambda hashed: F.shiftright(hashed, 64 - BIN_BITS).cast("int")
    words = F.transform(F.array_remove(F.split(plain, " "), ""), lambda word: F.xxhash64(word))
    grams = F.transform(
        F.col("_words"), lambda word, i: F.xxhash64(word, *[F.get(F.col("_words"), i + k) for k in range(1, GRAM)])
    )
    # In order, the first hash of each bin is its smallest.
    lowest = F.filter(
        F.col("_grams"), lambda low, i: (i == 0) | (bin_of(low) != F.coalesce(bin_of(F.get(F.col("_grams"), i - 1)), F.lit(0)))
    )
    bins = F.map_from_arrays(F.transform("_lowest", bin_of), F.col("_lowest"))
    drawn = lambda i, draw: F.pmod(F.hash(i, F.lit(draw)), F.lit(BINS)) - BINS // 2
    # After a few draws that met empty bins only, the full random order decides: its first occupied bin.
    nearest = lambda i: F.array_min(
        F.transform("_lowest", lambda low: F.struct(F.hash(i, bin_of(low)).alias("rank"), low.alias("low")))
    )["low"]
    filled = F.transform(
        F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
        lambda i: F.coalesce(
            F.try_element_at("_bins", i), *[F.try_element_at("_bins", drawn(i, k)) for k in range(DRAWS)], nearest(i)
        ),
    )
    packed = F.array_join(F.transform(filled, lambda low: F.lpad(F.hex(low.bitwiseAND((1 << BITS) - 1)), BITS // 4, "0")), "")
    return (
        docs.withColumn("_words", words)
        .withColumn("_grams", F.sort_array(grams))
        .withColumn("_lowest", lowest)
        .withColumn("_bins", bins)
        .withColumn(name, F.when(F.size("_lowest") > 0, packed).otherwise(""))
        .drop("_words", "_grams", "_lowest", "_bins")
    )


def likeness(left: str, right: str) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the texts behind two fingerprint columns."""
    width = BITS // 4
    equal = F.size(
        F.filter(
            F.sequence(F.lit(0), F.lit(BINS - 1)),
            lambda i: F.substring(left, i * width + 1, F.lit(width)) == F.substring(right, i * width + 1, F.lit(width)),
        )
    )
    chance = 1 / (1 << BITS)
    estimate = F.greatest(F.lit(0.0), (equal / F.lit(BINS) - chance) / (1 - chance))
    return (
        F.when(F.col(left) == F.col(right), 1.0).when((F.col(left) == "") | (F.col(right) == ""), 0.0).otherwise(estimate)
    )


def in_a_circle(sizes: DataFrame) -> DataFrame:
    """For rows of (``row``, ``n_chars``): the next ``row``, and the previous ``row`` and its size, in order.

    The last one's next is the first. Rows are sorted in ranges; only each
    range's first and last row pass through one task.
    """
    ranged = written(sizes.repartitionByRange("row").withColumn("_range", F.spark_partition_id()), "id-ranges")
    one = F.struct("row", "n_chars")
    edges = ranged.groupBy("_range").agg(F.min(one).alias("low"), F.max(one).alias("high"))
    by_range, everywhere = Window.orderBy("_range"), Window.partitionBy()
    edges = edges.select(
        "_range",
        F.coalesce(F.lead("low").over(by_range), F.min("low").over(everywhere)).alias("_after"),
        F.coalesce(F.lag("high").over(by_range), F.max("high").over(everywhere)).alias("_before"),
    )
    inner = Window.partitionBy("_range").orderBy("row")
    return (
        ranged.withColumn("_next", F.lead(one).over(inner))
        .withColumn("_prior", F.lag(one).over(inner))
        .join(edges, "_range")
        .select(
            "row",
            F.coalesce("_next", "_after")["row"].alias("next_row"),
            F.coalesce("_prior", "_before").alias("prior"),
        )
    )


def fingerprint_table(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edit replaces the last half of a text by the first as many characters
    of the next document's. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next: how like its
    own fingerprint the edited text's and the next document's are.

    Documents follow each other by id, those without one last, and by a hash
    of the text where ids are equal. Rows equal in id and text are one
    document: it has one place in the order, and each of its rows is returned.
    """
    text = F.coalesce("text", F.lit(""))
    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.xxhash64(text).alias("hash"))
    texts = docs.select(row.alias("row"), text.alias("text"))
    own = written(
        with_fingerprint(texts.withColumn("n_chars", F.char_length("text").cast("long")), "text", "fingerprint")
        .drop("text").dropDuplicates(["row"]),
        "fingerprints",
    )
    circle = written(in_a_circle(own.select("row", "n_chars")), "neighbours")
    half = F.floor(F.col("prior.n_chars") / 2).cast("int")
    given = (
        texts.join(circle, "row")
        .select(F.col("prior.row").alias("row"), F.substring("text", F.lit(1), half).alias("_given"))
        .dropDuplicates(["row"])
    )
    n_chars = F.char_length("text")
    edited = (
        texts.join(given, "row")
        .select("row", F.concat(F.substring("text", F.lit(1), n_chars - F.floor(n_chars / 2).cast("int")), "_given").alias("_edited"))
        .withColumn("edited_sha256", F.sha2("_edited", 256))
    )
    after = own.select(F.col("row").alias("next_row"), F.col("fingerprint").alias("_next"))
    return (
        with_fingerprint(edited, "_edited", "edited_fingerprint")
        .drop("_edited")
        .join(own, "row")
        .join(circle.select("row", "next_row"), "row")
        .join(after, "next_row")
        .select(
            "row.doc_id",
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
            likeness("fingerprint", "_next").alias("near_next"),
        )
    )
