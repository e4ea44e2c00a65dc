"""Delete runs of lines that repeat earlier ones, within a document or across documents.

A text is cut into lines at line breaks and after sentences. A passage is a run
of whole lines that has MIN_WORDS words, and would have fewer without its first
or without its last line. Each run of at least MIN_WORDS words is made up of
passages. All but the first occurrence of a passage, in order of document id
and position, are deleted. An occurrence may overlap the one before: of a line
that is repeated hundreds of times in a row, the first stays.

Most passages occur once. To leave them out early, two neighbouring lines form
a gram. Of every three neighbouring grams the one with the smallest hash is a
fingerprint, so each run of four lines holds one. Shorter runs reach MIN_WORDS
words only with long lines: grams of half as many words, and single lines of as
many, are fingerprints too. Only passages that hold a fingerprint found more
than once are compared.

Null texts stay null, and empty texts stay empty. A null id comes first. Rows
that are equal in id and text are one document and keep equal texts. An empty
table gives an empty result. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.tables import written

MIN_WORDS = 50
# What a line ends with; it belongs to the line.
LINE_ENDS = ("\n", ". ", "! ", "? ")
# Marks the cuts. Where a text has this character itself, a blank stands in for it while lines are compared.
CUT = "\x01"
# Most passages have at most this many lines. None has more than MIN_WORDS, as each line counts as a word at least.
USUAL_LINES = 10
# A line is one number: a hash of its text above its number of words in these low bits, MOST_WORDS standing for more.
WORD_BITS = 6
MOST_WORDS = (1 << WORD_BITS) - 1


def cut_lines(text: Column) -> Column:
    """The lines of a text, which together are the text."""
    for end in LINE_ENDS:
        text = F.replace(text, F.lit(end), F.lit(end + CUT))
    return F.split(text, CUT)


def line_number(line: Column) -> Column:
    """The hash of a line with its number of words."""
    words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    return F.shiftleft(F.xxhash64(line), WORD_BITS).bitwiseOR(F.least(words, F.lit(MOST_WORDS)).cast("long"))


def words_in(line: Column) -> Column:
    """Number of words of a hashed line, at most MOST_WORDS."""
    return line.bitwiseAND(F.lit(MOST_WORDS).cast("long"))


def hashed_lines(docs: DataFrame) -> DataFrame:
    """One row per document (``_key``): its id and its hashed lines."""
    trimmed = F.transform(cut_lines(F.replace("text", F.lit(CUT), F.lit(" "))), lambda x: F.trim(x))
    return (
        docs.where("length(text) > 0")
        .select("_key", "doc_id", trimmed.alias("_lines"))
        .select("_key", "doc_id", F.transform("_lines", line_number).alias("hashes"))
        .dropDuplicates(["_key"])
    )


def fingerprints(lines: DataFrame) -> DataFrame:
    """(``_key``, ``at``, ``print``): the fingerprints of each document and their lines.

    The outer form of explode keeps Spark from pushing a filter on the array's
    size below the projections, where it would hash all lines for each line.
    """
    gram = F.transform("hashes", lambda x, i: F.xxhash64(x, F.get("hashes", i + 1)))
    with_grams = lines.withColumn("_grams", gram)

    def chosen_gram(x: Column, i: Column) -> Column:
        below = {step: x <= F.coalesce(F.get("_grams", i + step), x) for step in (-2, -1, 1, 2)}
        smallest = (below[1] & (below[2] | below[-1])) | (below[-1] & below[-2])
        wordy = words_in(F.get("hashes", i)) + F.coalesce(words_in(F.get("hashes", i + 1)), F.lit(0)) >= MIN_WORDS // 2
        return F.when(smallest | wordy, x)

    chosen = F.transform("_grams", chosen_gram)
    long_lines = F.transform("hashes", lambda x: F.when(words_in(x) >= MIN_WORDS, x))
    both = with_grams.select("_key", chosen.alias("_chosen"), long_lines.alias("_long"))
    return (
        both.select("_key", F.posexplode_outer("_chosen").alias("at", "print"))
        .unionByName(
            both.where(F.exists("_long", lambda x: x.isNotNull())).select("_key", F.posexplode_outer("_long").alias("at", "print"))
        )
        .where("print is not null")
    )


def passage_end(start: Column) -> Column:
    """The first line with which the lines from ``start`` on have MIN_WORDS words; null if the text ends before."""
    one_line = 1 << 16

    def within(lines: int) -> Column:
        read = F.aggregate(
            F.slice("hashes", start + 1, lines),
            F.lit(0).cast("long"),
            lambda seen, x: F.when(seen % one_line >= MIN_WORDS, seen).otherwise(seen + one_line + words_in(x)),
        )
        return F.transform(F.array(read), lambda x: F.when(x % one_line >= MIN_WORDS, start + (x / one_line).cast("int") - 1))[0]

    return F.coalesce(within(USUAL_LINES), within(MIN_WORDS))


def passages(lines: DataFrame) -> DataFrame:
    """(``_key``, ``doc_id``, ``low``, ``high``, ``passage``): first line, last line and hash of passages that may be repeated."""
    found = fingerprints(lines)
    repeated = found.groupBy("print").agg(F.count("*").alias("_n")).where("_n > 1").select("print")
    near = found.join(repeated, "print").groupBy("_key").agg(F.array_sort(F.collect_set("at")).alias("_near"))

    def starts(at: Column, i: Column) -> Column:
        """The lines whose next fingerprint is at ``at``, if a passage from there can reach it."""
        after = F.when(i > 0, F.get("_near", i - 1) + 1)
        low = F.greatest(after, at - (MIN_WORDS - 1), F.lit(0))
        return F.transform(F.sequence(low, at), lambda start: F.struct(start.alias("low"), at.alias("at")))

    def from_start(start: Column) -> Column:
        """Passages from one line end before the earliest end from the next line, but there is one at least."""
        end = F.get("_ends", start["low"])
        last = F.greatest(end, F.coalesce(F.get("_ends", start["low"] + 1), F.size("hashes")) - 1)
        return F.transform(
            F.filter(F.sequence(end, last), lambda high: high >= start["at"]),
            lambda high: F.struct(
                start["low"].alias("low"),
                high.alias("high"),
                F.xxhash64(F.slice("hashes", start["low"] + 1, high - start["low"] + 1)).alias("passage"),
            ),
        )

    return (
        lines.join(near, "_key")
        .withColumn("_ends", F.transform("hashes", lambda x, i: passage_end(i)))
        .withColumn("_starts", F.filter(F.flatten(F.transform("_near", starts)), lambda x: F.get("_ends", x["low"]).isNotNull()))
        .select("_key", "doc_id", F.explode_outer(F.flatten(F.transform("_starts", from_start))).alias("_passage"))
        .where("_passage is not null")
        .select("_key", "doc_id", "_passage.*")
    )


def repeated_runs(lines: DataFrame) -> DataFrame:
    """``_key`` and the sorted numbers (from 0) of the lines to delete."""
    found = written(passages(lines), "passages")
    first = (
        found.groupBy("passage")
        .agg(F.count("*").alias("_n"), F.min(F.struct("doc_id", "_key", "low")).alias("first"))
        .where("_n > 1")
        .select("passage", F.col("first._key").alias("_from"), F.col("first.low").alias("_there"))
    )
    # Passages overlap: each adds the lines after those before it.
    before = Window.partitionBy("_key").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    return (
        found.join(first, "passage")
        .where("_key <> _from or low <> _there")
        .select("_key", "low", "high")
        .withColumn("_done", F.coalesce(F.max("high").over(before), F.lit(-1)))
        .where("high > _done")
        .groupBy("_key")
        .agg(F.collect_list(F.sequence(F.greatest("low", F.col("_done") + 1), "high")).alias("_runs"))
        .select("_key", F.array_sort(F.flatten("_runs")).alias("removed"))
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated runs deleted from ``text``, and their line numbers in ``removed_lines``."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    removed = written(repeated_runs(written(hashed_lines(keyed), "lines")), "repeated-lines")
    # The few texts that have the cut mark itself are split by a pattern, and keep it.
    marked = F.split("text", r"(?<=\n)|(?<=[.!?] )")
    lines = F.when(F.col("removed").isNull(), None).when(F.contains("text", F.lit(CUT)), marked).otherwise(cut_lines(F.col("text")))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("removed"))
    kept = F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "")
    return (
        keyed.join(removed, "_key", "left")
        .withColumn("_lines", lines)
        .withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept))
        .withColumn("removed_lines", F.coalesce("removed", F.array().cast("array<int>")))
        .drop("_key", "removed", "_lines")
    )
