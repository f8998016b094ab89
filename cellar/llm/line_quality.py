"""Quality rules over whole documents and over the lines that documents share.

A document is judged by itself first (too few words, or too much of it repeated), and
then by what it has of its own: lines that stand in many documents of the same host,
such as menus and notices, are taken out, and a document that is left with too little is
rejected.

Documents of a host are the same if all their lines are, and count once. Slightly changed
copies are different documents: remove near-duplicates first to keep one of each.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.jobs.context import materialize

#: Space and the control characters from tab to carriage return separate words.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
#: Tasks that share the documents of one common line.
SPREAD = 16


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules.

    A line is common in a host from ``min_documents`` different documents on, however many the host has.
    """

    min_words: int = 20
    max_repeated_percent: int = 30
    min_documents: int = 10
    min_own_percent: int = 20


def words_of(text: Column) -> Column:
    """The words of a text; null for a null text."""
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where ``body`` uses it for every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _windows(hashes: Column) -> Column:
    """A hash of every eight neighbouring words."""
    starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
    of_eight = _let(hashes, lambda w: F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW)))))
    return F.when(F.size(hashes) >= WINDOW, of_eight).otherwise(F.array().cast("array<bigint>"))


def _repeat_words(windows: Column) -> Column:
    """Words that stand in a window which the text has twice or more."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(runs: Column) -> Column:
        same = lambda x, i: (F.get(runs, i - 1)["h"] == x["h"]) | (F.get(runs, i + 1)["h"] == x["h"])
        return F.filter(F.transform(runs, lambda x, i: F.when(same(x, i), x["i"])), lambda i: i.isNotNull())

    def covered(starts: Column) -> Column:
        to_next = lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)))
        return F.aggregate(F.transform(starts, to_next), F.lit(0).cast("long"), lambda total, n: total + n)

    return _let(F.sort_array(_let(placed, repeated)), covered)


def _with_lines(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """``id, host, text``, the lines as ``lines`` (hash, words), and ``content``, a hash of them all."""
    line = F.transform(F.filter(F.split("text", "\n"), _has_words), lambda x: F.struct(_line_hash(x).alias("h"), F.size(words_of(x)).alias("n")))
    return (
        docs.select(
            F.col(id_col).alias("id"),
            F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
            F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        )
        .withColumn("lines", line)
        .withColumn("content", F.xxhash64("lines.h"))
    )


def _has_words(line: Column) -> Column:
    return F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line)))


def common_lines(documents: DataFrame, rules: LineRules) -> DataFrame:
    """``host, content, common``: the common lines of every different document that has any.

    ``documents`` holds ``host, content, lines``, one row per different document. Counts are
    combined before the shuffle. A line has at least ``min_documents`` documents if it is common,
    so common lines are few beside all lines; they are repeated ``SPREAD`` times, so that the
    documents of one very common line meet it in as many tasks.
    """
    lines = documents.select("host", "content", F.explode(F.array_distinct("lines.h")).alias("h"))
    common = (
        lines.groupBy("host", "h")
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") >= rules.min_documents)
        .select("host", "h", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    )
    return (
        lines.withColumn("part", F.pmod("content", F.lit(SPREAD)).cast("int"))
        .join(common, ["host", "h", "part"])
        .groupBy("host", "content")
        .agg(F.collect_set("h").alias("common"))
    )


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    rules: LineRules = LineRules(),
) -> DataFrame:
    """Counts, verdict and ``own_text``, the text without its common lines, for every row of ``docs``.

    ``n_dup_lines`` counts lines equal to an earlier one, ``n_repeat_words`` words in
    eight-word windows that occur twice or more in the text. ``base_failed`` is the verdict
    on the document by itself. ``common_words`` are the words of its common lines; ``kept``
    is false if the base failed or too little else is left. A null or empty text has no
    words, an empty ``own_text``, and fails. Rows with a null host share one host. Repeated rows each give a row.
    """
    rows = _with_lines(docs, id_col, text_col, host_col)
    different = materialize(rows.where(F.size("lines") > 0).select("host", "content", "lines").dropDuplicates(["host", "content"]))
    own_lines = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("common", _line_hash(x)))
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words")
    )
    depleted = 100 * F.size(words_of(F.col("own_text"))) < rules.min_own_percent * F.col("n_words")
    return (
        rows.select("id", "host", "content", "text")
        .join(common_lines(different, rules), ["host", "content"], "left")
        .withColumn("own_text", F.when(F.col("common").isNull(), F.col("text")).otherwise(F.array_join(own_lines, "\n")))
        .withColumn("words", words_of(F.col("text")))
        .withColumn("windows", _windows(F.transform("words", lambda w: F.xxhash64(w))))
        .withColumn("with_words", F.filter(F.split("text", "\n"), _has_words))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn(
            "n_repeat_words",
            F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0).cast("long")).otherwise(
                _repeat_words(F.col("windows"))
            ),
        )
        .select(
            F.col("id").alias(id_col),
            "n_words",
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("with_words") - F.size(F.array_distinct("with_words"))).cast("long").alias("n_dup_lines"),
            "n_repeat_words",
            base_failed.alias("base_failed"),
            (~base_failed & ~depleted).alias("kept"),
            (F.col("n_words") - F.size(words_of(F.col("own_text")))).cast("long").alias("common_words"),
            "own_text",
        )
    )
