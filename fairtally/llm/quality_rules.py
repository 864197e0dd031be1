"""Heuristic quality rules: a table of thresholds compiled into one projection.

Every document gets its measures (words, symbols, repeated lines and passages,
stop words) from built-in column expressions, and every rule of the table
becomes one comparison of two measures. Nothing is shuffled and no user
function runs, so the cost is one scan whatever the number of rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairtally.llm.texts import settled, words_of

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on was with as be by this are at from "
    "le la les de des du et en un une que qui pour par sur dans est au "
    "der die das und von zu den mit ist im auf ein eine nicht für dem "
    "el los las del y se con su al lo no es para una por"
).split()

_STOP_FORMS = [*STOP_WORDS, *[word.capitalize() for word in STOP_WORDS]]

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """``low <= measure / base <= high``; a base of zero passes."""

    measure: str
    base: str
    low: float = 0.0
    high: float = float("inf")


# A document is kept when every ratio lies within its bounds.
RULES = (
    Rule("word_chars", "n_words", 2.0, 15.0),
    Rule("n_symbols", "n_words", high=0.2),
    Rule("n_exclamations", "n_words", high=0.25),
    Rule("n_stop_words", "n_words", low=0.05),
    Rule("n_dup_lines", "n_lines", high=0.5),
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _measures(docs: DataFrame, row: Column, id_col: str, text_col: str) -> DataFrame:
    """One row per document with its measures beside ``row``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    first = docs.select(
        row.alias("row"), F.col(id_col).alias("id"), words_of(text).alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"))
    # A word belongs to a repeated passage if one of the three-word windows
    # around it occurs again. Hashes of windows settle the common case, no
    # repetition, exactly: equal windows have equal hashes.
    hashes = F.slice(
        F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))),
        1, F.greatest(F.size("words") - 2, F.lit(0)))
    second = first.withColumn("hashes", hashes)
    windows = F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda h, i: F.struct(
            F.concat_ws(" ", F.slice("words", i + 1, 3)).alias("window"), i.alias("at")))))
    third = second.withColumn("windows", windows)
    starts = F.sort_array(F.transform(
        F.filter("windows", lambda x, i: (
            F.coalesce(x["window"] == F.get("windows", i - 1)["window"], F.lit(False))
            | F.coalesce(x["window"] == F.get("windows", i + 1)["window"], F.lit(False)))),
        lambda x: x["at"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, at: F.struct(
            (seen["n"] + at + 3 - F.greatest(at, seen["end"])).alias("n"), (at + 3).alias("end")),
        lambda seen: seen["n"])
    return third.select(
        "row", "id", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"), "n_exclamations",
        F.size(F.filter("words", lambda w: w.isin(_STOP_FORMS)))
        .cast("long").alias("n_stop_words"))


def _verdict(rules: tuple[Rule, ...]) -> Column:
    """All rules as one boolean expression."""
    kept = F.lit(True)
    for rule in rules:
        value, base = F.col(rule.measure), F.col(rule.base)
        if rule.low > 0:
            kept = kept & (value >= F.lit(rule.low) * base)
        if rule.high != float("inf"):
            kept = kept & (value <= F.lit(rule.high) * base)
    return kept


def _judged(docs: DataFrame, row: Column, id_col: str, text_col: str,
            rules: tuple[Rule, ...]) -> DataFrame:
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (_measures(docs, row, id_col, text_col)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & _verdict(rules)))


def quality_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures and verdict of every row of ``docs``.

    Returns the id column, the measures (``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and those of the rule
    table), ``base_failed`` (too short, or mostly repeated passages) and
    ``kept``. A null text has no words and is not kept. Repeated rows are
    measured one by one, null ids are returned as they are, and other columns
    of ``docs`` are not read.
    """
    out = _judged(docs, F.lit(None).cast("int"), id_col, text_col, rules).drop("row")
    return out.withColumnRenamed("id", id_col)


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with all their columns."""
    whole = F.struct(*[docs[f"`{name}`"] for name in docs.columns])
    judged = _judged(docs, whole, id_col, text_col, rules)
    return judged.withColumn("kept", settled(F.col("kept"))).where("kept").select("row.*")
