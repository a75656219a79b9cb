"""Quality rules whose limits follow the data.

Each text gets counts of words, symbols and repetitions. What is unusual is
judged per language and source: a quantile sketch of every group gives its
quartiles, and a text far outside them is rejected. Everything here is built-in
DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dendrite.session import saved

MIN_WORDS = 50
#: Per cent of words inside repeated three-word windows at which a text fails.
MAX_REPEATED = 50
#: Texts of a group at which its own limits count as much as its language's.
EVEN_AT = 200
#: Measures, and the least distance from the quartiles that is unusual: groups
#: in which nearly all texts are alike would otherwise reject small deviations.
MEASURES = {"symbol_share": 0.05, "repeated_share": 0.15, "duplicate_line_share": 0.25, "capital_share": 0.2,
            "word_length": 2.0}
#: Quartile distances beyond the upper quartile that are still accepted.
REACH = 3.0

_SPACE = " \\t\\n\\x0B\\f\\r"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, whatever inner functions read it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        def meets(s: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
            twice = F.filter(F.transform(s, lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["i"])),
                             lambda i: i.isNotNull())
            return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda i: F.array(i, i + 1, i + 2)))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(placed, meets))

    windows = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                                    lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    return _let(words, lambda w: F.when(F.size(w) < 3, 0).otherwise(_let(windows(w), covered)))


def count_words_and_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_lines``
    (those with a word), ``n_dup_lines`` and ``n_repeat_words``. A null text has
    none of them. Columns of these names are replaced."""
    value = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(value, f"[{_SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(value, "\\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    in_words = lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                  _repeated_words(w).cast("long").alias("n_repeat_words"))
    in_lines = lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                  (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    counted = documents.withColumns({"_words": _let(words, in_words), "_lines": _let(lines, in_lines)})
    return counted.withColumns({
        "n_words": F.col("_words.n_words"),
        "word_chars": F.length(F.translate(value, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (F.length(value) - F.length(F.translate(value, "#*$%&|<>", ""))).cast("long"),
        "n_capitals": F.regexp_count(value, F.lit("[A-Z]")).cast("long"),
        "n_lines": F.col("_lines.n_lines"), "n_dup_lines": F.col("_lines.n_dup_lines"),
        "n_repeat_words": F.col("_words.n_repeat_words")}).drop("_words", "_lines")


def _measures(counted: DataFrame) -> DataFrame:
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return counted.withColumns({
        "symbol_share": share("n_symbols", "word_chars"), "repeated_share": share("n_repeat_words", "n_words"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"), "capital_share": share("n_capitals", "word_chars"),
        "word_length": share("word_chars", "n_words")})


def adaptive_limits(measured: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """Upper limit of every measure for each language and source.

    The more texts a group has, the more its own limit counts against that of
    its language. Sketches are built per group in the tasks and merged, first by
    group and then by language, so a dominant source costs no more than others."""
    groups = measured.groupBy(language, source).agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    by_language = groups.groupBy(F.col(language).alias("_lang")).agg(
        *(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES))

    def reached(sketch: str, least: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + F.greatest(REACH * (high - low), F.lit(least))

    def limit(name: str) -> Column:
        own, common = reached(name, MEASURES[name]), reached(f"all_{name}", MEASURES[name])
        return ((F.col("n") * own + EVEN_AT * common) / (F.col("n") + EVEN_AT)).alias(f"max_{name}")

    return groups.join(by_language, F.col(language).eqNullSafe(F.col("_lang"))).select(
        F.col(language).alias("_lang"), F.col(source).alias("_source"), *map(limit, MEASURES))


def apply_quality_rules(documents: DataFrame, text: str = "text", language: str = "lang",
                        source: str = "source") -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to rows, without their text.

    A text fails outright with fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEATED`` % of them in repeated windows; limits are learned from the
    others. Null languages and sources are groups of their own. Equal rows are
    judged alike, and none is dropped.
    """
    counted = count_words_and_lines(documents, text).drop(text)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    measured = saved(_measures(counted.withColumn("base_failed", failed)), "measures")
    limits = adaptive_limits(measured.where("not base_failed"), language, source)
    within = reduce(lambda a, b: a & b, (F.col(m) <= F.col(f"max_{m}") for m in MEASURES))
    joined = measured.join(limits, F.col(language).eqNullSafe(F.col("_lang"))
                           & F.col(source).eqNullSafe(F.col("_source")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True))).drop(
        "_lang", "_source", *(f"max_{m}" for m in MEASURES))


def quality_rules_report(spark, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source")
    return apply_quality_rules(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
