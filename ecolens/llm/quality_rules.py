"""Quality rules as one Spark projection.

The rules are a table of thresholds over a few measures of a text: its length, its
symbols, its stop words and its repeated lines. ``apply_rules`` compiles table and
measures into plain column expressions, so documents are judged where they are read,
without a shuffle and without user functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecolens.llm.text import SPACES

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = tuple("""
    the of and to in is that it for was with as on be at by this from or are an
    le la les des du et en un une est que qui dans pour par sur au pas plus
    der die das und ist von den dem mit sich auf ein eine nicht im als auch
    el los las del se por con para una no al lo y su es
""".split())

#: measure: (least, most); None sets no bound.
RULES: dict[str, tuple[float | None, float | None]] = {
    "mean_word_length": (2.0, 12.0),
    "symbols_per_word": (None, 0.2),
    "stop_word_share": (0.04, None),
    "repeated_line_share": (None, 0.5),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more in the text.

    Windows are sorted by hash, so equal ones are neighbours. Each repeated window then
    covers three words, or fewer where the next one starts sooner.
    """
    windows = F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
                           i.alias("at"))))
    repeated = lambda by_hash: F.sort_array(F.filter(F.transform(
        by_hash, lambda w, j: F.when((w["h"] == F.get(by_hash, j + 1)["h"])
                                     | (w["h"] == F.get(by_hash, j - 1)["h"]), w["at"])),
        lambda at: at.isNotNull()))
    covered = lambda starts: F.aggregate(
        F.transform(starts, lambda at, j: F.least(F.lit(3), F.coalesce(F.get(starts, j + 1) - at, F.lit(3)))),
        F.lit(0), lambda total, n: total + n)
    return F.when(F.size(words) < 4, 0).otherwise(
        _let(windows, lambda by_hash: _let(repeated(by_hash), covered)))


def text_measures(text: Column) -> Column:
    """A struct of counts over one text; null counts as empty."""
    def measures(body: Column) -> Column:
        words = F.filter(F.split(body, SPACES), lambda w: w != "")
        lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0)
        return _let(F.struct(words.alias("words"), lines.alias("lines")), lambda x: F.struct(
            F.size(x["words"]).cast("bigint").alias("n_words"),
            F.length(F.translate(body, " \t\n\x0b\f\r", "")).cast("bigint").alias("word_chars"),
            (F.length(body) - F.length(F.translate(body, "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
            F.size(x["lines"]).cast("bigint").alias("n_lines"),
            (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("bigint").alias("n_dup_lines"),
            F.size(F.filter(x["words"], lambda w: w.isin(*STOP_WORDS))).cast("bigint").alias("n_stop_words"),
            _repeated_words(x["words"]).cast("bigint").alias("n_repeat_words")))
    return _let(F.coalesce(text, F.lit("")), measures)


def compile_rules(rules: dict[str, tuple[float | None, float | None]], measures: dict[str, Column]) -> Column:
    """One condition that holds if every measure lies within its bounds."""
    verdict = F.lit(True)
    for name, (least, most) in rules.items():
        if least is not None:
            verdict = verdict & (measures[name] >= least)
        if most is not None:
            verdict = verdict & (measures[name] <= most)
    return verdict


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                rules: dict[str, tuple[float | None, float | None]] = RULES,
                min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """One row per document with its measures, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts with fewer than ``min_words`` words or with more than
    ``max_repeated`` of their words in repeated three-word windows. ``kept`` is false for
    these, and otherwise says whether the text meets ``rules``.

    A null or empty text has no words and fails. Repeated rows and rows without an id are
    judged like any other; extra columns are ignored.
    """
    m = docs.select(F.col(id_col), text_measures(F.col(text_col)).alias("m")).select(id_col, "m.*")
    words = F.greatest(F.col("n_words"), F.lit(1))
    measures = {
        "mean_word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return m.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & compile_rules(rules, measures)).alias("kept"),
                    "n_lines", "n_stop_words")
