"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a share of all words by its weight, at most a few times its own
size. A source whose share exceeds its size is taken in complete epochs first; the
rest of the share is filled by Efraimidis-Spirakis sampling: each document draws an
exponential key, divided by its quality weight, and the smallest keys are taken
until the share is full.

The prefix sum over keys is taken in two levels. Keys are dealt into ranges, sums
of the ranges say which of them the share takes whole, and only the documents of
the range in which it ends are put in order. No task orders a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecolens.llm.text import SPACES, unused
from ecolens.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
FEW_SOURCES = 10_000


def word_count(text: str | Column) -> Column:
    """The number of words; null has none."""
    column = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    spaced = F.regexp_replace(column, SPACES, " ")
    trimmed = F.trim(spaced)
    return F.when(trimmed == "", 0).otherwise(
        F.length(trimmed) - F.length(F.translate(trimmed, " ", "")) + 1).cast("bigint")


def text_quality(text: str | Column) -> Column:
    """A sampling weight from 0.1 to 1: the share of characters that are no digits or symbols."""
    column = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    plain = F.length(F.translate(column, "0123456789#*$%&|<>{}[]=_~^\\/@!", ""))
    return F.greatest(F.lit(0.1), plain / F.greatest(F.length(column), F.lit(1)))


def _named() -> Column:
    """The source as a join key in which null is a value."""
    return F.struct(F.col("source").isNull().alias("none"),
                    F.coalesce("source", F.lit("")).alias("name")).alias("of")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = 1.0,
                   max_epochs: int = 3) -> DataFrame:
    """The target of each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has a row for each source. Sources in code-point order, null last, weigh
    ``weights``, repeated. They share ``budget`` times the sum of all sizes; a target
    stops at ``max_epochs`` times its source's size, and what is left over goes to the
    others by weight. Sources reach their bounds in order of size by weight. The words per
    unit of weight, taken over the sources not yet at their bounds, rise until the first
    source that stays below its bound, so their largest value is the final level.
    """
    n = len(weights)
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.select("source", "source_size",
                          F.element_at(F.array(*map(F.lit, weights)), (nth % n + 1).cast("int")).alias("weight"))
    total = Window.partitionBy()
    full = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    filled = (ranked.withColumn("bound", F.col("source_size") * float(max_epochs))
              .withColumn("fill", F.col("bound") / F.col("weight"))
              .withColumn("words", F.sum("source_size").over(total) * budget)
              .withColumn("left", F.col("words") - F.coalesce(F.sum("bound").over(before), F.lit(0.0)))
              .withColumn("sharing", F.sum("weight").over(total)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", F.max(F.col("left") / F.col("sharing")).over(total)))
    return filled.select("source", "source_size",
                         F.least("bound", F.col("weight") * F.col("level")).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", weights: tuple[float, ...] = WEIGHTS, budget: float = 1.0,
                max_epochs: int = 3, ranges: int = 4096, seed: int = 11) -> DataFrame:
    """How often the mix takes each document.

    Returns a row for each document: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (of its source) and ``epochs`` (times taken, from 0 to ``max_epochs``).

    Null and empty texts have no words; they are taken in complete epochs only. Null is
    a source of its own. Keys come from a hash of the id and ``seed``, so a rerun takes
    the same documents; rows that repeat an id are ordered by size. Documents are taken while
    they fit. The gap that remains goes to the one document whose size comes closest to it.
    """
    rows = docs.select(
        F.col(id_col).alias("doc"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
        text_quality(text_col).alias("quality"))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc", F.lit(seed)), 11) + 0.5) / float(2 ** 53)
    key = -F.log(uniform) / F.col("quality")
    rows = materialize(
        rows.withColumn("key", key)
        .withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * ranges).cast("int"))
        .select("doc", _named(), "source", "size", "key", "range"), "sampling-keys")
    sums = rows.groupBy("of", "source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, budget, max_epochs)
    targets = targets.select(_named(), "source_size", "target")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    before = (Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    plan = (sums.withColumn("words_before", F.coalesce(F.sum("words").over(before), F.lit(0)))
            .join(targets, "of")
            .withColumn("full", whole.cast("int"))
            .withColumn("rest", F.col("target") - F.col("full") * F.col("source_size") - F.col("words_before"))
            .select("of", "range", "source_size", "target", "full", "rest", "words"))
    ordered = (Window.partitionBy("of", "range").orderBy("key", "doc", "size")
               .rowsBetween(Window.unboundedPreceding, 0))
    extra = (F.col("size") > 0) & ((F.col("rest") >= F.col("words")) | (F.col("upto") <= F.col("rest")))
    placed = (rows.join(plan, ["of", "range"]).withColumn("upto", F.sum("size").over(ordered))
              .withColumn("extra", extra))
    gaps = (placed.groupBy("of").agg(
        (F.first("target") - F.first("full") * F.first("source_size")
         - F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0))).alias("gap")))
    last = (placed.where("not extra and size > 0").join(gaps, "of").where("size < 2 * gap")
            .groupBy("of").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "doc")).alias("best"))
            .select("of", F.col("best.doc").alias("last")))
    # Few sources are sent to the tasks; documents then stay where they are, however large a source is.
    last = F.broadcast(last) if sums.select("of").distinct().count() <= FEW_SOURCES else last
    once_more = F.col("extra") | (F.coalesce(F.col("doc") == F.col("last"), F.lit(False)) & (F.col("size") > 0))
    return (placed.join(last, "of", "left")
            .select(F.col("doc").alias(id_col), "size", "source_size", "target",
                    (F.col("full") + once_more.cast("int")).alias("epochs")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The mix itself: each document as many times as it is taken, all columns unchanged.

    Documents without an id are told apart by their source and text.
    """
    # A null in a struct leaves its hash as it is, so documents with an id keep their sampling keys.
    text, source = settings.get("text_col", "text"), settings.get("source_col", "source")
    key, taken_key, epochs, epoch = (unused(docs, c) for c in ("mixed_id", "taken_id", "taken_epochs", "taken_epoch"))
    named = docs.withColumn(key, F.struct(
        F.col(id_col).alias("id"), F.when(F.col(id_col).isNull(), F.xxhash64(source, text)).alias("content")))
    taken = (mix_sources(named, key, **settings).groupBy(F.col(key).alias(taken_key))
             .agg(F.max("epochs").alias(epochs)).where(F.col(epochs) > 0))
    return (named.join(taken, F.col(key) == F.col(taken_key))
            .withColumn(epoch, F.explode(F.sequence(F.lit(1), epochs)))
            .select(*docs.columns))
