"""The trie of all conversations: what many of them share at their start.

A node is a distinct sequence of first turns. The trie is built by halving depths. The
turns of a conversation are cut at half of the greatest depth, and the first half, the cut
prefix, gets a name: a digest of its turns. The first halves form the upper trie; each
second half belongs to the lower trie that hangs below its cut prefix. Since names do not
depend on what is built, upper and lower halves are cut again side by side, until every
piece is a single turn that knows the names of its node and of the node above.

Totals are grafted in the other direction. What a node adds is credited to one of its
conversations, at the depth of the node. Within a conversation the credits of lower pieces
are added to those of the pieces above them, and nodes then sum over their conversations.

Conversations longer than ``piece`` turns are split into pieces first and are named by
halving over pieces, so no task holds a whole conversation.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecolens.llm.mixing import word_count
from ecolens.llm.text import small_batches
from ecolens.session import materialize

ROOT = ""       # the name of the empty prefix


def numbered(rows: DataFrame, key: str, order: list[Column], name: str) -> DataFrame:
    """The rows with their place, from 0, among the rows of their key.

    Rows are sorted in ranges over all keys, so the rows of one key may lie in many tasks;
    counts by range say how many precede each.
    """
    placed = materialize(
        rows.repartitionByRange(F.col(key), *order).sortWithinPartitions(F.col(key), *order)
        .withColumn("_range", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(key, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
              .select(key, "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift")))
    return (placed.join(starts, [key, "_range"]).withColumn(name, F.col("_at") + F.col("_shift"))
            .drop("_range", "_at", "_shift"))


def _joined(turns: str | Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: t["turn"]), "")


def _named_pieces(pieces: DataFrame, deepest: int) -> DataFrame:
    """The name of each full piece: a digest of the conversation up to its end.

    ``pieces`` has ``conv``, ``nth`` and ``name``, a digest of the piece alone. Pieces are
    taken in blocks of 1, 2, 4 and so on. When two blocks are joined, the first is the cut
    prefix, and its name enters those of the pieces in the second.
    """
    half = 1
    while half <= deepest:
        cut = pieces.where(F.col("nth") % (2 * half) == half - 1).select(
            F.col("conv").alias("_conv"), F.col("nth").alias("_cut"), F.col("name").alias("_prefix"))
        last_of_first = F.when(F.col("nth") % (2 * half) >= half, F.col("nth") - F.col("nth") % half - 1)
        pieces = materialize(
            pieces.join(cut, (F.col("conv") == F.col("_conv")) & (last_of_first == F.col("_cut")), "left")
            .select("conv", "nth", F.when(F.col("_cut").isNotNull(), F.md5(F.concat("_prefix", "name")))
                    .otherwise(F.col("name")).alias("name")), "piece-names")
        half *= 2
    return pieces


def _cut(pieces: DataFrame, height: int) -> DataFrame:
    """Cut pieces of up to ``2 * height`` turns into upper and lower ones.

    ``above`` names the node that a piece hangs below; ``end`` names its last node, where
    the piece is full.
    """
    size = F.size("turns")
    named = pieces.withColumn("_name", F.when(size >= height, F.md5(F.concat(
        "above", _joined(F.slice("turns", 1, height))))))
    upper = F.struct(F.col("above"), F.col("depth"), F.slice("turns", 1, height).alias("turns"),
                     F.col("_name").alias("end"))
    lower = F.struct(F.col("_name").alias("above"), (F.col("depth") + height).alias("depth"),
                     F.slice("turns", height + 1, height).alias("turns"), F.col("end"))
    halves = F.when(size > height, F.array(upper, lower)).otherwise(F.array(upper))
    return named.select("conv", F.inline(halves))


def paths(turns: DataFrame, conversations: DataFrame, conv_col: str, turn_col: str, role_col: str,
          text_col: str, piece: int) -> DataFrame:
    """A row for each conversation and depth: ``conv``, ``depth``, ``node``, ``above``, ``words``."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("nr"), word_count(text).alias("words"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("turn"))
    rows = numbered(rows, "conv", [F.col("nr").asc_nulls_first(), F.col("turn")], "at")
    deepest = rows.agg(F.max("at")).first()[0]
    top = conversations.select(
        F.col(conv_col).alias("conv"), F.lit(0).cast("bigint").alias("depth"), F.lit(ROOT).alias("node"),
        F.lit(None).cast("string").alias("above"), F.lit(0).cast("bigint").alias("words"))
    if deepest is None:
        return top
    height = 1
    while height < min(deepest + 1, piece):
        height *= 2
    pieces = (rows.groupBy("conv", F.floor(F.col("at") / height).alias("nth"))
              .agg(F.sort_array(F.collect_list(F.struct("at", "turn", "words"))).alias("turns"))
              .withColumn("depth", F.col("nth") * height))
    full = F.size("turns") == height
    if deepest < height:
        pieces = pieces.withColumn("above", F.lit(ROOT)).withColumn("end", F.when(full, F.md5(_joined("turns"))))
    else:
        pieces = materialize(pieces, "pieces")
        ends = _named_pieces(pieces.where(full).select("conv", "nth", F.md5(_joined("turns")).alias("name")),
                             deepest // height)
        pieces = (pieces.join(ends.withColumnRenamed("name", "end"), ["conv", "nth"], "left")
                  .join(ends.select("conv", (F.col("nth") + 1).alias("nth"), F.col("name").alias("_above")),
                        ["conv", "nth"], "left")
                  .withColumn("above", F.coalesce("_above", F.lit(ROOT))))
    pieces = pieces.select("conv", "above", "depth", "turns", "end")
    while height > 1:
        height //= 2
        pieces = _cut(pieces, height)
    return top.unionByName(pieces.select("conv", (F.col("depth") + 1).alias("depth"), F.col("end").alias("node"),
                                         "above", F.col("turns")[0]["words"].alias("words")))


def _subtree_sums(rows: DataFrame, credits: DataFrame, piece: int) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` over the subtree of each node.

    ``credits`` has what single nodes add, by the conversation and depth that stand for them.
    """
    sums = ("n_leaves", "saved_tokens")
    placed = (rows.select("conv", "depth", "node", F.floor(F.col("depth") / piece).alias("part"))
              .join(credits, ["conv", "depth"], "left").fillna(0, sums))
    later = Window.partitionBy("conv").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    below = (placed.groupBy("conv", "part").agg(*(F.sum(c).alias(c) for c in sums))
             .select("conv", "part", *(F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"below_{c}") for c in sums)))
    within = Window.partitionBy("conv", "part").orderBy(F.desc("depth"))
    return (placed.select("conv", "part", "node", *(F.sum(c).over(within).alias(c) for c in sums))
            .join(below, ["conv", "part"])
            .groupBy("node").agg(*(F.sum(F.col(c) + F.col(f"below_{c}")).alias(c) for c in sums)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                piece: int = 1024) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    A node has ``node`` (its name; the root's is empty), ``conv_id`` (the smallest that starts
    with it), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_tokens``. The last two cover the node's subtree with the node
    itself: nodes without children, and the words of last turns that need not be stored or
    computed again for all conversations but one.

    Turns count in the order of ``turn_col``, null first; turns that tie are ordered by
    content, and repeated rows are turns of their own. Null roles and texts count as empty.
    Turns without a conversation are left out. ``conversations`` may name conversations that
    have no turn; they end at the root. Extra columns are ignored. Without a conversation there is
    no node. No more than ``piece`` turns of a conversation are held at once.
    """
    named = turns.select(conv_col) if conversations is None else (
        turns.select(conv_col).union(conversations.select(conv_col)))
    named = named.where(F.col(conv_col).isNotNull()).distinct()
    rows = materialize(paths(turns, named, conv_col, turn_col, role_col, text_col, piece), "trie-paths")
    nodes = materialize(rows.groupBy("node").agg(
        F.min("conv").alias("first_conv"), F.first("depth").alias("depth"), F.first("above").alias("above"),
        F.first("words").alias("words"), F.count("*").alias("n_convs")), "trie-nodes")
    children = nodes.where("above is not null").groupBy(F.col("above").alias("node")).agg(
        F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    credits = nodes.select(F.col("first_conv").alias("conv"), "depth",
                           (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
                           ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    parents = nodes.select(F.col("node").alias("above"), F.col("first_conv").alias("parent_conv_id"))
    found = (nodes.join(_subtree_sums(rows, credits, piece), "node").join(parents, "above", "left")
             .select("node", F.col("first_conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
                     "n_children", "n_leaves", "saved_tokens"))
    return found, rows.groupBy("conv").agg(F.max_by("node", "depth").alias("node")).withColumnRenamed("conv", "conv_id")


def list_digests(rows: DataFrame, key: str, value: str) -> DataFrame:
    """The SHA-256 digest of each key's whole numbers, ascending and joined by commas.

    Numbers that lie close are joined first; the digest then takes one text after the other,
    so a key may have any number of rows. ``key`` is a string column and ``value`` has no null.
    """
    def run(batches):
        current = digest = None
        for batch in batches:
            keys, digests = [], []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if name != current:
                    if digest:
                        keys.append(current)
                        digests.append(digest.hexdigest())
                    current, digest = name, hashlib.sha256(text.encode())
                else:
                    digest.update(f",{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(digests, pa.string())],
                                             [key, "digest"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], [key, "digest"])

    near = F.floor(F.col(value) / 4096).alias("near")
    return (small_batches(rows).groupBy(key, near)
            .agg(F.array_join(F.sort_array(F.collect_list(value)).cast("array<string>"), ",").alias("numbers"))
            .repartition(key).sortWithinPartitions(key, "near")
            .mapInArrow(run, f"{key} string, digest string"))
