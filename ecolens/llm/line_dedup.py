"""Removing lines that repeat an earlier line, exactly or nearly.

An exact set-similarity join over the words of lines. The words of a line are put in one
order for all lines, rarest first; two lines whose similarity reaches the threshold then share
a word among the first few of each, their prefixes. How rare a word is comes from counts over
all documents, kept for groups of words that share a hash.

Lines with the same words are folded into one first. Lines that share a word of their
prefixes are partners if they pass three filters: their lengths are close enough, enough words
follow the shared one in both, and their signatures, the parities of hashed words, differ in few
bits. Only lines with a partner go on. They form lists by shared word; long lists are dealt into
blocks, so that every two lines of a list meet in some task, where they are compared exactly. No
step returns a row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecolens.llm.text import jaccard, likely_members, small_batches, with_block_pairs
from ecolens.session import materialize

GROUPS = 1 << 16        # groups of words that are counted together
FEW_LINES = 16          # lines that are compared one by one; more are compared as a matrix
LINES = ("doc bigint, line int, set_a bigint, set_b bigint, "
         "words struct<n: int, bits_a: bigint, bits_b: bigint, prefix: array<int>>")


def mixed(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Other hashes of the same words."""
    out = (hashes ^ np.uint64(seed)) * np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(30)
    return out * np.uint64(0x94D049BB133111EB)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word, the same in every process: the mixed sum of hashes of its bytes and their places."""
    words = words.cast(pa.binary())
    if not len(words):
        return np.zeros(0, np.uint64)
    starts = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    sizes = np.diff(starts)
    text = np.frombuffer(words.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
    place = np.arange(len(text)) - np.repeat(starts[:-1] - starts[0], sizes)
    sums = np.append(np.uint64(0), np.cumsum(mixed((place << 8 | text).astype(np.uint64), 3)))
    return mixed(sums[starts[1:] - starts[0]] - sums[starts[:-1] - starts[0]], 5)


class LineWords:
    """The words of all lines of some texts.

    ``hashes`` has the distinct words, ``word`` and ``line`` tell for each word of the texts which
    one it is and on which line it stands, and ``breaks`` where the lines of each text start.
    """

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(texts, "\n")
        words = pc.ascii_split_whitespace(lines.values)
        coded = words.values.dictionary_encode()
        self.hashes, self.breaks = word_hashes(coded.dictionary), lines.offsets.to_numpy()
        self.word = coded.indices.to_numpy()
        self.line = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))
        empty = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
        if empty >= 0:          # stands before and after the white space at the ends of a line
            real = self.word != empty
            self.word, self.line = self.word[real], self.line[real]


def group_counts(texts: DataFrame) -> np.ndarray:
    """How many words of all texts fall into each group of words."""
    def run(batches):
        counts = np.zeros(GROUPS, np.int64)
        for batch in batches:
            words = pc.ascii_split_whitespace(batch.column("text")).values.dictionary_encode()
            hashes = word_hashes(words.dictionary)
            times = np.bincount(words.indices.to_numpy(), minlength=len(hashes))
            counts += np.bincount((hashes % np.uint64(GROUPS)).astype(np.int64), times, GROUPS).astype(np.int64)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["place", "n"])

    counts = np.zeros(GROUPS, np.int64)
    for row in texts.mapInArrow(run, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).collect():
        counts[row["place"]] = row["n"]
    return counts


def prefix_sizes(sizes: np.ndarray, threshold: float) -> np.ndarray:
    """How many of its rarest words a line shares one of with any line that it matches."""
    return sizes - np.ceil(threshold * sizes - 1e-9).astype(np.int64) + 1


def described(texts: pa.Array, counts: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
    """The lines with a word: text, line number, two sums of hashes that name the set of words, and
    its size, two signatures, prefixes and their lengths."""
    found = LineWords(texts)
    rarity = np.lexsort((found.hashes, counts[(found.hashes % np.uint64(GROUPS)).astype(np.int64)]))
    rank = np.empty(len(rarity), np.int64)
    rank[rarity] = np.arange(len(rarity))
    keys = np.sort(found.line << 32 | rank[found.word])
    keys = keys[np.diff(keys, prepend=-1) != 0]
    line, place = keys >> 32, rarity[keys & 0xFFFFFFFF]
    hashes = found.hashes[place]
    starts = np.flatnonzero(np.diff(line, prepend=-1))
    if not len(starts):
        return (starts,) * 8
    sizes, line = np.diff(np.append(starts, len(keys))), line[starts]
    bits = np.uint64(1) << (hashes >> np.uint64(40)) % np.uint64(64)
    upper = (hashes >> np.uint64(50)) % np.uint64(2) == 1
    sets = [np.add.reduceat(mixed(found.hashes, seed)[place], starts).view(np.int64) for seed in (1, 2)]
    marks = [np.bitwise_xor.reduceat(np.where(half, bits, np.uint64(0)), starts).view(np.int64) for half in (upper, ~upper)]
    few = prefix_sizes(sizes, threshold)
    first = np.arange(len(keys)) - np.repeat(starts, sizes) < np.repeat(few, sizes)
    text = np.searchsorted(found.breaks, line, "right") - 1
    return text, line - found.breaks[text], *sets, sizes, *marks, hashes[first].astype(np.uint32).view(np.int32), few


def _lines(counts, threshold: float):
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = described(batch.column("text"), counts.value, threshold)
            if not len(found[0]):
                continue
            text, line, set_a, set_b, sizes, bits_a, bits_b, prefix, few = found
            offsets = pa.array(np.append(0, np.cumsum(few)).astype(np.int32))
            again = pd.DataFrame({"a": set_a, "b": set_b}).duplicated().to_numpy()  # described once is enough
            words = pa.StructArray.from_arrays(
                [pa.array(sizes.astype(np.int32)), pa.array(bits_a), pa.array(bits_b),
                 pa.ListArray.from_arrays(offsets, pa.array(prefix))], ["n", "bits_a", "bits_b", "prefix"])
            words = words.take(pa.array(np.arange(len(again)), mask=again))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(text)), pa.array(line.astype(np.int32)), pa.array(set_a),
                 pa.array(set_b), words], ["doc", "line", "set_a", "set_b", "words"])
    return run


def _partners(threshold: float) -> Column:
    """Whether two lines that share a word of their prefixes may match."""
    one, other = (lambda c: F.col(f"one.{c}")), (lambda c: F.col(f"other.{c}"))
    both = one("n") + other("n")
    left = F.least(one("n") - one("at"), other("n") - other("at"))
    differing = sum(F.bit_count(one(c).bitwiseXOR(other(c))) for c in ("bits_a", "bits_b"))
    return ((one("word") == other("word")) & (one("id") != other("id"))
            & (F.least(one("n"), other("n")) >= F.greatest(one("n"), other("n")) * threshold - 1e-9)
            & (left >= both * (threshold / (1 + threshold)) - 1e-9)
            & (differing <= both * ((1 - threshold) / (1 + threshold)) + 1e-9))


def _similar(a: set, b: set, threshold: float) -> bool:
    if min(len(a), len(b)) < threshold * max(len(a), len(b)) - 1e-9:
        return False
    both = len(a & b)
    return both / (len(a) + len(b) - both) >= threshold


def _verify(threshold: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = ["part", "block_a", "block_b"]
        # Where a document's id repeats, only one of its texts has the line that is meant.
        several = pdf.duplicated([*keys, "id"], keep=False).to_numpy()
        if several.any():
            named = [mixed(np.unique(word_hashes(pa.array(t.split(), pa.binary()))), 1).sum().view(np.int64) for t in pdf["text"][several]]
            several[several] = named != pdf["set_a"][several].to_numpy()
            pdf = pdf[~several].drop_duplicates([*keys, "id"])
        pdf = pdf.sort_values([*keys, "doc", "line"], ignore_index=True)
        words, blocks = [set(t.split()) for t in pdf["text"]], pdf["block"].tolist()
        across = (pdf["block_a"] != pdf["block_b"]).to_numpy()
        near = np.zeros(len(pdf), bool)
        groups = pdf[keys].to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], (groups[1:] != groups[:-1]).any(axis=1), [True]])).tolist()
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a <= FEW_LINES:
                for i in range(a + 1, b):
                    near[i] = any(_similar(words[i], words[j], threshold) for j in range(a, i)
                                  if not across[a] or blocks[i] != blocks[j])
                continue
            fits = np.tri(b - a, k=-1, dtype=bool)
            if across[a]:
                block = np.array(blocks[a:b])
                fits &= block[:, None] != block
            sets = [np.unique(word_hashes(pa.array(list(w), pa.binary()))) for w in words[a:b]]
            near[a:b] = (fits & (jaccard(sets) >= threshold)).any(axis=1)
        return pdf.loc[near, ["id"]].drop_duplicates()
    return run


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.8, block: int = 1000) -> DataFrame:
    """One row per document: ``doc_id``, ``n_lines``, ``n_removed`` and ``removed_lines``.

    A line goes if the words of an earlier line have a Jaccard similarity of at least
    ``threshold`` with its own. Earlier means a smaller id, or a smaller line number in the same
    document. Lines are judged on the input, not on what is left. ``removed_lines`` holds line
    numbers from 0, in order.

    Lines without a word stay, and ``n_lines`` does not count them. A null text counts as
    empty. Rows without an id are left out; rows that repeat an id count as one document with the
    lines of each, and each of them returns a row. Extra columns are ignored.
    """
    texts = small_batches(docs).where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    counts = docs.sparkSession.sparkContext.broadcast(group_counts(texts))
    lines = materialize(texts.mapInArrow(_lines(counts, threshold), LINES), "lines")
    sets = materialize(
        lines.groupBy("set_a", "set_b").agg(F.min(F.struct("doc", "line")).alias("first"),
                                            F.first("words", ignorenulls=True).alias("words"))
        .select(F.monotonically_increasing_id().alias("id"), "set_a", "set_b", "first", "words.*"), "line-sets")
    prefixes = sets.select("id", "n", "bits_a", "bits_b", F.posexplode("prefix").alias("at", "word"))
    partners = materialize(prefixes.alias("one").join(prefixes.alias("other"), _partners(threshold), "left_semi")
                           .select("id", "word"), "line-partners")
    holding = Window.partitionBy("word")
    lists = (partners.withColumn("held", F.count("*").over(holding))
             .withColumn("members", F.bit_xor(F.xxhash64("id")).over(holding))
             .select(F.xxhash64("held", "members").alias("part"), "id").distinct())  # equal lists count once
    wanted = (sets.select(F.col("id").alias("found"), "set_a", "first.*")
              .join(partners.select("id").distinct(), F.col("found") == F.col("id"), "left_semi"))
    place = F.xxhash64("doc", "line")
    held = texts.select("doc", F.posexplode(F.split("text", "\n")).alias("line", "text")).withColumn("place", place)
    held = (likely_members(held, "place", wanted.select(place.alias("wanted")), "wanted")
            .join(wanted, ["doc", "line"]).select("found", "set_a", "doc", "line", F.col("text").cast("binary").alias("text")))
    tasks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = (with_block_pairs(lists, "part", "id", block).join(held, F.col("id") == F.col("found"))
            .withColumn("task", F.pmod(F.xxhash64("part", "block_a", "block_b"), F.lit(tasks)))
            .select("task", "part", "block_a", "block_b", "block", "id", "set_a", "doc", "line", "text")
            .groupBy("task").applyInPandas(_verify(threshold), "id bigint").distinct()
            .withColumn("near", F.lit(True)))
    judged = sets.select("id", "set_a", "set_b", "first").join(near, "id", "left").drop("id")
    again = F.col("near").isNotNull() | (F.struct("doc", "line") != F.col("first"))
    counted = (lines.select("doc", "line", "set_a", "set_b").join(judged, ["set_a", "set_b"])
               .groupBy("doc").agg(F.count("*").alias("n_lines"),
                                   F.sort_array(F.collect_set(F.when(again, F.col("line")))).alias("removed_lines")))
    return (texts.select("doc").join(counted, "doc", "left")
            .select(F.col("doc").alias(id_col), F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size("removed_lines"), F.lit(0)).cast("bigint").alias("n_removed"),
                    F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines")))
