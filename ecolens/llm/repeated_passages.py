"""Removing passages that an earlier document already holds.

A passage repeats if thirteen consecutive words also occur in a document with a
smaller id. Two such occurrences share a block of seven words that starts at a
multiple of seven in one of them, whatever their alignment. So it is enough to
index the non-overlapping blocks of every document, probe that index with every
rolling window of seven words, and extend the hits.

Documents are dealt into groups by id. Every stage exchanges one row for each pair
of a group and a range of hashes, which holds the distinct window hashes as packed
arrays. A window that a third of all documents share is thus sent once by each
group, not once by each document:

1. Each group sends its block and window hashes. The range returns the blocks that
   occur in two documents.
2. Each group extends the hits to all windows of full length around them and sends
   the hashes of these with the smallest id that holds them. The range returns the
   windows that a smaller id elsewhere holds.
3. Each group marks the words of those windows and removes them. Overlapping windows
   join into maximal repeats.

The first stage compares 32 bits within a range, since it only selects candidates.
Removal goes by 64-bit hashes of thirteen words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecolens.llm.text import small_batches, utf8, window_hashes, word_hashes

_LOW = np.uint64(0xFFFFFFFF)


class _Words:
    """The words of a group of documents, in order of id, laid end to end."""

    def __init__(self, pdf: pd.DataFrame):
        order = np.argsort(pdf["doc"].to_numpy(), kind="stable")
        self.docs = pdf["doc"].to_numpy()[order]
        self.texts = [pdf["text"].iloc[i] for i in order]
        parts = [word_hashes(t.split()) for t in self.texts]
        sizes = np.array([len(p) for p in parts], dtype=np.int64)
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        self.owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.offset = np.arange(len(self.hashes)) - self.starts[self.owner]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the windows that lie within one document, and where they start."""
        hashes = window_hashes(self.hashes, width)
        n = len(hashes)
        at = np.flatnonzero(self.owner[:n] == self.owner[width - 1:width - 1 + n])
        return hashes[at], at


def _runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Where the runs of equal keys start."""
    if not len(sorted_keys):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]))


def _range_keys(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The range of a hash in the upper half, 32 more of its bits in the lower."""
    return ((hashes & _LOW) % np.uint64(ranges) << np.uint64(32)) | (hashes >> np.uint64(32))


def _blocks_and_probes(block: int, ranges: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        words = _Words(pdf)
        hashes, at = words.windows(block)
        keys = _range_keys(hashes, ranges)
        order = np.argsort(keys, kind="stable")
        keys, owner = keys[order], words.owner[at[order]]
        aligned = words.offset[at[order]] % block == 0
        run_at = _runs(keys)
        if not len(run_at):
            return pd.DataFrame(columns=["range", "part", "blocks", "probes", "repeated"])
        keys = keys[run_at]
        aligned = np.logical_or.reduceat(aligned, run_at)
        repeated = np.minimum.reduceat(owner, run_at) != np.maximum.reduceat(owner, run_at)
        ends = np.searchsorted(keys >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64))
        low, rows = (keys & _LOW).astype(np.uint32), []
        for r in range(ranges):
            s = slice(ends[r], ends[r + 1])
            if s.start < s.stop:
                rows.append((r, int(pdf["part"].iloc[0]), low[s][aligned[s]].tobytes(),
                             low[s][~aligned[s]].tobytes(), low[s][repeated[s]].tobytes()))
        return pd.DataFrame(rows, columns=["range", "part", "blocks", "probes", "repeated"])
    return run


def _shared_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
    """The block hashes of a range that two documents hold, for each group that has them."""
    blocks = np.unique(np.frombuffer(b"".join(pdf["blocks"]), np.uint32))
    held = [np.frombuffer(b + p, np.uint32) for b, p in zip(pdf["blocks"], pdf["probes"])]
    times = np.zeros(len(blocks), np.int64)
    times[np.searchsorted(blocks, np.intersect1d(
        blocks, np.frombuffer(b"".join(pdf["repeated"]), np.uint32)))] = 2
    for h in held:
        times += np.isin(blocks, h, assume_unique=True)
    shared = blocks[times > 1]
    return pd.DataFrame({"part": pdf["part"], "range": pdf["range"],
                         "hits": [np.intersect1d(shared, h, assume_unique=True).tobytes() for h in held]})


def _extended(block: int, width: int, ranges: int):
    def run(pdf: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        columns = ["range", "part", "windows", "first"]
        if not len(pdf) or not len(hits):
            return pd.DataFrame(columns=columns)
        words = _Words(pdf)
        hit = np.concatenate([np.frombuffer(h, np.uint32).astype(np.uint64) | np.uint64(r) << np.uint64(32)
                              for r, h in zip(hits["range"], hits["hits"])])
        hashes, at = words.windows(block)
        marked = np.zeros(len(words.hashes) + 1, np.int64)
        marked[at[np.isin(_range_keys(hashes, ranges), hit)] + 1] = 1
        upto = np.cumsum(marked)
        hashes, at = words.windows(width)
        near = upto[at + width - block + 1] > upto[at]
        hashes, owner = hashes[near], words.owner[at[near]]
        order = np.lexsort((owner, hashes % np.uint64(ranges)))
        hashes, owner = hashes[order], owner[order]
        ends = np.searchsorted(hashes % np.uint64(ranges), np.arange(ranges + 1, dtype=np.uint64))
        rows = []
        for r in range(ranges):
            values, first = np.unique(hashes[ends[r]:ends[r + 1]], return_index=True)
            if len(values):
                rows.append((r, int(pdf["part"].iloc[0]), values.tobytes(),
                             words.docs[owner[ends[r]:ends[r + 1]][first]].astype(np.int64).tobytes()))
        return pd.DataFrame(rows, columns=columns)
    return run


def _held_before(pdf: pd.DataFrame) -> pd.DataFrame:
    """For each group, its windows that a smaller id of another group holds, with that id."""
    windows = [np.frombuffer(w, np.uint64) for w in pdf["windows"]]
    first = [np.frombuffer(f, np.int64) for f in pdf["first"]]
    values, inverse = np.unique(np.concatenate(windows), return_inverse=True)
    least = np.full(len(values), np.iinfo(np.int64).max)
    np.minimum.at(least, inverse, np.concatenate(first))
    rows, done = [], 0
    for part, w, f in zip(pdf["part"], windows, first):
        m = least[inverse[done:done + len(w)]]
        done += len(w)
        if (m < f).any():
            rows.append((part, w[m < f].tobytes(), m[m < f].tobytes()))
    return pd.DataFrame(rows, columns=["part", "windows", "least"])


def _remove(width: int):
    def run(pdf: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
        if not len(pdf):
            return pd.DataFrame(columns=["doc", "n_words", "n_removed", "kept_text"])
        words = _Words(pdf)
        hashes, at = words.windows(width)
        doc = words.docs[words.owner[at]]
        order = np.argsort(hashes, kind="stable")
        run_at = _runs(hashes[order])
        first = np.empty(len(hashes), np.int64)
        if len(run_at):
            first[order] = np.repeat(doc[order][run_at], np.diff(np.append(run_at, len(order))))
        if len(earlier) and len(hashes):
            known = np.frombuffer(b"".join(earlier["windows"]), np.uint64)
            least = np.frombuffer(b"".join(earlier["least"]), np.int64)
            by = np.argsort(known)
            place = np.minimum(np.searchsorted(known[by], hashes), len(known) - 1)
            found = known[by][place] == hashes
            first[found] = np.minimum(first[found], least[by][place[found]])
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        repeat = at[first < doc]
        np.add.at(edges, repeat, 1)
        np.add.at(edges, repeat + width, -1)
        kept = np.cumsum(edges)[:-1] == 0
        rows = []
        for i, text in enumerate(words.texts):
            keep = kept[words.starts[i]:words.starts[i + 1]]
            pieces = text.split()
            left = pieces if keep.all() else [w for w, k in zip(pieces, keep.tolist()) if k]
            rows.append((words.docs[i], len(pieces), len(pieces) - len(left), b" ".join(left).decode()))
        return pd.DataFrame(rows, columns=["doc", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             width: int = 13, groups: int | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``.

    Removes each word covered by a window of ``width`` words that also occurs in a
    document with a smaller id. Windows are judged on the input, not on what is left.
    ``kept_text`` joins the remaining words by one space. ``groups`` is the number of
    groups that documents are dealt into, by default the session's shuffle partitions;
    a group should hold some ten megabytes of text.

    A null text counts as empty, and a text of fewer than ``width`` words stays whole.
    Rows without an id are left out. Rows that repeat an id each get a row, and count as
    one document: they remove nothing from each other. Extra columns are ignored. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    groups = groups or int(spark.conf.get("spark.sql.shuffle.partitions"))
    block = (width + 1) // 2
    dealt = (small_batches(docs).select(F.col(id_col).cast("bigint").alias("doc"), utf8(text_col).alias("text"))
             .where("doc is not null")
             .withColumn("part", F.pmod(F.xxhash64("doc"), F.lit(groups)).cast("int")))
    sent = dealt.groupBy("part").applyInPandas(
        _blocks_and_probes(block, groups),
        "range int, part int, blocks binary, probes binary, repeated binary")
    hits = sent.groupBy("range").applyInPandas(_shared_blocks, "part int, range int, hits binary")
    windows = dealt.groupBy("part").cogroup(hits.groupBy("part")).applyInPandas(
        _extended(block, width, groups), "range int, part int, windows binary, first binary")
    earlier = windows.groupBy("range").applyInPandas(_held_before, "part int, windows binary, least binary")
    return (dealt.groupBy("part").cogroup(earlier.groupBy("part"))
            .applyInPandas(_remove(width), "doc bigint, n_words bigint, n_removed bigint, kept_text string")
            .withColumnRenamed("doc", id_col))
