"""Words, window hashes and exact set similarity shared by the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Operators pass text to Python tasks as UTF-8
bytes, since ``bytes.split()`` cuts at exactly these six characters.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecolens.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def small_batches(df: DataFrame, max_bytes: str = "4m") -> DataFrame:
    """Prepare the session for Python tasks over the texts of ``df``.

    Arrow batches are bounded, so that a task holds a few megabytes of text at a time
    however long documents are.
    """
    ship_package(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", max_bytes)
    return df


def unused(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not have."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def utf8(text: str | Column) -> Column:
    """The text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    if not words:
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(width):
        out = out * _STEP + hashes[j:j + n]
    out ^= out >> np.uint64(32)
    out *= _MIX
    return out ^ (out >> np.uint64(29))


def shingles(text: bytes, width: int) -> np.ndarray:
    """The distinct ``width``-word shingles of a text as sorted hashes.

    A text of fewer words has one shingle, all its words; a text without words
    has none.
    """
    hashes = word_hashes(text.split())
    return np.unique(window_hashes(hashes, min(width, len(hashes)))) if len(hashes) else hashes


def jaccard(sets: list[np.ndarray], columns: int = 16384) -> np.ndarray:
    """The exact Jaccard similarity of every two of some sets.

    Only members that two or more sets share count for intersections; they are
    taken some thousand at a time, so memory follows the number of sets.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    owner = np.repeat(np.arange(n), sizes.astype(np.int64))
    _, member, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[member] > 1
    owner, member = owner[shared], member[shared]
    _, member = np.unique(member, return_inverse=True)
    both = np.zeros((n, n), dtype=np.float64)
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    for start in range(0, int(member[-1]) + 1 if len(member) else 0, columns):
        lo, hi = np.searchsorted(member, [start, start + columns])
        held = np.zeros((n, min(columns, int(member[-1]) + 1 - start)), dtype=np.float32)
        held[owner[lo:hi], member[lo:hi] - start] = 1
        both += held @ held.T
    return both / np.maximum(sizes[:, None] + sizes[None, :] - both, 1)


def likely_members(rows: DataFrame, key: str, members: DataFrame, member: str) -> DataFrame:
    """The rows whose ``key`` is among ``members``, and a few others.

    It spares a later join the shuffle of rows without a partner. The members are
    hashed into a bitmap of 2048 parts of 4 KB, so at most 8 MB are broadcast however
    many there are.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(2048 * 32768))

    parts = (members.select(place(member).alias("place"))
             .groupBy((F.col("place") / 32768).cast("int").alias("bitmap_part"))
             .agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("bitmap")))
    bit = place(key) % 32768
    byte = F.conv(F.hex(F.substring("bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(parts), (place(key) / 32768).cast("int") == F.col("bitmap_part"))
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns))


def with_block_pairs(rows: DataFrame, key: str, member: str, size: int) -> DataFrame:
    """Deal the rows of each ``key`` so that every two of them meet in one task.

    A key's rows are hashed into blocks of about ``size``; each row is sent to
    every pair of blocks that holds its own, under ``block_a <= block_b``, with
    its own block in ``block``. A key with few rows has the single pair (0, 0).
    """
    count = rows.groupBy(F.col(key).alias("counted_key")).agg(F.count("*").alias("key_rows"))
    blocks = F.ceil(F.col("key_rows") / size).cast("int")
    own = F.pmod(F.xxhash64(F.col(member), F.lit(17)), F.col("blocks")).cast("int")
    return (rows.join(count, F.col(key) == F.col("counted_key"))
            .withColumn("blocks", blocks).withColumn("block", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("block_a", F.least("block", "other"))
            .withColumn("block_b", F.greatest("block", "other"))
            .drop("counted_key", "key_rows", "blocks", "other"))
