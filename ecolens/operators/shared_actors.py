"""Repo pairs with a common actor, summed block by block.

An actor active in ``d`` repos links ``d * (d - 1) / 2`` pairs, so a row for each pair
of each actor is far more than the events and than the pairs that result. Here repos
are dealt into blocks, and an actor sends its list of repos to each two blocks that it
works in. One task then holds the sums of two blocks as a matrix and returns finished
pairs, so no pair is moved or sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecolens.session import materialize, ship_package

STRIP_ROWS = 512
CHUNK_PAIRS = 2_000_000
MOST_TASKS = 4_000
SPARSE = 16


def actor_pairs(actor_repo: DataFrame, above: int = 0, times: str | None = None, apart: str | None = None,
                block_size: int = 4096) -> DataFrame:
    """``(src, dst, weight)`` for repo pairs ``src < dst`` whose weight is greater than ``above``.

    ``actor_repo`` has one row per ``(actor_id, repo_id)``. The weight of a pair is its number of
    common actors or, with a column ``times``, the sum of the products of its values. ``apart``
    names a column with bits of each repo; pairs with a common bit are left out.
    """
    ship_package(actor_repo.sparkSession)
    value = times or apart
    rows = materialize(actor_repo.where("actor_id IS NOT NULL AND repo_id IS NOT NULL")
                       .select("actor_id", "repo_id", *([F.col(value).cast("bigint").alias("value")] if value else [])),
                       "actor-repos")
    blocks = rows.agg(F.approx_count_distinct("repo_id")).first()[0] // block_size + 4
    lists = (rows.groupBy("actor_id", F.pmod(F.xxhash64("repo_id"), F.lit(blocks)).cast("int").alias("block"))
             .agg(F.collect_list(F.struct(*rows.columns[1:])).alias("repos")))
    side = lambda name: lists.select("actor_id", F.col("block").alias(f"{name}_block"),
                                     *[F.col(f"repos.{c}").alias(f"{name}_{c}") for c in rows.columns[1:]])
    tasks = min(blocks * (blocks + 1) // 2, MOST_TASKS)
    met = (side("a").join(side("b"), "actor_id").drop("actor_id")
           .where("a_block < b_block OR a_block = b_block AND size(a_repo_id) > 1")
           .repartition(tasks, "a_block", "b_block"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _block_pairs(pa.Table.from_batches(batches).combine_chunks(), above, bool(times), bool(apart))

    return met.groupBy("a_block", "b_block").applyInArrow(pairs, "src long, dst long, weight long")


class _Side:
    """The repo lists of all actors for one of the two blocks, end to end."""

    def __init__(self, rows: pa.Table, name: str):
        column = lambda c: rows[f"{name}_{c}"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        self.sizes = rows[f"{name}_repo_id"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.ids, self.at = np.unique(column("repo_id"), return_inverse=True)
        self.value = column("value") if f"{name}_value" in rows.column_names else np.ones(len(self.at), np.int64)

    def entries(self, actors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each list entry of ``actors`` the place of its actor in them, and its own position."""
        sizes = self.sizes[actors]
        owner = np.repeat(np.arange(len(actors)), sizes)
        return owner, np.arange(len(owner)) + np.repeat(self.starts[actors] - (np.cumsum(sizes) - sizes), sizes)

    def matrix(self, actors: np.ndarray, factor: np.ndarray) -> np.ndarray:
        owner, entry = self.entries(actors)
        out = np.zeros((len(actors), len(self.ids)))
        out[owner, self.at[entry]] = factor[entry]
        return out


def _meetings(a: _Side, b: _Side, actors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries of ``a`` and ``b`` for each pair of repos of each of ``actors``."""
    owner, entry = a.entries(actors)
    partners = b.sizes[actors][owner]
    left = np.repeat(entry, partners)
    right = np.arange(len(left)) + np.repeat(b.starts[actors][owner] - (np.cumsum(partners) - partners), partners)
    return left, right


def _sums(a: _Side, b: _Side, a_factor: np.ndarray, b_factor: np.ndarray) -> np.ndarray:
    """The weight of every repo of ``a`` with every repo of ``b``."""
    sums = np.zeros((len(a.ids), len(b.ids)))
    pairs = a.sizes * b.sizes
    # Long lists are multiplied as matrix rows, short ones pair by pair.
    long = pairs > sums.size // 128
    busy = np.flatnonzero(long)
    for first in range(0, len(busy), 256):
        left, right = (s.matrix(busy[first:first + 256], f) for s, f in ((a, a_factor), (b, b_factor)))
        for row in range(0, len(sums), STRIP_ROWS):
            sums[row:row + STRIP_ROWS] += left[:, row:row + STRIP_ROWS].T @ right
    rest = np.flatnonzero(~long)
    chunk = np.cumsum(pairs[rest]) // CHUNK_PAIRS
    for actors in np.split(rest, np.flatnonzero(np.diff(chunk)) + 1):
        left, right = _meetings(a, b, actors)
        np.add.at(sums.reshape(-1), a.at[left] * len(b.ids) + b.at[right],
                  (a_factor[left] * b_factor[right]).astype(float))
    return sums


def _strips(a: _Side, b: _Side, a_factor: np.ndarray, b_factor: np.ndarray,
            above: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(i, j, weight)`` for the repos of ``a`` and ``b`` with a weight greater than ``above``."""
    if (a.sizes * b.sizes).sum() < len(a.ids) * len(b.ids) // SPARSE:
        # Few of the repos meet, so a matrix would be nearly empty.
        left, right = _meetings(a, b, np.arange(len(a.sizes)))
        cells, at = np.unique(a.at[left] * len(b.ids) + b.at[right], return_inverse=True)
        weight = np.bincount(at, a_factor[left] * b_factor[right], len(cells))
        keep = weight > above
        yield *np.divmod(cells[keep], len(b.ids)), weight[keep]
        return
    sums = _sums(a, b, a_factor, b_factor)
    for row in range(0, len(sums), STRIP_ROWS):
        part = sums[row:row + STRIP_ROWS]
        i, j = np.nonzero(part > above)
        yield row + i, j, part[i, j]


def _block_pairs(rows: pa.Table, above: int, times: bool, apart: bool) -> Iterator[pa.RecordBatch]:
    a, b = _Side(rows, "a"), _Side(rows, "b")
    same = rows["a_block"][0] == rows["b_block"][0]
    factors = [s.value if times else np.ones(len(s.at), np.int64) for s in (a, b)]
    if apart:
        a_bits, b_bits = (np.zeros(len(s.ids), np.int64) for s in (a, b))
        a_bits[a.at], b_bits[b.at] = a.value, b.value
    for i, j, weight in _strips(a, b, *factors, above):
        left, right = a.ids[i], b.ids[j]
        keep = left < right if same else np.ones(len(left), bool)
        if apart:
            keep &= (a_bits[i] & b_bits[j]) == 0
        left, right = left[keep], right[keep]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.minimum(left, right)), pa.array(np.maximum(left, right)),
             pa.array(weight[keep].astype(np.int64))], ["src", "dst", "weight"])
