"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join works in four steps, each of which moves rows in proportion to the
documents:

1. Every document gets a MinHash signature. Bands of six values are hashed to
   keys, and each document is tied to the smallest and the largest id under each of
   its keys, never to every other document there.
2. MinHash values of the tied documents are compared a few at a time. A tie is
   dropped as soon as the posterior probability that its similarity reaches the
   linking floor falls below the tolerance.
3. Connected ties form candidate groups. Copies with equal shingles are folded
   into one representative; large groups are cut into blocks, and every two
   blocks meet in a task of their own.
4. In a task, pairs are pruned by the same posterior test at the real threshold,
   and the Jaccard similarity of the rest is computed exactly. A task returns one
   row for each document: its number of links and the smallest document of its
   linked part.

Forty bands of six values miss a pair of similarity 0.8 with a probability of 5 in a
million.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecolens.llm.text import jaccard, likely_members, shingles, small_batches, unused, utf8, with_block_pairs
from ecolens.operators.graph_algorithms import connected_components
from ecolens.session import materialize

BANDS, BAND_ROWS = 40, 6
COMPARED = 128          # MinHash values that the posterior test may look at
STEP = 16               # values compared between two tests

_random = np.random.default_rng(20240607)
_FLIPS = _random.integers(0, 2 ** 32, BANDS * BAND_ROWS, dtype=np.uint32)
_FACTORS = _random.integers(0, 2 ** 32, BANDS * BAND_ROWS, dtype=np.uint32) | np.uint32(1)
_BAND_FACTORS = _random.integers(0, 2 ** 63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)
_BAND_SALTS = _random.integers(0, 2 ** 63, BANDS, dtype=np.uint64)


def minhashes(members: np.ndarray, count: int = BANDS * BAND_ROWS) -> np.ndarray:
    """The first ``count`` MinHash values of a set of 64-bit hashes."""
    x = (members >> np.uint64(32)).astype(np.uint32)
    out = np.empty(count, np.uint32)
    for a in range(0, count, 16):
        values = x[None, :] ^ _FLIPS[a:a + 16, None]
        values *= _FACTORS[a:a + 16, None]
        out[a:a + 16] = values.min(axis=1)
    return out


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """The fewest equal values that keep a pair after 16, 32, ... compared values.

    With a uniform prior, the posterior probability that the similarity reaches
    the threshold after m of n matches is P(Binomial(n + 1, threshold) <= m).
    """
    out = []
    for n in range(STEP, COMPARED + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def plausible(a: np.ndarray, b: np.ndarray, needed: list[int]) -> np.ndarray:
    """Which rows of two signature arrays survive the posterior test."""
    alive = np.ones(np.broadcast_shapes(a.shape, b.shape)[:-1], dtype=bool)
    matches = np.zeros(alive.shape, np.int32)
    for k, least in enumerate(needed):
        part = slice(k * STEP, (k + 1) * STEP)
        matches += (a[..., part] == b[..., part]).sum(axis=-1, dtype=np.int32)
        alive &= matches >= least
        if not alive.any():
            break
    return alive


def _signatures(width: int):
    def run(batches):
        for pdf in batches:
            rows = []
            for doc, text in zip(pdf["doc"], pdf["text"]):
                members = shingles(text, width)
                if not len(members):
                    continue
                values = minhashes(members)
                keys = (values.reshape(BANDS, BAND_ROWS).astype(np.uint64) * _BAND_FACTORS).sum(axis=1)
                keys = (keys ^ (keys >> np.uint64(31))) * _BAND_FACTORS[0] + _BAND_SALTS
                rows.append((doc, hashlib.blake2b(members.tobytes(), digest_size=16).digest(),
                             values[:COMPARED].astype(np.uint16).tobytes(), keys.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc", "digest", "signature", "keys"])
    return run


def _screen(needed: list[int]):
    def run(batches):
        for pdf in batches:
            if len(pdf):
                a, b = (np.frombuffer(b"".join(pdf[c]), np.uint16).reshape(len(pdf), COMPARED)
                        for c in ("signature", "hub_signature"))
                yield pdf.loc[plausible(a, b, needed), ["src", "dst"]]
    return run


def _verify(width: int, threshold: float, needed: list[int]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates("rep").sort_values("rep")
        sets = [shingles(t, width) for t in pdf["text"]]
        n, block = len(pdf), pdf["block"].to_numpy()
        values = np.stack([minhashes(s, COMPARED) for s in sets])
        linked = np.concatenate([plausible(values[a:a + 64, None], values[None], needed)
                                 for a in range(0, n, 64)])
        linked[np.arange(n), np.arange(n)] = False
        if pdf["block_a"].iloc[0] != pdf["block_b"].iloc[0]:
            linked &= block[:, None] != block[None, :]
        rows = np.flatnonzero(linked.any(axis=1))
        if len(rows):
            near = jaccard([sets[i] for i in rows]) >= threshold
            linked[np.ix_(rows, rows)] &= near
        first = np.arange(n)
        while len(rows):
            after = np.minimum(first, np.where(linked, first[None, :], n).min(axis=1))
            if (after == first).all():
                break
            first = after
        rep = pdf["rep"].to_numpy()
        return pd.DataFrame({"rep": rep, "root": rep[first],
                             "links": linked @ pdf["copies"].to_numpy()})
    return run


def near_duplicate_links(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         ngram: int = 5, threshold: float = 0.8, tolerance: float = 1e-6,
                         floor: float = 0.5, block: int = 1000) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose ``ngram``-word shingle sets have
    a Jaccard similarity of at least ``threshold``. ``class_id`` is the smallest id
    of the documents connected by such links, a document's own id if it has none.

    A null text counts as empty. Texts without words match nothing; texts shorter
    than a shingle match if their words are equal. Ids name documents: rows that
    repeat an id each get a row but count as one document. Rows without an id are left out, and extra
    columns are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = small_batches(docs).select(F.col(id_col).cast("bigint").alias("doc"),
                                       utf8(text_col).alias("text")).where("doc is not null")
    signed = materialize(texts.mapInPandas(
        _signatures(ngram), "doc bigint, digest binary, signature binary, keys array<bigint>"),
        "signatures")
    keyed = signed.select("doc", F.explode("keys").alias("key"))
    hubs = (keyed.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
            .where("first < last").select("key", F.array("first", "last").alias("hubs")))
    ties = (keyed.join(hubs, "key").select("doc", F.explode("hubs").alias("hub"))
            .where("doc != hub").distinct())
    signature = signed.select("doc", "signature").dropDuplicates(["doc"])
    edges = (ties.join(signature, "doc")
             .join(signature.select(F.col("doc").alias("hub"),
                                    F.col("signature").alias("hub_signature")), "hub")
             .select(F.col("doc").alias("src"), F.col("hub").alias("dst"), "signature", "hub_signature")
             .mapInPandas(_screen(least_matches(floor, tolerance)), "src bigint, dst bigint"))
    groups = connected_components(edges).select(F.col("repo_id").alias("doc"),
                                                F.col("component").alias("part"))

    members = materialize(signed.select("doc", "digest").distinct().join(groups, "doc"), "members")
    reps = members.groupBy("part", "digest").agg(F.min("doc").alias("rep"), F.count("*").alias("copies"))
    dealt = with_block_pairs(reps.select("part", "rep", "copies"), "part", "rep", block)
    verified = materialize(
        dealt.join(likely_members(texts, "doc", reps, "rep"), F.col("rep") == F.col("doc"))
        .select("part", "block_a", "block_b", "block", "rep", "copies", "text")
        .groupBy("part", "block_a", "block_b")
        .applyInPandas(_verify(ngram, threshold, least_matches(threshold, tolerance)),
                       "rep bigint, root bigint, links bigint"), "links")
    classes = (connected_components(verified.where("rep != root")
                                    .select(F.col("rep").alias("src"), F.col("root").alias("dst")))
               .select(F.col("repo_id").alias("rep"), F.col("component").alias("class_id")))
    counted = (verified.groupBy("rep").agg(F.sum("links").alias("links"))
               .join(classes, "rep", "left"))
    found = (members.join(reps, ["part", "digest"]).join(counted, "rep")
             .groupBy("doc").agg(F.min(F.coalesce("class_id", "rep")).alias("class_id"),
                                 F.max(F.col("links") + F.col("copies") - 1).alias("n_links")))
    return (texts.select("doc").join(found, "doc", "left")
            .select(F.col("doc").alias(id_col), F.coalesce("class_id", "doc").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     **settings) -> DataFrame:
    """The documents, without all but the smallest id of each near-duplicate class.

    Where an id repeats with different texts, each text counts as a document of its own, and any
    one of its class stays. The columns and rows of ``docs`` are otherwise unchanged; rows
    without an id stay.
    """
    content = F.xxhash64(text_col)
    repeated = materialize(docs.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("repeated"))
                           .agg((F.min(content) != F.max(content)).alias("differs")).where("differs"), "repeated-ids")
    repeated = repeated.select(F.col("repeated").alias(unused(docs, "repeated")))
    row, [again] = unused(docs, "row_id"), repeated.columns
    named = docs.join(repeated, F.col(id_col) == F.col(again), "left").withColumn(
        row, F.when(F.col(again).isNull(), F.col(id_col).cast("bigint")).otherwise(F.xxhash64(id_col, text_col)))
    links = near_duplicate_links(named, row, text_col, **settings)
    gone = unused(named, "gone")
    dropped = links.where(F.col(row) != F.col("class_id")).select(F.col(row).alias(gone)).distinct()
    return named.join(dropped, F.col(row) == F.col(gone), "left_anti").select(*docs.columns)
