"""Aligning the tokens of two tokenizers over the same text.

Both token sequences of a text cover the same bytes. Walking along them with one pointer
each gives every pair of tokens that overlap, a link; where two tokens end together, the text
is cut into groups that can be translated one for one. All documents of a batch are walked in
lockstep: one NumPy state vector holds the pointers of all of them, each step emits a link for
each and advances the pointer whose token ends first, and finished ones leave the vector.
A long document enters the vector at several places at once, so that it does not keep the
others waiting.

How often two token ids are linked over the whole corpus says how well they match. A batch
stores its distinct id pairs once, and its documents refer to them, so counting and looking up
moves far fewer rows than there are links.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecolens.llm.text import small_batches

STRIDE = 2048   # bytes of a document after which another pointer pair starts
WALKED = 1 << 19    # characters of documents that are walked at once

# How byte-level vocabularies cut a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for
    themselves, the others in order from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer:
    """A byte-level BPE of the ``tokenizers`` library. Special tokens in a text are plain text."""

    def __init__(self, definition: str):
        import tiktoken
        model, alphabet = json.loads(definition)["model"], byte_alphabet()
        ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in model["vocab"].items() if set(t) <= alphabet.keys()}
        merges = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
        order = [model["vocab"][m.replace(" ", "")] for m in merges]
        if order != sorted(order):
            raise ValueError("ids do not follow the order of merges")
        special = {t["id"] for t in json.loads(definition).get("added_tokens", [])}
        ranks = {t: i for t, i in ranks.items() if i not in special}
        self.library = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for t, i in ranks.items():
            self.sizes[i] = len(t)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; their bytes always are those of the text."""
        return self.library.encode_to_numpy(text, disallowed_special=()).astype(np.int64)


class PieceTokenizer:
    """A SentencePiece model with the bytes of its pieces."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        self.bytes = [bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in zip(ids, self.library.id_to_piece(list(ids)))]
        self.sizes = np.array([len(p) for p in self.bytes], np.int64)

    def encode(self, text: str, wanted: bytes) -> np.ndarray | None:
        """The ids of a text, or None if their bytes are not ``wanted``."""
        ids = self.library.encode(text)
        if b"".join(map(self.bytes.__getitem__, ids)) != wanted:
            return None
        return np.array(ids, np.int64)


@lru_cache(maxsize=1)
def worker_tokenizers(definition: str, model: bytes) -> tuple[ByteTokenizer, PieceTokenizer, np.ndarray]:
    """Both tokenizers of this Python process, and the text of each id as it stands in groups."""
    a, b = ByteTokenizer(definition), PieceTokenizer(model)
    written = [f"{mark}{i}" for marks, n in ((",;", len(a.sizes)), (",|", len(b.sizes)))
               for mark in marks for i in range(n)]
    return a, b, np.array(written, dtype=object)


def walk(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links of two token sequences over the same bytes, as token numbers, in order.

    ``ends_a`` and ``ends_b`` hold where each token ends; both sequences end together.
    ``starts`` are places in bytes at which pointers start, the first of them 0. The pointers
    from there follow the same way as those that come from further ahead, up to the next start.
    """
    a_at = np.full(len(ends_a) + len(ends_b), -1, np.int64)   # by the sum of both pointers, which only grows
    a, b = np.searchsorted(ends_a, starts, "right"), np.searchsorted(ends_b, starts, "right")
    _, first = np.unique(a + b, return_index=True)
    a, b = a[first], b[first]
    stop = np.append((a + b)[1:], len(ends_a) + len(ends_b))
    while len(a):
        a_at[a + b] = a
        end_a, end_b = ends_a[a], ends_b[b]
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a + b < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    found = np.flatnonzero(a_at >= 0)
    return a_at[found], found - a_at[found]


def align(ids_a: list[np.ndarray], ids_b: list[np.ndarray], sizes_a: np.ndarray, sizes_b: np.ndarray,
          written: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Align the tokens of some documents.

    Returns the id pairs of all links (first id in the upper 32 bits), the number of links and
    of groups of each document, and its groups as text.
    """
    n_a, n_b = np.array([len(i) for i in ids_a], np.int64), np.array([len(i) for i in ids_b], np.int64)
    a, b = np.concatenate([*ids_a, n_a[:0]]), np.concatenate([*ids_b, n_b[:0]])
    if not len(a):
        return a, n_a, n_a, [""] * len(ids_a)
    ends_a, ends_b = np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b])
    upto_a, upto_b = np.cumsum(n_a), np.cumsum(n_b)
    borders = np.append(0, ends_a)[np.append(0, upto_a)]
    link_a, link_b = walk(ends_a, ends_b, np.union1d(borders[:-1][n_a > 0], np.arange(0, ends_a[-1], STRIDE)))
    cut = ends_a[link_a] == ends_b[link_b]
    cuts_a, cuts_b = link_a[cut] + 1, link_b[cut] + 1           # tokens before the end of each group
    first_a, first_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    first_a[np.append(0, cuts_a[:-1])] = first_b[np.append(0, cuts_b[:-1])] = 1
    group_a, group_b = np.cumsum(first_a) - 1, np.cumsum(first_b) - 1
    marks = np.empty(len(a) + len(b), np.int64)                  # the tokens of a group stand together, first those of a
    marks[np.arange(len(a)) + np.append(0, cuts_b)[group_a]] = a + first_a * len(sizes_a)
    marks[np.arange(len(b)) + cuts_a[group_b]] = b + first_b * len(sizes_b) + 2 * len(sizes_a)
    texts, at = written[marks].tolist(), np.append(0, upto_a + upto_b)
    groups = ["".join(texts[s:e])[1:] for s, e in zip(at[:-1], at[1:])]
    n_links = np.diff(np.searchsorted(link_a, np.append(0, upto_a)))
    n_groups = np.diff(np.searchsorted(cuts_a, np.append(0, upto_a), "right"))
    return a[link_a] << 32 | b[link_b], n_links, n_groups, groups


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_model: str, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The tokens of each document in a byte-level BPE (a) and a SentencePiece model (b), aligned.

    Columns: ``doc_id``; ``n_a``, ``n_b`` (tokens); ``n_groups``, ``n_links``; ``groups``, ids by
    group, as in ``a1,a2|b1;a3|b2,b3``; and ``batch``, ``links``, ``pairs``, ``pair_links`` for
    ``score_links``. There, ``links`` has the numbers of the document's id pairs, in order, each
    as the difference to the one before. The pairs stand in one row of a batch.

    The text is encoded with a space before it, which the piece model adds itself. Null and empty
    texts, and texts that the piece model changes, have no tokens. Repeated rows are aligned each;
    extra columns are ignored. Both arguments name files on the machine that submits the job.
    """
    with open(byte_tokenizer, encoding="utf-8") as f, open(piece_model, "rb") as g:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    none = np.zeros(0, np.int64)

    def parts(texts):
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text or "")
            if size >= WALKED:
                yield held
                held, size = [], 0
        yield held

    def aligned(texts):
        a, b, written = worker_tokenizers(*files.value)
        ids_b = [b.encode(t, f" {t}".encode()) if t else None for t in texts]
        ids_a = [none if i is None else a.encode(f" {t}") for t, i in zip(texts, ids_b)]
        ids_b = [none if i is None else i for i in ids_b]
        codes, n_links, n_groups, groups = align(ids_a, ids_b, a.sizes, b.sizes, written)
        n_a, n_b = (np.array([len(i) for i in ids], np.int64) for ids in (ids_a, ids_b))
        return codes, n_a, n_b, n_links, n_groups, pa.array(groups, pa.string())

    def run(batches):
        for number, batch in enumerate(batches):
            codes, n_a, n_b, n_links, n_groups, groups = zip(*map(aligned, parts(batch.column("text").to_pylist())))
            codes, n_a, n_b, n_links, n_groups = map(np.concatenate, (codes, n_a, n_b, n_links, n_groups))
            places, pairs = pd.factorize(codes)
            n, ends = len(n_a), np.append(0, np.cumsum(n_links))
            order = np.sort(np.repeat(np.arange(n), n_links) << 32 | places) & 0xFFFFFFFF
            steps = np.diff(order, prepend=0)
            begins = ends[:-1][n_links > 0]
            steps[begins] = order[begins]
            only_first = pa.array([0, *[len(pairs)] * n], pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc"), pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(n_links),
                pa.concat_arrays(groups),
                pa.array([TaskContext.get().partitionId() << 32 | number] * n, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(steps.astype(np.int32))),
                pa.ListArray.from_arrays(only_first, pa.array(pairs)),
                pa.ListArray.from_arrays(only_first, pa.array(np.bincount(places, minlength=len(pairs))))],
                ["doc", "n_a", "n_b", "n_groups", "n_links", "groups", "batch", "links", "pairs", "pair_links"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (small_batches(docs).select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
                             "batch bigint, links array<int>, pairs array<bigint>, pair_links array<bigint>")
            .withColumnRenamed("doc", id_col))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often two ids are linked in the corpus: ``pair``, ``count``, ``best``.

    ``best`` tells whether no other first id is linked with the second id more often.
    """
    counts = (aligned.select(F.explode(F.arrays_zip("pairs", "pair_links")).alias("p"))
              .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.pair_links").alias("count")))
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))   # at most as many as there are first ids
    return counts.withColumn("best", F.col("count") == F.max("count").over(same_b))


def score_links(aligned: DataFrame) -> DataFrame:
    """Add to aligned documents how well their links agree with the whole corpus.

    ``aligned`` is a stored result of ``align_documents``, with any columns added or left out
    but those that it names for this purpose. ``count_sum`` adds up, over the links of a document, how often
    the corpus links the two ids; ``n_best`` counts the links whose ids are each linked most
    often from the view of the second one, ties included.
    """
    kept = [c for c in aligned.columns if c not in ("links", "pairs", "pair_links")]
    schema = T.StructType([*(aligned.schema[c] for c in kept if c != "batch"),
                           T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        counts, best = np.zeros(found.num_rows, np.int64), np.zeros(found.num_rows, np.int64)
        place = found.column("place").to_numpy()
        counts[place], best[place] = found.column("count").to_numpy(), found.column("best").to_numpy()
        sums = []
        for links in docs.column("links"):
            places = np.cumsum(links.values.to_numpy())
            sums.append((int(best[places].sum()), int(counts[places].sum())))
        out = docs.select([c for c in kept if c != "batch"])
        for name, values in zip(("n_best", "count_sum"), zip(*sums)):
            out = out.append_column(name, pa.array(values, pa.int64()))
        return out

    found = (aligned.select("batch", F.posexplode(F.arrays_zip("pairs")).alias("place", "p"))
             .select("batch", "place", F.col("p.pairs").alias("pair")).join(pair_counts(aligned), "pair")
             .select(F.col("batch").alias("of_batch"), "place", "count", F.col("best").cast("bigint").alias("best")))
    return (aligned.select(*kept, "links").groupBy("batch")
            .cogroup(found.groupBy("of_batch")).applyInArrow(run, schema))
