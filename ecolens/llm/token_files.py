"""Token ids of a corpus as compressed byte planes.

A token file is a Parquet file whose rows are segments: some consecutive documents with
all their ids. The ids of a segment are cut into blocks of fixed size. The bytes of a
block are transposed, so that the lowest bytes of all its ids come first and the highest
last, and each of these planes is compressed by itself; planes of zeros almost vanish.
The columns beside the planes are the index: ids and lengths of the documents.

Files are in ascending order of document id. Each segment can be read without the others.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecolens.llm.text import small_batches

BLOCK = 65_536          # ids in a block
SEGMENT = 4 * BLOCK     # ids after which a segment ends, with the document that reaches them
REMEMBERED = 300_000    # parts of words that a worker remembers
SCHEMA = ("file int, segment int, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
          "planes array<binary>")


def to_planes(ids: np.ndarray, level: int = 3) -> list[bytes]:
    """The compressed byte planes of each block of unsigned 32-bit ids, lowest bytes first."""
    pack = zstandard.ZstdCompressor(level=level).compress
    return [pack(plane.tobytes()) for a in range(0, len(ids), BLOCK)
            for plane in ids[a:a + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids of a segment from its planes."""
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = [np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes[a:a + 4]], axis=1).copy()
              .view("<u4").ravel() for a in range(0, len(planes), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def picked(values: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Some rows of a ragged table, one after the other, and their sizes."""
    taken = sizes[which]
    shift = (np.cumsum(sizes) - sizes)[which] - (np.cumsum(taken) - taken)
    return values[np.arange(taken.sum()) + np.repeat(shift, taken)], taken


def grouped_sizes(sizes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the sizes between each two offsets."""
    return np.diff(np.append(0, np.cumsum(sizes))[offsets])


class WordTokenizer:
    """A tokenizer of the ``tokenizers`` library for many texts at once.

    It suits tokenizers that drop white space, for which a text's ids are those of its words.
    Each distinct word of a batch is looked up once. A word in plain Latin letters is cut into
    the parts that the tokenizer merges by themselves, in lower case if it lowers them; few
    parts make many words, and they are remembered. All other words are encoded whole.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        told = json.loads(definition)
        steps = lambda step, inner: (step or {}).get(inner, [step] if step else [])
        first = next(iter(steps(told["pre_tokenizer"], "pretokenizers")), {})
        suffix = told["model"].get("end_of_word_suffix")
        self.lowers = {"type": "Lowercase"} in steps(told["normalizer"], "normalizers")
        self.parts = first["pattern"]["Regex"] if suffix and first.get("type") == "Split" and first["invert"] else None
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)     # ids that end a part
        self.last[[i for t, i in told["model"]["vocab"].items() if suffix and t.endswith(suffix)]] = True
        self.special = "|".join(re.escape(t["content"]) for t in told["added_tokens"]) or "^$"
        self.known: dict[str, bytes] = {}

    def _whole(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _learn(self, parts: list[str]) -> None:
        """Encode parts that are not remembered, some hundred in one text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [p for p in parts if p not in self.known]
        texts = [" ".join(new[i:i + 256]) for i in range(0, len(new), 256)]
        ids = np.frombuffer(b"".join(self._whole(texts)), "<u4")
        ends = np.append(0, np.flatnonzero(self.last[ids]) + 1)
        self.known.update((p, ids[a:b].tobytes()) for p, a, b in zip(new, ends[:-1].tolist(), ends[1:].tolist(), strict=True))

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words, and how many each has."""
        plain = pc.and_(pc.match_substring_regex(words, "^[!-~À-ÿ]+$"),
                        pc.invert(pc.match_substring_regex(words, self.special))).to_numpy(zero_copy_only=False)
        plain &= self.parts is not None
        sizes, ids = np.zeros(len(words), np.int64), []
        if plain.any():
            cut = words.filter(pa.array(plain))
            cut = pc.replace_substring_regex(pc.utf8_lower(cut) if self.lowers else cut, self.parts, r"\0 ")
            cut = pc.split_pattern(pc.utf8_rtrim(cut, " "), " ")
            parts = cut.values.dictionary_encode()
            names = parts.dictionary.to_pylist()
            self._learn(names)
            found = [self.known[p] for p in names]
            each = np.array([len(f) // 4 for f in found], np.int64)
            values, taken = picked(np.frombuffer(b"".join(found), "<u4"), each, parts.indices.to_numpy())
            sizes[plain] = grouped_sizes(taken, cut.offsets.to_numpy())
            ids.append(values)
        found = self._whole(words.filter(pa.array(~plain)).to_pylist())
        sizes[~plain] = [len(f) // 4 for f in found]
        ids.append(np.frombuffer(b"".join(found), "<u4"))
        # Words of both kinds are put back in order.
        order = np.argsort(np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)]))
        both = np.concatenate([sizes[plain], sizes[~plain]])
        return picked(np.concatenate(ids), both, order)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts, one after the other, and how many each text has."""
        split = pc.ascii_split_whitespace(texts)
        words = split.values.dictionary_encode()
        ids, taken = picked(*self._word_ids(words.dictionary), words.indices.to_numpy())
        return ids, grouped_sizes(taken, split.offsets.to_numpy())


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python process, loaded once for all its tasks."""
    return WordTokenizer(definition)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text", files: int | None = None) -> None:
    """Encode every document, append ``end_id`` to each, and write token files to ``path``.

    ``tokenizer_path`` names a tokenizer file on the machine that submits the job. A null
    text counts as empty. Rows that repeat an id are written each, next to each other; rows
    without an id come first. Extra columns are ignored. ``files`` defaults to the session's
    shuffle partitions.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = pa.schema([("file", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("planes", pa.list_(pa.binary()))])

    def run(batches):
        tokenizer, file, segment = worker_tokenizer(definition.value), TaskContext.get().partitionId(), 0
        held: list[tuple[int | None, np.ndarray]] = []
        size = 0

        def packed():
            ids = np.concatenate([i for _, i in held])
            row = {"file": file, "segment": segment, "n_ids": len(ids), "doc_ids": [d for d, _ in held],
                   "lengths": [len(i) for _, i in held], "planes": to_planes(ids)}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            ids, sizes = tokenizer.encode(batch.column("text"))
            ends = np.cumsum(sizes)
            for doc, a, b in zip(batch.column("doc").to_pylist(), (ends - sizes).tolist(), ends.tolist()):
                held.append((doc, np.append(ids[a:b], np.uint32(end_id))))
                size += b - a + 1
                if size >= SEGMENT:
                    yield packed()
                    held, size, segment = [], 0, segment + 1
        if held:
            yield packed()

    (small_batches(docs).select(F.col(id_col).cast("bigint").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
     .repartitionByRange(files, "doc").sortWithinPartitions("doc")
     .mapInArrow(run, SCHEMA).write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``file``, ``segment``, ``offset`` and ``ids``.

    ``offset`` is the place of the first id in its segment; ``ids`` are packed as
    little-endian unsigned 32-bit integers.
    """
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = from_planes(row["planes"]), np.array(row["lengths"])
                ends = np.cumsum(lengths)
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([row["file"]] * n, pa.int32()),
                     pa.array([row["segment"]] * n, pa.int32()), pa.array(ends - lengths),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends - lengths, ends)], pa.binary())],
                    ["doc_id", "file", "segment", "offset", "ids"])

    return small_batches(spark.read.schema(SCHEMA).parquet(path)).mapInArrow(
        run, "doc_id bigint, file int, segment int, offset bigint, ids binary")


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """How many ids precede each segment: ``file``, ``segment``, ``start``.

    Only the index columns are read: sums within each file, and sums of the files before it.
    """
    index = spark.read.schema(SCHEMA).parquet(path).select("file", "segment", "n_ids")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (index.groupBy("file").agg(F.sum("n_ids").alias("file_ids"))
             .select("file", F.coalesce(F.sum("file_ids").over(before), F.lit(0)).alias("file_start")))
    within = Window.partitionBy("file").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    return (index.withColumn("in_file", F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
            .join(files, "file").select("file", "segment", (F.col("file_start") + F.col("in_file")).alias("start")))
