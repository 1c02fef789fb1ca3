"""Encoding and decoding with a SentencePiece BPE vocabulary.

Pair merging has a table form: every prefix of a text has one last piece, and the
encoding of the prefix is that of its rest followed by this piece. A piece found at the
end of a prefix is the last one if it starts the text, or if it is compatible with the
last piece before it, that is, if the two alone encode to themselves. An automaton finds
the pieces that end at each character, the table is filled from left to right, and the
ids are read from it backwards.

No piece of a vocabulary trained on words runs over a word's end, so texts are encoded
word by word, and a Python worker remembers the words it has met.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecolens.llm.text import small_batches

SPACE = "▁"        # stands for a space in pieces
REMEMBERED = 200_000    # words, and pairs of pieces, that a worker remembers


class PieceCodec:
    """Encodes and decodes as the SentencePiece library does with the same model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.end_id = library.eos_id()
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): i for i in ids if library.is_byte(i)}
        self.ids = {library.id_to_piece(i): i for i in ids
                    if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        self.scores = {p: library.get_score(i) for p, i in self.ids.items()}
        self.unknown = library.unk_id()
        self.texts = {i: p.replace(SPACE, " ").encode() for p, i in self.ids.items()}
        self.texts |= {i: bytes([b]) for b, i in self.bytes.items()} | {self.end_id: b"", library.bos_id(): b""}
        self.texts[self.unknown] = " ⁇ ".encode()
        self.automaton = ahocorasick.Automaton()
        for p in self.ids:
            if len(p) > 1:
                self.automaton.add_word(p, (len(p), p))
        self.automaton.make_automaton()
        joined = [a + b for p in self.ids for a, b in pairwise(p)]
        line_joins = any("\n" in j for j in joined)
        word_joins = any(j[0] != SPACE and j[1] == SPACE for j in joined)
        stop = SPACE if line_joins else SPACE + "\n"
        self.units = re.compile(r"(?s).+" if word_joins else f"{SPACE}+[^{stop}]*|[^{stop}]+|\n")
        self._compatible: dict[tuple[str, str], bool] = {}
        self._known = _Words(self)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging pairs: best score first, then leftmost."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i, (a, b) in enumerate(pairwise(parts)):
                score = self.scores.get(a + b)
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, a: str, b: str) -> bool:
        """Whether two pieces next to each other stay as they are."""
        known = self._compatible.get((a, b))
        if known is None:
            if len(self._compatible) >= REMEMBERED:
                self._compatible.clear()
            known = self._compatible[a, b] = self.merged(a + b) == ([a, b] if a else [b])
        return known

    def pieces(self, unit: str) -> list[str]:
        """The pieces of a word, from the table of last pieces."""
        last, settled, known = ["", *unit], -1, self._compatible  # a character, if no longer piece fits
        for end, (size, piece) in self.automaton.iter(unit):
            if end != settled:
                before = last[end + 1 - size]
                fits = known.get((before, piece))
                if self.compatible(before, piece) if fits is None else fits:
                    last[end + 1], settled = piece, end
        out, end = [], len(unit)
        while end:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def unit_ids(self, unit: str) -> list[int]:
        # Pieces of spaces alone share one score, so their merges depend on position.
        spaces = len(unit) - len(unit.lstrip(SPACE))
        found = self.merged(unit) if 2 < spaces == len(unit) < 64 else self.pieces(unit)
        out: list[int] = []
        for p in found:
            if p in self.ids:
                out.append(self.ids[p])
            else:
                out.extend([self.bytes[b] for b in p.encode()] if self.bytes else [self.unknown])
        return out

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without an end id."""
        if not text:
            return np.zeros(0, np.int32)
        units = self.units.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self._known.__getitem__, units)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.texts.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


class _Words(dict):
    """The packed ids of the words met last."""

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = array("i", self.codec.unit_ids(unit)).tobytes()
        if len(unit) < 64:
            self[unit] = ids
        return ids


@lru_cache(maxsize=1)
def worker_codec(model: bytes) -> PieceCodec:
    """The codec of this Python process; its later tasks find the words of earlier ones."""
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (with the end id) and ``decoded`` text, for every row.

    ``model_path`` names a SentencePiece BPE model on the machine that submits the job; its
    bytes travel to the tasks. A null text counts as empty and has the end id alone. Repeated
    rows are encoded each; extra columns are ignored.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        codec = worker_codec(model.value)
        end = np.array([codec.end_id], np.int32)
        for batch in batches:
            ids = [np.append(codec.encode(t), end) for t in batch.column("text").to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, end[:0]]))),
                 pa.array([codec.decode(i) for i in ids], pa.string())], ["doc", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (small_batches(docs)
            .select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
            .mapInArrow(run, f"doc {kind}, ids array<int>, decoded string").withColumnRenamed("doc", id_col))
