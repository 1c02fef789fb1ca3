"""Counting tokens of a unigram vocabulary without building the tokens.

An automaton lists every vocabulary piece that ends at each character of a text. The
best segmentation then follows by dynamic programming over characters, which carries
two numbers, the best score and how many pieces reach it. White space counts as well:
spaces are part of pieces, and line feeds and tabs are characters like others.

Texts are cut where no piece of the vocabulary runs over the cut, mostly into words with
the spaces before them, and a Python worker remembers the counts of the units it has met.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecolens.llm.text import small_batches, utf8

SPACE = "▁"
UNKNOWN_PENALTY = 10.0  # below the lowest score, for a character without a piece
REMEMBERED = 400_000


class TokenCounter(dict):
    """Counts the tokens of texts under a vocabulary of (piece, score).

    Ties go to the segmentation whose last piece starts first. Characters without a piece
    count a token for each byte if the vocabulary has byte pieces (``<0x00>`` to ``<0xFF>``);
    otherwise a run of them counts as one.
    """

    def __init__(self, vocabulary: Sequence[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        byte_pieces = {f"<0x{b:02X}>" for b in range(256)}
        for piece, score in vocabulary:
            if piece and piece not in byte_pieces:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.has_bytes = byte_pieces <= {p for p, _ in vocabulary}
        self.unknown = min(s for _, s in vocabulary) - UNKNOWN_PENALTY
        self.units = re.compile(self._units({p for p, _ in vocabulary} - byte_pieces))

    def _units(self, pieces: set[str]) -> str:
        """A pattern of units that no piece, and no run of unknown characters, runs over."""
        if any(SPACE in p.lstrip(SPACE) for p in pieces) or not (self.has_bytes or SPACE in pieces):
            return r"(?s:.+)"
        alone = "".join(c for c in "\n\t" if self.has_bytes and not any(c in p and p != c for p in pieces))
        return f" +[^ {alone}]*|[^ {alone}]+" + (f"|[{alone}]" if alone else "")

    def text_count(self, text: str) -> int:
        """The tokens of a text, with a space put before it if it has none there."""
        spaced = text.replace(SPACE, " ")
        if spaced and spaced[0] != " ":
            spaced = " " + spaced
        return sum(map(self.__getitem__, self.units.findall(spaced)))

    def count(self, word: str) -> int:
        n = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for end, match in self.automaton.iter(word):
            ending[end + 1].append(match)
        best, tokens, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(1, n + 1):
            found = sorted(ending[end], reverse=True)
            top = None
            for length, score in found:
                total = best[end - length] + score
                if top is None or total > top:
                    top, tokens[end] = total, tokens[end - length] + 1
            if not found or found[-1][0] > 1:
                total = best[end - 1] + self.unknown
                if top is None or total > top:
                    top, unknown[end] = total, True
                    added = len(word[end - 1].encode()) if self.has_bytes else int(not unknown[end - 1])
                    tokens[end] = tokens[end - 1] + added
            best[end] = top
        return tokens[n]

    def __missing__(self, unit: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        counted = self.count(unit.replace(" ", SPACE))
        if len(unit) < 64:
            self[unit] = counted
        return counted


@lru_cache(maxsize=1)
def worker_counter(vocabulary: tuple[tuple[str, float], ...]) -> TokenCounter:
    """The counter of this Python process; its later tasks find the units of earlier ones."""
    return TokenCounter(vocabulary)


def piece_vocabulary(model_path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model, without its control pieces."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i))]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` for every row.

    Tokens cover the whole text with its white space, where a run of spaces may be one piece.
    A null or empty text has none. Repeated rows are counted each; extra columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def run(batches):
        counter = worker_counter(shared.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array([len(t.split()) for t in texts], pa.int64()),
                 pa.array([counter.text_count(t.decode()) for t in texts], pa.int64())], ["doc", "n_words", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (small_batches(docs).select(F.col(id_col).alias("doc"), utf8(text_col).alias("text"))
            .mapInArrow(run, f"doc {kind}, n_words bigint, n_tokens bigint").withColumnRenamed("doc", id_col))
