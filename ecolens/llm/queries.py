"""The corpus operators applied to the ``documents`` and ``pages`` tables of a data folder.

Each function takes ``(spark, root)`` and returns one row per document or page. Tokenizer files are
looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecolens.llm import (exact_dedup, line_dedup, mixing, near_duplicates, piece_codec, quality_classifier,
                         quality_rules, repeated_passages, token_alignment, token_counts, token_files, warc)
from ecolens.session import configure, materialize, work_dir

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's near-duplicate class and number of links."""
    return near_duplicates.near_duplicate_links(_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document when the piece vocabulary is read as a unigram one."""
    vocabulary = token_counts.piece_vocabulary(_tokenizer(PIECE_MODEL))
    return token_counts.count_tokens(_table(spark, root, "documents"), vocabulary)


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    return quality_rules.apply_rules(_table(spark, root, "documents"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document earlier documents hold, and a digest of the rest."""
    return (repeated_passages.remove_repeated_passages(_table(spark, root, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts, by a new digest index."""
    index = exact_dedup.DigestIndex(configure(spark), work_dir(spark, "digest-index"))
    return (index.add(_table(spark, root, "documents"))
            .select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from new token files."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, root, "documents"), path, _tokenizer(WORD_TOKENIZER), END_ID)
    docs = (token_files.read_token_files(spark, path)
            .select("doc_id", "file", "segment", "offset", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                    F.crc32("ids").alias("ids_crc32")))
    return (docs.join(token_files.segment_starts(spark, path), ["file", "segment"])
            .select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document, learned from four fifths of the labels."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 5 == 0
    model = quality_classifier.train(docs, labels.where(~held_out("doc_id")))
    return (quality_classifier.score_documents(docs, model)
            .select("doc_id", held_out("doc_id").alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document."""
    return (mixing.mix_sources(_table(spark, root, "documents"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size")).alias("taken")))


def repeated_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of each document that repeat an earlier line."""
    return line_dedup.repeated_lines(_table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's piece ids, and a digest of what they decode to."""
    return (piece_codec.encode_documents(_table(spark, root, "documents"), _tokenizer(PIECE_MODEL))
            .select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """How each page stands in new web archives, read back from them."""
    path, prefix = work_dir(spark, "web-archive"), "urn:page:"
    warc.write_warc(_table(spark, root, "pages"), path, id_prefix=prefix)
    page = lambda c: F.substring(c, len(prefix) + 1, 20).cast("bigint")
    return (warc.read_warc(spark, path, payloads=False).where("record_type != 'warcinfo'")
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    page("refers_to").alias("refers_to")))


def aligned_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, with a digest of its groups."""
    aligned = token_alignment.align_documents(_table(spark, root, "documents"), _tokenizer(BYTE_TOKENIZER),
                                              _tokenizer(PIECE_MODEL))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    return token_alignment.score_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
