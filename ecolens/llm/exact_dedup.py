"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, so looking up a new
batch shuffles only the batch: the anti-join reads the index bucket by bucket. A
batch is appended as new files; nothing that is already stored is rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecolens.llm.text import SPACES, unused
from ecolens.session import materialize


def normalised(text: str | Column) -> Column:
    """The text with each run of white space replaced by one space; null becomes empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(column, F.lit("")), SPACES, " ")


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(normalised(text), 256))


def _groups(rows: DataFrame) -> DataFrame:
    """The smallest id and the number of rows of each digest."""
    return rows.groupBy("digest").agg(F.min("doc").alias("first_id"), F.count("*").alias("group_size"))


def _row_key(digest: str | Column, doc: str) -> Column:
    """A digest and an id as one join key in which a missing id is a value."""
    return F.concat(digest, F.coalesce(F.col(doc).cast("bigint").cast("string"), F.lit("")).cast("binary"))


class DigestIndex:
    """The texts kept so far: ``digest``, the id of the document that was kept, and its ``batch``.

    ``path`` is the folder of the index, in storage that all executors reach. An
    existing index there is opened with its number of buckets, which must not change.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"""
            CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
            LOCATION '{path}'""")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def close(self) -> None:
        """Forget the name of the index in the session's catalog; its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def _unknown(self, groups: DataFrame, batch: str | None = None) -> DataFrame:
        """The groups that the index lacks, or has from ``batch`` alone."""
        known = self.read() if batch is None else self.read().where(F.col("batch") != batch)
        return groups.join(known.hint("merge"), "digest", "left_anti")

    def _store(self, fresh: DataFrame, batch: str = "") -> None:
        (fresh.select("digest", F.col("first_id").alias("keep_id"), F.lit(batch).alias("batch"))
         .repartition(self.buckets, "digest")
         .write.mode("append").insertInto(self.table))
        self.spark.catalog.refreshTable(self.table)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Add a batch and say what became of each of its documents.

        Returns ``doc_id``, ``digest`` (SHA-256 of the normalised text), ``keep_id``
        (the document that stays: the indexed one, or else the smallest id of the
        batch), ``group_size`` (equal texts in this batch) and ``kept``.

        Null text counts as empty, so all empty texts are equal. A repeated id that
        stays is kept in each of its rows. An empty batch adds nothing.
        """
        rows = materialize(docs.select(
            F.col(id_col).cast("bigint").alias("doc"),
            _digest(text_col).alias("digest")), "digests")
        groups = _groups(rows)
        self._store(self._unknown(groups))
        known = self.read().join(groups, "digest")
        return (rows.join(known, "digest")
                .select(F.col("doc").alias(id_col), "digest", "keep_id", "group_size",
                        F.col("doc").eqNullSafe(F.col("keep_id")).alias("kept")))

    def new_documents(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      batch: str | None = None) -> DataFrame:
        """Add a batch and return one row for each text that the index did not know.

        A job that may fail after this step should name its ``batch``: if it adds the batch again,
        it gets the same texts again.

        Of equal texts the row with the smallest id stays, and one without an id only if none
        has an id. If that id repeats with the same text, any one of its rows stays.
        """
        rows = docs.select(F.col(id_col).cast("bigint").alias("doc"), _digest(text_col).alias("digest"))
        fresh = materialize(self._unknown(_groups(rows), batch), "new-digests")
        self._store(fresh if batch is None else self._unknown(fresh), batch or "")
        key, chosen_key = unused(docs, "row_key"), unused(docs, "chosen_row")
        chosen = fresh.select(_row_key("digest", "first_id").alias(chosen_key))
        return (docs.withColumn(key, _row_key(_digest(text_col), id_col))
                .join(chosen, F.col(key) == F.col(chosen_key), "left_semi")
                .dropDuplicates([key]).select(*docs.columns))
