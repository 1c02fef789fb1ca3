"""The corpus pipeline over the documents table."""

from helpers import data_root

import corpus_pipeline
from ecolens.session import materialize


def test_stages_keep_the_columns_and_pass_on_what_they_keep(spark):
    root = f"{data_root()}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = materialize(stage(spark, docs, root), "stage")
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    assert docs.where("text is not null").select("text").distinct().count() == docs.where("text is not null").count()
    mixed = materialize(corpus_pipeline.STAGES[3][1](spark, docs, root), "stage")
    assert mixed.columns == columns and mixed.count() > 0
    assert corpus_pipeline.STAGES[4][1](spark, mixed, root).count() == mixed.count()
