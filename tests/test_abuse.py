"""The abuse classifier: row set, score range, held-out quality and label isolation."""

from __future__ import annotations

from helpers import data_root
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ecolens.operators import abuse
from ecolens.plans import abuse as P


def _held_out_labels(spark, root):
    ev = spark.read.parquet(f"{root}/repo_events.parquet").dropDuplicates(["id"])
    return ev.where(abuse.is_held_out()).select("id", F.col("abnormal").cast("double").alias("label"))


def test_scores_every_held_out_id_with_quality(spark, tmp_path):
    root = f"{data_root()}/sf0.1"
    scores = P.abnormal_event_classifier(spark, root, str(tmp_path / "model"))
    labels = _held_out_labels(spark, root)
    assert scores.count() == labels.count() == scores.select("id").distinct().count()
    assert scores.where("abnormal_score < 0 OR abnormal_score > 1 OR abnormal_score IS NULL").count() == 0
    joined = scores.join(labels, "id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="abnormal_score",
                                        labelCol="label").evaluate(joined)
    assert auc >= 0.85


def test_held_out_labels_are_never_read(spark):
    # Flipping every held-out label must not change a single score.
    rows = [(i, 1 + i % 7, 100 + i % 5, "WatchEvent" if i % 3 else "PushEvent",
             int(i % 7 == 1), f"2024-01-0{1 + i % 9} 10:00:00") for i in range(1, 400)]
    schema = "id long, actor_id long, repo_id long, event_type string, abnormal int, created_at string"
    ev = spark.createDataFrame(rows, schema).withColumn("created_at", F.col("created_at").cast("timestamp"))
    flipped = ev.withColumn("abnormal", F.when(abuse.is_held_out(), 1 - F.col("abnormal"))
                            .otherwise(F.col("abnormal")))
    a = {r.id: r.abnormal_score for r in abuse.abnormal_event_classifier(ev).collect()}
    b = {r.id: r.abnormal_score for r in abuse.abnormal_event_classifier(flipped).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_a_saved_model_scores_new_events_by_itself(spark, tmp_path):
    # Made-up accounts: those up to 3 only star, and reviewers flagged them.
    day = F.to_timestamp(F.concat(F.lit("2024-01-0"), (1 + F.col("id") % 9).cast("string")))
    events = spark.range(1, 600).select(
        "id", (1 + F.col("id") % 11).alias("actor_id"), (F.col("id") % 17).alias("repo_id"),
        F.when(F.col("id") % 11 < 3, "WatchEvent").otherwise("PushEvent").alias("event_type"),
        (F.col("id") % 11 < 3).cast("int").alias("abnormal"), day.alias("created_at"))
    abuse.train_model(events, events, str(tmp_path / "model"))
    new = spark.createDataFrame([(1001, 1, 5, "WatchEvent"), (1002, 9, 5, "PushEvent"), (1003, None, 99, None)],
                                "id long, actor_id long, repo_id long, event_type string")
    found = {r.id: r.abnormal_score for r in abuse.score_events(new, str(tmp_path / "model")).collect()}
    assert found[1001] > 0.9 > 0.1 > found[1002] and 0 <= found[1003] <= 1
