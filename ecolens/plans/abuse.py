"""Abuse scoring job over the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ecolens.operators import abuse
from ecolens.sources.tables import Warehouse


def abnormal_event_classifier(spark: SparkSession, root: str,
                              model_path: str | None = None) -> DataFrame:
    """Learn the abnormal flag from training ids and score the held-out ids.

    The whole model is saved at ``model_path`` (default: a new folder under the shared
    checkpoint folder); ``ecolens.operators.abuse.score_events`` scores new events with it.
    """
    return abuse.abnormal_event_classifier(Warehouse(spark, root).repo_events, model_path)
