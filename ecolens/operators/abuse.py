"""Learning the reviewers' abuse flag (``abnormal``) of events.

Abuse in this data is mostly bursts of stars and forks from a small set of
accounts, so the features describe the event and, above all, its actor and
repository:

* the event type (stars and forks carry most of the abuse);
* per actor, over all events: volume, share of stars and forks, active
  days, distinct repositories, and the largest number of events in one hour;
* per actor and per repository, the smoothed abnormal rate among *training*
  events only (target encoding); held-out labels are never read.

Every feature is a grouped aggregate joined back by key (no per-row Python,
no collection to the driver). A logistic regression from Spark ML scores the
held-out events. A saved model holds the pipeline and what it knows about actors and
repositories, so it scores new events by itself.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecolens.session import work_dir

EVENT_TYPES = ["WatchEvent", "ForkEvent", "PullRequestEvent", "PushEvent", "IssuesEvent",
               "IssueCommentEvent", "CreateEvent", "DeleteEvent", "PullRequestReviewEvent",
               "ReleaseEvent"]


def is_held_out(id_col: str = "id", modulus: int = 10) -> Column:
    """The evaluation split: ids divisible by ``modulus``."""
    return F.pmod(F.col(id_col), F.lit(modulus)) == 0


def _rate(train: DataFrame, key: str, prior: float, strength: float = 5.0) -> DataFrame:
    return (train.where(F.col(key).isNotNull()).groupBy(key)
            .agg(((F.sum("abnormal") + strength * prior) / (F.count("*") + strength))
                 .alias(f"{key}_abn_rate")))


def profiles(events: DataFrame, train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the model knows: a row per actor, and one per repository.

    The repository without an id holds the abnormal rate of all training events, which stands
    for actors and repositories that are not known.
    """
    ev = events.select("id", "actor_id", "repo_id", "event_type", "created_at").dropDuplicates(["id"])
    burst = (ev.groupBy("actor_id", F.date_trunc("hour", "created_at").alias("h"))
             .agg(F.count("*").alias("n")).groupBy("actor_id")
             .agg(F.max("n").alias("actor_max_hour")))
    actor = (ev.groupBy("actor_id").agg(
        F.log1p(F.count("*")).alias("actor_log_events"),
        F.avg(F.col("event_type").isin("WatchEvent", "ForkEvent").cast("double")).alias("actor_star_fork_share"),
        F.log1p(F.countDistinct(F.to_date("created_at"))).alias("actor_log_days"),
        F.log1p(F.countDistinct("repo_id")).alias("actor_log_repos"))
        .join(burst, "actor_id", "left"))
    prior = train.agg(F.avg("abnormal")).first()[0] or 0.0
    labelled = train.select("id", "actor_id", "repo_id", F.col("abnormal").cast("double"))
    unknown = events.sparkSession.createDataFrame([(None, float(prior))], "repo_id bigint, repo_id_abn_rate double")
    return (actor.join(_rate(labelled, "actor_id", prior), "actor_id", "left"),
            _rate(labelled, "repo_id", prior).unionByName(unknown))


def features(events: DataFrame, actors: DataFrame, repos: DataFrame) -> tuple[DataFrame, list[str]]:
    """One feature row per distinct event id, and the names of the feature columns."""
    prior = repos.where("repo_id is null").first()["repo_id_abn_rate"]
    rows = (events.select("id", "actor_id", "repo_id", "event_type").dropDuplicates(["id"])
            .join(actors, "actor_id", "left").join(repos, "repo_id", "left"))
    cols = [F.col("id")]
    names = []
    for t in EVENT_TYPES:
        name = f"is_{t}"
        cols.append(F.col("event_type").eqNullSafe(t).cast("double").alias(name))
        names.append(name)
    for c in ("actor_log_events", "actor_star_fork_share", "actor_log_days", "actor_log_repos"):
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c))
        names.append(c)
    cols.append(F.log1p(F.coalesce("actor_max_hour", F.lit(0))).alias("actor_log_max_hour"))
    names.append("actor_log_max_hour")
    for c in ("actor_id_abn_rate", "repo_id_abn_rate"):
        cols.append(F.coalesce(F.col(c), F.lit(prior)).alias(c))
        names.append(c)
    return rows.select(*cols), names


def fit(train_rows: DataFrame, names: list[str]) -> PipelineModel:
    """Fit the scaling and logistic-regression pipeline on labelled feature rows."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="abnormal", maxIter=50,
                           regParam=0.001)])
    return pipeline.fit(train_rows)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``(id, abnormal_score)``: the model's probability of the abnormal class."""
    return (model.transform(rows)
            .select("id", vector_to_array("probability")[1].alias("abnormal_score")))


def train_model(events: DataFrame, train: DataFrame, path: str) -> None:
    """Learn from the labelled events ``train`` and save the whole model at ``path``.

    ``events`` are all events known so far; their labels are not read.
    """
    spark = events.sparkSession
    for name, profile in zip(("actors", "repos"), profiles(events, train)):
        profile.write.mode("overwrite").parquet(f"{path}/{name}")
    rows, names = features(train, spark.read.parquet(f"{path}/actors"), spark.read.parquet(f"{path}/repos"))
    model = fit(rows.join(train.select("id", F.col("abnormal").cast("double")), "id"), names)
    model.write().overwrite().save(f"{path}/pipeline")


def score_events(events: DataFrame, path: str) -> DataFrame:
    """``(id, abnormal_score)`` of events, by the model saved at ``path`` alone."""
    spark = events.sparkSession
    rows, _ = features(events, spark.read.parquet(f"{path}/actors"), spark.read.parquet(f"{path}/repos"))
    return score(PipelineModel.load(f"{path}/pipeline"), rows)


def abnormal_event_classifier(events: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on ids outside the held-out split and score the held-out ids."""
    path = model_path or work_dir(events.sparkSession, "abuse-model")
    distinct = events.dropDuplicates(["id"])
    train_model(distinct, distinct.where(~is_held_out() & F.col("abnormal").isNotNull()), path)
    return score_events(distinct.where(is_held_out()), path)
