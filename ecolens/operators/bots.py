"""Review of the hand-kept bot list against what accounts do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecolens.functions import columns as C
from ecolens.operators.metrics import bot_ids


def bot_list_review(events: DataFrame, bot_list: DataFrame) -> DataFrame:
    """One row per account that is listed or shows a sign of a bot.

    ``marked``: a login of the account carries the bot marker. ``typed``: it opened
    a pull request whose author has type 'Bot'. ``events`` counts distinct events.
    Events are reduced by account and id first, so the copies of an account that
    writes a large share of all events are counted in many tasks.
    """
    payload = F.from_json("payload", "struct<action: string, pull_request: struct<user: struct<type: string>>>")
    typed = F.when(F.col("event_type") == C.PULL_REQUEST,
                   (payload["action"] == "opened") & (payload["pull_request"]["user"]["type"] == "Bot")
                   & C.is_one_json_value("payload"))
    per_event = (events.where(F.col("actor_id").isNotNull())
                 .select("actor_id", "id", F.col("actor_login").contains(C.BOT_LOGIN_MARKER).alias("marked"),
                         typed.alias("typed"))
                 .groupBy("actor_id", "id").agg(F.max("marked").alias("marked"), F.max("typed").alias("typed")))
    seen = (per_event.groupBy("actor_id")
            .agg(F.max("marked").alias("marked"), F.max("typed").alias("typed"), F.count("id").alias("events")))
    absent = F.lit(False)
    return (seen.join(bot_ids(bot_list).withColumn("listed", F.lit(True)), "actor_id", "full")
            .select("actor_id", F.coalesce("listed", absent).alias("listed"),
                    F.coalesce("marked", absent).alias("marked"), F.coalesce("typed", absent).alias("typed"),
                    F.coalesce("events", F.lit(0)).alias("events"))
            .where("listed or marked or typed"))
