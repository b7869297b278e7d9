"""Batch jobs over the message topic: word counts and message shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import tokens
from quarry.operators.asof import latest_before
from quarry.sources.tables import read_table


def word_count(messages: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of every token over all messages; repeated messages count again.

    Partial counts are merged map-side, so a very common word ships one row
    per task.
    """
    return (
        messages.select(F.explode(tokens(col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def last_action_before_event(messages: DataFrame, events: str = "page-events", actions: str = "user-actions") -> DataFrame:
    """Every page event with the latest thing its sender did before it, however long ago.

    Messages delivered again count once.  Of several actions at the same time, the one of greatest partition and offset counts.
    """
    once = messages.where(F.col("topic").isin(events, actions)).dropDuplicates(["topic", "partition", "offset"])
    acted = once.where(F.col("topic") == actions).groupBy("key", "timestamp").agg(
        F.max_by("value", F.struct("partition", "offset")).alias("value"))
    seen = once.where(F.col("topic") == events).select("partition", "offset", "key", "timestamp")
    return latest_before(seen, acted, "key", "timestamp", "last").select(
        "partition", "offset", "key", F.col("timestamp").alias("event_time"),
        F.col("last.timestamp").alias("action_time"), F.col("last.value").alias("action"))


def run_last_action_before_event(spark: SparkSession, root: str) -> DataFrame:
    return last_action_before_event(read_table(spark, root, "topic_messages"))


def run_word_count(spark: SparkSession, root: str) -> DataFrame:
    return word_count(read_table(spark, root, "topic_messages"))


WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM topic_messages WHERE value IS NOT NULL) t
WHERE word <> '' GROUP BY word
"""

LAST_ACTION_BEFORE_EVENT_SQL = """
WITH m AS (SELECT DISTINCT * FROM topic_messages)
SELECT e.partition, e.offset, e.key, e.timestamp AS event_time, a.timestamp AS action_time, a.value AS action
FROM m e LEFT JOIN LATERAL (
  SELECT timestamp, value FROM m u WHERE u.topic = 'user-actions' AND u.key = e.key AND u.timestamp < e.timestamp
  ORDER BY u.timestamp DESC, u.partition DESC, u.offset DESC LIMIT 1) a ON true
WHERE e.topic = 'page-events'
"""
