"""Message-broker and socket streams.

These need a running broker (and Spark's Kafka connector on the classpath)
or a listening socket; nothing here starts one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.streaming.jobs import running_word_count


def kafka_stream(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to topics from the latest, earliest or given offsets (a JSON offset map)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"), "timestamp",
    )


def kafka_publish(df: DataFrame, servers: str, checkpoint: str, default_topic: str | None = None) -> StreamingQuery:
    """Send ``key`` and ``value`` (and ``topic`` when present) to the broker; offsets live in the checkpoint."""
    w = df.selectExpr(*(["topic"] if "topic" in df.columns else []), "CAST(key AS STRING) AS key",
                      "CAST(value AS STRING) AS value").writeStream.format("kafka")
    w = w.option("kafka.bootstrap.servers", servers).option("checkpointLocation", checkpoint)
    if default_topic:
        w = w.option("topic", default_topic)
    return w.start()


def socket_word_count(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Running word counts of text lines read from a socket."""
    lines = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return running_word_count(lines)
