"""Stream jobs over the message topic, run to completion and read back as tables.

Each job reads ``topic_messages`` as a file stream, keeps its state and
offsets in a checkpoint under the shared folder, writes through an
exactly-once (file sink) or batch-idempotent (changelog) sink, and returns
the final table.  Run again with the same checkpoint, a job continues where
it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_path
from quarry.sources.tables import SCHEMAS, read_table
from quarry.streaming import jobs as J
from quarry.streaming import sinks as S
from quarry.streaming.sources import folder_stream, queue_stream, table_stream

RELAY_SCHEMA = "topic STRING, key STRING, value STRING, source_topic STRING, source_partition INT, source_offset BIGINT"
JOIN_SCHEMA = "window_start TIMESTAMP, key STRING, a_offset BIGINT, b_offset BIGINT"
INTERCEPT_SCHEMA = "topic STRING, partition INT, offset BIGINT, value STRING, sent BOOLEAN"


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return table_stream(spark, root, "topic_messages")


def running_word_count(spark: SparkSession, messages: DataFrame, out: str, ckpt: str) -> DataFrame:
    S.changelog(J.running_word_count(messages), out, ckpt, keys=["word"])
    return S.latest(spark, out, ["word"], ["count"])


def windowed_word_count(spark: SparkSession, messages: DataFrame, out: str, ckpt: str, lateness: str = "2 days") -> DataFrame:
    S.changelog(J.windowed_word_count(messages, lateness=lateness), out, ckpt, keys=["window_start", "word"])
    return S.latest(spark, out, ["window_start", "word"], ["window_end", "count"]).select(
        "window_start", "window_end", "word", "count")


def window_totals(spark: SparkSession, messages: DataFrame, out: str, ckpt: str, lateness: str = "2 days") -> DataFrame:
    S.changelog(J.window_totals(messages, lateness=lateness), out, ckpt, keys=["window_start"])
    return S.latest(spark, out, ["window_start"], ["window_end", "messages", "words"])


def blacklist_filter(spark: SparkSession, messages: DataFrame, out: str, ckpt: str,
                     blacklist: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Kept word counts and the total of removed occurrences (one row)."""
    S.changelog(J.blacklist_counts(messages, blacklist), out, ckpt, keys=["word", "blacklisted"])
    final = S.latest(spark, out, ["word", "blacklisted"], ["count"])
    kept = final.where(~F.col("blacklisted")).select("word", "count")
    removed = final.where(F.col("blacklisted")).agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("removed"))
    return kept, removed


def key_state(spark: SparkSession, messages: DataFrame, out: str, ckpt: str) -> DataFrame:
    S.changelog(J.key_state(messages), out, ckpt, keys=["key"])
    return S.latest(spark, out, ["key"], ["messages", "words", "first_seen", "last_seen"])


def relay(spark: SparkSession, messages: DataFrame, out: str, ckpt: str, target: str = "relayed",
          prefix: str = "relay:", suffix: str = "") -> DataFrame:
    S.append_to_folder(J.relay(messages, target, prefix, suffix), out, ckpt)
    return spark.read.schema(RELAY_SCHEMA).parquet(out)


def intercept(spark: SparkSession, messages: DataFrame, out: str, ckpt: str) -> tuple[DataFrame, DataFrame]:
    """Sent messages after the edit chain, and the counts of sent and failed ones."""
    S.changelog(messages, out, ckpt, mode="append", transform=lambda b, i: J.intercept_chain(b))
    log = spark.read.schema(INTERCEPT_SCHEMA).parquet(out)
    sent = log.where("sent").select("topic", "partition", "offset", "value")
    counts = log.agg(F.count_if(F.col("sent")).alias("sent"), F.count_if(~F.col("sent")).alias("failed"))
    return sent, counts


def union_count(spark: SparkSession, root: str, out: str, ckpt: str) -> DataFrame:
    a = _messages(spark, root).where(F.col("topic") == "user-actions")
    b = _messages(spark, root).where(~F.col("topic").eqNullSafe(F.lit("user-actions")))
    S.changelog(J.union_count(a, b), out, ckpt, keys=["topic"])
    return S.latest(spark, out, ["topic"], ["messages"])


def join_by_key(spark: SparkSession, messages: DataFrame, out: str, ckpt: str, lateness: str = "2 days") -> DataFrame:
    S.append_to_folder(J.join_by_key_window(messages, lateness=lateness), out, ckpt)
    return spark.read.schema(JOIN_SCHEMA).parquet(out)


def window_join(spark: SparkSession, messages: DataFrame, out: str, ckpt: str, lateness: str = "2 days") -> DataFrame:
    S.changelog(J.window_join_counts(messages, lateness=lateness), out, ckpt, keys=["window_end", "key"])
    return J.window_join_report(S.latest(spark, out, ["window_end", "key"], ["a_count", "b_count"]))


def batch_word_count(spark: SparkSession, messages: DataFrame, out: str, ckpt: str) -> DataFrame:
    S.changelog(messages, out, ckpt, mode="append", transform=J.batch_word_count)
    return spark.read.parquet(out).select("batch", "word", "count")


def cogroup_by_key(spark: SparkSession, messages: DataFrame, out: str, ckpt: str) -> DataFrame:
    S.changelog(messages, out, ckpt, mode="append", transform=J.batch_cogroup)
    return spark.read.parquet(out).select("batch", "key", "a_values", "b_values")


def ingest_files(spark: SparkSession, folder: str, out: str, ckpt: str, schema: str,
                 max_files_per_trigger: int | None = 1) -> DataFrame:
    """Append the rows of every new file in ``folder`` to the table folder ``out``."""
    S.append_to_folder(folder_stream(spark, folder, schema, "parquet", max_files_per_trigger), out, ckpt)
    return spark.read.schema(schema).parquet(out)


def drop_blocked(spark: SparkSession, messages: DataFrame, blocked: DataFrame, out: str, ckpt: str) -> DataFrame:
    S.append_to_folder(J.drop_blocked(messages, blocked), out, ckpt)
    return spark.read.schema(SCHEMAS["topic_messages"]).parquet(out)


def deliver_once(spark: SparkSession, messages: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Every message once, however late a copy comes, and the number of copies left out (one row).

    The stream's state remembers the place of every delivered message for good; it holds no texts.  All arrivals are
    counted beside it, batch by batch, so the number stays right across restarts.
    """
    S.append_to_folder(messages.dropDuplicates(["topic", "partition", "offset"]), f"{folder}/out", f"{folder}/checkpoint")
    S.changelog(messages, f"{folder}/arrived", f"{folder}/arrived_checkpoint", mode="append",
                transform=lambda batch, _: batch.agg(F.count(F.lit(1)).alias("messages")))
    delivered = spark.read.schema(SCHEMAS["topic_messages"]).parquet(f"{folder}/out")
    arrived = S.read_changelog(spark, f"{folder}/arrived").agg(F.coalesce(F.sum("messages"), F.lit(0)).alias("arrived"))
    return delivered, arrived.select((F.col("arrived") - delivered.agg(F.count(F.lit(1))).scalar()).alias("copies"))


def queue_counts(spark: SparkSession, views: DataFrame, folder: str) -> DataFrame:
    """Views of each date by the last digit of the province, every date as a batch of its own in text order.

    The stream hands out one date per batch; the batch reads that date's rows, so only they are scanned, whatever the
    number of files they lie in.
    """
    dates = [row.date for row in views.select("date").distinct().orderBy("date").collect()]
    last = F.right("province_id", F.lit(1))
    digit = F.when(last.rlike("^[0-9]$"), last.try_cast("int"))

    def count(batch: DataFrame, _: int) -> DataFrame:
        number, date = batch.first()
        rows = views.where(F.col("date") == date).groupBy(digit.alias("digit")).agg(F.count(F.lit(1)).alias("views"))
        return rows.select(F.lit(number).alias("batch"), F.lit(date).alias("date"), "digit", "views")

    query = S.changelog(queue_stream(spark, dates), f"{folder}/out", f"{folder}/checkpoint", mode="append", available_now=False, transform=count)
    query.processAllAvailable()
    query.stop()
    return S.read_changelog(spark, f"{folder}/out").select("batch", "date", "digit", "views")


# --- jobs over a data folder -------------------------------------------------


def run_stream_deliver_once(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All messages once; the number of copies left out is written to ``<folder>/copies``."""
    folder = folder or work_path(spark, "deliver_once")
    delivered, copies = deliver_once(spark, _messages(spark, root), folder)
    copies.write.mode("overwrite").parquet(f"{folder}/copies")
    return delivered


def run_stream_queue_counts(spark: SparkSession, root: str) -> DataFrame:
    return queue_counts(spark, read_table(spark, root, "page_views"), work_path(spark, "queue_counts"))


def run_stream_running_word_count(spark, root):
    return running_word_count(spark, _messages(spark, root), *_dirs(spark, "running_words"))


def run_stream_windowed_word_count(spark, root):
    return windowed_word_count(spark, _messages(spark, root), *_dirs(spark, "window_words"))


def run_stream_window_totals(spark, root):
    return window_totals(spark, _messages(spark, root), *_dirs(spark, "window_totals"))


def run_stream_blacklist_filter(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Kept word counts; the total of removed occurrences is written to ``<folder>/removed``."""
    folder = folder or work_path(spark, "blacklist")
    kept, removed = blacklist_filter(spark, _messages(spark, root), f"{folder}/out", f"{folder}/checkpoint")
    removed.write.parquet(f"{folder}/removed")
    return kept


def run_stream_state_update(spark, root):
    return key_state(spark, _messages(spark, root), *_dirs(spark, "key_state"))


def run_topic_relay(spark, root):
    return relay(spark, _messages(spark, root), *_dirs(spark, "relay"))


def run_stream_intercept_chain(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Sent messages; the counts of sent and failed ones are written to ``<folder>/counts``."""
    folder = folder or work_path(spark, "intercept")
    sent, counts = intercept(spark, _messages(spark, root), f"{folder}/out", f"{folder}/checkpoint")
    counts.write.parquet(f"{folder}/counts")
    return sent


def run_stream_union_count(spark, root):
    return union_count(spark, root, *_dirs(spark, "union_count"))


def run_stream_join_by_key(spark, root):
    return join_by_key(spark, _messages(spark, root), *_dirs(spark, "join_by_key"))


def run_stream_window_join(spark, root):
    return window_join(spark, _messages(spark, root), *_dirs(spark, "window_join"))


def run_stream_batch_word_count(spark, root):
    return batch_word_count(spark, _messages(spark, root), *_dirs(spark, "batch_words"))


def run_stream_cogroup_by_key(spark, root):
    return cogroup_by_key(spark, _messages(spark, root), *_dirs(spark, "cogroup"))


# --- SQL stating each result (DuckDB dialect), checked by the tests ------------

_TOKENS = "(SELECT unnest(string_split(value, ' ')) AS word, timestamp FROM topic_messages WHERE value IS NOT NULL) t"
_WINDOWS = """(SELECT m.*, s AS window_start FROM topic_messages m,
   unnest([time_bucket(INTERVAL 6 HOUR, m.timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00'),
           time_bucket(INTERVAL 6 HOUR, m.timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') - INTERVAL 6 HOUR]) AS u(s)
   WHERE m.timestamp IS NOT NULL) w"""

STREAM_RUNNING_WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM {_TOKENS} WHERE word <> '' GROUP BY word"

STREAM_BLACKLIST_FILTER_SQL = f"""
SELECT word, count(*) AS count FROM {_TOKENS}
WHERE word <> '' AND word NOT IN ('spam', 'casino', 'winner', 'free', 'clickbait', 'scam') GROUP BY word
"""

STREAM_WINDOWED_WORD_COUNT_SQL = f"""
SELECT window_start, window_start + INTERVAL 12 HOUR AS window_end, word, count(*) AS count
FROM (SELECT window_start, unnest(string_split(value, ' ')) AS word FROM {_WINDOWS} WHERE value IS NOT NULL) x
WHERE word <> '' GROUP BY 1, 2, 3
"""

STREAM_WINDOW_TOTALS_SQL = f"""
SELECT window_start, window_start + INTERVAL 12 HOUR AS window_end, count(*) AS messages,
       CAST(sum(coalesce(len(list_filter(string_split(value, ' '), lambda x: x <> '')), 0)) AS BIGINT) AS words
FROM {_WINDOWS} GROUP BY 1, 2
"""

STREAM_STATE_UPDATE_SQL = """
SELECT key, count(*) AS messages,
       CAST(sum(coalesce(len(list_filter(string_split(value, ' '), lambda x: x <> '')), 0)) AS BIGINT) AS words,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM topic_messages WHERE key IS NOT NULL GROUP BY key
"""

TOPIC_RELAY_SQL = """
SELECT 'relayed' AS topic, key, 'relay:' || value || '' AS value, topic AS source_topic,
       partition AS source_partition, "offset" AS source_offset FROM topic_messages
"""

STREAM_INTERCEPT_CHAIN_SQL = """
SELECT topic, partition, "offset", CAST(epoch_us(timestamp) // 1000 AS VARCHAR) || ',' || value AS value
FROM topic_messages WHERE value IS NOT NULL
"""

STREAM_UNION_COUNT_SQL = "SELECT topic, count(*) AS messages FROM topic_messages GROUP BY topic"

STREAM_JOIN_BY_KEY_SQL = """
WITH a AS (SELECT key, "offset", time_bucket(INTERVAL 10 MINUTE, timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w
           FROM topic_messages WHERE topic = 'user-actions' AND key IS NOT NULL AND timestamp IS NOT NULL),
     b AS (SELECT key, "offset", time_bucket(INTERVAL 10 MINUTE, timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w
           FROM topic_messages WHERE topic = 'page-events' AND key IS NOT NULL AND timestamp IS NOT NULL)
SELECT a.w AS window_start, a.key, a."offset" AS a_offset, b."offset" AS b_offset
FROM a JOIN b ON a.key = b.key AND a.w = b.w
"""

STREAM_WINDOW_JOIN_SQL = """
WITH a AS (SELECT key, epoch_us(timestamp) AS ta FROM topic_messages
           WHERE topic = 'user-actions' AND key IS NOT NULL AND timestamp IS NOT NULL),
     b AS (SELECT key, epoch_us(timestamp) AS tb FROM topic_messages
           WHERE topic = 'page-events' AND key IS NOT NULL AND timestamp IS NOT NULL),
     p AS (SELECT a.key, greatest(ta, tb) AS lo, least(ta + 1200000000, tb + 3600000000) AS hi
           FROM a JOIN b ON a.key = b.key WHERE greatest(ta, tb) < least(ta + 1200000000, tb + 3600000000)),
     e AS (SELECT key, unnest(range((lo // 600000000 + 1) * 600000000, hi + 1, 600000000)) AS e FROM p)
SELECT make_timestamptz(e) AS window_end, key, count(*) AS pairs FROM e GROUP BY 1, 2
"""

STREAM_DELIVER_ONCE_SQL = "SELECT DISTINCT * FROM topic_messages"

STREAM_QUEUE_COUNTS_SQL = """
SELECT CAST(dense_rank() OVER (ORDER BY date) AS INTEGER) AS batch, date,
       CASE WHEN regexp_full_match(right(province_id, 1), '[0-9]') THEN CAST(right(province_id, 1) AS INTEGER) END AS digit, count(*) AS views
FROM page_views GROUP BY date, digit
"""
