"""Structured Streaming jobs over the message topic and the tracking log.

Each job is a function from streaming DataFrames to a streaming DataFrame
(or a per-batch function), so it runs unchanged on a file stream, the
replayable message-log source, or a broker.  Stateful jobs keep their state
and source offsets in the checkpoint; event-time jobs take the allowed
lateness as a parameter, which bounds their state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import token_count, tokens
from quarry.operators.joins import cogroup

# Words removed from messages by default: spam vocabulary, spelled exactly.
DEFAULT_BLACKLIST = ["spam", "casino", "winner", "free", "clickbait", "scam"]


def words(messages: DataFrame, col: str = "value") -> DataFrame:
    """One row per token of every message."""
    return messages.select(F.explode(tokens(col)).alias("word"))


def running_word_count(messages: DataFrame) -> DataFrame:
    """Count per word since the start of the stream (emit in update mode)."""
    return words(messages).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _event_time(messages: DataFrame, lateness: str) -> DataFrame:
    return messages.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", lateness)


def windowed_word_count(messages: DataFrame, size: str = "12 hours", slide: str = "6 hours",
                        lateness: str = "2 days") -> DataFrame:
    """Word counts per sliding event-time window; rows later than ``lateness`` are dropped."""
    timed = _event_time(messages, lateness)
    w = F.window("timestamp", size, slide)
    return (
        timed.select(w.alias("w"), F.explode(tokens("value")).alias("word"))
        .groupBy("w", "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")
    )


def window_totals(messages: DataFrame, size: str = "12 hours", slide: str = "6 hours",
                  lateness: str = "2 days") -> DataFrame:
    """Messages and words per sliding event-time window."""
    timed = _event_time(messages, lateness)
    return (
        timed.groupBy(F.window("timestamp", size, slide).alias("w"))
        .agg(F.count(F.lit(1)).alias("messages"), F.sum(token_count("value")).cast("bigint").alias("words"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages", "words")
    )


def blacklist_counts(messages: DataFrame, blacklist: list[str] | None = None) -> DataFrame:
    """Running counts per (word, blacklisted): kept words and removed occurrences in one state.

    The blacklist is a small literal set shared read-only by every task.
    """
    banned = F.array(*[F.lit(w) for w in (blacklist or DEFAULT_BLACKLIST)])
    toks = words(messages).withColumn("blacklisted", F.array_contains(banned, F.col("word")))
    observed = toks.observe("blacklist", F.count_if(F.col("blacklisted")).alias("removed"))
    return observed.groupBy("word", "blacklisted").agg(F.count(F.lit(1)).alias("count"))


def relay(messages: DataFrame, target: str = "relayed", prefix: str = "relay:", suffix: str = "") -> DataFrame:
    """Every message rewritten for another topic, keeping its key and its origin."""
    return messages.select(
        F.lit(target).alias("topic"),
        "key",
        F.concat(F.lit(prefix), F.col("value"), F.lit(suffix)).alias("value"),
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )


def intercept_chain(batch: DataFrame) -> DataFrame:
    """Ordered edits of outgoing messages; ``sent`` tells whether the chain let the message through.

    1. value becomes event time in epoch milliseconds, a comma, then the value;
    2. a message whose value is null fails.
    """
    step1 = batch.withColumn("value", F.concat(F.unix_millis("timestamp").cast("string"), F.lit(","), F.col("value")))
    return step1.withColumn("sent", F.col("value").isNotNull()).select("topic", "partition", "offset", "value", "sent")


def drop_blocked(messages: DataFrame, blocked: DataFrame, key: str = "key") -> DataFrame:
    """Messages whose key is null or absent from the static block table (stream-static anti join).

    Spark broadcasts the block table when its size allows; otherwise the join shuffles.
    """
    return messages.join(blocked.select(key).distinct(), key, "left_anti")


def top_keys(messages: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent non-null keys, ties by key ascending (a block-table builder)."""
    counts = messages.where(F.col("key").isNotNull()).groupBy("key").count()
    return counts.orderBy(F.col("count").desc(), F.col("key").asc()).limit(n).select("key")


def union_count(a: DataFrame, b: DataFrame) -> DataFrame:
    """Two streams merged, then counted per topic."""
    return a.unionByName(b).groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))


def key_state(messages: DataFrame) -> DataFrame:
    """Per key state kept by the stream: messages, words, first and last event time."""
    return messages.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(token_count("value")).cast("bigint").alias("words"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def _keyed(messages: DataFrame, topic: str) -> DataFrame:
    return messages.where(
        (F.col("topic") == topic) & F.col("key").isNotNull() & F.col("timestamp").isNotNull()
    )


def join_by_key_window(messages: DataFrame, size: str = "10 minutes", lateness: str = "2 days",
                       left: str = "user-actions", right: str = "page-events") -> DataFrame:
    """Pairs of the two topics' messages with equal key in the same tumbling event-time window.

    The stream keeps every message of an open window, so a window is held as one time, its last microsecond.
    """
    def timed(topic: str, side: str) -> DataFrame:
        window = F.window_time(F.window("timestamp", size))
        return _keyed(messages, topic).withWatermark("timestamp", lateness).select(
            F.col("key").alias(f"{side}_key"), window.alias(f"{side}_w"), F.col("offset").alias(f"{side}_offset"))

    j = timed(left, "a").join(timed(right, "b"), (F.col("a_key") == F.col("b_key")) & (F.col("a_w") == F.col("b_w")))
    return j.select(F.window("a_w", size)["start"].alias("window_start"), F.col("a_key").alias("key"), "a_offset", "b_offset")


def window_join_counts(messages: DataFrame, size_a_min: int = 20, size_b_min: int = 60, slide_min: int = 10,
                       lateness: str = "2 days", left: str = "user-actions", right: str = "page-events") -> DataFrame:
    """Per key and slide end, how many messages of each topic its window holds: ``a_count`` and ``b_count``.

    A window of ``size`` minutes that ends at e holds the times t with
    ``e - size <= t < e``.  The pairs of two joined windows number the product
    of both counts, so no pair is ever built.
    """
    timed = messages.where(F.col("topic").isin(left, right) & F.col("key").isNotNull()
                           & F.col("timestamp").isNotNull()).withWatermark("timestamp", lateness)
    w = F.window("timestamp", f"{max(size_a_min, size_b_min)} minutes", f"{slide_min} minutes")
    placed = timed.select(w.alias("w"), "key", "topic", "timestamp")

    def held(topic: str, size: int) -> F.Column:
        inside = F.col("timestamp") >= F.col("w.end") - F.expr(f"INTERVAL {size} MINUTES")
        return F.count_if((F.col("topic") == topic) & inside)

    return placed.groupBy("w", "key").agg(
        held(left, size_a_min).alias("a_count"), held(right, size_b_min).alias("b_count")
    ).select(F.col("w.end").alias("window_end"), "key", "a_count", "b_count")


def window_join_report(counts: DataFrame) -> DataFrame:
    """Pairs per key and slide end, where both topics have a message."""
    return counts.where("a_count > 0 AND b_count > 0").select(
        "window_end", "key", (F.col("a_count") * F.col("b_count")).alias("pairs"))


def batch_word_count(batch: DataFrame, batch_id: int) -> DataFrame:
    """Word counts of one micro-batch only."""
    return running_word_count(batch).withColumn("batch", F.lit(batch_id).cast("bigint"))


def batch_cogroup(batch: DataFrame, batch_id: int, left: str = "user-actions", right: str = "page-events") -> DataFrame:
    """Per key of one micro-batch, the sorted values of both topics side by side.

    Messages without a key belong to no group and are left out.
    """
    keyed = batch.where(F.col("key").isNotNull())
    a = keyed.where(F.col("topic") == left)
    b = keyed.where(F.col("topic") == right)
    return cogroup(a, b, "key", "value", "value", "a_values", "b_values").withColumn(
        "batch", F.lit(batch_id).cast("bigint"))


KEY_STATE_SCHEMA = "messages long, words long, first_seen timestamp, last_seen timestamp"
KEY_STATE_OUT = "key string, messages long, words long, first_seen timestamp, last_seen timestamp"


def key_state_custom(messages: DataFrame, idle_timeout_ms: int | None = None) -> DataFrame:
    """Per key state kept by user code (``applyInPandasWithState``), emitted in update mode.

    The state (messages, words, first and last event time) is updated from
    each batch's rows of a key.  With ``idle_timeout_ms`` a key that receives
    nothing for that long is emitted one last time and its state dropped;
    without it state lives as long as the query.
    """
    import pandas as pd
    from pyspark.sql.streaming.state import GroupStateTimeout

    def update(key, batches, state):
        if state.hasTimedOut:
            m, w, f, last = state.get
            state.remove()
            yield pd.DataFrame([{"key": key[0], "messages": m, "words": w, "first_seen": f, "last_seen": last}])
            return
        m, w, f, last = state.get if state.exists else (0, 0, None, None)
        for pdf in batches:
            m += len(pdf)
            w += int(pdf["words"].sum())
            ts = pdf["timestamp"].dropna()
            if len(ts):
                lo, hi = ts.min().to_pydatetime(), ts.max().to_pydatetime()
                f = lo if f is None or lo < f else f
                last = hi if last is None or hi > last else last
        state.update((m, w, f, last))
        if idle_timeout_ms:
            state.setTimeoutDuration(idle_timeout_ms)
        yield pd.DataFrame([{"key": key[0], "messages": m, "words": w, "first_seen": f, "last_seen": last}])

    rows = messages.where(F.col("key").isNotNull()).select(
        "key", token_count("value").cast("long").alias("words"), "timestamp")
    timeout = GroupStateTimeout.ProcessingTimeTimeout if idle_timeout_ms else GroupStateTimeout.NoTimeout
    return rows.groupBy("key").applyInPandasWithState(update, KEY_STATE_OUT, KEY_STATE_SCHEMA, "update", timeout)
