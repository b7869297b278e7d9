"""Stream jobs: final tables against SQL, restarts from the checkpoint, per-batch laws."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import data_dir, assert_same
from quarry.plans import messages, streams
from quarry.sources.tables import read_table
from quarry.streaming.sources import folder_stream

CASES = [
    (streams.run_stream_running_word_count, streams.STREAM_RUNNING_WORD_COUNT_SQL),
    (streams.run_stream_windowed_word_count, streams.STREAM_WINDOWED_WORD_COUNT_SQL),
    (streams.run_stream_window_totals, streams.STREAM_WINDOW_TOTALS_SQL),
    (streams.run_stream_blacklist_filter, streams.STREAM_BLACKLIST_FILTER_SQL),
    (streams.run_stream_state_update, streams.STREAM_STATE_UPDATE_SQL),
    (streams.run_topic_relay, streams.TOPIC_RELAY_SQL),
    (streams.run_stream_intercept_chain, streams.STREAM_INTERCEPT_CHAIN_SQL),
    (streams.run_stream_union_count, streams.STREAM_UNION_COUNT_SQL),
    (streams.run_stream_join_by_key, streams.STREAM_JOIN_BY_KEY_SQL),
    (streams.run_stream_window_join, streams.STREAM_WINDOW_JOIN_SQL),
    (streams.run_stream_deliver_once, streams.STREAM_DELIVER_ONCE_SQL),
    (streams.run_stream_queue_counts, streams.STREAM_QUEUE_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_job_matches_sql(spark, fn, sql, scale):
    root = data_dir(scale)
    assert_same(fn(spark, root), root, sql)


MSG = "topic STRING, partition INT, offset BIGINT, key STRING, value STRING, timestamp TIMESTAMP"


def _stage(spark, rows, folder, name):
    spark.createDataFrame(rows, MSG).coalesce(1).write.mode("append").parquet(folder)


def test_running_count_survives_restart(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    import datetime as dt

    t = dt.datetime(2026, 3, 1, 12, 0, 0)
    # Made-up messages in two deliveries.
    first = [("user-actions", 0, i, "u1", "a b  a", t) for i in range(3)]
    second = [("user-actions", 0, 3 + i, None, "b Free free", t) for i in range(2)] + [("page-events", 1, 0, "u2", None, t)]
    _stage(spark, first, src, "one")
    streams.running_word_count(spark, folder_stream(spark, src, MSG), out, ck)
    _stage(spark, second, src, "two")
    got = streams.running_word_count(spark, folder_stream(spark, src, MSG), out, ck)
    assert {r.word: r["count"] for r in got.collect()} == {"a": 6, "b": 5, "Free": 2, "free": 2}
    batches = spark.read.parquet(out).select("batch_id").distinct().count()
    assert batches == 2


def test_folded_log_equals_whole_log(spark, tmp_path):
    import datetime as dt

    from quarry.streaming import jobs as J
    from quarry.streaming import sinks as S

    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    for i in range(5):  # made-up messages, one delivery and one run each
        _stage(spark, [("user-actions", 0, i, "u1", f"a w{i} w{i // 2}", dt.datetime(2026, 3, 1))], src, str(i))
        S.changelog(J.running_word_count(folder_stream(spark, src, MSG)), out, ck, keys=["word"], fold_every=2)
    assert [r.batch for r in spark.read.parquet(f"{out}-folds").orderBy("batch").collect()] == [1, 3]
    log = spark.read.parquet(out)
    assert log.select("batch_id").distinct().count() == 5
    whole = {r.word: r.n for r in log.groupBy("word").agg(F.max_by("count", "batch_id").alias("n")).collect()}
    assert {r.word: r["count"] for r in S.latest(spark, out, ["word"], ["count"]).collect()} == whole
    S._fold(spark, out, ["word"], 3)  # a replayed batch
    assert spark.read.parquet(f"{out}-folds").count() == 2


def test_batch_counts_sum_to_word_count(spark, sf001):
    per_batch = streams.run_stream_batch_word_count(spark, sf001)
    total = per_batch.groupBy("word").agg(F.sum("count").alias("count"))
    expect = messages.run_word_count(spark, sf001)
    assert total.exceptAll(expect).count() == 0 and expect.exceptAll(total).count() == 0


def test_blacklist_law(spark, sf001, tmp_path):
    from quarry.streaming.sources import table_stream

    kept, removed = streams.blacklist_filter(spark, table_stream(spark, sf001, "topic_messages"),
                                             str(tmp_path / "o"), str(tmp_path / "c"))
    total = messages.run_word_count(spark, sf001).agg(F.sum("count")).first()[0]
    assert kept.agg(F.sum("count")).first()[0] + removed.first().removed == total


def test_intercept_counts(spark, sf001, tmp_path):
    from quarry.streaming.sources import table_stream

    sent, counts = streams.intercept(spark, table_stream(spark, sf001, "topic_messages"), str(tmp_path / "o"),
                                     str(tmp_path / "c"))
    c = counts.first()
    msgs = read_table(spark, sf001, "topic_messages")
    assert c.sent == sent.count() == msgs.where("value IS NOT NULL").count()
    assert c.failed == msgs.where("value IS NULL").count()


def test_jobs_store_their_counts(spark, sf001, tmp_path):
    msgs = read_table(spark, sf001, "topic_messages")
    kept = streams.run_stream_blacklist_filter(spark, sf001, str(tmp_path / "b"))
    removed = spark.read.parquet(str(tmp_path / "b" / "removed")).first().removed
    total = messages.run_word_count(spark, sf001).agg(F.sum("count")).first()[0]
    assert removed > 0 and kept.agg(F.sum("count")).first()[0] + removed == total
    streams.run_stream_intercept_chain(spark, sf001, str(tmp_path / "i"))
    counts = spark.read.parquet(str(tmp_path / "i" / "counts")).first()
    assert (counts.sent, counts.failed) == (msgs.where("value IS NOT NULL").count(), msgs.where("value IS NULL").count())


def test_cogroup_per_batch_covers_all_values(spark, sf001):
    got = streams.run_stream_cogroup_by_key(spark, sf001)
    a = got.select("key", F.explode("a_values").alias("v")).groupBy("key").count()
    msgs = read_table(spark, sf001, "topic_messages").where("topic = 'user-actions' AND value IS NOT NULL AND key IS NOT NULL")
    expect = msgs.groupBy("key").count()
    assert a.exceptAll(expect).count() == 0 and expect.exceptAll(a).count() == 0


def test_window_join_report_counts_slide_ends(spark):
    import datetime as dt

    # Made-up message times, one per topic.
    sent = spark.createDataFrame(
        [("k", "user-actions", dt.datetime(2026, 3, 1, 10, 5)), ("k", "page-events", dt.datetime(2026, 3, 1, 10, 0))],
        "key string, topic string, timestamp timestamp")
    from quarry.streaming.jobs import window_join_counts, window_join_report

    ends = sorted(r.window_end.strftime("%H:%M") for r in window_join_report(window_join_counts(sent)).collect())
    # max = 10:05, min(10:25, 11:00) = 10:25: slide ends 10:10 and 10:20.
    assert ends == ["10:10", "10:20"]


def test_join_by_key_holds_open_windows_as_one_time(spark, tmp_path):
    import datetime as dt

    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    start, minute, later = dt.datetime(2026, 3, 1, 12, 10), dt.timedelta(minutes=1), dt.timedelta(days=5)
    last = start + 10 * minute - dt.timedelta(microseconds=1)
    # Made-up messages in two deliveries: both edges of a window, a repeated message, missing keys, another topic.
    first = [("user-actions", 0, 1, "k", "v", start), ("user-actions", 0, 1, "k", "v", start), ("user-actions", 0, 2, None, "v", start),
             ("page-events", 0, 3, "k", None, last), ("page-events", 0, 4, "k", "v", start + 10 * minute), ("page-events", 0, 5, None, "v", start),
             ("page-events", 0, 6, "k", "v", start - minute), ("audit-trail", 0, 7, "k", "v", start), ("page-events", 0, 8, "K", "v", start)]
    second = [("user-actions", 0, 9, "k", "v", last), ("user-actions", 0, 10, "k", "v", start + later), ("page-events", 0, 11, "k", "v", last + later)]
    for name, rows in (("one", first), ("two", second)):
        _stage(spark, rows, src, name)
        found = streams.join_by_key(spark, folder_stream(spark, src, MSG), out, ck)
    assert sorted((r.window_start, r.key, r.a_offset, r.b_offset) for r in found.collect()) == [
        (start, "k", 1, 3), (start, "k", 1, 3), (start, "k", 9, 3), (start + later, "k", 10, 11)]
    held = spark.read.format("statestore").option("joinSide", "left").load(ck)
    assert held.count() == 1 and [f.dataType.typeName() for f in held.schema["key"].dataType][:2] == ["string", "timestamp"]


def test_table_stored_as_folder_streams(spark, sf001, tmp_path):
    from quarry.streaming.sources import table_stream

    msgs = read_table(spark, sf001, "topic_messages")
    msgs.repartition(3).write.parquet(str(tmp_path / "data" / "topic_messages.parquet"))
    got = streams.running_word_count(spark, table_stream(spark, str(tmp_path / "data"), "topic_messages", 1),
                                     str(tmp_path / "o"), str(tmp_path / "c"))
    expect = messages.run_word_count(spark, sf001)
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0
    assert spark.read.parquet(str(tmp_path / "o")).select("batch_id").distinct().count() == 3


def test_custom_state_equals_native(spark, sf001, tmp_path):
    from quarry.streaming import jobs as J
    from quarry.streaming import sinks as S
    from quarry.streaming.sources import table_stream

    out, ck = str(tmp_path / "o"), str(tmp_path / "c")
    S.changelog(J.key_state_custom(table_stream(spark, sf001, "topic_messages")), out, ck)
    got = S.latest(spark, out, ["key"], ["messages", "words", "first_seen", "last_seen"])
    expect = streams.run_stream_state_update(spark, sf001)
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


def test_edited_file_is_not_read_again(spark, sf001, tmp_path):
    views = read_table(spark, sf001, "page_views")
    drop, out, ck = tmp_path / "drop", str(tmp_path / "out"), str(tmp_path / "ck")
    views.limit(100).coalesce(1).write.parquet(str(tmp_path / "a"))
    views.limit(50).coalesce(1).write.parquet(str(tmp_path / "b"))
    drop.mkdir()
    first = [f for f in os.listdir(tmp_path / "a") if f.endswith(".parquet")][0]
    target = drop / "piece.parquet"
    os.link(tmp_path / "a" / first, target)
    from quarry.sources.tables import SCHEMAS

    assert streams.ingest_files(spark, str(drop), out, ck, SCHEMAS["page_views"]).count() == 100
    # The same file name now holds other rows: it was taken already, so it is not read again.
    target.unlink()
    other = [f for f in os.listdir(tmp_path / "b") if f.endswith(".parquet")][0]
    os.link(tmp_path / "b" / other, target)
    os.utime(target, None)
    assert streams.ingest_files(spark, str(drop), out, ck, SCHEMAS["page_views"]).count() == 100


def test_windowed_counts_take_late_rows_after_restart(spark, tmp_path):
    import datetime as dt

    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    t = dt.datetime(2026, 3, 2, 13, 0, 0)
    # Made-up messages: the second delivery holds a row five hours older than the first.
    _stage(spark, [("user-actions", 0, 0, "u", "a b", t)], src, "one")
    streams.windowed_word_count(spark, folder_stream(spark, src, MSG), out, ck)
    _stage(spark, [("user-actions", 0, 1, "u", "a", t - dt.timedelta(hours=5))], src, "two")
    got = streams.windowed_word_count(spark, folder_stream(spark, src, MSG), out, ck)
    rows = {(r.window_start.strftime("%d %H"), r.word): r["count"] for r in got.collect()}
    # 13:00 falls in the windows starting 06:00 and 12:00; 08:00 in those starting 00:00 and 06:00.
    assert rows == {("02 06", "a"): 2, ("02 12", "a"): 1, ("02 06", "b"): 1, ("02 12", "b"): 1, ("02 00", "a"): 1}


def test_batch_counts_reset_per_staged_file(spark, tmp_path):
    import datetime as dt

    src = tmp_path / "queue"
    t = dt.datetime(2026, 3, 1, 0, 0, 0)
    # Made-up deliveries: three files of messages "v0".."v9" repeated, one file per trigger.
    for n in range(3):
        rows = [("user-actions", 0, n * 300 + x, "u", f"v{x % 10}", t) for x in range(300)]
        spark.createDataFrame(rows, MSG).coalesce(1).write.parquet(str(src / f"part{n}"))
    stage = tmp_path / "flat"
    stage.mkdir()
    for n in range(3):
        f = [p for p in os.listdir(src / f"part{n}") if p.endswith(".parquet")][0]
        os.link(src / f"part{n}" / f, stage / f"batch-{n}.parquet")
        os.utime(stage / f"batch-{n}.parquet", (1_000_000 + n, 1_000_000 + n))
    got = streams.batch_word_count(spark, folder_stream(spark, str(stage), MSG, max_files_per_trigger=1),
                                   str(tmp_path / "o"), str(tmp_path / "c"))
    per_batch = {}
    for r in got.collect():
        per_batch.setdefault(r.batch, {})[r.word] = r["count"]
    assert len(per_batch) == 3
    assert all(counts == {f"v{x}": 30 for x in range(10)} for counts in per_batch.values())


def test_copies_are_left_out_after_a_restart(spark, tmp_path):
    import datetime as dt

    t = dt.datetime(2026, 3, 1, 12, 0, 0)
    # Made-up messages in two deliveries: copies within and across them, and equal contents at another place.
    first = [("a", 0, 1, "k", "v", t), ("a", 0, 1, "k", "v", t), ("a", 0, 2, None, None, t)]
    second = [("a", 0, 1, "k", "v", t), ("a", 1, 1, "k", "v", t), ("b", 0, 2, None, None, t - dt.timedelta(days=400))]
    src, folder = str(tmp_path / "src"), str(tmp_path / "once")
    _stage(spark, first, src, "one")
    streams.deliver_once(spark, folder_stream(spark, src, MSG), folder)
    _stage(spark, second, src, "two")
    delivered, copies = streams.deliver_once(spark, folder_stream(spark, src, MSG), folder)
    assert sorted((r.topic, r.partition, r.offset) for r in delivered.collect()) == [("a", 0, 1), ("a", 0, 2), ("a", 1, 1), ("b", 0, 2)]
    assert copies.first().copies == 2


def test_queue_hands_out_one_date_per_batch(spark, tmp_path):
    # Made-up views of three dates, each in several files, and a fourth date that comes later.
    def views(dates):
        return spark.createDataFrame([(d, p) for d in dates for p in ("12", "2", "", None, "x")], "date string, province_id string").repartition(7)

    folder = str(tmp_path)
    streams.queue_counts(spark, views(["b", "a", "c"]), folder)
    found = streams.queue_counts(spark, views(["b", "a", "c", "d"]), folder)
    assert {tuple(r) for r in found.collect()} == {(n, d, digit, v) for n, d in enumerate("abcd", 1) for digit, v in ((2, 2), (None, 3))}
    assert {r.batch_id + 1: r.batch for r in spark.read.parquet(f"{folder}/out").select("batch_id", "batch").distinct().collect()} == {1: 1, 2: 2, 3: 3, 4: 4}
