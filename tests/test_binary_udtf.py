"""Binary key/value formats round-trip rows; the word-position table function matches the native form."""

import pytest
from pyspark.sql import functions as F

from oracle import data_dir, assert_same
from quarry.plans import files
from quarry.sources import binary
from quarry.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sequence_round_trip(spark, scale):
    root = data_dir(scale)
    assert_same(files.run_cell_values_sequence_file(spark, root), root, files.CELL_VALUES_SEQUENCE_FILE_SQL)


def test_sequence_file_keeps_nulls_and_backslashes(spark, tmp_path):
    rows = [("a", None), (None, "b"), (None, None), ("\\N", "\\"), ("", "\\\\N")]
    binary.write_sequence(spark.createDataFrame(rows, "k string, v string"), "k", "v", str(tmp_path / "seq"))
    back = binary.read_sequence(spark, str(tmp_path / "seq"), "k", "v")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_hadoop_text_and_pickle_round_trip(spark, sf001, tmp_path):
    emp = read_table(spark, sf001, "employees")
    pairs = emp.select(F.col("empno").cast("string").alias("key"), F.col("ename").alias("value"))
    binary.write_hadoop_text(pairs, "key", "value", str(tmp_path / "kv"))
    back = binary.read_hadoop_key_values(spark, str(tmp_path / "kv"))
    assert back.exceptAll(pairs).count() == 0 and pairs.exceptAll(back).count() == 0
    binary.write_pickled(emp, str(tmp_path / "pk"))
    again = binary.read_pickled(spark, str(tmp_path / "pk"), ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                                                       for f in emp.schema.fields))
    assert again.exceptAll(emp).count() == 0 and emp.exceptAll(again).count() == 0


def test_word_positions_udtf(spark, sf001):
    from quarry.functions.udtf import register_word_positions

    register_word_positions(spark)
    read_table(spark, sf001, "topic_messages").createOrReplaceTempView("msgs_udtf")
    got = spark.sql("SELECT m.offset, w.pos, w.word FROM msgs_udtf m, LATERAL word_positions(m.value) w")
    toks = F.filter(F.split("value", " ", -1), lambda t: t != "")
    expect = read_table(spark, sf001, "topic_messages").select("offset", F.posexplode(toks).alias("pos", "word"))
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0
