"""Binary key/value files: Hadoop sequence files, Hadoop output formats and pickled rows.

These formats hold (key, value) records, not typed columns, so they go
through the RDD API; each task writes or reads its own files in parallel.
Pickled files are for trusted data only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT = "org.apache.hadoop.io.Text"
# These files hold text only.  Null is written as this mark, and text that begins with a backslash gets one more.
NULL_MARK = "\\N"


def _encoded(name: str) -> Column:
    c = F.col(name)
    return F.when(c.isNull(), NULL_MARK).when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c).alias(name)


def _decoded(name: str) -> Column:
    c = F.col(name)
    return F.when(c == NULL_MARK, None).when(c.startswith("\\\\"), F.substr(c, F.lit(2))).otherwise(c).alias(name)


def write_sequence(df: DataFrame, key: str, value: str, path: str, codec: str | None = None) -> None:
    """(key, value) text pairs as a Hadoop sequence file; nulls are marked and come back with :func:`read_sequence`."""
    pairs = df.select(_encoded(key), _encoded(value)).rdd.map(lambda r: (r[0], r[1]))
    pairs.saveAsSequenceFile(path, compressionCodecClass=codec)


def read_sequence(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """A sequence file of text pairs as a two-column DataFrame."""
    pairs = spark.sparkContext.sequenceFile(path, TEXT, TEXT).toDF(f"{key} string, {value} string")
    return pairs.select(_decoded(key), _decoded(value))


def write_hadoop_text(df: DataFrame, key: str, value: str, path: str) -> None:
    """(key, value) pairs through Hadoop's new-API text output format: one ``key<TAB>value`` line each."""
    pairs = df.select(_encoded(key), _encoded(value)).rdd.map(lambda r: (r[0], r[1]))
    pairs.saveAsNewAPIHadoopFile(path, "org.apache.hadoop.mapreduce.lib.output.TextOutputFormat", TEXT, TEXT)


def read_hadoop_key_values(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Lines split at the first tab into key and value, through Hadoop's key-value input format."""
    rdd = spark.sparkContext.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.KeyValueTextInputFormat", TEXT, TEXT
    )
    return rdd.toDF(f"{key} string, {value} string").select(_decoded(key), _decoded(value))


def write_pickled(df: DataFrame, path: str) -> None:
    """Rows as pickled Python tuples (readable only by Python, and only from trusted sources)."""
    df.rdd.map(tuple).saveAsPickleFile(path)


def read_pickled(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.sparkContext.pickleFile(path).toDF(schema)
