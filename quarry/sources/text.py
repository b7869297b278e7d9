"""Text inputs: line numbers, delimited files with quarantine, JSON lines and documents, LIBSVM.

Every reader takes a declared schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.session import cut_lineage


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their file and 1-based line number.

    Spark reads a file in splits, each split in order.  A line's number is the
    number of lines in earlier splits of its file plus its position in its
    own split; the per-split counts form a table with one row per split, so
    the numbering is a distributed prefix sum, never a sequential pass.  The
    files are read twice and nothing is copied.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
    )
    splits = raw.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos"))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("file", "block", "first_pos", F.coalesce(before, F.lit(0)).alias("offset"))
    return raw.join(offsets, ["file", "block"]).select(
        "file", (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).alias("line_no"), "line"
    )


def _typed_fields(lines: DataFrame, schema: StructType, sep: str) -> DataFrame:
    """``lines`` with the typed fields of each ``line`` and ``_bad``, whether the line does not fit the schema."""
    parts = F.split(F.col("line"), sep if sep not in r".^$|?*+()[]{}\\" else "\\" + sep, -1)
    fields = []
    bad = F.size(parts) != len(schema.fields)
    for i, f in enumerate(schema.fields):
        raw = F.trim(F.get(parts, i))
        text = F.when(F.length(raw) > 0, raw)
        typed = text.try_cast(f.dataType)
        fields.append(typed.alias(f.name))
        bad = bad | (text.isNotNull() & typed.isNull())
    return lines.select("*", F.coalesce(bad, F.lit(True)).alias("_bad"), *fields)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined lines of the delimited files under ``path``.

    Fields are trimmed of surrounding spaces; an empty field is NULL.  A line
    with the wrong number of fields, or with a non-empty field that does not
    convert to its declared type, goes to the quarantine with its file and
    line number instead of the output.  Only the quarantine needs line
    numbers, so good rows come from a plain scan.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    good = _typed_fields(lines, schema, sep).where(~F.col("_bad")).select(*schema.names)
    quarantine = _typed_fields(numbered_lines(spark, path), schema, sep).where("_bad").select("file", "line_no", "line")
    return good, quarantine


CORRUPT = "_corrupt_record"


def read_json(spark: SparkSession, path: str, schema: StructType, multiline: bool = False) -> tuple[DataFrame, DataFrame]:
    """JSON objects read with a declared schema; malformed records are kept aside, not dropped.

    Single-line mode reads one object per line, blank lines aside; multi-line
    mode reads files that hold one object or an array of objects spread over
    many lines, and keeps what it read in a checkpoint.
    """
    full = StructType(schema.fields + [StructField(CORRUPT, StringType(), True)])
    if not multiline:
        options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
        lines = spark.read.text(path).where(F.trim("value") != "")
        parsed = lines.select("value", F.from_json("value", full, options).alias("r"))
        fits = F.col("r").isNotNull() & F.col(f"r.{CORRUPT}").isNull()
        return parsed.where(fits).select("r.*").drop(CORRUPT), parsed.where(~fits).select(F.col("value").alias(CORRUPT))
    df = (
        spark.read.schema(full)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("multiLine", "true")
        .json(path)
    )
    df = cut_lineage(df)
    good = df.where(F.col(CORRUPT).isNull()).select(*[f.name for f in schema.fields])
    bad = df.where(F.col(CORRUPT).isNotNull()).select(CORRUPT)
    return good, bad


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Labeled sparse points as (label, dense feature array); omitted features are 0."""
    df = spark.read.format("libsvm").option("numFeatures", num_features).load(path)
    return df.select(F.col("label").cast("double"), vector_to_array("features").alias("features"))
