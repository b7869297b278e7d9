"""Stream sinks and runners.

* :func:`append_to_folder` uses Spark's file sink: its commit log in the
  checkpoint makes every batch land exactly once, across restarts.
* :func:`changelog` writes the rows of each micro-batch (new or updated
  aggregates) under ``batch_id=<n>``, overwriting that folder if a batch is
  replayed, so the log is idempotent by batch id.  :func:`latest` gives the
  final table: the newest row of every key.  With ``keys`` the stream folds its
  log every ``fold_every`` batches, so that readers never start from the first one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LOG = logging.getLogger(__name__)


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _finish(query: StreamingQuery) -> None:
    """Wait for the end; warn if rows came after the allowed lateness and so were not counted."""
    query.awaitTermination()
    late = sum(op.numRowsDroppedByWatermark for p in query.recentProgress for op in p.stateOperators)
    if late:
        LOG.warning("at least %d rows came later than allowed and were left out", late)


def append_to_folder(df: DataFrame, folder: str, checkpoint: str, available_now: bool = True,
                     processing_time: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Append every row of a stream to a folder of files, exactly once."""
    q = _start(df.writeStream.format(fmt).outputMode("append").option("path", folder), checkpoint, available_now,
               processing_time)
    if available_now:
        _finish(q)
    return q


def changelog(df: DataFrame, folder: str, checkpoint: str, mode: str = "update", available_now: bool = True,
              processing_time: str | None = None,
              transform: Callable[[DataFrame, int], DataFrame] | None = None, keys: list[str] | None = None,
              fold_every: int = 100) -> StreamingQuery:
    """Write each micro-batch's rows under ``folder/batch_id=<n>``, replacing a replayed batch.

    ``transform`` may reshape a batch (for per-batch logic) before it is written.
    ``keys`` name a row in the log; with them, every ``fold_every`` batches are folded.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        if keys and (batch_id + 1) % fold_every == 0:
            _fold(batch.sparkSession, folder, keys, batch_id)

    q = _start(df.writeStream.outputMode(mode).foreachBatch(write), checkpoint, available_now, processing_time)
    if available_now:
        _finish(q)
    return q


def read_changelog(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder)


def _last_fold(spark: SparkSession, folder: str) -> int | None:
    """The last batch that a finished fold covers."""
    try:
        return spark.read.schema("batch long").parquet(f"{folder}-folds").agg(F.max("batch")).first()[0]
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _fold(spark: SparkSession, folder: str, keys: list[str], batch_id: int) -> None:
    """Write the newest row of every key up to a batch beside the log, then record that it is complete.

    The log itself stays, so a reader that began before goes on undisturbed.
    """
    last = _last_fold(spark, folder)
    if last is not None and last >= batch_id:
        return  # a replayed batch, folded before
    values = [c for c in read_changelog(spark, folder).columns if c not in (*keys, "batch_id")]
    latest(spark, folder, keys, values).write.mode("overwrite").parquet(f"{folder}-folded/{batch_id}")
    spark.range(batch_id, batch_id + 1).toDF("batch").coalesce(1).write.mode("append").parquet(f"{folder}-folds")


def latest(spark: SparkSession, folder: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest logged row of every key (the row of the largest batch id)."""
    log, last = read_changelog(spark, folder), _last_fold(spark, folder)
    if last is not None:
        folded = spark.read.parquet(f"{folder}-folded/{last}").withColumn("batch_id", F.lit(last))
        log = log.where(F.col("batch_id") > last).unionByName(folded)
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])

