"""Stream sources: table files and folders of files as streams, a replayable message-log source, and a queue of batches.

File streams remember every file they have taken in the checkpoint, so a
restart neither re-reads nor skips a file, and a file edited after it was
taken is not read again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition, SimpleDataSourceStreamReader

from quarry.sources.tables import SCHEMAS


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One table of a data folder read as a stream with the declared schema.

    A table stored as a folder of files is streamed file by file; a table
    stored as a single file is picked out of the data folder by name.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def folder_stream(spark: SparkSession, folder: str, schema: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a flat folder as a stream, with a declared schema (never inferred)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


# --- a replayable message-log source ------------------------------------------


class _Slice(InputPartition):
    def __init__(self, root: str, topic: str, partition: int, start: int, end: int, files: list[str]):
        self.root, self.topic, self.partition = root, topic, partition
        self.start, self.end, self.files = start, end, files


def _filesystem(root: str):
    """A pyarrow filesystem and base path for a local path or a URI (hdfs://, s3://, file:)."""
    import pyarrow.fs as pafs

    if "://" in root or root.startswith("file:"):
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), root


def _children(fs, path: str):
    import pyarrow.fs as pafs

    return sorted(fs.get_file_info(pafs.FileSelector(path, allow_not_found=True)), key=lambda i: i.path)


def _log_files(root: str) -> dict[tuple[str, int], list[str]]:
    """Parquet files of a log laid out as ``topic=<t>/partition=<p>/*.parquet`` (listing only)."""
    import pyarrow.fs as pafs

    fs, base = _filesystem(root)
    out: dict[tuple[str, int], list[str]] = {}
    for t in _children(fs, base):
        if t.type != pafs.FileType.Directory or not t.base_name.startswith("topic="):
            continue
        for p in _children(fs, t.path):
            if p.type != pafs.FileType.Directory or not p.base_name.startswith("partition="):
                continue
            files = [f.path for f in _children(fs, p.path) if f.base_name.endswith(".parquet")]
            out[(t.base_name[len("topic="):], int(p.base_name[len("partition="):]))] = files
    return out


def _end_offset(root: str, files: list[str]) -> int:
    """One past the largest offset, from the files' footer statistics, or the column itself where a file has none."""
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    fs, _ = _filesystem(root)
    top = -1
    for f in files:
        meta = pq.ParquetFile(f, filesystem=fs).metadata
        idx = meta.schema.to_arrow_schema().get_field_index("offset")
        for rg in range(meta.num_row_groups):
            stats = meta.row_group(rg).column(idx).statistics
            if stats is not None and stats.has_min_max:
                top = max(top, int(stats.max))
            else:
                own = pq.ParquetFile(f, filesystem=fs).read_row_group(rg, columns=["offset"]).column(0)
                top = max([top, *(int(x) for x in (pc.max(own).as_py(),) if x is not None)])
    return top + 1


class MessageLogReader(DataSourceStreamReader):
    """Serves a partitioned message log, every stored row once per file that holds it.

    Offsets are ``{"<topic>/<partition>": next_offset}``; the latest offset of
    a partition comes from its files' footer statistics.  Spark stores each
    batch's range in the checkpoint before running it, so a restarted query
    replays an unfinished batch exactly and continues after the last one.
    Files of the log are only ever added, with higher offsets.
    """

    def __init__(self, root: str):
        self.root = root

    def initialOffset(self) -> dict:
        return {f"{t}/{p}": 0 for (t, p) in _log_files(self.root)}

    def latestOffset(self) -> dict:
        files = _log_files(self.root)
        return {f"{t}/{p}": _end_offset(self.root, fl) for (t, p), fl in files.items()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        files = _log_files(self.root)
        out = []
        for key, stop in end.items():
            topic, part = key.rsplit("/", 1)
            begin = start.get(key, 0)
            if stop > begin:
                out += [_Slice(self.root, topic, int(part), begin, stop, [f]) for f in files.get((topic, int(part)), [])]
        return out

    def read(self, partition: _Slice) -> Iterator:
        """The slice's rows as Arrow record batches, one batch in memory at a time."""
        import pyarrow as pa
        import pyarrow.dataset as ds

        if not partition.files:
            return
        fs, _ = _filesystem(partition.root)
        data = ds.dataset(partition.files, format="parquet", filesystem=fs)
        flt = (ds.field("offset") >= partition.start) & (ds.field("offset") < partition.end)
        for batch in data.to_batches(columns=["offset", "key", "value", "timestamp"], filter=flt):
            ts = batch.column("timestamp")
            if ts.type.tz is None:
                # Instants stored without a zone are UTC.
                ts = ts.cast(pa.timestamp("us")).cast(pa.timestamp("us", tz="UTC"))
            n = batch.num_rows
            yield pa.record_batch({
                "topic": pa.array([partition.topic] * n, pa.string()),
                "partition": pa.array([partition.partition] * n, pa.int32()),
                "offset": batch.column("offset").cast(pa.int64()),
                "key": batch.column("key").cast(pa.string()),
                "value": batch.column("value").cast(pa.string()),
                "timestamp": ts.cast(pa.timestamp("us", tz="UTC")),
            })

    def commit(self, end: dict) -> None:
        return None


class MessageLogSource(DataSource):
    """``spark.readStream.format("message_log").option("path", root)``: a replayable message log."""

    @classmethod
    def name(cls) -> str:
        return "message_log"

    def schema(self) -> str:
        return SCHEMAS["topic_messages"]

    def streamReader(self, schema) -> DataSourceStreamReader:
        return MessageLogReader(self.options["path"])


def message_log_stream(spark: SparkSession, root: str) -> DataFrame:
    """Register the message-log source and open it as a stream."""
    spark.dataSource.register(MessageLogSource)
    return spark.readStream.format("message_log").option("path", root).load()


# --- a queue of batches --------------------------------------------------------


class BatchQueueReader(SimpleDataSourceStreamReader):
    """Hands out the names of a list one by one, each in a batch of its own; the offset is the number handed out."""

    def __init__(self, names: list[str]):
        self.names = names

    def initialOffset(self) -> dict:
        return {"taken": 0}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        end = {"taken": min(start["taken"] + 1, len(self.names))}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(i + 1, self.names[i]) for i in range(start["taken"], end["taken"])])


class BatchQueue(DataSource):
    """``format("batch_queue").option("names", <JSON list>)``: one name per micro-batch, in order."""

    @classmethod
    def name(cls) -> str:
        return "batch_queue"

    def schema(self) -> str:
        return "number INT, name STRING"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return BatchQueueReader(json.loads(self.options["names"]))


def queue_stream(spark: SparkSession, names: list[str]) -> DataFrame:
    """A stream of ``number`` (from 1) and ``name``, exactly one name per micro-batch.

    It says which part of a larger table a batch is about, and the batch's own query reads that part.  A restarted query
    may be given a longer list with the same beginning.  Run it with the default trigger until nothing is left.
    """
    spark.dataSource.register(BatchQueue)
    return spark.readStream.format("batch_queue").option("names", json.dumps(names)).load()
