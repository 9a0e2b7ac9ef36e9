"""Reading the service's tables, in batch or as streams, with fixed schemas."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from surgeplane.schemas import TABLES
from surgeplane.session import run_dir, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its fixed schema.

    Parquet projection and filter pushdown still apply: later ``select`` and
    ``filter`` calls narrow what is read.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def _path(spark: SparkSession, path: str):
    """A path and its file system, whatever store it is in."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    jpath, fs = _path(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Makes a folder if there is none, so that a stream can start on it
    before its first file arrives."""
    jpath, fs = _path(spark, path)
    fs.mkdirs(jpath)
    return path


def stream_folder(spark: SparkSession, path: str, schema: StructType, options: dict[str, str] | None = None) -> DataFrame:
    """Streams a parquet folder: what is there and what is added later.

    By default a file stream ignores files that are a week older than the
    newest one it has seen; here every file counts, however old.  ``options``
    are those of the file source; ``maxFilesPerTrigger`` and
    ``maxBytesPerTrigger`` split a large backlog into several micro-batches.
    """
    return spark.readStream.schema(schema).options(**{"maxFileAge": "36500d", **(options or {})}).parquet(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """Streaming read of one table with its fixed schema.

    A table stored as a folder is streamed as that folder, so files added
    later arrive in later micro-batches.  A table stored as a single file is
    streamed from its parent folder with a file-name filter.
    """
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return stream_folder(spark, path, TABLES[name], options)
    return stream_folder(spark, tables_dir, TABLES[name], {"pathGlobFilter": f"{name}.parquet", **(options or {})})


def stored(df: DataFrame, job: str) -> DataFrame:
    """Writes rows that several steps use to a fresh folder in the shared work
    folder and reads them back, so that no step computes them again."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


RUN_ID = "run_id"


def append_run(df: DataFrame, table_dir: str, partition_by: tuple[str, ...] = ()) -> str:
    """Appends rows to a table, tagged with a new run id, and returns it.

    Each file holds one run, so reading one run back skips the others'
    files by their parquet statistics."""
    run_id = uuid.uuid4().hex
    writer = df.withColumn(RUN_ID, F.lit(run_id)).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_dir)
    return run_id


def read_run(spark: SparkSession, table_dir: str, run_id: str, schema: StructType) -> DataFrame:
    """The rows one run appended to a table, with the columns of ``schema``.
    A run that wrote nothing has no rows."""
    tagged = StructType([*schema.fields, StructField(RUN_ID, StringType())])
    return spark.read.schema(tagged).parquet(table_dir).where(F.col(RUN_ID) == F.lit(run_id)).drop(RUN_ID)
