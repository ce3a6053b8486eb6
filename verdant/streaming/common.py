"""Stream sources, sink locations and run helpers."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from verdant.sources.storage import work_root
from verdant.sources.tables import declared_schema, table_path


def stream_table(spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table folder as a stream of its Parquet files.

    A table stored as a single file is streamed from its folder with a file
    name filter, since a file stream source needs a directory.
    """
    path = table_path(root, table)
    reader = spark.readStream.schema(declared_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet"):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)
    return reader.parquet(path)


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for a job's sink and checkpoint, one per source.

    The same source always maps to the same folder, so a rerun resumes from
    its checkpoint instead of starting over.
    """
    tag = hashlib.sha1(source.encode()).hexdigest()[:16]
    return f"{work_root(spark)}/streams/{job}/{tag}"


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` run to finish and surface its failure, if any."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {err}")


def batch_writer(path: str, partition_by: list[str] | None = None):
    """``foreachBatch`` function writing each micro-batch to ``path/batch_id=N``.

    A replayed batch overwrites its own directory, so the sink holds every
    batch exactly once.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{path}/batch_id={batch_id}")
    return write
