"""Versioned snapshots in the shared work folder.

Parquet files cannot be updated in place, so every write produces a new
snapshot directory and readers pick a version explicitly.  All output goes
below the folder the cluster names in ``spark.checkpoint.dir`` (a shared,
fault-tolerant file system on a cluster), never below a machine-local temp
folder.  Only when the setting is absent on a local-mode session is a private
folder created and registered, which is what tests and laptops need.

Publishing adds one file to a small version log, in one step, so a failed or
half-written version is never visible and the previously published version
stays readable.  Of two runs that start from the same version only one can publish the next.
"""

from __future__ import annotations

import datetime as _dt
import json
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from verdant.sources.files import put_if_absent

_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for snapshots and checkpoints.

    Read from ``spark.checkpoint.dir``.  A local-mode session without the
    setting gets a fresh private folder, registered so later calls agree.
    """
    root = spark.conf.get(_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) visible to all executors")
        root = tempfile.mkdtemp(prefix="verdant-work-")
        spark.conf.set(_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_version_dir(spark: SparkSession, area: str, name: str) -> str:
    """A fresh, never reused directory ``<root>/<area>/<name>/v=<stamp>-<uuid>``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{work_root(spark)}/{area}/{name}/v={stamp}-{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, name: str, area: str = "tables",
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a fresh version directory of ``name`` and return its path."""
    path = new_version_dir(df.sparkSession, area, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_snapshot(df: DataFrame, name: str, area: str = "tables",
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new snapshot of table ``name`` and return it read back.

    Reading the written files back cuts the lineage: later steps and repeated
    actions reuse the stored rows instead of recomputing the plan, and a lost
    executor costs a re-read, not a recomputation.
    """
    return df.sparkSession.read.parquet(write_version(df, name, area, partition_by))


ROWS_PER_TASK = 250_000


def spread(stored: DataFrame, *keys: str | Column) -> DataFrame:
    """``stored`` dealt out by ``keys`` to as many tasks as it needs for about ``ROWS_PER_TASK`` rows each.

    Spark sizes tasks by their compressed bytes, which may hold very many short
    rows that fill a task's memory when they are sorted or grouped.  ``stored``
    should come from files, whose rows are counted without reading them.
    """
    return stored.repartition(stored.count() // ROWS_PER_TASK + 1, *keys)


class Outdated(RuntimeError):
    """Another run published a version first."""


LOG = "number bigint, version_dir string, published_at timestamp"


def published_versions(spark: SparkSession, dataset: str) -> list[str]:
    """All published version directories of ``dataset``, oldest first.

    Only a log that does not exist means that none was published; any other
    failure to read it is raised.
    """
    log = f"{work_root(spark)}/published/{dataset}"
    try:
        rows = spark.read.schema(LOG).json(log).orderBy("number").collect()  # one row per version
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [r["version_dir"] for r in rows]


def published_version(spark: SparkSession, dataset: str) -> str | None:
    """The most recently published version directory of ``dataset``, if any."""
    versions = published_versions(spark, dataset)
    return versions[-1] if versions else None


def publish_version(spark: SparkSession, dataset: str, version_dir: str, after: int | None = None) -> None:
    """Record ``version_dir`` as the current version of ``dataset``.

    ``after`` is the number of versions that this one was made from.  If another
    run has published one since, nothing is recorded and ``Outdated`` is raised.
    Every version has a file of its own, which only one run can create.
    """
    number = len(published_versions(spark, dataset)) if after is None else after
    while True:
        entry = {"number": number + 1, "version_dir": version_dir,
                 "published_at": _dt.datetime.now(_dt.timezone.utc).isoformat()}
        if put_if_absent(spark, f"{work_root(spark)}/published/{dataset}/{number + 1:012d}.json", json.dumps(entry)):
            return
        if after is not None:
            raise Outdated(f"{dataset} has more than {after} versions")
        number += 1


def update_dataset(spark: SparkSession, dataset: str, make: Callable[[list[str]], str | None]) -> list[str]:
    """Publish the version that ``make`` writes; return all version directories.

    ``make`` gets the directories of all versions so far and returns the new one,
    or none if there is nothing to change.  If another run publishes first, it is
    called again with that version among them, so no run's changes are lost and
    no number is given out twice.
    """
    while True:
        versions = published_versions(spark, dataset)
        version_dir = make(versions)
        if version_dir is None:
            return versions
        try:
            publish_version(spark, dataset, version_dir, after=len(versions))
            return [*versions, version_dir]
        except Outdated:
            continue
