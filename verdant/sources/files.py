"""Names of files, and small files that only one writer can create, through Spark's file systems."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    target, files = _located(spark, folder)
    return [status.getPath().getName() for status in files.listStatus(target)] if files.exists(target) else []


def put_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` holding ``text``; false if it exists already.

    The text is written aside first and then moved into place in one step, so
    of several writers one succeeds, and nobody reads half a file.  The store must
    refuse to move a file onto another one, as HDFS and local disks do.
    """
    jvm = spark.sparkContext._jvm
    target, files = _located(spark, path)
    aside = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{uuid.uuid4().hex}")
    out = files.create(aside, False)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if files.getUri().getScheme() != "file":
            return files.rename(aside, target)
        link = [jvm.java.io.File(p.toUri().getPath()).toPath() for p in (target, aside)]
        jvm.java.nio.file.Files.createLink(*link)
        return True
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        return False
    finally:
        files.delete(aside, False)
