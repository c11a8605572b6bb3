"""Publish a finished folder under a name that nobody else has taken."""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def publish(spark: SparkSession, finished: str, name: str) -> bool:
    """Rename the folder ``finished`` to ``name``; return False, changing nothing, if that exists.

    Readers see all of the folder or none of it, and of several jobs that claim
    one name at once, one gets it.  Both hold on HDFS and on local or mounted
    disks; object stores without atomic renames need one writer at a time.
    """
    jvm = spark.sparkContext._jvm
    source, target = (jvm.org.apache.hadoop.fs.Path(path) for path in (finished, name))
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(target.getParent())
    if files.getScheme() == "file":
        # Hadoop copies a local folder into one that appears under the new name meanwhile.
        try:
            os.rename(source.toUri().getPath(), target.toUri().getPath())
        except OSError:
            if files.exists(target):
                return False
            raise
        return True
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    overwrite_nothing = spark.sparkContext._gateway.new_array(
        getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(files.makeQualified(source), files.makeQualified(target), overwrite_nothing)
    except Py4JJavaError:
        if files.exists(target):
            return False
        raise
    return True
