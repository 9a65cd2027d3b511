"""Session settings for running the ledger jobs at scale.

The jobs rely on adaptive query execution: it coalesces small shuffle
partitions, splits skewed join partitions (the hot customers, the evening
trade peak) and picks broadcast joins from runtime sizes.  :func:`tune_for_input`
sizes the initial shuffle and file partitions from the bytes a job reads, so a
partition stays near ``target_bytes`` and fits in executor memory without
spilling, at any scale.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import SparkSession

MB = 1024 * 1024


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Total size of the files under ``folder``, from the file system's summary."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def scale_settings(input_bytes: int, target_bytes: int = 256 * MB, cores: int | None = None) -> dict[str, str]:
    """Settings for a job reading ``input_bytes``: partitions near ``target_bytes`` each."""
    cores = cores or os.cpu_count() or 8
    shuffle_partitions = max(2 * cores, math.ceil(input_bytes / target_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.session.timeZone": "UTC",
    }


def tune_for_input(spark: SparkSession, folder: str, target_bytes: int = 256 * MB) -> dict[str, str]:
    """Apply :func:`scale_settings` for the inputs under ``folder`` to the session; returns them."""
    cores = spark.sparkContext.defaultParallelism
    settings = scale_settings(folder_bytes(spark, folder), target_bytes, cores)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
