"""Spark settings the sync jobs are designed for.

The jobs never change the settings of a session they are given; these helpers
are for whoever builds the session (a launcher, ``spark-submit --conf``, tests).

* AQE re-plans at stage boundaries: it coalesces small shuffle partitions,
  broadcasts join sides it measures under the threshold, and splits skewed
  partitions of sort-merge joins (a second line behind the explicit hot-key
  salting of the extract).
* Shuffle partitions are sized from the input so that a partition stays near
  ``target_partition_bytes`` (spillable, far below executor memory); AQE then
  coalesces what turns out smaller.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024


def recommended_settings(input_bytes: int, cores: int, target_partition_bytes: int = 128 * MB) -> dict[str, str]:
    """Settings for a run reading about ``input_bytes`` of Parquet on ``cores`` cores.

    Parquet expands several times once decoded and shuffled, so the partition
    count is taken from three times the input size, and never below one task
    per available core.
    """
    partitions = max(cores, math.ceil(3 * input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def session_builder(master: str, app_name: str, settings: dict[str, str]) -> SparkSession.Builder:
    """A builder with ``settings`` applied and the web UI off (batch jobs need no server)."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder
