"""SparkSession helpers for the command line and local runs.

The library itself works with any session passed to it.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

APP_NAME = "termselect"


def create_local_session(
    cores: int | None = None, driver_memory: str = "4g"
) -> SparkSession:
    """Create a local-mode session sized for this machine."""
    cores = cores or os.cpu_count() or 1
    spark_conf = {
        "spark.driver.memory": driver_memory,
        # Tokenization allocates many short-lived objects. A fixed-size young generation and small
        # pages let the JVM reuse the same memory for them.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
        # Loading ICU's case tables takes seconds, and case folding is exact without them.
        "spark.sql.icu.caseMappings.enabled": False,
        # Recording a call site for every column expression doubles the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": False,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName(APP_NAME)
    spark = builder.config(map=spark_conf).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_or_create_session() -> SparkSession:
    """Return the active or ``spark-submit``-configured session, falling back to a local one."""
    if SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return create_local_session()
