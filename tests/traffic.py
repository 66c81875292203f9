"""Collect shuffle write metrics from Spark's event log."""

import json
from collections import Counter
from contextlib import contextmanager

from tests.comparing import settings


@contextmanager
def shuffled(spark, log_dir):
    """Count the ``rows`` and ``bytes`` shuffled in this context, with auto-broadcast joins disabled."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    totals = Counter()
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            yield totals
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "events").read_bytes().splitlines():
        if (
            write_metrics := json.loads(line)
            .get("Task Metrics", {})
            .get("Shuffle Write Metrics")
        ):
            totals["rows"] += write_metrics["Shuffle Records Written"]
            totals["bytes"] += write_metrics["Shuffle Bytes Written"]
