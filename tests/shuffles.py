"""Helpers for collecting an action's shuffle metrics from the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from tablesync.storage.scratch import scratch_folder


def _collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run `action` with a dedicated event log and return its task metrics. Session-wide logging would slow other tests."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_dir = Path(scratch_folder(spark, "events"))
    log_dir.mkdir(parents=True)
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "log").read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def measure_shuffle_write_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Return the total shuffle bytes written by all tasks of `action`."""
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in _collect_task_metrics(spark, action)
    )


def measure_max_task_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Return the maximum number of shuffle records read by any single task of `action`."""
    return max(
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in _collect_task_metrics(spark, action)
    )
