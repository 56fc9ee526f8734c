"""Measure a workload's I/O volume from the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def measure_io_bytes(
    spark: SparkSession, log_dir: Path, workload: Callable[[], object]
) -> int:
    """Run `workload` and return its tasks' total shuffle write, disk spill and output bytes.

    The event log is written to `log_dir`, which must be empty.
    """
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    conf = spark_context.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        workload()
        spark_context.listenerBus().waitUntilEmpty()
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()

    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return sum(
        task_metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        + task_metrics["Disk Bytes Spilled"]
        + task_metrics["Output Metrics"]["Bytes Written"]
        for event in events
        if (task_metrics := event.get("Task Metrics"))
    )
