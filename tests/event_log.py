"""Capture Spark's executed plans and metrics for a block of code from a temporary event log."""

import json
from contextlib import contextmanager
from dataclasses import dataclass, field


@dataclass
class JobMetrics:
    events: list = field(default_factory=list)

    def nodes(self):
        """Yield every physical plan node of every action, including adaptive (AQE) plan updates."""
        stack = [
            event["sparkPlanInfo"] for event in self.events if "sparkPlanInfo" in event
        ]
        while stack:
            node = stack.pop()
            stack += node["children"]
            yield node

    def operators(self):
        return {node["nodeName"].strip() for node in self.nodes()}

    def rows_shuffled(self):
        """Return the maximum number of shuffle records written by a single stage."""
        name = "internal.metrics.shuffle.write.recordsWritten"
        record_counts = (
            int(acc["Value"]) for acc in self._counters() if acc.get("Name") == name
        )
        return max(record_counts, default=0)

    def all_rows_shuffled(self):
        """Return the total number of shuffle records written across all stages."""
        name = "internal.metrics.shuffle.write.recordsWritten"
        return sum(
            int(acc["Value"]) for acc in self._counters() if acc.get("Name") == name
        )

    def rows_scanned(self, column):
        """Return the total output row count of all Parquet scans that read ``column``."""
        metric_ids = {
            metric["accumulatorId"]
            for node in self.nodes()
            if node["nodeName"].startswith("Scan parquet")
            and f"{column}#" in node["simpleString"]
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        }
        totals = {
            acc["ID"]: int(acc["Value"])
            for acc in self._counters()
            if acc["ID"] in metric_ids
        }
        return sum(totals.values())

    def _counters(self):
        stages = (
            e["Stage Info"]
            for e in self.events
            if e["Event"].endswith("StageCompleted")
        )
        return (acc for stage in stages for acc in stage["Accumulables"])


@contextmanager
def logged(spark, folder):
    """Yield a ``JobMetrics`` that is populated when the block exits."""
    folder.mkdir()
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = JobMetrics()
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "log").open() as log_file:
        metrics.events += map(json.loads, log_file)
