"""Capture Spark's event log for a block of code and extract execution metrics from it."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

_MAX_METADATA_LENGTH_CONF = "spark.sql.maxMetadataStringLength"


@contextmanager
def logged_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated with the block's Spark events when the block exits."""
    folder.mkdir()
    jvm, sc, events = spark._jvm, spark._jsc.sc(), []
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    spark.conf.set(_MAX_METADATA_LENGTH_CONF, "1000")
    try:
        yield events
    finally:
        spark.conf.unset(_MAX_METADATA_LENGTH_CONF)
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events += map(
        json.loads, (folder / "events").read_text(encoding="utf-8").split("\n")[:-1]
    )


def count_scanned_rows(events: list[dict]) -> Counter:
    """Count the rows read across all scans, keyed by file or folder name."""
    source_by_metric_id, row_counts = {}, Counter()
    nodes = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    for node in nodes:
        nodes += node["children"]
        for metric in node["metrics"]:
            if (
                "Location" in node["metadata"]
                and metric["name"] == "number of output rows"
            ):
                source_by_metric_id[metric["accumulatorId"]] = Path(
                    node["metadata"]["Location"].rstrip("]")
                ).name
    for event in events:
        if event["Event"] == "SparkListenerTaskEnd":
            for update in event["Task Info"]["Accumulables"]:
                if update["ID"] in source_by_metric_id:
                    row_counts[source_by_metric_id[update["ID"]]] += int(
                        update["Update"]
                    )
    return row_counts


def find_broadcasts_without_stats(events: list[dict]) -> list[str]:
    """Return scans that are broadcast with no intervening shuffle to provide size statistics."""

    def find_broadcast_scans(node: dict, is_broadcast: bool) -> Iterator[str]:
        if node["nodeName"].endswith("Exchange"):
            is_broadcast = node["nodeName"] == "BroadcastExchange"
        if is_broadcast and not node["children"]:
            yield node["simpleString"]
        for child in node["children"]:
            yield from find_broadcast_scans(child, is_broadcast)

    plans = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    return [scan for plan in plans for scan in find_broadcast_scans(plan, False)]


def max_broadcast_bytes(events: list[dict]) -> int:
    """Return the in-memory size of the largest broadcast table, in bytes."""
    metric_ids = set()
    nodes = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    for node in nodes:
        nodes += node["children"]
        if node["nodeName"] == "BroadcastExchange":
            metric_ids |= {
                metric["accumulatorId"]
                for metric in node["metrics"]
                if metric["name"] == "data size"
            }
    updates = [update for event in events for update in event.get("accumUpdates", ())]
    return max(
        (value for metric_id, value in updates if metric_id in metric_ids), default=0
    )


def count_shuffled_rows(events: list[dict], pattern: str) -> int:
    """Count the rows written by shuffles whose description matches the regex ``pattern``."""
    metric_ids = set()
    nodes = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    for node in nodes:
        nodes += node["children"]
        if node["nodeName"] == "Exchange" and re.search(pattern, node["simpleString"]):
            metrics = {
                metric["name"]: metric["accumulatorId"] for metric in node["metrics"]
            }
            metric_ids.add(metrics["shuffle records written"])
    tasks = [
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    updates = [update for task in tasks for update in task["Accumulables"]]
    return sum(
        int(update["Update"]) for update in updates if update["ID"] in metric_ids
    )
