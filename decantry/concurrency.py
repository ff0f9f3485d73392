"""Submit independent Spark actions side by side, so that one's tail does not idle the cluster."""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Collection
) -> list:
    """Apply an action to a few items at the same time, and return the results in their order.

    The actions inherit the caller's job group and tags. The first failure in that order is raised
    once all actions have ended.
    """
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        # A wrapper holds one copy of the properties, in which Spark keeps the running query's id.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """The results of several different actions that run at the same time."""
    return map_concurrently(spark, lambda action: action(), actions)


def shared_property(compute: Callable[[Any], Any]) -> property:
    """A cached property that is computed once even if several threads ask for it."""
    slot = f"_{compute.__name__}"

    @functools.wraps(compute)
    def get(owner):
        state = vars(owner)
        with state.setdefault(f"{slot}_lock", threading.Lock()):
            if slot not in state:
                state[slot] = compute(owner)
        return state[slot]

    return property(get)
