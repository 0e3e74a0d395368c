"""Utilities for running Python code on executors."""

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from cabtrail.session import overriding


def shipped(function: Callable) -> Callable:
    """Pickle this package by value, so executors can run ``function`` without installing it."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])
    return function


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python workers to about 4 MB.

    Each batch has several off-heap copies, in JVM buffers and in the worker, and by default a batch
    of whole documents takes tens of megabytes. A row is never split across batches.
    """
    with overriding(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}):
        yield


class WorkerSingleton:
    """An object that is built lazily once per Python worker and reused across tasks.

    The arguments are broadcast, so they must be plain values of a bounded size. A replacement
    worker rebuilds the object, so its state may serve only as a cache and must not affect results.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        state = self._slot.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]
