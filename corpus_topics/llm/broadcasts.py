"""Broadcast objects from this package to executors that do not have it installed."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class CloudpickleWrapper:
    """Serializes a value with cloudpickle and unpickles to the unwrapped value.

    Spark serializes broadcasts with standard pickle, which stores classes by name only.
    """

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size together with its class definitions."""
    return spark.sparkContext.broadcast(CloudpickleWrapper(value))
