"""Run independent Spark actions concurrently to improve executor utilization."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Condition
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

CONCURRENCY_SETTING = "spark.hazegrid.concurrentActions"


class ConcurrencyLimiter:
    """Application-wide concurrency limit for an operation, enforced across nested thread pools."""

    def __init__(self, config_key: str, default: int):
        self.setting = config_key
        self.default = default
        self._shares: list[float] = []
        self._changed = Condition()

    @contextmanager
    def slot(self, spark: SparkSession, share: float = 0.0) -> Iterator[None]:
        """Block until a slot is available and hold it for the duration of the ``with`` block.

        If a resource ``share`` is requested, also wait until that fraction is free or no other slot is held.
        """
        n_slots = max(int(spark.conf.get(self.setting, str(self.default))), 1)
        acquired = self._shares
        with self._changed:
            self._changed.wait_for(
                lambda: not acquired
                or (len(acquired) < n_slots and sum(acquired) + share <= 1)
            )
            acquired.append(share)
        try:
            yield
        finally:
            with self._changed:
                acquired.remove(share)
                self._changed.notify_all()


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run ``actions`` concurrently in the caller's job group and return their results under the same keys."""
    with ThreadPoolExecutor(int(spark.conf.get(CONCURRENCY_SETTING, "8"))) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for key, action in actions.items()
        }
        try:
            return {key: future.result() for key, future in futures.items()}
        finally:
            pool.shutdown(cancel_futures=True)
