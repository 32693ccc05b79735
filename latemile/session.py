"""SparkSession configuration and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12

SETTINGS = {
    # Joins are structured so that AQE can split partitions skewed by a hot seller, product, customer or order key.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions, Spark would otherwise report only average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Jobs run many small plans. Avoid the overhead of capturing a Python call site for each column expression
    # and of recompiling identical generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    app_name: str = "latemile", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and `spark.checkpoint.dir` are left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def background(
    spark: SparkSession, at_most: int = MAX_CONCURRENT_ACTIONS
) -> Iterator[Callable[..., Future]]:
    """Yield `submit(action, *args)`, which runs a Spark action in a thread pool. Wait for all actions on exit.

    Actions inherit the caller's job group, tags and scratch scope, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers=at_most) as pool:

        def submit(action: Callable, *args: object) -> Future:
            return pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), *args
            )

        yield submit


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_most: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run a Spark action for each item concurrently, so that straggler tasks do not leave the cluster idle."""
    with background(spark, at_most) as submit:
        futures = [submit(action, item) for item in items]
    return [future.result() for future in futures]
