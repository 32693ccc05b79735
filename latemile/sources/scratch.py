"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the optimizer
accurate size statistics for join planning. A job deletes its scratch tables after publishing its output, and
any remaining tables are deleted when the application exits.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import ParamSpec

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from latemile.sources.files import ManagedFolder
from latemile.sources.parquet import write_parquet

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 16 * 2**20

Arguments = ParamSpec("Arguments")
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="latemile-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Return a new, empty directory that is deleted when the application exits."""
    return ManagedFolder(
        spark, f"{checkpoint_folder(spark)}/latemile-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in a block or decorated job on exit. Results must not depend on them."""
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


class ScratchTable:
    """A DataFrame materialized as a temporary Parquet table.

    `frame` reads it back. `measured` holds the row count (`rows`) and any named aggregates passed as `metrics`.
    As a context manager, it is deleted on exit so that long-running jobs do not accumulate intermediate data.
    """

    def __init__(
        self, source: DataFrame, *metrics: Column, partition_by: Sequence[str] = ()
    ):
        spark = source.sparkSession
        self.folder = scratch_folder(spark)
        if scope := _scope.get():
            scope.push(self)
        self._path = f"{self.folder.path}/rows"
        self._schema = source.schema
        self.measured = write_parquet(
            source, self._path, *metrics, partition_by=partition_by
        )
        self.frame = self.read(spark)

    def __enter__(self) -> "ScratchTable":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.folder.remove()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self._schema).parquet(self._path)

    def is_small(self) -> bool:
        """Return whether the row count and size on disk are within the broadcast thresholds."""
        return (
            self.measured["rows"] <= MAX_BROADCAST_ROWS
            and self.folder.size() <= MAX_BROADCAST_BYTES
        )

    def for_join(self) -> DataFrame:
        """Return the DataFrame for the smaller side of a join, with a broadcast hint if it is small enough."""
        return broadcast(self.frame) if self.is_small() else self.frame


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to a scratch table and read it back."""
    return ScratchTable(frame).frame


def keeps_only_its_result(
    operator: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate an operator to materialize its small result and delete its large intermediate tables."""

    @wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(materialize, operator(*args, **kwargs))

    return wrapper


def as_lookup(frame: DataFrame) -> DataFrame:
    """Materialize an aggregate as a lookup table for a join on a potentially skewed key.

    Joined directly, an aggregate runs in the same stage as the join, so Spark neither knows its size nor handles
    skew. Once materialized, it is broadcast if small; otherwise adaptive query execution splits skewed partitions.
    """
    return ScratchTable(frame).for_join()


def prefilter_by_keys(frame: DataFrame, wanted: ScratchTable, key: str) -> DataFrame:
    """Filter `frame` to the keys in `wanted` with a broadcast semi join, to reduce downstream work.

    If `wanted` is too large to broadcast, return `frame` unfiltered to avoid an extra shuffle.
    """
    return (
        frame.join(broadcast(wanted.frame), key, "left_semi")
        if wanted.is_small()
        else frame
    )
