from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from latemile.sources import scratch
from tests.support import session_settings


@pytest.fixture
def no_broadcasts(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Force the code paths for lookup tables that are too large to broadcast."""
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr("latemile.operators.hot_groups.MAX_HOT_GROUPS", 5)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
