"""Distribute the library to the executors' Python workers, regardless of where it is installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from latemile.sources.files import Location
from latemile.sources.scratch import scratch_folder

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors once per application. No-op if supplied via `--py-files`."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = f"{scratch_folder(spark).path}/{package_dir.name}-modules.zip"
        Location(spark, zip_path).create(buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)
