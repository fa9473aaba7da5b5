"""Distribution of the library to the executors' Python workers."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from barsmith.sources.files import Folder
from barsmith.sources.scratch import get_run_folder

_ARCHIVE_NAME = "barsmith-code.zip"
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # A package imported from an archive was already distributed through ``--py-files``.
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = get_run_folder(spark)
    Folder(spark, folder).publish_bytes(_ARCHIVE_NAME, buffer.getvalue())
    sc.addPyFile(f"{folder}/{_ARCHIVE_NAME}")
    _shipped_app_ids.add(sc.applicationId)
