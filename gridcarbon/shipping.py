"""Distribute this package to executors for jobs whose tasks run its Python code."""

import io
from pathlib import Path
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from gridcarbon.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"
_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Add the package to the executors' Python path, once per application.

    Skipped if the package was imported from an archive, as `--py-files` already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        folder = create_scratch_folder(spark, "package")
        folder.create_file(_ARCHIVE_NAME, _zip_sources())
        sc.addPyFile(f"{folder.uri}/{_ARCHIVE_NAME}")
        _shipped_app_ids.add(sc.applicationId)


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
        for source_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source_path, source_path.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
