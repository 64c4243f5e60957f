"""Distribute this package so that Python workers on the executors can import it."""

from __future__ import annotations

import functools
import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from visitodds.sources import files
from visitodds.sources.workspace import make_application_path

_PACKAGE_DIR = Path(__file__).resolve().parent.parent


def distribute_package(spark: SparkSession) -> None:
    """Send the package's code to the executors, once per application.

    This is a no-op if the package was loaded from an archive, as with ``spark-submit --py-files``.
    """
    if _PACKAGE_DIR.is_dir():
        _add_package_archive(spark.sparkContext.applicationId)


@functools.cache
def _add_package_archive(application_id: str) -> None:
    spark = SparkSession.active()
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    archive_path = f"{make_application_path(spark, f'code-{application_id}')}.zip"
    files.write_bytes(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, archive_path))
