"""Distribute this package to the executors so that their Python workers can import it."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from taplake.sources.filesystem import FileSystem
from taplake.sources.scratch import temporary_path

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the executors, once per application.

    This is a no-op if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        path = f"{temporary_path(spark, _PACKAGE_DIR.name)}.zip"
        FileSystem(spark, path).write_bytes(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)
