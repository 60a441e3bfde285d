"""Distribute this library to the Python workers."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

import hearsay
from hearsay.plans.scratch import create_app_scratch_folder
from hearsay.sources.files import Folder

_ARCHIVE = "hearsay.zip"
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip this library and ship it to the executors once per application, so it need not be installed there."""
    with _shipping_lock:
        if any(name.endswith(f"/{_ARCHIVE}") for name in spark.sparkContext.listFiles):
            return
        package_dir = Path(hearsay.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        folder = Folder(spark, create_app_scratch_folder(spark, "code"))
        folder.create_bytes(_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/{_ARCHIVE}")
