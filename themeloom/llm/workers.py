"""Prepare a session for the operators that run Python on the executors."""

import io
import uuid
import weakref
import zipfile
from importlib import resources

from pyspark import SparkContext
from pyspark.sql import SparkSession

from themeloom.scaling.runtime import shared_folder
from themeloom.sources.folders import AtomicDirectory

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PREPARED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to the executors, and cap Arrow batches at 4 MB unless the session sets a limit.

    The kernels need about 30 bytes of memory per byte of text, so Spark's default batch size would use too much.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 << 20))
    if spark.sparkContext not in _PREPARED_CONTEXTS:
        directory = AtomicDirectory(spark, shared_folder(spark))
        archive_name = f"themeloom-{uuid.uuid4().hex}.zip"
        directory.write_bytes(archive_name, _build_package_archive())
        spark.sparkContext.addPyFile(directory.path_of(archive_name))
        _PREPARED_CONTEXTS.add(spark.sparkContext)


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("themeloom", resources.files("themeloom"))]
        while pending:
            path, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{path}/{child.name}", child) for child in entry.iterdir()
                ]
            elif path.endswith((".py", ".sql")):
                archive.writestr(path, entry.read_bytes())
    return buffer.getvalue()
