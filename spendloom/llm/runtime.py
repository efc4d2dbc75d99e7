"""Helpers for running NumPy code as Arrow UDFs over size-bounded blocks of a column."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spendloom.llm.arrays import iter_blocks
from spendloom.session import configure_session
from spendloom.sources.files import Folder
from spendloom.sources.scratch import new_scratch_path

BLOCK_SIZE = 2 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE.name}-modules.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Ship this package to the session's Python workers and default to small Arrow batches."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")
    with _SHIP_PACKAGE_LOCK:
        already_shipped = any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        )
        if _PACKAGE.is_dir() and not already_shipped:
            folder = Folder(spark, new_scratch_path(spark, "modules"))
            folder.create_bytes(_ARCHIVE_NAME, _zip_package())
            spark.sparkContext.addPyFile(folder / _ARCHIVE_NAME)
    return configure_session(spark)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def sanitized_text(col_name: str) -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(col_name), F.lit(""))


def block_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_size: int = BLOCK_SIZE,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to blocks of a string or array column.

    The function is broadcast along with any model it is bound to, so it is deserialised once per
    worker rather than once per task. Every model's size is bounded by its configuration.
    """
    broadcast_func = prepare_session(spark).sparkContext.broadcast(func)

    @F.arrow_udf(return_type)
    def apply_in_blocks(batch: pa.Array) -> pa.Array:
        batch = (
            batch.cast(pa.string()) if pa.types.is_large_string(batch.type) else batch
        )
        results = pa.concat_arrays(
            [broadcast_func.value(block) for block in iter_blocks(batch, block_size)]
        )
        # Workers are reused across tasks and would otherwise hold their peak memory while idle.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        return results

    return apply_in_blocks
