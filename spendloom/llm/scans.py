"""Block nested-loop scans that run a set of queries against a table without shuffling the table.

The table is written once to shared storage. Each task takes one block of queries, streams one
slice of the files and returns only its top matches. Compute is still O(queries * rows), which is
unavoidable, but each query is shuffled only once per slice.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.runtime import prepare_session
from spendloom.session import get_shuffle_partitions
from spendloom.sources.files import Folder
from spendloom.sources.scratch import materialize, materialize_as_parquet

SLICE_BYTES = 2**30

BlockSearch = Callable[[pa.Table, Iterator[pa.RecordBatch]], pa.Table]


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark file URI (local, HDFS, S3, GCS or Azure) to a PyArrow filesystem and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def dealt(rows: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Add a `block` column by hashing `id`, and return the result with the number of blocks.

    Hashing the id also distributes rows with identical values across blocks.
    """
    rows = materialize(rows)
    n_blocks = max(1, math.ceil(rows.count() / block_rows))
    return (
        rows.withColumn("block", F.expr(f"int(pmod(xxhash64(id), {n_blocks}))")),
        n_blocks,
    )


class ScannedTable:
    """A table written to a new directory for repeated scans in batches of `batch_rows`."""

    def __init__(self, rows: DataFrame, path: str, batch_rows: int):
        self._spark = prepare_session(rows.sparkSession)
        self._files = sorted(materialize_as_parquet(rows, path).inputFiles())
        self._size = Folder(self._spark, path).size("")
        self._batch_rows = batch_rows

    def scan(
        self,
        queries: DataFrame,
        block_queries: int,
        search_fn: BlockSearch,
        schema: str,
    ) -> DataFrame:
        """Apply `search_fn` to every (query block, table slice) pair and return all results.

        The slice count is chosen to use all cores and keep each slice within about `SLICE_BYTES`.
        """
        queries, n_blocks = dealt(queries, block_queries)
        target_slices = max(
            get_shuffle_partitions(self._spark) / n_blocks, self._size / SLICE_BYTES
        )
        n_slices = max(1, min(len(self._files), math.ceil(target_slices)))
        broadcast_files = self._spark.sparkContext.broadcast(self._files)
        batch_rows = self._batch_rows

        def scan_slice(key: tuple[pa.Scalar, ...], query_block: pa.Table) -> pa.Table:
            slice_files = broadcast_files.value[key[0].as_py() % n_slices :: n_slices]
            return search_fn(query_block, _read_batches(slice_files, batch_rows))

        first_task_id = F.col("block") * n_slices
        return (
            queries.withColumn(
                "task",
                F.explode(F.sequence(first_task_id, first_task_id + (n_slices - 1))),
            )
            .repartitionById(n_blocks * n_slices, "task")
            .groupBy("task")
            .applyInArrow(scan_slice, schema)
        )


def _read_batches(files: list[str], batch_rows: int) -> Iterator[pa.RecordBatch]:
    for filesystem, path in map(locate, files):
        with filesystem.open_input_file(path) as file:
            yield from pq.ParquetFile(file).iter_batches(batch_rows, use_threads=False)
