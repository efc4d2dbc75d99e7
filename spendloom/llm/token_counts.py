"""Compute document lengths from flat token files that have separators but no index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.llm.runtime import prepare_session
from spendloom.llm.scans import locate
from spendloom.sources.scratch import materialize

_BLOCKS_PER_TASK = 32


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 2**22,
) -> DataFrame:
    """Return one row per document in the files under `path`, listed recursively.

    The files are read as one token stream in path order. A document ends with the `separator` id
    and may span any number of blocks and files. The output columns are `ordinal` and `start` (the
    number of preceding documents and tokens), `n_tokens` (including the separator), `file` (where
    the document ends), `ordinal_in_file`, and `terminated` (false only for trailing tokens after
    the final separator). Two consecutive separators produce a one-token document. Empty files and
    an empty directory produce no rows; a file that ends mid-token raises an error.

    Tasks read blocks of `block_tokens` independently and emit their separator positions. A prefix
    scan over the blocks then resolves the start offset of each block's first document. The files
    must be on a filesystem supported by `scans.locate`.
    """
    blocks = materialize(
        _scan_blocks(prepare_session(spark), path, separator, dtype, block_tokens)
    )
    return (
        blocks.select("file", "first", "ends")
        .join(_with_block_carry_over(blocks), ["file", "first"])
        .withColumn("n_ends", F.size("ends"))
        .withColumn("ends", F.expr("if(open_tail, array_append(ends, n_tokens), ends)"))
        .withColumn(
            "spans",
            F.expr(
                """transform(ends, (end, i) -> named_struct(
                    'start', if(i = 0, previous_end, base + ends[i - 1]), 'end', base + end))"""
            ),
        )
        .select("file", "before", "before_in_file", "n_ends", F.posexplode("spans"))
        .selectExpr(
            "before + pos AS ordinal",
            "col.start AS start",
            "col.end - col.start AS n_tokens",
            "file",
            "before_in_file + pos AS ordinal_in_file",
            "pos < n_ends AS terminated",
        )
    )


def _scan_blocks(
    spark: SparkSession, path: str, separator: int, dtype: str, block_tokens: int
) -> DataFrame:
    """Return (file, first, n_tokens, ends) per block.

    `ends` holds the block-relative offset just after each separator.
    """
    token_bytes = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    files = files.selectExpr("_metadata.file_path AS file", "length").filter(
        "length > 0"
    )
    truncated_file, n_blocks = files.selectExpr(
        f"min(if(length % {token_bytes} = 0, NULL, file))",
        f"ifnull(sum(ceil(length / {token_bytes * block_tokens})), 0)",
    ).first()
    if truncated_file:
        raise ValueError(
            f"{truncated_file} does not hold a whole number of {token_bytes}-byte tokens"
        )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_blocks // _BLOCKS_PER_TASK
    )
    return (
        files.selectExpr(
            "file",
            f"explode(sequence(0L, length DIV {token_bytes} - 1, {block_tokens}L))",
        )
        .repartition(n_partitions)
        .mapInArrow(
            lambda batches: _scan(batches, separator, np.dtype(dtype), block_tokens),
            "file string, first bigint, n_tokens bigint, ends array<bigint>",
        )
    )


def _scan(
    batches: Iterator[pa.RecordBatch],
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, block_start in zip(*batch.to_pydict().values()):
            filesystem, file_path = locate(file)
            with filesystem.open_input_file(file_path) as source:
                content = source.read_at(
                    block_tokens * dtype.itemsize, block_start * dtype.itemsize
                )
            tokens = np.frombuffer(content, dtype)
            ends = pa.array(
                [np.flatnonzero(tokens == separator) + 1], pa.list_(pa.int64())
            )
            yield pa.record_batch(
                {
                    "file": [file],
                    "first": [block_start],
                    "n_tokens": [len(tokens)],
                    "ends": ends,
                }
            )


def _with_block_carry_over(blocks: DataFrame) -> DataFrame:
    """Compute each block's token and document offsets with prefix scans within and across files.

    The cross-file scan has one row per file, so it is no larger than Spark's own file listing.
    """
    summaries = blocks.selectExpr(
        "file",
        "first",
        "n_tokens",
        "size(ends) AS n_ends",
        "first + array_max(ends) AS last_end",
    )
    file_window = Window.partitionBy(F.isnull("file")).orderBy("file")
    preceding_files = file_window.rowsBetween(Window.unboundedPreceding, -1)
    files = (
        summaries.groupBy("file")
        .agg(
            F.sum("n_tokens").alias("file_tokens"),
            F.sum("n_ends").alias("n_ends"),
            F.max("last_end").alias("last_end"),
        )
        .withColumn(
            "file_start", F.zeroifnull(F.sum("file_tokens").over(preceding_files))
        )
        .select(
            "file",
            "file_tokens",
            "file_start",
            F.zeroifnull(F.sum("n_ends").over(preceding_files)).alias("before_file"),
            F.max(F.expr("file_start + last_end"))
            .over(preceding_files)
            .alias("end_before_file"),
            F.lead("file").over(file_window).isNull().alias("last_file"),
        )
    )
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        summaries.withColumn(
            "before_in_file", F.zeroifnull(F.sum("n_ends").over(preceding_blocks))
        )
        .withColumn("end_in_file", F.max("last_end").over(preceding_blocks))
        .join(files, "file")
        .selectExpr(
            "file",
            "first",
            "n_tokens",
            "file_start + first AS base",
            "before_in_file",
            "before_file + before_in_file AS before",
            "coalesce(file_start + end_in_file, end_before_file, 0) AS previous_end",
            """last_file AND first + n_tokens = file_tokens
               AND last_end IS DISTINCT FROM file_tokens AS open_tail""",
        )
    )
