"""Helpers for normalizing document columns and running NumPy code over bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starkeep.llm.arrays import lengths_to_offsets
from starkeep.session import add_package_to_worker_path

CHUNK_BYTES = 2 << 20
_BATCH_BYTES = 7_000_000
# Per-row overhead added to the text size, so that chunks of very short texts are also bounded.
_ROW_BYTES = 512

Columns = dict[str, Any]
"""Mapping of column names to equal-length NumPy or Arrow arrays."""


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable on Python workers and cap the Arrow batch size.

    Spark's default is 64 MB per batch, and each task buffers several times that amount off-heap.
    """
    add_package_to_worker_path(spark)
    if (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        > _BATCH_BYTES
    ):
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)


def text_or_empty() -> Column:
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, a non-null `text` and `extra_cols` to avoid column name collisions."""
    prepare_workers(docs.sparkSession)
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, text_or_empty().alias("text"), *extra_cols)


def row_struct() -> Column:
    """Pack all columns into the struct `row` so they cannot collide with a job's own columns."""
    return F.struct("*").alias("row")


def digest_of(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of `text`."""
    return F.unhex(F.sha2(text, 256))


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `limit` bytes of `text`.

    A row that exceeds the limit is yielded as its own chunk.
    """
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            end = max(
                start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
            )
            yield batch.slice(start, end - start)
            start = end
        # Workers are reused across jobs, and their allocators would otherwise retain peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk. Any `schema` columns it omits pass through from the input."""
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, limit):
            columns = dict(zip(chunk.column_names, chunk.columns)) | func(chunk)
            yield pa.RecordBatch.from_pydict(columns, output_schema)

    return df.mapInArrow(map_partition, schema)
