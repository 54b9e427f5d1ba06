"""Score documents with table-backed models of any size.

Models are never broadcast. Instead, documents are hash-partitioned into blocks of bounded size.
Each block emits the distinct keys its texts require, a join fetches only the matching model rows,
and the block is scored against them. Each key is requested once per block regardless of its
frequency, which avoids hot keys. The texts are shuffled only once across all models.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starkeep.llm.texts import Columns, arrow_schema, iter_chunks, select_id_and_text
from starkeep.operators.groups import union_all
from starkeep.session import shuffle_partitions

_BLOCK_BYTES = 16 << 20
_MIN_BLOCK_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 20
_COUNT_BATCH_SIZE = 1 << 20


class Model(Protocol):
    table: DataFrame
    """Lookup table with one row per bigint `key`."""

    schema: str
    """DDL schema of the columns that the model outputs for each document."""

    def needs(self) -> Callable[[Iterable[pa.Array]], np.ndarray]:
        """Return a function that extracts the distinct lookup keys from a block's text chunks."""

    def scorer(self) -> Callable[[pa.Table], Callable[[pa.Array], Columns]]:
        """Return a factory that builds a chunk-scoring function from the fetched model rows."""


def score_documents(docs: DataFrame, *models: Model) -> DataFrame:
    """Score each document, returning `doc_id` and the output columns of every model."""
    docs = select_id_and_text(docs)
    total_bytes = docs.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    parallelism = min(
        shuffle_partitions(docs.sparkSession), total_bytes // _MIN_BLOCK_BYTES
    )
    num_blocks = max(math.ceil(total_bytes / _BLOCK_BYTES), parallelism)

    def group_by_block() -> GroupedData:
        """Build the same shuffle on every call, with the fresh aliases each cogroup side needs."""
        blocks_df = docs.select(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks)), "*"
        )
        return blocks_df.toDF("block", "doc_id", "text").groupBy("block")

    lookup_df = union_all(
        group_by_block()
        .applyInArrow(_make_key_requester(model.needs()), "block long, key long")
        .join(model.table, "key")
        .withColumn("model", F.lit(i))
        for i, model in enumerate(models)
    )
    schema = ", ".join(["doc_id long", *(model.schema for model in models)])
    output_schema = arrow_schema(schema)
    factories = [model.scorer() for model in models]

    def score_block(block: pa.Table, model_rows: pa.Table) -> pa.Table:
        model_idx = model_rows["model"].to_numpy()
        scorers = [
            factory(model_rows.filter(model_idx == i))
            for i, factory in enumerate(factories)
        ]
        scored_batches = []
        for chunk in iter_chunks(block.to_batches(), _CHUNK_BYTES):
            columns = {"doc_id": chunk["doc_id"]}
            for scorer in scorers:
                columns |= scorer(chunk["text"])
            scored_batches.append(pa.RecordBatch.from_pydict(columns, output_schema))
        return pa.Table.from_batches(scored_batches, output_schema)

    return (
        group_by_block()
        .cogroup(lookup_df.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


def count_keys(
    docs: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return each `key` and its `count` across all texts, using map-side pre-aggregation."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_counts = []
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            chunk_counts.append(
                np.unique(extract_keys(chunk["text"]), return_counts=True)
            )
            if sum(len(keys) for keys, _ in chunk_counts) > _COUNT_BATCH_SIZE:
                yield _added(chunk_counts)
                chunk_counts = []
        if chunk_counts:
            yield _added(chunk_counts)

    partial_counts_df = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(count_partition, "key long, count long")
    )
    return partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))


def distinct(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Return the distinct bigint values across all arrays."""
    return (
        pa.chunked_array([pa.array(array).unique() for array in arrays])
        .unique()
        .to_numpy()
    )


def _added(chunk_counts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    keys, counts = map(np.concatenate, zip(*chunk_counts))
    encoded_keys = pa.array(keys).dictionary_encode()
    totals = np.bincount(encoded_keys.indices.to_numpy(), counts).astype(np.int64)
    return pa.record_batch({"key": encoded_keys.dictionary, "count": totals})


def _make_key_requester(
    extract_keys: Callable[[Iterable[pa.Array]], np.ndarray],
) -> Callable[[pa.Table], pa.Table]:
    def request_keys(block: pa.Table) -> pa.Table:
        keys = extract_keys(
            chunk["text"] for chunk in iter_chunks(block.to_batches(), _CHUNK_BYTES)
        )
        return pa.table({"block": pa.repeat(block["block"][0], len(keys)), "key": keys})

    return request_keys
