"""Shuffle small fixed-size records in compressed packets.

A Spark row costs several times as much as one record, so each task batches a chunk's records into
one row per bucket. With millions of buckets, this would degrade to one record per row. In that case
records are shuffled in multiple hops, as in a radix sort: each hop resolves one more digit of the
bucket id. This bounds the number of packets per chunk regardless of the bucket count.
"""

import math
from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starkeep.llm.arrays import run_offsets
from starkeep.llm.texts import Columns

PACKET_SCHEMA = "address long, size long, records binary"
_MOST_ADDRESSES = 1 << 14
_RECORDS_PER_BATCH = 1 << 20


class Route(NamedTuple):
    """Shuffle plan for records of `dtype`. `spans` gives the buckets per address at each hop."""

    dtype: np.dtype
    spans: tuple[int, ...]

    @classmethod
    def to(cls, num_buckets: int, dtype: np.dtype) -> "Route":
        """Build the route with the fewest hops: one for up to 2^14 buckets, two for up to 2^28."""
        num_hops = next(
            hops for hops in count(1) if _MOST_ADDRESSES**hops >= num_buckets
        )
        radix = math.ceil(num_buckets ** (1 / num_hops))
        return cls(dtype, tuple(radix**hop for hop in reversed(range(num_hops))))

    def pack(self, records: np.ndarray, bucket_ids: np.ndarray) -> Columns:
        """Encode records into packets for the first hop."""
        return _encode_packets(records, bucket_ids, self.spans[0])

    def deliver(self, packets: DataFrame) -> GroupedData:
        """Shuffle packets through all hops and group them by destination bucket id."""
        for span, next_span in pairwise(self.spans):
            packets = _shuffle_packets(packets, self.dtype, span, next_span)
        return packets.groupBy("address")

    def unpack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Decode delivered packets, yielding records in batches of bounded size."""
        return _decode_packets(batches, self.dtype)


def _shuffle_packets(
    packets: DataFrame, dtype: np.dtype, span: int, next_span: int
) -> DataFrame:
    """Run one shuffle hop, salting each address with one value per bucket it covers to avoid skew.

    The salt (`lane`) is derived from the source partition id, so it is stable across task retries.
    """

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for decoded in _decode_packets(batches, _bucketed_dtype(dtype)):
            yield pa.record_batch(
                _encode_packets(decoded["record"], decoded["bucket"], next_span)
            )

    salted = packets.withColumn("lane", F.spark_partition_id() % span)
    return salted.groupBy("address", "lane").applyInArrow(repack, PACKET_SCHEMA)


def _bucketed_dtype(dtype: np.dtype) -> np.dtype:
    return np.dtype([("record", dtype), ("bucket", "<i8")])


def _encode_packets(records: np.ndarray, bucket_ids: np.ndarray, span: int) -> Columns:
    """Encode one packet per address, transposed into byte planes for much better compression."""
    if span > 1:
        records = np.rec.fromarrays(
            [records, bucket_ids], _bucketed_dtype(records.dtype)
        )
    address = bucket_ids // span
    order = np.argsort(address, kind="stable")
    bounds = run_offsets(address[order])
    rows = np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize)
    sorted_rows = rows.take(order, axis=0)
    codec = pa.Codec("zstd")
    payloads = (sorted_rows[start:end].T.tobytes() for start, end in pairwise(bounds))
    return {
        "address": address[order[bounds[:-1]]],
        "size": np.diff(bounds),
        "records": pa.array(
            [codec.compress(buf, asbytes=True) for buf in payloads], pa.binary()
        ),
    }


def _decode_packets(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    codec = pa.Codec("zstd")
    for batch in batches:
        sizes, packets = batch["size"].to_numpy(), batch["records"].to_pylist()
        for start, end in pairwise(run_offsets(np.cumsum(sizes) // _RECORDS_PER_BATCH)):
            payloads = [
                np.frombuffer(codec.decompress(packet, size * dtype.itemsize), np.uint8)
                for size, packet in zip(sizes[start:end], packets[start:end])
            ]
            rows = np.hstack([buf.reshape(dtype.itemsize, -1) for buf in payloads]).T
            yield rows.copy().view(dtype).ravel()
