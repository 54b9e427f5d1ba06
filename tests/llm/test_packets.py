"""Test that records reach their bucket exactly once and packets stay large at any bucket count."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from starkeep.llm.packets import PACKET_SCHEMA, Route
from starkeep.llm.texts import prepare_workers
from tests.llm.corpora import bag


@pytest.mark.parametrize("spans", [(1,), (8, 1), (16, 4, 1)], ids=len)
def test_routes_each_record_to_its_bucket_exactly_once(spark, spans):
    route = Route(np.dtype([("id", "<i8")]), spans)

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield pa.record_batch(route.pack(ids.view(route.dtype), ids * 7 % 101 - 50))

    def unpack_batches(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for records in route.unpack(batches):
            yield pa.record_batch(
                {"id": records["id"], "bucket": pa.repeat(key[0], len(records))}
            )

    prepare_workers(spark)
    packets_df = spark.range(5000, numPartitions=5).mapInArrow(
        pack_batches, PACKET_SCHEMA
    )
    result_df = route.deliver(packets_df).applyInArrow(
        unpack_batches, "id long, bucket long"
    )
    assert bag(result_df) == Counter(
        (row_id, row_id * 7 % 101 - 50) for row_id in range(5000)
    )


@pytest.mark.parametrize(
    "buckets, hops", [(1, 1), (2**14, 1), (2**14 + 1, 2), (2**25, 2)]
)
def test_route_adds_hops_to_maintain_mean_packet_size(buckets, hops):
    records = np.zeros(1 << 19, [("id", "<i8")])
    route = Route.to(buckets, records.dtype)
    packets = route.pack(
        records, np.random.default_rng(0).integers(buckets, size=len(records))
    )
    assert len(route.spans) == hops
    assert packets["size"].mean() >= 32
