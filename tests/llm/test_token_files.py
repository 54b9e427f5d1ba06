"""Test that packed token files preserve token IDs and order, and support random access."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from starkeep.llm.arrays import Ragged
from starkeep.llm.packed_shards import Shard, bits_for, pack, unpack, write_shard
from starkeep.llm.queries import packed_token_files
from starkeep.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sample_rows


def expected_token_layout(tokenizer, rows):
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


def test_uses_minimum_bit_width_for_vocabulary():
    assert list(map(bits_for, (1, 3, 32_000, 50_257, 65_536, 65_537))) == [
        1,
        2,
        15,
        16,
        16,
        17,
    ]
    assert pack(np.array([1, 2, 7]), 3) == bytes([0b11_010_001, 0b1])
    with pytest.raises(ValueError):
        pack(np.array([8]), 3)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_compact_and_lossless(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 100), 2**bits - 1)
    packed = pack(ids, bits)
    assert len(packed) == -(-101 * bits // 8)
    assert np.array_equal(unpack(packed, bits, 0, 101), ids)


def test_shard_supports_random_access(tmp_path):
    rng = np.random.default_rng(0)
    ids = rng.integers(0, 2**13, 200_003)
    batches = [
        (pa.array([None, 4]), Ragged(ids[:70_001], np.array([0, 5, 70_001]))),
        (pa.array([9]), Ragged(ids[70_001:], np.array([0, 130_002]))),
    ]
    with open(tmp_path / "shard.bin", "w+b") as file:
        assert write_shard(file, 13, batches) == len(ids)
        shard = Shard(file)
        assert shard.doc_ids.to_pylist() == [None, 4, 9]
        ranges = [
            (0, 0),
            (65_535, 65_537),
            (70_001, 70_001),
            (0, len(ids)),
            (len(ids), len(ids)),
        ]
        for start, stop in [*ranges, *np.sort(rng.integers(0, len(ids), (20, 2)))]:
            assert np.array_equal(shard.read(start, stop), ids[start:stop])
        with pytest.raises(IndexError):
            shard.read(0, len(ids) + 1)
        file.truncate(1000)
        with pytest.raises(ValueError):
            Shard(file)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_round_trip_ignores_files_from_failed_task_attempts(
    spark, tmp_path, tokenizer, tokenizer_path, rows
):
    path = tmp_path / "token files"
    write_token_files(documents(spark, rows), str(path), tokenizer_path, end_id=0)
    (path / "shard-000000-abandoned.bin").write_bytes(
        b"half a file, made up for the test"
    )
    actual = read_token_files(spark, str(path)).collect()
    assert sorted(actual, key=lambda row: row.start) == list(
        expected_token_layout(tokenizer, rows)
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(path), tokenizer_path, end_id=0)


def test_query_matches_expected_layout_on_sample_data(spark, small, tokenizer):
    expected = [
        (*row[:3], crc32(row[3]))
        for row in expected_token_layout(tokenizer, sample_rows(small))
    ]
    assert sorted(packed_token_files(spark, small).collect()) == expected
