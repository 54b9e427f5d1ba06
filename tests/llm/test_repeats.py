"""Test repeat detection by window doubling against a brute-force index of all windows."""

from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from starkeep.llm.queries import repeated_passage_removal
from starkeep.llm.repeats import longest_repeats, remove_repeats
from starkeep.llm.words import split_words, window_hashes
from starkeep.specs import load_sql
from tests.llm.corpora import EDGE_CASE_ROWS, bag, documents, random_text, sql_rows

PASSAGE = random_text(60, 70)
ROWS = [
    *EDGE_CASE_ROWS,
    (20, f"{PASSAGE} own {PASSAGE}"),
    (21, f"head {PASSAGE}\ttail".replace(" ", "\n ")),
    (21, random_text(61, 90)),
    (22, " ".join(PASSAGE.split()[:12])),
    (23, " ".join(PASSAGE.split()[-13:])),
    (24, PASSAGE.upper()),
    *((30 + seed, random_text(seed, 120, vocabulary=2)) for seed in range(20)),
    *((100 + i, random_text(62, 20)) for i in range(60)),
]


def documents_by_window(rows, length):
    ids_by_window = defaultdict(set)
    for doc_id, text in rows:
        words = (text or "").encode().split() if doc_id is not None else []
        for start in range(len(words) - length + 1):
            ids_by_window[tuple(words[start : start + length])].add(doc_id)
    return ids_by_window


def reference_remove_repeats(rows, length):
    ids_by_window = documents_by_window(rows, length)
    for doc_id, text in rows:
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - length + 1 if doc_id is not None else 0):
            if min(ids_by_window[tuple(words[start : start + length])]) < doc_id:
                removed.update(range(start, start + length))
        deduped = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        bounds = sorted(removed ^ {pos + 1 for pos in removed})
        yield doc_id, len(words), len(removed), tuple(
            zip(bounds[::2], bounds[1::2])
        ), deduped.decode()


@pytest.mark.parametrize("length, rows_per_batch", [(13, 10_000), (13, 3), (2, 10_000)])
def test_remove_repeats_matches_reference(spark, configure, length, rows_per_batch):
    docs_df = documents(spark, ROWS)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows_per_batch))
    assert bag(remove_repeats(docs_df, length)) == Counter(
        reference_remove_repeats(ROWS, length)
    )


def test_remove_repeats_matches_reference_with_multi_hop_routing(spark, monkeypatch):
    monkeypatch.setattr("starkeep.llm.packets._MOST_ADDRESSES", 8)
    assert bag(remove_repeats(documents(spark, ROWS))) == Counter(
        reference_remove_repeats(ROWS, 13)
    )


def find_colliding_windows():
    """Return two distinct four-word windows whose hashes collide in the upper 32 bits."""
    words, seen = random_text(63, 300_000).split(), {}
    keys = (
        window_hashes(split_words(pa.array([" ".join(words)])).hashes, 4).values >> 32
    )
    for start, key in enumerate(keys.tolist()):
        window = " ".join(words[start : start + 4])
        if seen.setdefault(key, window) != window:
            return seen[key], window
    raise AssertionError("No two windows share a short key.")


def chunked_documents(batch_size, spark, configure, rows):
    docs_df = documents(spark, rows).coalesce(1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_size))
    return docs_df


def test_hash_collision_within_chunk_does_not_mask_cross_chunk_duplicate(
    spark, configure
):
    unrelated, prefix = find_colliding_windows()
    passage = f"{prefix} {random_text(64, 9)}"
    rows = [(1, unrelated), (2, passage), (3, passage)]
    actual = bag(remove_repeats(chunked_documents(2, spark, configure, rows)))
    assert actual == Counter(reference_remove_repeats(rows, 13))
    assert (3, 13, 13, ((0, 13),), "") in actual


@pytest.mark.parametrize("size", [1, 2])
def test_duplicate_doc_id_does_not_mask_repeated_passage(spark, configure, size):
    prefix = random_text(65, 4)
    passage = f"{prefix} {random_text(66, 9)}"
    rows = [(1, f"own {prefix}"), (2, passage), (1, passage)]
    actual = bag(remove_repeats(chunked_documents(size, spark, configure, rows)))
    assert actual == Counter(reference_remove_repeats(rows, 13))
    assert (2, 13, 13, ((0, 13),), "") in actual


def test_window_length_doubles_until_no_repeats_remain(spark):
    expected = {}
    for length in 8, 16, 32, 64, 128:
        for ids in documents_by_window(ROWS, length).values():
            expected.update(dict.fromkeys(ids, length) if len(ids) > 1 else {})
    assert dict(longest_repeats(documents(spark, ROWS)).collect()) == expected
    assert set(expected.values()) == {8, 16, 64}


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, random_text(1, 40)), (2, random_text(2, 40))]],
    ids=len,
)
def test_tables_without_candidates(spark, rows):
    assert bag(remove_repeats(documents(spark, rows))) == Counter(
        reference_remove_repeats(rows, 13)
    )


def test_query_matches_reference_sql(spark, small):
    expected = sql_rows(small, load_sql("repeated_passage_removal"))
    assert bag(repeated_passage_removal(spark, small)) == Counter(expected)
    assert any(row[2] for row in expected)
