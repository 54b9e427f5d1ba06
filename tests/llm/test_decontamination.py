"""Test the prefix-filtered join against a brute-force sliding-window reference."""

import re
from collections import Counter

import pytest

from starkeep.llm import decontamination
from starkeep.llm.decontamination import Overlap, drop_contaminated, find_contamination
from starkeep.llm.queries import benchmark_contamination
from starkeep.specs import load_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    mutate_text,
    random_text,
    sql_rows,
)

QUESTION = random_text(50, 25)
ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, f"Opening: {QUESTION}"),
    (2, "Two, TEXTS"),
    (3, "漢字"),
    (4, None),
    (5, "?!"),
    (None, "more than thirteen words"),
    *((20 + seed, random_text(seed, 14, vocabulary=2)) for seed in range(4)),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (30, QUESTION.upper().replace(" ", ",\n")),
    (31, f"before {mutate_text(QUESTION, 3, 1)} after"),
    (32, " ".join(QUESTION.split()[:9])),
    (33, " ".join(QUESTION.split()[-10:])),
    (34, " ".join(reversed(QUESTION.split()))),
    (35, f"{QUESTION} and " * 6),
    (None, QUESTION),
    *((40 + seed, random_text(seed + 9, 150, vocabulary=2)) for seed in range(10)),
]


def reference_contamination(rows, items, config):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def is_match(window, span):
        size = min(len(window), 3)
        starts = range(len(window) - size + 1)
        ngram_matches = [
            window[pos : pos + size] == span[pos : pos + size] for pos in starts
        ]
        return sum(ngram_matches) / len(ngram_matches) >= config.containment

    windows = [
        (item_id, words[start : start + config.words])
        for item_id, words in ((item_id, tokenize(text)) for item_id, text in items)
        for start in range(max(len(words) - config.words + 1, 1) if words else 0)
    ]
    for doc_id, text in rows:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for item_id, window in windows:
            anchors = (pos for pos, word in enumerate(words) if word in window)
            for start in {
                pos - i for pos in anchors for i in range(min(len(window), pos + 1))
            }:
                span = words[start : start + len(window)]
                if len(span) == len(window) and is_match(window, span):
                    matched_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_ids - {None})
        )


@pytest.mark.parametrize("overlap", [Overlap(), Overlap(12, 0.6), Overlap(2)], ids=str)
def test_find_contamination_matches_reference(spark, overlap):
    result_df = find_contamination(
        documents(spark, ROWS), documents(spark, ITEMS, "item_id"), overlap
    )
    assert bag(result_df) == Counter(reference_contamination(ROWS, ITEMS, overlap))


def test_keeps_clean_rows_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_CELLS", 1)
    clean_df = drop_contaminated(
        documents(spark, ROWS), documents(spark, ITEMS, "item_id")
    )
    expected = [
        row
        for row, stats in zip(ROWS, reference_contamination(ROWS, ITEMS, Overlap()))
        if not stats[2]
    ]
    assert bag(clean_df) == bag(documents(spark, expected))


@pytest.mark.parametrize(
    "rows, items", [(ROWS, []), ([], ITEMS)], ids=["no items", "no documents"]
)
def test_empty_tables(spark, rows, items):
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, "item_id")
    )
    assert bag(result_df) == Counter(reference_contamination(rows, items, Overlap()))


def test_query_matches_reference_sql(spark, small):
    expected = sql_rows(small, load_sql("benchmark_contamination"))
    assert bag(benchmark_contamination(spark, small)) == Counter(expected)
    assert any(row[-1] for row in expected)
