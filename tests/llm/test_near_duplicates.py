"""Test signatures against weighted Jaccard similarity and clusters against all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starkeep.llm import near_duplicates
from starkeep.llm.arrays import Ragged, mix64, lengths_to_offsets
from starkeep.llm.bagminhash import compute_signatures
from starkeep.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    duplicate_classes,
)
from starkeep.llm.queries import near_duplicate_classes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    mutate_text,
    random_text,
    sample_rows,
)


def sign(bags, size):
    elements = mix64(
        np.array([element for counts in bags for element in counts], np.uint64)
    )
    weights = np.array(
        [weight for counts in bags for weight in counts.values()], np.int64
    )
    return compute_signatures(
        Ragged(elements, lengths_to_offsets([len(counts) for counts in bags])),
        weights,
        size,
    )


def jaccard(left, right):
    overlap = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return overlap and overlap / (sum(left.values()) + sum(right.values()) - overlap)


def brute_force_clusters(rows):
    def count_shingles(text):
        words = text.encode().lower().split()
        starts = range(max(len(words) - 4, 1) if words else 0)
        return Counter(tuple(words[start : start + 5]) for start in starts)

    rows_with_id = [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
    bags = {text: count_shingles(text) for _, text in rows_with_id}
    clusters = {text: {text} for text in bags}
    for left, right in combinations(bags, 2):
        if right not in clusters[left] and jaccard(bags[left], bags[right]) >= 0.8:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return Counter(
        (
            (None, None)
            if doc_id is None
            else (doc_id, min(i for i, t in rows_with_id if t in clusters[text or ""]))
        )
        for doc_id, text in rows
    )


def adversarial_corpus():
    base = random_text(10, 200)
    passage = random_text(11, 100)
    words = random_text(12, 700).split()
    texts = [mutate_text(base, seed, changes=1 + seed % 6) for seed in range(150)]
    texts += [
        f"{passage} {random_text(100 + seed, 8 + seed % 30)}" for seed in range(200)
    ]
    texts += [" ".join(words[start : start + 200]) for start in range(0, 500, 20)]
    texts += ["a b c d e " * repeats for repeats in (5, 40, 44, 400)]
    texts += ["Short text", "short  TEXT", "text short", *[random_text(13, 50)] * 100]
    return [(100 + (index * 37) % 1009, text) for index, text in enumerate(texts)]


@pytest.mark.parametrize(
    "left, right",
    [
        ({1: 1}, {1: 10}),
        ({1: 3, 2: 20, 3: 7}, {1: 20, 2: 30, 4: 7}),
        ({1: 1_000_000, 2: 1}, {1: 700_001, 2: 1}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({1: 5}, {2: 5}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    offsets = range(0, 100_000, 1000)
    bags = [
        {offset + k: counts[k] for k in counts}
        for offset in offsets
        for counts in (left, right)
    ]
    hashes = sign(bags, 128)
    assert (hashes[::2] == hashes[1::2]).mean() == pytest.approx(
        jaccard(left, right), abs=0.015
    )


def test_signature_is_independent_of_other_rows_in_batch():
    counts = {1: 2, 7: 1}
    batch_signatures = sign([dict.fromkeys(range(50_000), 1), counts, {}], 125)
    assert (batch_signatures[1] == sign([counts], 125)[0]).all()
    assert np.isinf(batch_signatures[2]).all()


def test_lsh_banding_is_derived_from_threshold():
    assert Similarity().banding() == (25, 5)
    assert Similarity(threshold=0.5).banding() == (64, 2)
    with pytest.raises(ValueError):
        Similarity(threshold=0).banding()


def test_clusters_match_brute_force_on_skewed_buckets_chains_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_TEXTS_PER_SLICE", 16)
    rows = adversarial_corpus() + EDGE_CASE_ROWS
    assert bag(duplicate_classes(documents(spark, rows))) == brute_force_clusters(rows)


def test_templated_texts_below_threshold_skip_tiled_comparison(spark, monkeypatch):
    tiled_row_counts = []
    links_in_tiles = near_duplicates._links_in_tiles

    def record_row_count(members_df, *args):
        tiled_row_counts.append(members_df.count())
        return links_in_tiles(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_links_in_tiles", record_row_count)
    # The shared template makes up 84% of each text, giving a pairwise similarity of 0.73.
    rows = [
        (seed, f"{random_text(0, 100)} {random_text(seed, 18)}")
        for seed in range(1, 500)
    ]
    assert bag(duplicate_classes(documents(spark, rows))) == Counter(
        (i, i) for i, _ in rows
    )
    assert tiled_row_counts == [0]


def test_clusters_match_brute_force_on_sample_data(spark, small):
    assert bag(near_duplicate_classes(spark, small)) == brute_force_clusters(
        sample_rows(small)
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    duplicates = [
        (20, random_text(5, 200)),
        (21, mutate_text(random_text(5, 200), 1, 1)),
    ]
    deduped_df = drop_near_duplicates(documents(spark, EDGE_CASE_ROWS + duplicates))
    assert bag(deduped_df) == bag(
        documents(spark, [*({*EDGE_CASE_ROWS, duplicates[0]} - {(2, "")})])
    )


def test_empty_table_has_no_clusters(spark):
    assert duplicate_classes(documents(spark, [])).toArrow().shape == (0, 2)
