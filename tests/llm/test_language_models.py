"""Test PPM against a reference model with explicit exclusion, and unigrams against raw counts."""

import math
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from starkeep.llm import scoring
from starkeep.llm.ppm import PpmModel
from starkeep.llm.queries import language_model_scores
from starkeep.llm.scoring import score_documents
from starkeep.llm.unigrams import UnigramModel
from tests.llm.corpora import EDGE_CASE_ROWS, documents, physical_plan, sample_rows


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for context, symbol in (pair for text in texts for pair in self.steps(text)):
            for i in range(order + 1):
                self.after[context[i:]][symbol] += 1

    def steps(self, text):
        padded = b"\xff" * self.order + (text or "").encode().lower() + b"\xff"
        return [
            (padded[i - self.order : i], padded[i])
            for i in range(self.order, len(padded))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (self.after.get(context[i:]) for i in range(self.order + 1))
        ):
            total = sum(counts[other] for other in counts.keys() - excluded) + len(
                counts
            )
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob *= len(counts) / total
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        ngrams = Counter(self.steps(text))
        return sum(
            count * math.log10(self.probability(*ngram))
            for ngram, count in ngrams.items()
        )


def unigram_rows(train_texts, rows):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for _, text in rows:
        freqs = [counts[token] for token in tokenize(text)]
        yield len(freqs), sum(map(bool, freqs)), sum(
            math.log10((c + 0.5) / total) for c in freqs
        )


def assert_scores(scores_df, train_texts, rows, order):
    ppm = ReferencePpm(train_texts, order)
    expected = [
        (doc_id, *unigram_stats, ppm.score(text))
        for (doc_id, text), unigram_stats in zip(rows, unigram_rows(train_texts, rows))
    ]
    actual = scores_df.select(
        "doc_id", "n_tokens", "n_known", "base_score", "score"
    ).collect()
    ordered = (
        sorted(map(tuple, side), key=lambda row: str(row[:2]))
        for side in (actual, expected)
    )
    for row, ref_row in zip(*ordered, strict=True):
        assert row[:3] == ref_row[:3] and row[3:] == pytest.approx(
            ref_row[3:], rel=1e-9
        )


def test_reference_probabilities_sum_to_one():
    ppm = ReferencePpm(["abracadabra", "cadabra bra"], order=2)
    for context in b"ra", b"xa", b"zz":
        assert sum(
            ppm.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, learned", [(0, 10), (6, 10), (2, 0)])
def test_scores_edge_case_rows_across_multiple_blocks(
    spark, monkeypatch, order, learned
):
    monkeypatch.setattr(scoring, "_BLOCK_BYTES", 20_000)
    train_df = documents(spark, EDGE_CASE_ROWS[:learned])
    models = UnigramModel.train(train_df), PpmModel.train(train_df, order)
    scores_df = score_documents(documents(spark, EDGE_CASE_ROWS), *models)
    assert_scores(
        scores_df, [text for _, text in EDGE_CASE_ROWS[:learned]], EDGE_CASE_ROWS, order
    )
    assert score_documents(documents(spark, []), *models).collect() == []


def test_query_trains_on_80_percent_split_and_shuffles_texts_once(
    spark, small, as_on_a_cluster
):
    rows = sample_rows(small)
    train_texts = [
        text for doc_id, text in rows if crc32(str(doc_id).encode()) % 5 != 1
    ]
    df = language_model_scores(spark, small)
    actual = df.collect()
    assert (
        physical_plan(df).partition("Initial Plan")[0].count("FileScan parquet [doc_id")
        == 1
    )
    assert_scores(spark.createDataFrame(actual), train_texts, rows, order=4)
    assert sum(not row.held_out for row in actual) == len(train_texts)
    assert {r.train_tokens for r in actual} == {
        sum(r.n_tokens for r in actual if not r.held_out)
    }
