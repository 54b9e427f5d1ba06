"""Test token attribution against the offsets reported by the tokenizers library."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starkeep.llm.token_counts import count_tokens, fields, sentences
from tests.llm.corpora import EDGE_CASE_ROWS, bag, documents

PARTS = [
    (1, "Intern", "at", "ional trade"),
    (2, "Title ", None, "body 🙂漢"),
    (2, None, None, None),
    (None, "wo", "", "rd and so"),
    (5, "a\n", "\n", "\nb <|endoftext|>"),
]
ATTRIBUTION_RULES = {
    "first": min,
    "last": max,
    "majority": lambda sections: Counter(sections).most_common(1)[0][0],
}


def expected_token_counts(tokenizer, parts, rule):
    parts = [part or "" for part in parts]
    section_ids = [index for index, part in enumerate(parts) for _ in part]
    spans = tokenizer.encode("".join(parts), add_special_tokens=False).offsets
    counts = Counter(
        ATTRIBUTION_RULES[rule](section_ids[start:end]) for start, end in spans
    )
    n_crossing = sum(section_ids[start] != section_ids[end - 1] for start, end in spans)
    return len(spans), n_crossing, tuple(counts[index] for index in range(len(parts)))


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_tokens_spanning_sections_follow_attribution_rule(
    spark, tokenizer, tokenizer_path, rule
):
    df = spark.createDataFrame(
        PARTS, "doc_id long, title string, parts string, text string"
    )
    counts_df = count_tokens(
        df.coalesce(1), fields("title", "parts", "text"), tokenizer_path, rule
    )
    assert bag(
        counts_df, "doc_id", "n_tokens", "n_crossing", "sections.n_tokens"
    ) == Counter(
        (doc_id, *expected_token_counts(tokenizer, parts, rule))
        for doc_id, *parts in PARTS
    )


def test_sentences_cover_text_and_token_counts_sum_to_total(
    spark, tokenizer, tokenizer_path
):
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_ROWS), sentences(), tokenizer_path
    )
    total = F.expr("aggregate(sections.n_tokens, 0L, (sum, one) -> sum + one)")
    end = F.expr("coalesce(array_max(sections.end), 0)")
    rows = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert bag(counts_df, "doc_id", "n_tokens", total, end) == Counter(
        (doc_id, *[len(tokenizer.encode(text))] * 2, len(text)) for doc_id, text in rows
    )


def test_sections_include_offsets(spark, tokenizer_path):
    df = count_tokens(
        documents(spark, [(1, "Go now. Why?\nSo")]), sentences(), tokenizer_path
    )
    assert [section[1:] for section in df.first().sections] == [
        (0, 8, 3),
        (8, 13, 3),
        (13, 15, 1),
    ]


def test_handles_empty_table_and_rejects_unknown_rule(spark, tokenizer_path):
    assert (
        count_tokens(documents(spark, []), sentences(), tokenizer_path).collect() == []
    )
    with pytest.raises(ValueError):
        count_tokens(documents(spark, []), sentences(), tokenizer_path, "middle")
