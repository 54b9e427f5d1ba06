"""Test additive paragraph fingerprints and the query that splices each text with the next."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starkeep.llm.fingerprints import (
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    estimate_similarity,
)
from starkeep.llm.queries import edit_fingerprints
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    physical_plan,
    random_text,
    sample_rows,
)


def of(text):
    return fingerprint(F.lit(text).cast("string"))


def evaluate(spark, *columns):
    return spark.range(1).select(*columns).first()


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    texts = ["a\nb\nc", "c\n\na\nb\n", "a\nb\nc\nc", "a\nb\nc\nc\nc", "a\nbc", "", None]
    original, reordered, *others, null = evaluate(spark, *map(of, texts))
    assert original == reordered
    assert len({original, *others}) == 5
    assert null == others[-1] == "0" * 1024


def test_insert_and_delete_update_fingerprint_incrementally(spark):
    inserted = insert_paragraphs(of("a\nb"), F.lit("b\né🙂"))
    deleted = delete_paragraphs(of("a\nb\nc"), F.lit("c\na"))
    assert evaluate(spark, inserted == of("b\na\né🙂\nb"), deleted == of("b")) == (
        True,
        True,
    )


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    def sketch(start):
        return of("\n".join(map(str, range(start, start + 100))))

    actual = evaluate(
        spark,
        *(estimate_similarity(sketch(0), sketch(start)) for start in (0, 10, 50, 100)),
    )
    assert actual == pytest.approx((1, 0.9, 0.5, 0), abs=0.2)
    assert evaluate(
        spark,
        estimate_similarity(of(""), of(None)),
        estimate_similarity(of(""), of("a")),
    ) == (1, 0)


def test_counters_do_not_overflow_on_long_repetitive_text(spark):
    df = spark.createDataFrame([(0,), (20_000,), (40_000,), (65_536,)], "copies int")
    by_copies = dict(
        df.select("copies", fingerprint(F.repeat(F.lit("a\n"), "copies"))).collect()
    )
    shorter, *longer = (F.lit(by_copies[copies]) for copies in (20_000, 40_000, 65_536))
    assert evaluate(
        spark, *(estimate_similarity(col, shorter) for col in longer)
    ) == pytest.approx((1, 1))
    assert by_copies[65_536] != by_copies[0]


def expected_edits(rows):
    docs = sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    pairs = [
        (*row, next_text) for row, (_, next_text) in zip(docs, docs[1:] + docs[:1])
    ]
    for doc_id, text, next_text in pairs + [
        (None, t or "", "") for i, t in rows if i is None
    ]:
        half = len(text) // 2
        edited_text = text[: len(text) - half] + next_text[:half]
        yield doc_id, len(text), sha256(edited_text.encode()).hexdigest()


@pytest.mark.parametrize(
    "rows",
    [
        EDGE_CASE_ROWS,
        [],
        [(3, "alone\nhere")],
        [(7**n, random_text(n, 9)) for n in range(22)],
    ],
    ids=["odd", "empty", "single", "sparse"],
)
def test_query_splices_each_text_with_next_document(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = bag(edit_fingerprints(spark, str(tmp_path))).elements()
    assert sorted((row[:3] for row in actual), key=str) == sorted(
        expected_edits(rows), key=str
    )


def test_edited_text_is_more_similar_than_next_with_one_shuffle_and_no_python_udf(
    spark, small
):
    df = edit_fingerprints(spark, small)
    assert physical_plan(df).count("Exchange") == 1 and "Python" not in physical_plan(
        df
    )
    rows = sorted(df.collect())
    assert [row[:3] for row in rows] == list(expected_edits(sample_rows(small)))
    assert sum(row.near_edited for row in rows) > 4 * sum(row.near_next for row in rows)
