"""Test that each pipeline stage is applied and clean documents pass through unchanged."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.llm.corpora import EDGE_CASE_ROWS, bag, documents, mutate_text, random_text


def english_like_text(seed):
    return random_text(seed, 120).translate(str.maketrans("0123456789", "etaoinshrl"))


def labelled_documents(spark, rows):
    lang = F.when(F.col("doc_id") >= 10, "en")
    return documents(spark, rows).withColumns(
        {"lang": lang, "n_chars": F.lit(None).cast("long")}
    )


@pytest.fixture
def folder(spark, tmp_path):
    documents(spark, [(1, english_like_text(99))], "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_drops_or_redacts_dirty_documents_and_encodes_clean_ones(
    spark, folder, tokenizer
):
    clean_texts = {doc_id: english_like_text(doc_id) for doc_id in range(10, 20)}
    # The password is a dummy test value.
    dirty_rows = [
        (20, "Это совсем другой язык"),
        (21, clean_texts[10]),
        (22, mutate_text(clean_texts[11], 0, 1)),
        (23, f"{english_like_text(23)} {english_like_text(99)[:200]}"),
        (24, f"{english_like_text(24)} password=made-up-for-the-test"),
    ]
    docs_df = labelled_documents(spark, [*clean_texts.items(), *dirty_rows])
    docs_df = docs_df.withColumn("lang", F.when(F.col("doc_id") != 20, "en"))
    docs_df.write.parquet(f"{folder}/documents.parquet")
    actual = {
        row.doc_id: tokenizer.decode(row.token_ids)
        for row in run(spark, folder).collect()
    }
    assert actual == clean_texts | {24: f"{english_like_text(24)} [SECRET]"}


@pytest.mark.parametrize("name, stage", STAGES, ids=[name for name, _ in STAGES])
@pytest.mark.parametrize("filled", [True, False], ids=["odd", "empty"])
def test_each_stage_handles_edge_cases_and_empty_tables(
    spark, folder, name, stage, filled
):
    docs_df = labelled_documents(
        spark, [*EDGE_CASE_ROWS, (10, english_like_text(10))] if filled else []
    )
    result_df = stage(spark, docs_df, folder)
    assert name == STAGES[-1][0] or result_df.dtypes == docs_df.dtypes
    assert sum(row[0] == 10 for row in bag(result_df).elements()) == filled
