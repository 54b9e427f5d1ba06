"""Test language identification: held-out accuracy, filtering and edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starkeep.llm.languages import identify_languages, keep_identified, learn_prototypes
from starkeep.llm.queries import predicted_languages, read_documents
from tests.llm.corpora import EDGE_CASE_ROWS, bag, documents, sample_rows


@pytest.fixture(scope="module")
def prototypes(spark, small):
    return learn_prototypes(read_documents(spark, small))


def test_held_out_accuracy(spark, typical):
    joined_df = predicted_languages(spark, typical).join(
        read_documents(spark, typical), "doc_id"
    )
    rows = joined_df.where("held_out").select("lang", "lang_pred", "score").collect()
    assert 200 < len(rows) < 300
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_prototypes_do_not_depend_on_partitioning(spark, small, prototypes):
    retrained = learn_prototypes(read_documents(spark, small).repartition(7))
    assert retrained.languages == prototypes.languages == ["de", "en", "es", "fr"]
    assert np.array_equal(retrained.vectors, prototypes.vectors)


def test_language_is_undetermined_iff_text_has_no_letters(spark, prototypes):
    predictions = identify_languages(
        documents(spark, EDGE_CASE_ROWS), prototypes
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    undetermined = {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {(1, 0), (2, 0), (3, 0), (8, 0), (None, 0)}


def test_filter_drops_unknown_scripts_and_preserves_identified_rows(
    spark, small, prototypes
):
    valid_rows = sample_rows(small)
    rejected_rows = [
        (-1, None),
        (-2, "12 34"),
        (-3, "Это совсем другой язык и другие буквы"),
    ]
    filtered_df = keep_identified(
        documents(spark, valid_rows + rejected_rows), prototypes
    )
    assert bag(filtered_df) == bag(documents(spark, valid_rows))


def test_ties_resolve_to_first_language_and_invalid_labels_are_ignored(spark):
    rows = [
        ("b", "same text"),
        ("a", "same text"),
        (None, "other"),
        ("und", "x"),
        ("c", None),
    ]
    train_df = spark.createDataFrame(rows, "lang string, text string")
    model = learn_prototypes(train_df)
    assert model.languages == ["a", "b"]
    assert identify_languages(documents(spark, [(1, "Same, TEXT")]), model).first() == (
        1,
        "a",
        1,
    )
    with pytest.raises(ValueError):
        learn_prototypes(train_df, most_languages=1)


def test_empty_tables(spark, prototypes):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "word"), (2, "42")])
    assert identify_languages(empty_df, prototypes).collect() == []
    empty_model = learn_prototypes(empty_df.withColumn("lang", F.lit("en")))
    assert identify_languages(docs_df, empty_model).collect() == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert [row.doc_id for row in keep_identified(docs_df, empty_model).collect()] == [
        1
    ]
