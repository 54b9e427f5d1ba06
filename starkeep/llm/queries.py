"""Queries that run each corpus operator on a data directory and report counts and digests.

The directory contains `documents.parquet` and `benchmark.parquet`. Unless a path is given, the
tokenizer is `byte_bpe_50k.json` in the directory set by the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.llm import bpe
from starkeep.llm.decontamination import find_contamination
from starkeep.llm.fingerprints import fingerprint, estimate_similarity
from starkeep.llm.languages import identify_languages, learn_prototypes
from starkeep.llm.near_duplicates import duplicate_classes
from starkeep.llm.ordering import with_next
from starkeep.llm.ppm import PpmModel
from starkeep.llm.repeats import remove_repeats
from starkeep.llm.scoring import score_documents
from starkeep.llm.secret_scan import BASE_RULES, find_secrets
from starkeep.llm.texts import select_id_and_text
from starkeep.llm.token_counts import count_tokens, sentences
from starkeep.llm.token_files import read_token_files, write_token_files
from starkeep.llm.unigrams import UnigramModel
from starkeep.sources.scratch import scratch_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class id: the smallest id among its exact and near duplicates."""
    return duplicate_classes(read_documents(spark, data_dir))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each text and estimate its similarity to an edited copy and the next document.

    The edit replaces the second half of the text with the start of the next document.
    """
    docs = select_id_and_text(read_documents(spark, data_dir))
    paired = with_next(docs, text=F.col("text"), fingerprint=fingerprint(F.col("text")))
    half = "int(length(text) div 2)"
    edited = F.expr(
        f"concat_ws('', left(text, length(text) - {half}), left(next_text, {half}))"
    )
    original_fingerprint = F.col("fingerprint")
    return paired.withColumn("edited_fingerprint", fingerprint(edited)).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        estimate_similarity(original_fingerprint, F.col("edited_fingerprint")).alias(
            "near_edited"
        ),
        estimate_similarity(original_fingerprint, F.col("next_fingerprint")).alias(
            "near_next"
        ),
    )


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str = ""
) -> DataFrame:
    """Count the tokens in each document, in total and per sentence."""
    docs = read_documents(spark, data_dir)
    return count_tokens(docs, sentences(), tokenizer or default_tokenizer())


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under PPM and unigram models fit on an 80% split."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=5)
    unigrams = UnigramModel.train(docs.where(~held_out))
    ppm = PpmModel.train(docs.where(~held_out))
    return score_documents(docs, unigrams, ppm).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigrams.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language using prototypes learned from a 75% training split."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, learn_prototypes(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_token_files(
    spark: SparkSession, data_dir: str, tokenizer: str = ""
) -> DataFrame:
    """Write all token ids to packed files, and read back each document's offset and checksum."""
    docs = read_documents(spark, data_dir)
    path = scratch_path(spark, "token_files")
    write_token_files(docs, path, tokenizer or default_tokenizer(), end_id=0)
    checksum = F.crc32("id_bytes").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def secret_findings(spark: SparkSession, data_dir: str, ledger: str = "") -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches.

    Creates a new ledger if no `ledger` path from earlier scans is given.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    docs = read_documents(spark, data_dir)
    return find_secrets(
        docs, ledger or scratch_path(spark, "ledger"), keep=["doc_id"]
    ).select(
        "row.doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = ""
) -> DataFrame:
    """Encode and decode each text, returning digests of the token ids and the decoded text."""
    return bpe.round_trip(
        read_documents(spark, data_dir), tokenizer or default_tokenizer()
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 10-gram benchmark overlap: words covered and items matched."""
    matches = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents; return counts and a digest of the result."""
    deduped = remove_repeats(read_documents(spark, data_dir), length=13)
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of `doc_id` modulo `of` equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
