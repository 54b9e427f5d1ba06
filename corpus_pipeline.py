"""Corpus pipeline: language identification, deduplication, decontamination, redaction and encoding.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the folder with `documents.parquet` and
`benchmark.parquet`, and processes the full output of the previous stage. All but the last preserve
their input columns, whatever their names. Empty input produces empty output, and texts are never
truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from starkeep.llm import bpe
from starkeep.llm.decontamination import drop_contaminated
from starkeep.llm.languages import keep_identified, learn_prototypes
from starkeep.llm.near_duplicates import drop_near_duplicates
from starkeep.llm.queries import default_tokenizer, read_benchmark, read_documents
from starkeep.llm.secret_scan import redact_secrets
from starkeep.sources.scratch import materialize, scratch_path, scratch_tables


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the languages in `lang`.

    Rows with a null `lang` are excluded from training, but are still classified by their text.
    """
    return keep_identified(docs, learn_prototypes(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, by smallest id. Rows with a null id are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a whole shorter item."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars`. No rows are dropped."""
    return redact_secrets(docs, scratch_path(spark, "ledger"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `token_ids` for every row. A null text has no tokens."""
    return bpe.encode(docs, default_tokenizer())


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents, writing each result as Parquet for the next to read."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as store:
        for stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
