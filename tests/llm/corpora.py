"""Small synthetic corpora and shared test helpers."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "digest",
    "key",
    "blob",
    "spans",
    "score",
    "block",
    "starts",
    "head",
    "a.b `c",
]


def random_text(seed, words, vocabulary=5000):
    word_ids = random.Random(seed).choices(range(vocabulary), k=words)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def mutate_text(text, seed, changes):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), changes):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (
        4,
        "Twice the same row, with more than thirteen words in it so that windows exist.",
    ),
    (
        4,
        "Twice the same row, with more than thirteen words in it so that windows exist.",
    ),
    (5, "One id\nwith two texts."),
    (5, "And this is the other one. " + random_text(1, 30)),
    (None, "No id. " + random_text(1, 30)),
    (None, None),
    (-7, "ÀÉ İ ß 漢字 🙂 é\r\nnul\x00 \x1c ﻿  end "),
    (2**63 - 1, random_text(2, 30_000)),
    (2**63 - 2, "x" * 20_000),
    (8, "12 345 ... !!!"),
]


def documents(spark, rows, id_col="doc_id"):
    """Build a multi-partition DataFrame of IDs and texts, plus columns with conflicting names."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = (F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(table).coalesce(3).select("*", *extra_columns)


def bag(df, *columns):
    """Collect the rows of a DataFrame into a multiset of tuples."""
    return Counter(
        map(_to_hashable, (df.select(*columns) if columns else df).collect())
    )


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def sql_rows(data_dir, query):
    with duckdb.connect() as connection:
        for name in "documents", "benchmark":
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).fetchall()


def sample_rows(data_dir):
    return sql_rows(data_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
