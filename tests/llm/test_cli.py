"""Test that CLI commands write their operator's output and never overwrite a directory."""

from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starkeep.llm.cli import main
from starkeep.llm.token_files import read_token_files
from tests.llm.corpora import random_text

# The password is a dummy test value.
TEXTS = [
    random_text(1, 30),
    random_text(1, 30),
    "Ein anderer Text, password=made-up-for-the-test",
]


@pytest.fixture
def run(spark, tmp_path):
    table = pa.table({"doc_id": [1, 2, 3], "text": TEXTS, "lang": ["xx", "xx", "de"]})
    pq.write_table(table, tmp_path / "docs.parquet")

    def run_command(command, *options, source=tmp_path / "docs.parquet", output=None):
        output = output or str(tmp_path / uuid4().hex)
        main([command, str(source), output, *map(str, options)])
        return output

    return run_command


def read_column(path, column):
    return pq.read_table(path).sort_by("doc_id")[column].to_pylist()


def test_cleaning_commands(run, tmp_path):
    benchmark_path = tmp_path / "items.parquet"
    pq.write_table(pa.table({"item_id": [1], "text": ["anderer Text"]}), benchmark_path)
    assert read_column(run("deduplicate"), "doc_id") == [1, 3]
    assert read_column(
        run("decontaminate", "--benchmark", benchmark_path), "doc_id"
    ) == [1, 2]
    assert read_column(run("cut-repeats", "--words", 4), "n_removed") == [0, 30, 0]
    redacted = read_column(run("redact", "--ledger", tmp_path / "ledger"), "text")
    assert redacted == [*TEXTS[:2], "Ein anderer Text, [SECRET]"]


def test_annotation_commands(run):
    assert read_column(run("languages"), "lang_pred") == ["xx", "xx", "de"]
    for command, column in ("fingerprints", "fingerprint"), ("score", "bits_per_byte"):
        original, duplicate, other = read_column(run(command), column)
        assert original == duplicate != other


def test_token_commands(spark, run, tokenizer, tokenizer_path):
    option = ("--tokenizer", tokenizer_path)
    lengths = [len(tokenizer.encode(text, add_special_tokens=False)) for text in TEXTS]
    assert (
        read_column(run("decode", *option, source=run("encode", *option)), "text")
        == TEXTS
    )
    assert (
        read_column(run("token-counts", *option, "--fields", "text"), "n_tokens")
        == lengths
    )
    packed_df = read_token_files(spark, run("pack-tokens", *option, "--end-id", 0))
    assert [row.n_tokens - 1 for row in sorted(packed_df.collect())] == lengths


def test_rejects_existing_output_directory(run, tmp_path):
    with pytest.raises(FileExistsError):
        run("fingerprints", output=str(tmp_path))
