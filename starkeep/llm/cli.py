"""Apply a corpus operator to a Parquet table of documents, and write its result to a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starkeep.llm import bpe
from starkeep.llm.decontamination import Overlap, drop_contaminated
from starkeep.llm.fingerprints import fingerprint
from starkeep.llm.languages import identify_languages, learn_prototypes
from starkeep.llm.near_duplicates import Similarity, drop_near_duplicates
from starkeep.llm.ppm import PpmModel
from starkeep.llm.repeats import remove_repeats
from starkeep.llm.scoring import score_documents
from starkeep.llm.secret_scan import redact_secrets
from starkeep.llm.texts import text_or_empty
from starkeep.llm.token_counts import count_tokens, fields, sentences
from starkeep.llm.token_files import write_token_files
from starkeep.session import build_session
from starkeep.sources.folders import Folder

Options = argparse.Namespace


def deduplicate(docs: DataFrame, options: Options) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return drop_near_duplicates(docs, Similarity(options.words, options.threshold))


def fingerprints(docs: DataFrame, _: Options) -> DataFrame:
    """Fingerprint each text by its paragraphs, in any order."""
    return docs.select("doc_id", fingerprint(text_or_empty()).alias("fingerprint"))


def token_counts(docs: DataFrame, options: Options) -> DataFrame:
    """Count each document's tokens by field, or by sentence."""
    sections = fields(*options.fields) if options.fields else sentences()
    return count_tokens(docs, sections, options.tokenizer)


def score(docs: DataFrame, options: Options) -> DataFrame:
    """Give each text its probability and bits per byte under a byte language model."""
    return score_documents(
        docs, PpmModel.train(_get_training_rows(docs, options), options.order)
    )


def languages(docs: DataFrame, options: Options) -> DataFrame:
    """Predict each text's language, learning from the column `lang`."""
    return identify_languages(docs, learn_prototypes(_get_training_rows(docs, options)))


def pack_tokens(docs: DataFrame, options: Options) -> None:
    """Write all token ids to bit-packed files, in the order of the documents' ids."""
    write_token_files(docs, options.output, options.tokenizer, options.end_id)


def redact(docs: DataFrame, options: Options) -> DataFrame:
    """Replace secrets by a mark, scanning only the texts that the ledger has not seen."""
    return redact_secrets(docs, options.ledger)


def encode(docs: DataFrame, options: Options) -> DataFrame:
    """Turn each text into token ids."""
    return bpe.encode(docs, options.tokenizer)


def decode(docs: DataFrame, options: Options) -> DataFrame:
    """Turn the result of encode back into texts."""
    return bpe.decode(docs, options.tokenizer)


def decontaminate(docs: DataFrame, options: Options) -> DataFrame:
    """Drop the documents that contain a passage of a benchmark."""
    benchmark = docs.sparkSession.read.parquet(options.benchmark)
    return drop_contaminated(
        docs, benchmark, Overlap(options.words, options.containment)
    )


def cut_repeats(docs: DataFrame, options: Options) -> DataFrame:
    """Cut out of each text the passages that an earlier document has."""
    return remove_repeats(docs, options.words)


def _get_training_rows(docs: DataFrame, options: Options) -> DataFrame:
    return docs.sparkSession.read.parquet(options.train) if options.train else docs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starkeep.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")
    known = {
        "--tokenizer": {
            "required": True,
            "help": "tokenizer.json of plain byte-level BPE",
        },
        "--train": {"help": "Parquet table to learn from (default: the documents)"},
        "--fields": {
            "nargs": "+",
            "help": "columns that make up a document (default: sentences)",
        },
        "--end-id": {
            "required": True,
            "type": int,
            "help": "id that closes each document",
        },
        "--ledger": {
            "required": True,
            "help": "folder of earlier scans; made if missing",
        },
        "--benchmark": {
            "required": True,
            "help": "Parquet table with item_id and text",
        },
    }

    def add(run: Callable, *flags: str, **defaults: float) -> None:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        command.add_argument("documents", help="Parquet table with doc_id and text")
        command.add_argument(
            "output", help="folder for the result, which must not exist"
        )
        for flag in flags:
            command.add_argument(flag, **known[flag])
        for setting, value in defaults.items():
            described = f"default: {value}"
            command.add_argument(
                f"--{setting}", type=type(value), default=value, help=described
            )

    add(deduplicate, **Similarity()._asdict())
    add(fingerprints)
    add(token_counts, "--tokenizer", "--fields")
    add(score, "--train", order=4)
    add(languages, "--train")
    add(pack_tokens, "--tokenizer", "--end-id")
    add(redact, "--ledger")
    add(encode, "--tokenizer")
    add(decode, "--tokenizer")
    add(decontaminate, "--benchmark", **Overlap()._asdict())
    add(cut_repeats, words=13)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    spark = build_session(options.master)
    # Most operators do their work before the write, which would be too late to refuse.
    if Folder(spark, options.output).exists():
        raise FileExistsError(f"{options.output} already exists.")
    result = options.run(spark.read.parquet(options.documents), options)
    if result is not None:
        result.write.parquet(options.output)
