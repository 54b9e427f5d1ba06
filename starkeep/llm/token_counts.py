"""Count tokens per field or section by tokenizing the whole document once.

Tokenizing sections separately gives incorrect counts because tokens can cross section boundaries.
Instead, each token's character span is joined to the sections it overlaps, and an explicit rule
assigns it to exactly one of them. Section counts therefore always sum to the document's total.
"""

from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.llm.arrays import Ragged, lengths_to_offsets
from starkeep.llm.texts import Columns, map_chunks, prepare_workers, text_or_empty
from starkeep.llm.vocabulary import library_encoder, read_tokenizer_definition

Rule = Literal["first", "last", "majority"]
"""Assigns a token to the section containing its first character, its last character, or the most
characters (ties go to the earlier section).
"""

_SCHEMA = """doc_id long, n_tokens long, n_crossing long,
    sections array<struct<name string, start long, end long, n_tokens long>>"""
_SENTENCE = r"(?s)(?=.)[^.!?\n]*+[.!?]*+\s*+"


def fields(*col_names: str) -> Column:
    """Build one section per column, named after that column."""
    return F.array(*(_section(name, F.col(name).cast("string")) for name in col_names))


def sentences() -> Column:
    """Split `text` into one section per sentence, including trailing punctuation and whitespace."""
    matches = F.regexp_extract_all(text_or_empty(), F.lit(_SENTENCE), 0)
    return F.transform(matches, lambda sentence: _section("sentence", sentence))


def count_tokens(
    docs: DataFrame, sections: Column, tokenizer_path: str, rule: Rule = "majority"
) -> DataFrame:
    """Count tokens per document and per section.

    `sections` is an array of structs with `name` and `text`, as built by `fields` or `sentences`.
    The document is the concatenation of these texts. Null texts count as empty and get no tokens.

    Returns `doc_id`, `n_tokens`, `n_crossing` (tokens crossing a section boundary) and `sections`.
    Each output section has a `name`, a `start` and exclusive `end` in code points, and `n_tokens`.
    """
    if rule not in get_args(Rule):
        raise ValueError(f"The rule is one of {get_args(Rule)}, not {rule!r}.")
    prepare_workers(docs.sparkSession)
    definition = read_tokenizer_definition(tokenizer_path)

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        encoder = library_encoder(definition)
        ids = encoder.encode(chunk["text"])
        lengths = Ragged.from_lists(chunk["lengths"])
        section_offsets = lengths_to_offsets(lengths.values)
        spans = _character_spans(chunk["text"], encoder.vocabulary.lengths[ids.values])
        section_idx, crosses_boundary = _assign_tokens_to_sections(
            *spans, section_offsets, rule
        )
        doc_offsets = section_offsets[lengths.offsets[:-1]][lengths.owners()]
        section_cols = {
            "name": chunk["names"].flatten(),
            "start": section_offsets[:-1] - doc_offsets,
            "end": section_offsets[1:] - doc_offsets,
            "n_tokens": np.bincount(section_idx, minlength=len(doc_offsets)),
        }
        return {
            "n_tokens": ids.lengths(),
            "n_crossing": ids.holding(crosses_boundary).sums(),
            "sections": lengths.holding(
                pa.record_batch(section_cols).to_struct_array()
            ).to_lists(),
        }

    sections_df = docs.select(F.col("doc_id").cast("long"), sections.alias("parts"))
    texts = F.transform(
        "parts", lambda part: F.coalesce(F.make_valid_utf8(part.text), F.lit(""))
    )
    concatenated_df = sections_df.select(
        "doc_id",
        F.concat_ws("", texts).alias("text"),
        F.transform(texts, lambda text: F.length(text)).alias("lengths"),
        F.col("parts.name").alias("names"),
    )
    return map_chunks(concatenated_df, count_chunk, _SCHEMA)


def _section(name: str, text: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), text.alias("text"))


def _character_spans(
    texts: pa.Array, token_byte_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start and exclusive end character offsets in the concatenated texts."""
    cumulative_chars = np.cumsum(
        Ragged.from_strings(texts).values >> 6 != 0b10, dtype=np.int32
    )
    byte_offsets = lengths_to_offsets(token_byte_lengths)
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def _assign_tokens_to_sections(
    starts: np.ndarray, ends: np.ndarray, section_offsets: np.ndarray, rule: Rule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section and whether it overlaps several, using an interval join."""
    first = np.searchsorted(section_offsets[1:], starts, "right")
    last = np.searchsorted(section_offsets[1:], ends, "left")
    crosses_boundary = first < last
    if rule != "majority":
        return first if rule == "first" else last, crosses_boundary

    crossing_idx = np.flatnonzero(crosses_boundary)
    candidates = Ragged.counting(
        last[crossing_idx] - first[crossing_idx] + 1, first[crossing_idx]
    )
    token_idx = crossing_idx[candidates.owners()]
    section_idx = candidates.values
    overlap_end = np.minimum(ends[token_idx], section_offsets[section_idx + 1])
    overlap = overlap_end - np.maximum(starts[token_idx], section_offsets[section_idx])
    first[crossing_idx] = section_idx[
        np.lexsort((-overlap, token_idx))[candidates.offsets[:-1]]
    ]
    return first, crosses_boundary
