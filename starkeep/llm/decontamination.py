"""Benchmark decontamination using a set similarity join with prefix filtering.

A *window* is a fixed-length run of words from a benchmark item, or the whole item if it is shorter.
It is represented as a set of positional word shingles. Its *containment* in a document span of the
same length is the fraction of its shingles that appear in the span at the same positions.

A span that is missing at most k of a window's shingles must include at least one of any k + 1 of
them. Shingles are therefore sorted by corpus frequency, and only each window's k + 1 rarest, its
*prefix*, are joined with the documents (Chaudhuri, Ganti and Kaushik, "A primitive operator for
similarity joins in data cleaning", 2006). Length and position filters then prune spans that cannot
contain the window, and the rest are verified word by word. Hashes only generate candidates.

The search scans the texts twice and never shuffles them. A size-capped Bloom filter drops most of
their shingles before the joins. A benchmark that saturates the filter slows the job down but does
not change the result.
"""

import operator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.text import ascii_lower
from starkeep.llm.arrays import Ragged
from starkeep.llm.texts import (
    Columns,
    digest_of,
    select_id_and_text,
    map_chunks,
    row_struct,
    text_or_empty,
)
from starkeep.llm.words import ALPHANUMERIC, split_words, window_hashes
from starkeep.operators.joins import split_match_candidates
from starkeep.sources.scratch import materialize, scratch_tables

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SHINGLE_WORDS = 3
_MOST_FILTER_CELLS = 1 << 21
# Each shingle sets four bits in one 64-bit Bloom filter cell, indexed by its hash at these shifts.
_BIT_SHIFTS = (32, 38, 44, 50)
_ROW_KEY = ["doc_id", "digest"]
_PROBE_SCHEMA = """doc_id long, digest binary, n_words long,
    shingle long, inside int, context string, places array<long>"""


class Overlap(NamedTuple):
    """Window length (`words`) and minimum fraction of shingles that must match (`containment`).

    A `containment` of 1 requires a word-for-word match, while lower values tolerate some word
    substitutions. A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z is
    case-folded.
    """

    words: int = 10
    containment: float = 1.0


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: Overlap = Overlap()
) -> DataFrame:
    """Measure each document's overlap with the benchmark.

    Returns `doc_id`, `n_words`, `n_hit` (words covered by a matched window) and sorted `item_ids`.

    `benchmark` must have `item_id` and `text` columns. Items with no words never match, duplicate
    ids are listed once, and items with a null id count toward `n_hit` but are not listed.
    """
    return _find_contaminated_rows(docs, benchmark, config).drop("digest")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: Overlap = Overlap()
) -> DataFrame:
    """Drop documents that match any benchmark window."""
    overlap_df = _find_contaminated_rows(docs, benchmark, config)
    contaminated_df = materialize(
        overlap_df.where("n_hit > 0").select(_row_key(), "n_hit").distinct()
    )
    rows = select_id_and_text(docs, row_struct()).withColumn(
        "digest", digest_of("text")
    )
    candidates_df, unmatched_df = split_match_candidates(
        rows.select(_row_key(), "row"), contaminated_df, ["key"]
    )
    clean_df = candidates_df.join(contaminated_df, "key", "left").where("n_hit IS NULL")
    return clean_df.select("row").union(unmatched_df.select("row")).select("row.*")


def _row_key() -> Column:
    """Build a join key that distinguishes rows sharing an id. The struct makes it null-safe."""
    return F.struct(*_ROW_KEY).alias("key")


def _find_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, config: Overlap
) -> DataFrame:
    if config.words < 1 or not 0 < config.containment <= 1:
        raise ValueError(f"{config} needs a word and a containment above 0, up to 1.")
    docs = select_id_and_text(docs)
    with scratch_tables(docs.sparkSession) as write_scratch:
        item_windows = write_scratch(_build_benchmark_windows(benchmark, config.words))
        windows = write_scratch(item_windows.drop("item_id").distinct())
        shingles = windows.select(
            "*", F.posexplode("shingles").alias("place", "shingle")
        )
        counts = write_scratch(_count_corpus_shingles(docs, _Sieve.of(shingles)))
        prefixes = write_scratch(
            _select_prefix_shingles(shingles, counts, config.containment)
        )

        probe_chunk = partial(
            _build_probes, sieve=_Sieve.of(prefixes), reach=config.words
        )
        docs = docs.withColumn("digest", digest_of("text"))
        probes = write_scratch(map_chunks(docs, probe_chunk, _PROBE_SCHEMA))

        matches = _verify_matches(probes, prefixes).join(item_windows, "words")
        hits = matches.groupBy("key").agg(
            _count_covered_words(F.collect_set("stretch")).alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        doc_rows = probes.where("shingle IS NULL").select(
            *_ROW_KEY, "n_words", _row_key()
        )
        overlap_df = doc_rows.join(hits, "key", "left").drop("key").fillna(0, "n_hit")
        return materialize(
            overlap_df.withColumn("item_ids", F.coalesce("item_ids", F.array()))
        )


class _Sieve(NamedTuple):
    """Broadcast Bloom filter over shingle hashes. `sizes` lists the shingle lengths in words."""

    sizes: list[int]
    cells: Broadcast

    @classmethod
    def of(cls, shingles: DataFrame) -> "_Sieve":
        count, sizes = shingles.agg(
            F.count("*"), F.collect_set("shingle_words")
        ).first()
        cells = np.zeros(min(1 << count.bit_length(), _MOST_FILTER_CELLS), np.int64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int((shingle >> {shift}) & 63))" for shift in _BIT_SHIFTS
        )
        cell_idx = F.col("shingle").bitwiseAND(len(cells) - 1).alias("cell")
        masks = (
            shingles.groupBy(cell_idx)
            .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        cells[masks["cell"].to_numpy()] = masks["bits"].to_numpy()
        return cls(sizes, shingles.sparkSession.sparkContext.broadcast(cells))

    def sift(self, words: Ragged) -> np.ndarray:
        """Return a (text index, word offset, hash) row for each shingle that passes the filter."""
        cells = self.cells.value
        results = [np.zeros((0, 3), np.int64)]
        for size in self.sizes:
            shingles = window_hashes(words, size)
            hashes = shingles.values.view(np.int64)
            candidates = np.arange(len(hashes))
            for shift in _BIT_SHIFTS:
                keys = hashes[candidates]
                candidates = candidates[
                    cells[keys & len(cells) - 1] >> (keys >> shift & 63) & 1 == 1
                ]
            text_idx = np.searchsorted(shingles.offsets, candidates, "right") - 1
            results.append(
                np.column_stack(
                    [
                        text_idx,
                        candidates - shingles.offsets[text_idx],
                        hashes[candidates],
                    ]
                )
            )
        return np.concatenate(results)


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _build_benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Return one row per sliding window with `item_id`, `words`, `shingles` and `shingle_words`."""

    def hash_shingles(chunk: pa.RecordBatch) -> Columns:
        word_hashes = split_words(chunk["text"], ALPHANUMERIC, lower=True).hashes
        sizes = word_hashes.lengths().clip(1, min(_SHINGLE_WORDS, length))
        hashes_by_size = {
            size: window_hashes(word_hashes, size) for size in set(sizes.tolist())
        }
        shingles = [
            hashes_by_size[size][i].view(np.int64) for i, size in enumerate(sizes)
        ]
        return {"shingles": shingles, "shingle_words": sizes}

    items = benchmark.select("item_id", text_or_empty().alias("text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, text string, shingles array<long>, shingle_words int"
    starts = F.expr(f"sequence(1, greatest(size(words) - {length} + 1, 1))")
    return (
        map_chunks(items, hash_shingles, schema)
        .where("size(shingles) > 0")
        .withColumn("words", _extract_words(ascii_lower("text")))
        .withColumn("start", F.explode(starts))
        .selectExpr(
            "item_id",
            f"slice(words, start, {length}) AS words",
            f"slice(shingles, start, {length} - shingle_words + 1) AS shingles",
            "shingle_words",
        )
    )


def _count_corpus_shingles(docs: DataFrame, sieve: _Sieve) -> DataFrame:
    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        candidates = sieve.sift(
            split_words(chunk["text"], ALPHANUMERIC, lower=True).hashes
        )
        return dict(
            zip(("shingle", "uses"), np.unique(candidates[:, 2], return_counts=True))
        )

    counts = map_chunks(docs.select("text"), count_chunk, "shingle long, uses long")
    return counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))


def _select_prefix_shingles(
    shingles: DataFrame, counts: DataFrame, containment: float
) -> DataFrame:
    """Select each window's rarest shingles, at least one of which is in every matching span."""
    by_frequency = F.sort_array(
        F.collect_list(F.struct("uses", "place", "shingle"))
    ).alias("ordered")
    shingles_with_counts = shingles.join(counts, "shingle", "left").fillna(0, "uses")
    return (
        shingles_with_counts.groupBy("words", "shingle_words")
        .agg(by_frequency)
        .withColumn("needed", F.ceil(F.round(F.size("ordered") * containment, 9)))
        .selectExpr("*", "inline(slice(ordered, 1, int(size(ordered) - needed + 1)))")
        .where("uses > 0")
        .drop("ordered", "uses")
    )


def _build_probes(chunk: pa.RecordBatch, sieve: _Sieve, reach: int) -> Columns:
    """Emit one row per document, plus one per shingle that passes the Bloom filter.

    `context` holds the surrounding words that a window could cover, and `inside` is the shingle's
    word offset within it. Occurrences with the same shingle, offset and context in a document are
    collapsed into one row, with their positions listed in `places`.
    """
    words = split_words(chunk["text"], ALPHANUMERIC, lower=True)
    text_idx, positions, hashes = sieve.sift(words.hashes).T
    text_offsets = words.hashes.offsets[text_idx]
    lengths = words.hashes.lengths()
    starts = np.maximum(positions - reach + 1, 0)
    ends = np.minimum(positions + reach, lengths[text_idx])
    spans = zip(
        words.starts[text_offsets + starts], words.ends[text_offsets + ends - 1]
    )
    contexts = (words.data[start:stop] for start, stop in spans)
    positions_by_probe = {(i, None, None, None): [] for i in range(len(chunk))}
    for probe, pos in zip(
        zip(text_idx, hashes, positions - starts, contexts), positions.tolist()
    ):
        positions_by_probe.setdefault(probe, []).append(pos)
    row_idx, shingles, context_offsets, contexts = map(list, zip(*positions_by_probe))
    return {name: chunk[name].take(row_idx) for name in _ROW_KEY} | {
        "n_words": lengths[row_idx],
        "shingle": shingles,
        "inside": context_offsets,
        "context": contexts,
        "places": list(positions_by_probe.values()),
    }


def _verify_matches(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the row `key`, matched span (`stretch`) and window `words` of each verified match."""
    within_bounds = "before >= 0 AND before + size(words) <= size(context)"
    match_count = """size(filter(sequence(1, size(words) - shingle_words + 1), i ->
        slice(words, i, shingle_words) = slice(context, before + i, shingle_words)))"""
    return (
        probes.withColumn("context", _extract_words(F.col("context")))
        .join(prefixes, "shingle")
        .withColumn("before", F.col("inside") - F.col("place"))
        .where(f"IF({within_bounds}, {match_count}, 0) >= needed")
        .select(_row_key(), "words", "place", F.explode("places").alias("at"))
        .withColumn("start", F.col("at") - F.col("place"))
        .selectExpr(
            "key", "words", "struct(start, start + size(words) AS end) AS stretch"
        )
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of the spans.

    Starts and ends are sorted independently, and each interval is clipped at the next start so that
    overlaps are counted once.
    """
    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    clipped_ends = F.zip_with(
        ends,
        F.slice(starts, 2, F.size(starts)),
        lambda end, next_start: F.least(end, next_start),
    )
    lengths = F.zip_with(starts, clipped_ends, lambda start, end: end - start)
    return F.aggregate(lengths, F.lit(0).cast("long"), operator.add)
