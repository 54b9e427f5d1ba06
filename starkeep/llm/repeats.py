"""Substring deduplication by prefix doubling.

A window of words can only occur in another document if both of its halves do. The first level
therefore compares all short windows, and each subsequent level doubles the window length and checks
only windows whose halves both survived the previous level (Karp, Miller and Rosenberg, "Rapid
identification of repeated patterns in strings, trees and arrays", 1972). This repeats until no
candidates remain or the target length is reached. In the final step, the halves may overlap.

Each level hash-partitions its candidates into buckets, then shuffles the survivors back to their
documents. One row per window would be many times the size of the text, so windows are shuffled in
compressed packets (see `packets`). For each key, chunks and buckets retain only the windows from
the first document and at most one later duplicate. The rest are emitted immediately, so memory
usage does not grow with the number of duplicates.

Intermediate levels act as prefilters, and their buckets compare 32-bit keys. All duplicates of a
window map to the same bucket, so a hash collision there can only add false positives. Chunks and
final-level buckets compare 64-bit keys. Both have a fixed size, so the error rate is about one
window in 10^13 regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.llm.arrays import Ragged, mix64, lengths_to_offsets, run_offsets
from starkeep.llm.packets import PACKET_SCHEMA, Route
from starkeep.llm.texts import Columns, select_id_and_text, map_chunks
from starkeep.llm.words import Words, split_words, window_hashes
from starkeep.operators.groups import union_all
from starkeep.sources.scratch import Store, materialize, scratch_tables

_WINDOWS_PER_BUCKET = 1 << 19
_MIN_BUCKETS = 64
_BYTES_PER_WORD = 6
_CHUNK_BYTES = 3 << 20

# `variant` is a hash of the text that distinguishes rows with the same id.
_WINDOW = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("variant", "<i4"), ("start", "<i4")]
)
_SURVIVOR_SCHEMA = "doc_id long, variant int, starts array<int>"


def remove_repeats(
    docs: DataFrame, length: int = 13, initial_length: int = 4
) -> DataFrame:
    """Remove every window of `length` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input. Returns `doc_id`, `n_words`, `n_removed`, the `removed` word ranges
    (`start` and exclusive `end`) and `text`, the remaining words joined by single spaces.

    Repeats within a document or between rows with the same id are kept. Rows with a null id are
    excluded from matching: they neither lose words nor cause removals from other rows.
    """
    if min(length, initial_length) < 1:
        raise ValueError("A window has at least one word.")
    docs = select_id_and_text(docs).withColumn("variant", F.hash("text"))
    with scratch_tables(docs.sparkSession) as store:
        level = _Level.first(docs, min(initial_length, length))
        while level.length < length and level.candidates:
            level = level.doubled(store(level.survivors(exact=False)), up_to=length)
        repeats_df = materialize(level.survivors(exact=True, later_only=True))

    schema = """doc_id long, n_words long, n_removed long,
        removed array<struct<start long, end long>>, text string"""
    joined_df = docs.join(repeats_df, ["doc_id", "variant"], "left")
    return map_chunks(joined_df, partial(_remove_covered_words, length=length), schema)


def longest_repeats(docs: DataFrame, initial_length: int = 8) -> DataFrame:
    """Return each `doc_id` and the `length` of its longest passage shared with another document.

    The length is rounded down to `initial_length` times a power of two (1, 2, 4, ...). Documents
    with a null id or no shared passage of at least `initial_length` words are omitted. Rows with
    the same id produce a single output row.
    """
    docs = select_id_and_text(docs).withColumn("variant", F.hash("text"))
    with scratch_tables(docs.sparkSession) as store:
        lengths_df = union_all(
            _iter_level_survivors(_Level.first(docs, initial_length), store)
        )
        return materialize(
            lengths_df.groupBy("doc_id").agg(F.max("length").alias("length"))
        )


class _Level:
    """Candidate windows of a single length.

    The first level includes all windows. Later levels include only those whose halves both survived
    the previous level.
    """

    def __init__(
        self,
        docs: DataFrame,
        length: int,
        num_candidates: int,
        halves: DataFrame | None,
        step: int,
    ):
        self.docs = docs
        self.length = length
        self.candidates = num_candidates
        self._halves, self._step = halves, step

    @classmethod
    def first(cls, docs: DataFrame, length: int) -> "_Level":
        docs = docs.where("doc_id IS NOT NULL")
        total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        return cls(docs, length, -(-total_bytes // _BYTES_PER_WORD), None, 0)

    def doubled(self, survivors_df: DataFrame, up_to: float = float("inf")) -> "_Level":
        length = min(2 * self.length, up_to)
        count = survivors_df.agg(F.sum(F.size("starts"))).first()[0] or 0
        return _Level(
            self.docs, length, count, survivors_df.drop("variant"), length - self.length
        )

    def survivors(self, *, exact: bool, later_only: bool = False) -> DataFrame:
        """Return, per document, the `starts` of candidates that also occur in another document.

        With `later_only`, the other document must have a smaller id. Unless `exact` is set, the
        result may include a few false positives.
        """
        input_df = (
            self.docs
            if self._halves is None
            else self.docs.join(self._halves, "doc_id")
        )
        num_buckets = max(self.candidates // _WINDOWS_PER_BUCKET, _MIN_BUCKETS)
        length = self.length
        step = self._step
        route = Route.to(num_buckets, _WINDOW)

        def pack_candidates(chunk: pa.RecordBatch) -> Columns:
            windows, bucket_ids = _get_candidate_windows(
                chunk, length, step, num_buckets, exact
            )
            matched, retained = _resolve_windows(windows, later_only)
            if not exact:
                # Truncate only after resolving: equal 32-bit keys can belong to different buckets.
                windows["key"] >>= 32
            # Already resolved duplicates go to negative bucket ids, which skip the comparison.
            resolved = _drop_keys(windows[matched & ~retained])
            return route.pack(
                np.concatenate([resolved, windows[retained]]),
                np.concatenate(
                    [-1 - _document_bucket(resolved, num_buckets), bucket_ids[retained]]
                ),
            )

        def find_duplicates(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            buffered = np.zeros(0, _WINDOW)
            emitted_idx = np.zeros(0, np.int64)
            for windows in route.unpack(batches):
                if key[0].as_py() >= 0:
                    windows = np.concatenate([buffered, windows])
                    matched, retained = _resolve_windows(windows, later_only)
                    newly_matched = matched.copy()
                    newly_matched[emitted_idx] = False
                    buffered = windows[retained]
                    emitted_idx = np.flatnonzero(matched[retained])
                    windows = _drop_keys(windows[newly_matched])
                yield pa.record_batch(
                    route.pack(windows, _document_bucket(windows, num_buckets))
                )

        def collect_survivors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _group_by_document(np.concatenate(list(route.unpack(batches))))

        candidates_df = map_chunks(
            input_df, pack_candidates, PACKET_SCHEMA, _CHUNK_BYTES
        )
        matches_df = route.deliver(candidates_df).applyInArrow(
            find_duplicates, PACKET_SCHEMA
        )
        return route.deliver(matches_df).applyInArrow(
            collect_survivors, _SURVIVOR_SCHEMA
        )


def _iter_level_survivors(level: _Level, store: Store) -> Iterator[DataFrame]:
    while True:
        survivors_df = store(level.survivors(exact=True))
        yield survivors_df.select("doc_id", F.lit(level.length).alias("length"))
        level = level.doubled(survivors_df)
        if not level.candidates:
            return


def _get_candidate_windows(
    chunk: pa.RecordBatch, length: int, step: int, num_buckets: int, exact: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's candidate windows and their bucket ids.

    `step` is the offset, in words, of each window's second half.
    """
    words = split_words(chunk["text"]).hashes
    keys = window_hashes(words, length)
    row_idx = keys.owners()
    starts = keys.positions()
    selected = slice(None)
    if step:
        survived = _starts_to_mask(words, chunk["starts"])
        word_idx = words.offsets[row_idx] + starts
        selected = np.flatnonzero(survived[word_idx] & survived[word_idx + step])
    row_idx = row_idx[selected]
    windows = np.zeros(len(row_idx), _WINDOW)
    windows["key"] = keys.values[selected]
    windows["doc_id"], windows["start"] = (
        chunk["doc_id"].to_numpy()[row_idx],
        starts[selected],
    )
    if exact:
        windows["variant"] = chunk["variant"].to_numpy()[row_idx]
    return windows, (
        window_hashes(words, length, seed=1).values[selected] % num_buckets
    ).view(np.int64)


def _starts_to_mask(words: Ragged, starts: pa.Array) -> np.ndarray:
    """Convert per-row `starts` to a boolean mask over all words.

    Positions past the end of a text, which prefiltering can produce, are ignored.
    """
    positions = Ragged.from_lists(starts)
    row_idx = positions.owners()
    word_idx = words.offsets[row_idx] + positions.values
    mask = np.zeros(len(words.values), bool)
    mask[word_idx[word_idx < words.offsets[row_idx + 1]]] = True
    return mask


def _resolve_windows(
    windows: np.ndarray, later_only: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the windows matched so far and those retained for further comparison.

    For each key, windows with the smallest `doc_id` are retained. Unless `later_only` is set, one
    later duplicate is also retained, so that subsequent rows with the smallest id still match.
    """
    encoded_keys = pa.array(windows["key"]).dictionary_encode()
    key_idx = encoded_keys.indices.to_numpy()
    num_keys = len(encoded_keys.dictionary)
    min_doc_id = np.full(num_keys, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, key_idx, windows["doc_id"])
    is_later = windows["doc_id"] > min_doc_id[key_idx]
    retained = ~is_later
    if later_only:
        return is_later, retained
    duplicate_idx = np.full(num_keys, -1)
    duplicate_idx[key_idx[is_later]] = np.flatnonzero(is_later)
    is_shared = duplicate_idx >= 0
    retained[duplicate_idx[is_shared]] = True
    return is_shared[key_idx], retained


def _drop_keys(windows: np.ndarray) -> np.ndarray:
    windows["key"] = 0
    return windows


def _document_bucket(windows: np.ndarray, num_buckets: int) -> np.ndarray:
    """Bucket windows by a hash of `doc_id` to co-locate each document's survivors."""
    return (mix64(windows["doc_id"].astype(np.uint64)) % num_buckets).view(np.int64)


def _group_by_document(windows: np.ndarray) -> pa.RecordBatch:
    windows = windows.take(np.lexsort((windows["variant"], windows["doc_id"])))
    offsets = run_offsets(windows["doc_id"], windows["variant"])
    doc_keys = {name: windows[name][offsets[:-1]] for name in ("doc_id", "variant")}
    return pa.record_batch(
        doc_keys | {"starts": Ragged(windows["start"], offsets).to_lists()}
    )


def _remove_covered_words(chunk: pa.RecordBatch, length: int) -> Columns:
    words = split_words(chunk["text"])
    word_idx = np.arange(len(words.starts))
    last_start = np.where(
        _starts_to_mask(words.hashes, chunk["starts"]), word_idx, -length
    )
    removed = words.hashes.holding(
        word_idx - np.maximum.accumulate(last_start) < length
    )
    return {
        "n_words": removed.lengths(),
        "n_removed": removed.sums(),
        "removed": _mask_to_ranges(removed),
        "text": _join_kept_words(words, ~removed.values),
    }


def _mask_to_ranges(mask: Ragged) -> pa.ListArray:
    """Return the `start` and exclusive `end` of every run of true values in each row."""
    padded = mask.padded(False, after=1)
    starts, ends = (
        np.flatnonzero(np.diff(padded.values, prepend=False)).reshape(-1, 2).T
    )
    runs = Ragged(starts, np.searchsorted(starts, padded.offsets))
    row_offsets = padded.offsets[runs.owners()]
    ranges = pa.record_batch({"start": starts - row_offsets, "end": ends - row_offsets})
    return runs.holding(ranges.to_struct_array()).to_lists()


def _join_kept_words(words: Words, keep_mask: np.ndarray) -> pa.StringArray:
    bounds = np.column_stack([words.starts[keep_mask], words.ends[keep_mask]]).ravel()
    gaps_and_words = Ragged(
        np.frombuffer(words.data, np.uint8), np.r_[0, bounds, len(words.data)]
    )
    kept_words = (
        gaps_and_words.to_binaries()
        .take(np.arange(1, len(bounds), 2))
        .view(pa.string())
    )
    return pc.binary_join(
        Ragged(
            kept_words, lengths_to_offsets(keep_mask)[words.hashes.offsets]
        ).to_lists(),
        " ",
    )
