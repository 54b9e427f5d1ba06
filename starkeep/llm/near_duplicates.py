"""Near-duplicate document clustering with BagMinHash, LSH banding and exact Jaccard verification.

Two texts are linked if the weighted Jaccard similarity of their bags of word shingles reaches the
threshold. Duplicate classes are the connected components of the resulting graph. LSH buckets supply
the candidates, and every edge is verified on the bags without enumerating all pairs in a bucket:

1. Deduplicate identical texts.
2. Compare each text with the pivot (best-connected member) of each of its buckets. This resolves a
   group of near duplicates of any size with one comparison per member.
3. Prune a text from a large bucket if it and the other members have too many unique shingles to
   reach the threshold. This eliminates buckets caused by boilerplate or templates.
4. In buckets that still contain several groups, compare the remaining candidates exactly, in tiles
   of bounded size that return a spanning forest. The largest group is not compared with itself.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkeep.llm.arrays import Ragged, mix64
from starkeep.llm.bagminhash import compute_signatures, count_elements
from starkeep.llm.texts import (
    Columns,
    digest_of,
    select_id_and_text,
    map_chunks,
    row_struct,
)
from starkeep.llm.words import split_words, window_hashes
from starkeep.operators.components import with_component
from starkeep.operators.joins import split_match_candidates
from starkeep.session import shuffle_partitions
from starkeep.sources.scratch import Store, materialize, scratch_tables

_SIGNATURE_SIZE = 128
_MAX_FALSE_NEGATIVE_RATE = 1e-4
_LARGE_BUCKET_SIZE = 64
_SHINGLES_PER_SLICE = 1 << 20
_TEXTS_PER_SLICE = 512
_CELLS_PER_BATCH = 1 << 22
_ROW_KEY = ["doc_id", "digest"]


class Similarity(NamedTuple):
    """Shingle length in `words` and the inclusive similarity `threshold` for near duplicates.

    Words are split on ASCII whitespace and A-Z are lowercased. A text shorter than the shingle
    length forms a single shingle.
    """

    words: int = 5
    threshold: float = 0.8

    def banding(self) -> tuple[int, int]:
        """Return the number of LSH bands and the slots per band.

        Uses the longest bands with a false negative rate below 1 in 10,000 at the threshold.
        """
        for slots in range(_SIGNATURE_SIZE, 0, -1):
            bands = _SIGNATURE_SIZE // slots
            if (
                0 < self.threshold <= 1
                and (1 - self.threshold**slots) ** bands < _MAX_FALSE_NEGATIVE_RATE
            ):
                return bands, slots
        raise ValueError(f"No banding suits a threshold of {self.threshold}.")


def duplicate_classes(docs: DataFrame, config: Similarity = Similarity()) -> DataFrame:
    """Return `doc_id` and `class_id`, the smallest id among a document and its near duplicates.

    Texts without words match only exact duplicates; null and empty texts are treated as equal. Rows
    that share an id are classified independently by text. A null id gets a null `class_id`.
    """
    return _assign_classes(docs, config).select(
        "doc_id", F.col("head.doc_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Keep one row with the smallest id per duplicate class, plus all rows with a null id."""
    classified = _assign_classes(docs, config).where("doc_id IS NOT NULL")
    by_row_key = classified.groupBy(
        *_ROW_KEY, F.expr("head = struct(doc_id, digest) AS stays")
    )
    duplicate_keys = materialize(by_row_key.count().where("count > 1 OR NOT stays"))
    rows = _with_digests(docs, row_struct()).drop("text").where("doc_id IS NOT NULL")
    candidates, unmatched = split_match_candidates(rows, duplicate_keys, _ROW_KEY)
    flagged = candidates.dropDuplicates(_ROW_KEY).join(duplicate_keys, _ROW_KEY, "left")
    deduplicated = (
        flagged.where("stays IS NOT FALSE").select("row").union(unmatched.select("row"))
    )
    return deduplicated.select("row.*").union(docs.where(F.isnull("doc_id")))


def _with_digests(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return select_id_and_text(docs, *extra_columns).withColumn(
        "digest", digest_of("text")
    )


def _assign_classes(docs: DataFrame, config: Similarity) -> DataFrame:
    """Return each row's `doc_id` and `digest`, with those of its class representative as `head`.

    Aggregates are materialized before joins on potentially skewed keys, since adaptive query
    execution cannot otherwise split the skewed partitions.
    """
    docs = _with_digests(docs)
    with scratch_tables(docs.sparkSession) as store:
        schema = "doc_id long, digest binary, buckets array<long>"
        bucket_fn = partial(
            _compute_lsh_buckets, words=config.words, banding=config.banding()
        )
        bucketed = store(map_chunks(docs, bucket_fn, schema, limit=1 << 19))
        by_digest = bucketed.where("doc_id IS NOT NULL").groupBy("digest")
        texts = by_digest.agg(
            F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
        )
        texts = store(texts.withColumn("node", F.monotonically_increasing_id()))

        members = _members_of_shared_buckets(texts, store)
        candidate_keys = store(
            texts.select(*_ROW_KEY, "node").join(members, "node", "left_semi")
        )
        bags = store(_build_bags(docs, candidate_keys, config.words))
        pivot_edges = _link_to_pivots(members, bags, config.threshold, store)
        remaining = store(
            _get_remaining_candidates(
                members, bags, pivot_edges, config.threshold, store
            )
        )
        tile_edges = _links_in_tiles(
            _merge_buckets(remaining, store), bags, config.threshold, store
        )
        edges = tile_edges.union(pivot_edges.select("node", "pivot.node"))

        classes = store(with_component(texts.drop("buckets"), "node", store(edges)))
        head = F.min(F.struct("doc_id", "digest")).alias("head")
        heads = classes.join(store(classes.groupBy("component").agg(head)), "component")
        rows = bucketed.join(heads.select("digest", "head"), "digest", "left")
        head_or_null = F.when(F.isnotnull("doc_id"), F.col("head")).alias("head")
        return materialize(rows.select("doc_id", "digest", head_or_null))


def _members_of_shared_buckets(texts: DataFrame, store: Store) -> DataFrame:
    """Return `bucket`, `size`, `node` and `standing` for buckets with more than one member.

    `standing` ranks a node by the total size of its shared buckets.
    """
    members = texts.select("node", F.explode("buckets").alias("bucket"))
    sizes = store(
        members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    total_size = F.sum("size").over(Window.partitionBy("node")).alias("mates")
    return store(
        members.join(sizes, "bucket").withColumn(
            "standing", F.struct(total_size, "node")
        )
    )


def _build_bags(docs: DataFrame, keys: DataFrame, words: int) -> DataFrame:
    candidates, _ = split_match_candidates(docs, keys, ["doc_id"])
    rows = (
        candidates.dropDuplicates(_ROW_KEY).join(keys, _ROW_KEY).select("node", "text")
    )
    schema = "node long, weight long, bag array<long>"
    return map_chunks(rows, partial(_compute_chunk_bags, words=words), schema)


def _link_to_pivots(
    members: DataFrame, bags: DataFrame, threshold: float, store: Store
) -> DataFrame:
    """Link each `node` to the pivots of its buckets that meet the similarity threshold.

    The `pivot` column holds the pivot's `standing` struct.
    """
    pivots = store(members.groupBy("bucket").agg(F.max("standing").alias("pivot")))
    candidates = (
        members.join(pivots, "bucket")
        .where("node != pivot.node")
        .select("node", "pivot")
    )
    pivot_bags = bags.toDF("pivot_node", "pivot_weight", "pivot_bag")
    node_bags = candidates.distinct().join(bags, "node")
    pairs = node_bags.join(pivot_bags, F.expr("pivot.node = pivot_node"))
    overlap = F.size(F.array_intersect("bag", "pivot_bag")).alias("overlap")
    total = (F.col("weight") + F.col("pivot_weight")).alias("total")
    overlaps = store(pairs.select("node", "pivot", overlap, total))
    return overlaps.where(F.expr("overlap / (total - overlap)") >= threshold)


def _get_remaining_candidates(
    members: DataFrame,
    bags: DataFrame,
    pivot_edges: DataFrame,
    threshold: float,
    store: Store,
) -> DataFrame:
    """Return `bucket`, `node`, `weight` and `label` for the candidates left after pruning.

    Nodes share a `label` only if they are already connected.
    """
    is_large = F.col("size") > _LARGE_BUCKET_SIZE
    large_bucket_nodes = members.where(is_large).select("node")
    shingles = bags.join(large_bucket_nodes, "node", "left_semi").select(
        "node", F.explode("bag")
    )
    counts = shingles.groupBy("col").agg(
        F.count("*").alias("holders"), F.min("node").alias("node")
    )
    unique = counts.where("holders = 1").groupBy("node").agg(F.count("*").alias("own"))
    labels = pivot_edges.groupBy("node").agg(F.max("pivot")["node"].alias("label"))
    nodes = (
        bags.select("node", "weight")
        .join(unique, "node", "left")
        .join(labels, "node", "left")
    )
    unresolved = members.where("size > 2").drop("standing")
    candidates = store(unresolved.join(nodes.fillna(0, "own"), "node"))
    min_unique = (
        candidates.where(is_large)
        .groupBy("bucket")
        .agg(F.min("own").alias("least_own"))
    )
    # Jaccard upper bound: unique shingles count toward the union but never the intersection.
    may_match = F.expr("(weight - own) / (weight + least_own)") >= threshold
    return (
        candidates.join(store(min_unique), "bucket", "left")
        .where(~is_large | may_match)
        .select("bucket", "node", "weight", F.coalesce("label", "node").alias("label"))
    )


def _merge_buckets(members: DataFrame, store: Store) -> DataFrame:
    """Merge the members of multi-label buckets by each bucket's most frequent label, `largest`.

    Similar texts collide in many bands, so merging avoids comparing them repeatedly.
    """
    label_counts = members.groupBy("bucket", "label").count()
    buckets = label_counts.groupBy("bucket").agg(
        F.max(F.struct("count", "label"))["label"].alias("largest"),
        F.count("*").alias("labels"),
    )
    multi_label = members.join(store(buckets.where("labels > 1")), "bucket")
    return store(multi_label.select("largest", "node", "weight", "label").distinct())


def _links_in_tiles(
    members: DataFrame, bags: DataFrame, threshold: float, store: Store
) -> DataFrame:
    """Find edges between the labels of each merged bucket by tiled pairwise comparison.

    Members are hashed into slices, with those of the largest label numbered last. A tile is a pair
    of slices, at least one of which is outside that label. Subject to the size limits, slices are
    small enough for a large merged bucket to yield a few tiles per shuffle partition.
    """
    target_size = F.count("*") / math.sqrt(8 * shuffle_partitions(members.sparkSession))
    slice_size = F.least(
        F.greatest(target_size, F.lit(_LARGE_BUCKET_SIZE)), F.lit(_TEXTS_PER_SLICE)
    )

    def count_slices(mask: Column) -> Column:
        shingles = F.sum(F.when(mask, F.col("weight")))
        return F.ceil(
            F.greatest(F.count_if(mask) / slice_size, shingles / _SHINGLES_PER_SLICE)
        )

    in_largest = F.col("label") == F.col("largest")
    slice_counts = members.groupBy("largest").agg(
        count_slices(~in_largest).alias("outside"),
        count_slices(in_largest).alias("inside"),
    )
    slice_sql = """IF(label = largest,
        outside + pmod(xxhash64(node), inside), pmod(xxhash64(node), outside))"""
    partners_sql = "array_remove(sequence(0L, outside + IF(label = largest, 0, inside) - 1), slice)"
    tiled = (
        members.join(store(slice_counts), "largest")
        .join(bags.select("node", "bag"), "node")
        .withColumn("slice", F.expr(slice_sql))
        .withColumn("partner", F.explode(F.expr(partners_sql)))
        .selectExpr(
            "largest",
            "least(slice, partner) low",
            "greatest(slice, partner) high",
            "label",
            "bag",
        )
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        label = tile["label"].to_numpy()
        adjacency = (
            _jaccard_similarities(Ragged.from_lists(tile["bag"].combine_chunks()))
            >= threshold
        )
        root = label[_label_components(adjacency)]
        return pa.table({"source": label[label != root], "target": root[label != root]})

    tiles = tiled.groupBy("largest", "low", "high")
    return tiles.applyInArrow(find_tile_edges, "source long, target long").distinct()


def _hash_shingles(texts: pa.Array, size: int) -> Ragged:
    words = split_words(texts, lower=True).hashes
    padding = np.where(words.lengths() > 0, np.maximum(size - words.lengths(), 0), 0)
    return window_hashes(words.padded(0, after=padding), size)


def _compute_lsh_buckets(
    chunk: pa.RecordBatch, words: int, banding: tuple[int, int]
) -> Columns:
    """Hash each band of each text's signature to a bucket. Texts without words get no buckets."""
    bands, slots = banding
    shingles = _hash_shingles(chunk["text"], words)
    has_words = shingles.lengths() > 0
    signatures = compute_signatures(*count_elements(shingles), bands * slots)[
        has_words
    ].view(np.uint32)
    buckets = np.arange(bands, dtype=np.uint64)
    for slot in range(slots):
        buckets = mix64(mix64(buckets) + signatures[:, slot::slots])
    rows = Ragged.counting(has_words * bands)
    return {"buckets": rows.holding(buckets.ravel().view(np.int64)).to_lists()}


def _compute_chunk_bags(chunk: pa.RecordBatch, words: int) -> Columns:
    """Encode shingle multisets as sets, with a distinct element for each occurrence."""
    shingles = _hash_shingles(chunk["text"], words)
    elements, weights = count_elements(shingles)
    occurrences = Ragged.counting(weights).values
    occurrence_ids = np.repeat(elements.values, weights).view(np.int64) + occurrences
    return {
        "weight": shingles.lengths(),
        "bag": shingles.holding(occurrence_ids).to_lists(),
    }


def _jaccard_similarities(bags: Ragged) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities in a tile using incidence matrix products."""
    element_ids = pa.array(bags.values).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(element_ids) > 1
    shared_mask = is_shared[element_ids]
    row = bags.owners()[shared_mask]
    column = (np.cumsum(is_shared) - 1)[element_ids[shared_mask]]
    overlap = np.zeros((len(bags), len(bags)))
    num_columns = is_shared.sum()
    batch_width = _CELLS_PER_BATCH // len(bags)
    for start in range(0, num_columns, batch_width):
        in_batch = (column >= start) & (column < start + batch_width)
        incidence = np.zeros(
            (len(bags), min(batch_width, num_columns - start)), np.float32
        )
        incidence[row[in_batch], column[in_batch] - start] = 1
        overlap += incidence @ incidence.T
    return overlap / (np.add.outer(bags.lengths(), bags.lengths()) - overlap)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        propagated = labels[np.where(adjacency, labels, labels[:, None]).min(axis=1)]
        if (propagated >= labels).all():
            return labels
        labels = np.minimum(labels, propagated)
