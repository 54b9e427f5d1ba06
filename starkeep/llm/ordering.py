"""Order documents by ascending `doc_id`, range-partitioned to avoid a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkeep.operators.ranges import bigint_array, quantile_boundaries, range_index
from starkeep.session import shuffle_partitions


def partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Range-partition and sort by id, then text, nulls first. Partition i holds `id_range` i."""
    starts = _compute_range_starts(docs)
    with_range = docs.withColumn("id_range", _assign_id_range(starts))
    return with_range.repartitionById(len(starts), "id_range").sortWithinPartitions(
        "doc_id", "text"
    )


def with_next(docs: DataFrame, **columns: Column) -> DataFrame:
    """Add `columns`, along with their values for the next document as `next_<name>`.

    Documents are ordered by id, then text, wrapping around from the last to the first. Rows with a
    null id are excluded from the ordering and get null `next_<name>` values. The rows with the
    first id of each range are replicated to the previous range, so texts are shuffled only once.
    """
    starts = _compute_range_starts(docs)
    null_id_range = F.pmod(F.hash("text"), F.lit(len(starts)))
    with_range = docs.withColumn(
        "id_range",
        F.when(F.isnull("doc_id"), null_id_range).otherwise(_assign_id_range(starts)),
    )
    is_range_start = F.col("doc_id") == F.get(bigint_array(starts), "id_range")
    range_offsets = F.when(is_range_start, F.lit([0, 1])).otherwise(F.lit([0]))
    partitioned = (
        with_range.withColumn("lent", F.explode(range_offsets))
        .withColumn("id_range", F.expr(f"pmod(id_range - lent, {len(starts)})"))
        .repartitionById(len(starts), "id_range")
        .withColumns(columns)
    )
    window = Window.partitionBy("id_range").orderBy("lent", "doc_id", "text")
    lead_columns = {
        f"next_{name}": F.when(F.isnotnull("doc_id"), F.lead(name).over(window))
        for name in columns
    }
    return (
        partitioned.withColumns(lead_columns).where("lent = 0").drop("lent", "id_range")
    )


def _compute_range_starts(docs: DataFrame) -> list[int]:
    """Return the start ids of roughly equal-sized ranges, at most one per shuffle partition."""
    ids = docs.select("doc_id").dropna()
    quantiles = quantile_boundaries(
        ids, ids.doc_id, shuffle_partitions(docs.sparkSession)
    )
    # Quantiles are doubles, which cannot represent every id exactly, so look up the real start ids.
    starts = ids.groupBy(_assign_id_range(quantiles).alias("id_range")).agg(
        F.min("doc_id").alias("start")
    )
    return sorted(row.start for row in starts.collect()) or [0]


def _assign_id_range(starts: Sequence[int]) -> Column:
    return range_index(F.col("doc_id"), starts)
