"""Skew-resistant window functions for partitions that may be too large for one task.

A standard window sends all rows for a key to one task. Here each key's rows are split into chunks
that are processed independently. Only the boundary rows are then shuffled together, to propagate
values between chunks. The result is the same as with a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starkeep.functions.timestamps import epoch_micros
from starkeep.operators.joins import hot_key_salts
from starkeep.operators.ranges import quantile_boundaries, range_index


class MergeableAggregate(NamedTuple):
    """An aggregate and a function to merge two partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda left, right: F.coalesce(left + right, left, right)
)
MAX = MergeableAggregate(F.max, F.greatest)
MIN = MergeableAggregate(F.min, F.least)


@dataclass(frozen=True, eq=False)
class Ordering:
    """A window partitioned by `keys` and sorted by the `order` columns, which must have no ties.

    `chunk` splits each partition into contiguous ranges, for example by the date of a timestamp.
    If it is omitted, standard windows are used.
    """

    keys: Sequence[str]
    order: Sequence[str]
    chunk: Column | None = None
    descending: bool = False

    def reversed(self) -> "Ordering":
        return replace(self, descending=not self.descending)

    def with_previous(
        self, df: DataFrame, columns: Sequence[str], name: str = "previous"
    ) -> DataFrame:
        """Add the previous row's `columns` as a struct, which is null for a key's first row."""
        values = F.struct(*columns)
        chunk_window = self._inside_chunks()
        if self.chunk is None:
            return df.withColumn(name, F.lag(values).over(self._window()))
        df = self._chunked(df).withColumns(
            {
                name: F.lag(values).over(chunk_window),
                "_followed": F.lead("_chunk").over(chunk_window),
            }
        )
        boundary_window = self._across_chunks(F.isnull(name) | F.isnull("_followed"))
        df = df.withColumn(name, F.coalesce(name, F.lag(values).over(boundary_window)))
        return df.drop("_chunk", "_followed")

    def with_next(
        self, df: DataFrame, columns: Sequence[str], name: str = "next"
    ) -> DataFrame:
        """Add the next row's `columns` as a struct, which is null for a key's last row."""
        return self.reversed().with_previous(df, columns, name)

    def with_running(
        self,
        df: DataFrame,
        agg: MergeableAggregate,
        *,
        inclusive: bool = True,
        **values: Column,
    ) -> DataFrame:
        """Add a running aggregate of each of `values`, including the current row if `inclusive`."""
        start = Window.unboundedPreceding
        chunk_window = self._inside_chunks()
        if self.chunk is None:
            frame = self._window().rowsBetween(start, 0 if inclusive else -1)
            return df.withColumns(
                {name: agg.aggregate(values[name]).over(frame) for name in values}
            )
        full_chunk_frame = chunk_window.rowsBetween(start, Window.unboundedFollowing)
        prior_chunks_frame = self._across_chunks(F.col("_opens")).rowsBetween(start, -1)
        running_frame = chunk_window.rowsBetween(start, 0 if inclusive else -1)

        # Each chunk's first row supplies the chunk total and receives the total of prior chunks.
        chunk_totals = {"_opens": F.row_number().over(chunk_window) == 1}
        prior_totals = {}
        running_totals = {}
        for name, value in values.items():
            carry_column = f"_carry_{name}"
            chunk_totals[carry_column] = agg.aggregate(value).over(full_chunk_frame)
            prior_totals[carry_column] = agg.aggregate(F.col(carry_column)).over(
                prior_chunks_frame
            )
            running_totals[name] = agg.combine(
                F.first(carry_column).over(full_chunk_frame),
                agg.aggregate(value).over(running_frame),
            )
        df = (
            self._chunked(df)
            .withColumns(chunk_totals)
            .withColumns(prior_totals)
            .withColumns(running_totals)
        )
        return df.drop("_chunk", *chunk_totals)

    def _chunked(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_chunk", F.struct(self.chunk))

    def _inside_chunks(self) -> WindowSpec:
        return self._window(F.col("_chunk"))

    def _across_chunks(self, is_boundary: Column) -> WindowSpec:
        """Return a window over each key's boundary rows; other rows stay partitioned by chunk."""
        return self._window(F.when(~is_boundary, F.col("_chunk")))

    def _window(self, *extra_keys: Column) -> WindowSpec:
        direction = F.desc if self.descending else F.asc
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(
            *map(direction, self.order)
        )


def apply_per_timeline(
    df: DataFrame,
    key: str,
    timestamp_column: str,
    transform: Callable[[DataFrame, Ordering], DataFrame],
) -> DataFrame:
    """Apply a transform that processes each key's rows independently, in timestamp order.

    Non-skewed keys are shuffled once for the whole transform. Only hot keys are chunked, at
    quantiles of their own timestamps, so that even a burst within one second is split.
    """
    (hot_keys,) = hot_key_salts(df, [[key]])
    is_hot = F.xxhash64(key).isin(*hot_keys)
    non_skewed_result = transform(
        df.where(~is_hot).repartition(key), Ordering([key], [timestamp_column])
    )
    if not hot_keys:
        return non_skewed_result
    boundaries = quantile_boundaries(
        df.where(is_hot), epoch_micros(timestamp_column), sum(hot_keys.values())
    )
    chunked_ordering = Ordering(
        [key],
        [timestamp_column],
        range_index(epoch_micros(timestamp_column), boundaries),
    )
    return non_skewed_result.unionByName(transform(df.where(is_hot), chunked_ordering))


def batch_ordering() -> Ordering:
    """Order rows with distinct `batch_id` values by landing time, chunked by month."""
    return Ordering([], ["batch_id"], F.substring("batch_id", 1, len("yyyyMM")))
