"""Running aggregates over a global ordering, without shuffling all rows into one partition.

Rows are range-partitioned. Each partition evaluates its own window and combines the result with
one summary row from each preceding partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.scratch import checkpoint

_BLOCK = "order_block"


class OrderedRows:
    """Rows globally ordered by a sort key, which must be unique.

    The methods return columns to select from :attr:`rows`.
    """

    def __init__(self, df: DataFrame, order_by: Sequence[str]):
        # Range bounds are sampled, so checkpoint to keep partition assignments stable.
        self.rows = checkpoint(
            df.repartitionByRange(*order_by).withColumn(_BLOCK, F.spark_partition_id())
        )
        self._window = Window.partitionBy(_BLOCK).orderBy(*order_by)

    def position(self, start: int = 1) -> Column:
        """Return consecutive global row numbers beginning at ``start``."""
        offset = F.coalesce(self._carried(F.count("*"), sum), F.lit(0))
        return F.row_number().over(self._window).cast("bigint") + offset + (start - 1)

    def highest_before(self, column: str) -> Column:
        """Return the maximum of ``column`` over all preceding rows, or null for the first row."""
        local_max = F.max(column).over(
            self._window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.greatest(local_max, self._carried(F.max(column), max))

    def _carried(self, agg_expr: Column, combine: Callable) -> Column:
        """Return, for each row, the cumulative aggregate of all preceding partitions."""
        prefix_aggregates, acc = {}, None
        has_multiple_partitions = self.rows.rdd.getNumPartitions() > 1
        for partition_id, value in (
            sorted(self.rows.groupBy(_BLOCK).agg(agg_expr).collect())
            if has_multiple_partitions
            else []
        ):
            if acc is not None:
                prefix_aggregates[partition_id] = acc
            if value is not None:
                acc = value if acc is None else combine([acc, value])
        if not prefix_aggregates:
            return F.lit(None)
        return F.try_element_at(
            F.create_map(*map(F.lit, chain(*prefix_aggregates.items()))), F.col(_BLOCK)
        )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add a column that numbers the rows from ``start`` in the given order."""
    ordered = OrderedRows(df, order_by)
    return ordered.rows.select(*df.columns, ordered.position(start).alias(output_col))
