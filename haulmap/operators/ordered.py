"""Running totals, lag/lead and forward fill over ordered groups that may be too large for one task.

A regular window sends a whole group to one task. Here the rows are first range-partitioned into balanced
slices. Windows run per group and slice, and one summary row per slice carries state across slice boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from haulmap.runtime.scratch import materialize
from haulmap.runtime.tasks import get_max_task_rows


@dataclass(frozen=True)
class OrderedGroups:
    """Groups of rows, each sorted by ``order`` with no ties. Without ``group`` columns, all rows form one group."""

    sliced: DataFrame
    group: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, group: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition ``df`` into slices. The ``group`` columns must be non-null; nulls in ``order`` sort first."""
        sliced = df.repartitionByRange(*group, *order).withColumn(
            "_slice", spark_partition_id()
        )
        return cls(materialize(sliced), tuple(group), tuple(order))

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, excluding the internal slice ID."""
        return self.sliced.drop("_slice")

    def where(self, condition: Column | str) -> "OrderedGroups":
        """Filter rows by ``condition``, preserving their slice assignments."""
        return replace(self, sliced=materialize(self.sliced.where(condition)))

    def with_totals(self, **amounts: Column) -> "OrderedGroups":
        """Add the inclusive cumulative sum ``running_<name>`` and the group total ``total_<name>`` for each amount."""
        keys = [*self.group, "_slice"]
        group_window = Window.partitionBy(*self.group)
        prior_slices = group_window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        slice_totals = self.sliced.groupBy(*keys).agg(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        )
        offsets = slice_totals.select(
            *keys,
            struct(
                *(F.sum(name).over(prior_slices).alias(name) for name in amounts)
            ).alias("_before"),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in amounts
            ),
        )
        running_totals = {
            f"running_{name}": F.sum(amount).over(running_window)
            + coalesce(f"_before.{name}", lit(0))
            for name, amount in amounts.items()
        }
        return replace(
            self,
            sliced=self.sliced.join(offsets, keys)
            .withColumns(running_totals)
            .drop("_before"),
        )

    def with_previous(self, name: str, *columns: str) -> "OrderedGroups":
        """Add the struct ``name`` with ``columns`` from the previous row; null for a group's first row."""
        return self._with_neighbour(name, columns, lag, max_by)

    def with_next(self, name: str, *columns: str) -> "OrderedGroups":
        """Add the struct ``name`` with ``columns`` from the next row; null for a group's last row."""
        return self._with_neighbour(name, columns, lead, min_by)

    def with_latest(self, name: str, value: Column) -> "OrderedGroups":
        """Forward-fill ``value`` into ``name``, using the last non-null value up to and including each row."""
        keys = [*self.group, "_slice"]
        prior_slices = (
            Window.partitionBy(*self.group)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        last_non_null = max_by(value, when(value.isNotNull(), struct(*self.order)))
        boundaries = self.sliced.groupBy(*keys).agg(last_non_null.alias("_edge"))
        carryover = boundaries.withColumn(
            "_edge", last("_edge", ignorenulls=True).over(prior_slices)
        )
        joined = self.sliced.join(carryover.where("_edge IS NOT NULL"), keys, "left")
        local_value = last(value, ignorenulls=True).over(running_window)
        return replace(
            self,
            sliced=joined.withColumn(name, coalesce(local_value, "_edge")).drop(
                "_edge"
            ),
        )

    def _with_neighbour(
        self, name: str, columns: Sequence[str], shift, boundary_agg
    ) -> "OrderedGroups":
        keys = [*self.group, "_slice"]
        value = struct(*columns)
        boundaries = self.sliced.groupBy(*keys).agg(
            boundary_agg(value, struct(*self.order)).alias("_edge")
        )
        carryover = boundaries.withColumn(
            "_edge",
            shift("_edge").over(Window.partitionBy(*self.group).orderBy("_slice")),
        )
        local_value = shift(value).over(Window.partitionBy(*keys).orderBy(*self.order))
        joined = self.sliced.join(carryover.where("_edge IS NOT NULL"), keys, "left")
        return replace(
            self,
            sliced=joined.withColumn(name, coalesce(local_value, "_edge")).drop(
                "_edge"
            ),
        )


def top_n_rows(df: DataFrame, order: Sequence[str], n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` by ``order``, which must have no ties.

    ``limit`` moves its result into a single task, so it is only used when ``n_rows`` is small.
    """
    if n_rows <= get_max_task_rows(df.sparkSession):
        return df.orderBy(*order).limit(n_rows)
    ranked = OrderedGroups.of(df, [], order).with_totals(rows=lit(1)).rows
    return ranked.where(col("running_rows") <= n_rows).select(df.columns)
