"""Row numbers, running totals and lag/lead that scale to groups of any size.

A standard window processes each group in a single task. Here large groups are first
range-partitioned into slices at sampled sort keys. The window then runs per slice, and its result
is adjusted for the other slices using a table with one summary row per slice. Sampling only affects
the slice boundaries; results are identical to those of the standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ridedesk.functions.arithmetic import as_column, coalesce_zero
from ridedesk.operators.frames import prevent_inlining, alias_columns
from ridedesk.runtime.session import parallelism

# Slices are hash-partitioned across tasks, so many per task are needed to balance the load.
SLICES_PER_TASK = 16
MIN_SLICE_ROWS = 1_024
MAX_SLICE_ROWS = 8_000_000
SAMPLES_PER_SLICE = 8

_KEY = "_order_key"
_GROUP = "_group"
_SLICE = "_slice"
_LAST_SLICE = "_last_slice"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four steps so that it can be computed per slice.

    ``within`` computes the partial result in a slice. ``summary`` aggregates a slice, given the
    sort key. ``outside`` derives each slice's cross-slice value from the group's summaries.
    ``combine`` merges the partial result and the cross-slice value, which is null for unsplit
    groups.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    outside: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group, as a long."""
    return WindowMeasure(
        within=lambda window: F.row_number().over(window).cast("long"),
        summary=lambda sort_key: F.count("*"),
        outside=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda partial, cross_slice: partial + coalesce_zero(cross_slice),
    )


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum through the current row, treating nulls as 0."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.sum(value),
        outside=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda partial, cross_slice: coalesce_zero(partial)
        + coalesce_zero(cross_slice),
    )


def running_min(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative minimum through the current row, ignoring nulls."""
    return WindowMeasure(
        within=lambda window: F.min(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.min(value),
        outside=lambda summary, window: F.min(summary).over(_preceding_frame(window)),
        combine=F.least,
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over the row's entire group."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_whole(window)),
        summary=lambda sort_key: F.sum(value),
        outside=lambda summary, window: F.sum(summary).over(_whole(window)),
        combine=lambda partial, cross_slice: F.coalesce(cross_slice, partial),
    )


def lag_struct(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's columns as a struct; null for a group's first row."""
    return _offset_measure(F.struct(*columns), F.lag, F.max_by)


def lead_struct(*columns: str) -> WindowMeasure:
    """Return a measure for the next row's columns as a struct; null for a group's last row."""
    return _offset_measure(F.struct(*columns), F.lead, F.min_by)


def with_window_measures(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, computed over each group in ascending order with nulls first.

    ``order_by`` must be unique within a group; an empty ``group_by`` treats the table as one group.
    The input is scanned more than once, so materialize it first if it is expensive to compute.
    """
    boundaries = _find_slice_boundaries(rows, group_by, order_by)
    if boundaries is None:
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        return rows.withColumns(
            {
                name: m.combine(m.within(window), F.lit(None))
                for name, m in measures.items()
            }
        )

    slice_window = Window.partitionBy(*group_by, _SLICE).orderBy(*order_by)
    group_window = Window.partitionBy(*group_by).orderBy(_SLICE)
    partial_cols = []
    summary_cols = []
    cross_slice_cols = []
    result_cols = []
    for name, measure in measures.items():
        partial_cols.append(measure.within(slice_window).alias(f"_in_{name}"))
        summary_cols.append(measure.summary(_struct(order_by)).alias(name))
        cross_slice_cols.append(
            measure.outside(F.col(name), group_window).alias(f"_out_{name}")
        )
        result_cols.append(
            measure.combine(F.col(f"_in_{name}"), F.col(f"_out_{name}")).alias(name)
        )

    # Safe to broadcast: one row per slice, and only a few slices per task or input split.
    cross_slice_df = (
        boundaries.with_slice(rows, how="inner")
        .groupBy(*group_by, _SLICE)
        .agg(*summary_cols)
        .select(_SLICE, *cross_slice_cols)
    )
    return (
        boundaries.with_slice(rows, how="left")
        .select(*rows.columns, _SLICE, *partial_cols)
        .join(F.broadcast(cross_slice_df), _SLICE, "left")
        .select(*rows.columns, *result_cols)
    )


def with_next_by_time(
    rows: DataFrame, group_by: Sequence[str], time: str, row_id: str, name: str
) -> DataFrame:
    """Add the struct ``(time, row_id)`` of the group's first row with a strictly greater time.

    This is a forward as-of self-join that avoids generating row pairs. Each row is exploded into a
    probe and a candidate; in descending time order with probes first, the running minimum of the
    candidates is the match. ``time`` must be a non-null number. Ties are broken by the smallest ID.
    """
    exploded = rows.withColumn(
        "_is_answer", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    candidate = F.when(F.col("_is_answer"), F.struct(time, row_id))
    order_by = [-F.col(time), "_is_answer", row_id]
    matched = with_window_measures(
        exploded, group_by, order_by, **{name: running_min(candidate)}
    )
    return matched.where(~F.col("_is_answer")).drop("_is_answer")


def padded_id(prefix: str, number: Column | str, digits: int) -> Column:
    """Build an ID from a prefix and a number zero-padded to ``digits``, without truncating it."""
    text = as_column(number).cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(text, F.greatest(F.length(text), F.lit(digits)), "0")
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """The lower bounds of the slices of large groups.

    ``slices`` is a constant, sorted array of ``(group, start)``, in which the first slice of each
    group has a null start. A slice's ID is its 0-based index in that array.
    """

    group_by: Sequence[str]
    order_by: Sequence[Column | str]
    slices: Column
    most_cuts_in_a_group: int

    def with_slice(self, rows: DataFrame, how: str) -> DataFrame:
        """Add each row's slice ID. Unsplit groups get null, or are dropped if ``how`` is inner."""
        rows = self._with_range(rows, how).withColumn(_KEY, _struct(self.order_by))
        # Binary search, unrolled into projections because higher-order functions lack codegen.
        for bit in reversed(range(self.most_cuts_in_a_group.bit_length())):
            candidate = F.least(F.col(_SLICE) + (1 << bit), F.col(_LAST_SLICE))
            can_advance = F.get(self.slices["start"], candidate) <= F.col(_KEY)
            rows = rows.withColumn(
                _SLICE, F.when(can_advance, candidate).otherwise(F.col(_SLICE))
            )
        return rows.withColumn(_SLICE, prevent_inlining(F.col(_SLICE)))

    def _with_range(self, rows: DataFrame, how: str) -> DataFrame:
        """Add the first and last slice IDs of each row's group as the initial search bounds."""
        if not self.group_by:
            return rows.withColumns(
                {_SLICE: F.lit(0), _LAST_SLICE: F.size(self.slices) - 1}
            )
        # Safe to broadcast: one row per split group, so fewer rows than there are slices.
        ranges = (
            rows.sparkSession.range(0, 1, numPartitions=1)
            .select(F.posexplode(self.slices["group"]).alias(_SLICE, _GROUP))
            .groupBy(_GROUP)
            .agg(F.min(_SLICE).alias(_SLICE), F.max(_SLICE).alias(_LAST_SLICE))
        )
        keyed_df = rows.withColumn(_GROUP, _struct(self.group_by))
        return keyed_df.join(F.broadcast(ranges), _GROUP, how)


def _find_slice_boundaries(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> _SliceBoundaries | None:
    """Use every nth sampled sort key of a group as a boundary, so small groups are not split."""
    row_count = rows.count()
    if row_count <= MIN_SLICE_ROWS:
        return None
    target_rows = row_count / (SLICES_PER_TASK * parallelism(rows.sparkSession))
    slice_rows = min(max(target_rows, MIN_SLICE_ROWS), MAX_SLICE_ROWS)
    keys = rows.select(
        *alias_columns(group=_struct(group_by or [F.lit(0)]), start=_struct(order_by))
    )
    sample = keys.sample(SAMPLES_PER_SLICE / slice_rows, seed=0)

    sorted_keys = F.sort_array(F.collect_list("start"))
    split_points = F.filter(
        sorted_keys, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
    )
    json_expr = F.to_json(F.collect_list(F.struct("group", "start")), _JSON_OPTIONS)
    slices_json, max_split_points = (
        sample.groupBy("group")
        .agg(split_points.alias("cuts"), F.size(split_points).alias("cut_count"))
        .where(F.col("cut_count") > 0)
        .withColumn("start", F.explode(F.concat(F.array(F.lit(None)), "cuts")))
        .agg(json_expr, F.max("cut_count"))
        .first()
    )
    if not max_split_points:
        return None
    slices = F.sort_array(
        F.from_json(F.lit(slices_json), ArrayType(keys.schema), _JSON_OPTIONS)
    )
    return _SliceBoundaries(group_by, order_by, slices, max_split_points)


def _offset_measure(
    value: Column,
    offset_fn: Callable[[Column], Column],
    boundary_agg: Callable[[Column, Column], Column],
) -> WindowMeasure:
    return WindowMeasure(
        within=lambda window: offset_fn(value).over(window),
        summary=lambda sort_key: boundary_agg(value, sort_key),
        outside=lambda summary, window: offset_fn(summary).over(window),
        combine=F.coalesce,
    )


def _struct(columns: Sequence[Column | str]) -> Column:
    return F.struct(
        *(as_column(column).alias(f"c{i}") for i, column in enumerate(columns))
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
