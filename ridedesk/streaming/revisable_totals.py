"""Streaming totals with retractions, where a new row can revise its key's earlier contribution.

Spark can't chain two streaming aggregations without a watermark. Instead, a single aggregation keeps
compact per-key state, from which the state before the latest micro-batch can also be derived. Each
updated key retracts its previous contribution and emits its current one, and these deltas are
applied to the stored totals. A micro-batch therefore touches only its own keys, however long the
stream has run.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import coalesce_zero, total
from ridedesk.operators.frames import alias_columns, create_small_df
from ridedesk.runtime.session import parallelism
from ridedesk.sources.store import TableStore
from ridedesk.streaming.running import TriggerConfig, run_foreach_batch

TOTALS_TABLE = "totals"

# Each task aggregates its micro-batch partition in this many buckets, one in memory at a time.
BUCKETS_PER_TASK = 16

# The task-local property in which Spark exposes the micro-batch ID.
_BATCH_ID_PROPERTY = "streaming.sql.batchId"


@dataclass(frozen=True)
class StateField:
    """One field of the per-key state.

    ``state`` aggregates the key's rows. ``as_of`` takes that state and a batch ID and returns the
    field's value at the end of that micro-batch. The ID must be the key's latest or the one before.
    """

    state: Column
    as_of: Callable[[Column, Column], Column]


def sum_state(value_col: str, slot: str) -> StateField:
    """Build a state field that sums a column in one slot, storing the sum and its latest increment."""
    in_slot = F.col("slot") == slot
    batch_id = F.when(in_slot, F.col("batch"))
    state_exprs = alias_columns(
        sum=total(value_col, in_slot),
        batch=F.max(batch_id),
        added=F.max_by(value_col, batch_id),
    )
    return StateField(
        F.struct(*state_exprs),
        lambda state, as_of_batch: state["sum"]
        - coalesce_zero(F.when(state["batch"] > as_of_batch, state["added"])),
    )


def rows_state(*columns: str, where: Column | None = None) -> StateField:
    """Build a state field that collects one struct of ``columns`` per slot and micro-batch with rows."""
    row = F.struct(*columns, "batch")
    return StateField(
        F.collect_list(row if where is None else F.when(where, row)),
        lambda state, as_of_batch: F.filter(
            state, lambda row: row["batch"] <= as_of_batch
        ),
    )


@dataclass(frozen=True)
class RevisableTotals:
    """Aggregation spec for a stream of non-null ``key``, ``slot`` and value columns.

    Rows in a micro-batch are pre-aggregated by key and slot; ``values`` maps each value column to
    ``sum``, ``min`` or ``max``. ``contribute`` takes a key's ``summary`` fields as keyword arguments
    and returns an array of structs, each with a ``group`` and integer ``measures``. The first measure
    is the group's record count; a group is deleted when its count drops to 0.
    """

    values: Mapping[str, str]
    summary: Mapping[str, StateField]
    group_schema: str
    measures: Sequence[str]
    contribute: Callable[..., Column]


def run_totals_stream(
    spec: RevisableTotals,
    stream_df: DataFrame,
    store: TableStore,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Incrementally update the store's ``totals`` table, and return it when the stream terminates.

    Group keys are JSON objects matching ``group_schema``; their fields become the leading columns.
    """

    def signed_contribution(sign: int, batch_id: Column) -> Column:
        summary = {
            name: field.as_of(F.col(name), batch_id)
            for name, field in spec.summary.items()
        }
        return F.struct(
            *alias_columns(sign=F.lit(sign), amounts=spec.contribute(**summary))
        )

    latest_batch_id = F.col("batch")
    state_exprs = {name: field.state for name, field in spec.summary.items()}
    deltas_df = (
        _aggregate_per_batch(stream_df, spec.values)
        .groupBy("key")
        .agg(*alias_columns(batch=F.max("batch"), **state_exprs))
        .select(
            F.inline(
                F.array(
                    signed_contribution(-1, latest_batch_id - 1),
                    signed_contribution(1, latest_batch_id),
                )
            )
        )
        .select("sign", F.inline("amounts"))
        .withColumn("group", F.from_json("group", spec.group_schema))
        .select(
            "group.*",
            *((F.col("sign") * F.col(name)).alias(name) for name in spec.measures),
        )
    )
    measures = spec.measures
    run_foreach_batch(
        deltas_df,
        lambda df, batch_store: _apply_deltas(df, batch_store, measures),
        store,
        trigger_config,
        "update",
    )
    if store.at(0).has_committed(TOTALS_TABLE):
        return store.read(TOTALS_TABLE)
    return create_small_df(store.spark, [], deltas_df.schema)


def _aggregate_per_batch(
    stream_df: DataFrame, aggregations: Mapping[str, str]
) -> DataFrame:
    """Aggregate to exactly one row per key, slot and micro-batch, with the batch ID in ``batch``."""

    def aggregate_table(table: pa.Table) -> pa.Table:
        grouped = table.group_by(["key", "slot"], use_threads=False)
        rename_map = {
            f"{name}_{agg_func}": name for name, agg_func in aggregations.items()
        }
        aggregated = grouped.aggregate(list(aggregations.items())).rename_columns(
            rename_map
        )
        return aggregated.select(["key", "slot", *aggregations])

    def partial_aggregate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate map-side, so a hot key shuffles only one row per slot and Arrow batch."""
        for batch in batches:
            yield from aggregate_table(pa.table(batch)).to_batches()

    def final_aggregate(bucket: pa.Table) -> pa.Table:
        aggregated = aggregate_table(bucket)
        batch_id = int(TaskContext.get().getLocalProperty(_BATCH_ID_PROPERTY))
        return aggregated.append_column("batch", pa.repeat(batch_id, len(aggregated)))

    schema = stream_df.select("key", "slot", *aggregations).schema
    num_buckets = BUCKETS_PER_TASK * parallelism(stream_df.sparkSession)
    return (
        stream_df.mapInArrow(partial_aggregate, schema.toNullable())
        .withColumn("portion", F.pmod(F.xxhash64("key"), F.lit(num_buckets)))
        .groupBy("portion")
        .applyInArrow(final_aggregate, schema.toNullable().add("batch", "long"))
    )


def _apply_deltas(
    deltas_df: DataFrame, store: TableStore, measures: Sequence[str]
) -> None:
    if store.has_committed(TOTALS_TABLE):
        # A replayed batch must still be evaluated so that Spark commits its state.
        deltas_df.write.format("noop").mode("append").save()
        return
    if store.pinned_version:
        deltas_df = deltas_df.unionByName(
            store.at(store.pinned_version - 1).read(TOTALS_TABLE)
        )
    grouped = deltas_df.groupBy(*deltas_df.drop(*measures).columns)
    totals_df = grouped.agg(*(F.sum(name).alias(name) for name in measures))
    store.write(TOTALS_TABLE, totals_df.where(F.col(measures[0]) > 0))
