"""Streaming aggregates for dashboards: team workload, refunds and credits, and experiment arms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk import domain
from ridedesk.functions.arithmetic import (
    flag,
    coalesce_zero,
    ratio,
    total,
    to_report_decimal,
)
from ridedesk.functions.times import day_of, epoch_micros, start_of_hour
from ridedesk.operators.frames import alias_columns
from ridedesk.plans import definitions as terms
from ridedesk.sources.keyed_table import KeyedTable
from ridedesk.sources.store import Output, TableStore
from ridedesk.sources.tables import open_tables
from ridedesk.streaming.revisable_totals import (
    RevisableTotals,
    rows_state,
    sum_state,
    run_totals_stream,
)
from ridedesk.streaming.running import (
    Folder,
    TriggerConfig,
    read_feed_stream,
    run_upserts,
)

# The slot in a ticket's state that holds its events. All other slots are named after a group key.
_EVENTS_SLOT = ""
# Added to epoch microseconds so that every timestamp has 19 digits and sorts lexicographically.
_TIME_SORT_OFFSET = 2 * 10**18


def stream_hourly_team_workload(
    spark: SparkSession,
    source: Folder,
    output: Output = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain hourly event counts, escalations, handling time and labor cost per team."""
    hourly_df = (
        read_feed_stream(spark, source, "support_events", pace)
        .where(F.col("event_time").isNotNull())
        .join(open_tables(spark, source).agents, "agent_id")
        .groupBy(start_of_hour("event_time").alias("hour_start"), "support_team")
        .agg(
            *alias_columns(
                event_count=F.count("*"),
                escalation_events=F.count_if("escalation_flag"),
                handling_minutes=to_report_decimal(total("handling_minutes")),
                labor_cost=terms.to_dollars(total(terms.labor_60ths())),
            )
        )
    )
    store = TableStore.open(spark, output).within("team_workload")
    table = KeyedTable(store, "hours", hourly_df.schema, ["hour_start", "support_team"])
    return run_upserts(hourly_df, table, pace)


def stream_daily_adjustment_totals(
    spark: SparkSession,
    source: Folder,
    output: Output = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain daily refund and credit totals per currency, deduplicated by adjustment ID.

    When an earlier version of an adjustment arrives late, the previously counted version is
    retracted from its day's totals and the earlier one is counted instead.
    """
    group_key = F.struct(
        day_of("created_at").alias("created_date"), "adjustment_type", "currency"
    )
    created_sort_key = epoch_micros("created_at") + _TIME_SORT_OFFSET
    versions = read_feed_stream(spark, source, "financial_adjustments", pace).select(
        *alias_columns(
            key=F.col("adjustment_id"),
            slot=F.lit(""),
            first=F.concat_ws(
                " ",
                coalesce_zero(created_sort_key),
                _to_hundredths("amount"),
                F.to_json(group_key),
            ),
        )
    )
    totals_spec = RevisableTotals(
        values={"first": "min"},
        summary={"versions": rows_state("first")},
        group_schema="created_date date, adjustment_type string, currency string",
        measures=["adjustments", "cents"],
        contribute=_earliest_version,
    )
    store = TableStore.open(spark, output).within("adjustment_totals")
    daily_df = run_totals_stream(totals_spec, versions, store, pace)
    return daily_df.withColumn("total_amount", _from_hundredths("cents")).drop("cents")


def stream_experiment_escalations(
    spark: SparkSession,
    source: Folder,
    output: Output = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain escalation rate and handling time per arm and assignment date from two streams.

    Each assignment includes all of its ticket's events, whether they arrive before or after it.
    """
    group_key = F.struct(
        day_of("assigned_at").alias("assigned_date"), "experiment_group"
    )
    assignments = (
        read_feed_stream(spark, source, "experiment_assignments", pace)
        .where(
            F.col("experiment_group").isin(*domain.ARMS)
            & F.col("assigned_at").isNotNull()
        )
        .select("ticket_id", F.to_json(group_key), F.lit(1).cast("long"), F.lit(0))
    )
    events = read_feed_stream(spark, source, "support_events", pace).select(
        "ticket_id",
        F.lit(_EVENTS_SLOT),
        flag("escalation_flag"),
        _to_hundredths("handling_minutes"),
    )
    # "count" holds escalations in the events slot and assignments in every other slot.
    activity_df = (
        assignments.union(events)
        .toDF("key", "slot", "count", "time")
        .dropna(subset="key")
    )
    totals_spec = RevisableTotals(
        values={"count": "sum", "time": "sum"},
        summary={
            "assignments": rows_state(
                "slot", "count", where=F.col("slot") != _EVENTS_SLOT
            ),
            "escalations": sum_state("count", _EVENTS_SLOT),
            "time": sum_state("time", _EVENTS_SLOT),
        },
        group_schema="assigned_date date, experiment_group string",
        measures=["assignments", "escalated", "minute_hundredths"],
        contribute=_assigned_effort,
    )
    store = TableStore.open(spark, output).within("experiment_escalations")
    metric_exprs = {
        "escalation_rate": ratio("escalated", "assignments"),
        "handling_minutes": _from_hundredths("minute_hundredths"),
    }
    return (
        run_totals_stream(totals_spec, activity_df, store, pace)
        .withColumns(metric_exprs)
        .drop("minute_hundredths")
    )


def _earliest_version(versions: Column) -> Column:
    def to_contribution(version: Column) -> Column:
        parts = F.split(version, " ", 3)
        return F.struct(
            *alias_columns(
                group=parts[2], adjustments=F.lit(1), cents=parts[1].cast("long")
            )
        )

    return F.transform(F.slice(F.sort_array(versions["first"]), 1, 1), to_contribution)


def _assigned_effort(assignments: Column, escalations: Column, time: Column) -> Column:
    def to_contribution(assignment: Column) -> Column:
        return F.struct(
            *alias_columns(
                group=assignment["slot"],
                assignments=assignment["count"],
                escalated=assignment["count"] * flag(escalations > 0),
                minute_hundredths=assignment["count"] * time,
            )
        )

    return F.transform(assignments, to_contribution)


def _to_hundredths(col_name: str) -> Column:
    return coalesce_zero((F.col(col_name) * 100).cast("long"))


def _from_hundredths(col_name: str) -> Column:
    return to_report_decimal(F.col(col_name).cast("decimal(20,0)") / 100)
