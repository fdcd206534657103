"""Workforce and capacity reports: agent workload, outcomes by tenure and ticket backlog."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridedesk import domain
from ridedesk.functions.arithmetic import coalesce_zero, ratio, to_report_decimal
from ridedesk.functions.times import day_of
from ridedesk.operators.frames import alias_columns, unpivot_values
from ridedesk.operators.joins import lookup_join
from ridedesk.plans import definitions as terms
from ridedesk.plans import facts
from ridedesk.sources.tables import Source, open_tables


def agent_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Report each agent's owned and handled tickets, active days, handling time and labor cost."""
    tables = open_tables(spark, source)
    tickets = tables.support_tickets
    owned_counts = tickets.groupBy(F.col("initial_agent_id").alias("agent_id")).agg(
        F.count("*").alias("owned_tickets")
    )
    daily_activity = (
        tables.support_events.where(F.col("agent_id").isNotNull())
        .groupBy("ticket_id", "agent_id", day_of("event_time").alias("day"))
        .agg(
            *alias_columns(
                events=F.count("*"),
                escalations=F.count_if("escalation_flag"),
                minutes=F.sum("handling_minutes"),
            )
        )
    )
    agg_exprs = {
        "event_count": F.sum("events"),
        "handled_tickets": F.count_distinct("ticket_id"),
        "active_days": F.count_distinct("day"),
        "escalation_events": F.sum("escalations"),
        "handling_minutes": to_report_decimal(F.sum("minutes")),
    }
    matched_activity = lookup_join(
        daily_activity,
        tickets.select("ticket_id"),
        "ticket_id",
        "inner",
        tables.support_events,
    )
    workload = matched_activity.groupBy("agent_id").agg(*alias_columns(**agg_exprs))
    return (
        tables.agents.join(owned_counts, "agent_id", "left")
        .join(workload, "agent_id", "left")
        .withColumns(
            {name: coalesce_zero(name) for name in ("owned_tickets", *agg_exprs)}
        )
        .withColumn("labor_cost", terms.to_rounded_dollars(terms.labor_60ths()))
        .drop("tenure_months", "cost_per_hour")
    )


def agent_tenure_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate ticket outcomes by the initial agent's team and years of tenure."""
    tables = open_tables(spark, source)
    initial_agents = tables.agents.select(
        F.col("agent_id").alias("initial_agent_id"),
        "support_team",
        F.floor(F.col("tenure_months") / 12).cast("int").alias("tenure_years"),
    )
    tickets = lookup_join(
        tables.support_tickets, initial_agents, "initial_agent_id", "inner"
    )
    return (
        facts.with_response_counts(facts.with_handling(tickets, tables), tables)
        .groupBy("support_team", "tenure_years")
        .agg(
            *alias_columns(
                agents=F.count_distinct("initial_agent_id"),
                support_tickets=F.count("*"),
                escalation_rate=F.avg("was_escalated"),
                avg_handling_minutes=ratio(
                    F.sum("total_handling_minutes"), F.count("*")
                ),
                avg_resolution_minutes=F.avg(terms.resolution_minutes()),
                csat_rate=ratio(F.sum("satisfied_responses"), F.sum("valid_responses")),
            )
        )
    )


def open_ticket_backlog(
    spark: SparkSession,
    source: Source,
    first_day: date = domain.PERIOD_START,
    last_day: date = domain.PERIOD_END,
) -> DataFrame:
    """Count opened, resolved and backlog tickets per issue type for every day of the period."""
    is_open = F.col("opened_at").isNotNull() & F.col("resolved_at").isNull()
    tickets = open_tables(spark, source).support_tickets
    # Roll earlier activity into the day before the period; later activity gets a null day.
    day_before_start = F.lit(first_day - timedelta(days=1))
    day = F.col("day")
    status_dates = {"opened": day_of("opened_at"), "resolved": day_of("resolved_at")}
    daily_counts = (
        tickets.where(is_open | terms.has_valid_resolution())
        .select("issue_type", unpivot_values(status_dates, "move", "day"))
        .groupBy(
            "issue_type",
            F.when(day <= last_day, F.greatest(day, day_before_start)).alias("day"),
        )
        .agg(
            F.struct(
                *(F.count_if(F.col("move") == s).alias(s) for s in status_dates)
            ).alias("flow")
        )
    )
    # The map size is bounded: at most one entry per day of the period.
    counts_by_day = F.map_from_entries(
        F.collect_list(F.when(day.isNotNull(), F.struct(day, "flow")))
    )
    counts = F.col("flow_by_day")[F.col("report_date")]
    net_change = F.col("opened_tickets") - F.col("resolved_tickets")
    cumulative_window = Window.partitionBy("issue_type").orderBy("report_date")
    return (
        daily_counts.groupBy("issue_type")
        .agg(counts_by_day.alias("flow_by_day"))
        .withColumn(
            "report_date", F.explode(F.sequence(day_before_start, F.lit(last_day)))
        )
        .select(
            "issue_type",
            "report_date",
            *alias_columns(
                opened_tickets=coalesce_zero(counts.opened),
                resolved_tickets=coalesce_zero(counts.resolved),
            ),
        )
        .withColumn("backlog", F.sum(net_change).over(cumulative_window))
        .where(F.col("report_date") >= first_day)
    )
