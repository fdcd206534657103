"""Breakdowns of support demand, difficulty and cost by issue type, city, trip and rider segment."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridedesk import domain
from ridedesk.functions.arithmetic import (
    ratio,
    rounded_percent,
    rounded_ratio,
    total,
    to_report_decimal,
)
from ridedesk.operators.frames import alias_columns, union_all
from ridedesk.plans import definitions as terms
from ridedesk.plans import facts, rollups
from ridedesk.plans.scope import filter_to_period
from ridedesk.runtime.scratch import materialize
from ridedesk.sources.store import Output, TableStore
from ridedesk.sources.tables import Source, Tables, open_tables

DISTANCE_BAND_KM = 5


def issue_driver_report(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    first_day: date | None = None,
    last_day: date | None = None,
    trip_statuses: Sequence[str] = (),
) -> DataFrame:
    """Write and return demand, difficulty and cost metrics by ride type and issue type.

    The AV rows are also written to a separate table, ranked by cost in descending order.
    """
    tables = filter_to_period(
        open_tables(spark, source), first_day, last_day, trip_statuses
    )
    tickets_with_trip = facts.with_trip(
        tables.support_tickets, tables, "ride_type", how="inner"
    )
    positive_resolution_micros = F.nullif(terms.resolution_micros(), F.lit(0))
    totals = (
        _with_difficulty_and_cost(tickets_with_trip, tables)
        .groupBy("ride_type", "issue_type")
        .agg(
            *alias_columns(
                support_tickets=F.count("*"),
                **rollups.difficulty_totals(),
                tickets_taking_time=F.count(positive_resolution_micros),
                cost_60ths=F.sum("cost_60ths"),
            )
        )
        .withColumn(
            "ride_tickets",
            F.sum("support_tickets").over(Window.partitionBy("ride_type")),
        )
    )
    report = totals.select(
        "ride_type",
        "issue_type",
        "support_tickets",
        rounded_percent("support_tickets", "ride_tickets").alias(
            "pct_of_ride_type_tickets"
        ),
        *rollups.difficulty_rates(),
        *alias_columns(
            avg_positive_resolution_minutes=rounded_ratio(
                "resolution_micros", "tickets_taking_time", terms.MINUTES_PER_MICRO
            ),
            total_support_cost=terms.to_rounded_dollars("cost_60ths"),
            avg_support_cost=rounded_ratio(
                "cost_60ths", "support_tickets", terms.DOLLARS_PER_60TH
            ),
        ),
    )
    store = TableStore.open(spark, output)
    stored = store.write("issue_drivers", report)
    cost_window = Window.partitionBy("ride_type").orderBy(F.desc("total_support_cost"))
    ranked = stored.withColumn("cost_rank", F.rank().over(cost_window))
    store.write(
        "av_issue_drivers",
        ranked.where(terms.is_av()).sortWithinPartitions("cost_rank"),
    )
    return stored


def city_driver_report(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    first_day: date | None = None,
    last_day: date | None = None,
    trip_statuses: Sequence[str] = (),
) -> DataFrame:
    """Write and return demand, difficulty and cost metrics by city and ride type.

    AV ticket counts by city and issue type are also written to a separate table.
    """
    tables = filter_to_period(
        open_tables(spark, source), first_day, last_day, trip_statuses
    )
    group_keys = ["city", "ride_type"]
    tickets_with_trip = facts.with_trip(
        tables.support_tickets, tables, *group_keys, how="inner"
    )
    aggregates = {"support_tickets": F.count("*"), "cost_60ths": F.sum("cost_60ths")}
    aggregates |= rollups.difficulty_totals()
    tickets = _with_difficulty_and_cost(tickets_with_trip, tables)
    issue_totals = materialize(
        tickets.groupBy(*group_keys, "issue_type").agg(*alias_columns(**aggregates))
    )
    trip_counts = tables.trips.groupBy(*group_keys).agg(F.count("*").alias("trips"))
    totals = (
        union_all([trip_counts, issue_totals])
        .groupBy(*group_keys)
        .agg(*(total(name).alias(name) for name in ("trips", *aggregates)))
    )
    rates = rollups.contact_rate(), *rollups.difficulty_rates(), *rollups.cost_rates()
    stored = TableStore.open(spark, output).write_all(
        {
            "city_drivers": totals.select(
                "city", "ride_type", "trips", "support_tickets", *rates
            ),
            "av_issue_demand_by_city": _rank_av_demand(issue_totals),
        }
    )
    return stored["city_drivers"]


def av_issue_demand_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Rank issue types by AV ticket count within each city."""
    tables = open_tables(spark, source)
    tickets = facts.with_trip(
        tables.support_tickets, tables, "city", "ride_type", how="inner"
    )
    return _rank_av_demand(tickets.withColumn("support_tickets", F.lit(1)))


def av_excess_cost_hotspots(spark: SparkSession, source: Source) -> DataFrame:
    """Compute excess AV support cost by city and issue type.

    The baseline is the cost of an equal number of traditional trips.
    """
    tables = open_tables(spark, source)
    is_av = terms.is_av()
    is_traditional = F.col("ride_type") == domain.TRADITIONAL
    trip_counts = (
        tables.trips.groupBy("city")
        .agg(
            *alias_columns(
                av_trips=F.count_if(is_av), traditional_trips=F.count_if(is_traditional)
            )
        )
        .where((F.col("av_trips") > 0) & (F.col("traditional_trips") > 0))
    )
    tickets = facts.with_trip(
        tables.support_tickets, tables, "city", "ride_type", how="inner"
    )
    costs = (
        facts.with_costs(tickets.where(is_av | is_traditional), tables)
        .groupBy("city", "issue_type")
        .agg(
            *alias_columns(
                av_cost=terms.to_dollars(total("cost_60ths", where=is_av)),
                traditional_cost=terms.to_dollars(
                    total("cost_60ths", where=is_traditional)
                ),
            )
        )
    )
    expected_cost = ratio(
        F.col("traditional_cost") * F.col("av_trips"), "traditional_trips"
    )
    return costs.join(trip_counts, "city").select(
        "city",
        "issue_type",
        "av_trips",
        "traditional_trips",
        "av_cost",
        "traditional_cost",
        *alias_columns(
            expected_av_cost=expected_cost, excess_cost=F.col("av_cost") - expected_cost
        ),
    )


def avoidable_cost_by_issue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cost of cases not resolved on first contact, by issue type.

    ``repeat_cost`` is the total cost of repeat tickets. ``escalation_premium`` is the extra cost
    of escalated primary tickets over an equal number of non-escalated ones, or null if there is no
    such baseline. Harder cases are also more likely to escalate, so ``avoidable_share`` is an upper
    bound on savings, not a forecast.
    """
    tables = open_tables(spark, source)
    escalated = terms.is_primary() & (F.col("was_escalated") == 1)
    non_escalated = terms.is_primary() & (F.col("was_escalated") == 0)

    def sum_cost(condition: Column | None = None) -> Column:
        return terms.to_dollars(total("cost_60ths", where=condition))

    baseline_cost = ratio(sum_cost(non_escalated), F.count_if(non_escalated))
    avoidable_cost = F.col("repeat_cost") + F.col("escalation_premium")
    return (
        facts.with_costs(tables.support_tickets, tables)
        .groupBy("issue_type")
        .agg(
            *alias_columns(
                support_tickets=F.count("*"),
                support_cost=sum_cost(),
                repeat_tickets=F.count_if(~terms.is_primary()),
                repeat_cost=sum_cost(~terms.is_primary()),
                escalated_tickets=F.count_if(escalated),
                escalation_premium=sum_cost(escalated)
                - baseline_cost * F.count_if(escalated),
            )
        )
        .withColumn("avoidable_share", ratio(avoidable_cost, "support_cost"))
    )


def trip_profile_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compute contact rate and refund cost by ride type, final trip stage and distance band."""
    tables = open_tables(spark, source)
    is_cancelled = F.col("trip_status") == "cancelled"
    stage = (
        F.when(F.col("trip_status") == "completed", "completed")
        .when(is_cancelled & F.col("started_at").isNull(), "pre_start")
        .when(is_cancelled, "in_trip")
        .otherwise("other")
    )
    distance_band = (
        F.floor(F.col("distance_km") / DISTANCE_BAND_KM).cast("int") * DISTANCE_BAND_KM
    )
    totals = rollups.totals_by_trip(
        tables.trips,
        facts.with_adjustments(tables.support_tickets, tables),
        ["ride_type", *alias_columns(stage=stage, distance_from_km=distance_band)],
        refund_cost=F.sum("refund_cost"),
    )
    return totals.withColumns(
        {
            "refund_cost": to_report_decimal("refund_cost"),
            "contacts_per_1000_trips": ratio("support_tickets", "trips", 1000),
        }
    )


def segment_support_burden(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize support demand per rider and per trip, by customer segment and home city."""
    tables = open_tables(spark, source)
    trip_counts = tables.trips.groupBy("rider_id").agg(F.count("*").alias("trips"))
    ticket_totals = (
        facts.with_adjustments(tables.support_tickets, tables)
        .groupBy("rider_id")
        .agg(
            *alias_columns(
                tickets=F.count("*"), adjustment_cost=F.sum("adjustment_cost")
            )
        )
    )
    return (
        tables.riders.join(trip_counts, "rider_id", "left")
        .join(ticket_totals, "rider_id", "left")
        .groupBy("customer_segment", "home_city")
        .agg(
            *alias_columns(
                riders=F.count("*"),
                riding_riders=F.count("trips"),
                contacting_riders=F.count("tickets"),
                multi_contact_riders=F.count_if(F.col("tickets") > 1),
                trips=total("trips"),
                support_tickets=total("tickets"),
                adjustment_cost=to_report_decimal(total("adjustment_cost")),
            )
        )
        .withColumn("contacts_per_1000_trips", ratio("support_tickets", "trips", 1000))
    )


def _with_difficulty_and_cost(tickets: DataFrame, tables: Tables) -> DataFrame:
    return facts.with_loose_repeat(facts.with_costs(tickets, tables), tables)


def _rank_av_demand(ticket_counts: DataFrame) -> DataFrame:
    demand_window = Window.partitionBy("city").orderBy(F.desc("av_support_tickets"))
    return (
        ticket_counts.where(terms.is_av())
        .groupBy("city", "issue_type")
        .agg(total("support_tickets").alias("av_support_tickets"))
        .withColumn("demand_rank", F.rank().over(demand_window))
    )
