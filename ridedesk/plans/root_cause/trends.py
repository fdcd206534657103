"""Support demand and cost trends. Tickets are attributed to their trip's request time."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridedesk import domain
from ridedesk.functions.arithmetic import coalesce_zero, ratio
from ridedesk.functions.times import day_of, midnight
from ridedesk.operators.frames import alias_columns
from ridedesk.plans import definitions as terms
from ridedesk.plans import facts, rollups
from ridedesk.sources.tables import Source, Tables, open_tables

TRAILING_DAYS = 7


def monthly_cost_decomposition(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose the monthly change in support cost into trip volume and unit cost effects."""
    return _monthly_totals(open_tables(spark, source)).select(
        "ride_type",
        "month_start",
        "trips",
        terms.to_dollars("cost_60ths").alias("support_cost"),
        "cost_per_trip",
        *alias_columns(
            cost_change=terms.to_dollars(_month_over_month_change("cost_60ths")),
            volume_effect=_month_over_month_change("trips")
            * _previous_month_value("cost_per_trip"),
            unit_cost_effect=_month_over_month_change("cost_per_trip") * F.col("trips"),
        ),
    )


def monthly_unit_cost_decomposition(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose the monthly change in cost per trip into contact rate, labor and adjustment effects.

    The three effects sum to ``cost_per_trip_change``. Cost per ticket is treated as 0 in months
    with no tickets.
    """

    def to_dollars_per_ticket(cost_60ths: Column) -> Column:
        return coalesce_zero(
            ratio(cost_60ths, "support_tickets", terms.DOLLARS_PER_60TH)
        )

    rates = {
        "tickets_per_trip": ratio("support_tickets", "trips"),
        "labor_per_ticket": to_dollars_per_ticket(F.col("labor_60ths")),
        "adjustments_per_ticket": to_dollars_per_ticket(
            F.col("cost_60ths") - F.col("labor_60ths")
        ),
    }
    previous_ticket_cost = _previous_month_value(
        "labor_per_ticket"
    ) + _previous_month_value("adjustments_per_ticket")
    monthly_rates = _monthly_totals(open_tables(spark, source)).withColumns(rates)
    return monthly_rates.select(
        "ride_type",
        "month_start",
        *rates,
        *alias_columns(
            cost_per_trip_change=_month_over_month_change("cost_per_trip"),
            contact_effect=_month_over_month_change("tickets_per_trip")
            * previous_ticket_cost,
            labor_effect=_month_over_month_change("labor_per_ticket")
            * F.col("tickets_per_trip"),
            adjustment_effect=_month_over_month_change("adjustments_per_ticket")
            * F.col("tickets_per_trip"),
        ),
    )


def before_after_launch(
    spark: SparkSession, source: Source, launch_date: date = domain.LAUNCH_DATE
) -> DataFrame:
    """Compare per-trip and per-ticket support metrics before and after launch, by ride type."""
    tables = open_tables(spark, source)
    period = F.when(F.col("requested_at") < midnight(launch_date), "before").otherwise(
        "after"
    )
    totals = rollups.totals_by_trip(
        _dated_trips(tables),
        facts.with_costs(tables.support_tickets, tables),
        ["ride_type", period.alias("period")],
        **rollups.effort_totals(),
        cost_60ths=F.sum("cost_60ths"),
    )
    return totals.select(
        "ride_type",
        "period",
        "trips",
        "support_tickets",
        *alias_columns(
            contacts_per_1000_trips=ratio("support_tickets", "trips", 1000),
            cost_per_1000_trips=ratio(
                "cost_60ths", "trips", 1000 * terms.DOLLARS_PER_60TH
            ),
            cost_per_ticket=ratio(
                "cost_60ths", "support_tickets", terms.DOLLARS_PER_60TH
            ),
            escalation_rate=ratio("escalated_tickets", "support_tickets"),
            avg_resolution_minutes=ratio(
                "resolution_micros", "timed_tickets", terms.MINUTES_PER_MICRO
            ),
        ),
    )


def daily_contact_rate_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily and rolling 7-day contacts per 1,000 trips by city and ride type."""
    tables = open_tables(spark, source)
    daily_totals = rollups.totals_by_trip(
        _dated_trips(tables),
        tables.support_tickets,
        ["city", "ride_type", day_of("requested_at").alias("trip_date")],
    )
    trailing_window = (
        Window.partitionBy("city", "ride_type")
        .orderBy(F.unix_date("trip_date"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    return daily_totals.select(
        "city",
        "ride_type",
        "trip_date",
        "trips",
        *alias_columns(
            support_contacts=F.col("support_tickets"),
            contacts_per_1000_trips=ratio("support_tickets", "trips", 1000),
            trips_7d=F.sum("trips").over(trailing_window),
            contacts_7d=F.sum("support_tickets").over(trailing_window),
        ),
    ).withColumn("contacts_per_1000_trips_7d", ratio("contacts_7d", "trips_7d", 1000))


def _dated_trips(tables: Tables) -> DataFrame:
    return tables.trips.where(F.col("requested_at").isNotNull())


def _monthly_totals(tables: Tables) -> DataFrame:
    return rollups.totals_by_trip(
        _dated_trips(tables),
        facts.with_costs(tables.support_tickets, tables),
        ["ride_type", F.trunc(day_of("requested_at"), "month").alias("month_start")],
        cost_60ths=F.sum("cost_60ths"),
        labor_60ths=F.sum("labor_60ths"),
    ).withColumn("cost_per_trip", ratio("cost_60ths", "trips", terms.DOLLARS_PER_60TH))


def _previous_month_value(column: str) -> Column:
    """Return the ride type's value for the previous calendar month, or null if it had no trips."""
    month_window = Window.partitionBy("ride_type").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    return F.when(is_consecutive, F.lag(column).over(month_window))


def _month_over_month_change(column: str) -> Column:
    return F.col(column) - _previous_month_value(column)
