"""Weekly, monthly and quarterly support KPIs computed from published marts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import flag, ratio, total
from ridedesk.functions.times import day_of
from ridedesk.operators.frames import alias_columns, unpivot_values
from ridedesk.plans import definitions as terms
from ridedesk.plans import rollups
from ridedesk.plans.marts import layouts
from ridedesk.plans.marts.publishing import read_or_build_mart
from ridedesk.plans.scope import is_eligible_trip
from ridedesk.sources.store import Output
from ridedesk.sources.tables import Source, open_tables

PERIOD_TYPES = ("week", "month", "quarter")
ELIGIBLE_STATUSES = ("completed", "cancelled")


def reporting_period_kpis(
    spark: SparkSession,
    source: Source,
    marts: Output = None,
    first_day: date | None = None,
    last_day: date | None = None,
    trip_statuses: Sequence[str] = ELIGIBLE_STATUSES,
) -> DataFrame:
    """Compute the eight standard KPIs for eligible trips by week, month and quarter.

    Trips and their tickets are assigned to periods by trip request date, not ticket open date.
    If ``marts`` points to a directory of published marts, no raw tables are read.
    """
    tables = open_tables(spark, source)
    tickets = read_or_build_mart(
        spark, marts, layouts.TICKET_MART, lambda: layouts.build_ticket_mart(tables)
    )
    trips = read_or_build_mart(
        spark,
        marts,
        layouts.TRIP_MART,
        lambda: layouts.build_trip_mart(tables.trips, tickets),
    )
    dated_trips = trips.dropna(subset="requested_at")
    eligible_trips = dated_trips.where(
        is_eligible_trip(first_day, last_day, trip_statuses)
    ).select("trip_id", "ride_type", day_of("requested_at").alias("day"))

    is_primary_with_resolution = (
        terms.is_primary() & F.col("resolution_minutes").isNotNull()
    )
    cols_to_average = {
        "refund_and_credit_per_ticket": F.col("refund_cost")
        + F.col("appeasement_cost"),
        "escalation_rate": F.col("was_escalated"),
        "avg_resolution_minutes": F.col("resolution_minutes"),
        "csat_rate": F.col("csat_satisfied"),
        "repeat_contact_rate": F.when(
            is_primary_with_resolution, F.col("had_repeat_contact")
        ),
        "fcr_rate": F.when(
            terms.is_resolved_case(), flag(terms.is_first_contact_resolution())
        ),
    }
    aggregates = {"cost": F.sum("total_support_cost")}
    for name, column in cols_to_average.items():
        aggregates |= {f"{name}_sum": F.sum(column), f"{name}_n": F.count(column)}
    daily_totals = rollups.totals_by_trip(
        eligible_trips, tickets, ["day", "ride_type"], **aggregates
    )

    period_starts = {period: F.trunc("day", period) for period in PERIOD_TYPES}
    return (
        daily_totals.select(
            "*", unpivot_values(period_starts, "period_type", "period_start")
        )
        .groupBy("period_type", "period_start", "ride_type")
        .agg(
            *alias_columns(
                eligible_trips=total("trips"),
                support_tickets=total("support_tickets"),
                contacts_per_1000_trips=ratio(
                    total("support_tickets"), total("trips"), 1000
                ),
                cost_per_1000_trips=ratio(total("cost"), total("trips"), 1000),
                **{
                    name: ratio(total(f"{name}_sum"), total(f"{name}_n"))
                    for name in cols_to_average
                },
            )
        )
    )
