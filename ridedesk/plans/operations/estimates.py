"""Sketch-based approximations for data volumes where exact aggregation is too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk.functions.times import day_of
from ridedesk.operators.frames import alias_columns
from ridedesk.plans import definitions as terms
from ridedesk.plans import facts
from ridedesk.sources.tables import Source, open_tables

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# A HyperLogLog sketch with 2 ** 14 registers counts distinct values with a standard error of 0.8%.
SKETCH_BITS = 14


def approx_resolution_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 resolution time by ride type and issue type."""
    tables = open_tables(spark, source)
    resolved = tables.support_tickets.where(terms.has_valid_resolution())
    estimates = F.percentile_approx(
        terms.resolution_minutes(), list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        facts.with_trip(resolved, tables, "ride_type", how="inner")
        .groupBy("ride_type", "issue_type")
        .agg(
            F.count("*").alias("resolved_tickets"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def approx_rider_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct riders and those contacting support, per city by month and overall.

    A city's total row has a null month and merges the monthly sketches to avoid rescanning trips.
    """
    tables = open_tables(spark, source)
    contacted = tables.support_tickets.select(
        "trip_id", F.lit(True).alias("contacted")
    ).distinct()
    rider_exprs = {
        "riders": F.col("rider_id"),
        "contacting_riders": F.when(F.col("contacted"), F.col("rider_id")),
    }
    # Prefix every ID because the sketch ignores empty strings.
    sketches = (
        F.hll_sketch_agg(F.concat(F.lit("#"), rider_id), SKETCH_BITS).alias(name)
        for name, rider_id in rider_exprs.items()
    )
    return (
        tables.trips.where(F.col("requested_at").isNotNull())
        .join(contacted, "trip_id", "left")
        .groupBy("city", F.trunc(day_of("requested_at"), "month").alias("month_start"))
        .agg(F.count("*").alias("trips"), *sketches)
        .groupingSets([["city", "month_start"], ["city"]], "city", "month_start")
        .agg(
            F.sum("trips").alias("trips"),
            *alias_columns(
                **{
                    name: F.hll_sketch_estimate(F.hll_union_agg(name))
                    for name in rider_exprs
                }
            ),
        )
    )
