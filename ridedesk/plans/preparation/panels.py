"""Rider sampling for research panels and load planning."""

from pyspark.sql import DataFrame, SparkSession

from ridedesk import domain
from ridedesk.operators.sampling import resample_by_stratum
from ridedesk.sources.tables import Source, open_tables

# Ride frequency of each customer segment, relative to an occasional rider.
SEGMENT_WEIGHTS = {"Occasional": 1.0, "Regular": 2.5, "Frequent": 5.0}


def sample_riders_by_segment(
    spark: SparkSession, source: Source, seed: int = domain.SEED
) -> DataFrame:
    """Sample riders with replacement, weighted by segment usage, with one draw per input row."""
    riders = open_tables(spark, source).riders.select("rider_id", "customer_segment")
    return resample_by_stratum(
        riders, "rider_id", "customer_segment", SEGMENT_WEIGHTS, seed
    )
