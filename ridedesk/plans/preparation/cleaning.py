"""Data cleaning: standardize timestamps, IDs and scores, and impute missing channels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk import domain
from ridedesk.functions.arithmetic import clip, is_true, ratio
from ridedesk.functions.draws import uniform, weighted_choice
from ridedesk.functions.scoring import lookup_value
from ridedesk.functions.times import round_to_second
from ridedesk.operators.frames import alias_columns
from ridedesk.operators.joins import composite_key, lookup_join
from ridedesk.operators.ordering import with_window_measures, padded_id, row_number
from ridedesk.runtime.scratch import materialize
from ridedesk.sources.schemas import TRIP_TIMES
from ridedesk.sources.tables import Source, open_tables

SENTIMENT_BY_SCORE = {
    1: "negative",
    2: "negative",
    3: "neutral",
    4: "positive",
    5: "positive",
}

# Valid channel -> (probability column, default probability when there are no observations).
CHANNELS = {
    "in_app_chat": ("p_chat", 0.65),
    "phone": ("p_phone", 0.20),
    "email": ("p_email", 0.15),
}


def trip_times_to_seconds(spark: SparkSession, source: Source) -> DataFrame:
    """Round the four timestamps of every trip to whole seconds using half-even rounding."""
    rounded = (round_to_second(column).alias(column) for column in TRIP_TIMES)
    return open_tables(spark, source).trips.select("trip_id", *rounded)


def renumber_events(spark: SparkSession, source: Source) -> DataFrame:
    """Assign sequential, zero-padded IDs to all support events by event time, nulls last."""
    events = open_tables(spark, source).support_events.select("event_id", "event_time")
    sort_keys = [F.col("event_time").isNull(), "event_time", "event_id"]
    numbered = with_window_measures(events, [], sort_keys, event_no=row_number())
    return numbered.withColumn("new_event_id", padded_id("EVT", "event_no", digits=7))


def bin_feedback_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Clip CSAT scores to the valid range and bin them as positive, neutral or negative."""
    clipped = clip("csat_score", domain.MIN_SCORE, domain.MAX_SCORE)
    return open_tables(spark, source).customer_feedback.select(
        "feedback_id",
        "csat_score",
        *alias_columns(
            clipped_score=clipped,
            was_clipped=is_true(clipped != F.col("csat_score")),
            sentiment=lookup_value(clipped, SENTIMENT_BY_SCORE),
        ),
    )


def impute_missing_channel(
    spark: SparkSession, source: Source, seed: int = domain.SEED
) -> DataFrame:
    """Impute null channels by sampling from the channel distribution of the ticket's issue type."""
    channel = F.col("channel")
    tickets = open_tables(spark, source).support_tickets
    join_key = composite_key("issue_type").alias("issue")
    shares = {
        column: ratio(F.count_if(channel == name), F.count("*"))
        for name, (column, _) in CHANNELS.items()
    }
    distributions = (
        tickets.where(channel.isin(*CHANNELS))
        .groupBy("issue_type")
        .agg(*alias_columns(**shares))
    )
    missing = tickets.where(channel.isNull()).select(
        "ticket_id", "issue_type", join_key
    )
    random_value = uniform("ticket_id", "channel", seed)
    probabilities = {name: F.col(column) for name, (column, _) in CHANNELS.items()}
    return (
        lookup_join(
            missing, materialize(distributions.select(join_key, *shares)), "issue"
        )
        .fillna(dict(CHANNELS.values()))
        .select("ticket_id", "issue_type", *probabilities.values())
        .withColumn("drawn_channel", weighted_choice(random_value, probabilities))
    )
