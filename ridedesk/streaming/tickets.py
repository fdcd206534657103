"""Streaming ticket state and repeat-contact alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import is_true, total, to_report_decimal
from ridedesk.functions.times import hours_between
from ridedesk.operators.frames import alias_columns
from ridedesk.plans import definitions as terms
from ridedesk.sources.keyed_table import KeyedTable
from ridedesk.sources.store import Output, TableStore
from ridedesk.streaming.running import (
    Folder,
    TriggerConfig,
    read_feed_stream,
    run_stream,
    run_upserts,
)

# Number of salt buckets for one parent's repeats, and so the maximum copies of the parent row.
REPEAT_SALT_BUCKETS = 16


def stream_ticket_state(
    spark: SparkSession,
    source: Folder,
    output: Output = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each ticket's latest event, current agent, escalation, handling time and resolution.

    Events are ordered by event time and ID, never by arrival. Per-ticket state has a fixed size
    regardless of the number of events.
    """
    event_type = F.col("event_type")

    def latest_value(value: Column | str, condition: Column) -> Column:
        return F.max_by(value, F.when(condition, F.struct("event_time", "event_id")))

    resolved_at = F.when(event_type == "resolved", F.col("event_time"))
    state_df = (
        read_feed_stream(spark, source, "support_events", pace)
        .dropna(subset=["ticket_id", "event_time"])
        .groupBy("ticket_id")
        .agg(
            *alias_columns(
                event_count=F.count("*"),
                first_event_at=F.min("event_time"),
                last_event_at=F.max("event_time"),
                last_event_type=latest_value(event_type, condition=F.lit(True)),
                current_agent_id=latest_value(
                    "agent_id", condition=F.col("agent_id").isNotNull()
                ),
                was_escalated=F.max(is_true("escalation_flag")),
                handling_minutes=to_report_decimal(total("handling_minutes")),
                resolved_at=latest_value(
                    resolved_at, condition=event_type.isin("resolved", "reopened")
                ),
            )
        )
    )
    store = TableStore.open(spark, output).within("ticket_state")
    return run_upserts(
        state_df, KeyedTable(store, "tickets", state_df.schema, ["ticket_id"]), pace
    )


def stream_repeat_contacts(
    spark: SparkSession,
    source: Folder,
    output: Output = None,
    pace: TriggerConfig = TriggerConfig(),
    salt_buckets: int = REPEAT_SALT_BUCKETS,
) -> DataFrame:
    """Emit one alert for each ticket that repeats a resolved ticket within seven days.

    The stream is self-joined, so parent and repeat may arrive in either order. The state layout
    depends on ``salt_buckets``, so each value gets its own checkpoint and alert table.
    """
    alerts = repeat_alerts(
        read_feed_stream(spark, source, "support_tickets", pace), salt_buckets
    )
    store = TableStore.open(spark, output).within(f"repeat_contacts_{salt_buckets}")
    alerts_path = f"{store.root}/alerts"
    run_stream(
        alerts.writeStream.format("parquet").option("path", alerts_path), store, pace
    )
    return spark.read.schema(alerts.schema).parquet(alerts_path)


def repeat_alerts(
    tickets: DataFrame, salt_buckets: int = REPEAT_SALT_BUCKETS
) -> DataFrame:
    """Return strict repeat tickets with the hours elapsed since the parent was resolved.

    Hot parent keys can't be detected in advance on a stream, so every repeat is salted into one of
    ``salt_buckets`` buckets by its own ID. Each projected parent row is stored once and replicated
    only to buckets containing a repeat that references it; most parents are never referenced.
    """
    join_keys = ["parent_ticket_id", "rider_id", "issue_type"]
    salted_join_keys = [*join_keys, "bucket"]
    repeats = tickets.select("ticket_id", *join_keys, "opened_at").dropna()
    parents = (
        tickets.select("ticket_id", "rider_id", "issue_type", "resolved_at")
        .dropna()
        .toDF(*join_keys, "resolved_at")
    )
    salted_repeats = repeats.withColumn(
        "bucket", F.pmod(F.hash("ticket_id"), salt_buckets)
    )
    salted_parents = (
        salted_repeats.select(salted_join_keys).distinct().join(parents, join_keys)
    )
    return (
        salted_repeats.join(salted_parents, salted_join_keys)
        .where(terms.in_repeat_window("opened_at", "resolved_at"))
        .withColumn("hours_after_resolution", hours_between("resolved_at", "opened_at"))
        .select(*repeats.columns, "hours_after_resolution")
    )
