"""Streaming ingestion and validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk.operators.frames import alias_columns
from ridedesk.operators.joins import release_hot_keys, lookup_join
from ridedesk.plans.quality.rules import prepare_lookup_table
from ridedesk.runtime.scratch import cached
from ridedesk.sources import csv_lines
from ridedesk.sources.store import Output, TableStore
from ridedesk.sources.tables import Tables, open_tables
from ridedesk.streaming.running import (
    Folder,
    TriggerConfig,
    read_feed_stream,
    run_foreach_batch,
)

_AUDIT_LOG_SCHEMA = (
    "source_table string, file_name string, "
    "skipped_lines long, rejected_lines long, loaded_rows long"
)
_VERDICT_COUNTS_SCHEMA = "event_date date, verdict string, event_count long"


def stream_load_csv_files(
    spark: SparkSession,
    source: Folder,
    output: Output = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append incoming CSV lines to the eight tables or the quarantine, with a per-file audit log."""
    store = TableStore.open(spark, output).within("csv_load")
    verdict = F.col("verdict")
    file_keys = ["source_table", "file_name"]
    count_exprs = {
        "skipped_lines": F.count_if(verdict == csv_lines.SKIPPED),
        "rejected_lines": F.count_if(verdict.isin(*csv_lines.REJECTED)),
        "loaded_rows": F.count_if(verdict == csv_lines.LOADED),
    }

    def load_batch(batch_df: DataFrame, batch_store: TableStore) -> None:
        with cached(csv_lines.route_lines(batch_df)) as routed_df:
            batch_store.write_all(csv_lines.split_into_tables(routed_df))
            batch_store.write(
                "ledger",
                routed_df.groupBy(*file_keys).agg(*alias_columns(**count_exprs)),
            )

    run_foreach_batch(
        read_feed_stream(spark, source, "csv_lines", pace), load_batch, store, pace
    )
    audit_log_df = store.read_appended("ledger", _AUDIT_LOG_SCHEMA)
    return audit_log_df.groupBy(*file_keys).agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )


def stream_event_validation(
    spark: SparkSession,
    source: Folder,
    output: Output = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Route incoming events to a clean or quarantine table, and return daily counts by verdict.

    The ticket and agent tables are reloaded for each micro-batch.
    """
    store = TableStore.open(spark, output).within("event_validation")
    is_valid = F.col("verdict") == "ok"
    group_cols = [F.col("event_time").cast("date").alias("event_date"), "verdict"]

    def validate_batch(events: DataFrame, batch_store: TableStore) -> None:
        with cached(_with_verdict(events, open_tables(spark, source))) as validated_df:
            batch_store.write_all(
                {
                    "clean_events": validated_df.where(is_valid).drop("verdict"),
                    "quarantined_events": validated_df.where(~is_valid),
                    "verdict_counts": validated_df.groupBy(*group_cols).agg(
                        F.count("*").alias("event_count")
                    ),
                }
            )
        release_hot_keys(events)

    run_foreach_batch(
        read_feed_stream(spark, source, "support_events", pace),
        validate_batch,
        store,
        pace,
    )
    counts_df = store.read_appended("verdict_counts", _VERDICT_COUNTS_SCHEMA)
    return counts_df.groupBy("event_date", "verdict").agg(
        F.sum("event_count").alias("event_count")
    )


def _with_verdict(events: DataFrame, tables: Tables) -> DataFrame:
    """Add a ``verdict`` column with each event's first failed check, or ``ok`` if all pass."""
    agents = prepare_lookup_table(tables.agents, "agent_id", "agent_known")
    tickets = prepare_lookup_table(tables.support_tickets, "ticket_id", "ticket_known")
    joined_df = lookup_join(events, agents, "agent_id")
    joined_df = lookup_join(
        joined_df, tickets, "ticket_id", keys_like=events, row_id="event_id"
    )
    verdict = (
        F.when(F.col("ticket_id").isNull(), "missing_ticket")
        .when(F.col("ticket_known").isNull(), "unknown_ticket")
        .when(
            F.col("agent_id").isNotNull() & F.col("agent_known").isNull(),
            "unknown_agent",
        )
        .when(F.col("event_time").isNull(), "missing_time")
        .otherwise("ok")
    )
    return joined_df.select(*events.columns, verdict.alias("verdict"))
