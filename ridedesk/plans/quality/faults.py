"""Inject an exact number of known faults into table copies to verify the quality checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk import domain
from ridedesk.functions.times import hours
from ridedesk.operators.checks import check_keys
from ridedesk.operators.frames import alias_columns, union_labelled
from ridedesk.operators.profiling import profile_key
from ridedesk.operators.sampling import sample_ids
from ridedesk.plans import definitions as terms
from ridedesk.plans.facts import deduplicate_adjustments
from ridedesk.runtime.session import run_concurrently
from ridedesk.sources.store import Output, TableStore
from ridedesk.sources.tables import Source, Tables, open_tables

# Default number of faults to inject per type, and the constants used to build invalid values.
FAULT_COUNTS = {
    "duplicate_adjustment": 25,
    "missing_trip": 30,
    "orphan_event": 10,
    "resolved_before_opened": 10,
    "invalid_csat": 10,
}
HOURS_TOO_EARLY = 2
OFF_SCALE_SCORE = 6


def inject_quality_faults(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    counts: Mapping[str, int] = FAULT_COUNTS,
    seed: int = domain.SEED,
) -> DataFrame:
    """Write copies of four tables with randomly injected faults and return the affected row IDs.

    Each row also includes the issue count for its fault type before and after injection. The two
    differ by exactly the number of faults injected. Copies are written to ``faulty/<table>``.
    """
    tables = open_tables(spark, source)
    candidates = _find_fault_candidates(tables)

    def sample_candidates(fault: str) -> list[str]:
        ids = candidates[fault].toDF("row_id")
        return sample_ids(ids, "row_id", counts.get(fault, 0), fault, seed)

    ids_by_fault = run_concurrently(spark, sample_candidates, candidates)
    store = TableStore.open(spark, output).within("faulty")
    faulty_tables = tables.replacing(
        **store.write_all(_apply_faults(tables, ids_by_fault))
    )

    counts_before = _issue_counts(tables)
    counts_after = _issue_counts(faulty_tables)
    reports = {
        fault: counts_after[fault]
        .toDF("issues_after")
        .select(
            "*", F.posexplode(F.lit(ids).cast("array<string>")).alias("index", "row_id")
        )
        .withColumn("issues_before", counts_before[fault].scalar())
        for fault, ids in ids_by_fault.items()
    }
    return union_labelled(reports, "fault").select(
        "fault",
        *alias_columns(fault_no=F.col("index") + 1),
        "row_id",
        "issues_before",
        "issues_after"
    )


def _find_fault_candidates(tables: Tables) -> dict[str, DataFrame]:
    """Return, for each fault type, the IDs of rows that do not already have that fault."""
    tickets = tables.support_tickets
    feedback = tables.customer_feedback
    return {
        "duplicate_adjustment": tables.financial_adjustments.select(
            "adjustment_id"
        ).distinct(),
        "missing_trip": tickets.where(F.col("trip_id").isNotNull()).select("ticket_id"),
        "orphan_event": tables.support_events.select("event_id"),
        "resolved_before_opened": tickets.where(terms.has_valid_resolution()).select(
            "ticket_id"
        ),
        "invalid_csat": feedback.where(terms.has_valid_score()).select("feedback_id"),
    }


def _apply_faults(
    tables: Tables, ids_by_fault: Mapping[str, list[str]]
) -> dict[str, DataFrame]:
    adjustments = tables.financial_adjustments
    events = tables.support_events

    def corrupt_column(column: str, key: str, fault: str, value: object) -> Column:
        return F.when(F.col(key).isin(ids_by_fault[fault]), value).otherwise(
            F.col(column)
        )

    duplicates = adjustments.where(
        F.col("adjustment_id").isin(ids_by_fault["duplicate_adjustment"])
    )
    orphans = events.where(
        F.col("event_id").isin(ids_by_fault["orphan_event"])
    ).withColumns(
        {
            "event_id": _generate_unused_id(events, "event_id"),
            "ticket_id": _generate_unused_id(tables.support_tickets, "ticket_id"),
        }
    )
    invalid_resolved_at = F.col("opened_at") - hours(HOURS_TOO_EARLY)
    ticket_faults = {
        "trip_id": corrupt_column("trip_id", "ticket_id", "missing_trip", None),
        "resolved_at": corrupt_column(
            "resolved_at", "ticket_id", "resolved_before_opened", invalid_resolved_at
        ),
    }
    score = corrupt_column("csat_score", "feedback_id", "invalid_csat", OFF_SCALE_SCORE)
    return {
        "financial_adjustments": adjustments.unionByName(
            deduplicate_adjustments(duplicates)
        ),
        "support_tickets": tables.support_tickets.withColumns(ticket_faults),
        "support_events": events.unionByName(orphans),
        "customer_feedback": tables.customer_feedback.withColumn("csat_score", score),
    }


def _generate_unused_id(df: DataFrame, key: str) -> Column:
    """Generate an ID per event that sorts after the table's maximum key to avoid collisions."""
    max_id = df.agg(F.max(key)).scalar()
    return F.concat_ws("-", max_id, F.lit("orphan"), "event_id")


def _issue_counts(tables: Tables) -> dict[str, DataFrame]:
    """Return the detected issue count for each fault type as a single-value DataFrame."""
    tickets = tables.support_tickets
    ticket_key_columns = [
        (table, "ticket_id") for table in ("support_tickets", "support_events")
    ]
    ticket_key_stats = check_keys(tables, [ticket_key_columns])
    adjustment_key_stats = profile_key(tables.financial_adjustments, "adjustment_id")
    return {
        "duplicate_adjustment": adjustment_key_stats.select("duplicate_keys"),
        "missing_trip": tickets.agg(F.count_if(F.col("trip_id").isNull())),
        "orphan_event": ticket_key_stats.agg(F.sum("orphan_rows")),
        "resolved_before_opened": tickets.agg(
            F.count_if(terms.resolved_before_opened())
        ),
        "invalid_csat": tables.customer_feedback.agg(
            F.count_if(~terms.has_valid_score())
        ),
    }
