"""Data quality suites: issue counts for all checks, plus the validation and audit summaries.

Suites only report findings. They never fail a run or modify their input.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import total
from ridedesk.functions.scoring import lookup_value
from ridedesk.functions.times import minutes_between
from ridedesk.operators.checks import count_violations
from ridedesk.operators.frames import (
    compact_partitions,
    alias_columns,
    unpivot_values,
    union_all,
    union_labelled,
)
from ridedesk.plans import definitions as terms
from ridedesk.plans.quality import listings, profiles, rules
from ridedesk.runtime.session import run_concurrently
from ridedesk.sources.schemas import FOREIGN_KEYS, TABLE_SCHEMAS
from ridedesk.sources.store import Output, TableStore
from ridedesk.sources.tables import Source, Tables, open_tables

FINDINGS_TABLE = "quality_findings"

_NULL_CHECK_PREFIX = "null "

# Maps each validation summary row to the findings (table.check) summed into it.
SUMMARY_LINES = {
    "duplicate_adjustment_ids": ["financial_adjustments.duplicate_keys"],
    "tickets_missing_trip_id": ["support_tickets.missing_trip_id"],
    "tickets_unknown_trip": ["support_tickets.unknown_trip_id"],
    "orphan_support_events": [
        "support_events.missing_ticket_id",
        "support_events.unknown_ticket_id",
    ],
    "tickets_resolved_before_opened": ["support_tickets.resolved_before_opened"],
    "invalid_csat_scores": [
        "customer_feedback.missing_score",
        "customer_feedback.score_off_scale",
    ],
}

# Maps each audit check number to the findings summed into it.
AUDIT_CHECKS = {
    1: ["financial_adjustments.duplicate_keys"],
    2: ["support_tickets.missing_trip_id"],
    3: ["support_tickets.unknown_trip_id"],
    4: ["support_events.unknown_ticket_id"],
    5: ["support_tickets.resolved_before_opened"],
    6: ["customer_feedback.score_off_scale"],
    7: ["support_tickets.own_parent"],
    8: ["support_tickets.repeat_ticket"],
    9: ["trips.completed_state"],
    10: ["trips.completed_order"],
    11: ["trips.cancelled_state"],
    12: ["customer_feedback.missing_ticket_id", "customer_feedback.unknown_ticket_id"],
    13: ["customer_feedback.missing_rider_id", "customer_feedback.unknown_rider_id"],
    14: ["experiment_assignments.invalid_ticket"],
    15: ["experiment_assignments.before_launch"],
    17: ["experiment_assignments.invalid_group"],
    18: [
        "financial_adjustments.missing_ticket_id",
        "financial_adjustments.unknown_ticket_id",
    ],
    19: [
        "financial_adjustments.missing_trip_id",
        "financial_adjustments.unknown_trip_id",
    ],
    21: ["financial_adjustments.not_positive"],
    22: ["financial_adjustments.above_fare"],
    23: ["support_events.unknown_agent_id"],
    24: [
        "support_tickets.missing_initial_agent_id",
        "support_tickets.unknown_initial_agent_id",
    ],
    25: ["experiment_assignments.ineligible_issue"],
    26: ["experiment_assignments.not_av"],
    27: ["experiment_assignments.no_trip"],
}


def quality_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Count primary key, foreign key and rule violations by table and check, for monitoring."""
    tables = open_tables(spark, source)
    return combine_findings(profiles.key_checks(tables), count_rule_violations(tables))


def validate_raw_data(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Profile and validate the raw tables, write the reports and return the six-row issue summary."""
    findings = store_validation(
        open_tables(spark, source), TableStore.open(spark, output)
    )
    return _summarize_findings(findings, SUMMARY_LINES, "check_name")


def data_quality_audit(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Run the 25 numbered checks and write failing rows and value distributions for the main ones."""
    tables = open_tables(spark, source)
    tickets = tables.support_tickets
    resolved_before_opened = tickets.where(terms.resolved_before_opened()).withColumn(
        "resolution_minutes", minutes_between("opened_at", "resolved_at")
    )
    audited_checks = set().union(*AUDIT_CHECKS.values())
    foreign_keys = [
        fk
        for fk in FOREIGN_KEYS
        if f"{fk.child_table}.unknown_{fk.child_column}" in audited_checks
    ]
    key_stats = profiles.key_checks(tables, ["financial_adjustments"], foreign_keys)
    findings = combine_findings(key_stats, count_rule_violations(tables))
    stored = TableStore.open(spark, output).write_all(
        {
            "audit_counts": _summarize_findings(findings, AUDIT_CHECKS, "check_no"),
            "duplicate_adjustment_ids": listings.duplicate_adjustment_ids(
                spark, tables
            ),
            "tickets_without_trip": compact_partitions(
                tickets.where(F.col("trip_id").isNull())
            ),
            "orphan_support_events": listings.orphan_support_events(spark, tables),
            "tickets_resolved_before_opened": compact_partitions(
                resolved_before_opened
            ),
            "category_distributions": profiles.category_distributions(spark, tables),
        }
    )
    return stored["audit_counts"]


def store_validation(
    tables: Tables, store: TableStore, parents: Tables | None = None
) -> DataFrame:
    """Write the profiles and findings and return the findings; see :func:`count_rule_violations`."""
    spark = store.spark
    scans = {
        "keys": lambda: profiles.key_checks(tables),
        "rows": lambda: count_rule_violations(tables, parents, with_nulls=True),
    }
    # Both results have only one row per column or rule, and all reports are derived from them.
    scan_results = run_concurrently(spark, lambda name: scans[name]().toArrow(), scans)
    key_stats, rule_counts = (
        spark.createDataFrame(scan_results[name]).coalesce(1) for name in scans
    )

    row_counts = {
        row["table_name"]: row["row_count"] for row in scan_results["keys"].to_pylist()
    }
    column_counts = {name: len(tables[name].columns) for name in row_counts}
    is_null_check = F.col("check_name").startswith(_NULL_CHECK_PREFIX)
    reports = {
        "table_profiles": key_stats.where(F.col("parent_table").isNull()).select(
            "table_name",
            F.col("column_name").alias("key_column"),
            "row_count",
            *alias_columns(
                column_count=lookup_value("table_name", column_counts),
                duplicate_keys=_duplicate_key_count(),
            ),
        ),
        "null_counts": rule_counts.where(
            is_null_check & (F.col("issue_count") > 0)
        ).select(
            "table_name",
            F.substring_index("check_name", _NULL_CHECK_PREFIX, -1).alias(
                "column_name"
            ),
            F.col("issue_count").alias("null_count"),
            lookup_value("table_name", row_counts).cast("long").alias("row_count"),
        ),
        "foreign_keys": profiles.link_profiles(key_stats),
        "rule_violations": rule_counts.where(~is_null_check),
        FINDINGS_TABLE: combine_findings(key_stats, rule_counts.where(~is_null_check)),
    }
    return store.write_all(reports)[FINDINGS_TABLE]


def count_rule_violations(
    tables: Tables, parents: Tables | None = None, with_nulls: bool = False
) -> DataFrame:
    """Count the rows that violate each rule, using one pass per table.

    Freshly loaded tables may contain duplicate trips and tickets. Pass deduplicated lookup tables
    as ``parents`` to avoid double counting from join fan-out. ``with_nulls`` adds a
    ``null <column>`` check for every column of every table to the same pass.
    """
    join_inputs = (parents or tables).replacing(
        financial_adjustments=tables.financial_adjustments,
        experiment_assignments=tables.experiment_assignments,
    )
    ticket_rules = rules.ticket_rules() | {"repeat_ticket": ~terms.is_primary()}
    checks = {
        "trips": (tables.trips, rules.trip_rules()),
        "support_tickets": (tables.support_tickets, ticket_rules),
        "customer_feedback": (tables.customer_feedback, rules.feedback_rules()),
        "financial_adjustments": (
            rules.adjustments_with_fare(join_inputs),
            rules.adjustment_rules(),
        ),
        "experiment_assignments": (
            rules.assignments_with_context(join_inputs),
            rules.assignment_rules(),
        ),
    }
    for table, schema in TABLE_SCHEMAS.items() if with_nulls else ():
        df, table_rules = checks.get(table, (tables[table], {}))
        checks[table] = df, table_rules | {
            _NULL_CHECK_PREFIX + c: F.col(c).isNull() for c in schema.names
        }
    counts = {table: count_violations(*check) for table, check in checks.items()}
    return union_labelled(counts, "table_name")


def combine_findings(key_stats: DataFrame, rule_counts: DataFrame) -> DataFrame:
    """Union key check results and rule counts as ``(table_name, check_name, issue_count)``."""
    is_foreign_key = F.col("parent_table").isNotNull()
    issue_counts = {
        "duplicate": F.when(~is_foreign_key, _duplicate_key_count()),
        "missing": F.when(is_foreign_key, F.col("null_rows")),
        "unknown": F.when(is_foreign_key, F.col("orphan_rows")),
    }
    check_suffix = F.when(is_foreign_key, F.col("column_name")).otherwise("keys")
    key_findings = key_stats.select(
        "*", unpivot_values(issue_counts, "fault", "issue_count")
    ).select(
        "table_name",
        F.concat_ws("_", "fault", check_suffix).alias("check_name"),
        "issue_count",
    )
    return union_all([key_findings.dropna(subset="issue_count"), rule_counts])


def _duplicate_key_count() -> Column:
    return F.col("row_count") - F.col("distinct_keys")


def _summarize_findings(
    findings: DataFrame, check_groups: Mapping[object, Sequence[str]], label_column: str
) -> DataFrame:
    check_id = F.concat_ws(".", "table_name", "check_name")
    group_label = F.coalesce(
        *(F.when(check_id.isin(*ids), label) for label, ids in check_groups.items())
    )
    return (
        findings.groupBy(group_label.alias(label_column))
        .agg(total("issue_count").alias("issue_count"))
        .where(F.col(label_column).isNotNull())
    )
