"""Table profiling: row counts, keys, nulls, value distributions and referential integrity."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk.functions.scoring import lookup_value
from ridedesk.operators import profiling
from ridedesk.operators.checks import check_keys
from ridedesk.operators.frames import union_labelled
from ridedesk.plans import definitions as terms
from ridedesk.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, ForeignKey
from ridedesk.sources.tables import Source, Tables, open_tables


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows and columns of the eight tables as a quick post-load sanity check."""
    return profiling.row_counts(open_tables(spark, source).business_tables())


def profile_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Report each table's shape, duplicate primary key count and duplicate row count.

    Duplicate rows imply duplicate keys, so only tables with duplicate keys need a full-row shuffle.
    """
    tables = open_tables(spark, source)
    profiles = {
        t: profiling.profile_key(tables[t], key) for t, key in PRIMARY_KEYS.items()
    }
    key_stats = union_labelled(profiles, "table_name").toArrow()
    tables_with_duplicates = [
        row["table_name"] for row in key_stats.to_pylist() if row["duplicate_keys"]
    ]
    duplicate_rows = (
        F.when(
            F.col("table_name") == name,
            profiling.duplicate_row_count(tables[name]).scalar(),
        )
        for name in tables_with_duplicates
    )
    return spark.createDataFrame(key_stats).withColumn(
        "duplicate_rows", F.coalesce(*duplicate_rows, F.lit(0).cast("long"))
    )


def profile_null_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return null counts for all columns that contain nulls, using one scan per table."""
    tables = open_tables(spark, source).business_tables()
    counts = {name: profiling.null_counts(df) for name, df in tables.items()}
    return union_labelled(counts, "table_name")


def category_distributions(spark: SparkSession, source: Source) -> DataFrame:
    """Count out-of-range scores, experiment groups, adjustment types and agentless event types."""
    tables = open_tables(spark, source)
    invalid_feedback = tables.customer_feedback.where(~terms.has_valid_score())
    events_without_agent = tables.support_events.where(F.col("agent_id").isNull())
    return profiling.value_distributions(
        {
            "invalid_csat_score": invalid_feedback.select("csat_score"),
            "experiment_group": tables.experiment_assignments.select(
                "experiment_group"
            ),
            "adjustment_type": tables.financial_adjustments.select("adjustment_type"),
            "agentless_event_type": events_without_agent.select("event_type"),
        }
    )


def referential_integrity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned values for all twelve foreign keys."""
    tables = open_tables(spark, source)
    return link_profiles(key_checks(tables, primary_keys=()))


def key_checks(
    tables: Tables,
    primary_keys: Iterable[str] = PRIMARY_KEYS,
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Run :func:`check_keys` on foreign keys, their parent keys and the named tables' primary keys."""
    key_groups = [
        [
            (table, PRIMARY_KEYS[table]),
            *(fk[:2] for fk in foreign_keys if fk.parent_table == table),
        ]
        for table in dict.fromkeys(
            [*primary_keys, *(fk.parent_table for fk in foreign_keys)]
        )
    ]
    parent_by_fk = {
        f"{child}.{column}": parent for child, column, parent in foreign_keys
    }
    parent_table = lookup_value(
        F.concat_ws(".", "table_name", "column_name"), parent_by_fk
    )
    return check_keys(tables, key_groups).withColumn("parent_table", parent_table)


def link_profiles(key_stats: DataFrame) -> DataFrame:
    """Select each foreign key's null and orphan counts from the output of :func:`key_checks`."""
    return key_stats.dropna(subset="parent_table").select(
        F.col("table_name").alias("child_table"),
        F.col("column_name").alias("child_column"),
        "parent_table",
        F.col("row_count").alias("child_rows"),
        "null_rows",
        "orphan_rows",
        "orphan_keys",
    )
