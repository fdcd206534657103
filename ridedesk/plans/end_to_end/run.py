"""Resumable end-to-end pipeline, from CSV exports to the experiment scorecard."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk.operators.dedup import first_per_key
from ridedesk.operators.profiling import fingerprint
from ridedesk.plans.experiment.scorecard import store_scorecard
from ridedesk.plans.facts import materialize_shared_rollups
from ridedesk.plans.finance.costs import support_cost_report
from ridedesk.plans.marts.layouts import EXPERIMENT_MART
from ridedesk.plans.marts.publishing import control_totals, publish_marts
from ridedesk.plans.operations.kpis import support_kpi_report
from ridedesk.plans.quality.suites import store_validation
from ridedesk.plans.root_cause.breakdowns import city_driver_report, issue_driver_report
from ridedesk.runtime.session import run_concurrently
from ridedesk.sources.catalog import ANALYTICS_SCHEMA
from ridedesk.sources.csv_lines import QUARANTINE_TABLE, split_into_tables, stage_lines
from ridedesk.sources.schemas import PRIMARY_KEYS
from ridedesk.sources.store import Output, TableStore
from ridedesk.sources.tables import Source, Tables, open_tables

RUNS_STARTED = "runs/started"
RUNS_FINISHED = "runs/finished"

REPORT_JOBS = (
    support_kpi_report,
    support_cost_report,
    issue_driver_report,
    city_driver_report,
)


def run_support_analytics(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    schema: str = ANALYTICS_SCHEMA,
) -> DataFrame:
    """Load, validate, clean, report, publish and score, then return the marts' control totals.

    Writes the ``raw``, ``quality``, ``clean``, ``rollups``, ``reports``, ``marts`` and
    ``experiment`` directories. Every table is versioned by run number. When restarted on the same
    input, an incomplete run reuses its committed tables and writes only the remaining ones.
    """
    lines = open_tables(spark, source).csv_lines
    run = _start_or_resume(TableStore.open(spark, output), lines)

    raw = _load_tables(lines, run.within("raw"))
    deduplicated = {
        table: _deduplicate_by_primary_key(table, raw[table]) for table in PRIMARY_KEYS
    }
    clean = open_tables(spark, run.within("clean").write_all(deduplicated))
    clean = materialize_shared_rollups(clean, run.within("rollups"))

    publish_job = partial(_publish_and_score, clean, run, schema)
    quality_job = partial(
        store_validation, open_tables(spark, raw), run.within("quality"), clean
    )
    report_jobs = [
        partial(job, spark, clean, run.within("reports")) for job in REPORT_JOBS
    ]
    results = run_concurrently(
        spark, lambda job: job(), [publish_job, quality_job, *report_jobs]
    )
    return run.write(
        RUNS_FINISHED, control_totals(results[publish_job]).drop("column_count")
    )


def _start_or_resume(store: TableStore, lines: DataFrame) -> TableStore:
    """Pin the store to the last run if it is incomplete with the same input, else to a new run."""
    last_version = max(store.versions(RUNS_STARTED), default=0)
    is_incomplete = last_version and last_version not in store.versions(RUNS_FINISHED)
    if is_incomplete and store.read(RUNS_STARTED).first() == fingerprint(lines).first():
        return store.at(last_version)
    run = store.at(last_version + 1)
    run.write(RUNS_STARTED, fingerprint(lines))
    return run


def _load_tables(lines: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    """Parse CSV lines into typed tables and write them, or reuse them if all are committed."""
    names = [*PRIMARY_KEYS, QUARANTINE_TABLE]
    if all(map(store.has_committed, names)):
        return {name: store.read(name) for name in names}
    return store.write_all(split_into_tables(stage_lines(lines), keep_line_id=True))


def _deduplicate_by_primary_key(table: str, df: DataFrame) -> DataFrame:
    """Drop null keys and keep the first exported row per key (earliest created for adjustments)."""
    key = PRIMARY_KEYS[table]
    order_by = ["line_id"]
    if table == "financial_adjustments":
        order_by = [F.col("created_at").isNull(), "created_at", "line_id"]
    return first_per_key(df.where(F.col(key).isNotNull()), [key], order_by).drop(
        "line_id"
    )


def _publish_and_score(
    tables: Tables, run: TableStore, schema: str
) -> dict[str, DataFrame]:
    marts = publish_marts(tables, run.within("marts"), schema)
    store_scorecard(marts[EXPERIMENT_MART], run.within("experiment"))
    return marts
