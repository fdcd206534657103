"""Export tables to CSV with round-trip validation."""

from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ridedesk.operators.frames import create_small_df
from ridedesk.operators.profiling import CopyComparison, compare_copy
from ridedesk.runtime.filesystem import exists, move
from ridedesk.runtime.session import run_concurrently
from ridedesk.sources.csv_files import read_written_csv, write_csv
from ridedesk.sources.store import Output, TableStore
from ridedesk.sources.tables import Source, open_tables


def export_tables_csv(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Export the eight tables to CSV directories, read them back and count mismatched rows.

    Each export is staged and moved to ``csv/<table>`` when complete, so any reader sees only the
    latest export there. The previous export is archived under ``csv_replaced``.
    """
    tables = open_tables(spark, source).business_tables()
    root = TableStore.open(spark, output).root
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"

    def export_table(name: str) -> CopyComparison:
        df = tables[name]
        target_dir = f"{root}/csv/{name}"
        staging_dir = f"{root}/_csv/{name}-{run_id}"
        write_csv(df, staging_dir)
        if exists(spark, target_dir):
            move(spark, target_dir, f"{root}/csv_replaced/{run_id}/{name}")
        move(spark, staging_dir, target_dir)
        return compare_copy(df, read_written_csv(spark, target_dir, df.schema))

    comparisons = run_concurrently(spark, export_table, tables)
    return create_small_df(
        spark,
        [(name, *comparison) for name, comparison in comparisons.items()],
        "table_name string, rows_written long, rows_read long, rows_changed long",
    )
