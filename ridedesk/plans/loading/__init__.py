"""CSV import and export jobs."""

from ridedesk.plans.loading.csv_export import export_tables_csv
from ridedesk.plans.loading.csv_import import (
    load_raw_tables,
    load_tickets_typed,
    quarantine_csv_lines,
)

__all__ = [
    "export_tables_csv",
    "load_raw_tables",
    "load_tickets_typed",
    "quarantine_csv_lines",
]
