"""Data quality: profiling, validation checks, invalid row listings and fault injection."""

from ridedesk.plans.quality.faults import inject_quality_faults
from ridedesk.plans.quality.listings import (
    assignment_eligibility_audit,
    duplicate_adjustment_ids,
    faulty_tickets,
    inconsistent_trips,
    orphan_support_events,
    suspect_adjustments,
)
from ridedesk.plans.quality.profiles import (
    category_distributions,
    profile_null_counts,
    profile_tables,
    referential_integrity_report,
    table_row_counts,
)
from ridedesk.plans.quality.suites import (
    data_quality_audit,
    quality_findings,
    validate_raw_data,
)

__all__ = [
    "assignment_eligibility_audit",
    "category_distributions",
    "data_quality_audit",
    "duplicate_adjustment_ids",
    "faulty_tickets",
    "inconsistent_trips",
    "inject_quality_faults",
    "orphan_support_events",
    "profile_null_counts",
    "profile_tables",
    "quality_findings",
    "referential_integrity_report",
    "suspect_adjustments",
    "table_row_counts",
    "validate_raw_data",
]
