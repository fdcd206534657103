"""Incremental updates to the stored tickets and the ticket mart."""

from ridedesk.plans.maintenance.mart_refresh import refresh_ticket_mart
from ridedesk.plans.maintenance.tickets import (
    append_ticket_versions,
    repair_ticket_resolution,
    upsert_ticket_updates,
)

__all__ = [
    "append_ticket_versions",
    "refresh_ticket_mart",
    "repair_ticket_resolution",
    "upsert_ticket_updates",
]
