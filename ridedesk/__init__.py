"""Spark jobs for ride-service customer support analytics."""

from ridedesk.plans.marts.publishing import attach_marts
from ridedesk.runtime.session import build_session
from ridedesk.sources.store import TableStore
from ridedesk.sources.tables import Tables, open_tables

__all__ = ["TableStore", "Tables", "attach_marts", "build_session", "open_tables"]
