"""End-to-end pipeline that runs all batch stages."""

from ridedesk.plans.end_to_end.run import run_support_analytics

__all__ = ["run_support_analytics"]
