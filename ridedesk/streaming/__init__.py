"""Structured Streaming jobs.

Each job is a function ``(spark, folder, output, pace)`` that writes its checkpoint and tables to a
subdirectory of ``output`` and returns its result when the stream terminates. Rerunning with the
same output resumes from the checkpoint. Results are independent of arrival order and batching.
"""

from ridedesk.streaming.intake import stream_event_validation, stream_load_csv_files
from ridedesk.streaming.monitors import (
    stream_daily_adjustment_totals,
    stream_experiment_escalations,
    stream_hourly_team_workload,
)
from ridedesk.streaming.tickets import stream_repeat_contacts, stream_ticket_state

__all__ = [
    "stream_daily_adjustment_totals",
    "stream_event_validation",
    "stream_experiment_escalations",
    "stream_hourly_team_workload",
    "stream_load_csv_files",
    "stream_repeat_contacts",
    "stream_ticket_state",
]
