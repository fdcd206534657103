"""The data model. Primary and foreign keys are used by quality checks, not enforced on load."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DECIMAL = DecimalType(10, 2)
_BOOLEAN = BooleanType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Business tables. The first column of each is its primary key.
TABLE_SCHEMAS = {
    "riders": _schema(
        rider_id=_TEXT, signup_date=_DATE, home_city=_TEXT, customer_segment=_TEXT
    ),
    "agents": _schema(
        agent_id=_TEXT,
        support_team=_TEXT,
        tenure_months=_INT,
        cost_per_hour=_DECIMAL,
        location=_TEXT,
        active_flag=_BOOLEAN,
    ),
    "trips": _schema(
        trip_id=_TEXT,
        rider_id=_TEXT,
        city=_TEXT,
        ride_type=_TEXT,
        requested_at=_TIME,
        started_at=_TIME,
        completed_at=_TIME,
        cancelled_at=_TIME,
        trip_status=_TEXT,
        fare_amount=_DECIMAL,
        distance_km=_DECIMAL,
    ),
    "support_tickets": _schema(
        ticket_id=_TEXT,
        trip_id=_TEXT,
        rider_id=_TEXT,
        parent_ticket_id=_TEXT,
        opened_at=_TIME,
        resolved_at=_TIME,
        issue_type=_TEXT,
        channel=_TEXT,
        priority=_TEXT,
        status=_TEXT,
        initial_agent_id=_TEXT,
    ),
    "support_events": _schema(
        event_id=_TEXT,
        ticket_id=_TEXT,
        event_time=_TIME,
        event_type=_TEXT,
        agent_id=_TEXT,
        escalation_flag=_BOOLEAN,
        handling_minutes=_DECIMAL,
    ),
    "financial_adjustments": _schema(
        adjustment_id=_TEXT,
        ticket_id=_TEXT,
        trip_id=_TEXT,
        adjustment_type=_TEXT,
        amount=_DECIMAL,
        reason=_TEXT,
        created_at=_TIME,
        currency=_TEXT,
    ),
    "customer_feedback": _schema(
        feedback_id=_TEXT,
        ticket_id=_TEXT,
        rider_id=_TEXT,
        csat_score=_INT,
        submitted_at=_TIME,
        feedback_category=_TEXT,
    ),
    "experiment_assignments": _schema(
        assignment_id=_TEXT,
        ticket_id=_TEXT,
        experiment_name=_TEXT,
        experiment_group=_TEXT,
        assigned_at=_TIME,
        eligibility_flag=_BOOLEAN,
    ),
}

# Source feeds used to load and update the business tables.
FEED_SCHEMAS = {
    "ticket_updates": StructType(
        [*_schema(update_id=_LONG, changed_at=_TIME), *TABLE_SCHEMAS["support_tickets"]]
    ),
    "csv_lines": _schema(
        line_id=_LONG, source_table=_TEXT, file_name=_TEXT, line_no=_INT, line=_TEXT
    ),
}

SCHEMAS = TABLE_SCHEMAS | FEED_SCHEMAS
PRIMARY_KEYS = {table: schema.names[0] for table, schema in TABLE_SCHEMAS.items()}
TICKET_COLUMNS = TABLE_SCHEMAS["support_tickets"].names
TRIP_TIMES = [
    column.name for column in TABLE_SCHEMAS["trips"] if column.dataType == _TIME
]


class ForeignKey(NamedTuple):
    """A child table column that references the parent table's primary key."""

    child_table: str
    child_column: str
    parent_table: str


FOREIGN_KEYS = (
    ForeignKey("trips", "rider_id", "riders"),
    ForeignKey("support_tickets", "trip_id", "trips"),
    ForeignKey("support_tickets", "rider_id", "riders"),
    ForeignKey("support_tickets", "parent_ticket_id", "support_tickets"),
    ForeignKey("support_tickets", "initial_agent_id", "agents"),
    ForeignKey("support_events", "ticket_id", "support_tickets"),
    ForeignKey("support_events", "agent_id", "agents"),
    ForeignKey("financial_adjustments", "ticket_id", "support_tickets"),
    ForeignKey("financial_adjustments", "trip_id", "trips"),
    ForeignKey("customer_feedback", "ticket_id", "support_tickets"),
    ForeignKey("customer_feedback", "rider_id", "riders"),
    ForeignKey("experiment_assignments", "ticket_id", "support_tickets"),
)
