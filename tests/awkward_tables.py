"""Small synthetic tables covering the edge cases that the data model allows.

Every non-key column contains nulls. Each foreign key is skewed, with one value in a third of the
rows. Timestamps lie on a coarse grid, so ties and exact window boundaries are common, and some fall
in the daylight saving gap of the test session's time zone.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from ridedesk import domain
from ridedesk.sources.schemas import SCHEMAS, TABLE_SCHEMAS
from tests.helpers import Rows

CITIES = ["Ashby", "Ashby", "Søby, East", "Søby, East", "ashby ", "", "🚗", "￮"]
ISSUES = [
    *domain.EXPERIMENT_ISSUE_TYPES[:2] * 3,
    "payment_issue",
    "safety_concern",
    "PICKUP_ISSUE",
    "",
]
EVENT_TYPES = [
    "assigned",
    "agent_reply",
    "escalated",
    "resolved",
    "reopened",
    "Resolved",
]
REASONS = [
    "late",
    "",
    ' a, "b" \\ ',
    "two\nlines",
    "cr\r\nlf\r",
    "#1 返金",
    '"',
    "x" * 7000,
]
DAYS = "2025-12-30 2026-03-01 2026-03-08 2026-04-01 2026-04-08 2026-06-30 2026-07-07".split()

# Ways in which a CSV line is deliberately corrupted.
LINE_CORRUPTIONS = [
    lambda line: None,
    lambda line: "",
    lambda line: line + ",extra",
    lambda line: line.rpartition(",")[0],
    lambda line: line.replace(",", ',"', 1),
    lambda line: line.replace(",", '"x,', 1),
    lambda line: line.replace(".", ".00"),
    lambda line: line.replace("True", "yes").replace(",3,", ", 3,"),
    lambda line: line.replace("-03-01", "-02-30").replace(" 00:", " 24:"),
]


class _RandomValues(random.Random):
    def maybe(self, value, missing=0.08):
        return None if self.random() < missing else value

    def one_of(self, values):
        return self.maybe(self.choice(values))

    def link(self, prefix: str, num_keys: int, missing=0.08):
        key_index = (
            0
            if self.random() < 1 / 3
            else self.randrange(num_keys + num_keys // 10 + 1)
        )
        return self.maybe(f"{prefix}{key_index}", missing)

    def moment(self) -> datetime:
        offset = timedelta(
            minutes=self.choice([0, 0, 90, 150, 1439]),
            microseconds=self.choice([0, 0, 0, 1, 500_000, 1_500_000, 59_999_999]),
        )
        return datetime.fromisoformat(self.choice(DAYS)) + offset

    def after(self, start: datetime | None, missing=0.08):
        minutes = self.choice(
            [-120, 0, 0, 0.005, 60, 150, 360, 361, 10_080, 600 * self.random()]
        )
        return self.maybe(
            (start or self.moment()) + timedelta(minutes=minutes), missing
        )

    def amount(self):
        cents = self.choice(
            [0, 1, 30, 500, -250, *(self.randrange(9000) for _ in range(6))]
        )
        return self.maybe(Decimal(cents).scaleb(-2))


def generate_edge_case_tables(seed: int = 1) -> dict[str, Rows]:
    """Generate rows for all ten tables, keyed by table name."""
    rng = _RandomValues(seed)
    num_riders = 30
    num_agents = 12
    num_trips = 250
    num_tickets = 400

    def make_ticket(index: int) -> tuple:
        opened_at = rng.maybe(rng.moment())
        return (
            f"K{index}",
            rng.link("T", num_trips),
            rng.link("R", num_riders // 3),
            rng.link("K", num_tickets, missing=0.5) if index else None,
            opened_at,
            rng.after(opened_at),
            rng.one_of(ISSUES),
            rng.one_of(["in_app_chat", "phone", "email", "PHONE"]),
            rng.one_of(["low", "high", "urgent", "HIGH"]),
            rng.one_of(["resolved", "resolved", "open", "resolved "]),
            rng.link("A", num_agents),
        )

    def make_trip(index: int) -> tuple:
        requested_at = rng.maybe(rng.moment())
        started_at = rng.after(requested_at)
        return (
            f"T{index}",
            rng.link("R", num_riders),
            rng.one_of(CITIES),
            rng.one_of(
                [domain.AV, domain.AV, domain.TRADITIONAL, domain.TRADITIONAL, "av"]
            ),
            requested_at,
            started_at,
            rng.after(started_at, missing=0.3),
            rng.after(requested_at, missing=0.7),
            rng.one_of(["completed", "completed", "cancelled", "failed"]),
            rng.amount(),
            rng.amount(),
        )

    def make_rider(index: int) -> tuple:
        segment = rng.one_of(["Occasional", "Regular", "Frequent", "regular"])
        return f"R{index}", rng.maybe(date(2025, 1, 1)), rng.one_of(CITIES), segment

    def make_agent(index: int) -> tuple:
        team = rng.one_of(["General Support", "AV Specialist", "Payments"])
        tenure = rng.one_of([-1, 0, 11, 12, 40])
        is_active = rng.one_of([True, True, False])
        return f"A{index}", team, tenure, rng.amount(), rng.one_of(CITIES), is_active

    def make_event(index: int) -> tuple:
        return (
            f"E{index}",
            rng.link("K", num_tickets),
            rng.maybe(rng.moment()),
            rng.one_of(EVENT_TYPES),
            rng.link("A", num_agents),
            rng.maybe(rng.random() < 0.08),
            rng.amount(),
        )

    def make_adjustment(index: int) -> tuple:
        return (
            rng.link("J", 200, missing=0),
            rng.link("K", num_tickets),
            rng.link("T", num_trips),
            rng.one_of([domain.REFUND, domain.APPEASEMENT, "fee_waiver", "Refund"]),
            rng.amount(),
            rng.one_of(REASONS),
            rng.moment() + timedelta(microseconds=7 * index),
            rng.one_of(["USD", "USD", "EUR", "usd"]),
        )

    def make_feedback(index: int) -> tuple:
        foreign_keys = rng.link("K", num_tickets), rng.link("R", num_riders)
        topic = rng.one_of(["wait_time", "agent_manner", ""])
        return (
            f"F{index}",
            *foreign_keys,
            rng.one_of(range(-1, 7)),
            rng.maybe(rng.moment()),
            topic,
        )

    def make_assignment(index: int) -> tuple:
        group = rng.one_of([*domain.ARMS * 4, "Holdout", "Control "])
        details = group, rng.maybe(rng.moment()), rng.one_of([True, False])
        return (
            f"X{index}",
            rng.link("K", num_tickets),
            rng.maybe(domain.EXPERIMENT_NAME),
            *details,
        )

    def make_ticket_update(index: int) -> tuple:
        changed = make_ticket(int(rng.link("", num_tickets, missing=0)))
        unchanged = rng.choice(records["support_tickets"])
        return index, rng.moment(), *(changed if rng.random() < 0.9 else unchanged)

    def add_duplicates(rows: list) -> list:
        return rng.sample(
            rows + rows[:20] + rows[:1] * (len(rows) // 2), len(rows) * 3 // 2 + 20
        )

    records = {
        "riders": [make_rider(n) for n in range(num_riders)],
        "agents": [make_agent(n) for n in range(num_agents)],
        "trips": [make_trip(n) for n in range(num_trips)],
        "support_tickets": [make_ticket(n) for n in range(num_tickets)],
        "support_events": [make_event(n) for n in range(4500)],
        "financial_adjustments": add_duplicates(
            [make_adjustment(n) for n in range(300)]
        ),
        "customer_feedback": [make_feedback(n) for n in range(400)],
        "experiment_assignments": [make_assignment(n) for n in range(300)],
    }
    records["support_tickets"] += _generate_boundary_repeats(
        rng, records["support_tickets"]
    )
    records["ticket_updates"] = add_duplicates(
        [make_ticket_update(n) for n in range(150)]
    )
    records["csv_lines"] = _generate_csv_lines(rng, records)
    return {
        table: [dict(zip(SCHEMAS[table].names, row, strict=True)) for row in rows]
        for table, rows in records.items()
    }


def _generate_boundary_repeats(rng: _RandomValues, tickets: list[tuple]) -> list[tuple]:
    week = timedelta(days=7)
    epsilon = timedelta(microseconds=1)
    repeats = []
    for parent_id, trip_id, rider_id, _, _, resolved_at, *rest in rng.choices(
        tickets, k=150
    ):
        opened_at = resolved_at and resolved_at + rng.choice(
            [-epsilon, 0 * epsilon, week / 2, week, week + epsilon]
        )
        repeats.append(
            (
                f"Q{len(repeats)}",
                trip_id,
                rider_id,
                parent_id,
                opened_at,
                rng.after(opened_at),
                *rest,
            )
        )
    return repeats


def _generate_csv_lines(
    rng: _RandomValues, records: dict[str, list[tuple]]
) -> list[tuple]:
    def format_field(value) -> str:
        text = "" if value is None else " ".join(str(value).splitlines())
        if isinstance(value, datetime):
            formats = [
                "%Y-%m-%d %H:%M:%S",
                "%Y-%m-%dT%H:%M:%S.%f999",
                "%m/%d/%Y %H:%M",
                "%m/%d/%Y",
            ]
            text = value.strftime(rng.choice(formats))
        should_quote = '"' in text or "," in text or rng.random() < 0.03
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    lines = [("elsewhere", "elsewhere.csv", 2, "a,b")]
    for table, schema in TABLE_SCHEMAS.items():
        rows = records[table][:1000]
        bad_key_rows = [
            (rng.choice([row[0], None]), *rng.choice(rows)[1:]) for row in rows[:12]
        ]
        lines.append((table, f"{table}.csv", 1, "\ufeff" + ",".join(schema.names)))
        for line_number, row in enumerate(rows + bad_key_rows, start=2):
            line = ",".join(map(format_field, row))
            line = rng.choice(LINE_CORRUPTIONS)(line) if rng.random() < 0.1 else line
            lines.append((table, f"{table}.csv", line_number, line))
    return [(line_id, *line) for line_id, line in enumerate(lines)]
