"""Experiment eligibility and random assignment of tickets to arms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk import domain
from ridedesk.functions.draws import uniform, weighted_choice
from ridedesk.functions.times import midnight
from ridedesk.operators.frames import alias_columns
from ridedesk.operators.ordering import with_window_measures, padded_id, row_number
from ridedesk.plans import definitions as terms
from ridedesk.plans import facts
from ridedesk.runtime.scratch import materialize
from ridedesk.sources.store import Output, TableStore
from ridedesk.sources.tables import Source, Tables, open_tables


def assign_experiment_arms(
    spark: SparkSession, source: Source, output: Output = None, seed: int = domain.SEED
) -> DataFrame:
    """Randomize eligible tickets 50/50 to control or treatment and write the assignments.

    For a given seed, the arm depends only on the ticket ID, so it is stable when other tickets are
    added or removed.
    """
    tables = open_tables(spark, source)
    eligible = materialize(eligible_tickets(tables).select("ticket_id", "opened_at"))
    draw = uniform("ticket_id", domain.EXPERIMENT_NAME, seed)
    assignments = with_window_measures(
        eligible, [], ["ticket_id"], number=row_number()
    ).select(
        padded_id("EXP", "number", digits=6).alias("assignment_id"),
        "ticket_id",
        *alias_columns(
            experiment_name=F.lit(domain.EXPERIMENT_NAME),
            experiment_group=weighted_choice(draw, dict.fromkeys(domain.ARMS, 1.0)),
            assigned_at=F.col("opened_at"),
            eligibility_flag=F.lit(True),
        ),
    )
    return TableStore.open(spark, output).write("arm_assignments", assignments)


def eligible_tickets(tables: Tables) -> DataFrame:
    """Return primary tickets on AV trips with an in-scope issue type, opened since launch."""
    candidates = tables.support_tickets.where(
        terms.is_primary()
        & (F.col("opened_at") >= midnight(domain.LAUNCH_DATE))
        & F.col("issue_type").isin(*domain.EXPERIMENT_ISSUE_TYPES)
    )
    return facts.with_trip(candidates, tables, "ride_type", how="inner").where(
        terms.is_av()
    )
