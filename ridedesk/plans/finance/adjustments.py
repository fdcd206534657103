"""Refund and credit reports, and reconciliation of raw amounts to reported cost."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import coalesce_zero, ratio, total, to_report_decimal
from ridedesk.operators.frames import alias_columns, union_labelled
from ridedesk.operators.joins import lookup_join
from ridedesk.plans import definitions as terms
from ridedesk.plans import facts
from ridedesk.sources.tables import Source, open_tables

# Reasons matching this pattern are codes; any other agent input is reported as free text.
REASON_CODE_PATTERN = r"\A[a-z][a-z0-9_]{0,63}\z"


def dedupe_adjustments(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate adjustments to avoid double counting, keeping the earliest created row."""
    return facts.deduplicate_adjustments(
        open_tables(spark, source).financial_adjustments
    )


def adjustment_cost_per_ticket(spark: SparkSession, source: Source) -> DataFrame:
    """Sum adjustments per ticket ID: refunds, credits, refunds plus credits, and all types."""
    return facts.adjustments_per_ticket(open_tables(spark, source)).select(
        "ticket_id",
        *alias_columns(
            refund_cost=to_report_decimal("refund_cost"),
            appeasement_cost=to_report_decimal("appeasement_cost"),
            total_adjustment_cost=to_report_decimal(
                F.col("refund_cost") + F.col("appeasement_cost")
            ),
            adjustment_cost=to_report_decimal("adjustment_cost"),
        ),
    )


def adjustment_totals_by_currency(spark: SparkSession, source: Source) -> DataFrame:
    """Sum adjustments by currency and count tickets with more than one currency."""
    adjustments = open_tables(spark, source).financial_adjustments
    per_ticket_and_currency = (
        facts.deduplicate_adjustments(
            adjustments, "ticket_id", "adjustment_type", "amount", "currency"
        )
        .groupBy("ticket_id", "currency")
        .agg(
            *alias_columns(
                rows=F.count("*"),
                refunds=total("amount", where=terms.is_refund()),
                credits=total("amount", where=terms.is_appeasement()),
                amount=total("amount"),
            )
        )
        .withColumn(
            "currencies", F.count("ticket_id").over(Window.partitionBy("ticket_id"))
        )
    )
    return per_ticket_and_currency.groupBy("currency").agg(
        *alias_columns(
            adjustments=F.sum("rows"),
            refund_amount=to_report_decimal(F.sum("refunds")),
            appeasement_amount=to_report_decimal(F.sum("credits")),
            other_amount=to_report_decimal(
                F.sum("amount") - F.sum("refunds") - F.sum("credits")
            ),
            total_amount=to_report_decimal(F.sum("amount")),
            mixed_tickets=F.count_if(F.col("currencies") > 1),
        )
    )


def adjustment_cost_by_reason(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate deduplicated adjustments by currency, type and reason.

    Reasons that are not codes are grouped as ``(free text)``, and null or empty ones as ``(none)``.
    """
    adjustments = open_tables(spark, source).financial_adjustments
    raw_reason = F.col("reason")
    fallback_label = F.when(raw_reason != "", "(free text)").otherwise("(none)")
    reason = F.when(raw_reason.rlike(REASON_CODE_PATTERN), raw_reason).otherwise(
        fallback_label
    )
    group_cols = ["currency", "adjustment_type", "reason"]
    currency_total = F.sum("total_amount").over(Window.partitionBy("currency"))
    return (
        facts.deduplicate_adjustments(
            adjustments.withColumn("reason", reason), *group_cols, "amount"
        )
        .groupBy(*group_cols)
        .agg(
            *alias_columns(
                adjustments=F.count("*"),
                total_amount=to_report_decimal(total("amount")),
            )
        )
        .withColumn("share_of_currency", ratio("total_amount", currency_total))
    )


def reconcile_support_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile raw labor and adjustment amounts as either attributed to a trip or excluded.

    Excluded amounts are grouped by reason: ``duplicate``, ``no_ticket`` or ``no_trip``.
    """
    tables = open_tables(spark, source)
    labor = facts.with_agent(
        tables.support_events, tables, "cost_per_hour", how="inner"
    ).select(
        "ticket_id",
        *alias_columns(
            duplicate=F.lit(False), rows=F.lit(1), worth_60ths=terms.labor_60ths()
        ),
    )
    cost_sources = {
        "labor": labor,
        "adjustment": _summarize_deliveries(tables.financial_adjustments),
    }
    costs = (
        union_labelled(cost_sources, "source")
        .groupBy("ticket_id", "source", "duplicate")
        .agg(*alias_columns(rows=F.sum("rows"), worth_60ths=F.sum("worth_60ths")))
    )
    trips = tables.trips.select("trip_id", F.lit("attributed").alias("fate"))
    ticket_attribution = lookup_join(tables.support_tickets, trips, "trip_id").select(
        "ticket_id", F.coalesce("fate", F.lit("no_trip")).alias("fate")
    )
    bucket = F.coalesce(
        F.when(F.col("duplicate"), "duplicate"), "fate", F.lit("no_ticket")
    )
    return (
        costs.join(ticket_attribution, "ticket_id", "left")
        .groupBy("source", bucket.alias("bucket"))
        .agg(
            *alias_columns(
                row_count=F.sum("rows"),
                amount=terms.to_rounded_dollars(total("worth_60ths")),
            )
        )
    )


def _summarize_deliveries(adjustments: DataFrame) -> DataFrame:
    """Return each adjustment's earliest row, plus one row aggregating its duplicates, if any."""
    per_adjustment = adjustments.groupBy("adjustment_id").agg(
        *alias_columns(
            first=F.min_by(F.struct("ticket_id", "amount"), "created_at"),
            deliveries=F.count("*"),
            delivered=total("amount"),
        )
    )
    is_duplicate = F.col("duplicate")
    first_amount = coalesce_zero("first.amount")
    return (
        per_adjustment.withColumn("duplicate", F.explode(F.lit([False, True])))
        .select(
            F.when(~is_duplicate, F.col("first.ticket_id")).alias("ticket_id"),
            is_duplicate,
            *alias_columns(
                rows=F.when(is_duplicate, F.col("deliveries") - 1).otherwise(1),
                worth_60ths=terms.to_60ths(
                    F.when(is_duplicate, F.col("delivered") - first_amount).otherwise(
                        first_amount
                    )
                ),
            ),
        )
        .where(F.col("rows") > 0)
    )
