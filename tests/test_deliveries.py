"""Tests for the CLI and for the tables that jobs write in addition to their returned result."""

from pathlib import Path

import pytest

from ridedesk import TableStore
from ridedesk.cli import main
from ridedesk.jobs import JOBS
from tests.helpers import assert_same_rows, index_by_key, run_sql, run_named_statement

# Job name -> {output table: name of the SQL statement it must match}.
DELIVERIES = {
    "support_kpi_report": {
        "support_performance_by_ride_type": "support_performance_by_ride_type",
        "resolution_and_csat_by_issue": "resolution_and_csat_by_issue",
    },
    "support_cost_report": {
        "support_cost_per_ticket": "support_cost_per_ticket",
        "refund_cost_per_ticket": "refund_cost_per_ticket",
    },
    "city_driver_report": {"av_issue_demand_by_city": "av_issue_demand_by_city"},
    "validate_raw_data": {
        "null_counts": "profile_null_counts",
        "foreign_keys": "referential_integrity_report",
        "quality_findings": "quality_findings",
    },
    "data_quality_audit": {
        "duplicate_adjustment_ids": "duplicate_adjustment_ids",
        "orphan_support_events": "orphan_support_events",
        "category_distributions": "category_distributions",
    },
    "load_raw_tables": {"rejected_lines": "quarantine_csv_lines"},
}


@pytest.mark.parametrize("job", DELIVERIES)
def test_output_tables_match_sql(spark, awkward, tmp_path, job):
    store = TableStore.open(spark, tmp_path)
    JOBS[job](spark, awkward, store)
    for table, statement_name in DELIVERIES[job].items():
        assert_same_rows(
            store.read(table), run_named_statement(awkward, statement_name)
        )


def test_av_issues_are_ranked_by_descending_cost(spark, awkward, tmp_path):
    store = TableStore.open(spark, tmp_path)
    report = (
        JOBS["issue_driver_report"](spark, awkward, store)
        .where("ride_type = 'AV'")
        .collect()
    )
    ranked = (
        store.read("av_issue_drivers").orderBy("cost_rank").drop("cost_rank").collect()
    )
    assert ranked == sorted(report, key=lambda row: -row.total_support_cost)


def test_marts_can_be_queried_by_name_and_republished(spark, awkward, tmp_path, capsys):
    publish = JOBS["publish_analytics_marts"]
    first_result = publish(spark, awkward, tmp_path, "marts_test").collect()
    assert "only showing top 2 rows" in capsys.readouterr().out
    assert publish(spark, awkward, tmp_path, "marts_test").collect() == first_result
    for row in first_result:
        mart = spark.sql(f"SELECT * FROM marts_test.{row.mart_name}")
        assert_same_rows(mart, run_named_statement(awkward, row.mart_name))


def test_cli_lists_every_job(capsys):
    main(["list"])
    output_words = capsys.readouterr().out.split()
    assert all(name in output_words for name in JOBS)


def test_every_job_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"`{name}`" not in docs_text] == []


def test_cli_loads_csv_files_and_builds_report(spark, tmp_path):
    # Synthetic riders; the last line is deliberately missing one field.
    riders = tmp_path / "riders.csv"
    riders.write_text('id,since,city,segment\nR1,01/27/2021,"Søby, East",\nR2,,\n')
    output = str(tmp_path / "out")
    for _ in range(2):
        main(
            ["run", "load_raw_tables", "--csv", f"riders={riders}", "--output", output]
        )
    main(["run", "table_row_counts", "--stored", output, "--output", output])
    store = TableStore.open(spark, output)
    counts = index_by_key(
        store.read("results/table_row_counts"), "table_name", value="row_count"
    )
    assert (counts["riders"], counts["trips"]) == (1, 0)
    assert index_by_key(store.read("rejected_lines"), "line_no", value="reason") == {
        3: "bad_structure"
    }


def test_cli_passes_options_to_job(spark, awkward, tmp_path):
    command = [
        "run",
        "open_ticket_backlog",
        "--input",
        str(awkward),
        "--output",
        str(tmp_path),
    ]
    main([*command, "--set", "first_day=2026-03-07", "last_day=2026-03-08"])
    backlog = TableStore.open(spark, tmp_path).read("results/open_ticket_backlog")
    full_backlog = run_named_statement(awkward, "open_ticket_backlog")
    days = {"2026-03-07", "2026-03-08"}
    assert_same_rows(
        backlog, [row for row in full_backlog if str(row["report_date"]) in days]
    )
    for bad_args in (
        ["--set", "colour=red"],
        ["--set", "last_day=soon"],
        ["--every", "1 minute"],
    ):
        with pytest.raises(SystemExit):
            main([*command, *bad_args])


def test_export_overwrites_previous_export(spark, awkward, tiny, tmp_path):
    for source in (tiny, awkward):
        JOBS["export_tables_csv"](spark, source, tmp_path)
    from_clause = (
        f"FROM read_csv('{tmp_path}/csv/financial_adjustments/**/*.csv', header = true)"
    )
    select_clause = "SELECT adjustment_id, nullif(reason, '') AS reason, created_at"
    assert_same_rows(
        run_sql(awkward, f"{select_clause} {from_clause}"),
        run_sql(awkward, f"{select_clause} FROM financial_adjustments"),
    )
