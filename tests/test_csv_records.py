"""Tests for CSV file loading, checked against a line-by-line reference parser."""

import random
import re
from decimal import Decimal
from pathlib import Path

import pytest

from ridedesk import TableStore, open_tables
from ridedesk.operators import ordering
from ridedesk.operators.profiling import compare_copy
from ridedesk.plans.loading.csv_import import load_csv_files
from ridedesk.runtime import scratch
from ridedesk.runtime.session import overridden
from ridedesk.sources import csv_records
from ridedesk.sources.csv_files import read_csv_lines, write_csv
from tests.helpers import index_by_key, sum_plan_metric

CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",]*)'
RIDER_RECORD_PATTERN = re.compile(",".join([CSV_FIELD_PATTERN] * 4))


def parse_records(lines):
    """Yield (line number, text) for each four-field record and each line outside such a record."""
    start = 0
    while start < len(lines):
        end = start + 1
        while start and end < len(lines) and "".join(lines[start:end]).count('"') % 2:
            end += 1
        if not RIDER_RECORD_PATTERN.fullmatch(
            "\n".join(lines[start:end]).removesuffix("\r")
        ):
            end = start + 1
        yield start + 1, "\n".join(lines[start:end]).removesuffix("\r")
        start = end


def test_parses_records_among_malformed_lines(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 16)
    # Sample synthetic fragments to produce both valid and deliberately malformed records.
    fragments = [
        "a,b,c,d",
        'a,b,"open',
        'shut",d',
        "",
        "text",
        '"",""',
        '","',
        '",a,"',
        '"',
        ',",',
    ]
    rng = random.Random(1)
    files = {
        name: [rng.choice(fragments) + rng.choice(["", "\r"]) for _ in range(1_500)]
        for name in ("a.csv", "b.csv")
    }
    files["b.csv"][:2] = fragments[1:3]
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join([*lines, ""]).encode())
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        actual = (
            read_csv_lines(spark, {"riders": tmp_path}).orderBy("line_id").collect()
        )
    expected = [
        (name, *record)
        for name, lines in files.items()
        for record in parse_records(lines)
    ]
    assert [
        (Path(row.file_name).name, row.line_no, row.line) for row in actual
    ] == expected
    assert sum("\n" in text for _, _, text in expected) > 100


@pytest.mark.parametrize("most_blocks", [0, 1_000])
def test_records_span_partitions_and_batches(
    spark, tmp_path, as_if_large, monkeypatch, most_blocks
):
    monkeypatch.setattr(csv_records, "MAX_BROADCAST_BLOCKS", most_blocks)
    # Synthetic riders: short records, a deliberately unclosed quote, and a multi-partition field.
    short = ['a,b,"open', 'shut",d', "a,b,c,d"] * 70
    lines = [
        "header",
        *short,
        'a,"b',
        *short,
        'a,b,"open',
        *["a,b,c,d"] * 400,
        'shut",d',
        *short,
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    settings = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with overridden(spark, settings):
        actual = read_csv_lines(spark, {"riders": tmp_path})
    assert actual.orderBy("line_id").select("line_no", "line").collect() == list(
        parse_records(lines)
    )


def test_load_uses_less_scratch_space_than_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        scratch, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    # Synthetic riders; the last line deliberately has too few fields.
    rng = random.Random(1)
    lines = [
        f"{rng.randbytes(20).hex()},,{rng.randbytes(20).hex()}," for _ in range(20_000)
    ]
    path = tmp_path / "riders.csv"
    path.write_text("\n".join(["header", 'R,,"two', 'lines",', *lines, "R,"]))
    store = TableStore.open(spark, tmp_path / "out")
    totals = index_by_key(load_csv_files(spark, {"riders": path}, store), "table_name")

    assert list(totals["riders"].values())[1:4] == [20_001, 1, 1]
    rejected = index_by_key(store.read("rejected_lines"), "line_no", value="reason")
    assert rejected == {20_004: "bad_structure"}
    scratch_bytes = sum(
        file.stat().st_size for file in (tmp_path / "shared").rglob("*.parquet")
    )
    assert 0 < scratch_bytes < path.stat().st_size


def write_csv_files(folder, **lines_by_table):
    for table, lines in lines_by_table.items():
        (folder / f"{table}.csv").write_text("\n".join(lines))
    return {table: folder / f"{table}.csv" for table in lines_by_table}


# Synthetic agents: a multiline record, a duplicated record, an all-null record, an empty line, and
# two deliberate errors (a type mismatch and an unclosed quote).
AGENT_CSV_LINES = [
    "header",
    'A,"x',
    'y",,,,',
    "B,,1,,,",
    "B,,1,,,",
    ",,,,,",
    "",
    "C,,many,,,",
    'D,",,,,',
]


def test_valid_table_is_not_rescanned_when_another_has_rejects(
    spark, tmp_path, written
):
    riders = ["header", *(f'R{n},,"a, b",' for n in range(5_000))]
    paths = write_csv_files(tmp_path, riders=riders, agents=AGENT_CSV_LINES)
    totals = index_by_key(load_csv_files(spark, paths, tmp_path / "out"), "table_name")
    assert list(totals["riders"].values())[1:4] == [5_000, 0, 0]
    assert list(totals["agents"].values())[1:4] == [4, 2, 1]
    # Expect three scans: one to store the lines, one to number them and one to cast their fields.
    assert (
        sum(sum_plan_metric(df, "Scan", "numOutputRows") for df in written)
        // len(riders)
        == 3
    )


def test_retried_load_preserves_rejects_of_skipped_tables(spark, tmp_path, fail_once):
    paths = write_csv_files(tmp_path, agents=AGENT_CSV_LINES)
    store = TableStore.open(spark, tmp_path).at(1)
    fail_once("rejected_lines")
    with pytest.raises(OSError, match="storage is down"):
        load_csv_files(spark, paths, store)
    load_csv_files(spark, paths, store)
    rejected = index_by_key(store.read("rejected_lines"), "line_no", value="reason")
    assert rejected == {8: "bad_value", 9: "bad_structure"}
    assert sorted(row.agent_id or "" for row in store.read("agents").collect()) == [
        "",
        *"ABB",
    ]


@pytest.mark.parametrize("lines", [[], ["header", "", ""]])
def test_files_without_records_produce_empty_tables_and_no_rejects(
    spark, tmp_path, lines
):
    store = TableStore.open(spark, tmp_path / "out")
    totals = load_csv_files(
        spark, write_csv_files(tmp_path, riders=lines), store
    ).collect()
    assert [row[1:] for row in totals] == [(0, 0, 0, 0, 0)] * 8
    assert (
        store.read("rejected_lines").select("file_name", "line_no", "reason").collect()
        == []
    )


def test_csv_round_trip_is_lossless(spark, awkward, tmp_path):
    name = "financial_adjustments"
    original = open_tables(spark, awkward)[name]
    original = original.withColumn("currency", original.reason)
    write_csv(original, str(tmp_path / "csv"))
    store = TableStore.open(spark, tmp_path / "out")
    totals = index_by_key(
        load_csv_files(spark, {name: tmp_path / "csv"}, store), "table_name"
    )

    rows = original.collect()
    assert compare_copy(original, store.read(name)) == (len(rows), len(rows), 0)
    assert list(totals[name].values())[1:] == [
        len(rows),
        0,
        sum("\n" in (row.reason or "") for row in rows),
        sum(row.amount or 0 for row in rows),
        sum(len(value) for row in rows for value in row if isinstance(value, str)),
    ]
    assert list(totals["trips"].values())[1:] == [0, 0, 0, Decimal(0), 0]
