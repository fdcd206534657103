import itertools
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ridedesk import TableStore, open_tables
from ridedesk.operators.frames import create_small_df
from ridedesk.runtime.scratch import materialize, release, shared_folder
from ridedesk.runtime.session import overridden
from ridedesk.sources import csv_files
from ridedesk.sources.catalog import publish, read_published
from ridedesk.sources.keyed_table import KeyedTable
from tests.helpers import assert_same_rows, at, index_by_key, collect_rows


@pytest.fixture
def store(spark, tmp_path):
    return TableStore.open(spark, tmp_path / "it's a store")


def test_failed_write_preserves_last_committed_version(spark, store):
    def write_then_fail(path):
        spark.range(99).write.parquet(path)
        raise OSError("lost the connection")

    original_df = store.write("numbers", spark.range(3))
    with pytest.raises(OSError):
        store.commit("numbers", write_then_fail)
    assert store.read("numbers").count() == 3
    store.write("numbers", spark.range(5))
    assert (store.read("numbers").count(), original_df.count()) == (5, 3)


def test_pinned_version_writes_are_idempotent(spark, store):
    for version, count in [(0, 3), (1, 4), (1, 99)]:
        store.at(version).write("log", spark.range(count))
    assert store.read_appended("log", "id long").count() == 7
    assert store.read_appended("log", "id long", only=[0]).count() == 3
    assert store.read_appended("unwritten", "id long").count() == 0
    with pytest.raises(FileNotFoundError):
        store.read("unwritten")


def test_upserts_match_dict_updates_across_compactions(spark, store):
    schema = create_small_df(spark, [], "key string, value int").schema
    table = KeyedTable(store, "table", schema, ["key"], max_change_sets=2)
    expected = {}
    for batch in [
        {"a": 1, None: 1},
        {"b": 2, None: 2},
        {"b": None},
        {"c": 4},
        {"a": 5},
    ]:
        table.upsert(create_small_df(spark, list(batch.items()), schema))
        expected |= batch
        assert index_by_key(table.read(), "key", value="value") == expected
    assert list(store.versions("table/snapshots")) == [0, 3]
    assert not table.upsert(create_small_df(spark, [("a", 0)], schema), version=4)
    assert index_by_key(table.read(), "key", value="value") == expected


def test_small_upserts_avoid_snapshot_rewrites_and_version_listing(
    spark, store, monkeypatch
):
    base_df = spark.range(0, 1_000, numPartitions=1).selectExpr("id", "0L AS value")
    table = KeyedTable(store, "table", base_df.schema, ["id"], max_change_sets=1)
    table.upsert(base_df)
    with monkeypatch.context() as patched:
        patched.delattr(TableStore, "versions")
        for batch in range(1, 8):
            table.upsert(
                create_small_df(spark, [(0, batch), (batch, batch)], base_df.schema)
            )
    assert list(store.versions("table/snapshots")) == [0]
    expected = {0: 7} | {batch: batch for batch in range(1, 8)}
    for reader in (table, KeyedTable(store, "table", base_df.schema, ["id"])):
        assert (
            index_by_key(reader.read().where("value > 0"), "id", value="value")
            == expected
        )
        assert len({Path(path).parent for path in reader.read().inputFiles()}) == 4


def test_publish_without_output_dir_does_not_replace_published_table(spark, store):
    publish(
        TableStore.open(spark, None), "kept", spark.range(1), schema="publishing_test"
    )
    publish(store, "kept", spark.range(3), schema="publishing_test")
    temporary_df = publish(
        TableStore.open(spark, None), "kept", spark.range(5), schema="publishing_test"
    )
    assert (
        temporary_df.count(),
        read_published(spark, "kept", "publishing_test").count(),
    ) == (5, 3)


def test_republish_updates_catalog_without_affecting_existing_readers(spark, store):
    original_df = publish(store, "numbers", spark.range(3), schema="publishing_test")
    publish(store, "numbers", spark.range(5).toDF("renamed"), schema="publishing_test")
    current_df = read_published(spark, "numbers", "publishing_test")
    assert (current_df.columns, current_df.count(), original_df.count()) == (
        ["renamed"],
        5,
        3,
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_only_intermediate_results_can_be_released(spark, store):
    intermediate_df = materialize(spark.range(3))
    output_df = store.write("numbers", spark.range(3))
    intermediate_file = Path(urlparse(intermediate_df.inputFiles()[0]).path)
    assert intermediate_file.exists()
    release(intermediate_df)
    with pytest.raises(KeyError):
        release(output_df)
    assert not intermediate_file.exists() and output_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_input_dataframes_are_conformed_to_declared_schema(spark):
    raw_df = spark.sql(
        "SELECT 'Regular' customer_segment, 1 extra, 'R1' rider_id, "
        "'Ashby' home_city, DATE '2025-01-01' signup_date"
    )
    tables = open_tables(spark, {"riders": raw_df})
    assert tables.riders.columns == [
        "rider_id",
        "signup_date",
        "home_city",
        "customer_segment",
    ]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = 'a,"\\\n\r \t#\x00\ufeff'
    texts = [
        "".join(chars)
        for n in (1, 2, 3, 4)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    df = create_small_df(
        spark, [(t, n, t) for n, t in enumerate(texts)], "a string, n int, b string"
    )
    path = str(tmp_path / "out")
    csv_files.write_csv(df, path)
    assert_same_rows(csv_files.read_written_csv(spark, path, df.schema), df)


def test_csv_reader_handles_mixed_timestamps_and_line_endings(spark, tmp_path, caplog):
    path = tmp_path / "events.csv"
    # Synthetic events; all but the first are deliberately malformed.
    path.write_bytes(
        b"event_id,ticket_id,event_time,event_type,agent_id,escalation_flag,handling_minutes\r\n"
        b'E1,K1,05/10/2026 08:19,"two\nlines",,True,1.5\r\n'
        b"E2,K1,pending,assigned,A1,,\r\n"
        b"E3,K1,,,,y,\r\nE4,K1,,,,,$7.25\r\nE5,K1,,,,,1.005\r\nE6,K1,,,,,1e3\r\nE7,K1\r\n"
    )
    tables = csv_files.open_csv_tables(spark, {"support_events": path})
    assert [
        tuple(row.values())
        for row in collect_rows(tables.support_events.sort("event_id"))
    ] == [
        ("E1", "K1", at("2026-05-10 08:19"), "two\nlines", None, True, 1.5),
        ("E2", "K1", None, "assigned", "A1", None, None),
    ]
    assert "rejected 5 records" in caplog.text


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        name: [f"{name} {n}" for n in range(1, 3001)] for name in ("a.csv", "b.csv")
    }
    files["b.csv"][7] = ""
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        actual = (
            csv_files.read_csv_lines(spark, {"riders": tmp_path})
            .orderBy("line_id")
            .collect()
        )
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert [
        (Path(row.file_name).name, row.line_no, row.line) for row in actual
    ] == expected
    assert len({row.line_id for row in actual}) == len(actual)
