import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridedesk.operators import joins
from ridedesk.operators.checks import check_keys
from ridedesk.operators.dedup import first_per_key, last_per_key
from ridedesk.operators.frames import create_small_df
from ridedesk.operators.hierarchy import trace_roots
from ridedesk.operators.profiling import compare_copy
from ridedesk.runtime.session import overridden
from ridedesk.streaming.tickets import repeat_alerts
from tests.helpers import assert_same_rows, index_by_key, sum_plan_metric


@pytest.fixture
def skewed(spark):
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 1).when(bucket == 1, F.col("id") % 700)
    return spark.range(0, 3000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def table(spark):
    return spark.range(500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )


def test_hot_keys_include_null(skewed, as_if_large):
    assert index_by_key(joins.find_hot_keys(skewed, "key").table, "key").keys() == {
        1,
        None,
    }


def test_hot_keys_are_cached_per_dataframe_and_column(skewed, as_if_large):
    assert joins.find_hot_keys(skewed, "key") is joins.find_hot_keys(skewed, "key")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, table, as_if_large, how):
    assert_same_rows(
        joins.lookup_join(skewed, table, "key", how), skewed.join(table, "key", how)
    )


def test_hot_and_null_keys_are_spread_across_partitions(
    spark, skewed, table, as_if_large
):
    joined = joins.lookup_join(skewed, table, "key").withColumn(
        "task", F.spark_partition_id()
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        row_counts = Counter((row.key, row.task) for row in joined.collect())
    assert max(row_counts.values()) < 500


def count_rows_by_partition(spark, df, *columns):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return Counter(
            map(tuple, df.select(*columns, F.spark_partition_id()).collect())
        )


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_HOT_KEYS, 10])
def test_hot_keys_are_salted_regardless_of_count(
    spark, as_if_large, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HOT_KEYS", broadcast_limit)
    df = spark.range(0, 60_000, numPartitions=1).withColumn("key", F.col("id") % 600)
    row_counts = count_rows_by_partition(
        spark, joins.lookup_join(df, spark.range(600).toDF("key"), "key"), "key"
    )
    partitions_per_key = Counter(key for key, _ in row_counts)
    assert (
        row_counts.total() == 60_000
        and len(partitions_per_key) == 600
        and min(partitions_per_key.values()) >= 4
    )


def test_hot_key_is_salted_in_chained_lookup_joins(spark, as_if_large):
    events = spark.range(0, 8_000, numPartitions=2).selectExpr(
        "id", "id % 2 a", "least(id, 1) b"
    )
    first = joins.lookup_join(events, spark.range(9).toDF("a"), "a")
    second = joins.lookup_join(
        first, spark.range(9).toDF("b"), "b", keys_like=events, row_id="id"
    )
    assert max(count_rows_by_partition(spark, second).values()) < 2_500


def test_repeat_tickets_of_one_parent_are_spread_across_partitions(spark, as_if_large):
    tickets = spark.range(0, 20_000, numPartitions=2).selectExpr(
        "string(id) AS ticket_id",
        "string(id div 20000) AS parent_ticket_id",
        "'R' AS rider_id",
        "'other' AS issue_type",
        *(
            f"TIMESTAMP_NTZ '2026-01-01' AS {column}"
            for column in ("opened_at", "resolved_at")
        ),
    )
    row_counts = count_rows_by_partition(spark, repeat_alerts(tickets))
    assert row_counts.total() == 20_000 and len(row_counts) >= 6


def test_parent_is_replicated_only_to_partitions_with_its_repeat_tickets(
    spark, as_if_large
):
    tickets = spark.range(0, 10_000, numPartitions=2).selectExpr(
        "string(id) AS ticket_id",
        "if(id % 10 = 9, string(id - 1), null) AS parent_ticket_id",
        "'R' AS rider_id",
        "'other' AS issue_type",
        *(
            f"TIMESTAMP_NTZ '2026-01-01' AS {column}"
            for column in ("opened_at", "resolved_at")
        ),
    )
    alerts = repeat_alerts(tickets)
    assert alerts.count() == 1_000
    assert (
        10_000 < sum_plan_metric(alerts, "Exchange", "shuffleRecordsWritten") < 15_000
    )


def test_filter_by_keys_always_filters_and_broadcasts_only_within_threshold(
    spark, skewed, table, capsys
):
    keys = table.select("key")
    expected = skewed.where("key < 500")
    assert_same_rows(joins.filter_by_keys(skewed, keys), expected)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        filtered = joins.filter_by_keys(skewed, keys)
        filtered.explain()
        assert_same_rows(filtered, expected)
    assert "Broadcast" not in capsys.readouterr().out


def test_membership_flag_is_never_null_and_never_fans_out(spark):
    df = create_small_df(spark, [("a",), ("b",), (None,)], "key string")
    ids = create_small_df(spark, [("a",), ("a",), (None,)], "other string")
    actual = index_by_key(
        joins.with_membership_flag(df, "key", ids, "listed"), "key", value="listed"
    )
    assert actual == {"a": True, "b": False, None: False}


def test_deduplication_keeps_one_whole_row_per_key(spark):
    rows = [(2, "a", "late"), (1, "a", None), (1, "a", None), (5, None, "only")]
    df = create_small_df(spark, rows, "time int, key string, note string")
    assert set(first_per_key(df, ["key"], ["time"]).collect()) == {rows[1], rows[3]}
    assert set(last_per_key(df, ["key"], ["time"]).collect()) == {rows[0], rows[3]}


def test_foreign_keys_are_counted_once_despite_duplicate_parent_ids(spark):
    child = create_small_df(spark, list(zip(["a", "x", "x", "y", None])), "id string")
    parent = create_small_df(spark, list(zip(["a", "a", "b", None])), "id string")
    tables = {"parent": parent, "full": child, "empty": child.limit(0)}
    actual = check_keys(tables, [[(name, "id") for name in tables]]).select(
        "table_name",
        "row_count",
        "null_rows",
        "orphan_rows",
        "orphan_keys",
        "distinct_keys",
    )
    assert set(actual.collect()) == {
        ("parent", 4, 1, 0, 0, 2),
        ("full", 5, 1, 3, 2, 3),
        ("empty", 0, 0, 0, 0, 0),
    }


@pytest.mark.parametrize(
    ("copy", "unmatched"),
    [
        ([("b", None), ("a", None), ("a", "")], 0),
        ([("a", None), ("b", None)], 1),
        ([("a", None), ("b", None), ("b", None)], 1),
        ([(None, "a"), (None, "a"), ("b", None)], 2),
    ],
)
def test_copies_are_compared_as_multisets(spark, copy, unmatched):
    schema = "x string, y string"
    original = create_small_df(spark, [("a", None), ("a", None), ("b", "")], schema)
    assert compare_copy(original, create_small_df(spark, copy, schema)) == (
        3,
        len(copy),
        unmatched,
    )


def test_trace_roots_matches_reference_traversal(spark):
    rng = random.Random(5)
    parents = {
        n: rng.choice([None, -1, *rng.sample(range(300), 8)]) for n in range(300)
    }
    parents |= {1000: None} | {n: n - 1 for n in range(1001, 1600)}
    parents |= {2000: 2000, 2001: 2002, 2002: 2003, 2003: 2001, 2004: 2003}

    def walk_to_root(node):
        seen = {node}
        while parents[node] in parents:
            node = parents[node]
            if node in seen:
                return "cycle", None, None
            seen.add(node)
        return "rooted" if parents[node] is None else "broken", node, len(seen) - 1

    edges = create_small_df(spark, list(parents.items()), "id long, parent long")
    actual = {
        row.node: tuple(row[1:]) for row in trace_roots(edges, "id", "parent").collect()
    }
    assert actual == {node: walk_to_root(node) for node in parents}
    assert {state for state, _, _ in actual.values()} == {"rooted", "broken", "cycle"}
