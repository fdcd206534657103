import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridedesk.operators import ordering
from ridedesk.operators.distribution import describe, histogram, summarize_tiers
from ridedesk.operators.frames import create_small_df
from ridedesk.runtime.session import overridden
from tests.helpers import assert_same_rows, index_by_key


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 16)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)

    def random_group():
        return rng.choice(["hot", None, "🚗", f"cold {rng.randrange(200)}"])

    def random_nullable_int():
        return None if rng.random() < 0.1 else rng.randrange(-20, 60)

    return [
        (f"r{n}", random_group(), random_nullable_int(), random_nullable_int())
        for n in range(2000)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return create_small_df(
        spark, rows, "id string, g string, t long, x long"
    ).repartition(5)


@pytest.mark.parametrize("group_by", [["g"], []])
def test_sliced_measures_match_native_window_functions(frame, group_by):
    window = Window.partitionBy(*group_by).orderBy("t", "id")
    expected_df = frame.withColumns(
        {
            "place": F.row_number().over(window),
            "so_far": F.coalesce(F.sum("x").over(window), F.lit(0)),
            "least": F.min("x").over(window),
            "whole": F.sum("x").over(Window.partitionBy(*group_by)),
            "before": F.lag(F.struct("x")).over(window),
            "after": F.lead(F.struct("x", "id")).over(window),
        }
    )
    actual_df = ordering.with_window_measures(
        frame,
        group_by,
        ["t", "id"],
        place=ordering.row_number(),
        so_far=ordering.running_sum("x"),
        least=ordering.running_min("x"),
        whole=ordering.group_sum("x"),
        before=ordering.lag_struct("x"),
        after=ordering.lead_struct("x", "id"),
    )
    assert_same_rows(actual_df, expected_df)


def test_skewed_group_is_split_across_partitions(spark):
    skewed_df = spark.range(20_000).withColumn("g", F.when(F.col("id") >= 0, "hot"))
    numbered_df = ordering.with_window_measures(
        skewed_df, ["g"], ["id"], place=ordering.row_number()
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = numbered_df.select("*", F.spark_partition_id().alias("task")).collect()
    assert all(row.place == row.id + 1 for row in actual)
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 3


def test_next_by_time_matches_brute_force_search(frame, rows):
    timestamped_rows = [row for row in rows if row[2] is not None]
    expected = {
        row_id: min(
            ((t2, id2) for id2, g2, t2, _ in timestamped_rows if g2 == g and t2 > t),
            default=None,
        )
        for row_id, g, t, _ in timestamped_rows
    }
    actual_df = ordering.with_next_by_time(
        frame.dropna(subset="t"), ["g"], "t", "id", "next"
    )
    assert {
        row.id: row.next and tuple(row.next) for row in actual_df.collect()
    } == expected


def values_by_group(rows):
    groups = defaultdict(list)
    for _, group, _, x in rows:
        if x is not None:
            groups[group].append(x)
    return groups


def test_summary_statistics_match_numpy(frame, rows):
    actual = index_by_key(describe(frame, ["g"], "x"), "g")
    groups = values_by_group(rows)
    assert actual.keys() == groups.keys()
    for group, values in groups.items():
        std = np.std(values, ddof=1) if len(values) > 1 else None
        expected = [
            len(values),
            np.mean(values),
            std,
            *np.percentile(values, [0, 25, 50, 75, 100]),
        ]
        assert list(actual[group].values())[1:] == pytest.approx(expected)


def test_histograms_match_numpy_for_bin_edges_and_constant_values(spark):
    groups = {"edges": list(range(41)), "equal": [7, 7], "gaps": [-3, 0, 0, 77]}
    pairs = [(group, value) for group, values in groups.items() for value in values]
    values = create_small_df(spark, pairs, "g string, x long")
    actual = index_by_key(histogram(values, "g", "x", 40), "g", "bin_no")
    assert len(actual) == 120
    for group, values in groups.items():
        counts, edges = np.histogram(values, 40)
        bins = [actual[group, bin_no] for bin_no in range(1, 41)]
        assert [row["row_count"] for row in bins] == counts.tolist()
        assert [row["bin_from"] for row in bins] + [
            bins[-1]["bin_to"]
        ] == pytest.approx(edges)


@pytest.mark.parametrize(
    "numbers", [[0, 1, 2], [5, 5, 5, 1], [max(n % 7, n - 900) for n in range(1000)]]
)
def test_ties_are_split_across_tiers_by_sort_position(spark, numbers):
    values = sorted(map(Decimal, numbers), reverse=True)
    tiers = defaultdict(list)
    for rank, value in enumerate(values):
        tiers[rank * 10 // len(values) + 1].append(value)
    actual_df = summarize_tiers(
        create_small_df(spark, list(zip(values)), "x decimal(9,2)"), "x", 10
    )
    expected = [
        (tier, len(bucket), min(bucket), max(bucket), sum(bucket))
        for tier, bucket in tiers.items()
    ]
    assert sorted(map(tuple, actual_df.collect())) == expected
