import csv
import io
import itertools
import math
from collections import Counter
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from ridedesk.functions import arithmetic, csv_text, distributions, draws, times
from ridedesk.functions.scoring import RuleScore
from ridedesk.operators.frames import create_small_df
from ridedesk.operators.ordering import padded_id
from ridedesk.plans.definitions import to_rounded_dollars
from tests.helpers import at


def evaluate_expression(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_small_df(spark, rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize("mode", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_rounded_ratio_rounds_the_exact_quotient(spark, mode):
    near_ties = [(125 * 10**12 + offset, 10**15) for offset in (-1, 0, 1)]
    pairs = [*itertools.product(range(-60, 61), (1, 3, 7, 8, 200, 400)), *near_ties]
    expression = arithmetic.rounded_ratio("n", "d", half_even=mode == ROUND_HALF_EVEN)
    with localcontext(prec=60):
        expected = [(Decimal(n) / d).quantize(Decimal("0.01"), mode) for n, d in pairs]
    assert evaluate_expression(spark, expression, "n long, d long", pairs) == expected


def test_ratios_are_null_for_zero_denominator_or_null_input(spark):
    rows = [(1, 0), (0, 0), (None, 2), (2, None)]
    for expression in (
        arithmetic.ratio("n", "d"),
        arithmetic.rounded_ratio("n", "d"),
        arithmetic.rounded_ratio("n", "d", half_even=True),
    ):
        assert (
            evaluate_expression(spark, expression, "n long, d long", rows) == [None] * 4
        )


def test_to_rounded_dollars_rounds_half_away_from_zero(spark):
    sixtieths = [
        Decimal(text)
        for text in ("0.3", "0.2999", "-0.3", "-0.2999", "60000000000.2999")
    ]
    actual = evaluate_expression(
        spark, to_rounded_dollars("x"), "x decimal(38,4)", sixtieths
    )
    assert actual == [
        Decimal(text) for text in ("0.01", "0", "-0.01", "0", "1000000000")
    ]


def test_parse_timestamp_accepts_only_export_formats(spark):
    valid = {
        "2026-05-10 08:19:19": "2026-05-10 08:19:19",
        "2026-05-10T08:19:19.999999999": "2026-05-10 08:19:19.999999",
        "2026-03-08 02:30:00.5": "2026-03-08 02:30:00.500",
        "05/10/2026 08:19": "2026-05-10 08:19",
        "05/10/2026": "2026-05-10",
        "2024-02-29": "2024-02-29",
    }
    invalid = [
        *(
            "2026-02-30",
            "13/01/2026",
            "2026-05-10 24:00:00",
            "2026-05-10 08:60:00",
            "0000-01-01",
        ),
        *(
            "2026-05-10 08:19:60",
            "2026-05-10 08:19",
            "05/10/2026 08:19:19",
            "2026-5-10",
            "2026",
        ),
        *(
            " 2026-05-10",
            "2026-05-10\n",
            "2026-05-10 08:19:19Z",
            "2026-05-10 08:19:19.0123456789",
        ),
        *("pending", "now", "", None),
    ]
    actual = evaluate_expression(
        spark, times.parse_timestamp("x"), "x string", [*valid, *invalid]
    )
    assert actual == [*map(at, valid.values()), *[None] * len(invalid)]


def test_time_arithmetic_ignores_dst_gap_in_session_time_zone(spark):
    rows = [(at("2026-03-08 00:00"), at("2026-03-08 02:30"))]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate_expression(
        spark, times.minutes_between("a", "b"), schema, rows
    ) == [150]
    assert evaluate_expression(spark, times.start_of_hour("b"), schema, rows) == [
        at("2026-03-08 02:00")
    ]


def test_round_to_second_rounds_half_to_even(spark):
    cases = {
        "2026-01-01 10:00:00.500": "2026-01-01 10:00:00",
        "2026-01-01 10:00:01.500": "2026-01-01 10:00:02",
        "2026-01-01 10:00:00.500001": "2026-01-01 10:00:01",
        "1969-12-31 23:59:59.500": "1970-01-01 00:00:00",
    }
    actual = evaluate_expression(
        spark, times.round_to_second("x"), "x timestamp_ntz", map(at, cases)
    )
    assert actual == list(map(at, cases.values()))


def test_split_record_matches_reference_parser_for_all_short_lines(spark):
    def get_quoting_variants(field):
        quoted = '"' + field.replace('"', '""') + '"'
        return [quoted] if set(field) & set(',"') else [quoted, field]

    def parse_if_well_formed(line):
        fields = next(csv.reader(io.StringIO(line)))
        valid_lines = (
            ",".join(parts)
            for parts in itertools.product(*map(get_quoting_variants, fields))
        )
        return fields if line in valid_lines else None

    lines = [
        "".join(chars)
        for n in range(1, 7)
        for chars in itertools.product('a," ', repeat=n)
    ]
    actual = evaluate_expression(
        spark, csv_text.split_record(F.col("x")), "x string", lines
    )
    assert actual == list(map(parse_if_well_formed, lines))


def test_split_record_handles_very_long_fields(spark):
    field = 'a", ' * 100_000
    line = '1,"' + field.replace('"', '""') + '",2'
    actual = evaluate_expression(
        spark, csv_text.split_record(F.col("x")), "x string", [line, line[:-3]]
    )
    assert actual == [["1", field, "2"], None]


@pytest.mark.parametrize("df", [1, 2.5, 30, 1500.3, 99_999, 100_001, 2e6])
def test_t_distribution_matches_commons_math(spark, df):
    reference = spark._jvm.org.apache.commons.math3.distribution.TDistribution(
        float(df)
    )
    for t in (0.05, 0.7, 1.7, 1.96, -4.0, 12.0, 30.0):
        expected = 2 * reference.cumulativeProbability(-abs(t))
        assert distributions.student_tail(t, df) == pytest.approx(
            expected, rel=1e-7, abs=0
        )
    critical_value = reference.inverseCumulativeProbability(0.975)
    assert distributions.student_tail_inverse(0.05, df) == pytest.approx(
        critical_value, rel=1e-7
    )


def test_t_distribution_limiting_cases():
    assert distributions.student_tail(0, 5) == 1
    assert distributions.student_tail(3, 1) == pytest.approx(
        1 - 2 * math.atan(3) / math.pi
    )
    assert distributions.student_tail(3, 1e13) == pytest.approx(
        distributions.normal_tail(3), 1e-9
    )
    assert distributions.student_tail(1e12, 5000) == 0


def test_p_value_is_null_for_null_or_nan_statistic(spark):
    rows = [None, math.nan, 0.0]
    actual = evaluate_expression(
        spark, distributions.normal_p_value(F.col("z")), "z double", rows
    )
    assert actual == [None, None, 1.0]


def test_weighted_choice_follows_weights_and_skips_zero_weights(spark):
    weights = {"never": 0.0, "often": 3.0, "seldom": 1.0, "nor this": 0.0}
    choice = draws.weighted_choice(draws.uniform("id", "test", 1), weights)
    counts = Counter(evaluate_expression(spark, choice, "id long", range(8000)))
    assert counts == pytest.approx({"often": 6000, "seldom": 2000}, abs=200)
    boundary_values = [0.0, math.nextafter(1, 0)]
    choice = draws.weighted_choice(F.col("u"), weights)
    assert evaluate_expression(spark, choice, "u double", boundary_values) == [
        "often",
        "seldom",
    ]


def test_rule_scores_sum_exactly_and_are_capped(spark):
    rule = RuleScore(
        base=0.1, base_by_category={"big": 0.4}, increments={"late": 0.2}, cap=0.5
    )
    rows = [("other", True), ("big", True), (None, None)]
    score = rule.score("kind", {"late": F.col("late")})
    assert evaluate_expression(spark, score, "kind string, late boolean", rows) == [
        0.3,
        0.5,
        0.1,
    ]


def test_padded_ids_are_not_truncated(spark):
    assert evaluate_expression(spark, padded_id("E", "n", 3), "n long", [7, 12345]) == [
        "E007",
        "E12345",
    ]
