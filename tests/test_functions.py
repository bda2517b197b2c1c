"""Edge case tests for column expressions."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablesync.functions import clock, drift
from tablesync.functions.content import content_digest
from tablesync.functions.cron import cron_fields, cron_values
from tablesync.functions.json_values import same_json_value
from tablesync.functions.text import comma_list
from tests.builders import utc


def evaluate_expression(spark, expression, *inputs) -> list:
    """Evaluate an expression on the input columns and return the results in input order."""
    table = pa.table(
        {
            "position": range(len(inputs[0])),
            **{f"c{n}": list(c) for n, c in enumerate(inputs)},
        }
    )
    df = spark.createDataFrame(table)
    result = df.select(
        "position", expression(*map(F.col, df.columns[1:])).alias("result")
    ).orderBy("position")
    return result.toArrow()["result"].to_pylist()


def assert_expression_results(spark, expression, cases: dict) -> None:
    inputs = zip(
        *(case if isinstance(case, tuple) else (case,) for case in cases), strict=True
    )
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, *inputs), strict=True))
        == cases
    )


def test_tolerance_bounds_truncate_floats_toward_zero(spark):
    cases = {
        (100, 15): [85, 114],
        (10, 200): [-10, 30],
        (10, 15): [8, 11],
        (7, 120): [-1, 15],
        (100, -10): [110, 90],
    }
    assert_expression_results(
        spark,
        lambda baseline, pct: F.array(*drift.tolerance_bounds(baseline, pct)),
        cases,
    )


def test_default_tolerance_is_wider_only_when_both_counts_are_small(spark):
    cases = {
        (30, 10): None,
        (31, 10): "too_many",
        (1, 49): None,
        (50, 43): "too_many",
        (84, 100): "too_few",
    }
    assert_expression_results(
        spark,
        lambda count, baseline: drift.breach(
            count, baseline, drift.default_pct(count, baseline)
        ),
        cases,
    )


def test_extreme_threshold_does_not_overflow(spark):
    assert_expression_results(
        spark,
        drift.breach,
        {(5, 10**17, 10**18): None, (5, 10**17, -(10**18)): "too_many"},
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10**15), st.integers(-300, 300)),
        min_size=50,
        max_size=200,
    )
)
def test_tolerance_bounds_match_python_arithmetic(spark, cases):
    expected = {
        (count, pct): [int(count * (1 + sign * pct * 0.01)) for sign in (-1, 1)]
        for count, pct in cases
    }
    assert_expression_results(
        spark,
        lambda baseline, pct: F.array(*drift.tolerance_bounds(baseline, pct)),
        expected,
    )


def test_comma_list_trims_unicode_whitespace(spark):
    assert_expression_results(
        spark,
        comma_list,
        {" a\t,\u00a0b c\n,,a": ["a", "b c", "", "a"], "": [""], None: None},
    )


def test_cron_values(spark):
    valid = {
        "*": [0, 1, 2, 3, 4, 5, 6],
        "*/3": [0, 3, 6],
        "5,1-3,2": [1, 2, 3, 5],
        "06": [6],
    }
    invalid = dict.fromkeys(
        ["7", "*/0", "5-1", "1,", "1-2-3", "1-5/2", "MON", "-1", "9" * 30, "", None]
    )
    assert_expression_results(
        spark, lambda field: cron_values(field, 6), valid | invalid
    )


def test_cron_fields_parses_only_schedules_that_repeat_weekly(spark):
    valid = {
        "@daily": ["0", "0", "*", "*", "*"],
        " 5  4 * * 1 ": ["5", "4", "*", "*", "1"],
    }
    assert_expression_results(
        spark,
        cron_fields,
        valid
        | dict.fromkeys(
            ["@hourly", "0 0 1 * *", "0 0 * 2 *", "0 0 * *", "0 0 * * * *"]
        ),
    )


def test_wall_text_handles_dst_and_truncates_fractional_seconds(spark):
    cases = {
        utc("2024-11-03T05:30:00.999"): "2024-11-03T01:30:00",
        utc("2024-11-03T06:30"): "2024-11-03T01:30:00",
        utc("2024-03-10T07:00"): "2024-03-10T03:00:00",
        utc("2024-10-06T06:15"): "2024-10-06T02:15:00",
    }
    assert_expression_results(spark, clock.wall_text, cases)


def test_parse_wall_text_requires_valid_timestamp_in_exact_format(spark):
    invalid = [
        "2023-02-29T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:60",
        "2024-01-01 00:00:00",
    ]
    invalid += [
        "2024-1-01T00:00:00",
        "2024-01-01T00:00:00\n",
        "2024-01-01T00:00:00.0",
        "2024-01-01",
        None,
    ]
    cases = {
        "2024-10-06T02:15:00": datetime(2024, 10, 6, 2, 15),
        **dict.fromkeys(invalid),
    }
    assert_expression_results(spark, clock.parse_wall_text, cases)


def test_elapsed_days_round_toward_negative_infinity(spark):
    now = datetime(2024, 11, 11, tzinfo=UTC)
    microsecond = timedelta(microseconds=1)
    day = timedelta(days=1)
    cases = {now - day: 1, now - day + microsecond: 0, now: 0, now + microsecond: -1}
    assert_expression_results(
        spark,
        lambda start: clock.elapsed(start, clock.timestamp_literal(now), day),
        cases,
    )


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        clock.timestamp_literal(datetime(2024, 1, 1))


def test_json_is_compared_semantically(spark):
    cases = {
        ('{"a": 1, "b": {"c": [], "d": 2}}', '{"b":{"d":2,"c":[ ]},"a":1}'): True,
        ('"\\u00e9\\ud83d\\udea7"', '"é🚧"'): True,
        ("[100, -0]", "[1.0e2, 0.0]"): True,
        ('{"a": 1, "a": 2}', '{"a": 2}'): True,
        ("0.1", "0.10000000000000000001"): False,
        ("[1, 0]", "[true, false]"): False,
        ("[1, 2]", "[2, 1]"): False,
        ("[[1]]", "[1]"): False,
        ('{"a": null}', "{}"): False,
        ('"a b"', '"A  b"'): False,
        **{
            (text, "1"): None
            for text in ("NaN", "01", "1 1", "{'a': 1}", "[1,]", '"tab\t"', "")
        },
    }
    assert_expression_results(spark, same_json_value, cases)


@pytest.mark.parametrize(
    ("left", "right", "same"),
    [
        ("double('NaN'), -0.0D", "double('NaN'), 0.0D", True),
        ("array(struct(float('-0.0')))", "array(struct(0.0F))", True),
        ("map('a', 1, 'b', 2)", "map('b', 2, 'a', 1)", True),
        ("parse_json('{\"a\": 1}')", "parse_json('{\"a\":1}')", True),
        ("map('a', 1, 'b', 2)", "map('a', 2, 'b', 1)", False),
        ("string(NULL)", "''", False),
        ("'ab', 'c'", "'a', 'bc'", False),
        ("'a', string(NULL)", "string(NULL), 'a'", False),
        ("array('x', NULL)", "array('x')", False),
        ("named_struct('a', int(NULL))", "CAST(NULL AS struct<a: int>)", False),
        ("timestamp_micros(1)", "timestamp_micros(2)", False),
        (
            "TIMESTAMP_NTZ '2024-01-01 00:00:00.000001'",
            "TIMESTAMP_NTZ '2024-01-01 00:00:00.000002'",
            False,
        ),
        ("X'FF'", "X'FE'", False),
    ],
)
def test_digests_match_iff_contents_are_equal(spark, left, right, same):
    df = spark.sql(f"SELECT {left} UNION ALL SELECT {right}")
    df = df.toDF(*(f"odd.`name{i}" for i in range(len(df.columns))))
    first, second = df.select(content_digest(df.schema, df.columns)).collect()
    assert (first == second) is same
