"""Tests for column expressions. The malformed strings are synthetic test data."""

import ast

import pytest
from pyspark.sql import functions as F

from tillsight.functions.draws import uniform_draw
from tillsight.functions.list_text import format_list, parse_list
from tillsight.functions.marketplace import parse_score
from tillsight.functions.money import money_sum
from tillsight.functions.numeric import nearest_point_index
from tillsight.functions.text import STOP_WORDS, words
from tillsight.sources.literals import create_literal_df


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_literal_df(spark, [[value] for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def test_parse_score_accepts_only_exact_digits_one_to_five(spark):
    assert evaluate_expression(
        spark, parse_score, ["1", "5", " 5", "5.0", "0", "10", "", "bom", None]
    ) == [1, 5, *[None] * 7]


def test_words_extracts_lowercase_latin_tokens_and_removes_stop_words(spark):
    expected = {
        None: [],
        " 123 !? ": [],
        "ÓTIMO, ótimo e MUITO rápido": ["ótimo", "ótimo", "rápido"],
        "cafés x2y Kelvin\nfim": ["cafe", "s", "x", "y", "elvin", "fim"],
    }
    assert evaluate_expression(spark, words, expected) == list(expected.values())
    assert len(set(STOP_WORDS)) == 63


def test_lists_round_trip_as_python_literals(spark):
    lists = [
        ["a", "b"],
        [],
        [""],
        ["kid's", 'say "hi"', "a\\b", "x', 'y", "[z]", "two\r\nlines\t", "😀"],
    ]
    literals = evaluate_expression(spark, format_list, lists, "array<string>")
    assert literals[0] == "['a', 'b']"
    assert [ast.literal_eval(literal) for literal in literals] == lists
    assert (
        evaluate_expression(spark, parse_list, [*literals, *map(repr, lists)])
        == lists * 2
    )


def test_parse_list_treats_invalid_literal_as_single_element(spark):
    assert evaluate_expression(
        spark, parse_list, ["toys", "[toys]", "['toys", None]
    ) == [["toys"], ["toys"], ["toys"], None]


def test_money_sum_has_no_rounding_error(spark):
    amounts_df = spark.range(1000).select(F.lit(0.1).alias("amount"))
    assert amounts_df.agg(money_sum("amount")).first()[0] == 100.0


def test_draws_are_uniform_and_independent_across_salts(spark):
    draws_df = spark.range(20_000).select(
        uniform_draw("id", "a").alias("a"), uniform_draw("id", "b").alias("b")
    )
    minimum, maximum, mean, correlation = draws_df.agg(
        F.min("a"), F.max("a"), F.avg("a"), F.corr("a", "b")
    ).first()
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03


def test_nearest_point_index_breaks_ties_by_lowest_index(spark):
    indices = evaluate_expression(
        spark,
        lambda _: nearest_point_index(["value"], [[-1.0], [1.0], [1e-7]]),
        [-3.0, 0.9, 0.0],
        "double",
    )
    assert indices == [0, 1, 2]
    assert evaluate_expression(
        spark,
        lambda _: nearest_point_index(["value"], [[1.0], [-1.0]]),
        [0.0],
        "double",
    ) == [0]
