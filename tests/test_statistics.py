"""Tests for quartiles, histograms, sketches, feature selection, train/test splits and sampling."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, query, collect_sorted_rows
from tillsight.operators.chi_square import p_value
from tillsight.operators.quantiles import QUARTILES, exact_summary
from tillsight.operators.sampling import sample_exactly, with_test_flag
from tillsight.operators.statistics import clipped_histogram, estimate_distinct
from tillsight.operators.tfidf import fit_vocabulary, count_terms
from tillsight.plans.master_sql import ORDER_MASTER
from tillsight.plans.order_features import (
    chi_square_feature_selection,
    train_test_split,
)
from tillsight.plans.order_features_sql import CHI_SQUARE_TESTS
from tillsight.plans.order_summaries import order_quartiles_approx
from tillsight.plans.recommendations import distinct_counts_approx
from tillsight.plans.recommendations_sql import PRODUCT_RATINGS
from tillsight.sources.literals import create_literal_df


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def chi_square_tail(statistic, dof):
    """Compute the chi-square upper-tail probability as a finite sum (Abramowitz and Stegun, 26.4.4 and 26.4.5)."""
    half, (terms, odd) = statistic / 2, divmod(dof, 2)
    if not half:
        return 1.0
    powers = (index + odd / 2 for index in range(terms))
    series = math.fsum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return series + odd * math.erfc(math.sqrt(half))


def test_exact_quartiles_interpolate_like_numpy(spark):
    rng = np.random.default_rng(2)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "ties": [0.0] * 70 + [-3.0, 9.0] * 15,
        "many": rng.normal(size=998),
    }
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [("one", None)]
    summaries = exact_summary(
        create_literal_df(spark, rows, "name string, x double"), "x", ["name"]
    ).collect()
    assert len(summaries) == len(groups)
    for row in summaries:
        expected = np.quantile(groups[row.name], [0, 0.25, 0.5, 0.75, 1])
        assert [
            row.min_value,
            row.q1,
            row.median,
            row.q3,
            row.max_value,
        ] == pytest.approx(expected)


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    orders = query(data_dir, ORDER_MASTER).to_pandas()
    estimates = order_quartiles_approx(spark, data_dir).collect()
    assert [row.value_count for row in estimates] == [len(orders)] * 8
    for row in estimates:
        values = orders[row.column_name].fillna(0).round(2)
        for name, quantile in QUARTILES.items():
            assert (row[name] is None) == orders.empty
            assert (
                sum(value < row[name] for value in values)
                <= len(values) * (quantile + 0.001) + 1
            )
            assert (
                sum(value <= row[name] for value in values)
                >= len(values) * (quantile - 0.001) - 1
            )


def test_histogram_bins_include_lower_edge_and_outliers(spark):
    df = create_literal_df(
        spark, [[x] for x in (-99.0, -10.0, -0.01, 0.0, 10.0, 99.0, None)], "x double"
    )
    expected = [
        (0, -10.0, -5.0, 2),
        (1, -5.0, 0.0, 1),
        (2, 0.0, 5.0, 1),
        (3, 5.0, 10.0, 2),
    ]
    assert collect_sorted_rows(clipped_histogram(df, "x", -10.0, 10.0, 4)) == expected


def test_distinct_estimates_are_accurate_beyond_sketch_size(spark):
    df = spark.range(600_000).select(
        (F.col("id") % 200_000).alias("many"), F.lit("").alias("blank")
    )
    estimates = dict(estimate_distinct(df, df.columns).collect())
    assert estimates == {"many": pytest.approx(200_000, rel=0.03), "blank": 1}


def test_approx_customer_and_product_counts_are_within_tolerance(spark, data_dir):
    ratings = query(data_dir, PRODUCT_RATINGS).to_pandas()
    exact_counts = {
        "order_customers": query(data_dir, "FROM shop_orders")
        .to_pandas()
        .customer_id.nunique(),
        "rating_customers": ratings.customer_unique_id.nunique(),
        "rated_products": ratings.product_id.nunique(),
    }
    assert dict(distinct_counts_approx(spark, data_dir).collect()) == pytest.approx(
        exact_counts, rel=0.03
    )


def test_p_values_are_accurate_across_degrees_of_freedom(spark):
    cases = [
        (max(dof + z_score * math.sqrt(2 * dof), 0.0), dof)
        for dof in (1, 2, 7, 40, 3001, 200_000)
        for z_score in (-20, -2, 0, 0.5, 3, 40, 1e9)
    ]
    actual = (
        create_literal_df(spark, cases, "chi_square double, degrees_of_freedom bigint")
        .select(p_value())
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx(
        [chi_square_tail(*case) for case in cases], abs=1e-9
    )


def test_feature_selection_keeps_forty_smallest_p_values(spark, data_dir):
    results = query(data_dir, CHI_SQUARE_TESTS)
    sort_keys = [
        (
            round(chi_square_tail(row["chi_square"], row["degrees_of_freedom"]), 10),
            row["feature"],
            index,
        )
        for index, row in enumerate(results.to_pylist())
    ]
    expected = results.take(
        np.array([index for *_, index in sorted(sort_keys)[:40]], int)
    )
    assert_same_rows(chi_square_feature_selection(spark, data_dir).toArrow(), expected)


def test_capped_vocabulary_keeps_most_frequent_terms_and_breaks_ties_alphabetically(
    spark,
):
    documents = [
        (1, ["rare"] * 9 + ["c", "b", "a", "c"]),
        (2, ["b", "c", "a"]),
        (3, []),
    ]
    term_counts = count_terms(
        create_literal_df(spark, documents, "id int, tokens array<string>"), "id"
    )
    vocabulary = fit_vocabulary(term_counts, documents=3, size=2, min_documents=2)
    idf = pytest.approx(math.log(4 / 3))
    assert collect_sorted_rows(vocabulary) == [("a", 1, 2, 2, idf), ("c", 0, 3, 2, idf)]


def test_split_holds_out_twenty_percent_per_label_and_year(spark, sample_dir, reports):
    orders = query(sample_dir, ORDER_MASTER).to_pandas()
    split = (
        train_test_split(spark, sample_dir)
        .toPandas()
        .merge(orders, on=["order_id", "label"])
    )
    assert len(split) == len(orders)
    for _, group in [
        ("all", split),
        *split.groupby("label"),
        *split.groupby("purchase_year"),
    ]:
        assert abs(group.is_test.sum() - 0.2 * len(group)) <= 1 + 1.6 * math.sqrt(
            len(group)
        )
    assert "imbalance_ratio" in reports.text


def test_splits_and_samples_depend_on_seed_but_not_partitioning(spark):
    df = spark.range(5000)
    shuffled_df = df.repartition(3).sortWithinPartitions(F.desc("id"))
    assert collect_sorted_rows(with_test_flag(df, "id")) == collect_sorted_rows(
        with_test_flag(shuffled_df, "id")
    )
    assert collect_sorted_rows(with_test_flag(df, "id")) != collect_sorted_rows(
        with_test_flag(df, "id", seed=1)
    )
    sample = collect_sorted_rows(sample_exactly(df, "id", 1000))
    assert sample == collect_sorted_rows(sample_exactly(shuffled_df, "id", 1000))
    assert len(set(sample)) == 1000
    assert pd.DataFrame(sample)[0].median() == pytest.approx(2500, abs=250)
