"""Tests for frequent itemset and association rule mining, thresholds and exports."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import collect_sorted_rows
from tillsight.operators import itemsets
from tillsight.plans import baskets
from tillsight.sources.literals import create_literal_df


def make_baskets_df(spark, transactions):
    return create_literal_df(
        spark, [[sorted(items)] for items in transactions], "items array<string>"
    )


def collect_itemset_counts(itemsets_df):
    return {"".join(items): count for items, count in itemsets_df.collect()}


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(5)
    transactions = [
        sorted({"a", *rng.choices("bcdefgh", range(7, 0, -1), k=rng.randrange(5))})
        for _ in range(300)
    ]
    subset_counts = Counter(
        "".join(subset)
        for items in transactions
        for size in range(1, 6)
        for subset in combinations(items, size)
    )
    itemsets_df = itemsets.find_frequent_itemsets(
        make_baskets_df(spark, transactions), 300, 0.03
    )
    assert collect_itemset_counts(itemsets_df) == {
        subset: count for subset, count in subset_counts.items() if count >= 9
    }


def test_support_and_confidence_thresholds_are_inclusive(spark):
    # In floating point, 0.07 * 100 is slightly greater than 7.
    itemsets_df = itemsets.find_frequent_itemsets(
        make_baskets_df(spark, ["ab"] * 7 + ["a"] * 63 + ["c"] * 24 + ["cd"] * 6),
        100,
        0.07,
    )
    assert collect_itemset_counts(itemsets_df) == {"a": 70, "b": 7, "ab": 7, "c": 30}
    rules_df = itemsets.generate_association_rules(itemsets_df, 100, 0.1).select(
        "antecedent", "consequent", "confidence"
    )
    assert collect_sorted_rows(rules_df) == [(["a"], "b", 0.1), (["b"], "a", 1.0)]


def test_rejects_out_of_range_min_support(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        itemsets.find_frequent_itemsets(make_baskets_df(spark, ["ab"]), 1, 20)


def test_exported_rules_round_trip(spark, odd_dir, tmp_path, reports):
    rules_df = baskets.association_rules_export(spark, odd_dir, output_dir=tmp_path)
    loaded_df = baskets.read_rules(spark, str(tmp_path / baskets.RULES_FILE))
    assert collect_sorted_rows(loaded_df) == [
        (antecedent, [consequent], *metrics)
        for antecedent, consequent, *metrics in collect_sorted_rows(rules_df)
    ]
    assert f"rules: {rules_df.count()}" in reports.text


def test_warns_when_no_rules_are_found(spark, one_order_dir, reports):
    assert baskets.association_rules_export(spark, one_order_dir).isEmpty()
    assert "No rule has support" in reports.text


def test_filters_existing_rules_file_with_custom_thresholds(spark, tmp_path):
    lines = [
        "antecedent,consequent,confidence,lift,support",
        "\"['toys', 'baby']\",['books'],0.6,3.0,0.01",
        "garden,tools,0.2,5.0,0.02",
        "['pets'],['food'],0.19,9.0,0.03",
        "['food'],['pets'],0.9,2.0,0.03",
    ]
    (tmp_path / "rules.csv").write_text("\n".join(lines))
    filtered_df = baskets.dashboard_rule_filter(
        spark,
        "unused",
        output_dir=tmp_path,
        rules_file=str(tmp_path / "rules.csv"),
        min_confidence=0.2,
        count=2,
    )
    assert collect_sorted_rows(filtered_df) == [
        (1, "garden", "tools", 0.02, 0.2, 5.0, False, True),
        (2, "baby + toys", "books", 0.01, 0.6, 3.0, True, True),
    ]
    assert (
        spark.read.csv(str(tmp_path / baskets.FILTERED_RULES_FILE), header=True).columns
        == filtered_df.columns
    )
