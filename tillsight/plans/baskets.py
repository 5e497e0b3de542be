"""Market basket analysis of the product categories that customers buy.

An order's category is that of its first line. A basket holds one customer's distinct known categories, if two or more.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.list_text import format_list, parse_list
from tillsight.functions.marketplace import UNKNOWN
from tillsight.operators.itemsets import (
    apply_rules,
    generate_association_rules,
    collect_baskets,
    find_frequent_itemsets,
)
from tillsight.operators.ranking import select_top_n
from tillsight.operators.statistics import describe, stack
from tillsight.plans.master import load_master_orders
from tillsight.reporting import log
from tillsight.sources.files import join_path
from tillsight.sources.schemas import CATEGORY, CUSTOMER
from tillsight.sources.text_files import read_csv, write_csv
from tillsight.sources.workspace import (
    checkpoint_df,
    resolve_output_folder,
    materialize,
)

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.1
HIGH_CONFIDENCE = 0.6
HIGH_LIFT = 3.0
RULES_FILE = "association_rules.csv"
RULES_SCHEMA = "antecedent string, consequent string, confidence double, lift double, support double"
FILTERED_RULES_FILE = "association_rules_filtered.csv"
_RULE_METRICS = ("support", "confidence", "lift")
_COMPARISON_DECIMALS = 9


@dataclass(frozen=True)
class MinedBaskets:
    """Checkpointed baskets with their total count and frequent itemsets."""

    baskets: DataFrame
    total: int
    sets: DataFrame

    @classmethod
    def mine(
        cls, spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
    ) -> "MinedBaskets":
        """Mine the itemsets with support of at least ``min_support``."""
        baskets = checkpoint_df(_load_baskets(spark, data_dir))
        basket_count = baskets.count()
        return cls(
            baskets,
            basket_count,
            find_frequent_itemsets(baskets, basket_count, min_support),
        )

    def rules(self, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
        """Generate the association rules that meet ``min_confidence`` from the frequent itemsets."""
        return generate_association_rules(self.sets, self.total, min_confidence)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported rule file, with ``antecedent`` and ``consequent`` as arrays of categories."""
    rules = read_csv(spark, path, RULES_SCHEMA)
    return rules.withColumns(
        {side: parse_list(F.col(side)) for side in ("antecedent", "consequent")}
    )


def customer_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the categories of every customer who has bought from at least two."""
    return _load_baskets(spark, data_dir).withColumnRenamed("items", "categories")


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count baskets by their number of categories."""
    by_size = _load_baskets(spark, data_dir).groupBy(
        F.size("items").alias("basket_size")
    )
    return by_size.agg(F.count("*").alias("basket_count"))


def top_basket_categories(
    spark: SparkSession, data_dir: str, *, count: int = 15
) -> DataFrame:
    """Find the categories that appear in the most baskets."""
    categories = _load_baskets(spark, data_dir).select(
        F.explode("items").alias("category")
    )
    counts = categories.groupBy("category").agg(F.count("*").alias("basket_count"))
    return select_top_n(counts, [F.desc("basket_count"), "category"], count)


def frequent_itemsets(
    spark: SparkSession, data_dir: str, *, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """List the category itemsets of any size with support of at least ``min_support``."""
    return MinedBaskets.mine(spark, data_dir, min_support).sets.withColumnRenamed(
        "items", "categories"
    )


def top_frequent_itemsets(
    spark: SparkSession, data_dir: str, *, count: int = 15
) -> DataFrame:
    """Rank the most frequent itemsets within each size, so that single categories don't dominate the result."""
    mined = MinedBaskets.mine(spark, data_dir)
    itemsets = mined.sets.select(
        F.size("items").alias("set_size"),
        F.col("items").alias("categories"),
        "basket_count",
        (F.col("basket_count") / mined.total).alias("support"),
    )
    return select_top_n(
        itemsets, [F.desc("basket_count"), "categories"], count, ["set_size"]
    )


def association_rules_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules with a single-category consequent and export them for the dashboard."""
    folder = resolve_output_folder(spark, output_dir, RULES_FILE)
    mined = MinedBaskets.mine(spark, data_dir, min_support)
    rules = checkpoint_df(mined.rules(min_confidence))
    rule_count = rules.count()
    log.info(
        "Baskets: %d; frequent sets: %d; rules: %d",
        mined.total,
        mined.sets.count(),
        rule_count,
    )
    if not rule_count:
        log.warning(
            "No rule has support %s and confidence %s; try lower thresholds",
            min_support,
            min_confidence,
        )
    text_columns = {
        "antecedent": format_list(F.col("antecedent")),
        "consequent": format_list(F.array("consequent")),
    }
    write_csv(rules.withColumns(text_columns), join_path(folder, RULES_FILE))
    return rules


def association_rule_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for support, confidence and lift over all rules."""
    rules = MinedBaskets.mine(spark, data_dir).rules()
    return describe(rules, _RULE_METRICS, name="measure").withColumnRenamed(
        "value_count", "rule_count"
    )


def top_association_rules(
    spark: SparkSession, data_dir: str, *, count: int = 15
) -> DataFrame:
    """List the top rules by lift and by confidence, with antecedents formatted as text."""
    rules = (
        MinedBaskets.mine(spark, data_dir)
        .rules()
        .withColumn("antecedent_text", F.array_join("antecedent", ", "))
    )
    metrics = {
        metric: _round_for_comparison(metric) for metric in ("lift", "confidence")
    }
    stacked = stack(
        rules,
        metrics,
        "ranked_by",
        "merit",
        keep=["antecedent_text", "consequent", *_RULE_METRICS],
    )
    return select_top_n(
        stacked,
        [F.desc("merit"), "antecedent_text", "consequent"],
        count,
        ["ranked_by"],
    ).drop("merit")


def basket_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest additional categories to each customer by applying every rule to their basket."""
    mined = MinedBaskets.mine(spark, data_dir)
    suggestions = apply_rules(
        mined.baskets, CUSTOMER, materialize(mined.rules()), mined.sets
    )
    return suggestions.withColumnRenamed("items", "categories")


def dashboard_rule_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules_file: str | None = None,
    min_confidence: float = 0.3,
    min_lift: float = 1.5,
    count: int = 20,
) -> DataFrame:
    """Filter exported rules on minimum confidence and lift, and write the top ``count`` by lift.

    Without a ``rules_file``, the rules are first mined and exported.
    """
    folder = resolve_output_folder(spark, output_dir, FILTERED_RULES_FILE)
    if rules_file is None:
        association_rules_export(spark, data_dir, output_dir=folder)
    filtered_rules = (
        read_rules(spark, rules_file or join_path(folder, RULES_FILE))
        .filter(
            (_round_for_comparison("confidence") >= min_confidence)
            & (_round_for_comparison("lift") >= min_lift)
        )
        .select(
            *[
                F.array_join(F.sort_array(side), " + ").alias(f"{side}_text")
                for side in ("antecedent", "consequent")
            ],
            *_RULE_METRICS,
            (_round_for_comparison("confidence") >= HIGH_CONFIDENCE).alias(
                "high_confidence"
            ),
            (_round_for_comparison("lift") >= HIGH_LIFT).alias("high_lift"),
        )
    )
    by_lift = [
        _round_for_comparison("lift").desc(),
        "antecedent_text",
        "consequent_text",
    ]
    top_rules = checkpoint_df(select_top_n(filtered_rules, by_lift, count))
    write_csv(top_rules, join_path(folder, FILTERED_RULES_FILE))
    return top_rules


def _load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = load_master_orders(spark, data_dir, CUSTOMER, CATEGORY).filter(
        F.col(CATEGORY) != UNKNOWN
    )
    return collect_baskets(purchases, CUSTOMER, CATEGORY)


def _round_for_comparison(metric: str) -> Column:
    """Round a metric so that floating-point error doesn't affect ties or threshold checks."""
    return F.round(metric, _COMPARISON_DECIMALS)
