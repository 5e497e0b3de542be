"""Frequent itemsets and association rules. A basket is a row whose ``items`` is a sorted array of distinct items."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.joins import lookup
from tillsight.sources.workspace import materialize


def collect_baskets(
    purchases: DataFrame, key: str, item_col: str, min_size: int = 2
) -> DataFrame:
    """Collect the distinct items per key, keeping baskets with at least ``min_size`` items.

    Intended for low-cardinality items such as categories. Partial aggregation deduplicates them before the shuffle,
    so a key may have any number of purchases.
    """
    baskets = purchases.groupBy(key).agg(
        F.sort_array(F.collect_set(item_col)).alias("items")
    )
    return baskets.filter(F.size("items") >= min_size)


def find_frequent_itemsets(
    baskets: DataFrame, num_baskets: int, min_support: float
) -> DataFrame:
    """Return the ``items`` and ``basket_count`` of every itemset found in at least ``min_support`` of the baskets.

    Itemsets of each size are counted in one aggregation, so no task has to hold all baskets containing an item. Each
    intermediate row represents the baskets that share the frequent prefix ``items`` and the suffix ``later``.
    Candidates of the next size are generated by appending one suffix item to the prefix.
    """
    min_count = max(math.ceil(_to_exact_fraction(min_support) * num_baskets), 1)
    basket_count = F.sum("basket_count").alias("basket_count")
    distinct_baskets = baskets.groupBy(F.col("items").alias("later")).agg(
        F.count("*").alias("basket_count")
    )
    prefixes = materialize(distinct_baskets.withColumn("items", F.slice("later", 1, 0)))
    levels = []
    while True:
        candidates = prefixes.select(
            "*", F.posexplode("later").alias("position", "item")
        ).select(
            F.array_append("items", F.col("item")).alias("items"),
            F.slice("later", F.col("position") + 2, F.size("later")).alias("later"),
            "basket_count",
        )
        levels.append(
            materialize(
                candidates.groupBy("items")
                .agg(basket_count)
                .filter(F.col("basket_count") >= min_count)
            )
        )
        if levels[-1].isEmpty():
            return reduce(DataFrame.unionByName, levels)
        extendable = candidates.filter(F.size("later") > 0)
        frequent = lookup(
            extendable,
            levels[-1].select("items"),
            "items",
            spread_by="later",
            how="inner",
        )
        prefixes = materialize(frequent.groupBy("items", "later").agg(basket_count))


def generate_association_rules(
    itemsets: DataFrame, num_baskets: int, min_confidence: float
) -> DataFrame:
    """Generate rules from an ``antecedent`` itemset to one ``consequent`` item, with confidence, lift and support.

    Every subset of a frequent itemset is frequent, so all counts come from ``itemsets`` without rescanning the baskets.
    """
    candidate_rules = (
        itemsets.filter(F.size("items") > 1)
        .withColumn("consequent", F.explode("items"))
        .select(
            F.array_remove("items", F.col("consequent")).alias("antecedent"),
            "consequent",
            "basket_count",
        )
    )
    rule_counts = lookup(
        candidate_rules.join(
            itemsets.toDF("antecedent", "antecedent_count"), "antecedent"
        ),
        _get_item_counts(itemsets).toDF("consequent", "consequent_count"),
        "consequent",
        spread_by="antecedent",
        keys_like=candidate_rules,
    )
    joint_count = F.col("basket_count")
    threshold = _to_exact_fraction(min_confidence)
    confidence = joint_count / F.col("antecedent_count")
    return rule_counts.filter(
        joint_count * threshold.denominator
        >= F.col("antecedent_count") * threshold.numerator
    ).select(
        "antecedent",
        "consequent",
        confidence.alias("confidence"),
        (confidence * num_baskets / F.col("consequent_count")).alias("lift"),
        (joint_count / num_baskets).alias("support"),
    )


def apply_rules(
    baskets: DataFrame, key: str, rules: DataFrame, itemsets: DataFrame
) -> DataFrame:
    """Add ``suggestions``: the consequents of rules whose antecedent is in the basket, excluding its existing items.

    Baskets with no suggestions are dropped. Identical baskets are deduplicated before matching. Each antecedent is
    indexed by its rarest item, so a basket is only joined to rules indexed by an item it contains.
    """
    indexed_rules = materialize(
        _index_by_rarest_item(_drop_redundant_rules(rules), itemsets)
    )
    basket_items = (
        baskets.select("items").distinct().withColumn("item", F.explode("items"))
    )
    suggestions = (
        lookup(basket_items, indexed_rules, "item", spread_by="items", how="inner")
        .filter(F.size(F.array_except("antecedent", "items")) == 0)
        .select(
            "items",
            F.explode(F.array_except("consequents", "items")).alias("suggestion"),
        )
        .groupBy("items")
        .agg(F.sort_array(F.collect_set("suggestion")).alias("suggestions"))
    )
    return lookup(
        baskets, materialize(suggestions), "items", spread_by=key, how="inner"
    ).select(key, "items", "suggestions")


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules subsumed by a more general rule with the same consequent and one antecedent item removed."""
    pairs = rules.select("antecedent", "consequent")
    exploded = pairs.select(
        F.col("antecedent").alias("longer"),
        "consequent",
        F.explode("antecedent").alias("item"),
    )
    redundant = (
        exploded.withColumn("antecedent", F.array_remove("longer", F.col("item")))
        .join(pairs, ["antecedent", "consequent"], "left_semi")
        .select(F.col("longer").alias("antecedent"), "consequent")
    )
    return pairs.join(redundant, ["antecedent", "consequent"], "left_anti")


def _index_by_rarest_item(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    antecedent_items = rules.withColumn("item", F.explode("antecedent"))
    return (
        lookup(
            antecedent_items, _get_item_counts(itemsets), "item", spread_by="antecedent"
        )
        .groupBy("antecedent")
        .agg(
            F.min_by("item", F.struct("basket_count", "item")).alias("item"),
            F.collect_set("consequent").alias("consequents"),
        )
    )


def _get_item_counts(itemsets: DataFrame) -> DataFrame:
    return itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("item"), "basket_count"
    )


def _to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold such as 0.1 to its intended fraction, avoiding floating-point representation error."""
    if not 0 <= threshold <= 1:
        raise ValueError(f"a share lies between 0 and 1, unlike {threshold}")
    return Fraction(threshold).limit_denominator(10**7)
