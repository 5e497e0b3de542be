"""Chi-square feature selection against a binary ``label``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.features import FeatureSet, unpivot_features

_COMPARISON_DECIMALS = 10
# Spark SQL has no built-in gamma function, but Spark bundles this class.
_GAMMA_CLASS = "org.apache.commons.math3.special.Gamma"


def chi_square_tests(labelled_df: DataFrame, features: FeatureSet) -> DataFrame:
    """Run Pearson's chi-square test of each feature against the label, treating feature values as categorical.

    Scans ``labelled_df`` twice. The contingency tables stay distributed, so features may have any cardinality; counts
    for the value 0 are derived from the totals. Constant features are omitted, and the result is empty if only one
    class is present.
    """
    row_count, positive_count = labelled_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    positive_rate = positive_count / max(row_count, 1)

    def chi_square_term(count: Column, positives: Column) -> Column:
        """Return the contribution of one feature value's two contingency cells to the statistic."""
        return F.zeroifnull(
            F.try_divide(
                F.pow(positives - count * positive_rate, 2),
                count * positive_rate * (1 - positive_rate),
            )
        )

    value_counts = (
        unpivot_features(labelled_df, features, keep=["label"])
        .filter(F.col("value") != 0)
        .groupBy("feature", "value")
        .agg(F.count("*").alias("count"), F.sum("label").alias("ones"))
    )
    zero_count = row_count - F.sum("count")
    zero_positives = positive_count - F.sum("ones")
    test_results = value_counts.groupBy("feature").agg(
        (
            F.sum(chi_square_term(F.col("count"), F.col("ones")))
            + chi_square_term(zero_count, zero_positives)
        ).alias("chi_square"),
        (F.count("*") + (zero_count > 0).cast("int") - 1).alias("degrees_of_freedom"),
    )
    return test_results.filter(
        (F.col("degrees_of_freedom") > 0) & F.lit(0 < positive_count < row_count)
    )


def p_value() -> Column:
    """Compute the upper-tail p-value from the ``chi_square`` and ``degrees_of_freedom`` columns."""
    gamma_args = F.col("degrees_of_freedom") / 2, F.col("chi_square") / 2
    return F.java_method(
        F.lit(_GAMMA_CLASS), F.lit("regularizedGammaQ"), *gamma_args
    ).cast("double")


def select_most_significant(test_results: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` results with the smallest p-values, breaking ties by ascending feature name."""
    ranked = test_results.withColumn(
        "p_value", F.round(p_value(), _COMPARISON_DECIMALS)
    ).orderBy("p_value", "feature")
    return ranked.limit(count).drop("p_value")
