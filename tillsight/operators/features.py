"""Feature encoding: numeric columns pass through, and categorical columns are one-hot encoded as ``column=value``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.marketplace import category_or_unknown
from tillsight.functions.numeric import sample_deviation
from tillsight.operators.joins import lookup


@dataclass(frozen=True)
class FeatureSet:
    """The input columns of a model. Nulls are imputed as 0 in numeric columns and 'unknown' in categorical ones."""

    numbers: Sequence[str]
    categories: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """All input columns."""
        return [*self.numbers, *self.categories]

    def among(self, available_cols: Sequence[str]) -> "FeatureSet":
        """Return this feature set restricted to ``available_cols``."""
        numeric_cols = [name for name in self.numbers if name in available_cols]
        return FeatureSet(
            numeric_cols, [name for name in self.categories if name in available_cols]
        )


def numeric_or_zero(name: str) -> Column:
    """Cast a numeric column to double, replacing null and NaN with 0."""
    return F.nanvl(F.zeroifnull(F.col(name).cast("double")), F.lit(0.0))


def indicator_name(category: str) -> Column:
    """Return the ``column=value`` name of each row's active one-hot indicator for a categorical column."""
    return F.concat(F.lit(f"{category}="), category_or_unknown(category))


def source_column(feature: str) -> str:
    """Extract the input column name from a feature name."""
    return feature.partition("=")[0]


def unpivot_features(
    df: DataFrame, features: FeatureSet, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format, with one (``feature``, ``value``) row per numeric feature and active indicator."""

    def to_struct(name: Column, value: Column, is_indicator: bool) -> Column:
        return F.struct(
            name.alias("feature"),
            value.alias("value"),
            F.lit(is_indicator).alias("is_indicator"),
        )

    numeric_structs = [
        to_struct(F.lit(name), numeric_or_zero(name), False)
        for name in features.numbers
    ]
    indicator_structs = [
        to_struct(indicator_name(name), F.lit(1.0), True)
        for name in features.categories
    ]
    return df.select(*keep, F.inline(F.array(*numeric_structs, *indicator_structs)))


def compute_feature_statistics(
    df: DataFrame, features: FeatureSet, row_count: int
) -> DataFrame:
    """Compute the sample standard ``deviation``, ``minimum`` and ``maximum`` of each non-constant feature.

    ``row_count`` is the number of rows in ``df``.
    """
    is_indicator = F.col("is_indicator")
    active_count = F.count("*").cast("double")
    indicator_stddev = F.sqrt(
        F.try_divide(
            active_count * (row_count - active_count),
            F.lit(row_count * (row_count - 1.0)),
        )
    )
    return (
        unpivot_features(df, features)
        .groupBy("feature", "is_indicator")
        .agg(
            F.when(is_indicator, indicator_stddev)
            .otherwise(sample_deviation("value"))
            .alias("deviation"),
            F.when(is_indicator, 0.0).otherwise(F.min("value")).alias("minimum"),
            F.max("value").alias("maximum"),
        )
        .filter(F.col("deviation") > 0)
    )


def scale_features(
    df: DataFrame, key: str, features: FeatureSet, statistics: DataFrame
) -> DataFrame:
    """Divide each row's non-zero features by their standard deviation, dropping those missing from ``statistics``."""
    nonzero_df = unpivot_features(df, features, [key]).filter(F.col("value") != 0)
    joined_df = lookup(
        nonzero_df,
        statistics.select("feature", "deviation"),
        "feature",
        spread_by=key,
        how="inner",
    )
    return joined_df.select(
        key, "feature", (F.col("value") / F.col("deviation")).alias("feature_value")
    )
