"""Encode rows as sparse feature vectors for MLlib."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import StrEnum
from itertools import groupby

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.features import (
    FeatureSet,
    compute_feature_statistics,
    indicator_name,
    numeric_or_zero,
    source_column,
)
from tillsight.operators.scaling import scale_to_unit_range

MAX_FEATURES = 100_000


class FeatureEncoding(StrEnum):
    """How features are encoded in the vector.

    ``UNIT_RANGE`` scales numeric features to [0, 1], as needed for naive Bayes. ``PAIRED`` packs two indicators of the
    same column into one position, as -1 and 1. A threshold on that position isolates either value, so a tree that
    considers all features has exactly the same candidate splits with half as many positions.
    """

    PLAIN = "plain"
    UNIT_RANGE = "unit_range"
    PAIRED = "paired"


@dataclass(frozen=True)
class Encoder:
    """Encodes non-constant training features: numeric features with their ranges, sorted indicators and optional terms.

    Values are not scaled by their standard deviation here: linear estimators do that themselves during training, and
    trees are scale-invariant. Categories and terms unseen in training are ignored.
    """

    ranges: Mapping[str, Sequence[float]]
    indicators: Sequence[str]
    term_weights: Mapping[str, float] = field(default_factory=dict)
    coding: FeatureEncoding = FeatureEncoding.PLAIN

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: FeatureSet, row_count: int
    ) -> "Encoder":
        """Fit an encoder to ``row_count`` training rows in a single pass."""
        feature_stats = (
            compute_feature_statistics(train_df, features, row_count)
            .orderBy("feature")
            .limit(MAX_FEATURES + 1)
            .collect()
        )
        if len(feature_stats) > MAX_FEATURES:
            raise ValueError(
                f"{list(features.categories)} have over {MAX_FEATURES} values, too many for categories"
            )
        if not feature_stats:
            raise ValueError(
                f"no feature varies over the {row_count} training rows, so there is nothing to learn"
            )
        ranges = {
            row.feature: [row.minimum, row.maximum]
            for row in feature_stats
            if not row.is_indicator
        }
        return cls(ranges, [row.feature for row in feature_stats if row.is_indicator])

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        step = 2 if self.coding == FeatureEncoding.PAIRED else 1
        groups = self._indicators_by_column().values()
        indicators = [
            " or ".join(names[i : i + step])
            for names in groups
            for i in range(0, len(names), step)
        ]
        return [
            *self.ranges,
            *indicators,
            *[f"tokens={term}" for term in self.term_weights],
        ]

    @property
    def category_sizes(self) -> list[int]:
        """The number of indicators for each categorical column."""
        return [len(names) for names in self._indicators_by_column().values()]

    def compact_columns(self) -> list[Column]:
        """Return the numeric columns, then a 1-based indicator index per categorical column (0 if none is set)."""
        category_indices = [
            _category_index(column, names)
            for column, names in self._indicators_by_column().items()
        ]
        return [
            column.alias(f"_{i}")
            for i, column in enumerate(
                [*map(self._number, self.ranges), *category_indices]
            )
        ]

    def keeping(self, names: Collection[str]) -> "Encoder":
        """Return a copy whose numeric features and indicators are restricted to ``names``."""
        ranges = {name: bounds for name, bounds in self.ranges.items() if name in names}
        return replace(
            self,
            ranges=ranges,
            indicators=[name for name in self.indicators if name in names],
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column. Term counts come from the ``tokens`` array column."""
        numeric_columns = {f"_{name}": self._number(name) for name in self.ranges}
        encoded_df = df.withColumns(numeric_columns)
        input_columns = list(numeric_columns)
        if self.indicators:
            encoded_df = self._with_indicators(encoded_df, "_indicators")
            input_columns.append("_indicators")
        if self.term_weights:
            encoded_df = self._with_terms(encoded_df, "_terms")
            input_columns.append("_terms")
        assembled_df = VectorAssembler(
            inputCols=input_columns, outputCol="features"
        ).transform(encoded_df)
        return assembled_df.select(
            *df.columns,
            _with_vector_size(F.col("features"), "features", len(self.names)),
        )

    def _number(self, name: str) -> Column:
        value = numeric_or_zero(name)
        return (
            scale_to_unit_range(value, *self.ranges[name])
            if self.coding == FeatureEncoding.UNIT_RANGE
            else value
        )

    def _indicators_by_column(self) -> dict[str, list[str]]:
        return {
            column: list(names)
            for column, names in groupby(self.indicators, source_column)
        }

    def _with_indicators(self, df: DataFrame, output_column: str) -> DataFrame:
        by_column = self._indicators_by_column()
        if self.coding == FeatureEncoding.PAIRED:
            pairs = array_to_vector(
                F.concat(
                    *[
                        _encode_indicator_pairs(column, names)
                        for column, names in by_column.items()
                    ]
                )
            )
            return df.select(
                "*",
                _with_vector_size(
                    pairs,
                    output_column,
                    len(self.names) - len(self.ranges) - len(self.term_weights),
                ),
            )
        indicator_names_df = df.withColumn(
            "_names", F.array(*map(indicator_name, by_column))
        )
        return CountVectorizerModel.from_vocabulary(
            list(self.indicators), "_names", output_column
        ).transform(indicator_names_df)

    def _with_terms(self, df: DataFrame, output_column: str) -> DataFrame:
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(self.term_weights), "tokens", "_counts"
        )
        scaler = ElementwiseProduct(
            scalingVec=list(self.term_weights.values()),
            inputCol="_counts",
            outputCol=output_column,
        )
        return scaler.transform(vectorizer.transform(df))


def _category_index(column: str, indicators: list[str]) -> Column:
    return F.array_position(F.lit(indicators), indicator_name(column))


def _encode_indicator_pairs(column: str, indicators: list[str]) -> Column:
    """Return an array with one element per indicator pair: -1 if the first is set, 1 if the second is, otherwise 0."""
    index = _category_index(column, indicators)
    sign = F.when(index == 0, 0.0).when(index % 2 == 1, -1.0).otherwise(1.0)
    zeros = F.array_repeat(F.lit(0.0), math.ceil(len(indicators) / 2) - 1)
    return F.array_insert(
        zeros, F.greatest(F.ceil(index / 2), F.lit(1)).cast("int"), sign
    )


def _with_vector_size(vector: Column, name: str, size: int) -> Column:
    """Attach vector size metadata so MLlib doesn't infer it from the data, which isn't possible on a stream."""
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": size}})
