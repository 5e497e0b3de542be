"""Helpers to build small inputs, run jobs and compare their results with reference implementations."""

import io
import logging
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.features import FeatureSet
from tillsight.reporting import log
from tillsight.sources.catalog import table_path
from tillsight.sources.schemas import COLUMNS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table using the declared schema of the named input table."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in COLUMNS[name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


class Results:
    """Results of jobs run concurrently to save time, with their log output captured in ``reports``.

    A failed job's exception is raised when its result is accessed.
    """

    def __init__(self, jobs: Mapping[Hashable, Callable[[], DataFrame]]) -> None:
        handler = logging.StreamHandler(io.StringIO())
        log.setLevel(logging.INFO)
        log.addHandler(handler)
        with ThreadPoolExecutor(6) as pool:
            self._futures = {
                name: pool.submit(lambda job: job().toArrow(), job)
                for name, job in jobs.items()
            }
        log.removeHandler(handler)
        self.reports = handler.stream.getvalue()

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, jobs: Iterable[Callable]
    ) -> "Results":
        """Run jobs with their default options, keying each result by its job function."""
        return cls({job: partial(job, spark, data_dir) for job in jobs})

    def table(self, name: Hashable) -> pa.Table:
        return self._futures[name].result()

    def __getitem__(self, name: Hashable) -> pd.DataFrame:
        return self.table(name).to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for field, actual_col, expected_col in zip(
        actual.schema, _sorted_columns(actual), _sorted_columns(expected)
    ):
        if pa.types.is_floating(field.type):
            assert [value is None for value in actual_col] == [
                value is None for value in expected_col
            ], field.name
            np.testing.assert_allclose(
                np.array(actual_col, float),
                np.array(expected_col, float),
                1e-9,
                1e-9,
                err_msg=field.name,
            )
        else:
            mismatches = [(a, b) for a, b in zip(actual_col, expected_col) if a != b]
            assert not mismatches[:5], field.name


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted with nulls first."""
    return sorted(map(tuple, df.collect()), key=_nulls_first_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC by brute force, as the fraction of correctly ranked positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    positives = scores[labels == 1, None]
    negatives = scores[labels == 0]
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def r_squared(actual: pd.Series, predicted: pd.Series) -> float:
    return 1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


def feature_matrix(
    orders: pd.DataFrame, features: FeatureSet, is_training: pd.Series
) -> pd.DataFrame:
    """Build a dense, unscaled feature matrix, dropping columns that are constant in the training set."""
    categories = orders[list(features.categories)].astype("string").fillna("unknown")
    parts = [
        orders[list(features.numbers)].fillna(0),
        pd.get_dummies(categories, prefix_sep="="),
    ]
    matrix = pd.concat(parts, axis=1).astype(float)
    return matrix.loc[:, matrix[is_training].nunique() > 1]


def fit_reference_logistic(
    features: np.ndarray, labels: np.ndarray, reg_param: float = 0.01
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression with Newton's method and return the weights and intercept."""
    design = np.column_stack([features, np.ones(len(labels))])
    ridge = np.diag([reg_param] * features.shape[1] + [0])
    weights = np.zeros(design.shape[1])
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - labels) / len(labels) + ridge @ weights
        weights -= np.linalg.solve(
            (design.T * probs * (1 - probs)) @ design / len(labels) + ridge, gradient
        )
    return weights[:-1], weights[-1]


def logistic_chances(
    features: pd.DataFrame, labels: pd.Series, is_training: pd.Series
) -> pd.Series:
    """Fit logistic regression on training features scaled to unit variance and predict probabilities for all rows."""
    scaled = features / features[is_training].std()
    weights, intercept = fit_reference_logistic(
        scaled[is_training].to_numpy(), labels[is_training].to_numpy()
    )
    return (1 + np.tanh((scaled @ weights + intercept) / 2)) / 2


def naive_bayes_chances(
    features: pd.DataFrame, labels: pd.Series, is_training: pd.Series
) -> pd.Series:
    """Return the multinomial naive Bayes posterior for each row.

    Features are min-max scaled to their training range and treated as counts.
    """
    train_min = features[is_training].min()
    train_max = features[is_training].max()
    counts = ((features - train_min) / (train_max - train_min)).clip(0, 1)
    totals = counts[is_training].groupby(labels).sum() + 1
    log_probs = np.log(totals.div(totals.sum(axis=1), axis=0))
    prior = labels[is_training].mean()
    log_odds = counts @ (log_probs.loc[1] - log_probs.loc[0]) + np.log(
        prior / (1 - prior)
    )
    return 1 / (1 + np.exp(-log_odds))


def pairwise_silhouette(points: np.ndarray, clusters: np.ndarray) -> float:
    """Compute the mean silhouette score from all pairwise squared Euclidean distances."""
    scores = []
    for point, cluster in zip(points, clusters):
        distances, in_cluster = ((points - point) ** 2).sum(axis=1), clusters == cluster
        intra_dist = distances[in_cluster].sum() / max(in_cluster.sum() - 1, 1)
        inter_dist = min(
            distances[clusters == label].mean()
            for label in np.unique(clusters[~in_cluster])
        )
        scores.append(
            0
            if in_cluster.sum() == 1 or intra_dist == inter_dist
            else (inter_dist - intra_dist) / max(intra_dist, inter_dist)
        )
    return float(np.mean(scores))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        return (
            f"list<{normalize_type(dtype.value_type)}>"
            if pa.types.is_nested(dtype)
            else str(dtype).removeprefix("large_")
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_columns(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*[column.to_pylist() for column in table.columns])
    return list(
        zip(
            *sorted(
                rows,
                key=lambda row: _nulls_first_key(row[i] for i in non_float_indices),
            )
        )
    )


def _nulls_first_key(values: Iterable) -> list[tuple]:
    return [(value is not None, value) for value in values]
