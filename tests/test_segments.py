"""Tests for customer segmentation: brute-force quality checks, model persistence and degenerate inputs."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import odd_marketplace
from tests.support import Results, pairwise_silhouette, query, collect_sorted_rows
from tillsight.learning.clustering import VARIANCE_FLOOR, fit_bisecting, fit_kmeans
from tillsight.operators.segment_quality import MAX_SEGMENTS, compute_segment_moments
from tillsight.plans import segments
from tillsight.plans.customers import (
    RFM_COLUMNS,
    ScaledCustomers,
    rfm_principal_components,
    load_scaled_customers,
)
from tillsight.plans.customers_sql import CUSTOMER_RFM
from tillsight.plans.segment_views import profile_segments, score_segmentation
from tillsight.plans.uploads import INVALID_LINES_FILE, uploaded_customer_segments
from tillsight.sources.schemas import CUSTOMER

SEGMENTATION_JOBS = {
    "kmeans": segments.customer_segmentation,
    "bisecting": segments.segment_bisecting,
    "gaussian_mixture": segments.segment_gaussian_mixture,
}


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("segments")


@pytest.fixture(scope="module")
def results(spark, sample_dir, output_dir):
    jobs = {
        "comparison": segments.segment_model_comparison,
        "projection": segments.segment_model_projection,
        **SEGMENTATION_JOBS,
        "kmeans": partial(segments.customer_segmentation, output_dir=output_dir),
        "sweep": segments.segment_count_sweep,
        "uploads": uploaded_customer_segments,
        "components": rfm_principal_components,
    }
    return Results(
        {name: partial(job, spark, sample_dir) for name, job in jobs.items()}
    )


@pytest.fixture(scope="module")
def customers(sample_dir):
    return query(sample_dir, CUSTOMER_RFM).to_pandas()


def standardise(df, reference_df=None):
    reference_features = (df if reference_df is None else reference_df)[
        list(RFM_COLUMNS)
    ]
    return (
        ((df[list(RFM_COLUMNS)] - reference_features.mean()) / reference_features.std())
        .fillna(0)
        .to_numpy()
    )


def assigned_cluster_means(points, labels):
    return pd.DataFrame(points).groupby(np.asarray(labels)).transform("mean").to_numpy()


def nearest_centre_indices(points, centres):
    return ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)


@pytest.mark.slow
@pytest.mark.parametrize(
    ("model", "min_segments", "nearest_own_mean", "unexplained"),
    [
        ("kmeans", 2, 0.99, 0.8),
        ("bisecting", 4, 0.8, 0.5),
        ("gaussian_mixture", 2, 0.0, 0.85),
    ],
)
def test_segments_are_compact(
    results, customers, model, min_segments, nearest_own_mean, unexplained
):
    assignments = results[model]
    assert sorted(assignments[CUSTOMER]) == sorted(customers[CUSTOMER])
    points = standardise(assignments)
    segment_ids = np.unique(assignments.segment)
    means = np.array(
        [points[assignments.segment == segment].mean(axis=0) for segment in segment_ids]
    )
    assert len(segment_ids) >= min_segments
    assert (
        segment_ids[nearest_centre_indices(points, means)] == assignments.segment
    ).mean() >= nearest_own_mean
    assert (
        (points - assigned_cluster_means(points, assignments.segment)) ** 2
    ).sum() <= unexplained * (points**2).sum()


@pytest.mark.slow
def test_segmentation_selects_k_with_best_silhouette(results):
    sweep = results["sweep"].set_index("k")
    assignments = results["kmeans"]
    assert list(sweep.index) == list(range(2, 9))
    assert (sweep.wssse < 2.4 * sweep.customers).all() and sweep.wssse[8] < sweep.wssse[
        2
    ] / 2
    assert list(sweep.index[sweep.is_best]) == [sweep.silhouette.idxmax()]
    assert sorted(assignments.segment.unique()) == list(
        range(sweep.silhouette.idxmax())
    )
    silhouette = pairwise_silhouette(
        standardise(assignments), assignments.segment.to_numpy()
    )
    assert 0.55 <= silhouette == pytest.approx(sweep.silhouette.max())


@pytest.mark.slow
def test_saved_model_and_csv_match_returned_segments(
    spark, results, customers, output_dir
):
    expected = sorted(zip(results["kmeans"][CUSTOMER], results["kmeans"].segment))
    model = segments.SegmentModel.load(spark, str(output_dir / segments.MODEL_FOLDER))
    assert (
        collect_sorted_rows(
            model.assign(spark.createDataFrame(customers)).select(CUSTOMER, "segment")
        )
        == expected
    )
    exported_df = spark.read.csv(
        str(output_dir / segments.SEGMENTS_FILE), header=True, inferSchema=True
    )
    assert collect_sorted_rows(exported_df.select(CUSTOMER, "segment")) == expected


@pytest.mark.slow
def test_memberships_are_probabilities_and_segment_is_argmax(results):
    memberships = np.stack(results["gaussian_mixture"].memberships)
    assert memberships.shape[1] == 4 and (memberships >= 0).all()
    np.testing.assert_allclose(memberships.sum(axis=1), 1)
    assert (memberships.argmax(axis=1) == results["gaussian_mixture"].segment).all()


@pytest.mark.slow
def test_gaussian_mixture_is_stable_after_extra_em_step_on_exact_features(results):
    assignments = results["gaussian_mixture"]
    assert (assignments.frequency == 1).mean() > 0.5
    points = standardise(assignments)
    memberships = np.stack(assignments.memberships)
    log_densities = []
    for weights in memberships.T:
        variances, axes = np.linalg.eigh(np.cov(points.T, aweights=weights, bias=True))
        variances = np.maximum(variances, VARIANCE_FLOOR)
        mahalanobis_sq = (
            ((points - np.average(points, 0, weights)) @ axes) ** 2 / variances
        ).sum(axis=1)
        log_densities.append(
            np.log(weights.mean()) - (np.log(variances).sum() + mahalanobis_sq) / 2
        )
    membership_deltas = np.abs(
        np.exp(log_densities - np.logaddexp.reduce(log_densities)).T - memberships
    )
    assert membership_deltas.max() < 0.02 and membership_deltas.mean() < 0.001


@pytest.mark.slow
def test_reports_sweep_metrics_and_segment_profiles(results):
    for row in results["sweep"].itertuples():
        assert (
            f"k={row.k}, customers={row.customers}, wssse={row.wssse:.4f}, silhouette="
            in results.reports
        )
    for (model, segment), size in (
        results["projection"].groupby(["model", "segment"]).size().items()
    ):
        assert (
            f"model={model}, segment={segment}, customers={size}, recency="
            in results.reports
        )
    assert (
        f"strategy=win_back, customers={(results['kmeans'].segment == 0).sum()},"
        in results.reports
    )


@pytest.mark.slow
def test_comparison_metrics_match_projection_assignments(results, customers):
    comparison = results["comparison"].set_index("model")
    assert sorted(comparison.index) == sorted(SEGMENTATION_JOBS)
    for model, assignments in results["projection"].merge(customers).groupby("model"):
        points = standardise(assignments)
        row = comparison.loc[model]
        assert (row.customers, row.segments) == (
            len(customers),
            assignments.segment.nunique(),
        )
        assert row.silhouette == pytest.approx(
            pairwise_silhouette(points, assignments.segment.to_numpy())
        )
        reference_wssse = (
            (points - assigned_cluster_means(points, assignments.segment)) ** 2
        ).sum()
        if model == "gaussian_mixture":
            assert row.wssse >= reference_wssse
        else:
            assert row.segments == row.k
            assert 2.4 * row.customers > row.wssse == pytest.approx(reference_wssse)


@pytest.mark.slow
def test_principal_components_match_svd(results, customers):
    projected_df = results["components"].merge(customers)
    points = standardise(projected_df)
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in np.linalg.svd(points, full_matrices=False).Vh[:2]
    ]
    np.testing.assert_allclose(
        projected_df[["pc1", "pc2"]], points @ np.transpose(axes), atol=1e-9
    )


@pytest.mark.slow
def test_uploads_are_assigned_to_nearest_centre_fit_on_marketplace_customers(
    results, customers
):
    assignments = results["uploads"]
    by_segment = assignments.groupby("segment")[
        [f"centre_{name}" for name in RFM_COLUMNS]
    ].first()
    centres = standardise(by_segment.set_axis(RFM_COLUMNS, axis=1), customers)
    assert list(by_segment.index) == [0, 1, 2, 3]
    assert (
        by_segment.centre_monetary.idxmax() == 3
        and by_segment.centre_recency[0] > by_segment.centre_recency[2]
    )
    assert (
        nearest_centre_indices(standardise(assignments, customers), centres)
        == assignments.segment
    ).all()
    points = standardise(customers)
    labels = nearest_centre_indices(points, centres)
    np.testing.assert_allclose(
        centres[labels], assigned_cluster_means(points, labels), atol=0.02
    )


def test_invalid_upload_lines_are_quarantined(spark, odd_dir, tmp_path):
    assignments = uploaded_customer_segments(spark, odd_dir, output_dir=tmp_path)
    assert collect_sorted_rows(
        assignments.select("line_no", CUSTOMER, *RFM_COLUMNS)
    ) == [
        (2, "a", 1, 2, 3.0),
        (3, "a", 1, 2, 3.0),
        (4, "B b", 7, 0, 12.5),
        (5, " ", 999_999_999, 999_999_999, 999_999_999_999.125),
    ]
    invalid_df = spark.read.csv(
        str(tmp_path / INVALID_LINES_FILE), header=True, multiLine=True, escape='"'
    )
    assert invalid_df.count() == len(odd_marketplace.INVALID_UPLOAD_LINES)


@pytest.mark.slow
@pytest.mark.parametrize("folder", ["odd_dir", "one_order_dir"])
def test_segmentation_handles_extreme_outliers_and_single_customer(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    job_results = Results.of(spark, data_dir, SEGMENTATION_JOBS.values())
    for job in SEGMENTATION_JOBS.values():
        assert (
            job_results[job].segment.between(0, 7).sum()
            == query(data_dir, CUSTOMER_RFM).num_rows
        )
    np.testing.assert_allclose(
        job_results[segments.segment_gaussian_mixture].memberships.map(sum), 1
    )


def test_two_distinct_points_produce_only_two_clusters(spark):
    rfm_df = spark.range(50).selectExpr(
        f"id AS {CUSTOMER}", "id % 2 AS recency", "1 AS frequency", "9.9D AS monetary"
    )
    points = ScaledCustomers.of(rfm_df).points
    assert (
        len(fit_bisecting(points, 4).centres) == len(fit_kmeans(points, 4).centres) == 2
    )


def test_refits_best_model_if_not_converged(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(segments, "SWEEP_ITERATIONS", 1)
    scaled = load_scaled_customers(spark, tiny_dir)
    assert segments.Sweep.run(scaled, [3]).best_model(scaled).iterations > 1


def test_rejects_high_cardinality_segment_column(spark):
    with pytest.raises(ValueError, match="an id"):
        compute_segment_moments(spark.range(MAX_SEGMENTS + 1), ["id"], F.col("id"))


def test_segmentation_rejects_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no rows"):
        segments.customer_segmentation(spark, empty_dir)


def test_metrics_and_profile_handle_duplicates_singleton_cluster_and_constant_feature(
    spark,
):
    pandas_df = pd.DataFrame(
        {
            "segment": [0, 0, 0, 1, 1, 2, 2, 5],
            "recency": [1, 9, 30, 50, 50, 50, 50, 400],
        }
    )
    pandas_df = pandas_df.assign(
        frequency=1, monetary=[5.0, 8.0, 2.0, 70.1, 70.1, 70.1, 70.1, 9.0]
    )
    spark_df = spark.createDataFrame(pandas_df)
    points = standardise(pandas_df)
    wssse = ((points - assigned_cluster_means(points, pandas_df.segment)) ** 2).sum()
    silhouette = pairwise_silhouette(points, pandas_df.segment.to_numpy())
    assert tuple(score_segmentation(spark_df).first()) == pytest.approx(
        (8, 4, wssse, silhouette)
    )
    singleton_profile = collect_sorted_rows(profile_segments(spark_df))[-1]
    assert singleton_profile == (
        5,
        "Cluster 5",
        "",
        1,
        12.5,
        400.0,
        None,
        1.0,
        None,
        9.0,
        None,
    )
