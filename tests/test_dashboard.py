"""End-to-end tests for the dashboard export: resuming after a failed step and reading it from the dashboard pages."""

from datetime import date
from unittest.mock import patch

import numpy as np
import pytest

from tests.support import query
from tillsight.plans import (
    baskets,
    dashboard,
    order_value,
    recommendations,
    satisfaction,
)
from tillsight.plans.baskets_sql import ASSOCIATION_RULES
from tillsight.plans.customers_sql import CUSTOMER_RFM
from tillsight.plans.recommendations_sql import RATING_ID_DICTIONARIES

pytestmark = pytest.mark.slow


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("dashboard")


@pytest.fixture(scope="module")
def stopped_run(spark, tiny_dir, export_dir):
    """Run an export that fails at the rule mining step; return the missing files and the mtimes of existing ones."""
    with patch.object(
        baskets, "write_csv", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        dashboard.dashboard_export(spark, tiny_dir, output_dir=export_dir)
    return dashboard.find_missing_files(spark, export_dir), get_file_mtimes(export_dir)


@pytest.fixture(scope="module", autouse=True)
def record_counts(spark, tiny_dir, export_dir, stopped_run):
    return dict(
        dashboard.dashboard_export(spark, tiny_dir, output_dir=export_dir).collect()
    )


def test_restart_builds_only_missing_files(export_dir, stopped_run):
    missing_files, mtimes_before = stopped_run
    assert missing_files == [baskets.RULES_FILE]
    changed_files = dict(get_file_mtimes(export_dir).items() - mtimes_before.items())
    assert {path.parent.name for path in changed_files} == {baskets.RULES_FILE}


def test_restart_rejects_changed_inputs(spark, tiny_dir, odd_dir, export_dir):
    with pytest.raises(ValueError, match="the sources changed"):
        dashboard.dashboard_export(spark, odd_dir, output_dir=export_dir)
    with pytest.raises(ValueError, match="the reference date changed"):
        dashboard.dashboard_export(
            spark, tiny_dir, output_dir=export_dir, reference_date=date(2019, 1, 1)
        )


def test_error_lists_missing_output_files(spark, tiny_dir):
    with patch.object(dashboard, "_build"), pytest.raises(
        FileNotFoundError, match=", ".join(dashboard.FILE_SCHEMAS)
    ):
        dashboard.dashboard_export(spark, tiny_dir)


def test_all_six_files_contain_each_record_exactly_once(
    spark, tiny_dir, export_dir, record_counts
):
    ids_by_kind = query(tiny_dir, RATING_ID_DICTIONARIES).to_pandas().groupby("kind")
    assert record_counts == {
        "clf_results.csv": 7,
        "reg_results.csv": 3,
        "rfm_clusters.csv": query(tiny_dir, CUSTOMER_RFM).num_rows,
        "association_rules.csv": query(tiny_dir, ASSOCIATION_RULES).num_rows,
        "als_customer_labels.json": ids_by_kind.size()["customer"],
        "als_product_labels.json": ids_by_kind.size()["product"],
    }
    assert (
        dict(
            dashboard.dashboard_export(spark, tiny_dir, output_dir=export_dir).collect()
        )
        == record_counts
    )
    for kind, expected in ids_by_kind:
        exported_df = dashboard.read_export(
            spark, export_dir, recommendations.DICTIONARY_FILES[kind]
        )
        index_by_id = dict(exported_df.select("original_id", "id_index").collect())
        assert index_by_id == dict(zip(expected.original_id, expected.id_index))


def test_leaderboard_ranks_measured_metrics(spark, export_dir):
    leaderboard = dashboard.exported_leaderboard(
        spark, "unused", export_dir=export_dir
    ).toPandas()
    assert len(leaderboard) == 7 * 6 + 3 * 4
    assert (leaderboard.query("metric != 'r2'").score > 0).all()
    for (_, metric), scores in leaderboard.groupby(["task", "metric"]):
        best_score = (
            scores.score.min()
            if metric in ("rmse", "mae", "train_time")
            else scores.score.max()
        )
        assert list(scores.score[scores.is_best]) == [pytest.approx(best_score)]


def test_leaderboard_excludes_null_metrics_and_zero_auc(spark, tmp_path):
    classifier_lines = [
        "model,accuracy,precision,recall,f1,auc,train_time",
        "b,,,,,0.7,2",
        "a,,,,,0.7,3",
        "c,,,,,0,1",
    ]
    (tmp_path / satisfaction.RESULTS_FILE).write_text("\n".join(classifier_lines))
    (tmp_path / order_value.RESULTS_FILE).write_text("model,rmse,mae,r2,train_time")
    leaderboard = (
        dashboard.exported_leaderboard(spark, "unused", export_dir=tmp_path)
        .toPandas()
        .sort_values("rank")
    )
    assert leaderboard.groupby("metric").model.sum().to_dict() == {
        "auc": "ab",
        "train_time": "cba",
    }


def test_residual_report_has_histogram_and_summary_for_best_regressor(
    spark, tiny_dir, export_dir, tmp_path
):
    report = (
        dashboard.best_regressor_residual_report(spark, tiny_dir, output_dir=tmp_path)
        .orderBy("bin")
        .toPandas()
    )
    residuals = (
        spark.read.parquet(str(tmp_path / order_value.BEST_PREDICTIONS_FOLDER / "*"))
        .toPandas()
        .residual
    )
    assert list(report.order_count) == list(
        np.histogram(residuals.clip(-500, 500), 80, (-500, 500))[0]
    )
    (summary,) = report.loc[:, "model":].drop_duplicates().itertuples()
    best = (
        dashboard.read_export(spark, export_dir, order_value.RESULTS_FILE)
        .orderBy("r2")
        .collect()[-1]
    )
    assert (summary.model, summary.rmse, summary.r2) == pytest.approx(
        (best.model, best.rmse, best.r2)
    )
    assert (summary.test_rows, summary.residual_stddev) == pytest.approx(
        (len(residuals), residuals.std())
    )
    closest = spark.read.csv(
        str(tmp_path / dashboard.CLOSEST_PREDICTIONS_FILE),
        header=True,
        inferSchema=True,
    ).toPandas()
    assert sorted(closest.abs_error) == pytest.approx(sorted(residuals.abs())[:20])


@pytest.mark.parametrize("from_export", [True, False])
def test_segment_report_statistics_match_exported_customers(
    spark, tiny_dir, export_dir, tmp_path, from_export
):
    segments_file = str(export_dir / dashboard.SEGMENTS_FILE) if from_export else None
    report_df = dashboard.exported_segment_report(
        spark, tiny_dir, segments_file=segments_file, output_dir=tmp_path, chosen=[0]
    )
    customers = dashboard.read_export(
        spark, export_dir, dashboard.SEGMENTS_FILE
    ).toPandas()
    rows = report_df.collect()
    assert len(rows) == 3 * customers.prediction.nunique()
    for row in rows:
        values = customers[customers.prediction == row.segment][row.metric.capitalize()]
        count, *statistics = values.describe()
        assert row[4:] == pytest.approx(
            (count, 100 * count / len(customers), *statistics)
        )
    sample_df = spark.read.csv(str(tmp_path / dashboard.SAMPLE_FILE), header=True)
    assert sample_df.count() == (customers.prediction == 0).sum()


def test_error_views_match_best_exported_regressor(spark, export_dir):
    errors = dashboard.exported_value_errors(spark, export_dir).first()
    regressors = dashboard.read_export(
        spark, export_dir, order_value.RESULTS_FILE
    ).toPandas()
    assert errors.r2 == pytest.approx(regressors.r2.max())
    assert (
        dashboard.exported_residual_histogram(spark, export_dir)
        .toPandas()
        .order_count.sum()
        == errors.order_count
    )
    closest = dashboard.exported_closest_predictions(
        spark, export_dir, count=errors.order_count
    ).toPandas()
    assert closest.sort_values("rank").abs_error.is_monotonic_increasing
    assert closest.abs_error.mean() == pytest.approx(errors.mae)


def test_segment_pages_cover_all_exported_customers(spark, export_dir, record_counts):
    profile = dashboard.exported_segment_profile(spark, export_dir).toPandas()
    assert profile.customers.sum() == record_counts[dashboard.SEGMENTS_FILE]
    assert dashboard.exported_segment_boxes(spark, export_dir).count() == 3 * len(
        profile
    )
    quality = dashboard.exported_segment_quality(spark, export_dir).first()
    assert (quality.customers, quality.segments) == (
        profile.customers.sum(),
        len(profile),
    )
    largest_segment = int(profile.segment[profile.customers.idxmax()])
    sample_df = dashboard.exported_segment_sample(
        spark, export_dir, chosen=[largest_segment], size=5
    )
    assert [row.segment for row in sample_df.collect()] == [largest_segment] * 5
