"""Registry of jobs that can be run by name, listed in the order of a typical analysis."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillsight.plans import (
    baskets,
    customers,
    dashboard,
    exploration,
    ingestion,
    master,
    master_refresh,
    order_features,
    order_summaries,
    order_value,
    recommendations,
    request_scoring,
    retraining,
    review_text,
    rollups,
    satisfaction,
    satisfaction_search,
    segments,
    uploads,
)
from tillsight.streaming import marketplace

# A job takes a SparkSession, an input directory and keyword options, and returns a DataFrame.
Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    ingestion.load_source_csvs,
    exploration.source_profile,
    exploration.review_score_distribution,
    exploration.payment_type_summary,
    exploration.order_status_counts,
    exploration.top_product_categories,
    exploration.payment_and_score_statistics,
    exploration.dashboard_kpis,
    exploration.monthly_revenue,
    rollups.lines_per_order,
    rollups.payments_per_order,
    rollups.latest_review_per_order,
    rollups.zip_prefix_centroids,
    master.order_master,
    master.order_locations,
    master_refresh.refresh_order_master,
    order_summaries.order_statistics,
    order_summaries.order_quartiles_approx,
    order_summaries.order_correlations,
    order_summaries.label_balance,
    order_summaries.order_value_summary,
    review_text.review_tokens,
    review_text.review_vocabulary,
    review_text.review_tfidf,
    review_text.top_terms_by_label,
    order_features.category_value_index,
    order_features.satisfaction_features,
    order_features.order_value_features,
    order_features.minmax_order_features,
    order_features.chi_square_feature_selection,
    order_features.train_test_split,
    satisfaction.satisfaction_logistic,
    satisfaction.satisfaction_forest,
    satisfaction.satisfaction_naive_bayes,
    satisfaction.satisfaction_linear_svm,
    satisfaction.satisfaction_boosted_trees,
    satisfaction.satisfaction_with_review_text,
    satisfaction.satisfaction_selection_check,
    satisfaction.satisfaction_feature_importance,
    satisfaction.satisfaction_overfit_check,
    satisfaction.satisfaction_model_comparison,
    satisfaction_search.satisfaction_tuning,
    satisfaction_search.tuned_against_baseline,
    satisfaction_search.tune_boosting_cross_validation,
    order_value.order_value_linear,
    order_value.order_value_tree,
    order_value.order_value_forest,
    order_value.order_value_feature_importance,
    order_value.order_value_model_comparison,
    request_scoring.score_satisfaction_requests,
    request_scoring.score_order_value_requests,
    request_scoring.order_value_calibration,
    request_scoring.explain_satisfaction_linear,
    request_scoring.explain_satisfaction_trees,
    retraining.retrain_models,
    customers.customer_rfm,
    customers.rfm_standardized,
    customers.rfm_principal_components,
    segments.segment_count_sweep,
    segments.customer_segmentation,
    segments.segment_bisecting,
    segments.segment_gaussian_mixture,
    segments.segment_model_comparison,
    segments.segment_model_projection,
    uploads.uploaded_customer_validation,
    uploads.uploaded_customer_segments,
    recommendations.product_ratings,
    recommendations.rating_id_dictionaries,
    recommendations.distinct_counts_approx,
    recommendations.rating_model_holdout,
    recommendations.product_recommendations,
    recommendations.product_audiences,
    recommendations.recommendation_cards,
    recommendations.answer_recommendation_requests,
    baskets.customer_baskets,
    baskets.basket_size_histogram,
    baskets.top_basket_categories,
    baskets.frequent_itemsets,
    baskets.top_frequent_itemsets,
    baskets.association_rules_export,
    baskets.association_rule_statistics,
    baskets.top_association_rules,
    baskets.basket_suggestions,
    baskets.dashboard_rule_filter,
    dashboard.dashboard_export,
    dashboard.exported_leaderboard,
    dashboard.best_regressor_residual_report,
    dashboard.exported_segment_report,
    dashboard.exported_value_errors,
    dashboard.exported_residual_histogram,
    dashboard.exported_closest_predictions,
    dashboard.exported_segment_quality,
    dashboard.exported_segment_profile,
    dashboard.exported_segment_boxes,
    dashboard.exported_segment_sample,
    marketplace.follow_stream,
)
