"""Compare each job that has an exact result with its reference SQL query on typical, edge-case and degenerate data."""

import pytest

from tests.support import Results, assert_same_rows, query
from tillsight.plans import (
    baskets,
    baskets_sql,
    customers,
    customers_sql,
    exploration,
    exploration_sql,
    master,
    master_sql,
    order_features,
    order_features_sql,
    order_summaries,
    order_summaries_sql,
    recommendations,
    recommendations_sql,
    review_text,
    review_text_sql,
    rollups,
    rollups_sql,
    uploads,
    uploads_sql,
)

REFERENCE_QUERIES = {
    baskets.basket_suggestions: baskets_sql.BASKET_SUGGESTIONS,
    baskets.dashboard_rule_filter: baskets_sql.FILTERED_RULES,
    baskets.association_rules_export: baskets_sql.ASSOCIATION_RULES,
    baskets.association_rule_statistics: baskets_sql.ASSOCIATION_RULE_STATISTICS,
    baskets.top_association_rules: baskets_sql.TOP_ASSOCIATION_RULES,
    baskets.frequent_itemsets: baskets_sql.FREQUENT_ITEMSETS,
    baskets.top_frequent_itemsets: baskets_sql.TOP_FREQUENT_ITEMSETS,
    baskets.customer_baskets: baskets_sql.CUSTOMER_BASKETS,
    baskets.basket_size_histogram: baskets_sql.BASKET_SIZE_HISTOGRAM,
    baskets.top_basket_categories: baskets_sql.TOP_BASKET_CATEGORIES,
    customers.customer_rfm: customers_sql.CUSTOMER_RFM,
    customers.rfm_standardized: customers_sql.RFM_STANDARDIZED,
    exploration.source_profile: exploration_sql.SOURCE_PROFILE,
    exploration.review_score_distribution: exploration_sql.REVIEW_SCORE_DISTRIBUTION,
    exploration.payment_type_summary: exploration_sql.PAYMENT_TYPE_SUMMARY,
    exploration.order_status_counts: exploration_sql.ORDER_STATUS_COUNTS,
    exploration.top_product_categories: exploration_sql.TOP_PRODUCT_CATEGORIES,
    exploration.payment_and_score_statistics: exploration_sql.PAYMENT_AND_SCORE_STATISTICS,
    exploration.dashboard_kpis: exploration_sql.DASHBOARD_KPIS,
    exploration.monthly_revenue: exploration_sql.MONTHLY_REVENUE,
    master.order_master: master_sql.ORDER_MASTER,
    master.order_locations: master_sql.ORDER_LOCATIONS,
    order_features.category_value_index: order_features_sql.CATEGORY_VALUE_INDEX,
    order_features.satisfaction_features: order_features_sql.SATISFACTION_FEATURES,
    order_features.order_value_features: order_features_sql.ORDER_VALUE_FEATURES,
    order_features.minmax_order_features: order_features_sql.MINMAX_ORDER_FEATURES,
    order_summaries.order_statistics: order_summaries_sql.ORDER_STATISTICS,
    order_summaries.order_correlations: order_summaries_sql.ORDER_CORRELATIONS,
    order_summaries.label_balance: order_summaries_sql.LABEL_BALANCE,
    order_summaries.order_value_summary: order_summaries_sql.ORDER_VALUE_SUMMARY,
    recommendations.product_ratings: recommendations_sql.PRODUCT_RATINGS,
    recommendations.rating_id_dictionaries: recommendations_sql.RATING_ID_DICTIONARIES,
    review_text.review_tokens: review_text_sql.REVIEW_TOKENS,
    review_text.review_vocabulary: review_text_sql.REVIEW_VOCABULARY,
    review_text.review_tfidf: review_text_sql.REVIEW_TFIDF,
    review_text.top_terms_by_label: review_text_sql.TOP_TERMS_BY_LABEL,
    rollups.lines_per_order: rollups_sql.LINES_PER_ORDER,
    rollups.payments_per_order: rollups_sql.PAYMENTS_PER_ORDER,
    rollups.latest_review_per_order: rollups_sql.LATEST_REVIEW_PER_ORDER,
    rollups.zip_prefix_centroids: rollups_sql.ZIP_PREFIX_CENTROIDS,
    uploads.uploaded_customer_validation: uploads_sql.UPLOADED_CUSTOMER_VALIDATION,
}


@pytest.fixture(
    scope="module", params=["sample_dir", "odd_dir", "one_order_dir", "empty_dir"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, spark_without_broadcasts, data_dir):
    # The sample is large enough to detect hot keys, so disable broadcast joins to exercise the large-table code path.
    return Results.of(
        spark_without_broadcasts if data_dir.endswith("sf0.01") else spark,
        data_dir,
        REFERENCE_QUERIES,
    )


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_sql(job, results, data_dir):
    assert_same_rows(results.table(job), query(data_dir, REFERENCE_QUERIES[job]))
