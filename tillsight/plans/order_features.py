"""Order feature definitions, and jobs for encoding, scaling, feature selection and train/test splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.draws import SEED
from tillsight.functions.marketplace import category_or_unknown
from tillsight.operators.chi_square import chi_square_tests, select_most_significant
from tillsight.operators.features import (
    FeatureSet,
    compute_feature_statistics,
    scale_features,
)
from tillsight.operators.ranking import with_index
from tillsight.operators.sampling import TEST_FRACTION, with_test_flag
from tillsight.operators.scaling import min_max_scale
from tillsight.operators.statistics import with_label_distribution, stack
from tillsight.plans.master import load_master_orders
from tillsight.reporting import log_summary
from tillsight.sources.literals import create_literal_df
from tillsight.sources.schemas import CATEGORY
from tillsight.sources.workspace import checkpoint_df, materialize

CATEGORICAL_COLUMNS = (
    CATEGORY,
    "payment_type",
    "customer_state",
    "seller_state",
    "purchase_month",
)

SATISFACTION_FEATURES = FeatureSet(
    numbers=(
        "total_price",
        "total_freight",
        "item_count",
        "payment_value",
        "payment_installments",
        "product_weight_g",
        "product_photos_qty",
        "purchase_year",
        "purchase_dow",
        "product_name_lenght",
        "product_description_lenght",
    ),
    categories=CATEGORICAL_COLUMNS,
)
NUM_SELECTED_FEATURES = 40

# Price plus freight nearly equals the payment value, so exclude monetary columns to avoid target leakage.
AMOUNT_COLUMNS = ("total_price", "total_freight", "payment_value")
ORDER_VALUE_FEATURES = FeatureSet(
    numbers=(
        *(name for name in SATISFACTION_FEATURES.numbers if name not in AMOUNT_COLUMNS),
        "delivery_days",
    ),
    categories=CATEGORICAL_COLUMNS,
)


def with_value_label(orders: DataFrame) -> DataFrame:
    """Filter to orders with a positive payment value and use that value as the ``label``."""
    return (
        orders.filter(F.col("payment_value") > 0)
        .withColumn("label", F.col("payment_value"))
        .drop("payment_value")
    )


def load_orders_with_value_label(
    spark: SparkSession, data_dir: str, features: FeatureSet = ORDER_VALUE_FEATURES
) -> DataFrame:
    """Load the ID, feature columns and ``label`` of the master orders eligible for order value regression."""
    return with_value_label(
        load_master_orders(
            spark, data_dir, "order_id", "payment_value", *features.columns
        )
    )


def report_label_balance(split_df: DataFrame) -> None:
    """Log the label counts, percentages and class imbalance of the training and test sets."""
    counts = split_df.groupBy("is_test", "label").count()
    log_summary(
        "Labels of training and test rows",
        with_label_distribution(counts, "count", ["is_test"]).drop("count"),
    )


def satisfaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's non-zero satisfaction features by name, scaled to unit standard deviation."""
    orders = load_master_orders(
        spark, data_dir, "order_id", *SATISFACTION_FEATURES.columns
    )
    return _build_scaled_features(orders, SATISFACTION_FEATURES)


def order_value_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid order's non-zero order value features by name, scaled to unit standard deviation."""
    return _build_scaled_features(
        load_orders_with_value_label(spark, data_dir), ORDER_VALUE_FEATURES
    )


def category_value_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each categorical column's values by descending frequency, with a final null entry for unseen values."""
    orders = load_master_orders(spark, data_dir, *CATEGORICAL_COLUMNS)
    values = stack(
        orders,
        {name: category_or_unknown(name) for name in CATEGORICAL_COLUMNS},
        "column_name",
        "category_value",
    )
    value_counts = values.groupBy("column_name", "category_value").agg(
        F.count("*").alias("order_count")
    )
    placeholder_rows = [(name, None, 0) for name in CATEGORICAL_COLUMNS]
    unseen = create_literal_df(
        spark,
        placeholder_rows,
        "column_name string, category_value string, order_count bigint",
    )
    indexed = with_index(
        value_counts.unionByName(unseen),
        [F.desc("order_count"), "category_value"],
        ["column_name"],
    )
    value_index = F.col("index").cast("int").alias("value_index")
    return indexed.select("column_name", value_index, "category_value", "order_count")


def minmax_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the eleven numeric order features to [0, 1], for models that require non-negative input."""
    orders = load_master_orders(
        spark, data_dir, "order_id", *SATISFACTION_FEATURES.numbers
    ).fillna(0)
    return min_max_scale(checkpoint_df(orders), SATISFACTION_FEATURES.numbers)


def chi_square_feature_selection(
    spark: SparkSession, data_dir: str, *, count: int = NUM_SELECTED_FEATURES
) -> DataFrame:
    """Select the features most associated with satisfaction by a chi-square test."""
    orders = checkpoint_df(
        load_master_orders(spark, data_dir, "label", *SATISFACTION_FEATURES.columns)
    )
    return select_most_significant(
        chi_square_tests(orders, SATISFACTION_FEATURES), count
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED
) -> DataFrame:
    """Randomly split the orders into training and test sets. The defaults reproduce the split used by the models."""
    orders = load_master_orders(spark, data_dir, "order_id", "label")
    split_df = checkpoint_df(with_test_flag(orders, "order_id", test_share, seed))
    report_label_balance(split_df)
    return split_df


def _build_scaled_features(orders: DataFrame, features: FeatureSet) -> DataFrame:
    df = checkpoint_df(orders)
    return scale_features(
        df,
        "order_id",
        features,
        materialize(compute_feature_statistics(df, features, df.count())),
    )
