"""Product recommendations from review scores. An order's score is the rating for the product on its first line item."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.concurrency import map_concurrently
from tillsight.functions.marketplace import category_or_unknown
from tillsight.learning.recommender import Recommender, build_id_mappings
from tillsight.operators.sampling import with_test_flag
from tillsight.operators.statistics import estimate_distinct
from tillsight.plans.master import load_master_orders, with_product_details
from tillsight.plans.uploads import parse_upload_lines
from tillsight.reporting import log, log_summary
from tillsight.sources.catalog import Catalog
from tillsight.sources.files import join_path
from tillsight.sources.literals import create_literal_df
from tillsight.sources.schemas import CATEGORY, CUSTOMER, PRODUCT
from tillsight.sources.text_files import write_csv, write_json
from tillsight.sources.versions import get_latest_version_path, publish_version
from tillsight.sources.workspace import (
    checkpoint_df,
    resolve_output_folder,
    materialize,
)

MODEL_FOLDER = "models/recommender"
RECOMMENDATIONS_FOLDER = "product_recommendations"
CARDS_FILE = "recommendation_cards.csv"
DICTIONARY_FILES = {
    "customer": "als_customer_labels.json",
    "product": "als_product_labels.json",
}
DICTIONARY_SCHEMA = "original_id string, id_index bigint, rating_count bigint"

NUM_SELECTABLE_CUSTOMERS = 100
CARD_COUNTS = range(5, 21)
MAX_RATING = 5
# Minimum percentage score for each band. Lower scores fall into the "low" band.
BAND_THRESHOLDS = {"high": 80, "medium": 65}
_FULL_PRECISION_DECIMALS = 12


def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer, product and rating for every order with a valid review score and a product."""
    orders = load_master_orders(
        spark, data_dir, "order_id", CUSTOMER, PRODUCT, "review_score"
    )
    rated_orders = orders.filter(
        (F.col("review_score") > 0) & F.col(PRODUCT).isNotNull()
    )
    return rated_orders.withColumnRenamed("review_score", "rating")


def export_dictionaries(
    ratings: DataFrame,
    output_folder: str,
    kinds: Sequence[str] = tuple(DICTIONARY_FILES),
) -> DataFrame:
    """Build the customer and product ID-to-index mappings, write those in ``kinds`` as JSON, and return both."""
    id_mappings = checkpoint_df(build_id_mappings(ratings))

    def write_mapping(kind: str) -> None:
        write_json(
            id_mappings.filter(F.col("kind") == kind).drop("kind"),
            join_path(output_folder, DICTIONARY_FILES[kind]),
        )

    map_concurrently(ratings.sparkSession, write_mapping, kinds)
    log_summary("Distinct ids", id_mappings.groupBy("kind").count())
    return id_mappings


def rating_id_dictionaries(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Map the ratings' customer and product IDs to contiguous indices by descending rating count and export as JSON."""
    output_folder = resolve_output_folder(spark, output_dir, *DICTIONARY_FILES.values())
    return export_dictionaries(product_ratings(spark, data_dir), output_folder)


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of order customer IDs, customers with ratings and rated products using sketches."""
    customer_ids = Catalog(spark, data_dir)["shop_orders"].select(
        F.col("customer_id").alias("order_customers")
    )
    rating_pairs = (
        product_ratings(spark, data_dir)
        .select(CUSTOMER, PRODUCT)
        .toDF("rating_customers", "rated_products")
    )
    order_estimates, rating_estimates = (
        estimate_distinct(df, df.columns, name="measure")
        for df in (customer_ids, rating_pairs)
    )
    return order_estimates.unionByName(rating_estimates)


def rating_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the recommender on 80% of the ratings and compute RMSE on the held-out ratings it can predict."""
    ratings = materialize(with_test_flag(product_ratings(spark, data_dir), "order_id"))
    model = Recommender.fit(ratings.filter(~F.col("is_test")))
    predictions = checkpoint_df(
        model.predict(ratings).select("order_id", "rating", "is_test", "predicted")
    )
    error = F.col("rating") - F.col("predicted")
    test_rmse = (
        predictions.filter("is_test").agg(F.sqrt(F.avg(error * error))).first()[0]
    )
    return predictions.withColumn("test_rmse", F.lit(test_rmse).cast("double"))


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Fit and save the recommender, then write the top products for each customer with ratings, using original IDs."""
    output_folder = resolve_output_folder(spark, output_dir)
    model = _get_recommender(spark, data_dir)
    product_count, rating_count = model.products.agg(
        F.count("*"), F.zeroifnull(F.sum("rating_count"))
    ).first()
    log.info(
        "Ratings: %d; customers: %d; products: %d",
        rating_count,
        model.customers.count(),
        product_count,
    )
    model.save(join_path(output_folder, MODEL_FOLDER))

    recommendations = model.top_products(count)
    path = join_path(output_folder, RECOMMENDATIONS_FOLDER)
    publish_version(spark, path, recommendations.write.parquet)
    return spark.read.schema(recommendations.schema).parquet(
        get_latest_version_path(spark, path)
    )


def product_audiences(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Return the top ``count`` customers for every rated product, using a saved or newly fitted recommender."""
    return _get_recommender(spark, data_dir, model_dir).top_customers(count)


def recommendation_cards(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    customers: Sequence[str] | None = None,
    count: int = 10,
) -> DataFrame:
    """Write the top ``count`` products, with category and percentage score, for each of ``customers``.

    Defaults to the 100 customers with the most ratings. Customers without ratings get no cards, and
    their count is logged as a warning.
    """
    _require_list_length(count)
    output_folder = resolve_output_folder(spark, output_dir, CARDS_FILE)
    model = _get_recommender(spark, data_dir, model_dir)
    if customers is None:
        customer_ids = model.customers.filter(
            F.col("id_index") < NUM_SELECTABLE_CUSTOMERS
        ).select(CUSTOMER)
    else:
        customer_ids = create_literal_df(
            spark, [[customer] for customer in customers], f"{CUSTOMER} string"
        )
        customer_ids = _with_known_flag(customer_ids, model).select(CUSTOMER)
    recommendations = materialize(
        model.top_products(count, customer_ids, _FULL_PRECISION_DECIMALS)
    )

    score_pct = F.round(F.col("score") / MAX_RATING * 100, 1)
    band = F.coalesce(
        *[
            F.when(score_pct >= threshold, name)
            for name, threshold in BAND_THRESHOLDS.items()
        ],
        F.lit("low"),
    )
    cards = checkpoint_df(
        with_product_details(
            recommendations, Catalog(spark, data_dir), spread_by=CUSTOMER
        ).select(
            CUSTOMER,
            "rank",
            PRODUCT,
            category_or_unknown(CATEGORY).alias("category"),
            F.round("score", 3).alias("predicted_rating"),
            score_pct.alias("score_pct"),
            band.alias("band"),
        )
    )
    write_csv(cards, join_path(output_folder, CARDS_FILE))
    return cards


def answer_recommendation_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    customers: Sequence[str] | None = None,
    count: int = 10,
) -> DataFrame:
    """Return recommendations from a saved model for each requested customer ID, flagging unknown IDs.

    Defaults to all shop customers and all customers in valid upload rows. If ``model_dir`` is not set, a model is
    fitted and saved first. Unknown IDs get empty arrays, with no fallback recommendations.
    """
    _require_list_length(count)
    if model_dir is None:
        model_dir = join_path(resolve_output_folder(spark, output_dir), MODEL_FOLDER)
        _get_recommender(spark, data_dir).save(model_dir)
    model = Recommender.load(spark, model_dir)
    if customers is None:
        catalog = Catalog(spark, data_dir)
        uploaded_ids = parse_upload_lines(catalog["segment_uploads"]).select(CUSTOMER)
        customer_ids = catalog["shop_customers"].select(CUSTOMER).union(uploaded_ids)
    else:
        customer_ids = create_literal_df(
            spark, [[customer] for customer in customers], f"{CUSTOMER} string"
        )
    requests = _with_known_flag(customer_ids, model)

    entries = F.sort_array(F.collect_list(F.struct("rank", PRODUCT, "score")))
    recommendations = (
        model.top_products(count, requests.select(CUSTOMER))
        .groupBy(CUSTOMER)
        .agg(entries.alias("entries"))
    )
    return requests.join(recommendations, CUSTOMER, "left").select(
        CUSTOMER,
        "known",
        F.coalesce(f"entries.{PRODUCT}", F.array()).alias("product_ids"),
        F.coalesce("entries.score", F.array()).alias("scores"),
    )


def _require_list_length(count: int) -> None:
    if count not in CARD_COUNTS:
        raise ValueError(
            f"a list has {CARD_COUNTS[0]} to {CARD_COUNTS[-1]} products, not {count}"
        )


def _with_known_flag(customer_ids: DataFrame, model: Recommender) -> DataFrame:
    """Return the distinct, non-null customer IDs with a ``known`` flag, and warn if any are not in the model."""
    known_ids = model.customers.select(CUSTOMER, F.lit(True).alias("known"))
    requests = materialize(
        customer_ids.dropna()
        .distinct()
        .join(known_ids, CUSTOMER, "left")
        .fillna({"known": False})
    )
    total_count, unknown_count = requests.agg(
        F.count("*"), F.count_if(~F.col("known"))
    ).first()
    if unknown_count:
        log.warning(
            "%d of %d requested customers have no ratings and get no products",
            unknown_count,
            total_count,
        )
    return requests


def _get_recommender(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> Recommender:
    if model_dir is not None:
        return Recommender.load(spark, model_dir)
    return Recommender.fit(materialize(product_ratings(spark, data_dir)))
