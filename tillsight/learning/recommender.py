"""An ALS recommender for ratings with columns ``order_id``, ``customer_unique_id``, ``product_id`` and ``rating``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.concurrency import map_concurrently, run_concurrently
from tillsight.functions.numeric import dot_product
from tillsight.learning.factorization import AlsSettings, factorize
from tillsight.operators.inner_product import top_inner_products
from tillsight.operators.joins import lookup
from tillsight.operators.ranking import with_index
from tillsight.operators.statistics import stack
from tillsight.reporting import log
from tillsight.sources.files import join_path
from tillsight.sources.schemas import CUSTOMER, PRODUCT
from tillsight.sources.versions import get_latest_version_path, publish_version
from tillsight.sources.workspace import materialize

ID_COLUMNS = {"customer": CUSTOMER, "product": PRODUCT}
SCORE_DECIMALS = 4


def build_id_mappings(ratings_df: DataFrame) -> DataFrame:
    """Index customers and products separately from 0 by descending rating count, breaking ties by ascending id."""
    ids_df = stack(
        ratings_df,
        {kind: F.col(id_col) for kind, id_col in ID_COLUMNS.items()},
        "kind",
        "original_id",
    )
    counts_df = ids_df.groupBy("kind", "original_id").agg(
        F.count("*").alias("rating_count")
    )
    indexed_df = with_index(
        counts_df, [F.desc("rating_count"), "original_id"], ["kind"]
    )
    return indexed_df.select(
        "kind", "original_id", F.col("index").alias("id_index"), "rating_count"
    )


@dataclass(frozen=True)
class Recommender:
    """Customer and product factor tables, each with the original id, ``id_index``, ``rating_count`` and ``factors``.

    Storing ids with their factors ensures that they are never decoded with the id mapping from a different fit.
    """

    customers: DataFrame
    products: DataFrame

    @classmethod
    def fit(
        cls, ratings_df: DataFrame, settings: AlsSettings = AlsSettings()
    ) -> "Recommender":
        """Fit on ``ratings_df``, which is read several times. Customer-product pairs are not deduplicated."""
        id_mappings_df = materialize(build_id_mappings(ratings_df))
        customers_df, products_df = (
            id_mappings_df.filter(F.col("kind") == kind)
            .drop("kind")
            .withColumnRenamed("original_id", id_col)
            for kind, id_col in ID_COLUMNS.items()
        )
        indexed_df = ratings_df.select(
            CUSTOMER, PRODUCT, "rating", F.hash("order_id").alias("spread")
        )
        for ids_df in (
            customers_df.toDF(CUSTOMER, "user", "user_count"),
            products_df.toDF(PRODUCT, "item", "item_count"),
        ):
            indexed_df = lookup(
                indexed_df,
                ids_df,
                ids_df.columns[0],
                spread_by="spread",
                keys_like=ratings_df,
            )
        factor_dfs = factorize(
            materialize(indexed_df.drop("spread", CUSTOMER, PRODUCT)), settings
        )

        def join_factors(ids_and_factors: tuple[DataFrame, DataFrame]) -> DataFrame:
            ids_df, factors_df = ids_and_factors
            return materialize(
                ids_df.join(factors_df.toDF("id_index", "factors"), "id_index")
            )

        return cls(
            *map_concurrently(
                ratings_df.sparkSession,
                join_factors,
                zip((customers_df, products_df), factor_dfs),
            )
        )

    def predict(self, pairs_df: DataFrame, key: str = "order_id") -> DataFrame:
        """Add the ``predicted`` rating to rows with a unique ``key``; null for an unknown customer or product."""
        joined_df = pairs_df
        for id_col, entity_df in ((CUSTOMER, self.customers), (PRODUCT, self.products)):
            factors_df = entity_df.select(
                id_col, F.col("factors").alias(f"{id_col}_factors")
            )
            joined_df = lookup(
                joined_df, factors_df, id_col, spread_by=key, keys_like=pairs_df
            )
        predicted_rating = dot_product(
            F.col(f"{CUSTOMER}_factors"), F.col(f"{PRODUCT}_factors")
        )
        return joined_df.select(*pairs_df.columns, predicted_rating.alias("predicted"))

    def top_products(
        self,
        n: int,
        customers_df: DataFrame | None = None,
        decimals: int = SCORE_DECIMALS,
    ) -> DataFrame:
        """Return the top ``n`` products for each known customer, optionally limited to those in ``customers_df``."""
        query_df = (
            self.customers
            if customers_df is None
            else self.customers.join(customers_df, CUSTOMER, "left_semi")
        )
        return top_inner_products(
            query_df, CUSTOMER, self.products, PRODUCT, n, decimals
        )

    def top_customers(self, n: int) -> DataFrame:
        """Return the top ``n`` customers by predicted rating for each known product."""
        return top_inner_products(
            self.products, PRODUCT, self.customers, CUSTOMER, n, SCORE_DECIMALS
        )

    def save(self, folder: str) -> None:
        """Save a new version in ``folder``, which becomes the one that :meth:`load` returns."""
        spark = self.customers.sparkSession

        def write_version(path: str) -> None:
            run_concurrently(
                spark,
                lambda: self.customers.write.parquet(join_path(path, "customers")),
                lambda: self.products.write.parquet(join_path(path, "products")),
            )

        publish_version(spark, folder, write_version)
        log.info("Saved %s", folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Recommender":
        """Load the latest version saved in ``folder``."""
        path = get_latest_version_path(spark, folder)
        return cls(
            spark.read.parquet(join_path(path, "customers")),
            spark.read.parquet(join_path(path, "products")),
        )
