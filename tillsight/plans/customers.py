"""Customer recency, frequency and monetary value (RFM) features."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.money import money_sum
from tillsight.learning.clustering import Points
from tillsight.operators.principal_components import with_principal_components
from tillsight.operators.scaling import Standardizer
from tillsight.operators.statistics import describe
from tillsight.plans.master import load_master_orders
from tillsight.reporting import log_summary
from tillsight.sources.schemas import CUSTOMER
from tillsight.sources.workspace import checkpoint_df

RFM_COLUMNS = ("recency", "frequency", "monetary")
PURCHASE_COLUMNS = (CUSTOMER, "purchase_date", "payment_value")
# As-of date for recency: the day after the last purchase in the source exports.
REFERENCE_DATE = date(2018, 10, 17)


@dataclass(frozen=True)
class ScaledCustomers:
    """Checkpointed customers with their RFM features, both raw and standardised by ``scaling``."""

    rows: DataFrame
    scaling: Standardizer

    @classmethod
    def of(cls, customers: DataFrame) -> "ScaledCustomers":
        """Standardise the RFM features using means and standard deviations fitted on ``customers``."""
        rfm_df = checkpoint_df(customers)
        scaler = Standardizer.fit(rfm_df, RFM_COLUMNS)
        return cls(scaler.apply(rfm_df), scaler)

    @cached_property
    def points(self) -> Points:
        """The customers as input for clustering."""
        return Points.of(self.rows, CUSTOMER, self.scaling)


def aggregate_purchases(orders: DataFrame) -> DataFrame:
    """Compute the last purchase date, order count and total spend per customer."""
    return orders.groupBy(CUSTOMER).agg(
        F.max("purchase_date").alias("last_purchase_date"),
        F.count("*").alias("frequency"),
        money_sum("payment_value").alias("monetary"),
    )


def with_recency(totals: DataFrame, reference_date: date = REFERENCE_DATE) -> DataFrame:
    """Add the days from the last purchase to ``reference_date`` to the output of :func:`aggregate_purchases`."""
    recency = F.datediff(F.lit(reference_date), "last_purchase_date")
    return totals.withColumn("recency", recency).select(
        CUSTOMER, "last_purchase_date", *RFM_COLUMNS
    )


def load_customer_rfm(
    spark: SparkSession, data_dir: str, reference_date: date = REFERENCE_DATE
) -> DataFrame:
    """Compute each customer's RFM features from the master orders."""
    totals = aggregate_purchases(load_master_orders(spark, data_dir, *PURCHASE_COLUMNS))
    return with_recency(totals, reference_date).select(CUSTOMER, *RFM_COLUMNS)


def load_scaled_customers(
    spark: SparkSession, data_dir: str, reference_date: date = REFERENCE_DATE
) -> ScaledCustomers:
    """Load all customers with their standardised RFM features."""
    return ScaledCustomers.of(load_customer_rfm(spark, data_dir, reference_date))


def customer_rfm(
    spark: SparkSession, data_dir: str, *, reference_date: date = REFERENCE_DATE
) -> DataFrame:
    """Compute days since the last purchase, order count and total spend for each customer."""
    customers = checkpoint_df(load_customer_rfm(spark, data_dir, reference_date))
    log_summary("Recency, frequency and money", describe(customers, RFM_COLUMNS))
    return customers


def rfm_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the RFM features to mean 0 and standard deviation 1."""
    customers = load_scaled_customers(spark, data_dir)
    return customers.rows.select(CUSTOMER, *customers.scaling.outputs)


def rfm_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each customer's standardised RFM features onto the first two principal components."""
    customers = load_scaled_customers(spark, data_dir)
    return with_principal_components(customers.rows, customers.scaling.outputs).select(
        CUSTOMER, "pc1", "pc2"
    )
