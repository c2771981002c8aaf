"""Customer jobs: what is bought together, who comes back, segments and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import campaigns as CA
from shoplytics.operators import crawlers as CR
from shoplytics.operators import purchases as PU
from shoplytics.operators.recommend import recommend
from shoplytics.session import Scratch, work_dir
from shoplytics.sources.tables import read_table, table_path


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of items that the same users bought, with how much more often than by chance."""
    with Scratch(spark, "bought-together") as scratch:
        return PU.items_bought_together(read_table(spark, data_dir, "user_log"), scratch)


def repeat_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning customers per month, by the month of their first purchase at the merchant."""
    return PU.repeat_purchase_cohorts(read_table(spark, data_dir, "user_log"))


def customer_segments(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 17) -> DataFrame:
    """Buyers in five segments by how much, how widely, how often and how sale-bound they buy."""
    with Scratch(spark, "segments") as scratch:
        return PU.segment_buyers(PU.buyer_measures(read_table(spark, data_dir, "user_log")), scratch, k, seed)


def recommend_merchants(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 17) -> DataFrame:
    """Ten merchants for every buyer among those they have not bought from."""
    with Scratch(spark, "recommend") as scratch:
        return recommend(PU.purchases(read_table(spark, data_dir, "user_log"), "seller_id"), scratch, k, seed)


def merchant_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors, buyers and purchases of every merchant by month, with all totals."""
    return PU.merchant_sales(read_table(spark, data_dir, "user_log"))


def unfinished_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that users put in the cart or marked as favourite and have not bought since."""
    return PU.unfinished_purchases(read_table(spark, data_dir, "user_log"))


def fill_log_gaps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The log with missing merchants, categories and brands completed, also written as ``user_log``."""
    path = table_path(out_dir or work_dir(spark, "completed-log"), "user_log")
    PU.fill_log_gaps(read_table(spark, data_dir, "user_log")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def campaign_reach(spark: SparkSession, data_dir: str, most: int = 100) -> DataFrame:
    """Merchants for a joint campaign, each adding the most buyers not reached before."""
    with Scratch(spark, "campaign") as scratch:
        return CA.campaign_reach(read_table(spark, data_dir, "user_log"), scratch, most)


def predict_sale_day_buyers(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Who buys on the sale day, predicted from the months before; the model is saved for the next one."""
    with Scratch(spark, "sale-day") as scratch:
        return CA.predict_sale_day_buyers(read_table(spark, data_dir, "user_log"), read_table(spark, data_dir, "user_info"), scratch,
                                          model_path or work_dir(spark, "sale-day-model"))


def crawler_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that act like programs, for rankings and models to leave out."""
    with Scratch(spark, "crawlers") as scratch:
        return CR.crawler_accounts(read_table(spark, data_dir, "user_log"), scratch)
