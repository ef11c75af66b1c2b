"""Monitoring jobs over the full log of collector requests to the store API."""

from pyspark.sql import DataFrame, SparkSession

from ludolens.operators import requests
from ludolens.sources.tables import read_table


def request_quota_audit(
    spark: SparkSession,
    data_dir: str,
    calls: int = requests.QUOTA_CALLS,
    seconds: int = requests.QUOTA_SECONDS,
) -> DataFrame:
    """Audit requests per collector and day against the store's rate limit and the target success rate."""
    return requests.request_quota_audit(
        read_table(spark, data_dir, "request_log"), calls, seconds
    )


def approx_response_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the store's typical and tail response times per endpoint and day."""
    return requests.approx_response_time_quantiles(
        read_table(spark, data_dir, "request_log")
    )
