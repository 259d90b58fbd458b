"""The dashboard datasets, each written as a table, and their monthly values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.operators import bi as B
from boxoffice.plans import ads, changes, orders
from boxoffice.plans import defaults as P
from boxoffice.sources.tables import Tables
from boxoffice.sources.writers import staged


def publish_bi_datasets(spark: SparkSession, root: str, as_of=P.AS_OF_DATE) -> DataFrame:
    """Write the seven datasets and report each measure's value per month."""
    t = Tables(spark, root)
    loads = [df.select(F.col("fetched_at").alias("t")) for df in (t.order_changes, t.ad_stats)]
    tables = [(B.SALES_DAILY, changes.bi_sales_daily(spark, root)), (B.ADS_DAILY, ads.bi_ads_daily(spark, root)),
              (B.ROI_DAILY, ads.roi_daily(spark, root)), (B.ROMI_DAILY, ads.romi_by_utm(spark, root)),
              (B.SALES_UTM_DAILY, orders.sales_by_channel(spark, root)), (B.PLAN_VS_FACT, orders.plan_vs_fact(spark, root)),
              (B.OPS_FRESHNESS, B.freshness_by_month(*loads, as_of))]
    return reduce(DataFrame.unionByName, [B.monthly_measures(staged(df, f"dataset-{d.name}"), d) for d, df in tables])
