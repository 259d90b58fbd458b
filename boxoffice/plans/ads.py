"""Jobs over ad statistics and the ROI reports that join them with sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.operators import ads as A
from boxoffice.operators import bi as B
from boxoffice.operators import changes as C
from boxoffice.operators import marketing as M
from boxoffice.operators import sales as S
from boxoffice.operators.dimensions import normalize_events
from boxoffice.operators.cityguess import ad_city_spend as _ad_city_spend
from boxoffice.operators.cityguess import infer_ad_city as _infer_ad_city
from boxoffice.plans import defaults as P
from boxoffice.plans.orders import sales_rows
from boxoffice.plans.changes import marts, sales_mart
from boxoffice.sources.derived import derived_table
from boxoffice.sources.tables import Tables
from boxoffice.sources.warehouse import Change, replace_date_range, replace_dates, values_of


def vk_facts(t: Tables) -> DataFrame:
    """Typed daily VK facts, derived once per snapshot of their inputs and shared."""
    return derived_table(t.spark, "vk_ad_facts", [t.path("ad_stats"), t.path("ad_catalog"), t.path("city_aliases")],
                         lambda: A.ingest_vk_stats(t.ad_stats, t.ad_catalog, t.city_aliases))


def direct_facts(t: Tables) -> DataFrame:
    """Typed daily Direct facts, derived once per snapshot of their inputs and shared."""
    return derived_table(t.spark, "direct_ad_facts", [t.path("ad_report_lines"), t.path("city_aliases")],
                         lambda: A.ingest_direct_reports(t.ad_report_lines, t.city_aliases))


def ad_change_rows(t: Tables) -> DataFrame:
    """Always-UPSERT ad change rows of every fetched day, derived once per input snapshot."""
    return derived_table(t.spark, "ad_change_rows", [t.path("ad_stats"), t.path("ad_catalog")],
                         lambda: A.ad_stats_to_changes(t.ad_stats, t.ad_catalog))


_vk = vk_facts
_direct = direct_facts


def ingest_vk_ad_stats(spark: SparkSession, root: str) -> DataFrame:
    return _vk(Tables(spark, root))


def ingest_direct_reports(spark: SparkSession, root: str) -> DataFrame:
    return _direct(Tables(spark, root))


def ad_link_utm_tags(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.ad_link_tags(t.ad_catalog).select("ad_id", "fetched_at", "link_url", "utm_source", "utm_medium",
                                               "utm_campaign", "utm_content", "utm_term")


def decode_utm_content(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.utm_content_table(t.ad_catalog, t.city_aliases)


def event_utm_content(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.event_utm_content(normalize_events(t.event_records), t.city_aliases)


def infer_ad_city(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _infer_ad_city(A.latest_catalog(t.ad_catalog), t.ad_stats, t.city_aliases)


def ad_city_spend(spark: SparkSession, root: str) -> DataFrame:
    """Ad spend by tagged city beside the city guessed from names."""
    t = Tables(spark, root)
    return _ad_city_spend(_vk(t), t.city_aliases)


def capture_ad_changes(spark: SparkSession, root: str, as_of=P.AS_OF_DATE, watermark=None) -> DataFrame:
    """Ad changes of the days in the capture window, also appended to the stored log with the next watermark."""
    return A.capture_ad_changes(ad_change_rows(Tables(spark, root)), marts(spark, root), as_of, watermark)


def _ads_mart(t: Tables) -> DataFrame:
    return A.ads_mart(_vk(t), t.city_aliases)


def ads_mart(spark: SparkSession, root: str, start=P.RANGE_START, end=P.RANGE_END) -> DataFrame:
    """Rebuild a date range of the stored ads mart; returns the range."""
    t = Tables(spark, root)
    mart = replace_date_range(marts(spark, root), "ads_mart", A.ads_mart(_vk(t), t.city_aliases, start, end), "stat_date", start, end)
    return mart.filter(F.col("stat_date").between(F.lit(start), F.lit(end)))


def refresh_ads_mart(spark: SparkSession, root: str, as_of=P.AS_OF_DATE, days: int = 3) -> DataFrame:
    """Refresh the stored ads mart, last built ``days`` days before ``as_of`` from what was fetched by then.

    Every day from then on that has ad changes is rebuilt; all of them appear in one commit.
    """
    t = Tables(spark, root)
    changes, store, since = ad_change_rows(t), marts(spark, root), as_of - dt.timedelta(days=days)
    built_at = dt.datetime.combine(since, dt.time())
    # What was fetched by then, not what is left of it after later fetches replaced days.
    fetched = t.ad_stats.filter(F.col("fetched_at") < F.lit(built_at).cast("timestamp_ntz"))
    stale = A.ad_mart_rows(A.ad_stats_to_changes(fetched, t.ad_catalog), t.city_aliases)
    store.commit({"refreshed_ads_mart": Change(stale.withColumn("month", F.trunc("stat_date", "month")), "month", store.parts("refreshed_ads_mart"))})
    touched = changes.where(F.col("stat_date") >= F.lit(since))
    return replace_dates(store, "refreshed_ads_mart", A.ad_mart_rows(touched, t.city_aliases), "stat_date", values_of(touched, "stat_date"))


def bi_ads_daily(spark: SparkSession, root: str) -> DataFrame:
    return A.bi_ads_daily(_ads_mart(Tables(spark, root)))


def marketing_costs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.marketing_costs(A.ad_facts(_vk(t), _direct(t)))


def roi_by_city(spark: SparkSession, root: str) -> DataFrame:
    return M.roi_by_city(sales_mart(spark, root), _ads_mart(Tables(spark, root)))


def _roi_daily(spark, root) -> DataFrame:
    t = Tables(spark, root)
    return M.roi_daily(C.bi_sales_daily(sales_mart(spark, root), t.city_aliases), A.bi_ads_daily(_ads_mart(t)))


def roi_daily(spark: SparkSession, root: str) -> DataFrame:
    return _roi_daily(spark, root)


def derived_metrics_daily(spark: SparkSession, root: str) -> DataFrame:
    return B.add_derived_metrics(_roi_daily(spark, root))


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return B.kpi_summary(_roi_daily(spark, root))


def city_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return B.city_scorecard(_roi_daily(spark, root))


def top_cities_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return B.top_cities_by_revenue(B.city_scorecard(_roi_daily(spark, root)))


def best_roas_cities(spark: SparkSession, root: str) -> DataFrame:
    return B.best_roas_cities(_roi_daily(spark, root))


def worst_roas_cities(spark: SparkSession, root: str) -> DataFrame:
    return B.worst_roas_cities(_roi_daily(spark, root))


def query_roi_dataset(spark: SparkSession, root: str, cities=None, start=None, end=None) -> DataFrame:
    return B.roi_by_month(_roi_daily(spark, root), cities, start, end)


def _state(spark, root):
    return C.live_orders(C.orders_to_changes(Tables(spark, root).order_changes, distinct=False))


def marketing_daily(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.marketing_daily(_state(spark, root), A.ad_facts(_vk(t), _direct(t)))


def romi_kpi(spark: SparkSession, root: str, as_of=P.AS_OF_DATE) -> DataFrame:
    return M.romi_kpi(marketing_daily(spark, root), as_of)


def romi_by_utm(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    sales = sales_rows(spark, root)
    return M.romi_by_utm(S.sales_utm_daily(sales), A.marketing_costs(A.ad_facts(_vk(t), _direct(t))))


def campaign_performance(spark: SparkSession, root: str, as_of=P.AS_OF_DATE) -> DataFrame:
    t = Tables(spark, root)
    sales = sales_rows(spark, root)
    tags = sales.select("utm_content").filter(F.col("utm_content") != "").distinct()
    decoded = A.decode_utm_content(tags, "utm_content", t.city_aliases)
    return M.campaign_performance(A.ad_facts(_vk(t), _direct(t)), sales, decoded, as_of)
