"""BI datasets: slices with default aggregations, derived metrics, KPIs and top-k lists."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.functions.numbers import MONEY
from boxoffice.operators.marketing import ratio
from boxoffice.operators.sales import ranked


@dataclass(frozen=True)
class Dataset:
    """A declared BI dataset: its dimensions and each measure's default aggregation."""

    name: str
    dimensions: Sequence[str]
    measures: dict[str, str] = field(default_factory=dict)  # measure -> SUM | AVG | LAST
    date_column: str = "d"


ROI_DAILY = Dataset("roi_daily", ["d", "city"], {
    "tickets_sold": "SUM", "net_revenue": "SUM", "impressions": "SUM", "clicks": "SUM",
    "spend": "SUM", "roas": "AVG", "cpc": "AVG", "cpt": "AVG"})

PLAN_VS_FACT = Dataset("plan_vs_fact", ["sales_date", "event_id", "city"], {
    "plan_tickets": "SUM", "plan_revenue": "SUM", "fact_tickets": "SUM", "fact_revenue": "SUM",
    "diff_tickets": "SUM", "diff_revenue": "SUM", "rel_tickets": "AVG", "rel_revenue": "AVG"}, "sales_date")

ROMI_DAILY = Dataset("romi_daily", ["d", "utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term"], {
    "revenue": "SUM", "tickets_sold": "SUM", "spend": "SUM", "roas": "AVG"})

SALES_DAILY = Dataset("sales_daily", ["event_date", "event_id", "city"], {
    "tickets_sold": "SUM", "net_revenue": "SUM"}, "event_date")

SALES_UTM_DAILY = Dataset("sales_utm_daily", ["sales_date", "event_id", "city", "utm_source", "utm_medium",
                                              "utm_campaign", "utm_content", "utm_term"], {
    "tickets_sold": "SUM", "revenue": "SUM"}, "sales_date")

ADS_DAILY = Dataset("vk_ads_daily", ["stat_date", "city"], {
    "impressions": "SUM", "clicks": "SUM", "spend": "SUM"}, "stat_date")

OPS_FRESHNESS = Dataset("ops_freshness", ["d"], {"hours_sales": "LAST", "hours_ads": "LAST"})

#: The declared datasets by name.
DATASETS = {d.name: d for d in (ROI_DAILY, PLAN_VS_FACT, ROMI_DAILY, SALES_DAILY, SALES_UTM_DAILY,
                                ADS_DAILY, OPS_FRESHNESS)}

_CASTS = {"tickets_sold": "bigint", "impressions": "bigint", "clicks": "bigint",
          "net_revenue": MONEY, "spend": MONEY, "revenue": MONEY}


def _agg(name: str, how: str, date_column: str) -> Column:
    c = F.col(name)
    if how == "SUM":
        out = F.sum(c)
        return out.cast(_CASTS[name]).alias(name) if name in _CASTS else out.alias(name)
    if how == "AVG":
        return F.avg(c).cast("double").alias(name)
    if how == "LAST":
        return F.max_by(c, date_column).alias(name)
    raise ValueError(how)


def query_dataset(df: DataFrame, dataset: Dataset, by: Sequence[Column | str], measures: Sequence[str],
                  cities: Sequence[str] | None = None, start: dt.date | None = None,
                  end: dt.date | None = None) -> DataFrame:
    """Slice a dataset by ``by`` with each measure's default aggregation and optional filters."""
    rows = df
    if cities:
        rows = rows.filter(F.col("city").isin(list(cities)))
    if start is not None:
        rows = rows.filter(F.col(dataset.date_column) >= F.lit(start))
    if end is not None:
        rows = rows.filter(F.col(dataset.date_column) <= F.lit(end))
    return rows.groupBy(*by).agg(*[_agg(m, dataset.measures[m], dataset.date_column) for m in measures])


def roi_by_month(roi: DataFrame, cities=None, start=None, end=None) -> DataFrame:
    by = [F.trunc("d", "month").alias("month"), "city"]
    return query_dataset(roi, ROI_DAILY, by, ["tickets_sold", "net_revenue", "impressions", "clicks",
                                              "spend", "roas", "cpc", "cpt"], cities, start, end)


def add_derived_metrics(roi: DataFrame) -> DataFrame:
    """Average ticket, CTR %, CPC, CPM, profit, margin % and conversion %; NULL on a zero divisor."""
    profit = (F.col("net_revenue") - F.col("spend")).cast(MONEY)
    return roi.select(
        "d", "city", "tickets_sold", "net_revenue", "impressions", "clicks", "spend",
        ratio(F.col("net_revenue"), F.col("tickets_sold")).alias("avg_ticket"),
        ratio(F.col("clicks") * 100, F.col("impressions")).alias("ctr_pct"),
        ratio(F.col("spend"), F.col("clicks")).alias("cpc2"),
        ratio(F.col("spend") * 1000, F.col("impressions")).alias("cpm"),
        profit.alias("profit"),
        ratio(profit * 100, F.col("net_revenue")).alias("margin_pct"),
        ratio(F.col("tickets_sold") * 100, F.col("clicks")).alias("conversion_pct"))


def kpi_summary(roi: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Headline totals with ratios of sums and the number of distinct cities."""
    rows = roi
    if start is not None:
        rows = rows.filter(F.col("d") >= F.lit(start))
    if end is not None:
        rows = rows.filter(F.col("d") <= F.lit(end))
    t = rows.agg(F.sum("tickets_sold").cast("bigint").alias("tickets_sold"),
                 F.sum("net_revenue").cast(MONEY).alias("net_revenue"),
                 F.sum("spend").cast(MONEY).alias("spend"), F.sum("clicks").cast("bigint").alias("clicks"),
                 F.count_distinct("city").alias("cities"))
    return t.select("tickets_sold", "net_revenue", "spend", "clicks",
                    ratio(F.col("net_revenue"), F.col("spend")).alias("roas"),
                    ratio(F.col("spend"), F.col("clicks")).alias("cpc"),
                    ratio(F.col("spend"), F.col("tickets_sold")).alias("cpt"),
                    ratio(F.col("net_revenue"), F.col("tickets_sold")).alias("avg_ticket"), "cities")


def city_scorecard(roi: DataFrame) -> DataFrame:
    """Per city: summed measures and the mean of the daily ROAS, CPC and CPT."""
    return roi.groupBy("city").agg(
        F.sum("net_revenue").cast(MONEY).alias("net_revenue"), F.sum("spend").cast(MONEY).alias("spend"),
        F.sum("tickets_sold").cast("bigint").alias("tickets_sold"),
        F.sum("clicks").cast("bigint").alias("clicks"), F.sum("impressions").cast("bigint").alias("impressions"),
        F.avg("roas").cast("double").alias("avg_roas"), F.avg("cpc").cast("double").alias("avg_cpc"),
        F.avg("cpt").cast("double").alias("avg_cpt"))


def top_cities_by_revenue(scorecard: DataFrame, k: int = 20) -> DataFrame:
    return ranked(scorecard, [F.desc("net_revenue"), F.asc("city")], k, ["city", "net_revenue"])


def city_roas(roi: DataFrame) -> DataFrame:
    """ROAS per city as a ratio of sums, for cities with spend."""
    per = roi.groupBy("city").agg(F.sum("net_revenue").alias("_net"), F.sum("spend").alias("_spend"))
    return per.filter(F.col("_spend") > 0).select("city", ratio(F.col("_net"), F.col("_spend")).alias("roas"))


def best_roas_cities(roi: DataFrame, k: int = 10) -> DataFrame:
    return ranked(city_roas(roi), [F.desc("roas"), F.asc("city")], k, ["city", "roas"])


def worst_roas_cities(roi: DataFrame, k: int = 10) -> DataFrame:
    return ranked(city_roas(roi), [F.asc("roas"), F.asc("city")], k, ["city", "roas"])


def freshness_by_month(sales_loads: DataFrame, ad_loads: DataFrame, as_of: dt.date) -> DataFrame:
    """Hours since the last load of both marts at 00:00 of each month's last day, up to ``as_of``.

    Inputs are one-column DataFrames of load times (``t``). A month counts once both marts have a
    load. Loads are reduced to one row per month before months are put in order.
    """
    midnight = F.to_date("t").cast("timestamp_ntz")
    seen = F.when(F.col("t") == midnight, F.to_date("t")).otherwise(F.date_add(F.to_date("t"), 1))

    def newest(loads: DataFrame, name: str) -> DataFrame:
        return loads.filter(seen <= F.lit(as_of)).groupBy(F.trunc(seen, "month").alias("month")).agg(F.max("t").alias(name))

    both = newest(sales_loads, "sales").unionByName(newest(ad_loads, "ads"), allowMissingColumns=True)
    calendar = both.agg(F.min("month").alias("first")).select(
        F.explode(F.expr(f"sequence(first, trunc(date'{as_of}', 'month'), interval 1 month)")).alias("month"))
    months = both.unionByName(calendar, allowMissingColumns=True).groupBy("month").agg(F.max("sales").alias("sales"), F.max("ads").alias("ads"))
    day = F.least(F.last_day("month"), F.lit(as_of))
    so_far = Window.orderBy("month")

    def hours(name: str) -> Column:
        last = F.max(name).over(so_far)
        return F.timestamp_diff("HOUR", F.date_trunc("hour", last), F.date_trunc("hour", day.cast("timestamp_ntz")))

    rows = months.select(day.alias("d"), hours("sales").cast("bigint").alias("hours_sales"), hours("ads").cast("bigint").alias("hours_ads"))
    return rows.filter(F.col("hours_sales").isNotNull() & F.col("hours_ads").isNotNull())


def monthly_measures(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Each measure of a dataset per month under its default aggregation: (dataset, month, measure, value)."""
    months = query_dataset(df, dataset, [F.trunc(dataset.date_column, "month").alias("month")], list(dataset.measures))
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in dataset.measures])
    return months.select(F.lit(dataset.name).alias("dataset"), "month", F.inline(values))
