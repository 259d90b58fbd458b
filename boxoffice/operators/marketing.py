"""Sales against ad spend: ROI, ROMI, campaign performance and plan against actuals.

Both sides of every join are aggregated to the join key first, so spend never repeats for
each event of a city and every join is one-to-one on its key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.links import UTM_TAGS
from boxoffice.functions.numbers import MONEY
from boxoffice.functions.text import blank


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def ratio_or_zero(num: Column, den: Column) -> Column:
    return F.coalesce(ratio(num, den), F.lit(0.0))


def roi_by_city(sales_mart: DataFrame, ads_mart: DataFrame) -> DataFrame:
    """Per sales date and city in kopecks: ROAS, CPC and CPT, each 0 on a zero divisor."""
    s = sales_mart.groupBy(F.col("event_date").alias("d"), "city").agg(
        F.sum("net_revenue").cast("bigint").alias("net_revenue"),
        F.sum("tickets_sold").cast("bigint").alias("tickets_sold"))
    a = ads_mart.groupBy(F.col("stat_date").alias("d"), "city").agg(
        F.sum("spend").cast("bigint").alias("spend"), F.sum("clicks").cast("bigint").alias("clicks"))
    j = s.join(a, ["d", "city"], "left").fillna(0, ["spend", "clicks"])
    return j.select("d", "city", "net_revenue", "tickets_sold", "spend", "clicks",
                    ratio_or_zero(F.col("net_revenue"), F.col("spend")).alias("roas"),
                    ratio_or_zero(F.col("spend"), F.col("clicks")).alias("cpc"),
                    ratio_or_zero(F.col("spend"), F.col("tickets_sold")).alias("cpt"))


def roi_daily(bi_sales: DataFrame, bi_ads: DataFrame) -> DataFrame:
    """Per date and city in roubles, keeping ad-only and sales-only days.

    ROAS is 0 without spend; CPC and CPT are NULL on a zero divisor.
    """
    s = bi_sales.groupBy(F.col("event_date").alias("d"), "city").agg(
        F.sum("tickets_sold").cast("bigint").alias("tickets_sold"),
        F.sum("net_revenue").cast(MONEY).alias("net_revenue"), F.max("last_ver").alias("loaded_ver"))
    a = bi_ads.groupBy(F.col("stat_date").alias("d"), "city").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"), F.sum("spend").cast(MONEY).alias("spend"))
    j = s.join(a, ["d", "city"], "full")
    zero = F.lit(0)
    j = j.select("d", "city", F.coalesce("tickets_sold", zero.cast("bigint")).alias("tickets_sold"),
                 F.coalesce("net_revenue", zero.cast(MONEY)).alias("net_revenue"),
                 F.coalesce("impressions", zero.cast("bigint")).alias("impressions"),
                 F.coalesce("clicks", zero.cast("bigint")).alias("clicks"),
                 F.coalesce("spend", zero.cast(MONEY)).alias("spend"), "loaded_ver")
    return j.select("d", "city", "tickets_sold", "net_revenue", "impressions", "clicks", "spend",
                    ratio_or_zero(F.col("net_revenue"), F.col("spend")).alias("roas"),
                    ratio(F.col("spend"), F.col("clicks")).alias("cpc"),
                    ratio(F.col("spend"), F.col("tickets_sold")).alias("cpt"), "loaded_ver")


def romi_by_utm(utm_daily: DataFrame, costs: DataFrame) -> DataFrame:
    """Sales against spend per day and five tags; ROAS NULL on zero spend; blank source shown as unknown."""
    s = utm_daily.groupBy(F.col("sales_date").alias("d"), *UTM_TAGS).agg(
        F.sum("tickets_sold").cast("bigint").alias("tickets_sold"),
        F.sum("revenue").cast(MONEY).alias("revenue"))
    c = costs.groupBy(F.col("stat_date").alias("d"), *UTM_TAGS).agg(F.sum("spend").cast(MONEY).alias("spend"))
    j = s.join(c, ["d", *UTM_TAGS], "full")
    j = j.select("d", F.when(blank(F.col("utm_source")), F.lit("unknown")).otherwise(F.col("utm_source"))
                 .alias("utm_source"), *UTM_TAGS[1:],
                 F.coalesce("tickets_sold", F.lit(0).cast("bigint")).alias("tickets_sold"),
                 F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"),
                 F.coalesce("spend", F.lit(0).cast(MONEY)).alias("spend"))
    return j.withColumn("roas", ratio(F.col("revenue"), F.col("spend")))


def marketing_daily(state: DataFrame, facts: DataFrame) -> DataFrame:
    """Net revenue per event date against both networks' spend; ROMI NULL unless spend > 0."""
    s = state.groupBy(F.col("event_date").alias("d")).agg(F.sum("net_revenue").cast(MONEY).alias("net_revenue"))
    sp = facts.groupBy(F.col("stat_date").alias("d")).agg(
        F.sum(F.when(F.col("network") == "vk", F.col("spend"))).cast(MONEY).alias("vk_spend"),
        F.sum(F.when(F.col("network") == "direct", F.col("spend"))).cast(MONEY).alias("direct_spend"))
    j = s.join(sp, "d", "left")
    zero = F.lit(0).cast(MONEY)
    j = j.select("d", "net_revenue", F.coalesce("vk_spend", zero).alias("vk_spend"),
                 F.coalesce("direct_spend", zero).alias("direct_spend"))
    total = (F.col("vk_spend") + F.col("direct_spend")).cast(MONEY)
    return j.withColumn("total_spend", total).withColumn(
        "romi", F.when(F.col("total_spend") > 0, ratio(F.col("net_revenue"), F.col("total_spend"))))


def romi_kpi(daily: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Days from ``as_of - days`` coloured green above 1.5, yellow from 1 to 1.5, else red."""
    recent = daily.filter(F.col("d") >= F.lit(as_of - dt.timedelta(days=days)))
    status = (F.when(F.col("romi") > 1.5, "green").when(F.col("romi") >= 1, "yellow").otherwise("red"))
    return recent.select("d", "net_revenue", "total_spend", "romi", status.alias("status"))


def campaign_performance(facts: DataFrame, sales: DataFrame, decoded_tags: DataFrame,
                         as_of: dt.date, days: int = 30) -> DataFrame:
    """Per campaign and city from ``as_of - days``, both networks summed, best ROMI first.

    The city's revenue comes from current orders whose utm_content decodes validly to that
    city; it repeats on each campaign of the city and is not to be summed across campaigns.
    ``decoded_tags`` maps utm_content to its decoded city and validity.
    """
    since = F.lit(as_of - dt.timedelta(days=days))
    ads = facts.filter(F.col("stat_date") >= since).withColumn(
        "city", F.when(blank(F.col("utm_city")), F.lit("unknown")).otherwise(F.col("utm_city")))
    per = ads.groupBy("campaign_id", "city").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"), F.sum("spend").cast(MONEY).alias("spend"))
    # Summed per tag first: one campaign's tag may stand on a large share of the orders.
    recent = sales.filter(F.to_date("sale_ts") >= since).groupBy("utm_content").agg(F.sum("revenue").alias("revenue"))
    tagged = recent.join(decoded_tags.filter("valid").select("utm_content", "utm_city"), "utm_content")
    rev = tagged.groupBy(F.col("utm_city").alias("city")).agg(F.sum("revenue").cast(MONEY).alias("city_revenue"))
    j = per.join(rev, "city", "left").fillna(0, ["city_revenue"])
    out = j.select("campaign_id", "city", "impressions", "clicks", "spend",
                   ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
                   ratio_or_zero(F.col("spend"), F.col("clicks")).alias("cpc"),
                   F.col("city_revenue").cast(MONEY).alias("city_revenue"),
                   F.when(F.col("spend") > 0, ratio(F.col("city_revenue"), F.col("spend"))).alias("romi"))
    return out.orderBy(F.desc_nulls_last("romi"), "campaign_id", "city")


def plan_vs_fact(plan: DataFrame, daily: DataFrame) -> DataFrame:
    """Plan against actual sales per date, event and city; both sides keep their keys."""
    keys = ["sales_date", "event_id", "city"]
    p = plan.groupBy(*keys).agg(F.sum("plan_tickets").cast("bigint").alias("plan_tickets"),
                                F.sum("plan_revenue").cast(MONEY).alias("plan_revenue"))
    f = daily.groupBy(*keys).agg(F.sum("tickets_sold").cast("bigint").alias("fact_tickets"),
                                 F.sum("revenue").cast(MONEY).alias("fact_revenue"))
    j = p.join(f, keys, "full")
    z = F.lit(0)
    diff_t = (F.coalesce("fact_tickets", z) - F.coalesce("plan_tickets", z)).cast("bigint")
    diff_r = (F.coalesce("fact_revenue", z.cast(MONEY)) - F.coalesce("plan_revenue", z.cast(MONEY))).cast(MONEY)
    return j.select(*keys, "plan_tickets", "plan_revenue", "fact_tickets", "fact_revenue",
                    diff_t.alias("diff_tickets"), diff_r.alias("diff_revenue"),
                    ratio(diff_t, F.col("plan_tickets")).alias("rel_tickets"),
                    ratio(diff_r, F.col("plan_revenue")).alias("rel_revenue"))
