"""Ad statistics of both networks: typed daily facts, change capture and the ads mart.

VK-style statistics arrive as arrays of days per fetch and are exploded once; Direct-style
reports arrive as tab-separated lines and are split with built-in string functions. Both end
in one daily fact shape. Catalog attributes are joined after reducing the catalog to one row
per ad, so the join key is unique on that side and the planner may broadcast it when small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.cities import canonicalize_city, apply_city_aliases
from boxoffice.functions.links import UTM_TAGS, link_tags, utm_content_parts
from boxoffice.functions.numbers import MONEY, from_kopecks, to_kopecks
from boxoffice.functions.text import blank, lower_strip, strip
from boxoffice.functions.times import strict_iso_date
from boxoffice.operators.changes import append_changes, epoch_millis
from boxoffice.operators.versions import latest_rows
from boxoffice.sources.warehouse import Warehouse

FACT_COLUMNS = ["stat_date", "network", "account", "campaign_id", "ad_group_id", "ad_id",
                "impressions", "clicks", "spend", *UTM_TAGS, "utm_city", "utm_day", "utm_month"]


def ad_link_tags(catalog: DataFrame) -> DataFrame:
    """The catalog with the five percent-decoded UTM tags of each ad's link ('' when absent)."""
    return catalog.withColumns(link_tags(F.col("link_url")))


def decode_utm_content(df: DataFrame, col: str, aliases: DataFrame) -> DataFrame:
    """Adds utm_city, utm_day, utm_month and valid from a ``city_dd_mm`` tag.

    Valid means the whole trimmed value matches and day and month are in range; the letters
    are then canonicalized against the aliases. Otherwise the city is '' and both numbers 0.
    """
    letters, day, month, valid = utm_content_parts(F.col(col))
    staged = df.withColumns({"_letters": letters, "utm_day": day, "utm_month": month, "valid": valid})
    canon = canonicalize_city(staged, "_letters", aliases, out="_canon")
    return (canon.withColumn("utm_city", F.when(F.col("valid"), F.col("_canon")).otherwise(F.lit("")))
            .withColumn("utm_day", F.when(F.col("valid"), F.col("utm_day")).otherwise(F.lit(0)))
            .withColumn("utm_month", F.when(F.col("valid"), F.col("utm_month")).otherwise(F.lit(0)))
            .drop("_letters", "_canon"))


def utm_content_table(catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each distinct non-NULL utm_content of the ad links, decoded."""
    tags = ad_link_tags(catalog).select("utm_content").filter(F.col("utm_content").isNotNull()).distinct()
    return decode_utm_content(tags, "utm_content", aliases).select(
        "utm_content", "utm_city", "utm_day", "utm_month", "valid")


def latest_catalog(catalog: DataFrame) -> DataFrame:
    """The newest catalog row per ad (ties: greatest link), with its link tags."""
    return ad_link_tags(latest_rows(catalog, ["ad_id"], ["fetched_at", "link_url"]))


def vk_day_rows(stats: DataFrame) -> DataFrame:
    """One row per ad and day: the newest fetch carrying that day (ties: greatest spend).

    Days are ``yyyy-MM-dd`` or ``dd.MM.yyyy``; a blank spend is 0; rows with an unreadable day
    or spend are dropped before choosing.
    """
    days = stats.select("ad_id", "account", "fetched_at", F.explode("stats").alias("s"))
    day = F.col("s.day")
    dmy = r"^(\d{2})\.(\d{2})\.(\d{4})$"
    stat_date = F.coalesce(strict_iso_date(strip(day)),
                           strict_iso_date(F.regexp_replace(strip(day), dmy, "$3-$2-$1")))
    spent = strip(F.col("s.spent"))
    spend = F.when(blank(spent), F.lit(0).cast(MONEY)).otherwise(spent.try_cast("decimal(38,6)").cast(MONEY))
    rows = days.select("ad_id", "account", "fetched_at", stat_date.alias("stat_date"),
                       spend.alias("spend"),
                       F.coalesce(F.col("s.clicks"), F.lit(0)).cast("bigint").alias("clicks"),
                       F.coalesce(F.col("s.impressions"), F.lit(0)).cast("bigint").alias("impressions"))
    rows = rows.filter(F.col("stat_date").isNotNull() & F.col("spend").isNotNull())
    return latest_rows(rows, ["ad_id", "stat_date"], ["fetched_at", "spend", "clicks", "impressions"])


def ingest_vk_stats(stats: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed daily VK fact: one row per ad and day with names, link tags and decoded city."""
    ads = latest_catalog(catalog).select(
        "ad_id", F.col("campaign_id").alias("_cat_campaign"), F.col("name").alias("ad_name"),
        F.coalesce("campaign_name", F.lit("")).alias("campaign_name"), *UTM_TAGS)
    joined = vk_day_rows(stats).join(ads, "ad_id", "left")
    for t in UTM_TAGS:
        joined = joined.withColumn(t, F.coalesce(F.col(t), F.lit("")))
    joined = joined.withColumns({
        "network": F.lit("vk"),
        "campaign_id": F.coalesce(F.col("_cat_campaign"), F.col("ad_id")),
        "ad_group_id": F.col("ad_id"),
        "ad_name": F.coalesce(F.col("ad_name"), F.lit("")),
        "campaign_name": F.coalesce(F.col("campaign_name"), F.lit(""))})
    decoded = decode_utm_content(joined, "utm_content", aliases)
    return decoded.select("stat_date", "network", "account", "campaign_id", "ad_group_id", "ad_id",
                          "ad_name", "campaign_name", "impressions", "clicks", "spend", *UTM_TAGS,
                          "utm_city", "utm_day", "utm_month")


DIRECT_FIELDS = ["Date", "CampaignId", "AdGroupId", "AdId", "Impressions", "Clicks", "Cost",
                 "UtmSource", "UtmMedium", "UtmCampaign", "UtmContent", "UtmTerm"]


def _direct_parsed(lines: DataFrame) -> DataFrame:
    body = lines.filter(F.col("line_no") > 0)
    f = F.split(F.regexp_replace(F.col("line"), "[\r\n]+$", ""), "\t", -1)
    ints = {n: F.when(F.trim(f[i]).rlike("^[0-9]+$"), F.trim(f[i]).try_cast("bigint"))
            for i, n in [(1, "campaign_id"), (2, "ad_group_id"), (3, "ad_id"), (4, "impressions"),
                         (5, "clicks")]}
    cost = F.trim(f[6])
    spend = F.when(cost.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), cost.try_cast("decimal(38,6)").cast(MONEY))
    return body.select(
        "report_id", "account", "fetched_at", F.size(f).alias("_fields"),
        strict_iso_date(F.trim(f[0])).alias("stat_date"), *[c.alias(n) for n, c in ints.items()],
        spend.alias("spend"), *[F.coalesce(F.trim(f[7 + i]), F.lit("")).alias(t) for i, t in enumerate(UTM_TAGS)])


def _direct_ok(df: DataFrame):
    need = ["stat_date", "campaign_id", "ad_group_id", "ad_id", "impressions", "clicks", "spend"]
    ok = F.col("_fields") == 12
    for c in need:
        ok = ok & F.col(c).isNotNull()
    return ok


def direct_dropped_lines(lines: DataFrame) -> DataFrame:
    """Count of report lines dropped as malformed, per report."""
    parsed = _direct_parsed(lines)
    return parsed.groupBy("report_id").agg(F.count_if(~_direct_ok(parsed)).alias("dropped_lines"))


def ingest_direct_reports(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed daily Direct fact from report lines.

    Lines without exactly 12 fields or with an unreadable date, integer or cost are dropped.
    Per key the newest report (ties: higher report id) wins; its repeated lines are summed.
    """
    parsed = _direct_parsed(lines)
    good = parsed.filter(_direct_ok(parsed))
    keys = ["stat_date", "account", "campaign_id", "ad_group_id", "ad_id"]
    per_report = good.groupBy(*keys, "fetched_at", "report_id").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("spend").cast(MONEY).alias("spend"),
        *[F.max(t).alias(t) for t in UTM_TAGS])
    latest = latest_rows(per_report, keys, ["fetched_at", "report_id"])
    decoded = decode_utm_content(latest.withColumn("network", F.lit("direct")), "utm_content", aliases)
    return decoded.select(*FACT_COLUMNS)


def ad_facts(vk: DataFrame, direct: DataFrame) -> DataFrame:
    """Both networks in the one daily fact shape."""
    return vk.select(*FACT_COLUMNS).unionByName(direct.select(*FACT_COLUMNS))


def marketing_costs(facts: DataFrame) -> DataFrame:
    """Spend, clicks and impressions per day, network and five tags."""
    return facts.groupBy("stat_date", "network", *UTM_TAGS).agg(
        F.sum("spend").cast(MONEY).alias("spend"), F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("impressions").cast("bigint").alias("impressions"))


def ads_mart(vk: DataFrame, aliases: DataFrame, start: dt.date | None = None,
             end: dt.date | None = None) -> DataFrame:
    """Impressions, clicks and spend in kopecks per day and canonical city over a date range."""
    rows = vk
    if start is not None:
        rows = rows.filter(F.col("stat_date") >= F.lit(start))
    if end is not None:
        rows = rows.filter(F.col("stat_date") <= F.lit(end))
    rows = rows.withColumn("_raw_city", F.when(blank(F.col("utm_city")), F.lit("unknown"))
                           .otherwise(F.col("utm_city")))
    mapped = apply_city_aliases(rows, "_raw_city", aliases)
    agg = mapped.groupBy("stat_date", "city").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"), F.sum("spend").alias("_spend"))
    return agg.select("stat_date", "city", "impressions", "clicks", to_kopecks(F.col("_spend")).alias("spend"))


def bi_ads_daily(mart: DataFrame) -> DataFrame:
    """Per day and lower-cased city: impressions, clicks and spend in roubles."""
    df = mart.withColumn("city", lower_strip(F.col("city")))
    return df.groupBy("stat_date", "city").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"), from_kopecks(F.sum("spend")).alias("spend"))


AD_CHANGE_COLUMNS = ["stat_date", "city", "campaign_id", "ad_id", "impressions", "clicks", "spend",
                     "_op", "_ver"]


def ad_stats_to_changes(stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Always-UPSERT change rows per ad and day; city is the link's utm_content or ``unknown``.

    The campaign id is the catalog's, as text ('' when the ad has none).
    """
    ads = latest_catalog(catalog).select("ad_id", F.col("campaign_id").alias("_cat_campaign"), "utm_content")
    rows = vk_day_rows(stats).join(ads, "ad_id", "left")
    city = lower_strip(F.col("utm_content"))
    return rows.select(
        "stat_date", F.when(F.coalesce(city, F.lit("")) == "", F.lit("unknown")).otherwise(city).alias("city"),
        F.coalesce(F.col("_cat_campaign").cast("string"), F.lit("")).alias("campaign_id"),
        F.col("ad_id").cast("string").alias("ad_id"), "impressions", "clicks", "spend",
        F.lit("UPSERT").alias("_op"), epoch_millis(F.col("fetched_at")).alias("_ver"),
        F.col("fetched_at").alias("_loaded_at"))


def ad_capture_window(as_of: dt.date, watermark: dt.date | None, lag_days: int = 1,
                      span_days: int = 3) -> tuple[dt.date, dt.date]:
    """Inclusive day range: from the later of ``as_of - lag - span`` and the watermark to ``as_of - lag``."""
    end = as_of - dt.timedelta(days=lag_days)
    start = end - dt.timedelta(days=span_days)
    if watermark is not None:
        start = max(start, watermark)
    return start, end


def capture_ad_changes(changes: DataFrame, store: Warehouse, as_of: dt.date, watermark: dt.date | None) -> DataFrame:
    """Append the window's rows of :func:`ad_stats_to_changes` to the stored log ``ad_changes``; returns them.

    The window's last day becomes the watermark in the same commit. A repeated run adds nothing.
    """
    start, end = ad_capture_window(as_of, watermark)
    rows = changes.filter(F.col("stat_date").between(F.lit(start), F.lit(end))).select(*AD_CHANGE_COLUMNS)
    append_changes(rows, store, f"ad_changes {as_of.isoformat()}", {"ad_changes watermark": end.isoformat()}, "ad_changes")
    return rows


def ad_mart_rows(changes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Ads mart rows from the live ad changes: per day and canonical city, spend in kopecks."""
    live = latest_rows(changes, ["stat_date", "city", "campaign_id", "ad_id"], ["_ver", "spend"])
    live = live.filter(F.col("_op") == "UPSERT")
    mapped = apply_city_aliases(live.withColumnRenamed("city", "_raw_city"), "_raw_city", aliases)
    agg = mapped.groupBy("stat_date", "city").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"), F.sum("spend").alias("_spend"),
        F.max("_ver").alias("_ver"))
    return agg.select("stat_date", "city", "impressions", "clicks",
                      to_kopecks(F.col("_spend")).alias("spend"), "_ver")


def event_utm_content(events: DataFrame, aliases: DataFrame) -> DataFrame:
    """The ``city_dd_mm`` tag of each event with a start date and a city."""
    rows = events.filter(F.col("start_date").isNotNull() & ~blank(F.col("city")))
    canon = canonicalize_city(rows, "city", aliases, out="_canon")
    tag = F.format_string("%s_%02d_%02d", F.col("_canon"), F.dayofmonth("start_date"), F.month("start_date"))
    return canon.select("event_id", tag.alias("utm_content"))
