"""Daily sales facts and the reports read from them.

Inputs are current sales rows (one per order, see :mod:`boxoffice.operators.orders`).
Every aggregate is a ``groupBy`` whose partial aggregation runs before the shuffle, so a
festival event holding a large share of the orders sends one partial row per task, not its
orders, across the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.functions import jsonvalues as J
from boxoffice.functions.links import UTM_TAGS
from boxoffice.functions.numbers import MONEY
from boxoffice.functions.text import blank, lower_strip
from boxoffice.functions.times import calendar_columns, period_range
from boxoffice.operators import orders as O

DAILY_KEYS = ["sales_date", "event_id", "city"]


def _sums(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("tickets_sold").cast("bigint").alias("tickets_sold"),
                                 F.sum("revenue").cast(MONEY).alias("revenue"))


def sales_daily(sales: DataFrame) -> DataFrame:
    """Tickets and revenue per Moscow sales date, event and city."""
    return _sums(sales.withColumn("sales_date", F.to_date("sale_ts")), DAILY_KEYS)


def sales_utm_daily(sales: DataFrame) -> DataFrame:
    """Tickets and revenue per sales date, event, city and the five tags ('' when missing)."""
    df = sales.withColumn("sales_date", F.to_date("sale_ts"))
    for t in UTM_TAGS:
        df = df.withColumn(t, F.coalesce(F.col(t), F.lit("")))
    return _sums(df, [*DAILY_KEYS, *UTM_TAGS])


def sales_by_channel(utm_daily: DataFrame) -> DataFrame:
    """The UTM fact summed with the source as channel group, ``unknown`` when blank."""
    df = utm_daily.withColumn("utm_group", F.when(blank(F.col("utm_source")), F.lit("unknown"))
                              .otherwise(F.col("utm_source")))
    return _sums(df, [*DAILY_KEYS, "utm_group", *UTM_TAGS[1:]])


def with_calendar(daily: DataFrame) -> DataFrame:
    """Adds week (Sunday-start), month, quarter and weekend flag of ``sales_date``."""
    return daily.withColumns(calendar_columns(F.col("sales_date")))


def filter_period(df: DataFrame, date_col: str, period: str, as_of: dt.date) -> DataFrame:
    """Rows of a named period; the bounds are literals, so the filter reaches the scan."""
    start, end = period_range(period, as_of)
    return df.filter(F.col(date_col).between(F.lit(start), F.lit(end)))


def missing_dates(df: DataFrame, date_col: str, start: dt.date, end: dt.date) -> DataFrame:
    """Days of the inclusive range with no row in ``df``; an empty range gives nothing."""
    spark = df.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d"))
    if start > end:
        days = days.limit(0)
    present = df.select(F.col(date_col).alias("d")).filter(F.col("d").between(F.lit(start), F.lit(end)))
    return days.join(present.distinct(), "d", "left_anti")


def ranked(df: DataFrame, order, k: int, cols) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a bounded top-k in every task, so only ``k`` rows per
    task reach the final step; numbering then runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


def top_events_by_tickets(daily: DataFrame, k: int = 20) -> DataFrame:
    per_event = daily.groupBy("event_id").agg(F.sum("tickets_sold").cast("bigint").alias("tickets_sold"),
                                             F.sum("revenue").cast(MONEY).alias("revenue"))
    return ranked(per_event, [F.desc("tickets_sold"), F.desc("revenue"), F.asc("event_id")], k,
                  ["event_id", "tickets_sold", "revenue"])


def newest_orders_page(sales: DataFrame, limit: int, offset: int = 0) -> DataFrame:
    """One page of current sales rows, newest first, with the 1-based position overall."""
    order = [F.desc("sale_ts"), F.asc("order_id")]
    head = sales.orderBy(*order).limit(offset + limit)
    w = Window.orderBy(*order)
    numbered = head.withColumn("pos", F.row_number().over(w).cast("bigint"))
    return (numbered.filter(F.col("pos") > offset)
            .select("pos", "order_id", "sale_ts", "event_id", "city", "tickets_sold", "revenue"))


def profile_sales(sales: DataFrame) -> DataFrame:
    """Counts, ranges, means, sums, date span, versions and the sorted list of cities."""
    d = F.to_date("sale_ts")
    return sales.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("tickets_sold").cast("bigint").alias("min_tickets"),
        F.max("tickets_sold").cast("bigint").alias("max_tickets"),
        F.avg("tickets_sold").cast("double").alias("mean_tickets"),
        F.sum("tickets_sold").cast("bigint").alias("sum_tickets"),
        F.min("revenue").cast(MONEY).alias("min_revenue"),
        F.max("revenue").cast(MONEY).alias("max_revenue"),
        F.avg("revenue").cast("double").alias("mean_revenue"),
        F.sum("revenue").cast(MONEY).alias("sum_revenue"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"),
        F.count_distinct("_ver").alias("versions"),
        F.sort_array(F.collect_set(F.when(~blank(F.col("city")), F.col("city")))).alias("cities"))


def utm_coverage(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Orders from ``as_of - 7`` days, how many lack a source tag, and the percentage."""
    since = dt.datetime.combine(as_of - dt.timedelta(days=7), dt.time())
    recent = sales.filter(F.col("sale_ts") >= F.lit(since).cast("timestamp_ntz"))
    agg = recent.agg(F.count(F.lit(1)).alias("orders"),
                     F.count_if(blank(F.col("utm_source"))).alias("untagged"))
    pct = F.when(F.col("orders") == 0, F.lit(0)).otherwise(
        F.round(F.col("untagged").cast("decimal(38,6)") * 100 / F.col("orders"), 2))
    return agg.select("orders", "untagged", pct.cast(MONEY).alias("pct_untagged"))


def duplicate_summary(landed: DataFrame, key: str = "order_id") -> DataFrame:
    """Total copies, distinct keys and surplus copies."""
    agg = landed.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct(key).alias("distinct_keys"))
    return agg.withColumn("surplus", F.col("total_rows") - F.col("distinct_keys"))


def duplicate_keys(landed: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys landed more than once, with their copies and surplus."""
    per_key = landed.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    return per_key.withColumn("surplus", F.col("copies") - 1)


def recent_event_totals(daily: DataFrame, events: DataFrame, as_of: dt.date) -> DataFrame:
    """Per event from ``as_of - 13``: tickets and revenue with the event name ('' if unknown)."""
    recent = daily.filter(F.col("sales_date") >= F.lit(as_of - dt.timedelta(days=13)))
    per_event = recent.groupBy("event_id").agg(
        F.sum("tickets_sold").cast("bigint").alias("tickets_sold"),
        F.sum("revenue").cast(MONEY).alias("revenue"))
    names = events.select(F.col("event_id").cast("string").alias("event_id"), "event_name")
    return (per_event.join(names, "event_id", "left")
            .select("event_id", F.coalesce("event_name", F.lit("")).alias("event_name"),
                    "tickets_sold", "revenue"))


def recent_sales_by_event(daily: DataFrame, events: DataFrame, as_of: dt.date) -> DataFrame:
    """From ``as_of - 14`` (no upper bound): per event date, city and event."""
    recent = daily.filter(F.col("sales_date") >= F.lit(as_of - dt.timedelta(days=14)))
    dates = events.select(F.col("event_id").cast("string").alias("event_id"),
                          F.col("start_date").alias("event_date"))
    return _sums(recent.join(dates, "event_id", "left"), ["event_date", "city", "event_id"])


def forecast_event_sales(daily: DataFrame, events: DataFrame, as_of: dt.date) -> DataFrame:
    """Final ticket sales of each coming event, judged by how early past events sold theirs.

    ``pace`` is the share of all past events' tickets that was sold at least ``days_left`` days
    before the start; the forecast is the tickets sold so far divided by it. Events without a
    start date take no part.
    """
    today = F.lit(as_of)
    sold = daily.filter(F.col("sales_date") <= today)
    dated = events.filter(F.col("start_date").isNotNull()).select(
        "event_id", "start_date", F.col("event_id").cast("string").alias("_event"))
    past = dated.filter(F.col("start_date") < today)
    coming = dated.filter(F.col("start_date") > today).withColumn("days_left", F.date_diff("start_date", today))

    leads = (sold.join(past, sold["event_id"] == past["_event"])
             .groupBy(F.date_diff("start_date", "sales_date").alias("days_left")).agg(F.sum("tickets_sold").alias("tickets")))
    asked = coming.select("days_left", F.lit(0).cast("bigint").alias("tickets")).distinct()
    # One row per number of days, however many events and sales there are, so one task sums them.
    by_lead = leads.unionByName(asked).groupBy("days_left").agg(F.sum("tickets").alias("tickets"))
    earliest_first = Window.orderBy(F.desc("days_left"))
    everything = Window.partitionBy()
    total = F.sum("tickets").over(everything)
    pace = by_lead.select("days_left", F.when(total != 0, F.sum("tickets").over(earliest_first) / total).alias("pace"))

    so_far = sold.groupBy(F.col("event_id").alias("_event")).agg(F.sum("tickets_sold").alias("tickets_sold"))
    out = coming.join(so_far, "_event", "left").join(pace, "days_left", "left")
    tickets = F.coalesce("tickets_sold", F.lit(0)).cast("bigint")
    return out.select("event_id", "start_date", "days_left", tickets.alias("tickets_sold"), "pace",
                      F.when(F.col("pace") != 0, tickets / F.col("pace")).alias("forecast"))


def promo_code_results(current: DataFrame, promo_codes: DataFrame) -> DataFrame:
    """Orders, tickets and revenue of each promo code, and its uses outside the dates it was valid.

    ``current`` is :func:`boxoffice.operators.orders.current_copies`, ``promo_codes`` the promo code
    dimension. Orders without a code are one row with a blank ``promo_id``. Orders are summed per
    code and day before the dates are looked up.
    """
    promo = J.id_text(J.get(O.DOC, "$.promo_code.id"))
    orders = O.with_document(current.select("payload", "sale_ts", "tickets_sold", "revenue")).select(
        J.col(promo).alias("_id"), F.to_date("sale_ts").alias("day"), "tickets_sold", "revenue")
    days = orders.groupBy(F.when(blank(F.col("_id")), "").otherwise(F.col("_id")).alias("promo_id"), "day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("tickets_sold").alias("tickets_sold"), F.sum("revenue").alias("revenue"))
    known = promo_codes.filter(~blank(F.col("promo_id")))
    outside = (F.col("day") < F.col("valid_from")) | (F.col("day") > F.col("valid_to"))
    out = days.join(known, "promo_id", "left").groupBy("promo_id", "code", "discount_type", "discount_value").agg(
        F.sum("orders").alias("orders"), F.sum("tickets_sold").cast("bigint").alias("tickets_sold"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.coalesce(F.sum(F.when(outside, F.col("orders"))), F.lit(0)).alias("outside_validity"))
    average = F.col("revenue").cast("double") / F.col("orders")
    return out.select("promo_id", "code", "discount_type", "discount_value", "orders", "tickets_sold", "revenue",
                      average.alias("avg_order"), "outside_validity")


def unify_event_sales(daily: DataFrame, sheet: DataFrame, mail: DataFrame, events: DataFrame) -> DataFrame:
    """One sales figure per event from sources that overlap, the most trusted one that has the event.

    ``daily`` are the daily sales of the ticket API, ``sheet`` and ``mail`` the current reported sales
    and ``events`` the event dimension. Reported revenue is net of refunds. Mailed rows name no id: they
    belong to the one event of that name (ignoring case) and start date, and the last received
    row stands for the event. Sources are never added up.
    """
    net = (F.col("revenue") - F.col("refunds")).cast(MONEY)
    name = lower_strip(F.col("event_name"))
    named = events.where(name != "").groupBy(F.col("start_date").alias("event_date"), name.alias("_name")).agg(
        F.count("*").alias("_fitting"), F.min("event_id").cast("string").alias("event_id")).where("_fitting = 1")
    mailed = mail.select("event_date", name.alias("_name"), "received_at", "tickets_sold", net.alias("revenue"))
    last = F.struct("received_at", "tickets_sold", "revenue")
    by_source = {
        "api": _sums(daily, ["event_id"]),
        "sheet": _sums(sheet.withColumn("revenue", net), ["event_id"]),
        "mail": mailed.join(named, ["event_date", "_name"]).groupBy("event_id").agg(F.max(last).alias("_last"))
        .select("event_id", "_last.tickets_sold", "_last.revenue"),
    }
    out = None
    for source, sums in by_source.items():
        sums = sums.where("event_id IS NOT NULL").select(
            "event_id", F.col("tickets_sold").alias(f"{source}_tickets"), F.col("revenue").alias(f"{source}_revenue"))
        out = sums if out is None else out.join(sums, "event_id", "full")
    first = F.coalesce(*[F.when(F.col(f"{s}_tickets").isNotNull(), F.struct(
        F.lit(s).alias("source"), F.col(f"{s}_tickets").alias("tickets_sold"), F.col(f"{s}_revenue").alias("revenue")))
        for s in by_source])
    return out.withColumn("_first", first).select(*out.columns, "_first.*")


def sales_restatements(copies: DataFrame) -> DataFrame:
    """How the figures of each sales date changed from one day to the next as order copies were fetched.

    ``copies`` is :func:`boxoffice.operators.orders.landed_sales`. At the end of a day an order counts as its newest copy
    fetched by then says. A row gives the figures of ``sales_date`` as known on ``known_on``, for each day on which they
    changed; a date that lost all its orders has zeros. Copies without a fetch time were never known and don't count.
    """
    figures = ["tickets_sold", "revenue"]
    days = copies.where("fetched_at is not null").withColumn("known_on", F.to_date("fetched_at")).groupBy("order_id", "known_on").agg(
        F.max_by(F.struct(F.to_date("sale_ts").alias("sales_date"), *figures), F.struct("fetched_at", "payload")).alias("now"))
    # Each new state of an order adds its figures and takes back those of the state before.
    before = F.lag("now").over(Window.partitionBy("order_id").orderBy("known_on"))
    steps = days.withColumn("before", before).select("known_on", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("now").alias("state")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("state")))).alias("step"))
    steps = steps.where("step.state is not null").select("known_on", "step.state.*", F.col("step.sign").alias("sign"))
    changes = steps.groupBy("sales_date", "known_on").agg(
        F.sum("sign").alias("orders_change"), *[F.coalesce(F.sum(F.col(c) * F.col("sign")), F.lit(0)).alias(f"{c}_change") for c in figures])
    changes = changes.where("orders_change != 0 or tickets_sold_change != 0 or revenue_change != 0")
    date = Window.partitionBy("sales_date").orderBy("known_on")
    known = lambda c, kind: F.sum(f"{c}_change").over(date).cast(kind).alias(c)
    return changes.select(
        "sales_date", "known_on", F.date_diff("known_on", "sales_date").alias("days_after"),
        known("orders", "bigint"), known("tickets_sold", "bigint"), known("revenue", MONEY),
        F.col("tickets_sold_change").cast("bigint").alias("tickets_change"), F.col("revenue_change").cast(MONEY).alias("revenue_change"),
        F.lead("known_on").over(date).isNull().alias("is_latest"))
