"""Order change capture and the sales mart kept from it.

Changed orders become change-log rows (UPSERT or DELETE with a millisecond version). The
current state is the newest change per key with DELETEs removed; the sales mart is that state
summed per event date, city and event, in kopecks. Rebuilds and refreshes touch only the dates
they name, so they are idempotent and a replay changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.cities import apply_city_aliases
from boxoffice.functions.numbers import MONEY, from_kopecks, to_kopecks
from boxoffice.functions.text import blank, lower_strip
from boxoffice.operators.versions import resolve_changes
from boxoffice.sources.warehouse import Change, Warehouse, values_of
from boxoffice.sources.writers import staged

CHANGE_COLUMNS = ["event_date", "event_id", "city", "order_id", "tickets_sold", "net_revenue",
                  "currency", "_op", "_ver"]
CHANGE_KEYS = ["event_date", "city", "event_id", "order_id"]
MART_KEYS = ["event_date", "city", "event_id"]
MART_COLUMNS = ["event_date", "city", "event_id", "tickets_sold", "revenue", "refunds_amount",
                "net_revenue", "_ver"]
_EPOCH = dt.datetime(1970, 1, 1)


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 of a wall-clock timestamp, with no zone applied."""
    return F.timestamp_diff("MILLISECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def date_part(text: Column) -> Column:
    """The calendar date written at the start of ISO date or date-time text, else NULL."""
    pat = r"^\s*(\d{4})-(\d{2})-(\d{2})([T ].*)?$"
    return F.when(text.rlike(pat), F.try_make_timestamp_ntz(
        F.regexp_extract(text, pat, 1).cast("int"), F.regexp_extract(text, pat, 2).cast("int"),
        F.regexp_extract(text, pat, 3).cast("int"), F.lit(0), F.lit(0),
        F.lit(0).cast("decimal(8,6)")).cast("date"))


def orders_to_changes(changed: DataFrame, distinct: bool = True) -> DataFrame:
    """One change row per changed-order row (exact repeats once unless ``distinct`` is False).

    Net revenue is total minus refund. The operation is DELETE only when the order is
    cancelled and refunded, else UPSERT. The version is the fetch time in milliseconds.
    Exact repeats cannot change the newest change of a key, so jobs that only resolve the
    current state pass ``distinct=False`` and skip the shuffle that removing them costs.
    """
    rows = changed.dropDuplicates() if distinct else changed
    refund = F.coalesce(F.col("refund_amount"), F.lit(0).cast(MONEY))
    op = F.when((F.col("status") == "cancelled") & (refund > 0), F.lit("DELETE")).otherwise(F.lit("UPSERT"))
    out = rows.select(
        date_part(F.col("event_date")).alias("event_date"),
        F.col("event_id").cast("string").alias("event_id"),
        F.coalesce(lower_strip(F.col("city")), F.lit("")).alias("city"),
        F.col("id").cast("string").alias("order_id"),
        F.col("tickets_count").cast("int").alias("tickets_sold"),
        (F.col("total_amount") - refund).cast(MONEY).alias("net_revenue"),
        F.when(blank(F.col("currency")), F.lit("RUB")).otherwise(F.col("currency")).alias("currency"),
        op.alias("_op"), epoch_millis(F.col("fetched_at")).alias("_ver"),
        F.col("fetched_at").alias("_loaded_at"))
    return out.filter(F.col("event_date").isNotNull())


def capture_window(as_of: dt.datetime, watermark: dt.datetime | None,
                   lag: dt.timedelta = dt.timedelta(minutes=45),
                   span: dt.timedelta = dt.timedelta(days=3)) -> tuple[dt.datetime, dt.datetime, dt.datetime]:
    """(start, end, next watermark): end is ``as_of - lag``; start the later of ``end - span``
    and the stored watermark; the next watermark is ``end - lag``."""
    end = as_of - lag
    start = end - span if watermark is None else max(end - span, watermark)
    return start, end, end - lag


def capture_order_changes(changed: DataFrame, as_of: dt.datetime, watermark: dt.datetime | None) -> DataFrame:
    """Change rows for orders updated in the capture window ``start <= updated_at < end``."""
    start, end, _ = capture_window(as_of, watermark)
    window = changed.filter((F.col("updated_at") >= F.lit(start).cast("timestamp_ntz"))
                            & (F.col("updated_at") < F.lit(end).cast("timestamp_ntz")))
    return orders_to_changes(window).select(*CHANGE_COLUMNS)


def live_orders(changes: DataFrame) -> DataFrame:
    """Current state: per key the newest change; on a tie DELETE wins, then greatest net revenue."""
    state = resolve_changes(changes, CHANGE_KEYS, tiebreak=[F.col("net_revenue")])
    return state.select("event_date", "event_id", "city", "order_id", "tickets_sold",
                        "net_revenue", "currency", "_ver", *(["_loaded_at"] if "_loaded_at" in changes.columns else []))


def mart_rows(state: DataFrame) -> DataFrame:
    """Sales mart rows from live orders: sums per event date, city and event, in kopecks."""
    agg = state.groupBy(*MART_KEYS).agg(F.sum("tickets_sold").cast("bigint").alias("tickets_sold"),
                                        F.sum("net_revenue").alias("_net"),
                                        F.max("_ver").alias("_ver"))
    net = to_kopecks(F.col("_net"))
    return agg.select(*MART_KEYS, "tickets_sold", net.alias("revenue"),
                      F.lit(0).cast("bigint").alias("refunds_amount"), net.alias("net_revenue"), "_ver")


def rebuild_sales_mart(state: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Mart rows for event dates in ``[start, end]`` (all dates when a bound is None)."""
    rows = state
    if start is not None:
        rows = rows.filter(F.col("event_date") >= F.lit(start))
    if end is not None:
        rows = rows.filter(F.col("event_date") <= F.lit(end))
    return mart_rows(rows)


def touched_dates(changes: DataFrame, date_col: str, since: dt.date) -> DataFrame:
    return changes.select(F.col(date_col)).filter(F.col(date_col) >= F.lit(since)).distinct()


def refresh_mart(mart: DataFrame, fresh: DataFrame, touched: DataFrame, date_col: str) -> DataFrame:
    """Replace the touched dates of ``mart`` with ``fresh`` rows of those dates; others stay.

    The touched-date list is one row per day, so the semi- and anti-joins against it are
    broadcast by the planner's size check rather than shuffling the mart.
    """
    keep = mart.join(touched, date_col, "left_anti")
    new = fresh.join(touched, date_col, "left_semi")
    return keep.unionByName(new)


def refresh_sales_mart(changes: DataFrame, mart: DataFrame, as_of: dt.date, days: int = 3) -> DataFrame:
    """Rebuild every event date from ``as_of - days`` that has changes; return the whole mart."""
    touched = touched_dates(changes, "event_date", as_of - dt.timedelta(days=days))
    fresh = mart_rows(live_orders(changes).join(touched, "event_date", "left_semi"))
    return refresh_mart(mart.select(*MART_COLUMNS), fresh, touched, "event_date")


def reconcile(state: DataFrame, mart: DataFrame) -> DataFrame:
    """Rows, tickets and net revenue (roubles) of the change state and the mart side by side."""
    s = state.agg(F.count(F.lit(1)).alias("rows"), F.sum("tickets_sold").cast("bigint").alias("tickets_sold"),
                  F.sum("net_revenue").cast(MONEY).alias("net_revenue")).withColumn("layer", F.lit("staging"))
    m = mart.agg(F.count(F.lit(1)).alias("rows"), F.sum("tickets_sold").cast("bigint").alias("tickets_sold"),
                 from_kopecks(F.sum("net_revenue")).alias("net_revenue")).withColumn("layer", F.lit("mart"))
    cols = ["layer", "rows", "tickets_sold", "net_revenue"]
    return s.select(*cols).unionByName(m.select(*cols))


def sales_by_city(state: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Per city from ``as_of - days``: tickets, net revenue, mean tickets per order, orders."""
    recent = state.filter(F.col("event_date") >= F.lit(as_of - dt.timedelta(days=days)))
    return recent.groupBy("city").agg(F.sum("tickets_sold").cast("bigint").alias("tickets_sold"),
                                      F.sum("net_revenue").cast(MONEY).alias("net_revenue"),
                                      F.avg("tickets_sold").cast("double").alias("avg_tickets"),
                                      F.count(F.lit(1)).alias("rows"))


def expire_rows(changes: DataFrame, ts_col: str, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Retention: keep rows loaded at or after ``as_of - days``."""
    return changes.filter(F.col(ts_col) >= F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz"))


def bi_sales_daily(mart: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per event date, canonical city and event: tickets, net revenue in roubles, last version."""
    mapped = apply_city_aliases(mart, "city", aliases)
    agg = mapped.groupBy("event_date", "city", "event_id").agg(
        F.sum("tickets_sold").cast("bigint").alias("tickets_sold"),
        from_kopecks(F.sum("net_revenue")).alias("net_revenue"),
        F.max("_ver").alias("last_ver"))
    return agg.select("event_date", "city", "event_id", "tickets_sold", "net_revenue",
                      F.lit("RUB").alias("currency"), "last_ver")


def city_alias_table(df: DataFrame, col: str, aliases: DataFrame) -> DataFrame:
    """Each distinct non-NULL raw city with its alias-mapped city."""
    raw = df.select(F.col(col).alias("raw_city")).filter(F.col("raw_city").isNotNull()).distinct()
    return apply_city_aliases(raw, "raw_city", aliases).select("raw_city", "city")


def event_refunds(changed: DataFrame) -> DataFrame:
    """Refunded money as a share of gross revenue per event, cancelled orders included.

    Each order counts with its latest fetched state. ``refund_rate`` is a percentage, NULL for an
    event without gross revenue.
    """
    state = F.struct("fetched_at", "updated_at", "refund_amount", "total_amount", "event_id")
    orders = changed.groupBy("id").agg(F.max(state).alias("o")).select("o.*")
    refund = F.coalesce("refund_amount", F.lit(0).cast(MONEY))
    events = orders.groupBy(F.col("event_id").cast("string").alias("event_id")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(refund > 0).alias("refunded_orders"),
        F.sum("total_amount").cast(MONEY).alias("gross_revenue"), F.sum(refund).cast(MONEY).alias("refunds"))
    gross = F.col("gross_revenue").cast("double")
    return events.withColumn("refund_rate", F.when(gross != 0, F.col("refunds").cast("double") * 100 / gross))


def incremental_against_full(changes: DataFrame, as_of: dt.date, days: int = 3) -> DataFrame:
    """Per event date, the mart kept by daily refreshes beside a full rebuild, both as of ``as_of``.

    A daily refresh rebuilds the event dates from ``days`` days back. The last one that reaches an
    event date runs ``days`` days after it, so the incremental mart holds what was loaded by then:
    one filter replays all refreshes. Changes loaded later show up as differing rows.
    """
    loaded_on = F.to_date("_loaded_at")
    loaded = changes.filter(loaded_on <= F.lit(as_of))
    in_time = loaded.filter(loaded_on <= F.date_add("event_date", days))
    both = (mart_rows(live_orders(in_time)).withColumn("full", F.lit(False))
            .unionByName(mart_rows(live_orders(loaded)).withColumn("full", F.lit(True))))
    values = F.struct("tickets_sold", "net_revenue", "_ver")
    incremental, full = ~F.col("full"), F.col("full")
    keys = both.groupBy(*MART_KEYS).agg(
        F.count_if(incremental).alias("incremental_rows"), F.count_if(full).alias("full_rows"),
        F.sum(F.when(incremental, F.col("net_revenue"))).alias("incremental_net"),
        F.sum(F.when(full, F.col("net_revenue"))).alias("full_net"),
        ((F.count(F.lit(1)) < 2) | ~F.min(values).eqNullSafe(F.max(values))).alias("differs"))
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("incremental_rows", "full_rows", "incremental_net", "full_net")]
    dates = keys.groupBy("event_date").agg(*totals, F.count_if("differs").alias("differing_rows"))
    return dates.withColumn("same", F.col("differing_rows") == 0)


def missed_changes(changed: DataFrame, first_run: dt.datetime, as_of: dt.datetime,
                   interval: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Change rows that scheduled capture never loaded because they were fetched too late.

    Capture ran at ``first_run`` and every ``interval`` after it up to ``as_of``, each run with the
    watermark of the one before. Of the runs whose window holds a row, the last saw the most
    fetches, so only that run has to be looked at, and its number follows from ``updated_at``.
    """
    runs = (as_of - first_run) // interval
    start, end, _ = capture_window(first_run, None)
    lag = first_run - end
    later = first_run + interval
    reach = later - capture_window(later, capture_window(first_run, None)[2])[0]
    last_end = end + runs * interval

    def micros(since: dt.datetime, until) -> Column:
        return F.timestamp_diff("MICROSECOND", F.lit(since).cast("timestamp_ntz"), until)

    def length(span: dt.timedelta) -> int:
        return span // dt.timedelta(microseconds=1)

    updated, fetched = micros(first_run, F.col("updated_at")), micros(first_run, F.col("fetched_at"))
    run = F.least(F.floor((updated + length(reach)) / length(interval)), F.lit(runs))
    run_time = run * length(interval)
    by_later = (run >= 1) & (updated < run_time - length(lag)) & (fetched <= run_time)
    by_first = (updated >= length(start - first_run)) & (updated < -length(lag)) & (fetched <= 0)
    known = changed.filter((F.col("fetched_at") <= F.lit(as_of).cast("timestamp_ntz"))
                           & (F.col("updated_at") < F.lit(last_end).cast("timestamp_ntz")))
    return orders_to_changes(known.filter(~(by_later | by_first))).select(*CHANGE_COLUMNS)


def append_changes(changes: DataFrame, store: Warehouse, batch: str, notes: dict[str, str] | None = None,
                   log: str = "order_changes") -> bool:
    """Append the change rows that the stored log ``log`` doesn't hold yet, once for each ``batch``.

    Capture windows overlap, so a row may come in two batches. Both were fetched at the same time, so only
    the log's parts of the fetch days in the batch are compared with it.
    """
    if store.holds(batch):
        return False
    rows = staged(changes.select("*", F.to_date(F.timestamp_millis("_ver")).alias("fetched_on")), "new-changes")
    known = store.read(log, values_of(rows, "fetched_on"))
    return store.commit({log: Change(rows if known is None else rows.exceptAll(known.select(*rows.columns)), "fetched_on")}, batch, notes)


def run_capture(changed: DataFrame, warehouse: str, as_of: dt.datetime) -> DataFrame:
    """One scheduled capture: read the watermark, append the window's changes and advance it.

    Rows and watermark are committed together under the run's time: a run that fails at any step is repeated
    from the same place, and one that had ended adds nothing.
    """
    store = Warehouse(changed.sparkSession, warehouse)
    stored = store.note("order_changes watermark")
    return store_capture(changed, store, as_of, dt.datetime.fromisoformat(stored) if stored else None)


def store_capture(changed: DataFrame, store: Warehouse, as_of: dt.datetime, watermark: dt.datetime | None) -> DataFrame:
    """Append the changes of the window that ``watermark`` opens, with the next watermark; returns these changes."""
    rows = capture_order_changes(changed, as_of, watermark)
    following = capture_window(as_of, watermark)[2]
    append_changes(rows, store, f"order_changes {as_of.isoformat()}", {"order_changes watermark": following.isoformat()})
    return rows
