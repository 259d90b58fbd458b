"""Ticket-API orders: from landed JSON payloads to typed sales rows.

Each payload is parsed once into a variant; every field is then read with built-in
expressions, so the whole transform stays inside the JVM and needs no shuffle until the
newest copy of each order is chosen.

Field rules, as the ticket loaders apply them ("first of" means the first present value,
see :func:`boxoffice.functions.jsonvalues.present`):

* order id: first of ``id``, ``order_id``, as text;
* paid: first of ``payed``, ``paid`` is 1, true, "1" or "true";
* time: first of ``payed_at``, ``paid_at``, ``created_at``, read in any accepted layout and
  given as Moscow wall clock;
* items: first of ``baskets``, ``items``, ``order_items``; refunded or cancelled items are
  skipped when counting tickets and revenue;
* event: the order's ``event_id``/``show_id``, its ``event`` (or ``show``) block, then the
  first item that names one; city likewise, trimmed and lower-cased;
* UTM tags: the last non-blank value among the top level and the nested tag blocks;
* currency: trimmed and upper-cased, RUB by default.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.functions import jsonvalues as J
from boxoffice.functions.keys import md5_key
from boxoffice.functions.links import UTM_TAGS
from boxoffice.functions.numbers import MONEY
from boxoffice.functions.times import local_time
from boxoffice.operators.versions import latest_rows

DOC = "_doc"
#: Spark SQL literal of a pattern matching white space at either end of a text.
_WS = r"'(?U)^\\s+|\\s+$'"
_DEC = "DECIMAL(38,6)"


def with_document(payloads: DataFrame, text_col: str = "payload") -> DataFrame:
    """Add the parsed payload (``_doc``) and keep only JSON objects."""
    return (payloads.withColumn(DOC, J.parse(F.col(text_col)))
            .filter(F.col(DOC).isNotNull() & F.ltrim(F.col(text_col)).startswith("{")))


def _f(v: str, name: str) -> str:
    return J.get(v, f"$.{name}")


def object_items_sql(doc: str = DOC) -> str:
    """The order's items that are JSON objects, in order (``array<variant>``)."""
    items = J.elements(J.first_list(_f(doc, "baskets"), _f(doc, "items"), _f(doc, "order_items")))
    return f"filter(coalesce({items}, CAST(array() AS ARRAY<VARIANT>)), it -> {J.is_object('it')})"


def _is_dead(it: str) -> str:
    status = J.text(_f(it, "status"))
    return (f"(coalesce({status} IN ('refund', 'cancelled'), false) "
            f"OR {J.present(_f(it, 'is_refund'))} OR {J.present(_f(it, 'cancelled_at'))})")


def _item_tickets(it: str) -> str:
    q = J.first_of(_f(it, "quantity"), _f(it, "count"), _f(it, "amount"))
    return J.let(q, lambda x: f"CASE WHEN {x} IS NULL THEN 1L ELSE coalesce({J.integer(x)}, 1L) END")


def _item_revenue(it: str) -> str:
    price = J.first_of(_f(it, "price"), _f(it, "cost"), _f(it, "amount"), _f(it, "total"))
    qty = J.first_of(_f(it, "quantity"), _f(it, "count"))
    p = J.let(price, lambda x: f"CASE WHEN {x} IS NULL THEN CAST(0 AS {_DEC}) ELSE {J.number(x)} END")
    q = J.let(qty, lambda x: f"CASE WHEN {x} IS NULL THEN CAST(1 AS {_DEC}) ELSE {J.number(x)} END")
    return f"coalesce(CAST(({p}) * ({q}) AS {_DEC}), CAST(0 AS {_DEC}))"


def live_items_sql(items: str = "_items") -> str:
    """The items that were neither refunded nor cancelled; ``items`` holds :func:`object_items_sql`."""
    return f"filter({items}, it -> NOT {_is_dead('it')})"


def basket_tickets_sql(live: str = "_live") -> str:
    """Tickets over live items; ``live`` holds :func:`live_items_sql`."""
    return (f"aggregate(transform({live}, it -> {_item_tickets('it')}), "
            f"0L, (acc, x) -> acc + x)")


def basket_revenue_sql(live: str = "_live") -> str:
    """Revenue over live items: price times quantity, unreadable items adding nothing."""
    return (f"CAST(aggregate(transform({live}, it -> {_item_revenue('it')}), "
            f"CAST(0 AS {_DEC}), (acc, x) -> CAST(acc + x AS {_DEC})) AS {MONEY})")


def _event_block(v: str) -> str:
    return J.when_object(J.first_of(_f(v, "event"), _f(v, "show")))


def _event_ref(v: str, *direct: str) -> str:
    nested = J.let(_event_block(v), lambda ev: J.first_of(_f(ev, "id"), _f(ev, "event_id"),
                                                          _f(ev, "show_id")))
    return J.first_of(*[_f(v, d) for d in direct], nested)


def order_event_id_sql(doc: str = DOC, items: str = "_items") -> str:
    """Event id as text (whole numbers without decimals), else NULL."""
    from_items = (f"try_element_at(filter(transform({items}, it -> {_event_ref('it', 'event_id', 'show_id')}), "
                  f"x -> x IS NOT NULL), 1)")
    return J.id_text(f"coalesce({_event_ref(doc, 'event_id', 'show_id')}, {from_items})")


def order_city_sql(doc: str = DOC, items: str = "_items") -> str:
    """City text of the order, its event block, then its first item that has one; '' if none."""
    item_city = J.first_of(J.get("it", "$.event.city"), J.get("it", "$.show.city"),
                           J.get("it", "$.venue.city"), J.get("it", "$.place.city"))
    from_items = f"try_element_at(filter(transform({items}, it -> {item_city}), x -> x IS NOT NULL), 1)"
    raw = f"coalesce({J.first_of(_f(doc, 'city'), _f(_event_block(doc), 'city'))}, {from_items})"
    return f"coalesce(lower(regexp_replace({J.text(raw)}, {_WS}, '')), '')"


def order_utm_sql(doc: str = DOC) -> str:
    """The five tags as a struct: the last non-blank value over the tag blocks in order.

    Blocks, in order: the top level, ``utm``, ``utm_params``, ``utm_data``, ``meta`` (else
    ``metadata``), its ``utm`` and ``utm_params``, then ``analytics`` (else ``tracking``).
    A block that is not an object, such as a list, is ignored.
    """
    def tags_of(block):
        return J.let(block, lambda b: "named_struct(" + ", ".join(
            f"'{t}', regexp_replace(try_variant_get({b}, '$.{t}', 'string'), {_WS}, '')"
            for t in UTM_TAGS) + ")")

    meta_tags = J.let(J.when_object(J.first_of(_f(doc, "meta"), _f(doc, "metadata"))),
                      lambda m: f"array({tags_of(m)}, {tags_of(J.when_object(_f(m, 'utm')))}, "
                                f"{tags_of(J.when_object(_f(m, 'utm_params')))})")
    blocks = (f"concat(array({tags_of(doc)}, {tags_of(J.when_object(_f(doc, 'utm')))}, "
              f"{tags_of(J.when_object(_f(doc, 'utm_params')))}, {tags_of(J.when_object(_f(doc, 'utm_data')))}), "
              f"{meta_tags}, "
              f"array({tags_of(J.when_object(J.first_of(_f(doc, 'analytics'), _f(doc, 'tracking'))))}))")

    def pick(bl):
        return "named_struct(" + ", ".join(
            f"'{t}', coalesce(try_element_at(filter(transform({bl}, b -> b.{t}), v -> v <> ''), -1), '')"
            for t in UTM_TAGS) + ")"

    return J.let(blocks, pick)


def order_raw_time_sql(doc: str = DOC) -> str:
    return J.text(J.first_of(_f(doc, "payed_at"), _f(doc, "paid_at"), _f(doc, "created_at")))


def order_paid_sql(doc: str = DOC) -> str:
    return J.flag(J.first_of(_f(doc, "payed"), _f(doc, "paid")), ("1", "true"))


def order_id_sql(doc: str = DOC) -> str:
    return J.id_text(J.first_of(_f(doc, "id"), _f(doc, "order_id")))


def order_currency_sql(doc: str = DOC) -> str:
    return f"coalesce(nullif(upper(trim({J.text(_f(doc, 'currency'))})), ''), 'RUB')"


SALES_COLUMNS = ["order_id", "event_id", "city", *UTM_TAGS, "sale_ts", "tickets_sold",
                 "revenue", "currency", "fetched_at"]


def _typed_orders(df: DataFrame, keep: list[str]) -> DataFrame:
    """Typed order fields of parsed documents, computed in stages.

    Each stage materializes values that later stages use several times (the item list, the
    tag struct), so no expression is evaluated more than once per row.
    """
    staged = df.select(*keep, DOC, J.col(object_items_sql()).alias("_items"))
    staged = staged.select(*keep, DOC, "_items", J.col(live_items_sql()).alias("_live"))
    typed = staged.select(
        *keep, J.col(order_id_sql()).alias("order_id"),
        J.col(order_event_id_sql()).alias("event_id"), J.col(order_city_sql()).alias("city"),
        J.col(order_utm_sql()).alias("_utm"), J.col(order_raw_time_sql()).alias("raw_time"),
        J.col(basket_tickets_sql()).alias("tickets_sold"),
        J.col(basket_revenue_sql()).alias("revenue"), J.col(order_currency_sql()).alias("currency"))
    return typed.select(*keep, "order_id", "event_id", "city",
                        *[F.col("_utm")[t].alias(t) for t in UTM_TAGS], "raw_time",
                        local_time(F.col("raw_time")).alias("sale_ts"),
                        "tickets_sold", "revenue", "currency")


def landed_sales(payloads: DataFrame) -> DataFrame:
    """One sales row per landed copy of a paid order that has an id, a time and an event.

    Copies are not yet reduced to one per order; exact repeats are all still present.
    The columns of ``payloads`` are kept, ``payload`` among them for tie-breaks and archiving.

    Rows that don't count are dropped by the last step alone, which gives a list of one or no row. A
    filter would be moved below the typing, or below an earlier step that removes repeats, and there
    read each document a second time.
    """
    keep = payloads.columns
    df = payloads.withColumn(DOC, J.parse(F.col("payload")))
    counts = F.ltrim(F.col("payload")).startswith("{") & J.col(order_paid_sql())
    # Without a document all fields are null and cost nothing.
    typed = _typed_orders(df.select(*keep, F.when(counts, F.col(DOC)).alias(DOC)), keep).drop("raw_time")
    valid = F.col("order_id").isNotNull() & F.col("sale_ts").isNotNull() & F.col("event_id").isNotNull()
    return typed.select(F.inline(F.when(valid, F.array(F.struct(*typed.columns)))))


def current_copies(landed: DataFrame) -> DataFrame:
    """The newest landed copy of each order (ties: greatest payload text), payload kept.

    Rows that are dealt by a ``bucket`` of their order id are not moved again.
    """
    keys = ["bucket", "order_id"] if "bucket" in landed.columns else ["order_id"]
    return latest_rows(landed, keys, ["fetched_at", "payload"])


def typed_documents(payloads: DataFrame) -> DataFrame:
    """:func:`landed_sales` of each distinct document.

    Documents that overlapping polls landed again are reduced to their newest fetch first: typing one
    costs far more than moving it, and the shuffle evens out landed files. Few are landed again, so they
    are dealt by their text before they are grouped, not grouped on both sides of the shuffle.
    """
    documents = payloads.repartition("payload").groupBy("payload").agg(
        F.max("fetched_at").alias("fetched_at"), F.max_by("poll_id", "fetched_at").alias("poll_id"))
    return landed_sales(documents)


def current_copies_of(payloads: DataFrame) -> DataFrame:
    """:func:`current_copies` straight from payloads."""
    return current_copies(typed_documents(payloads))


def current_sales(payloads: DataFrame, ver: int) -> DataFrame:
    """Current sales rows: one per order id, from the newest landed copy (ties: greatest payload)."""
    return sales_from_copies(current_copies_of(payloads), ver)


def sales_from_copies(latest: DataFrame, ver: int) -> DataFrame:
    """Sales columns of :func:`current_copies` rows, stamped with version ``ver``."""
    return latest.select(*[c for c in SALES_COLUMNS if c != "fetched_at"], "fetched_at",
                         F.lit(ver).cast("bigint").alias("_ver"))


def staging_key(df: DataFrame) -> Column:
    """MD5 over order, event, sale time and two-decimal revenue: spots a repeated sales row."""
    return md5_key(F.col("order_id"), F.col("event_id"),
                   F.date_format(F.col("sale_ts"), "yyyy-MM-dd HH:mm:ss"),
                   F.col("revenue").cast(MONEY).cast("string"))


def staging_keys(payloads: DataFrame) -> DataFrame:
    landed = landed_sales(payloads.dropDuplicates())
    rows = landed.select("order_id", "event_id", "sale_ts", "revenue").distinct()
    return rows.withColumn("dedup_key", staging_key(rows))


def paid_orders_in_window(payloads: DataFrame, as_of: dt.datetime, watermark: dt.datetime | None,
                          lookback_hours: int) -> DataFrame:
    """Landed rows an ingest run loads: paid orders with ``start <= payment time < as_of``.

    ``start`` is ``as_of - lookback_hours``, widened to 30 days when there is no watermark yet.
    A missing payment time drops the row; an unreadable one passes (the typing step drops it).
    """
    start = as_of - (dt.timedelta(days=30) if watermark is None else dt.timedelta(hours=lookback_hours))
    src = payloads.filter(F.col("fetched_at") <= F.lit(as_of).cast("timestamp_ntz"))
    df = with_document(src)
    df = df.withColumn("_raw", J.col(J.text(J.first_of(_f(DOC, "payed_at"), _f(DOC, "paid_at")))))
    t = local_time(F.col("_raw"))
    in_window = ((t >= F.lit(start).cast("timestamp_ntz")) & (t < F.lit(as_of).cast("timestamp_ntz")))
    keep = J.col(order_paid_sql()) & F.col("_raw").isNotNull() & (t.isNull() | in_window)
    return df.filter(keep).select(*payloads.columns)


def order_parts(payloads: DataFrame) -> DataFrame:
    """Per distinct JSON-object payload: raw time, sale time, event, city, basket totals, tags."""
    df = with_document(payloads.select("payload").distinct())
    return _typed_orders(df, ["payload"])
