"""Dimensions built from landed records: events, buyers, price shades, promo codes, barcodes.

Each keeps the newest copy per key with :func:`boxoffice.operators.versions.latest_rows`;
the JSON rules are those of :mod:`boxoffice.functions.jsonvalues`.
"""

from __future__ import annotations


import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql import types as T

from boxoffice.functions import jsonvalues as J
from boxoffice.functions.jsontext import Digits, read_json, write_json
from boxoffice.functions.numbers import MONEY
from boxoffice.functions.text import lower_strip, strip
from boxoffice.functions.times import event_date_text, strict_iso_date
from boxoffice.operators import orders as O
from boxoffice.operators.versions import latest_rows


def normalize_events(records: DataFrame) -> DataFrame:
    """Event dimension: the newest record per event (ties: greatest name, then city), typed."""
    rows = records.filter(F.col("event_id").isNotNull())
    latest = latest_rows(rows, ["event_id"], ["fetched_at", "name", "city"])
    total = strip(F.col("tickets_total"))
    return latest.select(
        "event_id",
        F.coalesce(strip(F.col("name")), F.lit("")).alias("event_name"),
        F.coalesce(lower_strip(F.col("city")), F.lit("")).alias("city"),
        event_date_text(F.col("start_date")).alias("start_date"),
        event_date_text(F.col("finish_date")).alias("end_date"),
        F.when(total.rlike(r"^[+-]?[0-9]+$"), total.try_cast("bigint")).alias("tickets_total"))


def _landed_objects(payloads: DataFrame) -> DataFrame:
    return O.with_document(payloads.select("fetched_at", "payload"))


def client_fields(df: DataFrame, keep: list[str]) -> DataFrame:
    """Id, contacts and names in the ``client`` block of parsed orders; orders without a client id are dropped."""
    c = J.get(O.DOC, "$.client")

    def txt(x):
        return f"coalesce({J.text(x)}, '')"

    return df.select(*keep, *[J.col(e).alias(n) for n, e in {
        "client_id": J.id_text(J.get(c, "$.id")),
        "email": f"lower(trim({txt(J.first_of(J.get(c, '$.email')))}))",
        "phone": txt(J.first_of(J.get(c, "$.details.phone"), J.get(c, "$.phone"))),
        "name": txt(J.first_of(J.get(c, "$.details.name"), J.get(c, "$.name"))),
        "surname": txt(J.first_of(J.get(c, "$.details.surname"))),
        "middlename": txt(J.first_of(J.get(c, "$.details.middlename"))),
    }.items()]).filter(F.col("client_id").isNotNull())


def normalize_buyers(payloads: DataFrame) -> DataFrame:
    """Buyer dimension from ``client`` blocks; the newest copy of each client id wins."""
    df = client_fields(_landed_objects(payloads), ["fetched_at", "payload"])
    latest = latest_rows(df, ["client_id"], ["fetched_at", "payload"])
    return latest.select("client_id", "email", "phone", "name", "surname", "middlename")


def _items_exploded(df: DataFrame, keep) -> DataFrame:
    items = df.select(*keep, J.col(O.object_items_sql()).alias("_items"))
    return items.select(*keep, F.posexplode("_items").alias("item_no", "item"))


def normalize_price_shades(payloads: DataFrame) -> DataFrame:
    """Price shades named on basket items; newest order copy wins, then the first item."""
    items = _items_exploded(_landed_objects(payloads), ["fetched_at", "payload"])
    sh = J.get("item", "$.price_shade")
    df = items.select("fetched_at", "payload", "item_no",
                      J.col(J.id_text(J.get(sh, "$.id"))).alias("shade_id"),
                      J.col(f"coalesce(trim({J.text(J.get(sh, '$.name'))}), '')").alias("name"),
                      J.col(f"coalesce({J.text(J.first_of(J.get(sh, '$.color'), J.get(sh, '$.hex')))}, '')")
                      .alias("color")).filter(F.col("shade_id").isNotNull())
    latest = latest_rows(df, ["shade_id"], ["fetched_at", "payload", F.negative("item_no")])
    return latest.select("shade_id", "name", "color")


def normalize_promo_codes(payloads: DataFrame) -> DataFrame:
    """Promo codes of landed orders; the newest copy of each promo id wins."""
    df = _landed_objects(payloads)
    p = J.get(O.DOC, "$.promo_code")
    df = df.select("fetched_at", "payload",
                   J.col(J.id_text(J.get(p, "$.id"))).alias("promo_id"),
                   J.col(f"trim({J.text(J.get(p, '$.code'))})").alias("code"),
                   J.col(f"lower({J.text(J.get(p, '$.discount_type'))})").alias("discount_type"),
                   J.col(f"CAST({J.number(J.get(p, '$.discount_value'))} AS {MONEY})").alias("discount_value"),
                   J.col(J.text(J.get(p, "$.valid_from"))).alias("_from"),
                   J.col(J.text(J.get(p, "$.valid_to"))).alias("_to")).filter(F.col("promo_id").isNotNull())
    latest = latest_rows(df, ["promo_id"], ["fetched_at", "payload"])
    return latest.select("promo_id", "code", "discount_type", "discount_value",
                         strict_iso_date(strip(F.col("_from"))).alias("valid_from"),
                         strict_iso_date(strip(F.col("_to"))).alias("valid_to"))


def normalize_barcodes(current: DataFrame) -> DataFrame:
    """Barcodes on the items of current orders; the later order wins, and in one order the last item.

    ``current`` is :func:`boxoffice.operators.orders.current_copies` (payload kept).
    """
    df = O.with_document(current.select("order_id", "event_id", "payload"))
    items = _items_exploded(df, ["order_id", "event_id"])
    status = (f"CASE WHEN {J.present(J.get('item', '$.is_refund'))} THEN 'refund' "
              f"ELSE coalesce(lower({J.text(J.get('item', '$.status'))}), '') END")
    rows = items.select("order_id", "event_id", "item_no",
                        J.col(f"trim({J.text(J.get('item', '$.barcode'))})").alias("barcode"),
                        J.col(J.id_text(J.get("item", "$.show_id"))).alias("show_id"),
                        J.col(status).alias("status"))
    rows = rows.filter(F.coalesce(F.col("barcode") != "", F.lit(False)))
    latest = latest_rows(rows, ["barcode"], [F.col("order_id").try_cast("bigint"), "order_id", "item_no"])
    return latest.select("barcode", "order_id", "event_id", "show_id", "status")


def orders_with_refunds(current: DataFrame, events: DataFrame) -> DataFrame:
    """Gross variant: order price as revenue, tickets and refunds over every item.

    City comes from the newest event record: its city, else ``city_<event id>``.
    ``events`` is the raw event records; the event side is reduced to one row per event
    before the join, so the join key is unique on that side.
    """
    df = O.with_document(current.select("order_id", "event_id", "payload"))
    items = "_items"
    df = df.select("order_id", "event_id", O.DOC, J.col(O.object_items_sql()).alias(items))
    qty = J.first_of(J.get("it", "$.quantity"), J.get("it", "$.count"))
    tickets = (f"aggregate(transform({items}, it -> {J.let(qty, lambda q: f'CASE WHEN {q} IS NULL THEN 1L ELSE coalesce({J.integer(q)}, 1L) END')}), "
               f"0L, (acc, x) -> acc + x)")
    refunds = (f"CAST(aggregate(transform({items}, it -> coalesce({J.number(J.get('it', '$.refunded_amount'))}, 0)), "
               f"CAST(0 AS DECIMAL(38,6)), (acc, x) -> CAST(acc + x AS DECIMAL(38,6))) AS {MONEY})")
    revenue = f"coalesce(CAST({J.number(J.get(O.DOC, '$.price'))} AS {MONEY}), CAST(0 AS {MONEY}))"
    typed = df.select("order_id", "event_id", J.col(tickets).alias("tickets"),
                      J.col(revenue).alias("revenue"), J.col(refunds).alias("refunds"))
    ev = latest_rows(events.filter(F.col("event_id").isNotNull()).select("event_id", "fetched_at", "city"),
                     ["event_id"], ["fetched_at", "city"])
    ev = ev.select(F.col("event_id").cast("string").alias("event_id"),
                   lower_strip(F.col("city")).alias("_ev_city"))
    out = typed.join(ev, "event_id", "left")
    city = F.when(F.coalesce(F.col("_ev_city"), F.lit("")) == "",
                  F.concat(F.lit("city_"), F.col("event_id"))).otherwise(F.col("_ev_city"))
    return out.select("order_id", "event_id", city.alias("city"), "tickets", "revenue", "refunds")


#: Field-name fragments that mark a field as personal data.
PERSONAL_MARKERS = ("email", "phone", "name")
MASK = "***"


def is_personal(name: str) -> bool:
    return any(marker in name.lower() for marker in PERSONAL_MARKERS)


def _masked(name: str, value):
    if not is_personal(name):
        return value
    return value[:2] + MASK + value[-2:] if isinstance(value, str) and not isinstance(value, Digits) and len(value) > 4 else MASK


def mask_json_text(text: str | None) -> str | None:
    """Mask personal fields of one JSON document of any depth; text that is not JSON is returned as is."""
    if text is None:
        return None
    try:
        return write_json(read_json(text), _masked)
    except ValueError:
        return text


@pandas_udf(T.StringType())
def _mask_udf(texts: pd.Series) -> pd.Series:
    return texts.map(mask_json_text)


def mask_personal_data(df: DataFrame, col: str = "payload") -> DataFrame:
    """Re-render a JSON column with personal fields masked at any depth, lists included.

    A field is personal when its name contains email, phone or name (any case). Strings
    longer than 4 characters keep two characters at each end around ``***``; other values
    become ``***``. Documents nest to any depth, so this runs as an Arrow-batched Python
    function over each row's own document; rows are independent and need no shuffle.
    """
    return df.withColumn(col, _mask_udf(F.col(col)))
