"""Buyers behind client ids: ids that share an e-mail or a phone are one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.functions.numbers import MONEY
from boxoffice.operators import orders as O
from boxoffice.operators.components import connected_components
from boxoffice.operators.dimensions import client_fields


def orders_with_clients(current: DataFrame) -> DataFrame:
    """Current orders that name a client, with the client's id, e-mail and digits of the phone.

    ``current`` is :func:`boxoffice.operators.orders.current_copies` (payload kept).
    """
    keep = ["order_id", "sale_ts", "tickets_sold", "revenue"]
    rows = client_fields(O.with_document(current.select(*keep, "payload")), keep)
    return rows.select(*keep, "client_id", "email", F.regexp_replace("phone", "[^0-9]", "").alias("phone"))


def buyers_of_clients(orders: DataFrame) -> DataFrame:
    """Map from every ``client_id`` to its ``buyer_id``, the smallest client id of the same buyer.

    Each e-mail or phone links its client ids to the smallest of them, not to each other, so one
    that thousands of clients share (a box office's own) gives as many links as it has clients.
    """
    contacts = orders.select("client_id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), F.col("email").alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.col("phone").alias("value")))).alias("contact"))
    contacts = contacts.where("contact.value != ''").distinct()
    first = contacts.groupBy("contact").agg(F.min("client_id").alias("first"))
    groups = connected_components(contacts.join(first, "contact"), "client_id", "first")
    clients = orders.select("client_id").distinct()
    return clients.join(groups.withColumnRenamed("node", "client_id"), "client_id", "left").select(
        "client_id", F.coalesce("component", "client_id").alias("buyer_id"))


def buyer_totals(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Client ids, orders, tickets, revenue, first and last sale of each buyer.

    Orders are summed per client before they meet the map, so a busy client moves one row.
    """
    per_client = orders.groupBy("client_id").agg(
        F.count("*").alias("orders"), F.sum("tickets_sold").alias("tickets_sold"), F.sum("revenue").alias("revenue"),
        F.min("sale_ts").alias("first_sale"), F.max("sale_ts").alias("last_sale"))
    return per_client.join(buyers, "client_id").groupBy("buyer_id").agg(
        F.count("*").alias("client_ids"), F.sum("orders").alias("orders"),
        F.sum("tickets_sold").cast("bigint").alias("tickets_sold"), F.sum("revenue").cast(MONEY).alias("revenue"),
        F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale"))


def buyer_return_rates(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """How many of the buyers who first bought in a month (``cohort``) bought again in each later month.

    ``return_rate`` is ``active_buyers`` over ``cohort_buyers``, 1 in the first month. Months in which nobody of a
    cohort bought have no row. Orders are summed per client and month before they meet the map.
    """
    sums = [F.sum("orders").cast("bigint").alias("orders"), F.sum("tickets_sold").cast("bigint").alias("tickets_sold"),
            F.sum("revenue").cast(MONEY).alias("revenue")]
    months = orders.withColumns({"month": F.trunc("sale_ts", "month"), "orders": F.lit(1)}).groupBy("client_id", "month").agg(*sums)
    months = months.join(buyers, "client_id").groupBy("buyer_id", "month").agg(*sums)
    # A buyer has a row a month here, so the window stays small for the busiest one too.
    months = months.withColumn("cohort", F.min("month").over(Window.partitionBy("buyer_id")))
    later = (F.months_between("month", "cohort")).cast("int")
    rates = months.groupBy("cohort", later.alias("months_later")).agg(F.count("*").alias("active_buyers"), *sums)
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_buyers"))).over(Window.partitionBy("cohort"))
    return rates.withColumn("cohort_buyers", size).select(
        "cohort", "months_later", "cohort_buyers", "active_buyers", "orders", "tickets_sold", "revenue",
        (F.col("active_buyers") / F.col("cohort_buyers")).alias("return_rate"))
