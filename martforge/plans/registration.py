"""The order form's jobs, run in bulk over a table of sale requests.

Requests are validated, names resolved to the first matching list entry, the
list price copied, accepted sales numbered gaplessly after the current
maximum sale id, and the sale time stamped as Berlin wall-clock text. Name
lookups are joins against per-name dimension tables (one row per name), and
numbering is distributed (see ``martforge.operators.sequence``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import local_date, utc_offset_minutes, wall_clock_text
from martforge.operators.joins import bounded_broadcast, broadcast_within_limit
from martforge.operators.sequence import global_row_number
from martforge.session import materialize

STATUS_ACCEPTED = "accepted"
# Name lists are broadcast up to this size only: several writers or micro-batches may hold
# theirs in the driver at once, each several times as large as its text.
NAMES_LIMIT = 16 * 1024 * 1024


def customer_lookup(customer_list: DataFrame) -> DataFrame:
    """Per distinct customer name: the smallest id and the number of candidates."""
    return (customer_list.where(F.col("customer_name").isNotNull())
            .groupBy("customer_name")
            .agg(F.min("customer_id").alias("customer_id"),
                 F.countDistinct("customer_id").alias("candidates")))


def product_lookup(price_list: DataFrame) -> DataFrame:
    """Per distinct product name: id and price of the first row.

    The first row has the smallest ``product_id``, then the smallest price
    with null prices last; both values come from that same row.
    """
    best = F.min(F.struct(F.col("product_id"), F.col("price").isNull().alias("no_price"),
                          F.col("price")))
    return (price_list.where(F.col("product_name").isNotNull())
            .groupBy("product_name")
            .agg(best.alias("m"), F.countDistinct("price").alias("prices"))
            .select("product_name", F.col("m.product_id").alias("product_id"),
                    F.col("m.price").alias("price"), "prices"))


def distinct_price_list(price_list: DataFrame) -> DataFrame:
    """Price list without repeated rows; a name at two prices keeps both."""
    return price_list.select("product_id", "product_name", "price").distinct()


def max_sale_id(sale_records: DataFrame) -> int | None:
    """Largest sale id, or None for an empty table (a single scalar)."""
    return sale_records.agg(F.max(F.col("sale_id").cast("long"))).first()[0]


def next_sale_id(sale_records: DataFrame) -> DataFrame:
    """One row: the current maximum sale id and the id the next sale gets."""
    return sale_records.agg(F.max(F.col("sale_id").cast("long")).alias("max_sale_id")) \
        .withColumn("next_sale_id", F.coalesce(F.col("max_sale_id"), F.lit(0)) + 1)


def local_sale_time(requests: DataFrame) -> DataFrame:
    """Berlin wall-clock text and UTC offset of each request instant."""
    return requests.select("request_id",
                           wall_clock_text(F.col("requested_at")).alias("local_time"),
                           utc_offset_minutes(F.col("requested_at")).alias("offset_minutes"))


def _valid(requests: DataFrame) -> DataFrame:
    return requests.where((F.col("quantity") >= 1) & F.col("customer_name").isNotNull()
                          & F.col("product_name").isNotNull())


def assign_sequential_ids(requests: DataFrame, sale_records: DataFrame) -> DataFrame:
    """Gapless sale ids after the current maximum for every valid request."""
    base = max_sale_id(sale_records) or 0
    numbered = global_row_number(_valid(requests).select("request_id"),
                                 [F.col("request_id").asc()], "sale_id", start=base + 1)
    return numbered.select("request_id", "sale_id")


def validate_requests(requests: DataFrame, customer_list: DataFrame,
                      price_list: DataFrame) -> DataFrame:
    """Resolve names and tag each request with its status.

    The first failing check wins: ``invalid_quantity``, ``missing_selection``,
    ``customer_not_found``, ``product_not_found``; otherwise ``accepted``.
    """
    lookups = [customer_lookup(customer_list).select("customer_name", "customer_id"),
               product_lookup(price_list).select("product_name", "product_id", "price")]
    sized = broadcast_within_limit(
        lookups, [customer_list.select("customer_name", "customer_id"),
                  price_list.select("product_name", "product_id", "price")], NAMES_LIMIT)
    # Adaptive execution would broadcast a longer list after all, up to its own limit.
    customers, products = (lookup.hint("merge") if ready is lookup else ready
                           for lookup, ready in zip(lookups, sized))
    resolved = (requests.join(customers, "customer_name", "left")
                .join(products, "product_name", "left"))
    status = (F.when(F.col("quantity").isNull() | (F.col("quantity") < 1), "invalid_quantity")
              .when(F.col("customer_name").isNull() | F.col("product_name").isNull(),
                    "missing_selection")
              .when(F.col("customer_id").isNull(), "customer_not_found")
              .when(F.col("product_id").isNull(), "product_not_found")
              .otherwise(STATUS_ACCEPTED))
    return resolved.withColumn("status", status)


def register_sales(requests: DataFrame, customer_list: DataFrame, price_list: DataFrame,
                   sale_records: DataFrame | None = None, base: int | None = None) -> DataFrame:
    """One row per request: its status and, when accepted, the new sale.

    Accepted requests get ``sale_id`` = current maximum + their rank by
    ``request_id`` among accepted requests; rejected rows hold nulls in the
    sale columns and keep the requested quantity. The current maximum is read
    from ``sale_records`` unless ``base`` gives it.
    """
    # Written once, as both the numbering and the result need it.
    checked = materialize(validate_requests(requests, customer_list, price_list), "checked-requests")
    if base is None:
        base = (max_sale_id(sale_records) if sale_records is not None else None) or 0
    accepted = checked.where(F.col("status") == STATUS_ACCEPTED)
    numbered = global_row_number(accepted.select("request_id"), [F.col("request_id").asc()],
                                 "sale_id", start=base + 1)
    ok = F.col("status") == STATUS_ACCEPTED
    # Both sides grow with the requests, so neither passes through the driver.
    out = checked.join(numbered.hint("merge"), "request_id", "left")
    return out.select(
        "request_id", "status", "sale_id",
        F.when(ok, F.col("customer_id")).alias("customer_id"),
        F.when(ok, F.col("product_id")).alias("product_id"),
        "quantity",
        F.when(ok, F.col("price")).alias("price"),
        F.when(ok, wall_clock_text(F.col("requested_at"))).alias("sale_date"))


def new_sales_rows(registered: DataFrame) -> DataFrame:
    """The accepted rows shaped as sales-table rows, with their request id."""
    return registered.where(F.col("status") == STATUS_ACCEPTED).select(
        "sale_id", "customer_id", "product_id", "quantity", "price", "sale_date", "request_id")


def quote_sales(requests: DataFrame, price_list: DataFrame) -> DataFrame:
    """Price preview per request whose product resolves; customer ignored."""
    products = bounded_broadcast(product_lookup(price_list)
                                 .select("product_name", "product_id", "price"),
                                 bound=price_list.select("product_name", "product_id", "price"))
    quoted = requests.join(products, "product_name")
    total = F.col("price") * F.col("quantity")
    return quoted.select(
        "request_id", "product_id", F.col("price").alias("unit_price"), total.alias("total"),
        F.when(F.col("price").isNotNull(), F.format_string("%.2f", F.col("price")))
        .alias("unit_price_text"),
        F.when(total.isNotNull(), F.format_string("%.2f", total)).alias("total_text"),
        wall_clock_text(F.col("requested_at")).alias("local_time"))


def request_rejection_rates(validated: DataFrame) -> DataFrame:
    """Daily share of requests per status, by Berlin local date.

    Takes the result of ``validate_requests``; nothing needs a sale id.
    """
    dated = validated.select(local_date(F.col("requested_at")).alias("day"), "status") \
        .where(F.col("day").isNotNull())
    per = dated.groupBy("day", "status").agg(F.count(F.lit(1)).alias("requests"))
    share = F.col("requests") / F.sum("requests").over(Window.partitionBy("day"))
    return per.select("day", "status", "requests", share.alias("share"))
