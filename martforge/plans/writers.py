"""Registering sales through several writers at once, without shared sale ids.

The form's rule, the largest id plus one, gives two writers the same id when both
look at the same time. Here ids come in blocks. A writer claims a block by
creating a file named after it in shared storage, which only one of them can. What
it registered stays in a table of its own, so that a writer that stopped half-way
is run again over the same requests and adds only what is missing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.plans import registration
from martforge.sinks.store import TableStore

SALES = "sales"
CLAIMS = "claimed_ids"
BLOCK = 1_000_000


def claim_blocks(store: TableStore, ids: int, after: int, block: int = BLOCK) -> list[int]:
    """Claim blocks for ``ids`` ids above ``after``; the id before each block's first one."""
    number, claimed = math.ceil(max(after, 0) / block), []
    while len(claimed) * block < ids:
        if store.create_file(f"{CLAIMS}/{number:015d}"):
            claimed.append(number * block)
        number += 1
    return claimed


def all_sales(store: TableStore) -> DataFrame | None:
    """The shared sales table; each writer appends to its own folder of it."""
    return store.read_appended(SALES)


def register_as(writer: str, store: TableStore, requests: DataFrame, customer_list: DataFrame,
                price_list: DataFrame, block: int = BLOCK) -> DataFrame:
    """Register the ``requests`` that ``writer`` has not registered yet; all its registrations.

    Columns are those of ``registration.register_sales``. Accepted sales go to the
    shared table; their ids are above all that it held when the writer looked, with
    gaps between blocks. One process at a time may run under a writer's name.
    """
    table = f"registrations/{writer}"
    known, fresh = store.read(table), requests.dropDuplicates(["request_id"])
    if known is not None:
        fresh = fresh.join(known.select("request_id"), "request_id", "left_anti")
    ranked = store.replace_scratch(f"requests-{writer}", registration.register_sales(
        fresh, customer_list, price_list, base=0))
    accepted, sales = ranked.agg(F.max("sale_id")).first()[0] or 0, all_sales(store)
    after = (registration.max_sale_id(sales) if sales is not None else None) or 0
    starts = F.array(*[F.lit(s).cast("long") for s in claim_blocks(store, accepted, after, block)])
    rank = F.col("sale_id") - 1
    store.append_unseen(table, ranked.withColumn("sale_id", F.when(
        rank.isNotNull(), F.get(starts, F.floor(rank / block).cast("int")) + rank % block + 1)),
        "request_id")
    registered = store.read(table)
    rows, own = registration.new_sales_rows(registered), f"{SALES}/writer={writer}"
    written = store.read_appended(own)
    if written is not None:
        rows = rows.join(written.select("request_id"), "request_id", "left_anti")
    store.append(own, rows)
    return registered
