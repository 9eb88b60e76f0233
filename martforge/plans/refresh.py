"""The full refresh: bronze, then silver, then gold, with one audit row per stage.

Tables that users define follow as a fourth stage where there are any.

Bronze merges every dimension feed on record fingerprints and stamps each
record seen in this run with the run's ``_refresh_id``; sales, immutable
records, only add fingerprints bronze lacks. Silver cleans the records this
run delivered (dimension rows stamped with this run; sales records not yet in
silver) and merges them on the bronze fingerprint, so a bad record that once
failed the silver stage is not retried by later runs once it is no longer
delivered, and bronze keeps it. Gold brings the marts up to date (see ``marts``). A stage is retried up
to three times; a stage that still fails logs ``ERROR`` and the later stages
neither run nor log, leaving their tables as they were.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.hashing import packed_hash, unpacked_hash
from martforge.operators.merge import HASH, LOAD, unseen_records
from martforge.plans import bronze, marts, silver
from martforge.plans.custom import TableDefinition, in_build_order, refresh_user_tables
from martforge.plans.erased import without_erased
from martforge.plans.lake import Lake
from martforge.plans.withdrawal import without_withdrawn
from martforge.sinks.audit import AuditLog
from martforge.sinks.store import TableStore

RUN = "_refresh_id"
BRONZE = {"customers": "bronze/customers", "products": "bronze/products",
          "stock": "bronze/stock", "sales": "bronze/sales"}
SILVER = {name: f"silver/{name}" for name in BRONZE}
GOLD = {"sales": marts.SALES, "stock": marts.STOCK, "unsold": marts.UNSOLD}


def _stamp(df: DataFrame, run_id: int) -> DataFrame:
    return df.withColumn(RUN, F.lit(run_id).cast("long"))


def _merge_stamped(store: TableStore, name: str, batch: DataFrame) -> DataFrame:
    """Merge on the fingerprint, keeping the larger load and run stamps."""
    load = LOAD if LOAD in batch.columns else None
    return store.merge_hash(name, batch, HASH, load, stamps=(RUN,), collapsed=True)


class Refresh:
    """One refresh pass of a feed folder into the tables of a store."""

    def __init__(self, lake: Lake, store: TableStore, run_id: int,
                 stock_mart: str = "totals", attempts: int = 3, pause_seconds: float = 0.0,
                 change_feed: bool = False, user_tables: list[TableDefinition] | None = None):
        self.lake = lake
        self.store = store
        self.run_id = run_id
        self.stock_mart = stock_mart
        self.attempts = attempts
        self.pause_seconds = pause_seconds
        self.audit = AuditLog(store)
        self.change_feed = change_feed
        self.user_tables = in_build_order(user_tables or [])
        self._delivered: DataFrame | None = None

    def delivered_sales(self) -> DataFrame:
        """The fingerprinted sale records this run delivers.

        They are written once for the run if silver lacks some that bronze had before:
        then both layers need them, and must not read the operational table twice.
        """
        if self._delivered is None:
            self._delivered = bronze.bronze_sales(self.lake.feeds.sale_records)
            if not self._silver_keeps_up():
                written = self.store.replace_scratch(
                    "delivered-sales", self._delivered.withColumn(HASH, packed_hash(HASH)))
                self._delivered = written.withColumn(HASH, unpacked_hash(HASH))
        return self._delivered

    def _silver_keeps_up(self) -> bool:
        """Whether silver has all sales that bronze had before this run.

        Every record reaches bronze first, and both hold it once, so the numbers of rows tell.
        """
        earlier, cleaned = self.store.read(BRONZE["sales"]), self.store.read(SILVER["sales"])
        if earlier is not None and RUN in earlier.columns:
            earlier = earlier.where(~F.col(RUN).eqNullSafe(F.lit(self.run_id)))
        return (earlier.count() if earlier is not None else 0) == (
            cleaned.count() if cleaned is not None else 0)

    def _stamped_sales(self, records: DataFrame) -> DataFrame:
        """``records`` with what follows from the run and the fingerprint."""
        return _stamp(bronze.row_ids(
            records.withColumn(LOAD, F.lit(self.run_id).cast("long")), "sales"), self.run_id)

    def _sales_to_clean(self) -> DataFrame:
        """Sale records of this run that silver lacks."""
        if self._silver_keeps_up():
            return self._bronze_of_run("sales")
        cleaned = self.store.read(SILVER["sales"])
        if cleaned is not None and cleaned.count() == self.store.read(BRONZE["sales"]).count():
            return self._bronze_of_run("sales").limit(0)  # an earlier attempt wrote them
        return self._stamped_sales(unseen_records(self.delivered_sales(), cleaned))

    # stages
    def bronze_counts(self) -> dict[str, int]:
        """Merge the four feeds into their bronze tables; rows per table after."""
        lake = self.lake
        customers = bronze.bronze_customers(without_withdrawn(self.store, lake.feeds.customer_pulls))
        batches = {"customers": without_erased(self.store, customers),
                   "products": lake.bronze_products, "stock": lake.bronze_stock,
                   "sales": self.delivered_sales()}
        counts = {}
        for name, batch in batches.items():
            if name == "sales":
                self.store.append_new(BRONZE[name], self._stamped_sales(
                    unseen_records(batch, self.store.read(BRONZE[name]))))
                counts[name] = self.store.read(BRONZE[name]).count()
            else:
                _merge_stamped(self.store, BRONZE[name], _stamp(
                    bronze.row_ids(batch, name), self.run_id))
                counts[name] = self.store.rows_written[BRONZE[name]]
        return counts

    def bronze(self) -> str:
        counts = self.bronze_counts()
        return "bronze rows: " + ", ".join(f"{k}={v}" for k, v in counts.items())

    def _bronze_of_run(self, name: str) -> DataFrame:
        table = self.store.read(BRONZE[name])
        if table is None:
            raise RuntimeError(f"bronze table {name} is missing")
        return table.where(F.col(RUN) == self.run_id)

    def silver(self) -> str:
        cleaners: dict[str, Callable[[DataFrame], DataFrame]] = {
            "sales": silver.silver_sales, "customers": silver.silver_customers,
            "products": silver.silver_products, "stock": silver.silver_stock}
        counts = []
        # Sales first: its strict casts are the check most likely to fail,
        # and a failure then leaves every silver table as it was.
        for name, clean in cleaners.items():
            if name == "sales":
                self.store.append_new(SILVER[name], clean(self._sales_to_clean()))
                counts.append(f"{name}=+{self.store.rows_written[SILVER[name]]}")
                continue
            _merge_stamped(self.store, SILVER[name], clean(self._bronze_of_run(name)))
            counts.append(f"{name}={self.store.rows_written[SILVER[name]]}")
        return "silver rows: " + ", ".join(counts)

    def gold(self) -> str:
        done = marts.refresh_marts(self.store, self.stock_mart, self.change_feed)
        if done is None:
            raise RuntimeError("silver tables are missing")
        months = "all" if done.months is None else len(done.months)
        return (f"gold rows written: sales={done.rows[marts.SALES]} in {months} months, "
                f"stock={done.rows[marts.STOCK]}, unsold_products={done.rows[marts.UNSOLD]}")

    def user(self) -> str:
        written = refresh_user_tables(self.store, self.user_tables)
        return f"user tables written: {', '.join(written) or 'none'}"

    def run(self) -> list[dict]:
        """Run the stages in order; returns the audit rows this call appended.

        A run that was interrupted goes on after the last stage it logged.
        """
        try:
            return self._run_stages()
        finally:
            self.release()

    def release(self) -> None:
        """Delete the intermediate results of this run."""
        self._delivered = None
        self.store.clear_scratch()

    def _rows(self, tables: list[str]) -> int:
        return sum(self.store.read(name).count() for name in tables)

    def _run_stages(self) -> list[dict]:
        logged, done = [], self.audit.of_run(self.run_id)
        stages = [("pipeline_bronze", self.bronze, list(BRONZE.values())),
                  ("pipeline_silver", self.silver, list(SILVER.values())),
                  ("pipeline_gold", self.gold, [GOLD["sales"]])]
        if self.user_tables:
            stages.append(("pipeline_user", self.user, []))
        for step, stage, tables in stages:
            if step in done:
                if done[step] == "ERROR":
                    break
                continue
            error: Exception | None = None
            for attempt in range(self.attempts):
                try:
                    message = stage()
                    error = None
                    break
                except Exception as exc:  # a failed stage is logged, not raised
                    error = exc
                    if attempt + 1 < self.attempts and self.pause_seconds:
                        time.sleep(self.pause_seconds)
            if error is not None:
                logged.append(self.audit.log(step, "ERROR", str(error) or type(error).__name__,
                                             run_id=self.run_id))
                break
            logged.append(self.audit.log(step, "SUCCESS", message, run_id=self.run_id,
                                         new_rows=self.audit.new_rows(step, self._rows(tables))))
        return logged


def next_run_id(store: TableStore) -> int:
    """Run ids increase by one per refresh of a store.

    Every run stamps the dimension records it sees, also when nothing is new.
    """
    tables = [store.read(name) for name in BRONZE.values()]
    return 1 + max([0, *[int(t.agg(F.max(RUN)).first()[0] or 0) for t in tables
                         if t is not None and RUN in t.columns]])
