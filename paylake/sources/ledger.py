"""Access to the ledger tables of one folder, with the shared clean-up rules.

Two rules apply before almost every metric:

* a transaction may be stored in several versions; the one with the latest
  ``updated_at`` is current (versions equal in id and ``updated_at`` are copies);
* a gateway attempt may be delivered more than once, identically.

Both are hash-partitioned aggregations on the key with a map-side partial
step, so the shuffle carries at most one row per key and map task. Callers
name the columns they need so nothing else crosses the shuffle.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paylake.sources.schemas import ALL_SCHEMAS


#: Names the folders of stored facts: a copy of ``currency``, as folder names can't tell a blank from NULL.
CURRENCY_FOLDER = "currency_folder"
#: Facts that stand in for raw tables once they are stored.
STORED_FACTS = ("fact_transactions", "fact_attempts")


def latest_version(df: DataFrame, key: str, order_col: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Ties on ``order_col`` are broken by the remaining columns, so the result
    is deterministic even for inconsistent copies. Only ``columns`` (plus the
    key) are carried through the shuffle and returned.
    """
    keep = [c for c in (columns or df.columns) if c != key]
    rest = [c for c in keep if c != order_col]
    packed = F.max(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias("_v")
    return df.groupBy(key).agg(packed).select(
        F.col(key), *[F.col(f"_v.{c}").alias(c) for c in keep])


def one_per_key(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key`` where repeats are identical copies (which one is kept does not matter)."""
    cols = list(columns or df.columns)
    if key not in cols:
        cols = [key, *cols]
    return df.select(*cols).dropDuplicates([key])


class Ledger:
    """The ledger and documentation tables stored under one folder.

    ``path_format`` maps a table name to its location; the default is one
    Parquet dataset per table named ``<root>/<table>.parquet``. With
    ``curated_root`` (the folder a curated refresh wrote) or
    ``curated_database`` (the catalog it registered), current transactions
    and distinct attempts are read from the stored facts, which are already
    one row per key and split by currency, so repeated metric runs skip the
    de-duplication shuffle and prune by currency. Through the catalog, facts
    bucketed by transaction id also join and aggregate without a shuffle.
    ``curated_facts`` names the facts to read in this way.
    """

    def __init__(self, spark: SparkSession, root: str,
                 path_format: str = "{root}/{table}.parquet", fmt: str = "parquet",
                 curated_root: str | None = None, curated_database: str | None = None,
                 curated_facts: Sequence[str] = STORED_FACTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path_format = path_format
        self.fmt = fmt
        self.curated_root = curated_root.rstrip("/") if curated_root else None
        self.curated_database = curated_database
        self.curated_facts = curated_facts
        self.given: dict[str, DataFrame] = {}

    def with_tables(self, tables: dict[str, DataFrame]) -> "Ledger":
        """The same ledger, with other rows for some of its raw tables."""
        view = copy.copy(self)
        view.given = {**self.given, **tables}
        return view

    def with_stored(self, database: str, facts: Sequence[str]) -> "Ledger":
        """The same ledger, reading ``facts`` from the catalog of a curated refresh."""
        stored = Ledger(self.spark, self.root, self.path_format, self.fmt, curated_database=database, curated_facts=facts)
        return stored.with_tables(self.given)

    def _fact(self, name: str) -> DataFrame | None:
        if name not in self.curated_facts:
            return None
        if self.curated_database:
            return self.spark.table(f"`{self.curated_database}`.`{name}`")
        if self.curated_root:
            path = f"{self.curated_root}/{name}"
            # In folder names, digits would pass for a number.
            found = self.spark.read.parquet(path).schema
            schema = StructType([StructField(f.name, StringType() if f.name == CURRENCY_FOLDER else f.dataType)
                                 for f in found])
            return self.spark.read.schema(schema).parquet(path)
        return None

    @classmethod
    def of(cls, spark: SparkSession, source) -> "Ledger":
        """``source`` itself when it is a Ledger, else a Ledger over that folder."""
        return source if isinstance(source, Ledger) else cls(spark, source)

    def path(self, table: str) -> str:
        """Location of one table."""
        return self.path_format.format(root=self.root, table=table)

    def table(self, name: str) -> DataFrame:
        """The raw table as stored, read with its declared schema."""
        if name in self.given:
            return self.given[name]
        reader = self.spark.read.format(self.fmt)
        schema = ALL_SCHEMAS.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(name))

    def as_stored(self, name: str) -> DataFrame:
        """The raw table with the columns and types that its files have."""
        return self.spark.read.format(self.fmt).load(self.path(name))

    # Frequently used views -------------------------------------------------

    def transactions(self, columns: Sequence[str] | None = None, currency: str | None = None) -> DataFrame:
        """Current transactions: the latest ``updated_at`` version of each id.

        A caller that goes on to filter by one ``currency`` can name it here, so that
        stored facts are read from its folder only.

        The result is hash-partitioned by ``transaction_id``, so a later join
        or aggregation on that key needs no further shuffle.
        """
        fact = self._fact("fact_transactions")
        if fact is not None:
            if currency:
                fact = fact.where(F.col(CURRENCY_FOLDER) == currency)
            return fact.select(*dict.fromkeys(["transaction_id", *columns])) if columns else fact.drop(CURRENCY_FOLDER)
        return latest_version(self.table("payment_transactions"), "transaction_id",
                              "updated_at", columns)

    def attempts(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Distinct gateway attempts: repeated deliveries counted once."""
        fact = self._fact("fact_attempts")
        if fact is not None:
            return fact.select(*dict.fromkeys(["attempt_id", *columns])) if columns else fact.drop(CURRENCY_FOLDER)
        return one_per_key(self.table("payment_attempts"), "attempt_id", columns)

    def attempts_by_transaction(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Distinct attempts, with ``transaction_id`` always included.

        De-duplication runs on ``attempt_id`` with a map-side partial step, so
        even a transaction holding a large share of all attempts is spread
        over many tasks; per-transaction aggregates that follow combine
        map-side again before their own (small) shuffle.
        """
        cols = list(dict.fromkeys(["transaction_id", "attempt_id", *(columns or [])]))
        return self.attempts(cols)

    def merchants(self) -> DataFrame:
        """Merchants as stored."""
        return self.table("merchants")

    def customers(self) -> DataFrame:
        """Customers as stored."""
        return self.table("customers")

    def methods(self) -> DataFrame:
        """Payment methods as stored."""
        return self.table("payment_methods")

    def banks(self) -> DataFrame:
        """Banks as stored."""
        return self.table("banks")

    def failure_codes(self) -> DataFrame:
        """Failure codes as stored."""
        return self.table("failure_codes")

    def intents(self) -> DataFrame:
        """Payment intents as stored."""
        return self.table("payment_intents")

    def refunds(self) -> DataFrame:
        """Refunds as stored."""
        return self.table("refunds")

    def settlements(self) -> DataFrame:
        """Settlements as stored."""
        return self.table("settlements")
