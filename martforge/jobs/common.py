"""Shared plumbing for the ready-to-run jobs: raw inputs, lazy cleaning and table stores."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.audits import STANDS_FOR
from martforge.plans.cleaning import CleanTables, clean_all
from martforge.sources.store import TableStore
from martforge.sources.schemas import RAW_SCHEMAS
from martforge.sources.tables import read_raw

log = logging.getLogger("martforge")

OPERATIONAL_DB = "shop_oltp"
WAREHOUSE_DB = "shop_dwh"
SCHEMA_DB = "shop_dwh_schema"


def raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, conformed to its declared schema."""
    return read_raw(spark, source_dir, name)


class RawTables(Mapping):
    """The nine raw tables by name, each read (and its files listed) on first use."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark, self._dir, self._frames = spark, source_dir, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_raw(self._spark, self._dir, name)
        return self._frames[name]

    def __iter__(self):
        return iter(RAW_SCHEMAS)

    def __len__(self) -> int:
        return len(RAW_SCHEMAS)


def raw_all(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


def cleaned(spark: SparkSession, source_dir: str) -> CleanTables:
    """The whole cleaning stage over the raw tables in ``source_dir``, lazily."""
    return clean_all(spark, raw_all(spark, source_dir))


def expose_raw(store: TableStore, source_dir: str, names: Iterable[str]) -> None:
    """Make raw tables readable by name in the store's namespace; their files stay as they are."""
    store.create_namespace()
    for name in names:
        store.spark.sql(f"CREATE OR REPLACE VIEW `{store.database}`.`{name}` AS "
                        f"SELECT * FROM parquet.`{source_dir.rstrip('/')}/{name}.parquet`")


def retire_raw(store: TableStore, name: str) -> None:
    """Take a raw table out of the namespace once its cleaned replacement is committed."""
    store.spark.sql(f"DROP VIEW IF EXISTS `{store.database}`.`{name}`")


def operational_store(spark: SparkSession, root: str | None = None) -> TableStore:
    return TableStore(spark, OPERATIONAL_DB, root)


def warehouse_store(spark: SparkSession, root: str | None = None) -> TableStore:
    return TableStore(spark, WAREHOUSE_DB, root)


def count_rows(frames: Mapping[str, DataFrame], name_col: str = "table_name",
               count_col: str = "row_count") -> DataFrame:
    """One row per frame with its row count, as a single union of aggregates. Rows of ``excess_rows``
    count as those they stand for."""
    rows = lambda df: F.coalesce(F.sum(STANDS_FOR), F.lit(0)) if STANDS_FOR in df.columns else F.count(F.lit(1))
    parts = [df.agg(rows(df).alias(count_col)).select(F.lit(name).alias(name_col), count_col)
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_checks(frames: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the offending rows of several audits in one job and log any that fire."""
    counts = {r["table_name"]: r["row_count"]
              for r in count_rows(frames).collect()}
    for name, n in counts.items():
        if n:
            log.warning("audit %s returned %d rows", name, n)
    return counts
