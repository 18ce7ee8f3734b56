"""Versioned Parquet tables with an append-only commit log.

Parquet folders cannot be changed in place, and a job that dies half-way through a write
must not leave a half-written table visible. Every write therefore goes to a new version
folder ``<root>/<table>/<version>``; only after the write job has committed does the store
append a record to its commit log (``<root>/_commits``, itself written with Spark's atomic
job commit). Readers resolve a table through the log, so an interrupted write is never
seen and a table is replaced as a whole. ``append`` adds a folder to those of the version
before it. In the session catalog a table is a view over its folders, which is replaced in
one step, so readers never find it absent. Nothing is ever deleted: older versions stay until
an operator removes them.

The log also records a build ID, which lets an interrupted multi-table build resume and
skip the tables it already committed.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.session import shared_warehouse

_LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("build_id", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("partition_by", T.StringType()),
    T.StructField("committed_at", T.LongType()),
    T.StructField("earlier", T.StringType()),
])


@dataclass(frozen=True)
class Commit:
    table_name: str
    path: str
    build_id: str | None
    fingerprint: str | None
    schema: T.StructType
    partition_by: tuple[str, ...]
    earlier: tuple[str, ...] = ()

    @property
    def folders(self) -> tuple[str, ...]:
        """All folders that hold the table's rows, the newest last."""
        return (*self.earlier, self.path)


class TableStore:
    """Tables of one namespace (database) stored as versioned Parquet folders."""

    def __init__(self, spark: SparkSession, database: str, root: str | None = None):
        self.spark = spark
        self.database = database
        base = (root or shared_warehouse(spark)).rstrip("/")
        self.root = f"{base}/{database}.db"
        self.log_path = f"{self.root}/_commits"

    def create_namespace(self) -> None:
        """Create the database in the session catalog, located at the store's root."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] | list[str] = (),
              build_id: str | None = None, fingerprint: str | None = None,
              on_written=None) -> DataFrame:
        """Write ``df`` as a new version of ``name``, commit it and return the table read back.

        ``on_written(name)`` is called after the data files are in place and before the
        commit record is appended, so a failure there leaves the version invisible.
        """
        return self._add(df, name, (), partition_by, build_id, fingerprint, on_written)

    def append(self, df: DataFrame, name: str, build_id: str | None = None, fingerprint: str | None = None,
               on_written=None) -> DataFrame:
        """Commit a version of ``name`` that has the rows of ``df`` too, and return these rows read back. Rows that
        are already there are not written again. The columns must be those of the table, in any order."""
        before = self.latest(name)
        if before is None or before.partition_by:
            raise ValueError(f"table {self.database}.{name} has no version that rows can be added to")
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in before.schema.fields])
        return self._add(df, name, before.folders, (), build_id, fingerprint, on_written)

    def _add(self, df, name, earlier, partition_by, build_id, fingerprint, on_written) -> DataFrame:
        version = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{name}/{version}"
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        if on_written is not None:
            on_written(name)
        self._append_log(name, version, path, build_id, fingerprint, df.schema, tuple(partition_by), earlier)
        self._register(name, (*earlier, path), df.schema)
        return self.spark.read.schema(df.schema).parquet(path)

    def _append_log(self, name, version, path, build_id, fingerprint, schema, partition_by, earlier) -> None:
        """Write one commit record into its own folder, so concurrent commits never share
        a job's temporary output folder."""
        row = (name, path, build_id, fingerprint, schema.json(), json.dumps(list(partition_by)),
               int(time.time() * 1000), json.dumps(list(earlier)))
        (self.spark.createDataFrame([row], _LOG_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(f"{self.log_path}/{name}/{version}"))

    def _register(self, name: str, folders: tuple[str, ...], schema: T.StructType) -> None:
        self.create_namespace()
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
        rows = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{folder}`" for folder in folders)
        # altering swaps the rows in one step, while replacing drops the view first
        known = self.spark.catalog.tableExists(f"`{self.database}`.`{name}`")
        view = f"{'ALTER' if known else 'CREATE'} VIEW `{self.database}`.`{name}` AS "
        try:
            self.spark.sql(view + rows)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
            self.spark.sql(f"{view}SELECT {nulls} WHERE false")  # a partitioned table without rows has no files

    def commits(self, name: str | None = None) -> DataFrame:
        """The commit log (of one table, or of all) as a frame; empty before any commit.

        Records sit in ``_commits/<table>/<version>``, so a lookup for one table lists
        only that table's records.
        """
        pattern = f"{self.log_path}/{name or '*'}/*"
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(pattern)
        except AnalysisException:
            return self.spark.createDataFrame([], _LOG_SCHEMA)

    def latest(self, name: str, build_id: str | None = None) -> Commit | None:
        """The newest committed version of ``name`` (optionally within one build)."""
        log = self.commits(name).where(F.col("table_name") == name)
        if build_id is not None:
            log = log.where(F.col("build_id") == build_id)
        rows = log.orderBy(F.col("committed_at").desc(), F.col("path").desc()).limit(1).collect()
        if not rows:
            return None
        r = rows[0]
        return Commit(r.table_name, r.path, r.build_id, r.fingerprint,
                      T.StructType.fromJson(json.loads(r.schema_json)),
                      tuple(json.loads(r.partition_by or "[]")), tuple(json.loads(r.earlier or "[]")))

    def completed(self, build_id: str, fingerprint: str | None = None) -> set[str]:
        """Names of the tables a build has committed (the log holds one row per commit)."""
        log = self.commits().where(F.col("build_id") == build_id)
        if fingerprint is not None:
            log = log.where(F.col("fingerprint") == fingerprint)
        return {r.table_name for r in log.select("table_name").distinct().collect()}

    def read(self, name: str, build_id: str | None = None, added_only: bool = False) -> DataFrame:
        """Read the newest committed version of a table, or only the rows that its last write added."""
        commit = self.latest(name, build_id)
        if commit is None:
            raise KeyError(f"table {self.database}.{name} has no committed version")
        return self.spark.read.schema(commit.schema).parquet(*((commit.path,) if added_only else commit.folders))
