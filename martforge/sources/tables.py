"""Reading raw tables, lookup tables and schema-level table operations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.sources.schemas import RAW_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    """Location of a raw table: ``<source_dir>/<name>.parquet`` (a file or a folder)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read a table as stored, optionally keeping only some columns (pruned at the scan)."""
    df = spark.read.parquet(table_path(source_dir, name))
    return df.select(*columns) if columns else df


def conform(df: DataFrame, schema: T.StructType, table: str = "table", lenient: bool = False) -> DataFrame:
    """Give ``df`` the declared columns and types while passing extra columns through.

    Declared columns come first, in declared order, and one of another type is cast. Columns
    the declaration does not know follow unchanged. A missing column, or a value that does
    not cast, is an error that names ``table`` and the column; with ``lenient`` it becomes
    NULL instead.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for field in schema.fields:
        if field.name not in present and not lenient:
            raise ValueError(f"{table} has no column {field.name}")
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] != field.dataType:
            value = F.col(field.name).try_cast(field.dataType)
            if not lenient:
                message = F.lit(f"{table}.{field.name} holds a value that is no {field.dataType.simpleString()}")
                value = F.when(F.col(field.name).isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value)
            cols.append(value.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    declared = {f.name for f in schema.fields}
    cols.extend(F.col(c) for c in df.columns if c not in declared)
    return df.select(*cols)


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one of the nine raw tables against its declared schema (extras pass through)."""
    return conform(read_table(spark, source_dir, name), RAW_SCHEMAS[name], name)


def read_all_raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All nine raw tables by name, conformed to their declared schemas."""
    return {name: read_raw(spark, source_dir, name) for name in RAW_SCHEMAS}


def lookup_table(spark: SparkSession, rows: Iterable[tuple[int, str]], label_col: str,
                 id_col: str = "id") -> DataFrame:
    """A small code-to-label table; IDs must be unique and non-null."""
    rows = list(rows)
    ids = [r[0] for r in rows]
    if len(set(ids)) != len(ids) or any(i is None for i in ids):
        raise ValueError("lookup IDs must be unique and non-null")
    schema = T.StructType([T.StructField(id_col, T.IntegerType(), False),
                           T.StructField(label_col, T.StringType(), True)])
    return spark.createDataFrame(rows, schema)


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, failing on a name the frame does not have (Spark would ignore it)."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, failing on a name the frame does not have (Spark would ignore it)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns: {missing}")
    return df.drop(*columns)


def append(df: DataFrame, rows: DataFrame, column_map: Mapping[str, str] | None = None) -> DataFrame:
    """``INSERT INTO df (cols) SELECT ...``: a bag union; unmapped target columns become NULL.

    ``column_map`` maps source column names of ``rows`` to target column names of ``df``.
    """
    if column_map:
        rows = rows.select(*[F.col(src).alias(dst) for src, dst in column_map.items()])
    unknown = [c for c in rows.columns if c not in df.columns]
    if unknown:
        raise ValueError(f"appended rows have columns the table lacks: {unknown}")
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = rows.select(*[F.col(c).cast(types[c]).alias(c) for c in rows.columns])
    return df.unionByName(rows, allowMissingColumns=True).select(*df.columns)


def empty_like(df: DataFrame) -> DataFrame:
    """A frame with ``df``'s schema and no rows; the optimizer turns it into an empty scan."""
    return df.where(F.lit(False))
