"""Reading tables under their declared schemas, and loading them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hestia.sources.schemas import DOMAIN_TABLES, TABLES, TableSpec
from hestia.sources.storage import commit_tables


class SchemaMismatch(ValueError):
    """A source file whose columns cannot be read as the declared types."""


def _check_parquet_types(spark: SparkSession, spec: TableSpec, path: str) -> None:
    # Parquet files carry their own types; compare them to the declaration
    # instead of letting the reader turn mismatches into NULLs.
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for name, dtype in spec.columns:
        if name not in found:
            raise SchemaMismatch(f"{spec.name}.{name}: column missing in {path}")
        got = found[name]
        same = got == dtype or (
            isinstance(dtype, T.TimestampType) and isinstance(got, T.TimestampNTZType))
        if not same:
            raise SchemaMismatch(
                f"{spec.name}.{name}: declared {dtype.simpleString()}, file has "
                f"{got.simpleString()}")


def load_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
               strict: bool = False) -> DataFrame:
    """Read one table with its declared column names and types.

    Parquet, JSON (one object per line) and CSV (with a header) are read
    with the declared schema, never an inferred one. With ``strict`` a file
    whose values do not fit the declared types fails the read instead of
    yielding NULLs.
    """
    spec = TABLES[name]
    if fmt == "parquet":
        if strict:
            _check_parquet_types(spark, spec, path)
        return spark.read.schema(spec.schema).parquet(path)
    reader = spark.read.schema(spec.schema).option("mode", "FAILFAST" if strict else "PERMISSIVE")
    if fmt == "json":
        if strict and (missing := set(spec.column_names) - set(spark.read.json(path).columns)):
            raise SchemaMismatch(f"{name}: no {', '.join(sorted(missing))} in {path}")
        return reader.json(path)
    if fmt == "csv":
        # Columns are matched by the names in the header, not by position.
        header = spark.read.option("header", True).csv(path).columns
        if missing := set(spec.column_names) - set(header):
            raise SchemaMismatch(f"{name}: no {', '.join(sorted(missing))} in {path}")
        kinds = dict(spec.columns)
        found = T.StructType([T.StructField(c, kinds.get(c, T.StringType())) for c in header])
        return reader.schema(found).option("header", True).csv(path).select(*spec.column_names)
    raise ValueError(f"unsupported format {fmt!r}")


def read_tables(spark: SparkSession, base: str, *names: str,
                fmt: str = "parquet") -> list[DataFrame]:
    """Read several tables stored as ``<base>/<name>.<fmt>``."""
    return [load_table(spark, n, f"{base}/{n}.{fmt}", fmt) for n in names]


def stream_table(spark: SparkSession, name: str, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A table's folder of Parquet files, or one file, as a stream of its rows."""
    reader = spark.readStream.schema(TABLES[name].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet"):
        # Streams read folders; a single file is named by a pattern that only it fits.
        folder, file = path.rsplit("/", 1)
        return reader.option("basePath", folder).parquet(f"{folder}/{file[:-1]}[{file[-1]}]")
    return reader.parquet(path)


def load_domain_tables(spark: SparkSession, source: str, target: str,
                       fmt: str = "parquet", names: tuple[str, ...] = DOMAIN_TABLES) -> DataFrame:
    """Read every table from ``source`` under its declared schema and commit
    them together to ``target``; return (table_name, row_count).

    A column that cannot be read as its declared type fails the job before
    anything counts. A rerun replaces the tables rather than appending. The
    count is taken from the written table, so it is the number written.
    """
    written = commit_tables(spark, target, {n: load_table(spark, n, f"{source}/{n}.{fmt}", fmt, strict=True) for n in names})
    counts = [table.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")) for name, table in written.items()]
    return reduce(DataFrame.unionByName, counts)
