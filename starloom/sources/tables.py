"""Reading the input tables of a load from a folder of Parquet files.

Each table is one ``<name>.parquet`` file or directory under the folder. The
readers select columns by name, so Parquet prunes the rest at the scan.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.derive import conform_types
from starloom.schema import CONTROL_SCHEMA, SALES_COLUMNS, SOURCE_SCHEMA, DimensionSpec
from starloom.sources.store import FileSystem


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any table of the folder, with the schema stored in its files."""
    return spark.read.parquet(table_path(folder, name))


def read_source(spark: SparkSession, folder: str, table: str = "car_sales") -> DataFrame:
    """The sales source table: the twelve sales columns plus ``loaded_at``."""
    df = read_table(spark, folder, table)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMA.fields])


def read_sales(spark: SparkSession, folder: str, table: str = "car_sales") -> DataFrame:
    """The source's twelve sales columns, without ``loaded_at``."""
    return read_source(spark, folder, table).select(*SALES_COLUMNS)


def read_control(spark: SparkSession, folder: str, table: str = "load_marks") -> DataFrame:
    df = read_table(spark, folder, table)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CONTROL_SCHEMA.fields])


def read_dimension(spark: SparkSession, folder: str, spec: DimensionSpec) -> DataFrame:
    df = read_table(spark, folder, spec.table)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def snapshot_at(source: DataFrame, as_of) -> DataFrame:
    """The source as it stood at ``as_of``: rows with ``loaded_at <= as_of``."""
    return source.where(F.col("loaded_at") <= F.lit(as_of))


def read_matching_files(spark: SparkSession, pattern: str, schema: T.StructType) -> DataFrame:
    """All Parquet files that ``pattern`` matches, with ``schema``'s columns and types.

    The files may hold the columns in another order, case or type. Their footers are read side by side, and files with
    one stored schema share a scan and its conversion; a value that doesn't convert fails the read.
    """
    files = FileSystem(spark).matching(pattern)
    with ThreadPoolExecutor(16) as pool:
        found = list(pool.map(lambda path: spark.read.parquet(path).schema, files))
    alike: dict[str, list[str]] = {}
    for path, own in zip(files, found):
        alike.setdefault(own.json(), []).append(path)
    scans = [conform_types(spark.read.schema(T.StructType.fromJson(json.loads(own))).parquet(*paths), schema) for own, paths in alike.items()]
    return reduce(DataFrame.unionByName, scans) if scans else spark.createDataFrame([], schema)


def query_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every row stored under ``path`` (a folder or glob), queried in SQL without registering it."""
    return spark.sql(f"SELECT * FROM {fmt}.`{path}`")
