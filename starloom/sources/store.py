"""Where the load keeps its state: a warehouse root with versioned tables.

Stock Spark cannot ``MERGE`` into Parquet, and overwriting a path while it is
being read deletes the input before the job fails. Every replacement is
therefore written to a new numbered directory under the table's path and only
then made current, by registering that directory in the session catalog. A
version counts once its ``_SUCCESS`` marker exists, so a failed write leaves
the previous version current and readable. Appends (the control table) add
files to the current version.

Paths go through Hadoop's ``FileSystem``, so the same code runs on a local
disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{6})$")

_PARTS = "_parts.json"

# Layers of the warehouse, each a schema in the session catalog.
LAYERS = ("source", "bronze", "silver", "gold", "control")


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written state.

    It is read from ``spark.checkpoint.dir`` (or the directory already set on
    the context). Only a local-mode session with neither gets a fresh
    temporary folder, which is then also set as its checkpoint directory.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="starloom-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job's written state, under :func:`work_root`."""
    return f"{work_root(spark)}/starloom/{label}-{uuid.uuid4().hex[:12]}"


class FileSystem:
    """The few file operations that plans need, on any file system that Spark reaches."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        p = self._path(path)
        return bool(p.getFileSystem(self._conf).exists(p))

    def children(self, path: str) -> list[str]:
        p = self._path(path)
        fs = p.getFileSystem(self._conf)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def write_marker(self, path: str) -> None:
        self.write_text(path, "")

    def matching(self, pattern: str) -> list[str]:
        """The paths that a pattern matches, in order."""
        p = self._path(pattern)
        return sorted(str(s.getPath()) for s in p.getFileSystem(self._conf).globStatus(p) or [])

    def write_text(self, path: str, text: str) -> None:
        p = self._path(path)
        stream = p.getFileSystem(self._conf).create(p, True)
        stream.write(bytearray(text, "utf-8"))
        stream.close()

    def read_text(self, path: str) -> str:
        p = self._path(path)
        stream = p.getFileSystem(self._conf).open(p)
        text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return text


def _part_name(value: int | None) -> str:
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)


class Warehouse:
    """Tables of one load, under ``root`` and the schemas ``{prefix}{layer}``.

    ``prefix`` keeps the catalog names of independent loads in one session
    apart; a production load leaves it empty.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._fs = FileSystem(spark)

    # -- names -------------------------------------------------------------
    def schema_name(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def table_name(self, layer: str, table: str) -> str:
        return f"{self.schema_name(layer)}.{table}"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def ensure_layers(self) -> None:
        """Create the layer schemas if they are missing."""
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.schema_name(layer)} LOCATION '{self.root}/{layer}'"
            )

    # -- versioned tables ----------------------------------------------------
    def versions(self, layer: str, table: str) -> list[int]:
        """Committed versions (with a ``_SUCCESS`` marker), oldest first."""
        base = self.path(layer, table)
        return [v for v in sorted(self._partial_versions(layer, table))
                if self._fs.exists(f"{base}/v{v:06d}/_SUCCESS")]

    def current_path(self, layer: str, table: str) -> str | None:
        """The newest committed version; older ones are not inspected once it is found."""
        base = self.path(layer, table)
        for v in sorted(self._partial_versions(layer, table), reverse=True):
            if self._fs.exists(f"{base}/v{v:06d}/_SUCCESS"):
                return f"{base}/v{v:06d}"
        return None

    def exists(self, layer: str, table: str) -> bool:
        return self.current_path(layer, table) is not None

    def read(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The current version; with ``schema``, an empty relation of it when absent."""
        current = self.current_path(layer, table)
        if current is None:
            if schema is None:
                raise FileNotFoundError(self.path(layer, table))
            return self.spark.createDataFrame([], schema)
        if schema is None:
            return self.spark.read.parquet(current)
        return self.spark.read.schema(schema).parquet(current).select(*schema.fieldNames())

    def replace(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version, make it current and return it read back.

        The old version stays readable until the new one is complete, so the
        input of ``df`` may be this very table.
        """
        vs = self._partial_versions(layer, table)
        nxt = (max(vs) + 1) if vs else 1
        target = f"{self.path(layer, table)}/v{nxt:06d}"
        df.write.mode("errorifexists").option("compression", "snappy").parquet(target)
        self._register(layer, table, target)
        return self.spark.read.schema(df.schema).parquet(target)

    def append(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Add ``df``'s rows to the current version (creating the first one)."""
        current = self.current_path(layer, table)
        if current is None:
            return self.replace(layer, table, df)
        df.write.mode("append").option("compression", "snappy").parquet(current)
        self._register(layer, table, current)
        return self.spark.read.schema(df.schema).parquet(current)

    def seed(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as the table's first version unless the table exists."""
        if self.exists(layer, table):
            return self.read(layer, table)
        return self.replace(layer, table, df)

    def _partial_versions(self, layer: str, table: str) -> set[int]:
        out = set()
        for name in self._fs.children(self.path(layer, table)):
            m = _VERSION.match(name)
            if m:
                out.add(int(m.group(1)))
        return out

    def _register(self, layer: str, table: str, location: str) -> None:
        name = self.table_name(layer, table)
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema_name(layer)}")
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")

    # -- tables replaced in parts ---------------------------------------------
    # Each version holds only the parts that it writes, and a small list of all parts with
    # the folders of their rows, some in earlier versions. A version counts once its list is there.
    def parts(self, layer: str, table: str) -> tuple[str, dict[str, list[str]]] | None:
        """The column that the current version is parted by, and each part's folders; None without a table."""
        base = self.path(layer, table)
        for v in sorted(self._partial_versions(layer, table), reverse=True):
            if self._fs.exists(f"{base}/v{v:06d}/{_PARTS}"):
                listed = json.loads(self._fs.read_text(f"{base}/v{v:06d}/{_PARTS}"))
                return listed["column"], listed["parts"]
        return None

    def write_parts(self, layer: str, table: str, df: DataFrame, column: str, how: str = "all",
                    values: list[int | None] | None = None, gather: bool = True) -> None:
        """Store ``df`` by its integer ``column`` as the next version.

        ``how`` tells what becomes of the rows stored so far: with ``all`` they go, with ``changed``
        only those in parts that ``df`` has (or in those with ``values``), and with ``add`` none. Other parts are
        neither read nor written, and earlier versions stay whole. Without ``gather``, rows are not shuffled
        to meet their part: each task writes a file for every part that it has rows of.
        """
        stored = self.parts(layer, table)
        if stored and how != "all" and stored[0] != column:
            raise ValueError(f"{self.path(layer, table)} is stored by {stored[0]}, not by {column}")
        version = f"v{max(self._partial_versions(layer, table), default=0) + 1:06d}"
        base = self.path(layer, table)
        # One file a part, unless it is large: adaptive execution splits and joins the partitions.
        (df.hint("rebalance", column) if gather else df).write.partitionBy(column).parquet(f"{base}/{version}")
        gone = {_part_name(v) for v in values or []}
        parts = {v: folders for v, folders in stored[1].items() if v not in gone} if stored and how != "all" else {}
        for name in self._fs.children(f"{base}/{version}"):
            if name.startswith(f"{column}="):
                value = name.split("=", 1)[1]
                parts[value] = [*(parts.get(value, []) if how == "add" else []), f"{version}/{name}"]
        self._fs.write_text(f"{base}/{version}/{_PARTS}", json.dumps({"column": column, "parts": parts}))
        schema = T.StructType([f for f in df.schema.fields if f.name != column])
        self._register_folders(layer, table, schema, [f"{base}/{f}" for part in parts.values() for f in part])

    def read_parts(self, layer: str, table: str, schema: T.StructType, values: list[int | None] | None = None) -> DataFrame:
        """The rows of all parts, or of those with ``values``; no other folder is opened."""
        _, parts = self.parts(layer, table) or ("", {})
        if values is not None:
            wanted = {_part_name(v) for v in values}
            parts = {v: folders for v, folders in parts.items() if v in wanted}
        folders = [f"{self.path(layer, table)}/{f}" for part in parts.values() for f in part]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _register_folders(self, layer: str, table: str, schema: T.StructType, folders: list[str]) -> None:
        """Make the table's name a view of the given folders, which replaces the old view at once."""
        name = self.table_name(layer, table)
        columns = ", ".join(f"cast(`{f.name}` as {f.dataType.simpleString()}) as `{f.name}`" for f in schema.fields)
        nothing = ", ".join(f"cast(null as {f.dataType.simpleString()}) as `{f.name}`" for f in schema.fields)
        by_version: dict[str, list[str]] = {}
        for folder in folders:
            by_version.setdefault(folder.rsplit("/", 1)[0], []).append(folder.rsplit("/", 1)[1])
        reads = [f"SELECT {columns} FROM parquet.`{version}/{{{','.join(names)}}}`" for version, names in by_version.items()]
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema_name(layer)}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS " + (" UNION ALL ".join(reads) or f"SELECT {nothing} WHERE false"))

    # -- partitioned layer (silver) -----------------------------------------
    def write_partition(self, layer: str, table: str, df: DataFrame, column: str, value: str) -> None:
        """Replace one partition ``column=value`` of a partitioned table.

        Dynamic partition overwrite stages the files and swaps only that
        partition at commit, so a rerun replaces the batch instead of adding
        it twice, and other partitions are never touched.
        """
        base = self.path(layer, table)
        tagged = df.withColumn(column, F.lit(value))
        (tagged
           .write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .option("compression", "snappy")
           .partitionBy(column)
           .parquet(base))
        name = self.table_name(layer, table)
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema_name(layer)}")
        if not self.spark.catalog.tableExists(name):
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tagged.schema.fields)
            self.spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (`{column}`) "
                           f"LOCATION '{base}'")
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        else:
            quoted = value.replace("'", "\\'")
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (`{column}` = '{quoted}')")
        self.spark.sql(f"REFRESH TABLE {name}")

    def read_partitioned(self, layer: str, table: str, schema: T.StructType, column: str,
                         values: list[str] | None = None, but: str | None = None) -> DataFrame:
        """All partitions (or ``values``, or all ``but`` one) of a partitioned table, without ``column``."""
        base = self.path(layer, table)
        if not self._fs.exists(base) or not any(c.startswith(f"{column}=") for c in self._fs.children(base)):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(
            T.StructType(schema.fields + [T.StructField(column, T.StringType())])
        ).option("basePath", base).parquet(base)
        if values is not None:
            df = df.where(F.col(column).isin(values))
        if but is not None:
            df = df.where(F.col(column) != but)
        return df.select(*schema.fieldNames())

    def partition_values(self, layer: str, table: str, column: str) -> list[str]:
        base = self.path(layer, table)
        return sorted(c.split("=", 1)[1] for c in self._fs.children(base) if c.startswith(f"{column}="))
