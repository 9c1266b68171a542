"""Reading raw tables and writing warehouse tables as Parquet.

A table keeps its last few versions, each in a folder of its own, and readers take the newest one
that was finished.  A write overwrites the oldest version, so an interrupted one leaves the last
version in force, a table can be rebuilt from itself, and disk use doesn't grow with every run.
Partitioned tables can also be changed in place, partition by partition.  One writer per table is
assumed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, types as T

from playmart import schemas
from playmart.session import warehouse_root


#: Versions of a table that are kept; each new one overwrites the oldest.
KEPT = 3
#: Games are mostly JSON texts and hashed keys, which this codec stores in about half the bytes of the default one.
CODEC = "zstd"
#: An empty file of this name and a version's number marks its folder as finished.
MARK = "_version-"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Reads raw table ``name`` from ``source_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(source_dir, name))


class Warehouse:
    """Layered Parquet tables (``landing``, ``raw``, ``staging``, ``marts``) under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        return cls(spark, warehouse_root(spark, source_dir))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _files(self, path: str):
        """(Hadoop path, its file system)"""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder, folder.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _versions(self, layer: str, name: str) -> dict[int, str]:
        """Folder of every finished version of a table by its number."""
        found = {}
        for slot in range(KEPT):
            path = f"{self.path(layer, name)}/slot={slot}"
            folder, files = self._files(path)
            if files.exists(folder):
                names = [s.getPath().getName() for s in files.listStatus(folder)]
                found |= {int(n.removeprefix(MARK)): path for n in names if n.startswith(MARK)}
        return found

    def folder(self, layer: str, name: str) -> str:
        """Where the files of the newest finished version lie."""
        versions = self._versions(layer, name)
        return versions[max(versions)]

    def read(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The newest finished version, or None when the table has not been created yet.

        A partitioned table without rows has no file that tells its schema, so it needs ``schema``.
        """
        versions = self._versions(layer, name)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(versions[max(versions)]) if versions else None

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replaces the table with ``df``, which may be computed from it, and returns the stored table."""
        number = max(self._versions(layer, name), default=0) + 1
        path = f"{self.path(layer, name)}/slot={number % KEPT}"
        df.write.mode("overwrite").partitionBy(*partition_by or []).parquet(path, compression=CODEC)
        mark, files = self._files(f"{path}/{MARK}{number}")
        files.create(mark).close()
        return self.spark.read.schema(df.schema).parquet(path)

    def replace_partitions(self, df: DataFrame, layer: str, name: str, partition_by: list[str]) -> None:
        """Replaces the partitions that ``df`` has rows of, in the newest version; other files stay as they are."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(
            self.folder(layer, name), compression=CODEC)

    def log(self, name: str, schema: T.StructType) -> DataFrame | None:
        """An append-only log, or None before its first write."""
        try:
            return self.spark.read.schema(schema).parquet(self.path("logs", name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def append(self, df: DataFrame, name: str) -> None:
        """Adds rows to a log; a repeated append after a stop must leave out rows that are already there."""
        df.write.mode("append").parquet(self.path("logs", name))
