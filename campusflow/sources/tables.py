"""Reading the back-office tables.

A location holds one Parquet dataset per table, ``{location}/{name}.parquet``
(a file or a folder of part files).  Reads use the declared schema, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from campusflow.sources.schemas import SCHEMAS


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan of one named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def read_stream_table(spark: SparkSession, location: str, name: str, max_files: int | None = None) -> DataFrame:
    """The same table read as a stream of files.

    ``location`` may hold either ``{name}.parquet`` as one file or a folder of
    that name that keeps receiving new part files.  A lone file is streamed by
    listing its parent folder with a file-name filter, since a file stream
    source needs a folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = table_path(location, name)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        raise FileNotFoundError(f"no table {name} at {path}")
    if fs.isDirectory(jvm_path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location.rstrip("/"))


class Tables(Mapping[str, DataFrame]):
    """Lazy mapping from table name to its DataFrame under one location.

    Other DataFrames can be supplied to stand in for a table (a filtered
    extract, a stream, a snapshot written by an earlier run).
    """

    def __init__(self, spark: SparkSession, location: str, overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.location, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def with_table(self, name: str, frame: DataFrame) -> "Tables":
        return Tables(self.spark, self.location, {**self._frames, name: frame})


def load_tables(spark: SparkSession, location: str) -> Tables:
    return Tables(spark, location)


def read_hierarchy(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Course-site nodes exported from the LMS (Parquet or JSON lines), with
    the declared node schema."""
    reader = spark.read.schema(SCHEMAS["lms_nodes"])
    if fmt == "json":
        return reader.json(path)
    return reader.format(fmt).load(path)
