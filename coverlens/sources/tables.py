"""Reading the landed tables with declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from coverlens import schemas


class Tables:
    """The landed input tables under one folder, each stored as ``<name>.parquet``.

    Every read declares its schema, so private record fields are never scanned
    unless ``records(private=True)`` asks for them.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def read(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def stream(self, name: str, schema, **options) -> DataFrame:
        """A table read as a stream of its files.

        A table stored as a folder is streamed directly; a table stored as a
        single file is streamed from its parent folder, filtered to its name.
        """
        reader = self.spark.readStream.schema(schema).options(**options)
        path = self.path(name)
        if is_single_file(self.spark, path):
            return reader.option("pathGlobFilter", f"{name}.parquet").parquet(self.base)
        return reader.parquet(path)

    def stamp(self, *names: str) -> str:
        """The state of some tables' files, to tell whether anything was added since."""
        return " ".join(f"{n}={file_stamp(self.spark, self.path(n))}" for n in names)

    def snapshots(self) -> DataFrame:
        return self.read("snapshots", schemas.SNAPSHOTS)

    def pages(self) -> DataFrame:
        return self.read("api_pages", schemas.API_PAGES)

    def records(self, private: bool = False) -> DataFrame:
        return self.read("raw_records", schemas.RAW_RECORDS_FULL if private else schemas.RAW_RECORDS_PUBLIC)

    def roster(self) -> DataFrame | None:
        """The staff roster, or None when it is missing (no roster is not an error)."""
        return read_optional(self.spark, self.path("staff_roster"), schemas.STAFF_ROSTER)

    def view_requests(self) -> DataFrame:
        return self.read("view_requests", schemas.VIEW_REQUESTS)

    def unit_types(self) -> DataFrame:
        return self.read("unit_types", schemas.UNIT_TYPES)


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as its calls take it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_single_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names one file rather than a folder of part files."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def file_stamp(spark: SparkSession, path: str) -> str:
    """A text that changes when files of a table are added, removed or replaced; no data is read."""
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return "none"
    held = fs.getContentSummary(hpath)
    return f"{fs.getFileStatus(hpath).getModificationTime()}/{held.getLength()}/{held.getFileCount()}"


def read_optional(spark: SparkSession, path: str, schema, fmt: str = "parquet", **options) -> DataFrame | None:
    """Read a table that may be absent; None when the path does not exist."""
    try:
        return spark.read.schema(schema).options(**options).format(fmt).load(path)
    except AnalysisException:
        return None


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a roster exported as CSV with a header, every cell as text; None when missing."""
    return read_optional(
        spark, path, schemas.STAFF_ROSTER, fmt="csv", header="true", escape='"', multiLine="true"
    )
