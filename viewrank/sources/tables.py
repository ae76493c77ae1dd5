"""Batch and streaming readers for the Parquet tables under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewrank.sources.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table `name` from folder `base` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a folder, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table `name` as a stream of its files, with its declared schema.

    A table stored as a folder streams its files as they land; a table
    stored as one file is picked out of `base` by name.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))


def read_events(
    spark: SparkSession,
    path: str,
    schema,
    fmt: str = "parquet",
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read events from files of `fmt` (parquet, json, csv, orc) with a declared schema, as a table or a stream.

    JSON lines whose fields do not fit the schema come back as nulls in those
    fields (permissive mode); validate them with `viewrank.sources.lines`
    where the exact kind of failure matters.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(schema).format(fmt)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    if fmt == "csv":
        reader = reader.option("header", "true")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
