"""CSV readers and Parquet readers and writers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.running import running_total
from ..schema import DECLARED_CSV_SCHEMA
from ..workspace import fresh_dir, qualified
from .feed import schema_check

CORRUPT_COLUMN = "_corrupt_record"


def read_csv_typed(
    spark: SparkSession, path: str, schema: T.StructType = DECLARED_CSV_SCHEMA, enforce_header: bool = False
) -> DataFrame:
    """CSV files with a header row, read with a declared schema (no inference pass).

    Fields bind to the schema by position.  With ``enforce_header`` the header names must
    match the schema or the read fails.
    """
    return (
        spark.read.option("header", True)
        .option("enforceSchema", not enforce_header)
        .schema(schema)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """CSV files with names from the header and types from a scan of the values.

    Inference costs one extra pass; ``sampling_ratio`` below 1 scans a sample instead.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .csv(path)
    )


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The text lines of all files at or below ``path``, numbered from 1 in each file: file_path,
    line_no, line, and the keys found in folder names.

    A large file is read in blocks by many tasks.  A line's number is its place in its block
    after the lines of the blocks before.
    """
    block = [F.col(f"_metadata.{name}").alias(name) for name in ("file_path", "file_block_start")]
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line").select("*", *block)
    lines = lines.withColumns({"at": F.monotonically_increasing_id(), "one": F.lit(1)})
    lines = running_total(lines, "file_path", "file_block_start", ["at"], "one", "earlier")
    return lines.withColumn("line_no", (F.col("earlier") + 1).cast("int")).drop("file_block_start", "at", "one", "earlier")


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The numbered lines of files stored under ``<path>/file_id=<id>/``: (file_id, line_no,
    line)."""
    return numbered_lines(spark, path).select(F.col("file_id").cast("long"), "line_no", "line")


def read_csv_quarantine(
    spark: SparkSession,
    path: str,
    schema: T.StructType = DECLARED_CSV_SCHEMA,
    staging: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: parsed rows, and the raw text of records Spark could not parse.

    Spark fills the corrupt-record column only for the columns a query parses, and
    refuses a query over that column alone.  So the full parse is saved once to a
    Parquet staging folder (``staging``, default a new folder in the shared workspace)
    and both outputs are read from it: one parse, consistent good/bad split.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])
    parsed = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .schema(full)
        .csv(path)
    )
    staging = staging or fresh_dir(spark, "csv_parse")
    parsed.write.mode("overwrite").parquet(staging)
    saved = spark.read.parquet(staging)
    good = saved.where(F.col(CORRUPT_COLUMN).isNull()).select(*[f.name for f in schema.fields])
    # Columns found in the folder names (such as file_id) tell where a bad line is from.
    folders = [c for c in saved.columns if c not in schema.names and c != CORRUPT_COLUMN]
    bad = saved.where(F.col(CORRUPT_COLUMN).isNotNull()).select(*folders, F.col(CORRUPT_COLUMN).alias("line"))
    return good, bad


def _assert_not_reading(df: DataFrame, path: str) -> None:
    """Raise if ``df`` reads at, above or below ``path``.

    Compares the folders that its scans start from, so the time does not grow with the
    number of files in them.
    """
    target = qualified(df.sparkSession, path).rstrip("/") + "/"
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        if leaf.getClass().getSimpleName() != "LogicalRelation" or "HadoopFsRelation" not in leaf.relation().getClass().getName():
            continue
        roots = leaf.relation().location().rootPaths()
        for root in (roots.apply(i).toString().rstrip("/") + "/" for i in range(roots.size())):
            root = qualified(df.sparkSession, root).rstrip("/") + "/"
            if root.startswith(target) or target.startswith(root):
                raise ValueError(f"refusing to overwrite {path}: the DataFrame reads from it")


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet dataset at ``path`` with ``df``.

    Refuses to overwrite a folder that ``df`` itself reads, since the old files would be
    deleted before they are read.
    """
    _assert_not_reading(df, path)
    df.write.mode("overwrite").parquet(path)


def write_partitioned(
    df: DataFrame, path: str, by: list[str], dynamic: bool = False, rebalance: bool = True
) -> None:
    """Write Parquet with one folder per value of ``by``.

    Static mode (default) replaces the whole dataset, dropping partitions absent from
    ``df``; dynamic mode replaces only the partitions ``df`` contains.  The mode is a
    writer option, so the session's settings are left alone.

    With ``rebalance`` rows are first clustered by the partition columns with Spark's
    rebalance hint: each folder is written by few tasks instead of every task writing a
    small file into every folder, and adaptive execution splits a value holding a large
    share of the rows into several advisory-sized tasks, so a hot value does not become
    one huge task.
    """
    _assert_not_reading(df, path)
    mode = "dynamic" if dynamic else "static"
    if rebalance:
        df = df.hint("rebalance", *by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*by)
        .parquet(path)
    )


def write_compacted(df: DataFrame, path: str, max_rows_per_file: int = 1_000_000) -> int:
    """Write Parquet in as few files as the row cap allows; returns the file target.

    The row count (cheap: a pruned scan, or Parquet footers) fixes the number of files,
    ``ceil(rows / cap)``; a round-robin repartition to that count gives files of equal
    size, and the writer's ``maxRecordsPerFile`` guarantees the cap.
    """
    _assert_not_reading(df, path)
    rows = df.count()
    files = max(1, math.ceil(rows / max_rows_per_file))
    (
        df.repartition(files)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_rows_per_file)
        .parquet(path)
    )
    return files


def read_parquet_merged(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files under the union of their schemas; columns a file lacks are
    NULL in its rows.  Conflicting types for one column raise."""
    return spark.read.option("mergeSchema", True).parquet(*paths)


def read_pruned(spark: SparkSession, path: str, predicate: Column | str) -> DataFrame:
    """Read a partitioned dataset keeping only rows matching ``predicate``; a predicate
    on partition columns prunes whole folders before any file is opened."""
    df = spark.read.parquet(path)
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


_TYPE_NAMES = {
    T.StringType: "string",
    T.DoubleType: "double",
    T.IntegerType: "int",
    T.LongType: "bigint",
    T.BooleanType: "boolean",
    T.DateType: "date",
    T.TimestampType: "timestamp",
}


def _type_name(dt: T.DataType) -> str:
    return _TYPE_NAMES.get(type(dt), dt.simpleString())


def validate_schema(spark: SparkSession, path: str, expected: T.StructType = DECLARED_CSV_SCHEMA) -> DataFrame:
    """Compare the CSV files at or below ``path`` with ``expected``, by each file's own header and
    values.

    One row per finding: ``(column_name, expected_type, actual_type, status, files)`` where status
    is ok, missing, unexpected or type_mismatch, and files the number of files it holds for.  Types
    are int, double or string.  Keys in folder names are no columns of the files.
    """
    lines = numbered_lines(spark, path).select(F.xxhash64("file_path").alias("file_id"), "line_no", "line")
    found = schema_check(lines, [(f.name, _type_name(f.dataType)) for f in expected.fields])
    return found.groupBy("column_name", "expected_type", "actual_type", "status").agg(F.count("*").alias("files"))
