"""Reading raw extracts: Parquet tables and delimited text files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dimforge.sources.manifest import MANIFEST, SourceSpec


def read_csv_source(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    delimiter: str = ",",
    encoding: str = "UTF-8",
    null_value: str = "",
    infer_types: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read a delimited file with a header row.

    Fields may be quoted; a quoted field may hold the delimiter, and two
    double quotes inside it stand for one. Lines may end in CRLF. Large
    files are split over many tasks; only files with line breaks inside quoted
    fields need ``multi_line``, which reads each file in one task and such a
    break as a single newline. With a
    declared schema nothing is inferred, so text such as ``00123`` keeps its
    zeros when declared as string; without one every column is read as text,
    unless ``infer_types`` asks Spark to sample the file for types (for
    unknown files; it costs an extra pass and turns ``00123`` into 123).
    Malformed rows fail the read instead of being silently dropped.

    By default an empty field is NULL. Files that mark NULL explicitly (for
    example ``\\N``) pass it as ``null_value``; a quoted empty field then
    reads as empty text.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", delimiter)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", null_value)
    )
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_types:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_source(spark: SparkSession, spec: SourceSpec, source_dir: str) -> DataFrame:
    """Read one source of the manifest from ``source_dir``."""
    path = spec.path(source_dir)
    if spec.format == "csv":
        return read_csv_source(spark, path, spec.schema, null_value=spec.null_value, multi_line=spec.multi_line)
    return spark.read.format(spec.format).load(path)


def try_read_source(spark: SparkSession, spec: SourceSpec, source_dir: str) -> DataFrame | None:
    """The source as a DataFrame, or None when there is no such file or its folder is empty."""
    try:
        df = read_source(spark, spec, source_dir)
        df.schema
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    return df


def source_exists(spark: SparkSession, spec: SourceSpec, source_dir: str) -> bool:
    """True when the source's file can be resolved (its schema is readable)."""
    return try_read_source(spark, spec, source_dir) is not None


def read_raw_tables(
    spark: SparkSession, source_dir: str, manifest: Iterable[SourceSpec] = MANIFEST
) -> dict[str, DataFrame]:
    """All sources of the manifest as lazy DataFrames, keyed by table name."""
    return {spec.name: read_source(spark, spec, source_dir) for spec in manifest}
