"""Writers for result tables.

Results are written as Parquet (or headered CSV where a text export is wanted)
and read back, so later stages start from the written table rather than from
the whole lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Quotes are escaped by doubling; blanks at either end of a value and line breaks within it are part of it.
CSV_OPTIONS = {
    "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


# A value may hold line breaks, so one task reads a whole text file; this bounds what it reads.
CSV_FILE_ROWS = 500_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", file_rows: int = CSV_FILE_ROWS) -> None:
    """Headered text export without an index column, in files of at most ``file_rows`` rows; null is an empty field."""
    df.write.mode(mode).options(**CSV_OPTIONS, maxRecordsPerFile=file_rows).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType, **options) -> DataFrame:
    """Headered text with fixed column types; a value that can't be read as its type fails the job."""
    return spark.read.schema(schema).options(**CSV_OPTIONS | {"multiLine": True, "mode": "FAILFAST", "enforceSchema": True} | options).csv(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return the table read back."""
    write_parquet(df, path)
    return spark.read.parquet(path)
