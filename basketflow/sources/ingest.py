"""Loading several invoice-line extracts as one checked table.

Headers are normalised per extract before the union: surrounding blanks are
removed and inner blanks deleted ('Customer ID' becomes 'CustomerID'); of
repeated names the first is kept. Normalising each input first means a header
spelled differently in one extract cannot silently drop that extract's column.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from basketflow.functions.ids import canonical_float_id, canonical_text_id
from basketflow.sources import sinks
from basketflow.sources.tables import LINE_COLUMNS, table_path

REQUIRED_COLUMNS = tuple(LINE_COLUMNS)


class MissingColumnsError(ValueError):
    """An extract lacks required columns after header normalisation."""

    def __init__(self, extract: str, missing: list[str]):
        self.extract = extract
        self.missing = missing
        super().__init__(f"{extract}: missing required columns {missing}")


def normalise_header(name: str) -> str:
    return re.sub(r"\s+", "", name.strip())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns to their normalised headers, keeping the first of repeated names."""
    original = df.columns
    positional = [f"_c{i}" for i in range(len(original))]
    renamed = df.toDF(*positional)
    seen: dict[str, str] = {}
    for pos, name in zip(positional, original):
        seen.setdefault(normalise_header(name), pos)
    return renamed.select(*[F.col(pos).alias(name) for name, pos in seen.items()])


def missing_columns(columns: list[str], required=REQUIRED_COLUMNS) -> list[str]:
    present = set(columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, extract: str, required=REQUIRED_COLUMNS) -> DataFrame:
    """Fail before any job runs, naming the required columns the extract lacks."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise MissingColumnsError(extract, missing)
    return df


def column_presence(spark: SparkSession, extracts: dict[str, list[str]], required=REQUIRED_COLUMNS) -> DataFrame:
    """Per extract and required name: present after normalisation, and the extract's missing count."""
    rows = []
    for extract, columns in extracts.items():
        normalised = {normalise_header(c) for c in columns}
        missing = sum(1 for r in required if r not in normalised)
        rows.extend((extract, r, r in normalised, missing) for r in required)
    return spark.createDataFrame(rows, "extract string, column_name string, present boolean, missing_count int")


def canonical_lines(df: DataFrame, source: str) -> DataFrame:
    """Cast one normalised extract to the unified line schema and tag its source.

    CustomerID becomes the canonical text id (a float gives its integer digits,
    NaN gives null) and UnitPrice becomes decimal cents, rounded half away from zero.
    """
    fields = dict(df.dtypes)
    cust = F.col("CustomerID")
    customer = canonical_float_id(cust) if fields["CustomerID"] in ("double", "float") else canonical_text_id(cust.cast("string"))
    return df.select(
        F.col("InvoiceNo").cast("string").alias("InvoiceNo"),
        F.col("StockCode").cast("string").alias("StockCode"),
        F.col("Description").cast("string").alias("Description"),
        F.col("Quantity").cast("bigint").alias("Quantity"),
        F.col("InvoiceDate").cast("timestamp_ntz").alias("InvoiceDate"),
        F.round(F.col("UnitPrice").cast("decimal(20,6)"), 2).cast("decimal(12,2)").alias("UnitPrice"),
        customer.alias("CustomerID"),
        F.col("Country").cast("string").alias("Country"),
        F.lit(source).alias("source"),
    )


def load_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract with its own header, normalise and check it."""
    raw = spark.read.parquet(table_path(root, name))
    return require_columns(normalize_columns(raw), name)


def ingest(spark: SparkSession, root: str, names=("invoice_lines", "legacy_invoice_lines")) -> DataFrame:
    """Union-all by name of the canonicalised extracts, repeats kept, with ``source``.

    Every extract is checked before anything is read, so a missing column fails
    the whole load.
    """
    checked = [(name, load_extract(spark, root, name)) for name in names]
    parts = [canonical_lines(df, name) for name, df in checked]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


CSV_TYPES = {"Quantity": "bigint", "InvoiceDate": "timestamp_ntz", "UnitPrice": "decimal(20,6)"}


def load_csv_extract(spark: SparkSession, path: str, name: str, time_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> DataFrame:
    """Read one extract from headered text, with column types fixed by normalised name.

    Times are in ``time_format``. An unreadable time or number fails the job; empty text is null.
    """
    header = spark.read.options(**sinks.CSV_OPTIONS).option("multiLine", True).csv(path).columns
    schema = StructType([StructField(h, _parse_datatype_string(CSV_TYPES.get(normalise_header(h), "string"))) for h in header])
    lines = require_columns(normalize_columns(sinks.read_csv(spark, path, schema, timestampNTZFormat=time_format)), name)
    return lines.withColumns({c: F.nullif(F.col(c), F.lit("")) for c, kind in lines.dtypes if kind == "string"})


def ingest_csv(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``ingest`` for extracts that are headered text, given as name and path."""
    checked = {name: load_csv_extract(spark, path, name) for name, path in paths.items()}
    return reduce(DataFrame.unionByName, [canonical_lines(df, name) for name, df in checked.items()])


# Copies of one line that are written out at a time.
COPIES_AT_ONCE = 4096


def repeated(lines: DataFrame, copies: str) -> DataFrame:
    """Every line as often as its column ``copies`` says."""
    start = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(copies), F.lit(COPIES_AT_ONCE).cast("bigint")))
    last = F.least(F.col("_start") + COPIES_AT_ONCE - 1, F.col(copies))
    return lines.withColumn("_start", start).withColumn("_copy", F.explode(F.sequence("_start", last))).select(*LINE_COLUMNS)


def missing_copies(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Copies of the batch's lines that the history lacks to have as many as the batch."""
    both = batch.select(*LINE_COLUMNS, F.lit(1).alias("_new")).unionAll(history.select(*LINE_COLUMNS, F.lit(-1).alias("_new")))
    more = both.groupBy(*LINE_COLUMNS).agg(F.sum("_new").alias("_n"))
    return repeated(more.where("_n > 0"), "_n")


def merge_extracts(lines: DataFrame) -> DataFrame:
    """One history from extracts that may overlap, told apart by ``source``.

    Lines are the same if all their columns are equal, null equal to null. Each is kept as often as the extract
    with most copies of it has it: repeats within an extract stay, lines that several extracts share do not add up.
    """
    # Equal lines are brought together once, which serves both counts; few lines repeat, so counting before that saves nothing.
    copies = lines.repartition(*LINE_COLUMNS).groupBy(*LINE_COLUMNS, "source").agg(F.count("*").alias("_n")).groupBy(*LINE_COLUMNS).agg(F.max("_n").alias("_n"))
    return repeated(copies, "_n")


def overlap_report(lines: DataFrame, merged: DataFrame) -> DataFrame:
    """Lines by extract, then 'merged' and the number that merging removed."""
    counts = lines.groupBy("source").agg(F.count("*").alias("lines"))
    total, kept = (df.agg(F.count("*").alias(name)) for df, name in ((lines, "total"), (merged, "kept")))
    sums = total.crossJoin(kept).select(F.expr("stack(2, 'merged', kept, 'removed', total - kept) as (source, lines)"))
    return counts.unionByName(sums)
