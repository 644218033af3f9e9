"""CSV at the edges: reading exported tables, appending run outputs, writing final exports.

Reading follows what the listing exports look like: a header line, fields
quoted with '"' and possibly spanning lines, an optional UTF-8 byte order
mark, rows that are too short (padded with NULL) or too long (skipped), and
'N/A' or empty fields standing for NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeworks.functions.text import strip
from placeworks.sources.batches import BatchOutputs
from placeworks.sources.tables import LEDGER_SCHEMA
from placeworks.sources.versions import table_versions

OVERFLOW = "_overflow"
RECORD = "_record"
NULL_TOKENS = ("N/A",)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, null_tokens: tuple[str, ...] = NULL_TOKENS,
             keep_overflow: bool = False) -> DataFrame:
    """Read CSV with an explicit schema.

    Rows with more fields than the schema are dropped (or kept with
    ``keep_overflow``, flagged in ``_overflow``); short rows are padded with
    NULL, so keys of failed rows are not lost.
    """
    # The reader keeps the text of records of another length; long ones are told by counting fields.
    with_record = T.StructType(list(schema.fields) + [T.StructField(RECORD, T.StringType(), True)])
    df = (spark.read.schema(with_record)
          .option("header", True).option("multiLine", True).option("escape", '"').option("columnPruning", False)
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", RECORD)
          .option("encoding", "UTF-8").option("enforceSchema", True).csv(path))
    # Spark refuses to read that text alone, so a part of no length of the first field goes with it.
    record = F.concat_ws("", F.col(RECORD), F.substring(F.col(schema.fields[0].name).cast("string"), 1, 0))
    fields = F.regexp_count(record, F.lit(r'(?s)(?:^|,)(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'))
    overflow = F.coalesce(fields > len(schema.fields), F.lit(False))
    if not keep_overflow:
        df = df.filter(~overflow)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c.isin(*null_tokens) | (c == ""), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    if keep_overflow:
        cols.append(overflow.alias(OVERFLOW))
    return df.select(cols)


def _flat(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON text, booleans as 'True'/'False', for CSV."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        elif isinstance(f.dataType, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        cols.append(c.alias(f.name))
    return df.select(cols)


# Quotes are doubled, spaces at the ends stay, and '' is an empty field, as NULL is.
WRITE_OPTIONS = {"header": True, "escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": False,
                 "ignoreTrailingWhiteSpace": False, "quoteAll": True}


def csv_append(df: DataFrame, path: str) -> None:
    """Append rows to the table at ``path`` (created when absent), each part file with a header."""
    _flat(df).write.mode("append").options(**WRITE_OPTIONS).csv(path)


def csv_export(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write a final table in a fixed column order; an existing export is never replaced."""
    _flat(df.select(*columns)).write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def csv_publish(df: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Write the next version of the published table at ``path`` and read it back as text.

    Readers take the latest version, so a second export replaces the first.
    """
    spark = df.sparkSession
    csv_export(df, table_versions(spark, path)[1], columns)
    return published(spark, path, columns)


def published(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The latest published version of a table; every value is text, and empty fields are NULL."""
    layout = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return csv_scan(spark, table_versions(spark, path)[0], layout, null_tokens=())


OUTCOME_LAYOUT = T.StructType([T.StructField("key", T.StringType()), T.StructField("reason", T.StringType()),
                               T.StructField("run_id", T.LongType()), T.StructField("written_at", T.StringType())])
_FOLDERS = [T.StructField(c, T.StringType()) for c in ("attempt", "stage", "status")]


class OutcomeTables:
    """The outcomes of runs as CSV tables, one per stage and status; each run is appended once, as a whole."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.batches, self.tables = spark, BatchOutputs(spark, folder), f"{folder.rstrip('/')}/tables"

    def append(self, ledger: DataFrame, run_id: int) -> bool:
        """Append the ledger rows of one run; nothing happens if they were appended before."""
        if self.batches.committed(run_id):
            return False
        attempt = self.batches.new_attempt(run_id)
        rows = ledger.filter(F.col("run_id") == run_id).withColumn(
            "written_at", F.date_format("written_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        rows.select("stage", "status", *OUTCOME_LAYOUT.names).write.partitionBy("stage", "status") \
            .options(**WRITE_OPTIONS).csv(f"{self.tables}/attempt={attempt}")
        return self.batches.commit(attempt)

    def read(self) -> DataFrame:
        """All tables as one; empty fields are NULL."""
        layout, counting = T.StructType([*OUTCOME_LAYOUT, *_FOLDERS]), self.batches.commits()
        if not counting:
            return self.spark.createDataFrame([], LEDGER_SCHEMA).select("stage", "status", *OUTCOME_LAYOUT.names)
        rows = self.spark.read.schema(layout).options(header=True, multiLine=True, escape='"').csv(self.tables) \
            .filter(F.col("attempt").isin(counting))
        text = lambda c: F.nullif(c, F.lit("")).alias(c)
        return rows.select("stage", "status", text("key"), text("reason"), "run_id",
                           F.col("written_at").cast("timestamp_ntz").alias("written_at"))


# The curated lists: file name, the kind of label it holds, and whether rows name a parent category.
TAXONOMY_FILES = [("category.csv", "category", False), ("catesub.csv", "sub_category", True),
                  ("danhmucdanhgia.csv", "criterion", True), ("features.csv", "feature", True)]


def taxonomy_records(spark: SparkSession, folder: str, files=TAXONOMY_FILES) -> DataFrame:
    """The labelled records of the curated lists as (kind, line, category, label), trimmed; '' counts as missing.

    ``line`` numbers a file's records from 1. Each list is read as one partition, so lines follow the file.
    """
    parts = []
    for name, kind, has_parent in files:
        columns = ["category", "label"] if has_parent else ["label"]
        layout = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        rows = csv_scan(spark, f"{folder.rstrip('/')}/{name}", layout, null_tokens=()).coalesce(1)
        parent = F.nullif(strip("category"), F.lit("")) if has_parent else F.lit(None).cast("string")
        parts.append(rows.select(F.lit(kind).alias("kind"), (F.monotonically_increasing_id() + 1).cast("int").alias("line"),
                                 parent.alias("category"), F.nullif(strip("label"), F.lit("")).alias("label")))
    return reduce(DataFrame.unionByName, parts).filter(F.col("label").isNotNull())


def taxonomy_scan(spark: SparkSession, folder: str, files=TAXONOMY_FILES) -> DataFrame:
    """Load the category taxonomy from its CSV lists as (kind, category, label, seq).

    Each list is read as one partition (multi-line CSV files are not split), so
    ``seq`` follows file order; sequences of later files continue after
    earlier ones.  Labels keep their spaces; consumers trim them.
    """
    parts = []
    for offset, (name, kind, has_parent) in enumerate(files):
        cols = [T.StructField("category", T.StringType()), T.StructField("label", T.StringType())] if has_parent \
            else [T.StructField("label", T.StringType())]
        rows = csv_scan(spark, f"{folder.rstrip('/')}/{name}", T.StructType(cols)).coalesce(1)
        parent = F.col("category") if has_parent else F.lit(None).cast("string")
        parts.append(rows.select(F.lit(kind).alias("kind"), parent.alias("category"), "label",
                                 F.lit(offset).alias("_file"), F.monotonically_increasing_id().alias("_row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    place = F.row_number().over(Window.orderBy("_file", "_row")) - 1
    return out.filter(F.col("label").isNotNull()).select("kind", "category", "label", place.alias("seq"))
