"""Loading semicolon-separated CSV files into typed tables.

Columns are matched to the target by header name; values are read as text
and cast with ``try_cast``, so a value the target type cannot hold makes the
row a reject instead of failing the load. Rows without a key, and repeats of
a key (the first row in file and line order wins), are rejected too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ..state import TableStore

#: Marker that never occurs in the files. Empty fields come back as NULL and are read as ``''``
#: for text, ``false`` for flags and NULL for numbers, since the files cannot tell them apart.
NO_NULL_MARKER = "\u0000"


CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "nullValue": NO_NULL_MARKER, "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def _records(spark: SparkSession, path: str) -> DataFrame:
    """``_file``, ``_line`` (from 1, the header's) and ``record`` (its text) of every record.

    A line begins a record if the quotes before it are even in number. Each split
    of a file counts its quotes and, for either case, its beginnings; the sums
    over the splits before it then say which case holds. So a large file is read
    by many tasks, although its quoted fields may hold line breaks.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_mono"))
    inside = Window.partitionBy("_file", "_split").orderBy("_mono")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("_quotes", quotes).withColumn("_odd", F.coalesce(F.sum("_quotes").over(earlier), F.lit(0)) % 2)
    # A blank line between records is none.
    begins = {odd: (F.col("_odd") == odd) & ~F.col("value").isin("", "\r") for odd in (0, 1)}
    splits = lines.groupBy("_file", "_split").agg((F.sum("_quotes") % 2).alias("_turns"), *(F.count_if(c).alias(f"_begins{o}") for o, c in begins.items()))
    before = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_open", F.coalesce(F.sum("_turns").over(before), F.lit(0)) % 2)
    splits = splits.withColumn("_records", F.coalesce(F.sum(F.when(F.col("_open") == 0, F.col("_begins0")).otherwise(F.col("_begins1"))).over(before), F.lit(0)))
    starts = F.when(F.col("_open") == 0, begins[0]).otherwise(begins[1])
    number = F.col("_records") + F.count_if("_starts").over(inside)
    numbered = lines.join(splits.select("_file", "_split", "_open", "_records"), ["_file", "_split"]).withColumn("_starts", starts)
    numbered = numbered.withColumn("_line", number).where(F.col("_starts") | (F.col("_odd") != F.col("_open")))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_split", "_mono", "value"))), lambda x: x["value"]), "\n")
    return numbered.groupBy("_file", "_line").agg(F.regexp_replace(whole, "\r$", "").alias("record"))


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """All fields as text plus ``_file`` and ``_line`` (1-based data record within its file).

    Every file has the same header. Quoted fields may hold separators, quotes and line breaks.
    """
    names = spark.read.options(**CSV_OPTIONS).option("header", "true").csv(path).columns
    schema = StructType([StructField(name, StringType()) for name in names])
    fields = F.from_csv("record", schema.toDDL(), CSV_OPTIONS)
    return _records(spark, path).where("_line > 1").select(fields.alias("f"), "_file", (F.col("_line") - 1).alias("_line")).select(
        "f.*", "_file", "_line")


def _typed(col_name: str, data_type) -> F.Column:
    text = F.col(f"`{col_name}`")
    if isinstance(data_type, StringType):
        return F.coalesce(text, F.lit(""))
    if isinstance(data_type, BooleanType):
        return F.when(text.isNull() | (text == ""), F.lit(False)).when(text.isin("1", "true", "TRUE"), F.lit(True)) \
            .when(text.isin("0", "false", "FALSE"), F.lit(False))
    return F.when(text == "", F.lit(None).cast(data_type)).otherwise(text.try_cast(data_type))


def load_csv(lines: DataFrame, schema: StructType, key: str, offset: int = 1) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejects from :func:`read_csv_lines` output.

    ``offset`` counts the header: 1 keeps every data line, 3 skips the first
    two. Returns ``(rows, rejects)``; rejects carry ``_file``, ``_line`` and
    ``reason`` (``type``, ``key`` or ``repeat``).
    """
    present = set(lines.columns)
    lines = lines.filter(F.col("_line") > offset - 1)
    typed = lines.select("_file", "_line", *[
        (_typed(f.name, f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields],
        *[F.col(f"`{f.name}`").alias(f"_raw_{f.name}") for f in schema.fields if f.name in present])
    bad_type = F.lit(False)
    for f in schema.fields:
        if f.name in present and not isinstance(f.dataType, (StringType, BooleanType)):
            raw = F.col(f"_raw_{f.name}")
            bad_type = bad_type | (raw.isNotNull() & (raw != "") & F.col(f.name).isNull())
        elif f.name in present and isinstance(f.dataType, BooleanType):
            bad_type = bad_type | (F.col(f"_raw_{f.name}").isNotNull() & F.col(f.name).isNull())
    checked = typed.withColumn("reason", F.when(bad_type, F.lit("type"))
                               .when(F.col(key).isNull() | (F.col(key) == ""), F.lit("key")))
    valid = checked.filter(F.col("reason").isNull())
    names = [f.name for f in schema.fields]
    position = F.struct("_file", "_line")
    winners = (valid.groupBy(key)
               .agg(F.min_by(F.struct(*[F.col(n) for n in names if n != key], "_file", "_line"), position).alias("w"))
               .select(key, "w.*"))
    rows = winners.select(*names)
    repeats = (valid.join(winners.select("_file", "_line"), ["_file", "_line"], "left_anti")
               .withColumn("reason", F.lit("repeat")))
    rejects = (checked.filter(F.col("reason").isNotNull()).select("_file", "_line", key, "reason")
               .unionByName(repeats.select("_file", "_line", key, "reason")))
    return rows, rejects


def merge_loaded(existing: DataFrame | None, rows: DataFrame, key: str, truncate: bool) -> tuple[DataFrame, DataFrame]:
    """Append loaded rows to ``existing`` (rows whose key exists are refused) or replace it."""
    if truncate or existing is None:
        return rows, rows.limit(0).select(key)
    refused = rows.join(existing.select(key), key, "left_semi").select(key)
    return existing.unionByName(rows.join(existing.select(key), key, "left_anti")), refused


def load_table(spark: SparkSession, store: TableStore, name: str, path: str, schema: StructType, key: str,
               truncate: bool = False, offset: int = 1) -> DataFrame:
    """Load CSV files into the store's table ``name`` and return its new version.

    Rows are appended; ``truncate`` replaces the table. Rows that cannot be
    typed, lack a key, repeat one or hold a key that the table has already
    (reason ``exists``) are left out and written to ``<name>_rejects``.
    """
    rows, rejects = load_csv(read_csv_lines(spark, path), schema, key, offset)
    merged, refused = merge_loaded(store.read(name), rows, key, truncate)
    store.write_side(f"{name}_rejects", rejects.unionByName(refused.withColumn("reason", F.lit("exists")),
                                                            allowMissingColumns=True))
    return store.publish(name, merged)
