"""CSV, TSV, JSON and stop-word files, with declared schemas throughout.

CSV is written RFC-4180 style: values holding the separator, quotes or line
breaks are quoted and quotes are doubled; nothing is trimmed; null is an
empty field and the empty string is ``""``. Readers use the same dialect,
so any value survives a round trip through a multi-line read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skymood.sources.csv_records import NULL_ON_READ, csv_records, parse_records
from skymood.sources.schemas import AUDIT, SUMMARY
from skymood.sources.storage import current_version, exclusive, version_path

_DIALECT = {
    "quote": '"',
    "escape": '"',
}

_WRITE = {
    **_DIALECT,
    "header": "true",
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", sep: str = ",",
              compression: str | None = None) -> None:
    """Write a folder of CSV part files with a header, in parallel."""
    writer = df.write.mode(mode).options(**_WRITE, sep=sep)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, multiline: bool = True,
             sep: str = ",") -> DataFrame:
    """Read CSV with a header and a declared schema; malformed records never fail the read.

    ``multiline`` treats quoted line breaks as part of the value. Without
    it every physical line (ending at \\n, \\r or \\r\\n) is one record, so a
    value with a line break yields fragments that do not fit the schema.
    """
    return (spark.read.schema(schema)
            .options(**_DIALECT, header="true", sep=sep, mode="PERMISSIVE",
                     nullValue=NULL_ON_READ,
                     multiLine="true" if multiline else "false")
            .csv(path))


def read_csv_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with a header whose quoted values may span lines, each file by as many tasks as it has splits."""
    return parse_records(csv_records(spark, path), schema)


def read_csv_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read only the records that stand whole on one physical line.

    A line ends at \\n, \\r or \\r\\n. A record with a line break in a value is left
    out as a whole, whatever its lines look like, and so are records with too few
    or too many fields.
    """
    return parse_records(csv_records(spark, path).where(~F.col("record").rlike("[\r\n]")), schema, whole=True)


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType,
                     escape: str = '"') -> DataFrame:
    """Read a CSV made by another tool, taking the columns of ``schema`` by header name.

    Their order in the file does not matter and further columns are left out. A
    missing column is an error that names it. ``escape`` stands before a quote
    inside a quoted value. Values that do not fit their type become null.
    """
    header = spark.read.options(quote='"', escape=escape, header="true", multiLine="true").csv(path).schema
    missing = [c for c in schema.fieldNames() if c not in header.fieldNames()]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    rows = parse_records(csv_records(spark, path, escape), header, escape=escape)
    return rows.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema])


def write_summary_version(summary: DataFrame, folder: str, order: Sequence[str] = ("date", "hour")) -> None:
    """Write one version of a summary: exactly one CSV file with a header.

    The summary is one row per (date, hour), so a single writer task is
    bounded by the number of hours covered, not by the tweet count. Rows
    are sorted by ``order`` (nulls first) inside that one partition.
    """
    single = summary.repartition(1)
    if order:
        single = single.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
    # The folder may hold what belongs to the version, in hidden subfolders.
    write_csv(single, folder, mode="append")


def write_summary_csv(summary: DataFrame, path: str, order: Sequence[str] = ("date", "hour"),
                      owner: str | None = None) -> None:
    """Replace the summary published at ``path``, under its writer lock.

    Each summary gets a folder of its own. Readers go on with the one before
    until the new one is complete (see ``current_version``).
    """
    with exclusive(summary.sparkSession, path, owner=owner) as lock:
        write_summary_version(summary, version_path(path, lock.number), order)
        lock.check()


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the summary published at ``path``, or a plain folder of CSV files, with the summary schema."""
    return read_csv(spark, current_version(spark, path) or path, SUMMARY, multiline=False)


def append_audit_tsv(audit: DataFrame, path: str) -> None:
    """Append audit rows as gzip-compressed tab-separated files with a header."""
    write_csv(audit, path, mode="append", sep="\t", compression="gzip")


def read_audit_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read every audit file of the folder; quoted tabs, quotes and \\r survive."""
    return read_csv(spark, path, AUDIT, multiline=True, sep="\t")


def json_lines(df: DataFrame) -> DataFrame:
    """One compact JSON object per row, keys in column order, null values omitted."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("json"))


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per line, as a folder of part files, in parallel."""
    json_lines(df).write.mode(mode).text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of JSON lines as one ``json`` string column."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "json")


def json_array(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """One row holding a JSON array of the rows, in ``order`` with nulls first.

    Meant for small results such as a summary (one element per hour); the
    array is built in a single task.
    """
    fields = [F.col(c) for c in df.columns]
    keyed = df.select(F.struct(*[F.col(c) for c in order]).alias("_k"),
                      F.struct(*fields).alias("_v"))
    collected = keyed.agg(F.array_sort(F.collect_list(F.struct("_k", "_v"))).alias("_rows"))
    return collected.select(
        F.coalesce(F.to_json(F.transform("_rows", lambda r: r["_v"])), F.lit("[]")).alias("json"))


def load_stop_words(spark: SparkSession, path: str, fmt: str = "parquet",
                    column: str = "word") -> DataFrame:
    """The distinct lines of a stop-word file, exactly as read.

    ``fmt`` is ``parquet`` (a table with a ``word`` column) or ``text`` (one
    word per line; only \\n ends a line, so a trailing \\r stays part of the
    word). A missing or unreadable file raises an error rather than giving
    an empty list.
    """
    if fmt == "text":
        words = spark.read.text(path, lineSep="\n").select(F.col("value").alias("word"))
    else:
        words = spark.read.parquet(path).select(F.col(column).alias("word"))
    return words.where(F.col("word").isNotNull()).distinct()
