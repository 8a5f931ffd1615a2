"""Splitting CSV files into records whose quoted values may span lines, with several tasks per file.

A line break ends a record only outside quotes. Whether a line begins inside
a quoted value depends on all quotes before it in the file, so the quotes of
each split (the part of a file that one task reads) are counted first. Running
sums over the splits tell how each begins, and a second pass then cuts every
split into records on its own. The end of a record that runs over into later
splits is put back by a small join.

Files follow RFC 4180: a value that holds a quote, a separator or a line break
is quoted, and quotes inside it are doubled (or follow an ``escape`` character).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The functions below travel with their tasks, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT = ["file", "begin"]

# Writers put null as an empty field and the empty string as "". Readers
# must not map "" to null too, so their null marker is a character that never
# appears in text; an unquoted empty field still reads as null.
NULL_ON_READ = "\u0000"


def _with_fixed_splits(df: DataFrame) -> DataFrame:
    """The same rows from the same splits however often they are read.

    Each scan of a plan may otherwise cut files anew, as the number of cores
    changes, and what one pass found about a split would not hold in the next.
    """
    jdf = df._jdf
    return DataFrame(df.sparkSession._jsparkSession.createDataFrame(jdf.toJavaRDD(), jdf.schema()), df.sparkSession)


def _quotes(line: Column, escape: str) -> Column:
    """How many quotes of a line count; a doubled quote changes nothing, being two."""
    if escape != '"':
        line = F.regexp_replace(line, f"\\Q{escape}\\E.", "")
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def _lines(spark: SparkSession, path: str, escape: str) -> DataFrame:
    """Every line with its split, its place there and whether its quotes are odd in number."""
    text = spark.read.text(path, lineSep="\n")
    return _with_fixed_splits(text.select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("begin"),
        F.monotonically_increasing_id().alias("place"), (_quotes(F.col("value"), escape) % 2 == 1).alias("odd"),
        F.col("value").alias("line")))


def _splits(lines: DataFrame) -> DataFrame:
    """Per split: whether it begins inside quotes, and where the last record before it began.

    ``turn`` is the place of its first line with an odd number of quotes: there
    a record ends that was open before. ``crlf`` says whether the file's header
    ends in a carriage return, as all its records then do.
    """
    found = lines.groupBy(*SPLIT).agg(
        F.count_if("odd").alias("turns"), F.min(F.when(F.col("odd"), F.col("place"))).alias("turn"),
        F.min_by(F.endswith("line", F.lit("\r")), "place").alias("crlf"))
    before = Window.partitionBy("file").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("turns").over(before), F.lit(0)) % 2 == 1
    starts_record = F.when(~F.col("inside") | F.col("turn").isNotNull(), F.col("begin"))
    return (found.withColumn("inside", inside)
            .withColumn("owner", F.last(starts_record, ignorenulls=True).over(before))
            .withColumn("crlf", F.first("crlf").over(Window.partitionBy("file").orderBy("begin")))
            .drop("turns"))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the lines of each split into records; the last of a split may stay open.

    Lines that end a record of an earlier split are left out, and so is the
    first record of a file, its header.
    """
    split, skips, held = None, False, []

    def closed(lines: pa.Array, ends: np.ndarray) -> pa.Array:
        """The records that end at the given lines."""
        nonlocal held, skips
        starts = np.append(0, ends[:-1] + 1)
        offsets = pa.array(np.append(starts, ends[-1] + 1 if len(ends) else 0), pa.int32())
        out = pc.binary_join(pa.ListArray.from_arrays(offsets, lines.slice(0, int(ends[-1]) + 1)), "\n")
        if held:
            first = "\n".join([*held, out[0].as_py()])
            out, held = pa.concat_arrays([pa.array([first], out.type), out.slice(1)]), []
        if skips:
            out, skips = out.slice(1), False
        return out

    def rows(lines: pa.Array, is_open: bool) -> pa.RecordBatch:
        count = len(lines)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(count, split[0])), pa.array(np.full(count, split[1])),
             pa.array(np.full(count, is_open)), lines.cast(pa.string())], [*SPLIT, "open", "record"])

    inside = False
    for batch in batches:
        file, begin, odd, began_inside = (batch.column(c).to_numpy(zero_copy_only=False)
                                          for c in ("file", "begin", "odd", "inside"))
        lines = batch.column("line")
        new = np.flatnonzero(np.append(True, (file[1:] != file[:-1]) | (begin[1:] != begin[:-1]))) if len(file) else []
        for start, stop in zip(new, [*new[1:], len(file)]):
            if split != (file[start], begin[start]):
                if held and not skips:
                    yield rows(pa.array(["\n".join(held)]), True)
                split, inside, held = (file[start], begin[start]), bool(began_inside[start]), []
                # What is skipped ends a record begun before, or is the header.
                skips = inside or begin[start] == 0
            after = (np.cumsum(odd[start:stop]) + inside) % 2 == 1
            part, ends = lines.slice(start, stop - start), np.flatnonzero(~after)
            if len(ends):
                yield rows(closed(part, ends), False)
                part = part.slice(int(ends[-1]) + 1)
            held += part.to_pylist()
            inside = bool(after[-1])
    if held and not skips:
        yield rows(pa.array(["\n".join(held)]), True)


def csv_records(spark: SparkSession, path: str, escape: str = '"') -> DataFrame:
    """The records of CSV files as text, one row each, without headers and empty lines.

    Line breaks inside quotes stay as they are. A last record whose quotes
    never close ends with its file. Two small tables are sent to all tasks: one
    row for each split, and the text by which records run over into later splits.
    """
    lines = _lines(spark, path, escape)
    splits = _splits(lines)
    records = (lines.join(F.broadcast(splits.select(*SPLIT, "inside")), SPLIT)
               .select(*SPLIT, "odd", "inside", "line")
               .mapInArrow(_records, "file long, begin long, open boolean, record string"))
    # Only splits that begin inside quotes have such lines; mostly there are few or none.
    over = F.broadcast(splits.filter("inside and owner is not null").select(*SPLIT, "turn", "owner"))
    rest = (lines.join(over, SPLIT).filter("turn is null or place <= turn").groupBy("file", "owner")
            .agg(F.array_sort(F.collect_list(F.struct("begin", "place", "line"))).alias("lines"))
            .select("file", F.col("owner").alias("begin"), F.lit(True).alias("open"),
                    F.array_join("lines.line", "\n").alias("rest")))
    endings = splits.select("file", "crlf").filter("crlf").distinct()
    whole = (records.join(F.broadcast(rest), [*SPLIT, "open"], "left")
             .join(F.broadcast(endings), "file", "left")
             .select(F.concat_ws("\n", "record", "rest").alias("record"), "crlf"))
    cut = F.when(F.col("crlf"), F.regexp_replace("record", "\r$", "")).otherwise(F.col("record"))
    return whole.select(cut.alias("record")).filter("record <> ''")


def parse_records(records: DataFrame, schema: StructType, sep: str = ",", escape: str = '"',
                  whole: bool = False) -> DataFrame:
    """Read the fields of ``record`` by a declared schema; what does not fit its type becomes null.

    Missing fields are null and further ones are left out. With ``whole``,
    records that do not fit the schema are dropped instead.
    """
    broken = "_broken_record"
    options = {"quote": '"', "escape": escape, "sep": sep, "mode": "PERMISSIVE", "nullValue": NULL_ON_READ,
               "lineSep": "\n", "columnNameOfCorruptRecord": broken}
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    rows = records.select(F.from_csv("record", f"{fields}, {broken} string", options).alias("r"))
    if whole:
        rows = rows.where(F.col(f"r.{broken}").isNull())
    return rows.select(*(F.col(f"r.`{name}`") for name in schema.fieldNames()))
