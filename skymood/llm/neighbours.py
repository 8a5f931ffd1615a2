"""The next row in key order for every row, without sorting the whole table in one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_next(rows: DataFrame, key: str, columns: list[str], ranges: int | None = None) -> DataFrame:
    """Add ``next_<column>``: the value in the row that follows by ``key``; the last is followed by the first.

    Rows are dealt into ranges of the numeric ``key``, by default four for
    each of the session's shuffle partitions. The first row of each
    range is also sent to the range before it, so each range knows the row
    after its last. Only range borders reach the driver. Keys are expected
    to be unique; among equal keys the order is open. Null keys come first.
    """
    ranges = ranges or 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges)]
    cuts = np.array(sorted(set(rows.agg(F.percentile_approx(key, steps)).first()[0] or [])))

    def range_of(keys: pa.Array) -> pa.Array:
        known = keys.fill_null(0).to_numpy(zero_copy_only=False)
        found = np.searchsorted(cuts, known, "right") if len(cuts) else np.zeros(len(known), int)
        return pa.array(np.where(keys.is_null().to_numpy(zero_copy_only=False), 0, found).astype(np.int32))

    place = F.arrow_udf(range_of, "int")
    firsts = sorted((r[0], r[1]) for r in rows.filter(F.col(key).isNotNull()).select(place(key).alias("range"), key)
                    .groupBy("range").agg(F.min(key)).collect())
    # Each first row goes to the range before its own, the very first to the last.
    first_keys, before = np.array([f for _, f in firsts]), np.array([firsts[i - 1][0] for i in range(len(firsts))])

    def places_of(keys: pa.Array) -> pa.Array:
        own = range_of(keys).to_numpy()
        known = keys.fill_null(0).to_numpy(zero_copy_only=False)
        copied = np.zeros(len(own), bool)
        if len(first_keys):
            at = np.minimum(np.searchsorted(first_keys, known), len(first_keys) - 1)
            copied = (first_keys[at] == known) & keys.is_valid().to_numpy(zero_copy_only=False)
        offsets = np.append(0, np.cumsum(1 + copied))
        where, copy = np.repeat(own, 1 + copied), np.zeros(offsets[-1], np.int32)
        second = offsets[1:][copied] - 1
        if len(second):
            where[second], copy[second] = before[at[copied]], 1
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(where, pa.int32()), pa.array(copy, pa.int32())], ["range", "copy"]))

    places = F.arrow_udf(places_of, "array<struct<range:int,copy:int>>")
    dealt = rows.withColumn("_place", F.explode(places(key)))
    order = Window.partitionBy("_place.range").orderBy("_place.copy", key)
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .filter("_place.copy = 0").drop("_place"))
