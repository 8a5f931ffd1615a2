"""Removing passages that repeat across documents, by level-wise doubling.

A passage is a window of ``length`` consecutive words. To find the windows
that stand in several documents without sending every word through the
cluster, short windows are looked up first. Only where a short window is
repeated are windows of twice its size looked up, and so on until no
candidates survive or the full length is reached.

At each level the full windows of a text are dealt into runs: neighbours
whose least hash among the short windows inside them is the same. Equal full
windows have equal least hashes, so they meet whatever surrounds them.

* A run whose least hash no other document has holds no repeated window.
* A run that stands word for word in an earlier document is repeated as a
  whole. It needs no further look, so large groups of copies end here.
* The first of equal runs goes on to the next level if another document has
  a different run with the same least hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymood.llm.arrow import slices_by_bytes, text_bytes
from skymood.llm.tables import written

LENGTH = 50
# Stands for a missing document id, after all others.
NO_ID = 2**63 - 1
SLICE = 1 << 20

SPACE = np.isin(np.arange(256), (32, 9, 10, 11, 12, 13))
_BYTE = np.where(SPACE, 0, np.random.default_rng(5).integers(1, 2**63, 256)).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD1342543DE82EF95)
    return x ^ x >> np.uint64(29)


class WordRuns:
    """The words of a slice of texts, end to end, and hashes of any run of them.

    Words are the bytes between white space (space and the controls 9 to 13).
    Hashes are polynomials modulo 2^64, of bytes in a word and of words in a
    run, so a run's hash is a difference of two prefix sums.
    """

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        word = ~SPACE[data]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        filled = offsets[:-1][np.diff(offsets) > 0]
        begins[filled] = word[filled]  # a text's first byte begins a word whatever stands before it
        first = np.flatnonzero(begins)
        self.starts = np.searchsorted(first, offsets)  # each text's first word
        hashed = np.zeros(len(first), np.uint64)
        # Blocks of whole words, since hashing takes many times the memory of the text.
        cuts = np.unique(np.append(np.searchsorted(first, np.arange(0, len(data), SLICE)), len(first)))
        ends = np.append(first, len(data))
        for a, b in zip(cuts[:-1], cuts[1:]):
            block, at = data[first[a]:ends[b]], first[a:b] - first[a]
            self._reach(len(block))
            hashed[a:b] = _mix(np.add.reduceat(_BYTE[block] * self._up[:len(block)], at) * self._down[at])
        self._reach(len(hashed))
        self._sums = [np.append(np.uint64(0), np.cumsum(h * self._up[:len(h)])) for h in (hashed, _mix(hashed))]

    @classmethod
    def _reach(cls, count: int) -> None:
        """Extend the tables of powers to ``count`` and one more."""
        if count >= len(cls._up):
            cls._up, cls._down = (np.multiply.accumulate(np.append(
                np.uint64(1), np.full(count, base, np.uint64))) for base in (_BASE, pow(_BASE, -1, 2**64)))

    def hashes(self, first: np.ndarray, stop: np.ndarray, form: int = 0) -> np.ndarray:
        """A hash of the words from ``first`` to before ``stop``; the two forms are independent."""
        return _mix((self._sums[form][stop] - self._sums[form][first]) * self._down[first])


def _least_within(values: np.ndarray, count: int) -> np.ndarray:
    """The least of the ``count`` values from each place on."""
    size = 1
    while size < count:
        step = min(size, count - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def _runs(size: int, length: int):
    """Runs of full windows with the same least hash of ``size`` words, by their first and last window."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in slices_by_bytes(batch.column("text"), SLICE):
                words = WordRuns(texts)
                counts = np.diff(words.starts)
                text = np.repeat(np.arange(len(texts)), counts)
                at = np.flatnonzero(words.starts[1:][text] - np.arange(len(text)) >= length)
                if len(at):
                    short = np.arange(len(text) - size + 1)
                    least = _least_within(words.hashes(short, short + size), length - size + 1)[at]
                    new = np.ones(len(at), bool)
                    new[1:] = (least[1:] != least[:-1]) | (text[at[1:]] != text[at[:-1]])
                    begins = np.flatnonzero(new)
                    first, last = at[begins], at[np.append(begins[1:], len(at)) - 1]
                    keys = batch.select(["doc", "version", "piece"]).take(pa.array(row + text[first]))
                    own = words.starts[text[first]]
                    # At the full length a run is one window, said once or many times in a row.
                    stop = (first if size == length else last) + length
                    yield pa.RecordBatch.from_arrays(
                        [*keys.columns, pa.array((first - own).astype(np.int32)), pa.array((last - own).astype(np.int32)),
                         pa.array(least[begins].view(np.int64)),
                         *(pa.array(words.hashes(first, stop, form).view(np.int64)) for form in (0, 1))],
                        ["doc", "version", "piece", "first", "last", "least", "whole", "check"])
                row += len(texts)

    return look, ("doc long, version long, piece int, first int, last int, least long, whole long, check long")


def _merged(spans: list[dict], length: int) -> list[tuple[int, int]]:
    """Spans of words covered by runs of windows, given by first and last; overlapping ones are one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], last + length))
        else:
            out.append((first, last + length))
    return out


def _cut(length: int):
    """The pieces of texts that their open runs cover."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, version, piece, text, spans in zip(*(batch.column(c) for c in (
                    "doc", "version", "piece", "text", "spans"))):
                words = text.as_py().encode().split()
                rows += [(doc.as_py(), version.as_py(), piece.as_py() + a, b" ".join(words[a:b]).decode())
                         for a, b in _merged(spans.as_py(), length)]
            kinds = {"doc": pa.int64(), "version": pa.int64(), "piece": pa.int32(), "text": pa.string()}
            yield pa.RecordBatch.from_pylist([dict(zip(kinds, r)) for r in rows], pa.schema(kinds))

    return cut, "doc long, version long, piece int, text string"


def _without_lone(runs: DataFrame, kinds: DataFrame) -> DataFrame:
    """Drop the runs whose least hash only one document has, going by ``kinds``.

    Joining on the document too keeps a hash that many documents share from
    landing in one task.
    """
    lone = kinds.groupBy("least").agg(F.min("doc").alias("doc"), F.max("doc").alias("_last")).filter("doc = _last")
    return runs.join(lone.drop("_last"), ["least", "doc"], "left_anti")


def repeated_runs(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """The runs of windows that also stand in a document with a smaller ``doc``.

    ``texts`` has ``doc``, ``version`` (which tells rows of one doc apart) and
    ``text``, none of them null. Returns ``doc``, ``version`` and the places of
    the ``first`` and ``last`` window of each run, counted in words from 0.
    """
    pieces, size, found = texts.withColumn("piece", F.lit(0)), -(-length // 4), []
    kind = ["least", "whole", "check"]
    while True:
        runs = written(pieces.mapInArrow(*_runs(size, length)), "window-runs")
        shared = written(_without_lone(runs, runs), "shared-runs")
        kinds = written(shared.groupBy(*kind).agg(F.min("doc").alias("doc")), "run-kinds")
        place = [(F.col("piece") + F.col(c)).alias(c) for c in ("first", "last")]
        found.append(shared.join(kinds, [*kind, "doc"], "left_anti").select("doc", "version", *place))
        leading = shared.join(kinds, [*kind, "doc"], "left_semi")
        candidates = written(_without_lone(leading, kinds).groupBy("doc", "version", "piece").agg(
            F.collect_list(F.struct("first", "last")).alias("spans")), "open-runs")
        if size == length or candidates.isEmpty():
            break
        pieces = written(pieces.join(candidates, ["doc", "version", "piece"]).mapInArrow(*_cut(length)), "open-pieces")
        size = min(2 * size, length)
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _kept(length: int):
    def keep(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in columns:
            kept, total, removed = [], [], []
            for text, covered in zip(texts, spans):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                for a, b in reversed(_merged(covered.as_py() or [], length)):
                    del words[a:b]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(total, pa.int64()),
                                              pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"])
    return keep


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every word in a window of ``length`` words that an earlier document has too.

    Documents are in order of ``doc_id``; those without one come last, and
    repeat nothing of each other. Nor do rows with the same id, each of which
    keeps its own text. Windows are judged on the texts as given. Returns
    ``doc_id``, ``text`` (the kept words, joined by one space), ``n_words`` and
    ``n_removed``, one row per row. A null text counts as empty.
    """
    texts = documents.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"),
                             F.xxhash64("text").alias("version"), F.coalesce("text", F.lit("")).alias("text"))
    covered = repeated_runs(texts.drop("doc_id"), length).groupBy("doc", "version").agg(
        F.collect_list(F.struct("first", "last")).alias("spans"))
    kept = F.arrow_udf(_kept(length), "text string, n_words long, n_removed long")
    return (texts.join(covered, ["doc", "version"], "left")
            .select("doc_id", kept("text", "spans").alias("kept")).select("doc_id", "kept.*"))
