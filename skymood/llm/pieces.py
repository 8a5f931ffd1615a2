"""Encoding text into vocabulary pieces, and back, by a unigram model.

The best split of a text is the path of pieces with the largest sum of log
scores (Viterbi). All pieces that start at a place are found by walking a
double-array trie. Bytes that no piece covers are encoded as byte pieces, so
that every text decodes to itself. In a vocabulary a space is written as the
marker U+2581, which here stands for a space byte.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from skymood.llm.arrow import slices_by_bytes

MARKER = "▁"
# Chunks, and ids of theirs, that a task remembers.
MOST_REMEMBERED = 200_000
MOST_IDS = 4_000_000
# Chunks are encoded in groups of about this many bytes, and longer ones, such as texts without spaces, in parts
# of this size. Working arrays take some hundred times as much.
PART = 1 << 16
# Ids that are decoded at a time.
MOST_DECODED = 1 << 16


@dataclass
class DoubleArray:
    """A trie in two arrays: from ``state`` the byte ``b`` leads to ``base[state] + b + 1``."""

    base: np.ndarray
    check: np.ndarray  # the state before, or -1
    value: np.ndarray  # the piece that ends here, or -1


def double_array(pieces: dict[bytes, int]) -> DoubleArray:
    """Build the trie of ``pieces`` (bytes to id)."""
    keys = sorted(pieces)
    arrays = base, check, value = [0] * 1024, [-1] * 1024, [-1] * 1024
    check[0] = 0
    # Where to look for room: for one child, and for several, which fit in few gaps.
    free = {False: 1, True: 1}
    todo = [(0, 0, len(keys), 0)]
    while todo:
        state, low, high, depth = todo.pop()
        if low < high and len(keys[low]) == depth:
            value[state] = pieces[keys[low]]
            low += 1
        children, at = [], low
        while at < high:
            letter, start = keys[at][depth], at
            while at < high and keys[at][depth] == letter:
                at += 1
            children.append((letter, start, at))
        if not children:
            continue
        several = len(children) > 1
        place = first = max(0, free[several] - children[0][0] - 1)
        while True:
            if place + 300 > len(check):
                for array, fill in zip(arrays, (0, -1, -1)):
                    array.extend([fill] * len(array))
            if all(check[place + letter + 1] == -1 for letter, _, _ in children):
                break
            place += 1
        if not several or place - first > 50:
            free[several] = place + children[0][0] + 1
        base[state] = place
        for letter, start, stop in children:
            check[place + letter + 1] = state
            todo.append((place + letter + 1, start, stop, depth + 1))
    base, check, value = (np.array(x, np.int32) for x in (base, check, value))
    # States end well before the arrays do, so a step never leaves them.
    spare = np.full(300, -1, np.int32)
    return DoubleArray(np.append(base, np.zeros(300, np.int32)), np.append(check, spare), np.append(value, spare))


@dataclass
class Vocabulary:
    """Pieces with log scores. ``texts`` has the bytes of every id, empty for control pieces."""

    texts: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: DoubleArray
    chunk: str  # pattern of the parts that can be encoded each on its own

    def encode_long(self, chunk: bytes, part: int = PART) -> np.ndarray:
        """The ids of the best split of one chunk of any length.

        The best split of a part need not be that of the whole near the part's
        end. But any split of the whole stops at one of the last places of the
        part, no piece being longer than they span. Where the best ways to all
        of them have come together, they are settled, and the next part begins.
        """
        longest, out, start, size = max(map(len, self.texts)), [], 0, part
        while start + size < len(chunk):
            source, ids, back = self._best_ways([chunk[start:start + size]])
            at = np.arange(size - min(longest, size) + 1, size + 1)
            while at[0] != at[-1]:
                at = np.unique(np.append(at[:-1], source[back[at[-1]]]))
            settled, taken = int(at[0]), []
            if not settled:
                size *= 2
                continue
            place = settled
            while place:
                taken.append(ids[back[place]])
                place = source[back[place]]
            out.append(np.array(taken[::-1], np.int32))
            start, size = start + settled, part
        return np.concatenate([*out, self.encode_chunks([chunk[start:]])[0]])

    def encode_chunks(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the best split of each chunk, end to end, and their offsets."""
        source, ids, back = self._best_ways(chunks)
        sizes = np.array([len(c) for c in chunks])
        ends = np.cumsum(sizes)
        # Go back from the ends, all chunks a piece at a time.
        at, who, taken, owner = ends + np.arange(len(chunks)), np.arange(len(chunks)), [], []
        first = ends - sizes + np.arange(len(chunks))
        while True:
            open_ = at > first[who]
            at, who = at[open_], who[open_]
            if not len(at):
                break
            taken.append(ids[back[at]])
            owner.append(who)
            at = source[back[at]]
        if not taken:
            return np.zeros(0, np.int32), np.zeros(len(chunks) + 1, np.int64)
        taken, owner = np.concatenate(taken[::-1]), np.concatenate(owner[::-1])
        order = np.argsort(owner, kind="stable")
        return (taken[order].astype(np.int32),
                np.append(0, np.cumsum(np.bincount(owner, minlength=len(chunks)))))

    def _best_ways(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Steps from place to place, by where they begin and their piece, and the best last step to each place.

        A chunk has a place before each byte and one at its end.
        """
        data = np.frombuffer(b"".join(chunks), np.uint8).astype(np.int64)
        sizes = np.array([len(c) for c in chunks])
        ends = np.cumsum(sizes)
        chunk = np.repeat(np.arange(len(chunks)), sizes)
        place = np.arange(len(data)) - (ends - sizes)[chunk]
        # Walk the trie from every byte at once.
        start, state, depth = np.arange(len(data)), np.zeros(len(data), np.int64), 0
        from_, to, ids = [], [], []
        single = np.zeros(len(data), bool)
        while len(start):
            after = self.trie.base[state] + data[start + depth] + 1
            going = self.trie.check[after] == state
            start, state, depth = start[going], after[going], depth + 1
            piece = self.trie.value[state]
            ending = piece >= 0
            from_.append(start[ending])
            to.append(start[ending] + depth)
            ids.append(piece[ending])
            if depth == 1:
                single[start[ending]] = True
            inside = start + depth < ends[chunk[start]]
            start, state = start[inside], state[inside]
        rest = np.flatnonzero(~single)
        from_, to = np.concatenate([*from_, rest]), np.concatenate([*to, rest + 1])
        ids = np.concatenate([*ids, self.byte_ids[data[rest]]])
        # Best scores by place in the chunk; each chunk has a node more than bytes.
        order = np.argsort(place[from_], kind="stable")
        from_, ids = from_[order], ids[order]
        source, target = from_ + chunk[from_], to[order] + chunk[from_]
        gain = self.scores[ids]
        best = np.full(len(data) + len(chunks), -np.inf)
        best[ends - sizes + np.arange(len(chunks))] = 0.0
        back = np.zeros(len(best), np.int64)
        steps = np.searchsorted(place[from_], np.arange(int(sizes.max(initial=0)) + 1))
        for low, high in zip(steps[:-1], steps[1:]):
            score = best[source[low:high]] + gain[low:high]
            better = np.flatnonzero(score > best[target[low:high]])
            best[target[low + better]] = score[better]
            back[target[low + better]] = low + better
        return source, ids, back


def vocabulary(model_file: str) -> Vocabulary:
    """Read pieces and scores from a SentencePiece model file.

    A model whose scores are merge ranks (0, -1, -2 and so on) has no log
    scores; its pieces then get those of Zipf's law for their ranks.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    count = model.get_piece_size()
    normal = [i for i in range(count) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                              or model.is_unused(i))]
    scores = np.zeros(count)
    scores[normal] = [model.get_score(i) for i in normal]
    if (scores[normal] == -np.arange(len(normal))).all():
        chance = 1 / (np.arange(len(normal)) + 10.0)
        scores[normal] = np.log(chance / chance.sum())
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    if not all(model.is_byte(int(i)) for i in byte_ids):
        raise ValueError("the vocabulary has no byte pieces, so some texts could not be decoded")
    scores[byte_ids] = scores.min() - 10
    texts = [b""] * count
    for b, i in enumerate(byte_ids):
        texts[i] = bytes([b])
    for i in normal:
        texts[i] = model.id_to_piece(i).replace(MARKER, " ").encode()
    own = {texts[i]: i for i in reversed(normal) if texts[i]}
    # Where no piece goes on after a word with a space, or joins a line end to
    # anything, words and line ends can be encoded on their own.
    chunk = r"(?s).+"
    if not any(re.search(rb"[^ ] ", t) for t in own):
        lines = not any(b"\n" in t and len(t) > 1 for t in own)
        chunk = r" *[^ \n]+|\n| +" if lines else r" *[^ ]+| +"
    return Vocabulary(texts, scores, byte_ids, double_array(own), chunk)


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class _Memory:
    """Chunks encoded before, as places in one array of ids."""

    def __init__(self, words: Vocabulary):
        self.words = words
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each text, end to end, and their offsets."""
        if len(self.known) > MOST_REMEMBERED or len(self.ids) > MOST_IDS:
            self.clear()
        find = re.compile(self.words.chunk).findall
        parts = [find(f" {t}") if t else [] for t in texts]
        new = list({c for p in parts for c in p} - self.known.keys())
        if new:
            new.sort(key=len)
            short = [c.encode() for c in new if len(c) <= PART // 4]
            groups = np.cumsum([len(c) for c in short]) // PART
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(short)] if short else []
            encoded = [self.words.encode_chunks(short[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            long = [self.words.encode_long(c.encode()) for c in new[len(short):]]
            sizes = np.concatenate([*(np.diff(offsets) for _, offsets in encoded), [len(x) for x in long]])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes, dtype=np.int64))
            self.ids = np.concatenate([self.ids, *(ids for ids, _ in encoded), *long])
        known = self.known
        which = np.fromiter((known[c] for p in parts for c in p), np.int64)
        sizes = self.starts[which + 1] - self.starts[which]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[which] - ends + sizes, sizes)
        chunks = np.cumsum([0, *map(len, parts)])
        return self.ids[at], np.append(0, ends)[chunks]


def _lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def encode(text: Column, words: Vocabulary) -> Column:
    """The piece ids of a text column. Null and empty texts have none."""
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory = _Memory(words)
        for texts in columns:
            # Each slice is passed on at once, so that no task holds the ids of a whole batch.
            for part in slices_by_bytes(texts, 1 << 19):
                yield _lists(*memory.encode([t or "" for t in part.to_pylist()]))

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, words: Vocabulary) -> Column:
    """The text of a column of piece ids: markers become spaces, without the one put before the text."""
    texts = words.texts

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sizes = np.array([len(t) for t in texts])
        begins, letters = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(texts), np.uint8)

        def joined(part: np.ndarray) -> bytes:
            ends = np.cumsum(sizes[part])
            return letters[np.arange(ends[-1]) + np.repeat(begins[part] - ends + sizes[part], sizes[part])].tobytes()

        for column in columns:
            flat = column.flatten().to_numpy()
            rows = np.append(0, np.cumsum(column.value_lengths().fill_null(0).to_numpy()))
            start = 0
            while start < len(column):
                # Rows of so many ids, or one longer row.
                stop = max(start + 1, int(np.searchsorted(rows, rows[start] + MOST_DECODED, "right")) - 1)
                part = flat[rows[start]:rows[stop]]
                data = b"".join(joined(part[i:i + MOST_DECODED]) for i in range(0, len(part), MOST_DECODED))
                cuts = np.append(0, np.cumsum(sizes[part]))[rows[start:stop + 1] - rows[start]]
                yield pa.array([data[a:b].removeprefix(b" ").decode(errors="replace")
                                for a, b in zip(cuts[:-1], cuts[1:])], pa.string())
                start = stop

    return F.arrow_udf(run, "string")(ids)
