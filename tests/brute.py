"""Plain-Python versions of the library's rules, row by row, for checking results.

They are written independently of Spark: Python ``re`` with the character
classes spelt out, a hand-written MurmurHash3, exact fractions for averages.
"""

from __future__ import annotations

import calendar
import datetime as dt
import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

WS = "[ \\t\\n\\x0b\\f\\r]"
W = "[A-Za-z0-9_]"
NW = "[^A-Za-z0-9_]"
B = "[A-Za-z0-9_/%.-]+"
P = "htt(?:ps?)?"

CLEAN_STEPS = [
    f"rt{WS}+",
    f"{WS}+@{W}+", f"@{W}+", f"{WS}+#{W}+", f"#{W}+",
    f"{P}://{B}", f"{P}://{B}{WS}+", f"{P}//{B}{WS}+", f"{P}//{B}",
]

STOP_WORDS = set((
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his "
    "himself she her hers herself it its itself they them their theirs themselves what which "
    "who whom this that these those am is are was were be been being have has had having do "
    "does did doing a an the and but if or because as until while of at by for with about "
    "against between into through during before after above below to from up down in out on "
    "off over under again further then once here there when where why how all any both each "
    "few more most other some such no nor not only own same so than too very s t can will "
    "just don should now d ll m o re ve y ain aren couldn didn doesn hadn hasn haven isn ma "
    "mightn mustn needn shan shouldn wasn weren won wouldn").split())


def stage_text(text: str, steps: int) -> str:
    out = text.lower().replace("\n", "")
    for pattern in CLEAN_STEPS[:steps]:
        out = re.sub(pattern, "", out)
    return out


def clean(text: str) -> str:
    return stage_text(text, len(CLEAN_STEPS))


def letter_words(text: str) -> list[str]:
    return [w for w in re.split(f"{NW}+", clean(text)) if re.fullmatch("[a-z]+", w)]


def tokens(text: str, stop_words=STOP_WORDS) -> list[str]:
    return [w for w in letter_words(text) if w not in stop_words]


def murmur3(data: bytes, seed: int = 42) -> int:
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[n:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h


def bucket(word: str, width: int = 1 << 20) -> int:
    return murmur3(word.encode("utf-8")) % width


def label_number(text):
    if text is None:
        return None
    m = re.fullmatch(f"{WS}*([+-]?[0-9]+)(?:\\.[0-9]+)?{WS}*", text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def valid_label_name(name) -> bool:
    return name is not None and re.fullmatch("(negative|neutral|positive)\n?", name) is not None


def parse_time(text):
    """(wall clock datetime, date text, hour) or None."""
    if text is None:
        return None
    m = re.match("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{1,2})", text)
    if not m:
        return None
    month, day, year_text, hour, minute = m.groups()
    year = int(year_text)
    if len(year_text) == 2:
        year += 2000 if year < 50 else 1900
    month, day, hour, minute = int(month), int(day), int(hour), int(minute)
    if not (1 <= month <= 12 and 0 <= hour <= 23 and 0 <= minute <= 59 and year >= 1):
        return None
    if not 1 <= day <= calendar.monthrange(year, month)[1]:
        return None
    t = dt.datetime(year, month, day, hour, minute)
    return t, t.strftime("%Y-%m-%d") if year >= 1000 else f"{year:04d}-{month:02d}-{day:02d}", hour


def polarity_to_score(p) -> int:
    return {0: -1, 2: 0, 4: 1}.get(p, 0)


class NaiveBayes:
    """Multinomial Naive Bayes on hashed token counts, smoothing 1."""

    def __init__(self, examples, width: int = 1 << 20):
        self.width = width
        docs = Counter()
        counts = defaultdict(Counter)
        for label, toks in examples:
            if not toks:
                continue
            docs[label] += 1
            for t in toks:
                counts[label][bucket(t, width)] += 1
        self.labels = sorted(docs)
        n, k = sum(docs.values()), len(self.labels)
        self.docs = docs
        self.counts = counts
        self.totals = {c: sum(counts[c].values()) for c in self.labels}
        self.log_prior = {c: math.log((docs[c] + 1) / (n + k)) for c in self.labels}

    def weight(self, c, j) -> float:
        return math.log((self.counts[c][j] + 1) / (self.totals[c] + self.width))

    def scores(self, toks):
        return {c: self.log_prior[c] + sum(self.weight(c, bucket(t, self.width)) for t in toks)
                for c in self.labels}

    def predict(self, toks):
        s = self.scores(toks)
        best = max(s.values())
        return min(c for c in self.labels if s[c] == best), s


def train_rows(rows, label_key="sentiment", text_key="text"):
    """Training examples from dict rows: no nulls anywhere, a label number."""
    out = []
    for r in rows:
        if any(v is None for v in r.values()):
            continue
        label = label_number(r[label_key])
        if label is None:
            continue
        out.append((label, tokens(r[text_key])))
    return out


def round_half_away(value: Fraction) -> float:
    d = Decimal(value.numerator) / Decimal(value.denominator)
    return float(Decimal(abs(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                 * (1 if value >= 0 else -1))


def round_double(x: float) -> float:
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def report_rows(rows):
    return [r for r in rows if valid_label_name(r["airline_sentiment"])
            and all(v is not None for v in r.values())]


def summary(scored, key):
    """Rounded averages per key from ``(row, label, computed)`` triples."""
    groups = defaultdict(list)
    for row, label, computed in scored:
        groups[key(row)].append((label, computed))
    out = {}
    for k, items in groups.items():
        labels = [a for a, _ in items if a is not None]
        a = round_half_away(Fraction(sum(labels), len(labels))) if labels else None
        b = round_half_away(Fraction(sum(c for _, c in items), len(items)))
        diff = None if a is None else a - b
        out[k] = (len(items), a, b,
                  None if diff is None else round_double(abs(diff)),
                  None if diff is None else round_double(diff ** 2))
    return out
