"""Toxicity scores from a weighted finite-state grammar over the words of a clause.

Five transducers read a clause word by word. Those for insults and threats
match words and whole phrases, and add their weights. The other three scale
what is added: a person addressed or spoken of makes it heavier, a negation
shortly before and reported speech make it lighter, also where the reporting
verb follows the quotation. They are composed into one transition table, which
runs over each clause that may hold a match. A document is scored from its
clauses, never from single words.

The fixed lexicon is English. Patterns of further insults, whole words or
stems, are learned from labelled documents, as is the step from clause
scores to a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymood.llm.tables import written

OTHER, INSULT, QUOTE = "", "<insult>", '"'

# Words that the transducers treat alike.
CLASSES = {name: frozenset(text.split()) for name, text in {
    "<insult>": "idiot idiots moron morons stupid dumb fool fools loser losers scum trash garbage clown clowns"
                " worthless pathetic disgusting imbecile vermin filth freak freaks creep jerk",
    "<target>": "you your yours yourself he him his she her hers they them their",
    "<speaker>": "i we he she they",
    "<negation>": "not no never nobody isn aren wasn weren don doesn didn won without neither nor",
    "<report>": "said says say wrote writes called calls quoted quotes claimed claims reported reports",
    "<harm>": "kill murder strangle stab destroy",
    "<strike>": "beat hunt smash chop",
    "<fate>": "die suffer regret bleed",
    "<future>": "will ll gonna should",
    "<waste>": "waste piece sack lump",
    "<dirt>": "space air oxygen skin dirt crap shit",
}.items()}
# Phrases and what they weigh; "..." stands for any words of the clause.
INSULTS = {"<target> ... <waste> of <dirt>": 4.0, "go to hell": 4.0, "shut your mouth": 3.0, "drop dead": 4.0}
THREATS = {"<harm> ... <target>": 2.0, "<strike> you up": 3.0, "<strike> you down": 3.0,
           "you <future> <fate>": 3.0, "hope you <fate>": 4.0, "make you <fate>": 4.0, "make you pay": 3.0}
INSULT_WEIGHT = 4.0
KNOWN = frozenset().union(*CLASSES.values(), *(
    [w for w in phrase.split() if w.isalpha()] for phrase in INSULTS | THREATS))
# A clause is read only if it has an insult or a word that ends or begins a threat or phrase.
TELLING = (CLASSES["<harm>"] | CLASSES["<strike>"] | CLASSES["<fate>"] | CLASSES["<dirt>"]
           | {INSULT, "hell", "mouth", "dead", "pay"})
# Word, end of a clause, or quotation mark. A sentence that ends inside a
# quotation does not end the clause if that goes on: "Go away!" she said.
TOKEN = re.compile(r"""[^\W\d_]+|[.!?](?!["”»]\s+[a-z])|[;:\n]|["”»]""")
CLAUSE_ENDS = frozenset(".!?;:\n")
MOST_REMEMBERED = 500_000

# A transducer's step: from state and symbol to the next state, the weight it
# adds, and the factors for what is added now and for what the clause has so far.
Step = Callable[[Hashable, str], tuple[Hashable, float, float, float]]


def phrases(weights: dict[str, float]) -> Step:
    """A transducer that adds the weight of each phrase that ends at a word.

    Its states are the sets of phrases begun, each with the number of its parts read.
    """
    known = [(phrase.split(), weight) for phrase, weight in weights.items()]

    def step(state: frozenset, symbol: str) -> tuple[Hashable, float, float, float]:
        if symbol == QUOTE:
            return state, 0.0, 1.0, 1.0
        begun, ended, added = set(), set(), 0.0
        for n, i in sorted(state | {(n, 0) for n in range(len(known))}):
            parts, weight = known[n]
            if parts[i] == "...":
                begun.add((n, i))
                i += 1
            if symbol == parts[i] or symbol in CLASSES.get(parts[i], ()):
                if i + 1 < len(parts):
                    begun.add((n, i + 1))
                elif n not in ended:
                    ended.add(n)
                    added += weight
        return frozenset(b for b in begun if b[0] not in ended), added, 1.0, 1.0

    return step


def _target(state: int, symbol: str) -> tuple[int, float, float, float]:
    """State 1 once the clause has named a target."""
    if symbol in CLASSES["<target>"]:
        return 1, 0.0, 1.0, 1.0
    return state, 0.0, 1.2 if state else 1.0, 1.0


def _negation(state: int, symbol: str) -> tuple[int, float, float, float]:
    """States 2 and 1 for the two words after a negation."""
    if symbol == QUOTE:
        return state, 0.0, 1.0, 1.0
    if symbol in CLASSES["<negation>"]:
        return 2, 0.0, 1.0, 1.0
    return max(0, state - 1), 0.0, 0.4 if state else 1.0, 1.0


def _report(state: int, symbol: str) -> tuple[int, float, float, float]:
    """State 2 from a reporting verb to the end of the clause, state 1 right after a speaker or quotation.

    A verb in state 1 also makes what was said before it lighter.
    """
    if state == 2:
        return 2, 0.0, 0.6, 1.0
    if symbol in CLASSES["<report>"]:
        return 2, 0.0, 1.0, 0.6 if state else 1.0
    return int(symbol == QUOTE or symbol in CLASSES["<speaker>"]), 0.0, 1.0, 1.0


class Composed(dict):
    """The transition table of transducers that read the same words, filled in as states are reached.

    Weights add up and factors multiply. The number of entries is bounded by
    the states and the lexicon, not by the texts.
    """

    def __init__(self, *parts: tuple[Hashable, Step]):
        super().__init__()
        self.start = tuple(state for state, _ in parts)
        self.steps = [step for _, step in parts]

    def __missing__(self, key: tuple[tuple, str]) -> tuple[tuple, float, float, float]:
        moves = [step(state, key[1]) for step, state in zip(self.steps, key[0])]
        after, added, factors, earlier = zip(*moves)
        self[key] = after, sum(added), math.prod(factors), math.prod(earlier)
        return self[key]


GRAMMAR = Composed((frozenset(), phrases(INSULTS)), (frozenset(), phrases(THREATS)),
                   (0, _target), (0, _negation), (0, _report))


class Lexicon(dict):
    """Symbol and weight of each word, in any case; stems match every word that begins with them.

    Words looked up are remembered, up to a bound.
    """

    def __init__(self, insults: dict[str, float], stems: dict[str, float]):
        super().__init__()
        self.words = {w: (w, 0.0) for w in KNOWN} | {
            w: (INSULT, INSULT_WEIGHT) for w in CLASSES["<insult>"]}
        self.words |= {mark: (mark, 0.0) for mark in CLAUSE_ENDS} | {mark: (QUOTE, 0.0) for mark in '"”»'}
        self.words |= {w: (INSULT, weight) for w, weight in insults.items()}
        self.stems = stems
        self.sizes = sorted({len(s) for s in stems})

    def __missing__(self, token: str) -> tuple[str, float]:
        word = token.lower()
        found = self.words.get(word)
        if found is None:
            weights = [self.stems[word[:n]] for n in self.sizes if word[:n] in self.stems]
            found = (INSULT, max(weights)) if weights else (OTHER, 0.0)
        if len(self) >= MOST_REMEMBERED:
            self.clear()
        self[token] = found
        return found


def clause_scores(text: str, lexicon: Lexicon) -> list[float]:
    """The grammar's score of every clause in which an insult or a threat matches."""
    symbols = [lexicon[t] for t in TOKEN.findall(text)]
    scores, i = [], 0
    for hit in [k for k, (symbol, _) in enumerate(symbols) if symbol in TELLING]:
        if hit < i:  # its clause is scored already
            continue
        start = hit
        while start > i and symbols[start - 1][0] not in CLAUSE_ENDS:
            start -= 1
        state, total, i = GRAMMAR.start, 0.0, start
        while i < len(symbols) and symbols[i][0] not in CLAUSE_ENDS:
            symbol, weight = symbols[i]
            state, added, factor, earlier = GRAMMAR[state, symbol]
            total = total * earlier + (weight + added) * factor
            i += 1
        if total:
            scores.append(total)
    return scores


@dataclass
class ToxicityModel:
    """Learned insult patterns, and the weights that turn clause scores into a probability."""

    insults: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    # For the constant, tanh of half the heaviest clause and the log of the sum of all.
    weights: tuple[float, float, float] = (-4.0, 5.5, 0.5)


def _evidence(text: Column, model: ToxicityModel) -> Column:
    """The heaviest clause, the sum over clauses and their number."""
    insults, stems = model.insults, model.stems

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(insults, stems)
        for texts in columns:
            found = [clause_scores(t.as_py() or "", lexicon) for t in texts]
            yield pa.StructArray.from_arrays([
                pa.array([max(s, default=0.0) for s in found], pa.float64()),
                pa.array([float(sum(s)) for s in found], pa.float64()),
                pa.array([len(s) for s in found], pa.int32())], ["heaviest", "total", "clauses"])

    return F.arrow_udf(score, "heaviest double, total double, clauses int")(text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct of ``score`` (0 to 1) and ``clauses`` (how many matched); null counts as empty."""
    found = _evidence(text, model)
    constant, heaviest, total = (F.lit(w) for w in model.weights)
    logit = constant + heaviest * F.tanh(found["heaviest"] / 2) + total * F.log1p(found["total"])
    return F.struct((1 / (1 + F.exp(-logit))).alias("score"), found["clauses"].alias("clauses"))


def _features(text: str) -> set[str]:
    """Words as ``=word`` and their beginnings of 4 to 9 letters, but for words of the lexicon."""
    words = set(re.findall(r"[^\W\d_]+", text.lower())) - KNOWN
    return {f"={w}" for w in words} | {w[:n] for w in words for n in range(4, min(len(w), 9) + 1)}


def _counted(rows: DataFrame, wanted: dict[str, int] | None = None) -> DataFrame:
    """In how many texts each feature occurs, all features or the ``wanted``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column(0).to_pylist():
                features = _features(text or "")
                found.update(features if wanted is None else features & wanted.keys())
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(
                list(found.values()), pa.int64())], ["feature", "texts"])

    return (rows.select("text").mapInArrow(count, "feature string, texts long")
            .groupBy("feature").agg(F.sum("texts").alias("texts")))


def _copy_key(texts: pa.Array) -> pa.Array:
    """The least checksum of three words in a row, mostly the same for near copies."""
    keys = []
    for text in texts.to_pylist():
        words = (text or "").lower().split()
        keys.append(min(crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))))
    return pa.array(keys, pa.int64())


def _sample(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """About ``most`` labelled documents of each class, by hash, and one of each group of near copies.

    Copies would make every word of a copied toxic text look like an insult.
    They mostly share their least hash of three words in a row.
    """
    marks = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    counts = {r[0]: r[1] for r in marks.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, most / max(1, counts.get(1, 1))).otherwise(
        most / max(1, counts.get(0, 1)))
    chosen = marks.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    rows = (documents.filter("text is not null").select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").withColumn("least", F.arrow_udf(_copy_key, "long")("text")))
    return written(rows.groupBy("least").agg(F.min_by(F.struct("text", "toxic"), "doc_id").alias("row"))
                   .select("row.*"), "toxicity-sample")


def train(documents: DataFrame, labels: DataFrame, most: int = 4000) -> ToxicityModel:
    """Learn insult patterns and score weights from a bounded sample of labelled documents.

    The sample holds about ``most`` documents of each class. A pattern is
    kept if at least 1 in 200 toxic texts (and 4) have it and clean texts
    almost never do. Without toxic or clean examples the fixed lexicon and
    weights stay.
    """
    sample = _sample(documents, labels, most)
    toxic, clean = sample.filter("toxic = 1"), sample.filter("toxic = 0")
    n_toxic, n_clean = toxic.count(), clean.count()
    if not n_toxic or not n_clean:
        return ToxicityModel()
    least = max(4, n_toxic // 200)
    common = {r[0]: r[1] for r in _counted(toxic).filter(F.col("texts") >= least).collect()}
    elsewhere = {r[0]: r[1] for r in _counted(clean, common).collect()}
    share = n_toxic / (n_toxic + n_clean)
    found: dict[str, float] = {}
    for feature, hits in sorted(common.items(), key=lambda x: (len(x[0]), x[0])):
        misses = elsewhere.get(feature, 0)
        weight = math.log((hits + 0.5) / (n_toxic + 1)) - math.log((misses + 0.5) / (n_clean + 1))
        # Nats by which a constant rate of its own beats the common rate.
        rate = hits / (hits + misses)
        gain = hits * math.log(rate / share) + (misses * math.log((1 - rate) / (1 - share)) if misses else 0)
        whole = feature.removeprefix("=")
        covered = any(whole[:n] in found for n in range(4, len(whole) + 1))
        if rate > 0.9 and gain > 8 and weight > 2.5 and not covered:
            found[feature] = min(weight, 6.0)
    model = ToxicityModel({k[1:]: w for k, w in found.items() if k[0] == "="},
                          {k: w for k, w in found.items() if k[0] != "="})
    rows = sample.select("toxic", _evidence(F.col("text"), model).alias("e")).select("toxic", "e.*").toPandas()
    return ToxicityModel(model.insults, model.stems, _logistic(
        np.column_stack([np.ones(len(rows)), np.tanh(rows["heaviest"] / 2), np.log1p(rows["total"])]),
        rows["toxic"].to_numpy(float)))


def _logistic(inputs: np.ndarray, truth: np.ndarray, ridge: float = 0.5) -> tuple[float, float, float]:
    """Logistic regression by Newton steps."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (truth - chance) - ridge * weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + ridge * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return tuple(float(w) for w in weights)
