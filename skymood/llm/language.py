"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads windows of bytes in both directions, gives every position
a probability for each language, and a document the mean of its positions'.
It is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymood.llm.arrow import slices_by_bytes, text_bytes

WINDOW = 96
UNITS = 8
UNKNOWN = "und"


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case A to Z and the accented Latin capitals in UTF-8 bytes."""
    out = data.copy()
    out[(data >= 65) & (data <= 90)] += 32
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    out[accented] += 32
    return out


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into windows of ``WINDOW`` bytes, 0 past a text's end, and give each one's row."""
    sizes = np.diff(offsets)
    per_row = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), per_row)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    at = (offsets[row] + nth * WINDOW)[:, None] + np.arange(WINDOW)
    inside = at < offsets[row + 1][:, None]
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8), row


def _run(weights: dict, letters: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States after each letter, (time, window, unit), and what training needs of each step."""
    steps, count = letters.shape
    state = np.zeros((count, UNITS), np.float32)
    states, kept = np.empty((steps, count, UNITS), np.float32), []
    for t in range(steps):
        at = letters[t]
        # A gate is (1 + tanh) / 2, the logistic function of twice its input.
        reset = np.tanh(weights["reset_in"].take(at, axis=0, mode="clip") + state @ weights["reset"])
        reset *= 0.5
        reset += 0.5
        stay = np.tanh(weights["stay_in"].take(at, axis=0, mode="clip") + state @ weights["stay"])
        stay *= 0.5
        stay += 0.5
        inner = state @ weights["new"]
        fresh = np.tanh(weights["new_in"].take(at, axis=0, mode="clip") + reset * inner)
        if keep:
            kept.append((state, reset, stay, inner, fresh))
        state = fresh + stay * (state - fresh)
        states[t] = state
    return states, kept


def _run_back(weights: dict, letters: np.ndarray, kept: list, wanted: np.ndarray) -> dict:
    """Gradients of the weights, given those of the states (backpropagation through time)."""
    grads = {k: np.zeros_like(v) for k, v in weights.items()}
    flow = np.zeros_like(wanted[0])
    inputs: dict[str, list] = {"reset_in": [], "stay_in": [], "new_in": []}
    for t in range(len(letters) - 1, -1, -1):
        state, reset, stay, inner, fresh = kept[t]
        flow = flow + wanted[t]
        d_fresh = flow * (1 - stay) * (1 - fresh * fresh)
        d_stay = flow * (state - fresh) * 2 * stay * (1 - stay)
        d_reset = d_fresh * inner * 2 * reset * (1 - reset)
        d_inner = d_fresh * reset
        grads["new"] += state.T @ d_inner
        grads["stay"] += state.T @ d_stay
        grads["reset"] += state.T @ d_reset
        for name, d in (("reset_in", d_reset), ("stay_in", d_stay), ("new_in", d_fresh)):
            inputs[name].append(d)
        flow = (flow * stay + d_inner @ weights["new"].T + d_stay @ weights["stay"].T
                + d_reset @ weights["reset"].T)
    at = letters[::-1].reshape(-1)
    chosen = np.argsort(at, kind="stable")
    seen, first = np.unique(at[chosen], return_index=True)
    for name, parts in inputs.items():
        summed = np.add.reduceat(np.concatenate(parts)[chosen], first, axis=0)
        grads[name][seen] = summed
    return grads


@dataclass
class LanguageModel:
    """A trained network: its languages and weights. Without languages it knows none."""

    languages: list[str]
    forward: dict
    backward: dict
    out: dict

    def label(self, letters: np.ndarray) -> np.ndarray:
        """Probabilities (time, window, language) of every position of ``letters`` (time, window)."""
        ahead, _ = _run(self.forward, letters)
        behind, _ = _run(self.backward, letters[::-1])
        return _softmax(ahead @ self.out["ahead"] + behind[::-1] @ self.out["behind"] + self.out["bias"])

    def pool(self, data: np.ndarray, offsets: np.ndarray, at_once: int = 2048) -> np.ndarray:
        """Mean probabilities per text over all its bytes; zeros for an empty text."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        if len(data) and self.languages:
            cut, row = windows(fold_case(data), offsets)
            for i in range(0, len(cut), at_once):
                letters = np.ascontiguousarray(cut[i:i + at_once].T)
                shares = self.label(letters)
                shares *= (letters != 0)[:, :, None]
                sums = shares.sum(0)
                for k in range(sums.shape[1]):
                    total[:, k] += np.bincount(row[i:i + at_once], sums[:, k], len(total))
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(-1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(-1, keepdims=True)
    return scores


def fit(texts: list[bytes], labels: list[str], steps: int = 300, batch: int = 192,
        rate: float = 0.02, seed: int = 5) -> LanguageModel:
    """Train a network on texts of known language; every language counts alike."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)

    def direction() -> dict:
        inputs = {f"{k}_in": rng.normal(0, 0.3, (256, UNITS)) for k in ("reset", "stay", "new")}
        inner = {k: rng.normal(0, 0.3, (UNITS, UNITS)) for k in ("reset", "stay", "new")}
        inputs["stay_in"] += 0.5  # start with a memory of several letters
        return {k: v.astype(np.float32) for k, v in (inputs | inner).items()}

    out = {k: rng.normal(0, 0.3, (UNITS, len(languages))).astype(np.float32) for k in ("ahead", "behind")}
    out["bias"] = np.zeros(len(languages), np.float32)
    model = LanguageModel(languages, direction(), direction(), out)
    offsets = np.cumsum([0, *map(len, texts)])
    if len(languages) < 2 or not offsets[-1]:
        return model
    cut, row = windows(fold_case(np.frombuffer(b"".join(texts), np.uint8)), offsets)
    truth = np.array([languages.index(x) for x in labels])[row]
    by_language = [np.flatnonzero(truth == k) for k in range(len(languages))]
    by_language = [x for x in by_language if len(x)]
    parts = (model.forward, model.backward, model.out)
    first = [{k: np.zeros_like(v) for k, v in p.items()} for p in parts]
    second = [{k: np.zeros_like(v) for k, v in p.items()} for p in parts]
    for step in range(1, steps + 1):
        picked = np.concatenate([rng.choice(x, -(-batch // len(by_language))) for x in by_language])
        letters = np.ascontiguousarray(cut[picked].T)
        ahead, kept_ahead = _run(model.forward, letters, keep=True)
        behind, kept_behind = _run(model.backward, letters[::-1], keep=True)
        behind = behind[::-1]
        error = _softmax(ahead @ out["ahead"] + behind @ out["behind"] + out["bias"])
        error[:, np.arange(len(picked)), truth[picked]] -= 1
        error *= ((letters != 0) / max(1, (letters != 0).sum()))[:, :, None]
        error = error.astype(np.float32)
        flat = error.reshape(-1, len(languages))
        grads = [
            _run_back(model.forward, letters, kept_ahead, error @ out["ahead"].T),
            _run_back(model.backward, letters[::-1], kept_behind, (error @ out["behind"].T)[::-1]),
            {"ahead": ahead.reshape(-1, UNITS).T @ flat, "behind": behind.reshape(-1, UNITS).T @ flat,
             "bias": flat.sum(0)}]
        # Adam, with a rate that falls to a tenth.
        now = rate * (1 - 0.9 * step / steps)
        for part, grad, m, v in zip(parts, grads, first, second):
            for k, g in grad.items():
                g = np.clip(g, -1, 1)
                m[k] += 0.1 * (g - m[k])
                v[k] += 0.01 * (g * g - v[k])
                part[k] -= (now * (m[k] / (1 - 0.9**step))
                            / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def train(labelled: DataFrame, per_language: int = 1000, excerpt: int = 400) -> LanguageModel:
    """Train on a bounded sample: about ``per_language`` documents of each ``lang``, by hash.

    Of a longer document the sample holds ``excerpt`` characters from a
    hashed place. Rows without text or language teach nothing.
    """
    usable = labelled.filter("lang is not null and text is not null")
    counts = {r[0]: r[1] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return fit([], [])
    share = F.create_map(*(F.lit(x) for k, n in counts.items()
                           for x in (k, min(1.0, per_language / n))))[F.col("lang")]
    # With the text, rows without an id are sampled like all others; equal rows count once.
    picked = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) < share * 1_000_003
    start = F.pmod(F.xxhash64("doc_id", "text", F.lit(1)), F.greatest(F.lit(1), F.length("text") - excerpt + 1))
    rows = (usable.filter(picked).select("doc_id", "lang", F.substring(
        "text", start.cast("int") + 1, F.lit(excerpt)).alias("text")).distinct().toPandas()
            .sort_values(["doc_id", "lang", "text"]))
    return fit([t.encode() for t in rows["text"]], list(rows["lang"]))


def has_letters(text: Column) -> Column:
    """Whether a text has any letter; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for a text column.

    Null, empty and letterless texts are ``und`` with score 0, as is every
    text when the model has learned no language.
    """
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in slices_by_bytes(texts, 1 << 20):
            pooled = model.pool(*text_bytes(part))
            if not model.languages:
                names += [UNKNOWN] * len(pooled)
                scores += [0.0] * len(pooled)
                continue
            best = pooled.argmax(1)
            names += [model.languages[k] for k in best]
            scores += list(pooled[np.arange(len(best)), best])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])

    found = F.arrow_udf(predict, "lang string, score double")(text)
    return F.when(has_letters(text), found).otherwise(
        F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))
