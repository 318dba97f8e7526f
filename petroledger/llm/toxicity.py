"""Toxicity scoring with a small bidirectional gated recurrent network.

A text is read in overlapping windows of words.  Each word enters as three
numbers learned from labelled texts: how strongly the word as a whole, its most
telling character string and its character strings on average point to toxic
texts.  A recurrent layer reads the window in both directions, attention
weighs its states, and the highest window score is the score of the text.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petroledger.llm.batches import forget_kept, labelled_sample, text_chunks

ROWS_PER_LABEL = 1400
SAMPLE_CHARS = 20_000
WINDOW, STRIDE = 32, 24
HIDDEN = 8
INPUTS = 3
STRING_CHARS = (4, 5)
HASH_BITS = 20
STEPS = 150
# Texts of average toxicity that every word is taken to have occurred in.
PRIOR = 4
REMEMBERED_WORDS = 500_000
# Windows run through the network at once: their states take a few kilobytes each.
WINDOWS_AT_ONCE = 4096
THRESHOLD = 0.7
_WORD = re.compile(r"\w+")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _word_hashes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, character string hashes, where each word begins).

    Row k of the string hashes belongs to the k-th string length; it has one
    entry per character, 0 where the word ends before the string would.
    """
    marked = "".join([f"<{w}>" for w in words])
    points = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    ends = np.cumsum([len(w) + 2 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    left = np.repeat(ends, ends - starts) - np.arange(len(points))
    strings = np.zeros((len(STRING_CHARS), len(points)), dtype=np.int64)
    for k, n in enumerate(STRING_CHARS):
        value = np.zeros(len(points), dtype=np.uint64)
        for ahead in range(n):
            value[: len(points) - ahead] = value[: len(points) - ahead] * np.uint64(1_000_003) + points[ahead:]
        hashed = value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)
        strings[k] = np.where(left >= n, hashed, 0)
    whole = np.array([zlib.crc32(w.encode("utf-8", "replace")) & ((1 << HASH_BITS) - 1) for w in words], dtype=np.int64)
    return whole, strings, starts


class ToxicityModel:
    """Word evidence tables and the network's weights."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.word_evidence = np.zeros(1 << HASH_BITS, dtype=np.float32)
        self.string_evidence = np.zeros(1 << HASH_BITS, dtype=np.float32)
        self.p = {}
        for side in ("ahead", "back"):
            self.p[side + "_in"] = rng.normal(0, 0.4, (INPUTS, 3 * HIDDEN))
            self.p[side + "_own"] = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
            self.p[side + "_bias"] = np.zeros(3 * HIDDEN)
        self.p["look"] = rng.normal(0, 0.3, 2 * HIDDEN)
        self.p["out"] = rng.normal(0, 0.3, 2 * HIDDEN)
        self.p["out_bias"] = np.zeros(1)
        self._forget()

    def _forget(self) -> None:
        self._number = None
        self._inputs = np.zeros((1, INPUTS), dtype=np.float32)

    def _learn_evidence(self, texts: list[list[str]], toxic: np.ndarray) -> None:
        """Smoothed log odds, by share of texts, of every hashed word and character string."""
        seen = np.zeros((2, 2, 1 << HASH_BITS))
        for words, label in zip(texts, toxic):
            if words:
                whole, strings, _ = _word_hashes(sorted(set(words)))
                seen[0, label, np.unique(whole)] += 1
                seen[1, label, np.unique(strings)] += 1
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        for table, (clean, bad) in zip((self.word_evidence, self.string_evidence), seen):
            table[:] = np.where(
                clean + bad >= 4,
                np.log((bad + PRIOR * share) / (clean + PRIOR * (1 - share)) * (1 - share) / share),
                0,
            )
        self.string_evidence[0] = 0

    def word_inputs(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.zeros((0, INPUTS), dtype=np.float32)
        whole, strings, starts = _word_hashes(words)
        evidence = self.string_evidence[strings]
        size = np.diff(np.append(starts, strings.shape[1]))
        return np.stack([
            self.word_evidence[whole],
            np.maximum.reduceat(evidence.max(axis=0), starts),
            np.add.reduceat(evidence.mean(axis=0), starts) / size,
        ], axis=1).astype(np.float32) / 2

    def _run(self, side: str, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States of one direction: (window, step, hidden).  ``steps`` are projected inputs."""
        own, h = self.p[side + "_own"].astype(steps.dtype), np.zeros((steps.shape[1], HIDDEN), dtype=steps.dtype)
        states = np.zeros((*steps.shape[:2], HIDDEN), dtype=steps.dtype)
        order = range(len(steps)) if side == "ahead" else range(len(steps) - 1, -1, -1)
        for t in order:
            from_state = h @ own
            gates = _sigmoid(steps[t][:, : 2 * HIDDEN] + from_state[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(steps[t][:, 2 * HIDDEN :] + reset * from_state[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, update, reset, new, from_state[:, 2 * HIDDEN :]))
            h = h + update * (new - h)
            states[t] = h
        return states

    def window_logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Logits of windows given as word numbers (window, step); ``inputs`` holds one row per word."""
        logits = np.zeros(len(windows))
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            part = slice(at, at + WINDOWS_AT_ONCE)
            logits[part] = self._logits(inputs[windows[part].T])
        return logits

    def _logits(self, steps: np.ndarray) -> np.ndarray:
        """Logits of windows given as inputs (step, window, input)."""
        states = np.concatenate([
            self._run(side, steps @ self.p[side + "_in"].astype(np.float32) + self.p[side + "_bias"].astype(np.float32))
            for side in ("ahead", "back")
        ], axis=2)
        look = np.exp(np.clip(states @ self.p["look"].astype(np.float32), -20, 20))
        pooled = (states * look[..., None]).sum(axis=0) / look.sum(axis=0)[:, None]
        return pooled @ self.p["out"] + self.p["out_bias"][0]

    def _gradients(self, x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted mean log loss for inputs (step, window, input)."""
        p, grads, kept, states = self.p, {}, {}, []
        for side in ("ahead", "back"):
            kept[side] = []
            states.append(self._run(side, x @ p[side + "_in"] + p[side + "_bias"], kept[side]))
        s = np.concatenate(states, axis=2)
        look = np.exp(np.clip(s @ p["look"], -20, 20))
        look /= look.sum(axis=0)
        pooled = (s * look[..., None]).sum(axis=0)
        d_logit = (_sigmoid(pooled @ p["out"] + p["out_bias"]) - label) * weight / len(label)
        grads["out"], grads["out_bias"] = pooled.T @ d_logit, d_logit.sum(keepdims=True)
        d_pooled = d_logit[:, None] * p["out"]
        d_look = (s * d_pooled).sum(axis=2)
        d_look = look * (d_look - (look * d_look).sum(axis=0))
        grads["look"] = np.einsum("twh,tw->h", s, d_look)
        d_s = look[..., None] * d_pooled + d_look[..., None] * p["look"]
        for i, side in enumerate(("ahead", "back")):
            d_in, d_own, d_bias = (np.zeros_like(p[side + part]) for part in ("_in", "_own", "_bias"))
            d_h = np.zeros((x.shape[1], HIDDEN))
            for t, before, update, reset, new, own_new in reversed(kept[side]):
                d_h = d_h + d_s[t][:, i * HIDDEN : (i + 1) * HIDDEN]
                d_new = d_h * update * (1 - new**2)
                d_gates = np.concatenate([
                    d_h * (new - before) * update * (1 - update), d_new * own_new * reset * (1 - reset)
                ], axis=1)
                d_step = np.concatenate([d_gates, d_new], axis=1)
                d_from = np.concatenate([d_gates, d_new * reset], axis=1)
                d_in += x[t].T @ d_step
                d_own += before.T @ d_from
                d_bias += d_step.sum(axis=0)
                d_h = d_h * (1 - update) + d_from @ p[side + "_own"].T
            grads |= {side + "_in": d_in, side + "_own": d_own, side + "_bias": d_bias}
        return grads

    def fit(self, texts: list[str], toxic: list[int], batch: int = 128, rate: float = 0.03) -> None:
        """Learn from whole-text labels.

        Each half of the texts trains the network with the word evidence of the
        other half, as unseen texts will show it; later scores use the evidence
        of all.  Each round trains on the highest-scoring window of every text.
        """
        words = [_WORD.findall(t.lower()) for t in texts]
        label = np.array(toxic, dtype=np.int64)
        halves, base = [], 0
        for half in (0, 1):
            self._learn_evidence(words[1 - half :: 2], label[1 - half :: 2])
            number = numbering()
            windows, owner = windows_of(words[half::2], number)
            inputs = np.concatenate([self.word_inputs(list(number)), np.zeros((1, INPUTS), np.float32)])
            halves.append((inputs, windows + base, 2 * owner + half))
            base += len(inputs)
        inputs, windows, owner = map(np.concatenate, zip(*halves))
        self._learn_evidence(words, label)
        rng, step = np.random.default_rng(3), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        rounds = max(8, STEPS * batch // len(label))
        weight = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean())) if 0 < label.mean() < 1 else np.ones(len(label))
        for round_ in range(rounds):
            # At first the window with the strongest single word stands for its text.
            score = self.window_logits(inputs, windows) if round_ > 1 else inputs[windows].sum(axis=2).max(axis=1)
            order = np.lexsort((score, owner))
            top = order[np.append(np.flatnonzero(np.diff(owner[order])), len(order) - 1)]
            rng.shuffle(top)
            for at in range(0, len(top), batch):
                chosen = top[at : at + batch]
                grads = self._gradients(inputs[windows[chosen].T].astype(np.float64), label[owner[chosen]], weight[owner[chosen]])
                step += 1
                for k, g in grads.items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g**2 - second[k])
                    self.p[k] -= rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)

    def score(self, texts: list[str]) -> np.ndarray:
        """Highest window probability of every text; 0 for texts without words."""
        if self._number is None or len(self._number) > REMEMBERED_WORDS:
            self._forget()
            self._number = numbering()
        known = len(self._number)
        windows, owner = windows_of([_WORD.findall(t.lower()) for t in texts], self._number)
        new = self.word_inputs(list(islice(self._number, known, None)))
        self._inputs = np.concatenate([self._inputs[:known], new, np.zeros((1, INPUTS), np.float32)])
        scores = np.zeros(len(texts))
        np.maximum.at(scores, owner, _sigmoid(self.window_logits(self._inputs, windows)))
        return scores


def numbering() -> defaultdict:
    """Gives every new key the next number."""
    number: defaultdict = defaultdict(int)
    number.default_factory = number.__len__
    return number


def windows_of(texts: list[list[str]], number: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """(windows of word numbers, text of each window); new words are added to ``number``.

    Windows start every ``STRIDE`` words until the text's end is covered; the
    last ones are filled up with the number after the last word's.
    """
    flat = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), dtype=np.int32)
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(sizes) - sizes)[owner] + within * STRIDE
    at = starts[:, None] + np.arange(WINDOW)
    inside = at < np.cumsum(sizes)[owner][:, None]
    return np.where(inside, np.append(flat, 0)[np.minimum(at, len(flat))], len(number)), owner


def fit_toxicity(labelled: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> ToxicityModel:
    """Train on at most ``rows_per_label`` texts of each label.

    ``labelled`` has ``doc_id, text, toxic`` (0 or 1).  Rows without text or
    label are ignored; of very long texts the first ``SAMPLE_CHARS`` characters train.
    """
    rows = labelled.where(F.col("toxic").isNotNull() & F.col("text").isNotNull())
    rows = rows.select("doc_id", "toxic", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    sample = [r for r in labelled_sample(rows, "toxic", "doc_id", rows_per_label) if _WORD.search(r["text"])]
    model = ToxicityModel()
    if len({r["toxic"] for r in sample}) == 2:
        model.fit([r["text"] for r in sample], [r["toxic"] for r in sample])
    return model


def scored_batches(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    """``doc_id, score`` of batches of ids and texts."""
    # A tokenizer with its remembered words takes as much memory as scoring does.
    forget_kept()
    for ids, texts in text_chunks(batches, 2_000_000):
        yield pa.RecordBatch.from_arrays([ids, pa.array(model.score(texts))], ["doc_id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row of ``docs``: ``doc_id, score`` (0 to 1) from the whole text; null and wordless texts score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from scored_batches(batches, shared.value)

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")
