"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Each word enters as the sum of its own vector and those of its character
n-grams, so inflected or misspelt forms of a word resemble it.  The network
reads a window of words in both directions, weighs its states by attention and
gives one score per window.  Windows overlap and cover the whole text; the
worst one decides.  Everything is numpy: training on a bounded sample of
labelled documents, scoring on whole Arrow batches, where the vectors of a word
and their products with the gate weights are computed once per distinct word.
"""

from __future__ import annotations

import posixpath
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.shipping import ship_by_value
from fleetlens.llm import texts
from fleetlens.llm.boosted_trees import held_out
from fleetlens.llm.sampling import labelled_sample

ship_by_value(__name__)

#: Labelled documents that training reads at most, and windows of each.
SAMPLE, SAMPLE_WINDOWS = 4000, 10
WINDOW, STEP = 48, 36
#: Vector length, states per direction, hashed word and n-gram vectors.
WIDTH, STATES, ROWS = 12, 8, 1 << 14
GRAMS = (3, 4)
BLOCK = 10_000  # words coded at a time
LONGEST = 24  # bytes of a word; longer ones are cut
UPDATES, BATCH = 420, 160
#: Share by which unused vectors shrink with every update.
DECAY = 0.002


class Coded(NamedTuple):
    """Distinct words, the number of each word in order (a last one fills up windows), and where texts begin."""

    dictionary: pa.Array
    codes: np.ndarray
    first: np.ndarray


def code_words(column: pa.Array) -> Coded:
    """The words of all texts, with the pieces of those over LONGEST bytes in their place."""
    words = texts.split_words(column)
    array, first, order = words.array(), words.first, slice(None)
    long = np.diff(words.offsets) > LONGEST
    if long.any():
        parts, owner = cut_words(array.filter(pa.array(long)))
        owner = np.concatenate([np.flatnonzero(~long), np.flatnonzero(long)[owner]])
        array = pa.concat_arrays([array.filter(pa.array(~long)), parts])
        order = np.argsort(owner, kind="stable")
        first = np.searchsorted(owner[order], first)
    coded = array.dictionary_encode()
    return Coded(coded.dictionary, np.append(coded.indices.to_numpy()[order], len(coded.dictionary)), first)


def cut_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces of at most LONGEST bytes, and the word each belongs to.

    Words are cut at signs, no-break spaces and the like.  What is still too long,
    as in scripts without spaces, gives pieces that overlap, so no n-gram is lost.
    """
    data, at = texts.flat_bytes(words)
    sign = (data < 128) & (((data | 32) - np.uint8(97)) >= 26) & ((data - np.uint8(48)) >= 10)
    latin = data[:-1] == 0xC2  # U+0080 to U+00BF
    wide = ((data[:-1] == 0xE2) | (data[:-1] == 0xE3)) & (data[1:] == 0x80)  # U+2000 and U+3000 to 3F after them
    sign[:-1] |= latin | wide
    sign[1:] |= latin | wide
    sign[2:] |= wide[:-1]
    begins, ends = ~sign, ~sign
    begins[1:] &= sign[:-1]
    ends[:-1] &= sign[1:]
    begins[at[:-1]] = ends[at[1:] - 1] = True
    begins, ends = np.flatnonzero(begins & ~sign), np.flatnonzero(ends & ~sign) + 1
    step = LONGEST - max(GRAMS) + 1
    each = 1 + np.maximum(0, -(-(ends - begins - LONGEST) // step))
    run = np.repeat(np.arange(len(begins)), each)
    start = begins[run] + step * (np.arange(len(run)) - np.repeat(np.cumsum(each) - each, each))
    size = np.minimum(ends[run] - start, LONGEST)
    offsets = np.concatenate([[0], np.cumsum(size)])
    spot = np.repeat((start - offsets[:-1]).astype(np.int32), size)
    spot += np.arange(len(spot), dtype=np.int32)
    return texts.binary_array(offsets, data[spot]), np.searchsorted(at, start, "right") - 1


def word_codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed vector rows of distinct words: ``rows`` end to end and the word each belongs to."""
    if len(words) > BLOCK:  # a block at a time, as each word takes kilobytes on the way
        parts = [(*word_codes(words.slice(i, BLOCK)), i) for i in range(0, len(words), BLOCK)]
        return np.concatenate([r for r, _, _ in parts]), np.concatenate([o + i for _, o, i in parts])
    data, at = texts.flat_bytes(words)
    data = np.where((data - np.uint8(65)) < 26, data | 32, data)
    letter = ((data - np.uint8(97)) < 26) | (data >= 128)
    # Signs around a word are no part of it.
    held = np.concatenate([[0], np.cumsum(letter)])[at]
    data, at = data[letter].astype(np.uint64), held
    size = np.minimum(np.diff(at), LONGEST)
    padded = np.zeros((len(size), LONGEST + 2), np.uint64)
    spot = np.arange(LONGEST) < size[:, None]
    padded[:, 1:-1][spot] = data[(at[:-1, None] + np.arange(LONGEST))[spot]]
    padded[:, 0] = 1  # marks where a word begins, so a prefix has n-grams of its own
    padded[np.arange(len(size)), size + 1] = 2
    rows, owner = [], []
    for n in (*GRAMS, LONGEST + 2):  # the last one is the word as a whole
        value = np.zeros((len(size), LONGEST + 3 - n), np.uint64)
        for i in range(n):
            value = (value + padded[:, i: i + value.shape[1]]) * np.uint64(0x9E3779B97F4A7C15) ^ (value >> np.uint64(29))
        there = np.arange(value.shape[1]) <= np.maximum(size + 2 - n, 0)[:, None]
        there &= (size > 0)[:, None]
        who, _ = np.nonzero(there)
        rows.append((value[there] >> np.uint64(40)).astype(np.int64) % ROWS + ROWS * (n > GRAMS[-1]))
        owner.append(who)
    rows, owner = np.concatenate(rows), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return rows[order].astype(np.int32), owner[order].astype(np.int32)


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start word, length and text of all overlapping windows that cover the texts."""
    n_words = np.diff(first)
    each = np.where(n_words > 0, 1 + np.maximum(0, -(-(n_words - WINDOW) // STEP)), 0)
    text = np.repeat(np.arange(len(n_words)), each)
    place = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    start = first[:-1][text] + np.minimum(place * STEP, np.maximum(n_words[text] - WINDOW, 0))
    return start, np.minimum(n_words[text], WINDOW), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def sum_by(of: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows that belong to each of ``size`` numbers."""
    out, order = np.zeros((size, rows.shape[1]), np.float32), np.argsort(of, kind="stable")
    if len(of):
        heads = np.flatnonzero(np.append(True, np.diff(of[order]) != 0))
        out[of[order][heads]] = np.add.reduceat(rows[order], heads, axis=0)
    return out


class Network:
    """The network's weights as named float32 arrays, with scoring and one training step."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)

        def of(*shape, scale):
            return draw.normal(0, scale, shape).astype(np.float32)

        # Vectors start at zero, so n-grams that training never met say nothing.
        self.w = {"vectors": np.zeros((2 * ROWS, WIDTH), np.float32), "attend": of(2 * STATES, scale=0.1),
                  "out": of(2 * STATES, scale=0.3), "bias": np.zeros(1, np.float32)}
        for side in "fb":  # forwards and backwards
            self.w |= {f"in_{side}": of(WIDTH, 3 * STATES, scale=0.4), f"gate_{side}": np.zeros(3 * STATES, np.float32),
                       f"state_{side}": of(STATES, 3 * STATES, scale=0.3)}
        #: Turns the worst window's logit into that of the text.
        self.scale, self.shift = 1.0, 0.0

    def embed(self, rows: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """Vectors of ``n`` distinct words; the last one, all zero, fills up short windows."""
        out = np.zeros((n + 1, WIDTH), np.float32)
        heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[: len(rows)])
        for i in range(0, len(heads), BLOCK):
            some = heads[i: i + BLOCK]
            end = heads[i + BLOCK] if i + BLOCK < len(heads) else len(rows)
            out[owner[some]] = np.add.reduceat(self.w["vectors"][rows[some[0]: end]], some - some[0], axis=0)
        return out

    def forward(self, vectors: np.ndarray, at: np.ndarray, filled: np.ndarray):
        """Logits of windows ``at`` (steps x windows, places in ``vectors``), and what training needs."""
        steps, n = at.shape
        states = np.empty((steps, n, 2 * STATES), np.float32)
        saved = {}
        for k, side in enumerate("fb"):
            inputs = vectors @ self.w[f"in_{side}"] + self.w[f"gate_{side}"]
            h, kept = np.zeros((n, STATES), np.float32), []
            for t in range(steps) if side == "f" else reversed(range(steps)):
                a, u = inputs[at[t]], h @ self.w[f"state_{side}"]
                gates = _sigmoid(a[:, : 2 * STATES] + u[:, : 2 * STATES])
                keep, reset = gates[:, :STATES], gates[:, STATES:]
                new = np.tanh(a[:, 2 * STATES:] + reset * u[:, 2 * STATES:])
                after = np.where(filled[t][:, None], new + keep * (h - new), h)
                kept.append((t, h, keep, reset, new, u[:, 2 * STATES:]))
                h = states[t, :, k * STATES: (k + 1) * STATES] = after
            saved[side] = kept
        weigh = np.where(filled, states @ self.w["attend"], -1e9)
        weigh = np.exp(weigh - weigh.max(0))
        weigh /= weigh.sum(0)
        pooled = np.einsum("tn,tnd->nd", weigh, states)
        return pooled @ self.w["out"] + self.w["bias"], (states, weigh, pooled, saved)

    def gradients(self, vectors, at, filled, error, memory) -> tuple[dict, np.ndarray]:
        """Gradients of all weights but the vectors, and those of the words' vectors."""
        states, weigh, pooled, saved = memory
        g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        back = error[:, None] * self.w["out"]
        along = np.einsum("tnd,nd->tn", states, back)
        on_weigh = weigh * (along - (weigh * along).sum(0))
        g["attend"] = np.einsum("tn,tnd->d", on_weigh, states)
        on_states = weigh[:, :, None] * back + on_weigh[:, :, None] * self.w["attend"]
        on_words = np.zeros_like(vectors)
        for k, side in enumerate("fb"):
            inner = self.w[f"state_{side}"]
            on_places = np.empty((*at.shape, 3 * STATES), np.float32)
            g_inner, on_h = np.zeros_like(inner), np.zeros((at.shape[1], STATES), np.float32)
            for t, h, keep, reset, new, u in reversed(saved[side]):
                on_h = on_h + on_states[t, :, k * STATES: (k + 1) * STATES]
                live = on_h * filled[t][:, None]
                on_new = live * (1 - keep) * (1 - new * new)
                on_a = np.concatenate([live * (h - new) * keep * (1 - keep), on_new * u * reset * (1 - reset), on_new], 1)
                on_u = np.concatenate([on_a[:, : 2 * STATES], on_new * reset], 1)
                on_places[t] = on_a
                g_inner += h.T @ on_u
                on_h = on_h - live + live * keep + on_u @ inner.T
            on_inputs = sum_by(at.ravel(), on_places.reshape(-1, 3 * STATES), len(vectors))
            g |= {f"state_{side}": g_inner, f"in_{side}": vectors.T @ on_inputs, f"gate_{side}": on_inputs.sum(0)}
            on_words += on_inputs @ self.w[f"in_{side}"].T
        return g, on_words

    def window_logits(self, coded: Coded, start, length, size: int = 2048) -> np.ndarray:
        """Logits of windows over the words of a slice."""
        vectors = self.embed(*word_codes(coded.dictionary), len(coded.dictionary))
        return np.concatenate([np.empty(0, np.float32)] + [self.forward(vectors, *layout(
            coded.codes, start[i: i + size], length[i: i + size]))[0] for i in range(0, len(start), size)])

    def worst(self, column: pa.Array) -> np.ndarray:
        """The logit of each text's worst window; lowest for a text without words."""
        words = code_words(column)
        start, length, text = windows(words.first)
        worst = np.full(len(column), -30.0)
        np.maximum.at(worst, text, self.window_logits(words, start, length))
        return worst

    def score(self, column: pa.Array) -> np.ndarray:
        """One score per text: the worst window decides; a text without words scores lowest."""
        return _sigmoid(self.scale * self.worst(column) + self.shift)

    def set_threshold(self, worst: np.ndarray, labels: np.ndarray, share: float | None = None) -> None:
        """Put the threshold between the texts' worst windows: logistic regression in one
        dimension, weighted to the share of toxic texts."""
        worst, found = np.maximum(worst, -8), labels.mean()
        weight = np.where(labels == 1, (share or found) / found, (1 - (share or found)) / (1 - found))
        self.scale, self.shift = 1.0, 0.0
        for _ in range(1000):
            wrong = weight * (_sigmoid(self.scale * worst + self.shift) - labels)
            self.scale -= 0.05 * float((wrong * worst).mean())
            self.shift -= 0.3 * float(wrong.mean())


def kept_back(labels: np.ndarray) -> np.ndarray:
    """Every fifth text of a label, which isn't learned from but only helps to set the threshold."""
    back = np.zeros(len(labels), bool)
    for value in (0, 1):
        back[np.flatnonzero(labels == value)[4::5]] = True
    return back


def judged(labels: np.ndarray) -> np.ndarray:
    """The texts that set the threshold: those kept back if there are enough, else all."""
    back = kept_back(labels)
    return back if labels[back].sum() >= 5 else back | True


def layout(codes: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word codes of windows (steps x windows) and which places are filled; the last code fills up."""
    step = np.arange(int(length.max(initial=1)))[:, None]
    filled = step < length
    return codes[np.where(filled, start + step, len(codes) - 1)], filled


def fit(column: pa.Array, labels: np.ndarray, share: float | None = None, seed: int = 3) -> Network:
    """Train on texts with labels 0 and 1; ``share`` of all texts are toxic (default: as in these).

    A toxic text needn't be toxic everywhere: from a third of the way on, only
    its worst windows so far are shown as toxic.
    """
    net, draw = Network(seed), np.random.default_rng(seed)
    if not 0 < labels.sum() < len(labels):
        net.scale, net.shift = 0.0, 4.0 if labels.sum() else -4.0
        return net
    coded = code_words(column)
    start, length, text = windows(coded.first)
    rows, owner = word_codes(coded.dictionary)
    row_at = np.searchsorted(owner, np.arange(len(coded.dictionary) + 1))
    shown = ~kept_back(labels)
    toxic, clean = (np.flatnonzero((labels == value)[text] & shown[text]) for value in (1, 0))
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.w.items()}
    for update in range(1, UPDATES + 1):
        if update in (UPDATES // 3, UPDATES * 2 // 3):
            mine = np.flatnonzero((labels[text] == 1) & shown[text])
            logits = net.window_logits(coded, start[mine], length[mine])
            top = np.full(len(column), -np.inf)
            np.maximum.at(top, text[mine], logits)
            toxic = mine[logits >= np.minimum(top[text[mine]], 2.0)]
        half = BATCH // 2
        chosen = np.concatenate([draw.choice(toxic, half), draw.choice(clean, half)])
        at, filled = layout(coded.codes, start[chosen], length[chosen])
        used, at = np.unique(at, return_inverse=True)
        at = at.reshape(filled.shape)
        # Vector rows of the words in this batch.
        known = used[used < len(coded.dictionary)]
        n_rows = row_at[known + 1] - row_at[known]
        of = np.repeat(np.arange(len(known)), n_rows)
        mine = rows[np.arange(len(of)) + np.repeat(row_at[known] - np.cumsum(n_rows) + n_rows, n_rows)]
        vectors = net.embed(mine, of, len(known))[: max(len(used), 1)]
        logits, memory = net.forward(vectors, at, filled)
        error = ((_sigmoid(logits) - np.repeat([1, 0], half)) / BATCH).astype(np.float32)
        grads, on_words = net.gradients(vectors, at, filled, error, memory)
        grads["vectors"] = sum_by(mine, on_words[of], len(net.w["vectors"]))
        rate = 0.01 * min(1, 2 * (1 - update / (UPDATES + 1)))
        for name, g in grads.items():  # Adam
            first, second = moments[name]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            if name == "vectors":
                net.w[name] *= 1 - DECAY
            net.w[name] -= rate * (first / (1 - 0.9 ** update)) / (np.sqrt(second / (1 - 0.99 ** update)) + 1e-7)
    by = judged(labels)
    net.set_threshold(net.worst(column.filter(pa.array(by))), labels[by], share)
    return net


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id",
          text: str = "text", sample: int = SAMPLE) -> Network:
    """Fit on at most ``sample`` labelled documents, and of longer ones on a stretch of words
    that holds SAMPLE_WINDOWS windows, so what reaches the driver is bounded.

    Words over LONGEST characters count as several there, and are joined again.  The
    threshold is set by whole texts, as long ones have more windows to be the worst;
    tasks score them, and only the results reach the driver."""
    most = STEP * (SAMPLE_WINDOWS - 1) + WINDOW
    part = f"{texts.WORD[:-1]}{{1,{LONGEST}}}{texts.SPACE[:-1]}?"
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(part), F.lit(0))
    begin = F.pmod(F.xxhash64("text"), F.greatest(F.size("words") - most, F.lit(0)) + 1)
    drawn = labelled_sample(docs, labels, label, id_col, text, sample).withColumn("key", F.xxhash64("text"))
    found = drawn.withColumn("words", words) \
        .select("label", "key", F.array_join(F.slice("words", begin.cast("int") + 1, most), "").alias("text")) \
        .orderBy("label", "text", "key").toPandas()
    share = labels.where(F.col(label).isin(0, 1)).agg(F.avg(F.col(label).cast("int"))).first()[0]
    marks = found["label"].to_numpy(np.int64)
    net = fit(pa.array(found["text"], pa.string()), marks, share)
    if 0 < marks.sum() < len(marks):
        @F.arrow_udf("double")
        def worst(column: pa.Array) -> pa.Array:
            return pa.array(by_slices(net.worst, column), pa.float64())

        whole = drawn.where(F.col("key").isin(found["key"][judged(marks)].tolist())) \
            .select("label", worst("text").alias("worst")).orderBy("label", "worst").toPandas()
        net.set_threshold(whole["worst"].to_numpy(), whole["label"].to_numpy(np.int64), share)
    return net


def by_slices(of, column: pa.Array) -> np.ndarray:
    """Results of ``of`` for a column, a bounded part of it at a time."""
    parts = [of(p.column(0)) for p in texts.slices(pa.RecordBatch.from_arrays([column], ["text"]), "text")]
    return np.concatenate(parts) if parts else np.empty(0)


def score(docs: DataFrame, network: Network, text: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col`` (0 to 1, replacing a column of that name); NULL counts as an empty text."""
    @F.arrow_udf("double")
    def run(column: pa.Array) -> pa.Array:
        return pa.array(by_slices(network.score, column), pa.float64())

    return docs.withColumn(score_col, run(F.col(text)))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The documents, with their own columns, that score below ``threshold``."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return score(whole, train(docs, labels, text=text), f"doc.`{text}`") \
        .where(F.col("score") < threshold).select("doc.*")


def toxicity_scores_from(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; labels of held-out documents are never read."""
    docs = spark.read.parquet(posixpath.join(root, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(posixpath.join(root, "labels.parquet")).where(~held_out())
    return score(docs, train(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
