"""Language of a text from a bidirectional gated recurrent network over bytes.

The network reads pieces of a text in both directions and gives every byte a
probability per language; a document gets their mean. It is trained here, by
backpropagation through time on a bounded sample of pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dendrite.llm.folds import in_fold
from dendrite.llm.texts import text_slices

PIECE_BYTES = 64
PIECES_AT_ONCE = 2048
#: Pieces times languages at once, so that many languages take no more memory.
SHARES_AT_ONCE = 64 * PIECES_AT_ONCE
UNITS = 8
#: About so many documents of each language are learned from, with four pieces each.
TRAIN_ROWS = 600
TRAIN_PIECES = 4
NO_LANGUAGE = "und"


class Network(NamedTuple):
    """Gates are ordered update, reset, candidate. The first axis of ``inputs``,
    ``states`` and ``bias`` is the direction. Units come before pieces in all
    arrays, so every step works on long contiguous rows."""

    languages: list[str]
    inputs: np.ndarray   # 2 x 3 units x 256: what each byte adds to the gates
    states: np.ndarray   # 2 x 3 units x units
    bias: np.ndarray     # 2 x units x 1, inside the reset product
    outputs: np.ndarray  # languages x (2 units + 1), the intercept last


def _bend(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), in place: bounded like tanh at a fraction of its cost. Its
    slope at a value v it returned is (1 - |v|)^2."""
    size = np.abs(x)
    size += 1
    x /= size
    return x


def run(network: Network, pieces: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Probabilities per byte, language and piece (pieces are rows of bytes).
    ``trace`` collects what training needs of each step."""
    count, length = pieces.shape
    forward = np.ascontiguousarray(pieces.T).astype(np.intp)
    states = np.empty((length, 2, UNITS, count), network.inputs.dtype)
    state = np.zeros_like(states[0])
    given = np.empty((2, 3 * UNITS, count), states.dtype)
    for step in range(length):
        network.inputs[0].take(forward[step], 1, given[0], "clip")
        network.inputs[1].take(forward[-1 - step], 1, given[1], "clip")
        mixed = network.states @ state
        gates = _bend(given[:, :2 * UNITS] + mixed[:, :2 * UNITS])
        gates *= 0.5
        gates += 0.5
        update, reset = gates[:, :UNITS], gates[:, UNITS:]
        inner = mixed[:, 2 * UNITS:]
        inner += network.bias
        candidate = reset * inner
        candidate += given[:, 2 * UNITS:]
        _bend(candidate)
        if trace is not None:
            trace.append((state, update, reset, inner, candidate))
        state = np.subtract(state, candidate, out=states[step])
        state *= update
        state += candidate
    shares = network.outputs[:, :UNITS] @ states[:, 0]
    shares += network.outputs[:, UNITS:-1] @ states[::-1, 1]
    shares += network.outputs[:, -1:]
    shares -= shares.max(1, keepdims=True)
    np.exp(shares, out=shares)
    shares /= shares.sum(1, keepdims=True)
    if trace is not None:
        trace.append(states)
    return shares


def gradients(network: Network, pieces: np.ndarray, target: np.ndarray) -> tuple[list[np.ndarray], float]:
    """Slopes of the mean cross-entropy over all bytes, and that loss."""
    trace: list = []
    error = run(network, pieces, trace)
    states = trace.pop()
    count, length = pieces.shape
    each = np.arange(count)
    loss = float(-np.log(error[:, target, each] + 1e-9).mean())
    error[:, target, each] -= 1
    error /= length * count
    both = np.concatenate([states[:, 0], states[::-1, 1], np.ones_like(states[:, 0, :1])], 1)
    outputs = np.einsum("tlp,tup->lu", error, both, optimize=True)
    back = network.outputs[:, :-1].T @ error
    inputs, weights, bias = (np.zeros_like(x) for x in (network.inputs, network.states, network.bias))
    carried = np.zeros_like(states[0])
    given = np.empty((2, length, count, 3 * UNITS), states.dtype)
    for step in reversed(range(length)):
        state, update, reset, inner, candidate = trace[step]
        carried = carried + np.stack([back[step, :UNITS], back[-1 - step, UNITS:]])
        d_candidate = carried * (1 - update) * (1 - np.abs(candidate)) ** 2
        d_update = carried * (state - candidate) * (1 - np.abs(2 * update - 1)) ** 2 / 2
        d_reset = d_candidate * inner * (1 - np.abs(2 * reset - 1)) ** 2 / 2
        d_inner = d_candidate * reset
        given[:, step] = np.concatenate([d_update, d_reset, d_candidate], 1).transpose(0, 2, 1)
        mixed = np.concatenate([d_update, d_reset, d_inner], 1)
        weights += mixed @ state.transpose(0, 2, 1)
        bias += d_inner.sum(2, keepdims=True)
        carried = carried * update + network.states.transpose(0, 2, 1) @ mixed
    for way, read in enumerate((pieces.T, pieces.T[::-1])):
        slopes = np.zeros((256, 3 * UNITS), states.dtype)
        np.add.at(slopes, read.ravel(), given[way].reshape(-1, 3 * UNITS))
        inputs[way] = slopes.T
    return [inputs, weights, bias, outputs], loss


def fit(pieces: np.ndarray, target: np.ndarray, languages: list[str], epochs: int = 12, rate: float = 0.01,
        seed: int = 3) -> Network:
    """Train on rows of bytes and their languages' numbers."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    network = Network(languages, draw(2, 3 * UNITS, 256), draw(2, 3 * UNITS, UNITS),
                      np.zeros((2, UNITS, 1), np.float32), draw(len(languages), 2 * UNITS + 1))
    params = list(network[1:])
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    batches = max(1, len(target) // 256)
    for epoch in range(epochs):
        for batch in np.array_split(rng.permutation(len(target)), batches):
            slopes = [np.zeros_like(p) for p in params]
            for part in np.array_split(batch, -(-len(batch) * len(languages) // SHARES_AT_ONCE)):
                for total, g in zip(slopes, gradients(network, pieces[part], target[part])[0]):
                    total += g * np.float32(len(part) / len(batch))
            step += 1
            now = rate * (1 - step / (epochs * batches + 1))
            for p, g, m, v in zip(params, slopes, first, second):  # Adam
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return network


def _cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of all rows, zeros behind a row's end; each one's row and length."""
    count = -(-np.diff(offsets) // PIECE_BYTES)
    row = np.repeat(np.arange(len(count)), count)
    start = offsets[row] + (np.arange(len(row)) - (np.cumsum(count) - count)[row]) * PIECE_BYTES
    length = np.minimum(offsets[row + 1] - start, PIECE_BYTES)
    at = start[:, None] + np.arange(PIECE_BYTES)
    pieces = data[np.minimum(at, max(len(data) - 1, 0))] if len(row) else np.empty((0, PIECE_BYTES), np.uint8)
    pieces[np.arange(PIECE_BYTES) >= length[:, None]] = 0
    return pieces, row, length


def language_shares(texts: pa.Array, network: Network) -> np.ndarray:
    """Mean probability of each language over all bytes of each text; zero for
    an empty one."""
    found = [np.empty((0, len(network.languages)))]
    at_once = max(1, min(PIECES_AT_ONCE, SHARES_AT_ONCE // len(network.languages)))
    for part in text_slices(texts):
        pieces, row, length = _cut(part.data, part.offsets)
        total = np.zeros((len(part.offsets) - 1, len(network.languages)))
        for first in range(0, len(row), at_once):
            some = slice(first, first + at_once)
            shares = run(network, pieces[some])
            shares *= (np.arange(PIECE_BYTES)[:, None] < length[some])[:, None]
            for k, column in enumerate(shares.sum(0)):
                total[:, k] += np.bincount(row[some], weights=column, minlength=len(total))
        found.append(total / np.maximum(np.diff(part.offsets), 1)[:, None])
    return np.concatenate(found)


def learn_languages(documents: DataFrame, text: str = "text", language: str = "lang", doc_id: str = "doc_id",
                    rows: int = TRAIN_ROWS) -> Network | None:
    """Train on about ``rows`` documents of every language, chosen by a hash of
    their id, and evenly spaced pieces of them. Rows without text, language or
    id aren't learned from; None if no row is left."""
    known = documents.where(F.col(language).isNotNull() & F.col(doc_id).isNotNull() & (F.length(text) > 0))
    sizes = known.groupBy(language).count().collect()
    if not sizes:
        return None
    place = F.pmod(F.xxhash64(doc_id), F.lit(1_000_000))
    shares = F.broadcast(documents.sparkSession.createDataFrame(
        [(r[0], int(1_000_000 * min(1, rows / r[1])) + 1) for r in sizes], "_lang string, _share int"))
    chosen = known.select(F.col(language).alias("_lang"), F.col(text).alias("_text"), place.alias("_place")).join(
        shares, "_lang").where("_place < _share")

    @F.arrow_udf("array<binary>")
    def sample(texts: pa.Array) -> pa.Array:
        lists = []
        for part in text_slices(texts):
            pieces, row, _ = _cut(part.data, part.offsets)
            for first, last in zip(*(np.searchsorted(row, np.arange(len(part.offsets) - 1), s) for s in ("left", "right"))):
                some = np.unique(np.linspace(first, last - 1, TRAIN_PIECES).astype(int))
                lists.append([pieces[i].tobytes() for i in some])
        return pa.array(lists, pa.list_(pa.binary()))

    languages = sorted(r[0] for r in sizes)
    table = chosen.select("_lang", F.explode(sample("_text")).alias("piece")).orderBy(
        F.xxhash64("piece"), "_lang").limit(2 * rows * TRAIN_PIECES * len(languages)).toArrow()
    pieces = np.frombuffer(b"".join(table["piece"].to_pylist()), np.uint8).reshape(-1, PIECE_BYTES)
    target = pc.index_in(table["_lang"], pa.array(languages)).to_numpy()
    return fit(pieces, target, languages)


def identify_language(documents: DataFrame, network: Network | None, text: str = "text",
                      into: str = "language") -> DataFrame:
    """Add a struct of the likeliest language's ``name`` and its ``score``.

    A text that is null or has no letter is ``und`` with score 0, as is any text
    without a trained network. All rows and columns stay; a column named
    ``into`` is replaced."""
    none = F.struct(F.lit(NO_LANGUAGE).alias("name"), F.lit(0.0).alias("score"))
    if network is None:
        return documents.withColumn(into, none)
    shared = documents.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("name string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            shares = language_shares(texts, shared.value)
            best = shares.argmax(1)
            names = pa.array(shared.value.languages).take(pa.array(best))
            scores = np.clip(shares[np.arange(len(best)), best], 0, 1).astype(np.float64)
            yield pa.StructArray.from_arrays([names, pa.array(scores)], ["name", "score"])

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return documents.withColumn(into, F.when(lettered, identify(F.col(text))).otherwise(none))


def language_report(spark, folder: str) -> DataFrame:
    """Language of every document; a fifth of them is held out of training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    network = learn_languages(documents.where(~in_fold("doc_id", 5, 0)))
    found = identify_language(documents.select("doc_id", "text"), network)
    return found.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"),
                        F.col("language.name").alias("lang_pred"), F.col("language.score").alias("score"))
