"""Toxicity scores from a factorization machine over hashed terms.

Beside a weight per term, each term has a short vector; the product of two
terms' vectors is what their meeting in one text adds, so an insult next to a
group's name can count for more than both alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dendrite.llm.folds import in_fold
from dendrite.llm.texts import byte_table, mix, text_slices, words_of

#: Labelled texts to learn from at most, chosen by a hash of their id.
TRAIN_ROWS = 12_000
#: Words fall into this many hashed terms. The machine keeps those that tell most
#: alone, and those that tell most together with another.
HASH_TERMS = 1 << 20
KEPT_TERMS = 1024
PAIR_TERMS = 256
STEM_BYTES = 5
FACTORS = 4

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IN_WORD = byte_table(bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))


class Machine(NamedTuple):
    terms: np.ndarray  # sorted kept terms
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Terms of all words and their rows, slice by slice, and the rows of the
    slice. A long word gives two terms, itself and its first bytes, so that an
    insult is known in forms and compounds not seen before."""
    for part in text_slices(texts):
        data = np.concatenate([_LOWER[part.data], np.zeros(8, np.uint8)])
        words = words_of(data[:-8], part.offsets, _IN_WORD)
        row = np.repeat(np.arange(len(part.offsets) - 1), np.diff(words.rows))
        long = words.ends - words.starts > STEM_BYTES
        stems = np.ndarray(len(data) - 7, "<u8", data.data, strides=(1,))[words.starts[long]]
        stems = mix(stems << np.uint64(64 - 8 * STEM_BYTES))
        term = np.concatenate([words.hashes, stems]) % np.uint64(HASH_TERMS)
        yield term.astype(np.int64), np.concatenate([row, row[long]]), len(part.offsets) - 1


def _distinct_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        lists = []
        for term, row, count in _terms(texts):
            pairs = np.unique(row * HASH_TERMS + term)
            bounds = np.searchsorted(pairs, np.arange(count + 1) * HASH_TERMS)
            lists += [(pairs[a:b] % HASH_TERMS).astype(np.int32) for a, b in zip(bounds, bounds[1:])]
        yield pa.array(lists, pa.list_(pa.int32()))


def paired_terms(flat: np.ndarray, row: np.ndarray, toxic: np.ndarray, count: int, seed: int = 7,
                 width: int = 16, rounds: int = 12) -> np.ndarray:
    """Terms whose meeting in a text tells most about its label, though each alone may
    tell nothing. ``flat`` holds the distinct terms of all texts, ``row`` their texts.

    What all pairs tell is a matrix of terms by terms: the sum over texts of the label
    and both presences, each less its mean. It is never built. Its leading directions
    come from repeated products with the sparse texts, and the terms that weigh most in
    them are taken."""
    terms, number, seen = np.unique(flat, return_inverse=True, return_counts=True)
    often = seen >= 3
    terms, inside = terms[often], often[number]
    number, row, seen = (np.cumsum(often) - 1)[number[inside]], row[inside], seen[often].astype(float)
    n, pull = len(toxic), toxic - toxic.mean()
    if len(terms) <= count:
        return terms
    # Two terms that would hardly meet by chance tell little by meeting once.
    scale = 1 / np.sqrt(np.maximum(seen, np.sqrt(n)))
    share = seen / n
    alone = (1 - 2 * share) * np.bincount(number, weights=pull[row], minlength=len(terms))

    def told(v: np.ndarray) -> np.ndarray:
        out = np.empty_like(v)
        for j, column in enumerate((scale[:, None] * v).T):
            text = pull * (np.bincount(row, weights=column[number], minlength=n) - share @ column)
            out[:, j] = np.bincount(number, weights=text[row], minlength=len(terms)) - share * text.sum() - alone * column
        return scale[:, None] * out

    v = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(terms), min(width, len(terms)))))[0]
    for _ in range(rounds):
        product = told(v)
        v = np.linalg.qr(product)[0]
    weight = (np.linalg.norm(told(v), axis=0) * v ** 2).max(1)
    return terms[np.argsort(-weight, kind="stable")[:count]]


def fit(term_lists: list[np.ndarray], toxic: np.ndarray, kept: int = KEPT_TERMS, factors: int = FACTORS,
        steps: int = 2000, rate: float = 0.02, penalty: float = 2e-5, seed: int = 7) -> Machine:
    """Learn from texts given as lists of distinct terms. The kept terms are those
    whose presence depends most on the label (chi-square), and ``paired_terms``."""
    n, rng = len(toxic), np.random.default_rng(seed)
    lengths = np.array([len(x) for x in term_lists], np.int64)
    flat = np.concatenate([*term_lists, np.empty(0, np.int32)]).astype(np.int64)
    row = np.repeat(np.arange(n), lengths)
    seen = np.bincount(flat, minlength=HASH_TERMS).astype(float)
    hits = np.bincount(flat, weights=toxic[row], minlength=HASH_TERMS)
    share = toxic.mean() if n else 0.0
    if not 0 < share < 1:  # nothing to tell apart
        return Machine(np.empty(0, np.int64), 20.0 if share else -20.0, np.empty(0), np.empty((0, factors)))
    expected = seen * share
    gain = np.where(seen >= 3, (hits - expected) ** 2 / np.maximum(expected * (1 - share), 1e-9), 0)
    gain *= n / np.maximum(n - seen, 1)
    terms = np.argsort(-gain, kind="stable")[:kept]
    terms = np.union1d(terms[gain[terms] > 0], paired_terms(flat, row, toxic, PAIR_TERMS, seed))
    number = np.full(HASH_TERMS, -1)
    number[terms] = np.arange(len(terms))
    x = np.zeros((n, len(terms)), np.float32)
    inside = number[flat] >= 0
    x[row[inside], number[flat][inside]] = 1
    bias = np.array([np.log(share / (1 - share))], np.float32)
    params = [bias, np.zeros(len(terms), np.float32),
              rng.normal(0, 0.01, (len(terms), factors)).astype(np.float32)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    while step < steps:
        for batch in np.array_split(rng.permutation(n), max(1, n // 256)):
            xb, step = x[batch], step + 1
            bias, weights, vectors = params
            mixed = xb @ vectors
            logit = bias + xb @ weights + 0.5 * ((mixed ** 2).sum(1) - xb @ (vectors ** 2).sum(1))
            error = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic[batch]) / len(batch)).astype(np.float32)
            pull = xb.T @ error
            slopes = [error.sum(keepdims=True), pull + penalty * weights,
                      xb.T @ (error[:, None] * mixed) - pull[:, None] * vectors + penalty * vectors]
            for p, g, m, v in zip(params, slopes, first, second):  # Adam
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return Machine(terms, float(params[0][0]), params[1].astype(float), params[2].astype(float))


def score_texts(texts: pa.Array, machine: Machine) -> np.ndarray:
    """Probability that each text is toxic. An empty text gets the bias alone."""
    number = np.full(HASH_TERMS, -1, np.int32)
    number[machine.terms] = np.arange(len(machine.terms))
    scores = [np.empty(0)]
    per_term = np.column_stack([machine.weights - 0.5 * (machine.factors ** 2).sum(1), machine.factors])
    for term, row, count in _terms(texts):
        found = number[term]
        known = np.flatnonzero(found >= 0)
        pairs = np.unique(row[known] * HASH_TERMS + found[known])
        where = pairs // HASH_TERMS
        sums = [np.bincount(where, weights=column[pairs % HASH_TERMS], minlength=count) for column in per_term.T]
        logit = machine.bias + sums[0] + 0.5 * sum((s ** 2 for s in sums[1:]), np.zeros(count))
        scores.append(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
    return np.concatenate(scores)


def learn_toxicity(documents: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   label: str = "toxic", rows: int = TRAIN_ROWS) -> Machine:
    """Fit a machine on at most ``rows`` labelled documents. Labels that aren't 0
    or 1, or whose document is missing, are passed over."""
    chosen = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).groupBy(doc_id).agg(
        F.max(label).alias("_label")).orderBy(F.xxhash64(doc_id), doc_id).limit(rows)
    terms = F.arrow_udf(_distinct_terms, "array<int>")
    found = documents.select(doc_id, text).join(F.broadcast(chosen), doc_id)  # at most `rows` rows
    table = found.select(doc_id, "_label", terms(text).alias("terms")).groupBy(doc_id).agg(
        F.first("_label").alias("label"), F.first("terms").alias("terms")).orderBy(doc_id).toArrow()
    lists = [x.values.to_numpy() for x in table["terms"]]
    return fit(lists, table["label"].to_numpy().astype(np.float64))


def score_toxicity(documents: DataFrame, machine: Machine, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add each text's probability of being toxic, from 0 to 1. Null and empty
    texts get what a text without a known term gets. All rows and columns stay; a
    column named ``into`` is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score_texts(texts, shared.value))

    return documents.withColumn(into, score(F.col(text)))


def toxicity_report(spark, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~in_fold("doc_id", 5, 0))
    scored = score_toxicity(documents, learn_toxicity(documents, labels))
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
