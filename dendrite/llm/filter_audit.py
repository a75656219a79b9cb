"""How the filters of a cleaning chain interact: what each removes in every order.

A filter removes a document that it fails and that no earlier filter removed, so
all that matters of an order's past is the set of filters applied. These sets
form a lattice with 2^n states; applying a filter is an edge to the next state.
The documents are counted once by the filters they fail; the edges follow from
those counts, and every order is a path along them. Counting the paths that
reach an edge from the start and leave it to the end weighs its removals, so
their sum over all orders needs no order written out.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dendrite.llm.texts import text_slices
from dendrite.session import saved

#: The lattice doubles with each filter, and its edges are a table on the driver.
MAX_FILTERS = 12
#: Orders are only written out up to this many filters (5,040 orders).
MAX_ORDERED = 7

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
_SYMBOLS = np.frombuffer(b"#$%&*|", np.uint8)
NO_ID = (1 << 63) - 1


class Edge(NamedTuple):
    """Applying ``filter`` after the filters in ``state`` (a bit each)."""

    state: int
    filter: int
    orders: int  # orders that take this edge


def lattice_edges(n: int) -> list[Edge]:
    """All edges between sets of ``n`` filters, with the orders through each:
    those that reach its start times those that go on from its end."""
    full = (1 << n) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ (1 << f)] for f in range(n) if state >> f & 1)
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | (1 << f)] for f in range(n) if not state >> f & 1)
    return [Edge(s, f, reaching[s] * leaving[s | (1 << f)]) for s in range(full + 1) for f in range(n)
            if not s >> f & 1]


def count_removals(documents: DataFrame, filters: Mapping[str, Column], part: Column,
                   tallies: Mapping[str, Column]) -> DataFrame:
    """What each filter removes after each set of others, for each part.

    ``filters`` maps one-letter names to conditions that are true where a document
    fails; ``tallies`` maps names to conditions whose documents are counted
    separately. Null conditions count as false. Returns a row per part, state and
    filter, zeros included: ``part, state, filter, orders, entering`` (documents
    that no filter of the state removes), ``removed``, and ``removed`` of each
    tally under its name. A part without documents has no rows.
    """
    names = list(filters)
    if not 0 < len(names) <= MAX_FILTERS:
        raise ValueError(f"between 1 and {MAX_FILTERS} filters, not {len(names)}")
    spark, n = documents.sparkSession, len(names)
    failed = sum((F.when(c, F.lit(1 << i)).otherwise(0) for i, c in enumerate(filters.values())), F.lit(0))
    counts = {"n": F.count("*")} | {f"t{i}": F.count_if(F.coalesce(c, F.lit(False)))
                                    for i, c in enumerate(tallies.values())}
    known = documents.groupBy(part.alias("part"), failed.alias("failed")).agg(
        *[c.alias(k) for k, c in counts.items()])
    # one row of zeros for each part that fails nothing, so that no edge is missing
    zeros = known.select("part").distinct().select("part", F.lit(0).alias("failed"), *[
        F.lit(0).cast("long").alias(k) for k in counts])
    # documents failing a set of filters go through each state outside that set
    edges = [(mask, e.state, names[e.filter], e.orders, bool(mask >> e.filter & 1))
             for e in lattice_edges(n) for mask in range(1 << n) if not mask & e.state]
    edges = spark.createDataFrame(edges, "failed int, state int, filter string, orders long, hit boolean")
    met = known.union(zeros).join(edges, "failed")
    return met.groupBy("part", "state", "filter", "orders").agg(
        F.sum("n").alias("entering"), F.sum(F.when(F.col("hit"), F.col("n")).otherwise(0)).alias("removed"),
        *[F.sum(F.when(F.col("hit"), F.col(f"t{i}")).otherwise(0)).alias(t) for i, t in enumerate(tallies)])


def order_steps(removals: DataFrame, names: str, tallies: list[str]) -> DataFrame:
    """Every order of the filters step by step, read from the edges that
    :func:`count_removals` gives: ``part, filter_order, step``, documents ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing its filter, but
    removed before), ``unique_fails`` (failing no other filter), the tallies, and
    ``shapley``: what its filter removes, summed over all orders."""
    n = len(names)
    if n > MAX_ORDERED:
        raise ValueError(f"{n} filters have too many orders to list")
    spark, full = removals.sparkSession, (1 << n) - 1
    steps = []
    for order in permutations(range(n)):
        state = 0
        for step, f in enumerate(order, 1):
            steps.append(("".join(names[i] for i in order), step, state, names[f]))
            state |= 1 << f
    steps = spark.createDataFrame(steps, "filter_order string, step int, state int, filter string")
    alone = {names[f]: full ^ (1 << f) for f in range(n)}
    is_alone = F.lit(False)
    for name, state in alone.items():
        is_alone |= (F.col("filter") == name) & (F.col("state") == state)
    whole = removals.groupBy("part", "filter").agg(
        F.sum(F.when(F.col("state") == 0, F.col("removed"))).alias("failing"),
        F.sum(F.when(is_alone, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    return removals.join(whole, ["part", "filter"]).join(steps, ["state", "filter"]).select(
        "part", "filter_order", "step", (F.col("entering") - F.col("removed")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", *tallies, "shapley")


def _failures(texts: pa.Array) -> np.ndarray:
    """Filters that read only the text, a bit each: few words, few different
    words, many capitals, a symbol of markup."""
    found = np.zeros(len(texts), np.int32)
    for part in text_slices(texts):
        data = part.data.tobytes()
        bounds = part.offsets.tolist()
        characters = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])[part.offsets]
        capitals = np.concatenate([[0], np.cumsum((part.data >= 65) & (part.data <= 90))])[part.offsets]
        symbols = np.concatenate([[0], np.cumsum(np.isin(part.data, _SYMBOLS))])[part.offsets]
        for i, (first, last) in enumerate(zip(bounds[:-1], bounds[1:])):
            words = data[first:last].split()
            bits = len(words) < MIN_WORDS
            bits |= (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            found[part.first + i] = bits
        rows = slice(part.first, part.first + len(part.offsets) - 1)
        found[rows] |= (100 * np.diff(capitals) > MAX_CAPITAL_PERCENT * np.diff(characters)).astype(np.int32) << 2
        found[rows] |= (np.diff(symbols) > 0).astype(np.int32) << 3
    return found


def find_failures(documents: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  part: str = "source") -> DataFrame:
    """``doc_id, part`` and which filters each document fails: ``few_words``,
    ``few_distinct``, ``capitals``, ``symbols`` and ``copy`` (its whole text is that
    of a document with a smaller id). A null text is an empty one, and a null part
    is the part ``''``. Rows without an id come after all others; rows with one id
    are no copies of each other by that."""
    @F.arrow_udf("int")
    def failures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(_failures(texts))

    whole = F.coalesce(F.col(text), F.lit(""))
    rows = saved(documents.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        failures(F.col(text)).alias("bits"), F.unhex(F.sha2(whole, 256)).alias("digest")), "failures")
    # A text's first document is found by id and text together, so that the rows
    # of a very common text are not joined in one task.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    named = [(F.col("bits").bitwiseAND(1 << i) != 0).alias(name)
             for i, name in enumerate(["few_words", "few_distinct", "capitals", "symbols"])]
    return rows.join(first, ["doc_id", "digest"], "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "part", *named, F.col("first").isNull().alias("copy"))


def filter_order_report(spark, folder: str) -> DataFrame:
    """What five filters remove from each source's documents in each of their 120
    orders, and how many good and toxic documents (by label) go at each step. An
    id that is labelled twice counts with its larger labels."""
    documents = find_failures(spark.read.parquet(f"{folder}/documents.parquet"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    filters = {"A": "few_words", "B": "few_distinct", "C": "capitals", "D": "symbols", "E": "copy"}
    tallies = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    removals = count_removals(documents.join(labels, "doc_id", "left"),
                              {name: F.col(c) for name, c in filters.items()}, F.col("part"), tallies)
    return order_steps(saved(removals, "removals"), "".join(filters), list(tallies))
