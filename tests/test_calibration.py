"""Probabilities of class scores, their drift, and labels that scores speak against."""

import random
import re

import pytest

from dendrite.operators import images, sampling
from dendrite.plans import jobs


def brute_force_steps(rows):
    """Rising fit of (score, hit) pairs: at each score the greatest, over all starts, of the
    least mean over all ends."""
    levels = sorted({s for s, _ in rows})
    mean = lambda a, b: sum(h for s, h in rows if a <= s <= b) / sum(a <= s <= b for s, _ in rows)
    value = {v: max(min(mean(a, b) for b in levels if b >= v) for a in levels if a <= v) for v in levels}
    steps = {}
    for s, h in sorted(rows):
        low, _, n, hits = steps.get(value[s], (s, s, 0, 0))
        steps[value[s]] = (low, s, n + 1, hits + h)
    return sorted((*step, p) for p, step in steps.items())


def test_picked_examples_shuffle_no_other_image(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/digit_images.parquet").where("split = 'train'")
    got = images.examples_of(raw, lambda rows: sampling.sample_n(rows, 1, 5))
    want = sampling.sample_n(images.prepare_examples(raw), 1, 5)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.select(got.columns).collect()))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    inner = plan[plan.index("Join LeftSemi"):]
    assert "first(image" not in inner


def test_each_copy_of_a_line_has_its_own_draw(spark, scratch):
    item = spark.createDataFrame([(1, 1, 2.0, 3.0, 0.1, 0.2, "A")] * 40 + [(2, 1, 1.0, 1.0, 0.0, 0.0, "R")],
                                 "l_orderkey bigint, l_linenumber int, l_quantity double, l_extendedprice double, "
                                 "l_discount double, l_tax double, l_returnflag string")
    item.write.parquet(f"{scratch}/lineitem.parquet")
    rows, flags = jobs.lineitem_examples(spark, scratch)
    assert flags == 2 and rows.count() == rows.select("row_id").distinct().count() == 41
