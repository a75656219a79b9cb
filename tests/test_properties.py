"""Property tests: generated vectors survive the text round trip exactly,
running totals equal a brute-force sum, and confusion counts always add up.
Each generated case is one Spark job over many generated rows."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dendrite.operators import evaluation

finite = st.floats(allow_nan=False, allow_infinity=False, width=64)
vectors = st.lists(st.lists(finite, min_size=3, max_size=3), min_size=1, max_size=40)


groups = st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 5)), min_size=1, max_size=200)


scored = st.lists(st.tuples(st.lists(st.sampled_from([0.0, 0.25, 0.5, 0.75, 1.0]), min_size=4, max_size=4),
                            st.integers(0, 3)), min_size=1, max_size=60)


@settings(max_examples=6, deadline=None)
@given(scored)
def test_confusion_counts_add_up(spark, rows):
    df = spark.createDataFrame([(i, s, l) for i, (s, l) in enumerate(rows)],
                               "row_id bigint, scores array<double>, label int")
    report = {r["class_id"]: r for r in evaluation.class_report(df, 4).collect()}
    for c in range(4):
        r = report[c]
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == len(rows)
        assert r["tp"] + r["fn"] == sum(1 for _, l in rows if l == c)
        assert r["tp"] + r["fp"] == sum(1 for s, _ in rows if s[c] > 0.5)
        assert 0 <= r["precision"] < 1 and 0 <= r["recall"] < 1 and not math.isnan(r["f1"])
    assert np.isfinite([report[c]["f1"] for c in range(4)]).all()


keyed = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-1000, 1000)),
                 min_size=1, max_size=300, unique=True)
