"""Thresholds versus argmax, confusion counts, smoothed metrics and the
scorer-log aggregates."""

import pytest
from pyspark.sql import functions as F

from dendrite.operators import evaluation, scoring


def four_scored_rows(spark):
    # Made-up scores covering a hit, two positives, a tie at one half and a miss.
    rows = [(0, [0.9, 0.1, 0.2], 0), (1, [0.6, 0.7, 0.1], 1),
            (2, [0.5, 0.5, 0.4], 2), (3, [0.1, 0.8, 0.3], 0)]
    return spark.createDataFrame(rows, "row_id bigint, scores array<double>, label int")


def test_threshold_and_argmax_rules(spark):
    df = four_scored_rows(spark)
    with_pred = scoring.with_prediction(df)
    preds = {r["row_id"]: r["prediction"] for r in with_pred.collect()}
    assert preds == {0: 0, 1: 1, 2: 0, 3: 1}
    pos = {r["row_id"]: r["positives"] for r in scoring.threshold_scores(df, key="row_id").collect()}
    assert pos == {0: [1, 0, 0], 1: [1, 1, 0], 2: [0, 0, 0], 3: [0, 1, 0]}
    acc = with_pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc == 0.5


def test_confusion_counts_and_metrics(spark):
    report = {r["class_id"]: r for r in evaluation.class_report(four_scored_rows(spark), 3).collect()}
    assert [(report[c]["tp"], report[c]["fp"], report[c]["fn"], report[c]["tn"]) for c in range(3)] == [
        (1, 1, 1, 1), (1, 1, 0, 2), (0, 0, 1, 3)]
    assert report[2]["precision"] == 0 and report[2]["recall"] == 0 and report[2]["f1"] == 0
    for r in report.values():
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == 4


@pytest.mark.parametrize("tp,fp,fn,precision,recall,f1", [
    (835, 28, 145, 0.9675550394350463, 0.8520408154571012, 0.9061308086825957),
    (2, 0, 1007, 0.99999950000025, 0.001982160553040475, 0.003956474777450049),
    (1, 0, 957, 0.9999990000010001, 0.0010438413350273056, 0.002085503647460374),
])
def test_metric_formula_reproduces_saved_reports(spark, tp, fp, fn, precision, recall, f1):
    counts = spark.createDataFrame([(0, tp, fp, fn, 0)], "class_id int, tp bigint, fp bigint, fn bigint, tn bigint")
    row = evaluation.class_metrics(counts).first()
    assert row["precision"] == precision
    assert row["recall"] == recall
    assert row["f1"] == f1


def test_every_class_appears_even_when_unseen(spark):
    df = spark.createDataFrame([(0, [0.9, 0.1, 0.0, 0.0], 0)], "row_id bigint, scores array<double>, label int")
    report = evaluation.class_report(df, 4).collect()
    assert sorted(r["class_id"] for r in report) == [0, 1, 2, 3]


def log_rows(spark):
    # Made-up scorer log rows: a repeat, a NaN, a short array, a label out of
    # range, a null label and an unknown model.
    rows = [
        (1, 7, [0.9, 0.2], 0), (1, 7, [0.9, 0.2], 0), (2, 7, [0.3, 0.7], 0),
        (3, 7, [0.5, float("nan")], 1), (4, 7, [0.5], 1), (5, 7, [0.1, 0.6], 2),
        (6, 7, [0.2, 0.4], None), (7, 8, [0.6, 0.1, 0.1], 2), (8, 99, [0.1, 0.1], 1),
        (9, 7, None, 1),
    ]
    log = spark.createDataFrame(rows, "score_id bigint, model_id bigint, scores array<double>, label int")
    models = spark.createDataFrame([(7, 2), (8, 3)], "model_id bigint, output_width int")
    return log, models


def test_score_log_report_uses_only_clean_rows(spark):
    log, models = log_rows(spark)
    rep = {(r["model_id"], r["class_id"]): r for r in evaluation.score_log_report(log, models).collect()}
    assert sorted(rep) == [(7, 0), (7, 1), (8, 0), (8, 1), (8, 2)]
    for (m, c), r in rep.items():
        total = r["tp"] + r["fp"] + r["fn"] + r["tn"]
        assert total == (2 if m == 7 else 1)
    assert (rep[(7, 0)]["tp"], rep[(7, 0)]["fn"]) == (1, 1)
    assert rep[(7, 1)]["fp"] == 1


def test_score_log_accuracy(spark):
    log, models = log_rows(spark)
    acc = {r["model_id"]: r for r in evaluation.score_log_accuracy(log, models).collect()}
    assert acc[7]["n"] == 2 and acc[7]["accuracy"] == 0.5
    assert acc[7]["cost"] == pytest.approx((0.5 * (0.01 + 0.04) + 0.5 * (0.49 + 0.49)) / 2)
    assert acc[8]["accuracy"] == 0.0


def test_score_quantiles_are_actual_values(spark):
    rows = [(i, 1, [i / 100.0, 1 - i / 100.0], None) for i in range(101)]
    log = spark.createDataFrame(rows, "score_id bigint, model_id bigint, scores array<double>, label int")
    models = spark.createDataFrame([(1, 2)], "model_id bigint, output_width int")
    q = {r["class_id"]: r for r in evaluation.score_quantiles(log, models).collect()}
    assert q[0]["n"] == 101 and q[0]["q50"] == 0.5 and q[0]["q99"] == pytest.approx(0.99)
    assert q[0]["share_above_half"] == pytest.approx(50 / 101)


def test_decode_argmax_skips_undecidable_rows(spark):
    rows = [(1, [0.2, 0.9, 0.9]), (2, []), (3, None), (4, [float("nan"), 0.1])]
    df = spark.createDataFrame(rows, "score_id bigint, scores array<double>")
    out = {r["score_id"]: (r["prediction"], r["top_score"]) for r in scoring.decode_argmax(df).collect()}
    assert out == {1: (1, 0.9)}


def test_confusion_matrix_counts_every_pair(spark):
    rows = [(0, 0, 0), (1, 0, 1), (2, 1, 1), (3, 2, 0), (4, 2, 0)]
    df = spark.createDataFrame(rows, "row_id bigint, label int, prediction int")
    got = {(r["label"], r["prediction"]): r["examples"] for r in evaluation.confusion_matrix(df, 3).collect()}
    want = {(a, b): 0 for a in range(3) for b in range(3)}
    for _, label, pred in rows:
        want[(label, pred)] += 1
    assert got == want
