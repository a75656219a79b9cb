"""Vector text files and saved reports: parsing, numbering lines across
files and read splits, pairing, exporting and round trips."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dendrite.plans import reports

LINES_SCHEMA = "file_name string, line_no bigint, line string"


def vec_line(values, sep=" "):
    return sep.join("%.18e" % v for v in values)


def exported(spark):
    # Made-up exported files: a blank image line and an image file one line
    # longer than its labels file.
    files = {
        "exports/b1/images_train.txt": ["1 2 3", "4 5 6", "", "7 8 9"],
        "exports/b1/labels_train.txt": ["1 0", "0 1", "1 0"],
        "exports/b1/images_test.txt": ["1 1 1"],
        "exports/b1/labels_test.txt": ["0 1"],
    }
    rows = [(f, i, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA), files


def report_lines(spark):
    # Made-up saved report lines, with carriage returns, a NaN cost, an
    # accuracy line without a cost line and a malformed metrics line.
    rows = [
        (1, "cost_history", 0, "1.5\r"), (1, "cost_history", 1, "1.2"), (1, "cost_history", 2, "1.3"),
        (1, "cost_history", 3, "nan"), (1, "accuracy_history", 0, "0.5"), (1, "accuracy_history", 1, "0.85"),
        (1, "accuracy_history", 9, "0.9"),
        (1, "metrics", 0, " (0.5, 0.25, 0.3333)\r"), (1, "metrics", 1, "(1.0E-4,0.5 ,0.2)"),
        (1, "metrics", 2, "(0.5, 0.25)"), (1, "tests", 0, "(7, 7)"), (1, "tests", 1, "(3, 8)\r"),
        (2, "cost_history", 0, "2.0"), (2, "cost_history", 1, "1.0"),
    ]
    lines = spark.createDataFrame(rows, "run_id bigint, folder string, line_no bigint, line string")
    runs = spark.createDataFrame(
        [(1, "local", 10, "tanh", "bold_driver", 64, 0.1, True), (2, "cloud", 10, "tanh", "bold_driver", 64, 0.2, False),
         (3, "cloud", 2, "sigmoid", "fixed", 64, 0.1, True)],
        "run_id bigint, environment string, num_classes int, train_activation string, rate_schedule string, "
        "hidden_width int, learning_rate double, finished boolean")
    runs = runs.withColumn("finished_at", F.when(F.col("finished"), F.current_timestamp())).drop("finished")
    return runs, lines


def test_history_and_report_parsing(spark):
    runs, lines = report_lines(spark)
    hist = {(r["run_id"], r["epoch"]): (r["cost"], r["accuracy"]) for r in reports.run_history(lines).collect()}
    assert hist[(1, 1)] == (1.5, 0.5) and hist[(1, 3)] == (1.3, None) and np.isnan(hist[(1, 4)][0])
    assert (1, 10) not in hist and len(hist) == 6
    metrics = {r["class_id"]: r for r in reports.parse_metrics(lines).collect()}
    assert sorted(metrics) == [0, 1] and metrics[1]["precision"] == 1e-4
    tests = reports.parse_tests(lines).first()
    assert (tests["pairs"], tests["hits"], tests["hit_rate"]) == (2, 1, 0.5)


def test_run_summary_and_replay(spark):
    runs, lines = report_lines(spark)
    s = {r["run_id"]: r for r in reports.run_summary(runs, lines).collect()}
    assert s[1]["epochs_saved"] == 4 and s[1]["first_cost"] == 1.5 and np.isnan(s[1]["last_cost"])
    assert s[1]["cost_rises"] == 1 and s[1]["first_epoch_80"] == 2 and s[1]["last_accuracy"] is None
    assert s[1]["macro_f1"] == pytest.approx((0.3333 + 0.2) / 2) and not s[1]["crashed"]
    assert s[2]["crashed"] and s[3]["epochs_saved"] == 0 and s[3]["first_cost"] is None
    replay = {(r["run_id"], r["epoch"]): r for r in reports.bold_driver_replay(runs, lines).collect()}
    assert [replay[(1, e)]["learning_rate"] for e in range(1, 5)] == pytest.approx([0.1, 0.105, 0.0525, 0.02625])
    assert [replay[(1, e)]["rose"] for e in range(1, 5)] == [False, False, True, False]
    assert replay[(2, 2)]["learning_rate"] == pytest.approx(0.21)
    comp = reports.run_config_comparison(runs, lines).collect()
    assert sum(r["runs"] for r in comp) == 2
    local = [r for r in comp if r["environment"] == "local"][0]
    assert local["mean_last_cost"] is None


def test_history_folders_round_trip(spark, scratch):
    runs, lines = report_lines(spark)
    hist = reports.run_history(lines)
    path = f"{scratch}/hist"
    reports.write_histories(hist, path)
    back = reports.number_text_lines(spark, path, key=["run_id", "folder"], out="line_no")
    got = {(r["run_id"], r["folder"], r["line_no"]): r["line"] for r in back.collect()}
    assert got[(1, "cost_history", 0)] == "1.5" and got[(1, "cost_history", 3)] == "NaN"
    assert got[(1, "accuracy_history", 2)] == "" and got[(1, "accuracy_history", 1)] == "0.85"
    files = spark.read.text(path).select(F.input_file_name()).distinct().count()
    assert files == 3
    with pytest.raises(FileExistsError):
        reports.write_histories(hist, path)


def test_missing_epochs_are_blank_lines(spark, scratch):
    rows = [(1, 1, 1.5, 0.1), (1, 3, 1.25, 0.3), (2, 2, 0.5, None)]
    hist = spark.createDataFrame(rows, "run_id bigint, epoch int, cost double, accuracy double")
    reports.write_histories(hist, f"{scratch}/runs")
    lines = lambda path: [r["value"] for r in spark.read.text(path).collect()]
    assert lines(f"{scratch}/runs/run_id=1/folder=cost_history") == ["1.5", "", "1.25"]
    assert lines(f"{scratch}/runs/run_id=1/folder=accuracy_history") == ["0.1", "", "0.3"]
    assert lines(f"{scratch}/runs/run_id=2/folder=cost_history") == ["", "0.5"]
    reports.write_history(hist.where("run_id = 1").drop("run_id"), f"{scratch}/one")
    assert lines(f"{scratch}/one/cost_history") == ["1.5", "", "1.25"]


def test_report_lines_hold_the_exact_values(spark, scratch):
    metrics = spark.createDataFrame([(1, 0.5, 1.0, 2 / 3), (0, 0.1, 0.0, 1e-7)],
                                    "class_id int, precision double, recall double, f1 double")
    reports.write_metrics_report(metrics, f"{scratch}/metrics")
    assert [r["value"] for r in spark.read.text(f"{scratch}/metrics").collect()] == [
        "(0.1, 0.0, 1.0E-7)", "(0.5, 1.0, 0.6666666666666666)"]
    sample = spark.createDataFrame([(7, 3, 3), (2, 0, 9)], "row_id bigint, prediction int, label int")
    reports.write_tests_report(sample, f"{scratch}/tests")
    assert [r["value"] for r in spark.read.text(f"{scratch}/tests").collect()] == ["(0, 9)", "(3, 3)"]


def _write_lines(spark, path, lines):
    spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string").coalesce(1) \
        .orderBy("i").select("t").write.option("lineSep", "\n").text(path)


def test_single_run_history_round_trip(spark, scratch):
    rows = [(1, 1.5, 0.1), (2, float("nan"), None), (3, 1.25, 0.3)]
    hist = spark.createDataFrame(rows, "epoch int, cost double, accuracy double")
    reports.write_history(hist, f"{scratch}/run")
    back = {r["epoch"]: r for r in reports.read_history(
        spark, f"{scratch}/run/cost_history", f"{scratch}/run/accuracy_history").collect()}
    assert sorted(back) == [1, 2, 3]
    assert back[1]["cost"] == 1.5 and back[3]["accuracy"] == 0.3
    assert np.isnan(back[2]["cost"]) and back[2]["accuracy"] is None
    with pytest.raises(FileExistsError):
        reports.write_history(hist, f"{scratch}/run")
