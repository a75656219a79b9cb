"""Saved training reports: parsing the report lines of past runs, summarising
runs, and writing new report folders.

A run's reports are four one-file folders: ``cost_history`` and
``accuracy_history`` (a value per line in epoch order), ``metrics`` (a
``(precision, recall, f1)`` line per class) and ``tests`` (``(prediction,
label)`` lines of spot-checked test rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dendrite.functions.columns import parse_double
from dendrite.operators.ordering import running_total
from dendrite.session import fresh_path, require_absent
from dendrite.sources.tables import read_table
from dendrite.sources.vector_text import number_text_lines

NUMBER = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
METRICS_LINE = rf"^\(\s*({NUMBER})\s*,\s*({NUMBER})\s*,\s*({NUMBER})\s*\)$"
TESTS_LINE = r"^\(\s*([-+]?[0-9]+)\s*,\s*([-+]?[0-9]+)\s*\)$"


def _trimmed(line: Column) -> Column:
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def _not_nan(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


# --- reading saved reports -------------------------------------------------

def run_history(lines: DataFrame) -> DataFrame:
    """``run_id, epoch, cost, accuracy``: one row per cost line; accuracy is
    the same run's accuracy line of the same number, or null."""
    series = lines.where(F.col("folder").isin("cost_history", "accuracy_history")).select(
        "run_id", "line_no", "folder", parse_double(F.col("line")).alias("v"))
    cost = F.col("folder") == "cost_history"
    per_line = series.groupBy("run_id", "line_no").agg(
        F.count_if(cost).alias("_has_cost"),
        F.max(F.when(cost, F.col("v"))).alias("cost"),
        F.max(F.when(~cost, F.col("v"))).alias("accuracy"))
    return per_line.where(F.col("_has_cost") > 0).select(
        "run_id", (F.col("line_no") + 1).cast("int").alias("epoch"), "cost", "accuracy")


def parse_metrics(lines: DataFrame) -> DataFrame:
    """``run_id, class_id, precision, recall, f1`` from metrics lines that
    parse; others are skipped."""
    t = _trimmed(F.col("line"))
    rows = lines.where(F.col("folder") == "metrics").select("run_id", "line_no", t.alias("t"))
    rows = rows.where(F.col("t").rlike(METRICS_LINE))
    return rows.select("run_id", F.col("line_no").cast("int").alias("class_id"),
                       *[F.regexp_extract("t", METRICS_LINE, g).cast("double").alias(n)
                         for g, n in ((1, "precision"), (2, "recall"), (3, "f1"))])


def parse_tests(lines: DataFrame) -> DataFrame:
    """Per run with parsed spot-check lines: ``pairs, hits, hit_rate``."""
    t = _trimmed(F.col("line"))
    rows = lines.where(F.col("folder") == "tests").select("run_id", t.alias("t"))
    rows = rows.where(F.col("t").rlike(TESTS_LINE)).select(
        "run_id", F.regexp_extract("t", TESTS_LINE, 1).cast("bigint").alias("p"),
        F.regexp_extract("t", TESTS_LINE, 2).cast("bigint").alias("l"))
    return (rows.groupBy("run_id").agg(F.count("*").alias("pairs"),
                                       F.count_if(F.col("p") == F.col("l")).cast("bigint").alias("hits"))
            .withColumn("hit_rate", F.col("hits") / F.col("pairs")))


def _with_previous_cost(hist: DataFrame) -> DataFrame:
    """Attach the previous epoch's cost by an equi-join on (run, epoch - 1):
    no per-run window, so a run with a very long history is spread over
    many tasks."""
    prev = hist.select("run_id", (F.col("epoch") + 1).alias("epoch"), F.col("cost").alias("prev_cost"))
    return hist.join(prev, ["run_id", "epoch"], "left")


def run_summary(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per run: saved epochs, first and last cost, last accuracy,
    first epoch at 80% accuracy, cost rises, macro metrics, crashed."""
    hist = _with_previous_cost(run_history(lines))
    rose = _not_nan(F.col("cost")) & _not_nan(F.col("prev_cost")) & (F.col("cost") > F.col("prev_cost"))
    per_run = hist.groupBy("run_id").agg(
        F.count("*").alias("epochs_saved"),
        F.max(F.when(F.col("epoch") == 1, F.col("cost"))).alias("first_cost"),
        F.max_by("cost", "epoch").alias("last_cost"),
        F.max_by("accuracy", "epoch").alias("last_accuracy"),
        F.min(F.when(_not_nan(F.col("accuracy")) & (F.col("accuracy") >= 0.8), F.col("epoch"))).alias("first_epoch_80"),
        F.count_if(rose).alias("cost_rises"))
    macro = parse_metrics(lines).groupBy("run_id").agg(
        F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"))
    out = runs.select("run_id", "finished_at").join(per_run, "run_id", "left").join(macro, "run_id", "left")
    return out.select(
        "run_id", F.coalesce("epochs_saved", F.lit(0)).cast("int").alias("epochs_saved"),
        "first_cost", "last_cost", "last_accuracy",
        F.col("first_epoch_80").cast("int").alias("first_epoch_80"),
        F.coalesce("cost_rises", F.lit(0)).cast("int").alias("cost_rises"),
        "macro_precision", "macro_recall", "macro_f1",
        F.col("finished_at").isNull().alias("crashed"))


CONFIG_COLUMNS = ("environment", "num_classes", "train_activation", "rate_schedule", "hidden_width")


def run_config_comparison(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Finished runs grouped by environment and configuration."""
    summary = run_summary(runs, lines).where(~F.col("crashed"))
    joined = summary.join(runs.select("run_id", *CONFIG_COLUMNS), "run_id")
    return joined.groupBy(*CONFIG_COLUMNS).agg(
        F.count("*").alias("runs"),
        F.avg(F.when(~F.isnan("last_cost"), F.col("last_cost"))).alias("mean_last_cost"),
        F.avg("last_accuracy").alias("mean_last_accuracy"),
        F.avg("macro_f1").alias("mean_macro_f1"))


def bold_driver_replay(runs: DataFrame, lines: DataFrame, growth: float = 1.05,
                       cut: float = 0.5) -> DataFrame:
    """The rate the bold-driver rule applied in every saved epoch: the
    starting rate times ``growth`` per strict cost fall and ``cut`` per other
    epoch after the first. The count of falls is a running sum that spreads
    a very long run over many tasks."""
    bold = runs.where(F.col("rate_schedule") == "bold_driver").select("run_id", "learning_rate")
    hist = _with_previous_cost(run_history(lines)).join(bold, "run_id")
    fell = _not_nan(F.col("cost")) & _not_nan(F.col("prev_cost")) & (F.col("cost") < F.col("prev_cost"))
    rose = _not_nan(F.col("cost")) & _not_nan(F.col("prev_cost")) & (F.col("cost") > F.col("prev_cost"))
    falls = F.when((F.col("epoch") > 1) & fell, 1).otherwise(0)
    counted = running_total(hist, ["run_id"], ["epoch"], falls, "_a")
    rate = (F.col("learning_rate") * F.pow(F.lit(growth), F.col("_a"))
            * F.pow(F.lit(cut), F.col("epoch") - 1 - F.col("_a")))
    return counted.select("run_id", "epoch", "cost", rate.alias("learning_rate"),
                          F.coalesce((F.col("epoch") > 1) & rose, F.lit(False)).alias("rose"))


# --- writing reports ------------------------------------------------------

def _number_text(value: Column) -> Column:
    return value.cast("string")


def write_series(values: DataFrame, path: str, value: str, order: str = "epoch") -> None:
    """One folder with a single text file: a value per line in ``order``; a
    missing value is a blank line, so line numbers stay aligned with
    ``order``."""
    require_absent(spark_of(values), path)
    (values.select(order, F.coalesce(_number_text(F.col(value)), F.lit("")).alias("line"))
     .coalesce(1).sortWithinPartitions(order).select("line")
     .write.option("lineSep", "\n").text(path))


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def every_epoch(history: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """The history with a row for each epoch from 1 to the last one of its group;
    an epoch that was missing has no values."""
    last = history.groupBy(*group).agg(F.max("epoch").cast("int").alias("_last"))
    epochs = last.where("_last >= 1").select(
        *group, F.explode(F.sequence(F.lit(1), F.col("_last"))).alias("epoch"))
    return epochs.join(history, [*group, "epoch"], "left")


def write_history(history: DataFrame, path: str) -> None:
    """Write one run's ``cost_history`` and ``accuracy_history`` folders: a line per
    epoch from 1 to the last, blank where the epoch has no value."""
    history = every_epoch(history)
    require_absent(spark_of(history), f"{path}/cost_history")
    require_absent(spark_of(history), f"{path}/accuracy_history")
    write_series(history, f"{path}/cost_history", "cost")
    write_series(history, f"{path}/accuracy_history", "accuracy")


def metrics_line(precision: Column, recall: Column, f1: Column) -> Column:
    return F.concat(F.lit("("), _number_text(precision), F.lit(", "), _number_text(recall),
                    F.lit(", "), _number_text(f1), F.lit(")"))


def write_metrics_report(report: DataFrame, path: str) -> None:
    """``metrics``: one ``(precision, recall, f1)`` line per class in class
    order, in a single file."""
    require_absent(spark_of(report), path)
    (report.select("class_id", metrics_line(F.col("precision"), F.col("recall"), F.col("f1")).alias("line"))
     .coalesce(1).sortWithinPartitions("class_id").select("line")
     .write.option("lineSep", "\n").text(path))


def write_tests_report(sample: DataFrame, path: str) -> None:
    """``tests``: ``(prediction, label)`` lines of sampled test rows."""
    require_absent(spark_of(sample), path)
    line = F.concat(F.lit("("), F.col("prediction").cast("string"), F.lit(", "),
                    F.col("label").cast("string"), F.lit(")"))
    (sample.select("row_id", line.alias("line")).coalesce(1)
     .sortWithinPartitions("row_id").select("line")
     .write.option("lineSep", "\n").text(path))


def write_histories(history: DataFrame, path: str) -> None:
    """Write the series of many runs at once: ``path/run_id=<id>/folder=
    cost_history`` and ``folder=accuracy_history``, each a single file.
    Each run and series is written by one task; its size is bounded by the
    run's epoch count. A missing value or epoch is a blank line."""
    require_absent(spark_of(history), path)
    history = every_epoch(history, ["run_id"])
    cost = history.select("run_id", F.lit("cost_history").alias("folder"), "epoch",
                          F.coalesce(_number_text(F.col("cost")), F.lit("")).alias("line"))
    with_accuracy = history.groupBy("run_id").agg(F.count("accuracy").alias("_n")).where(F.col("_n") > 0)
    acc = history.join(with_accuracy.select("run_id"), "run_id", "left_semi").select(
        "run_id", F.lit("accuracy_history").alias("folder"), "epoch",
        F.coalesce(_number_text(F.col("accuracy")), F.lit("")).alias("line"))
    (cost.unionByName(acc).repartition("run_id", "folder")
     .sortWithinPartitions("run_id", "folder", "epoch")
     .select("run_id", "folder", "line")
     .write.partitionBy("run_id", "folder").option("lineSep", "\n").text(path))


# --- queries over saved reports (``training_runs``, ``report_lines``) -----

def load_run_history(spark: SparkSession, folder: str) -> DataFrame:
    return run_history(read_table(spark, folder, "report_lines"))


def parse_report_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return parse_metrics(read_table(spark, folder, "report_lines"))


def parse_report_tests(spark: SparkSession, folder: str) -> DataFrame:
    return parse_tests(read_table(spark, folder, "report_lines"))


def summarize_runs(spark: SparkSession, folder: str) -> DataFrame:
    return run_summary(read_table(spark, folder, "training_runs"),
                       read_table(spark, folder, "report_lines"))


def compare_run_configs(spark: SparkSession, folder: str) -> DataFrame:
    return run_config_comparison(read_table(spark, folder, "training_runs"),
                                 read_table(spark, folder, "report_lines"))


def replay_bold_driver(spark: SparkSession, folder: str) -> DataFrame:
    return bold_driver_replay(read_table(spark, folder, "training_runs"),
                              read_table(spark, folder, "report_lines"))


def rewrite_histories(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the saved series of every run that has both of them as fresh
    report folders, and return the written files read back: ``run_id,
    folder, line_no, value``."""
    lines = read_table(spark, folder, "report_lines")
    both = (lines.groupBy("run_id")
            .agg(F.count_if(F.col("folder") == "cost_history").alias("c"),
                 F.count_if(F.col("folder") == "accuracy_history").alias("a"))
            .where((F.col("c") > 0) & (F.col("a") > 0)).select("run_id"))
    history = run_history(lines).join(both, "run_id", "left_semi")
    path = output or fresh_path(spark, "histories")
    write_histories(history, path)
    back = number_text_lines(spark, path, key=["run_id", "folder"], out="line_no")
    return back.select(F.col("run_id").cast("bigint").alias("run_id"), "folder", "line_no",
                       parse_double(F.col("line")).alias("value"))


def read_history(spark: SparkSession, cost_path: str, accuracy_path: str | None = None) -> DataFrame:
    """Saved one-value-per-line series as ``epoch, cost, accuracy``."""
    cost = number_text_lines(spark, cost_path, out="i").select(
        (F.col("i") + 1).cast("int").alias("epoch"), parse_double(F.col("line")).alias("cost"))
    if accuracy_path is None:
        return cost.withColumn("accuracy", F.lit(None).cast("double"))
    acc = number_text_lines(spark, accuracy_path, out="i").select(
        (F.col("i") + 1).cast("int").alias("epoch"), parse_double(F.col("line")).alias("accuracy"))
    return cost.join(acc, "epoch", "left")


# DuckDB statements over the raw tables that state what the queries above
# return. Tests compare each query with its statement.

TRIMMED = "regexp_replace(line, '^\\s+|\\s+$', '', 'g')"

HISTORY_CTE = f"""
series as (
    select run_id, folder, line_no, try_cast({TRIMMED} as double) as v
    from report_lines where folder in ('cost_history', 'accuracy_history')
),
hist as (
    select c.run_id, cast(c.line_no + 1 as int) as epoch, c.v as cost, a.v as accuracy
    from series c left join series a
      on a.run_id = c.run_id and a.line_no = c.line_no and a.folder = 'accuracy_history'
    where c.folder = 'cost_history'
),
with_prev as (
    select h.*, p.cost as prev_cost
    from hist h left join hist p on p.run_id = h.run_id and p.epoch = h.epoch - 1
)"""

LOAD_RUN_HISTORY_SQL = "with " + HISTORY_CTE + """
select run_id, epoch, cost, accuracy from hist
"""

METRICS_CTE = f"""
metric_lines as (
    select run_id, line_no, {TRIMMED} as t from report_lines where folder = 'metrics'
),
parsed_metrics as (
    select run_id, cast(line_no as int) as class_id,
           cast(regexp_extract(t, '{METRICS_LINE}', 1) as double) as precision,
           cast(regexp_extract(t, '{METRICS_LINE}', 2) as double) as recall,
           cast(regexp_extract(t, '{METRICS_LINE}', 3) as double) as f1
    from metric_lines where regexp_matches(t, '{METRICS_LINE}')
)"""

PARSE_REPORT_METRICS_SQL = "with " + METRICS_CTE + """
select run_id, class_id, precision, recall, f1 from parsed_metrics
"""

PARSE_REPORT_TESTS_SQL = f"""
with t as (
    select run_id, {TRIMMED} as t from report_lines where folder = 'tests'
),
p as (
    select run_id, cast(regexp_extract(t, '{TESTS_LINE}', 1) as bigint) as p,
           cast(regexp_extract(t, '{TESTS_LINE}', 2) as bigint) as l
    from t where regexp_matches(t, '{TESTS_LINE}')
)
select run_id, count(*) as pairs, cast(count_if(p = l) as bigint) as hits,
       count_if(p = l) / count(*) as hit_rate
from p group by run_id
"""

SUMMARY_CTE = HISTORY_CTE + "," + METRICS_CTE + """,
per_run as (
    select run_id, count(*) as epochs_saved,
           max(case when epoch = 1 then cost end) as first_cost,
           arg_max_null(cost, epoch) as last_cost,
           arg_max_null(accuracy, epoch) as last_accuracy,
           min(case when not isnan(accuracy) and accuracy >= 0.8 then epoch end) as first_epoch_80,
           count_if(not isnan(cost) and not isnan(prev_cost) and cost > prev_cost) as cost_rises
    from with_prev group by run_id
),
macro as (
    select run_id, avg(precision) as macro_precision, avg(recall) as macro_recall, avg(f1) as macro_f1
    from parsed_metrics group by run_id
),
summary as (
    select r.run_id, cast(coalesce(p.epochs_saved, 0) as int) as epochs_saved,
           p.first_cost, p.last_cost, p.last_accuracy,
           cast(p.first_epoch_80 as int) as first_epoch_80,
           cast(coalesce(p.cost_rises, 0) as int) as cost_rises,
           m.macro_precision, m.macro_recall, m.macro_f1,
           r.finished_at is null as crashed
    from training_runs r left join per_run p using (run_id) left join macro m using (run_id)
)"""

RUN_SUMMARY_SQL = "with " + SUMMARY_CTE + """
select * from summary
"""

RUN_CONFIG_COMPARISON_SQL = "with " + SUMMARY_CTE + """
select r.environment, r.num_classes, r.train_activation, r.rate_schedule, r.hidden_width,
       count(*) as runs,
       avg(case when not isnan(s.last_cost) then s.last_cost end) as mean_last_cost,
       avg(s.last_accuracy) as mean_last_accuracy,
       avg(s.macro_f1) as mean_macro_f1
from summary s join training_runs r using (run_id)
where not s.crashed
group by all
"""

BOLD_DRIVER_REPLAY_SQL = "with " + HISTORY_CTE + """,
counted as (
    select w.*, r.learning_rate as start_rate,
           sum(case when w.epoch > 1 and not isnan(w.cost) and not isnan(w.prev_cost)
                         and w.cost < w.prev_cost then 1 else 0 end)
               over (partition by w.run_id order by w.epoch
                     rows between unbounded preceding and current row) as falls
    from with_prev w join training_runs r using (run_id)
    where r.rate_schedule = 'bold_driver'
)
select run_id, epoch, cost,
       start_rate * pow(1.05, falls) * pow(0.5, epoch - 1 - falls) as learning_rate,
       coalesce(epoch > 1 and not isnan(cost) and not isnan(prev_cost) and cost > prev_cost, false) as rose
from counted
"""
