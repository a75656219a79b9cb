"""Command line: the batch training job on four vector text files.

    spark-submit --py-files dendrite.zip dendrite/__main__.py \\
        TRAIN_IMAGES TRAIN_LABELS TEST_IMAGES TEST_LABELS OUTPUT [--epochs N] [--seed S]

or ``python -m dendrite ...`` on a machine with PySpark. Files hold one
vector per line, numbers separated by white space; line i of an images file
pairs with line i of its labels file. The four report folders are written
under OUTPUT, which must not hold them yet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from dendrite.plans.jobs import train_from_text_files
from dendrite.plans.training import MULTICLASS, with_config


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dendrite", description=__doc__.splitlines()[0])
    for name in ("train_images", "train_labels", "test_images", "test_labels", "output"):
        parser.add_argument(name)
    parser.add_argument("--epochs", type=int, default=MULTICLASS.epochs)
    parser.add_argument("--hidden", type=int, default=MULTICLASS.hidden_width)
    parser.add_argument("--rate", type=float, default=MULTICLASS.learning_rate)
    parser.add_argument("--seed", type=int, default=MULTICLASS.seed)
    parser.add_argument("--master", help="Spark master, when not started by spark-submit")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("dendrite")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    config = with_config(MULTICLASS, epochs=args.epochs, hidden_width=args.hidden,
                         learning_rate=args.rate, seed=args.seed)
    report = train_from_text_files(spark, args.train_images, args.train_labels, args.test_images,
                                   args.test_labels, args.output, config)
    report.orderBy("class_id").show(truncate=False)


if __name__ == "__main__":
    main()
