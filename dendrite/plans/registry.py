"""New versions of registered models.

The registry's tables are never changed. A new version is a folder of weights and
one small file that names it; the file appears in a single rename, after the
weights are complete. Readers go by these files, so they see a version whole or
not at all, whatever step a writer stopped at.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dendrite.operators import evaluation, images, model as model_ops, scoring
from dendrite.operators.backprop import EmptyBatchError
from dendrite.operators.model import Network, network_to_table
from dendrite.plans.images import raw_images, split_examples
from dendrite.plans.models import DEFAULT_MODEL
from dendrite.session import fresh_path, list_names, read_bytes, saved, write_bytes
from dendrite.sources.tables import read_table


def added_versions(spark: SparkSession, registry: str) -> tuple[DataFrame | None, DataFrame | None]:
    """Entries and weights of the versions added under ``registry``, in the form of
    the tables ``models`` and ``model_weights``; None without any."""
    entries, weights = [], []
    for name in list_names(spark, f"{registry}/versions"):
        if name.endswith(".json"):
            entry = json.loads(read_bytes(spark, f"{registry}/versions/{name}"))
            weights.append((entry["model_id"], entry.pop("weights")))
            entry["created_at"] = datetime.fromisoformat(entry["created_at"])
            entries.append(Row(**entry))
    if not entries:
        return None, None
    tables = [spark.read.parquet(path).select(F.lit(model_id).cast("long").alias("model_id"), "param", "i", "j", "value")
              for model_id, path in weights]
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.union(table)
    return spark.createDataFrame(entries), whole


def registered_models(spark: SparkSession, folder: str, registry: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The folder's models and weights together with added versions."""
    models, weights = read_table(spark, folder, "models"), read_table(spark, folder, "model_weights")
    more, more_weights = added_versions(spark, registry) if registry else (None, None)
    if more is not None:
        typed = more.select(*[F.col(c).cast(models.schema[c].dataType).alias(c) for c in models.columns])
        models, weights = models.union(typed), weights.unionByName(more_weights)
    return models, weights


def add_version(spark: SparkSession, registry: str, net: Network, entry: dict, first_id: int) -> int:
    """Register ``net`` under the first free id from ``first_id`` on and return that id.

    ``entry`` holds the other columns of the model's row. If another writer takes an
    id first, the next one is tried; weights are written once."""
    weights = f"{registry}/weights/{uuid.uuid4().hex}"
    network_to_table(spark, net).write.parquet(weights)
    model_id = first_id
    while True:
        body = entry | {"model_id": model_id, "weights": weights, "created_at": entry["created_at"].isoformat()}
        if write_bytes(spark, f"{registry}/versions/{model_id:020d}.json", json.dumps(body).encode()):
            return model_id
        model_id += 1
