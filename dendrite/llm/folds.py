"""Which rows a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_fold(doc_id: str | Column, folds: int, fold: int) -> Column:
    """True for rows of one of ``folds`` parts, dealt by a checksum of the id. A
    row without an id counts as the id ``''``."""
    text = F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds == fold
