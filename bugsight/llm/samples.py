"""Bounded samples of labelled texts, on which classifiers are fitted by the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a third of all, by a checksum of the id, and those without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, text and label (0 or 1) of at most per_class documents of each class that may be learned from, however long.

    They are drawn by a hash of the id.  Rows without id, text or label are skipped.
    """
    known = (labels.select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("int").alias("label"))
             .where(F.col("id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("id"))).distinct())
    chosen = None
    for value in (0, 1):
        some = known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_class)
        chosen = some if chosen is None else chosen.union(some)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.where(F.octet_length("text") > 0).join(F.broadcast(chosen), "id")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, most_bytes: int,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Texts and labels of the drawn documents, without texts longer than most_bytes."""
    rows = (labelled_texts(docs, labels, label, per_class, id_col, text_col).where(F.octet_length("text") <= most_bytes)
            .dropDuplicates(["id"]).orderBy("id").limit(2 * per_class).collect())
    return [r.text for r in rows], np.array([r.label for r in rows], np.float64)
