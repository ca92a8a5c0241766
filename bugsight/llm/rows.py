"""Keeps a table's own columns out of an operator's way while it works.

Operators see fixed internal column names; the caller's other columns travel in
one struct, so no name can clash.  At the end they come back in their order.  An
operator's result column replaces a caller's column of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds what a task holds of texts and results at once.

    At the end the worker, which waits for other tasks, gives its free memory back.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        del batch
        pa.default_memory_pool().release_unused()


def packed(table: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns id (long), text (string) and row (a struct of all columns but the text)."""
    others = [table[f"`{c}`"].alias(c) for c in table.columns if c != text_col]
    return table.select(table[f"`{id_col}`"].cast("long").alias("id"), table[f"`{text_col}`"].cast("string").alias("text"),
                        F.struct(*others).alias("row"))


def unpacked(frame: DataFrame, columns: list[str], text_col: str, added: list[str]) -> DataFrame:
    """The caller's columns again, followed by the added ones."""
    taken = {c.lower() for c in added}
    own = [F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c)
           for c in columns if c.lower() not in taken]
    return frame.select(*own, *added)
