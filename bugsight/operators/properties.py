"""Profiles JSON texts: which paths they have, with the types and ranges of their values."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PROFILE = "path string, value_type string, events long, min_number double, max_number double"


class _Members(list):
    """The members of an object, repeated keys included."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(object_pairs_hook=_Members, parse_int=float, parse_constant=_no_constant)


def value_kinds(text: str) -> dict[tuple[str, str], tuple[float | None, float | None]]:
    """The paths and value types in one text, with the range of the numbers there.

    $ is the whole text, .key a member and [] any element.  A text that isn't
    JSON, or is nested some thousands of levels deep, is 'invalid'.
    """
    try:
        pending = [("$", _DECODER.decode(text))]
    except (ValueError, RecursionError):
        return {("$", "invalid"): (None, None)}
    found: dict[tuple[str, str], tuple[float | None, float | None]] = {}
    while pending:
        path, value = pending.pop()
        if isinstance(value, float):
            least, most = found.get((path, "number"), (value, value))
            found[path, "number"] = (min(least, value), max(most, value))
        elif isinstance(value, _Members):
            found[path, "object"] = (None, None)
            pending += [(f"{path}.{key}", member) for key, member in value]
        elif isinstance(value, list):
            found[path, "array"] = (None, None)
            pending += [(f"{path}[]", element) for element in value]
        else:
            found[path, "null" if value is None else "boolean" if isinstance(value, bool) else "string"] = (None, None)
    return found


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The profile of each batch of texts."""
    for batch in batches:
        total: dict[tuple[str, str], list] = {}
        for text in batch.column(0).to_pylist():
            for kind, (least, most) in value_kinds(text).items():
                row = total.setdefault(kind, [0, least, most])
                row[0] += 1
                if least is not None:
                    row[1:] = min(row[1], least), max(row[2], most)
        rows = [(*kind, *counts) for kind, counts in total.items()]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                         names=["path", "value_type", "events", "min_number", "max_number"])


def property_profile(rows: DataFrame, json_col: str) -> DataFrame:
    """One row per path and value type of a column of JSON texts: events (texts that have it), min_number and max_number.

    Null texts are skipped.
    """
    texts = rows.select(F.col(json_col).alias("text")).where("text is not null")
    return texts.mapInArrow(_counted, _PROFILE).groupBy("path", "value_type").agg(
        F.sum("events").alias("events"), F.min("min_number").alias("min_number"), F.max("max_number").alias("max_number"))
