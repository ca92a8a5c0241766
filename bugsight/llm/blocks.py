"""Many small entries as few rows: packed numpy arrays that Spark shuffles by part number."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def runs(values: np.ndarray) -> np.ndarray:
    """Start and end of each run of equal values."""
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.stack([np.concatenate(([0], cuts)), np.concatenate((cuts, [len(values)]))], axis=1)[: len(values)]


def dealt(part: np.ndarray, owners: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per part: its entries' owners, run-length encoded, and their other columns."""
    order = np.argsort(part.astype(np.int32), kind="stable")
    part, owners, columns = part[order], owners[order], {k: v[order] for k, v in columns.items()}
    rows: dict[str, list] = {name: [] for name in ("part", "owners", "counts", *columns)}
    for a, b in runs(part):
        same = runs(owners[a:b])
        rows["part"].append(int(part[a]))
        rows["owners"].append(owners[a:b][same[:, 0]].tobytes())
        rows["counts"].append((same[:, 1] - same[:, 0]).tobytes())
        for name, values in columns.items():
            rows[name].append(values[a:b].tobytes())
    kinds = [pa.int32()] + [pa.binary()] * (len(rows) - 1)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), kinds, strict=True)], names=list(rows))


def gathered(rows: pa.Table, **columns: type) -> list[np.ndarray]:
    """The owners and the named columns of all entries in dealt rows."""
    def whole(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)

    return [np.repeat(whole("owners", np.int64), whole("counts", np.int64)), *(whole(k, t) for k, t in columns.items())]
