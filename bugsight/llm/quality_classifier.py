"""Scores text quality with a small convolutional network over bytes, written in numpy.

Learned filters slide over the bytes of the whole text.  Their responses are
averaged over overlapping chunks, a second layer reads each chunk, and the
strongest response of each of its units over all chunks gives the probability.
So one bad stretch counts wherever it is, and a text may have any length.

The network is fitted by the driver on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from bugsight.llm.rows import packed, slices, unpacked
from bugsight.llm.samples import labelled_sample

#: Documents of each class that are learned from, and the length of the longest.
FIT_DOCUMENTS = 1_000
FIT_BYTES = 8_000
#: Bytes that a filter spans, its step, number of filters, bytes of half a chunk, and units of the second layer.
TAPS, STEP, FILTERS, HALF, UNITS = 6, 2, 16, 64, 32
PIECE = 1 << 16


def _byte_kinds() -> np.ndarray:
    """What a filter sees of each byte: its kind, and for letters two coordinates that tell them apart."""
    codes = np.arange(256)
    text = np.array([chr(c) for c in codes])
    kinds = [np.char.islower(text) & (codes < 128), np.char.isupper(text) & (codes < 128), codes == 32, (codes >= 9) & (codes <= 13),
             np.char.isdigit(text) & (codes < 128), np.isin(text, list(".,;:'\"?!-()")), np.isin(text, list("#*$%&|<>@=+/\\_~^{}[]`")), codes >= 128]
    angle = (codes % 32) * (2 * np.pi / 32)
    letters = np.char.isalpha(text) | (codes >= 128)
    return np.stack([*map(np.float32, kinds), np.sin(angle) * letters, np.cos(angle) * letters], axis=1).astype(np.float32)


KINDS = _byte_kinds()


@dataclass
class Network:
    """Weights: filters (taps, kinds, filters), their bias, the chunk layer and its bias, the output and its bias."""

    weights: list[np.ndarray]

    @classmethod
    def untrained(cls, seed: int = 11) -> Network:
        draw = np.random.default_rng(seed)
        shapes = [(TAPS, KINDS.shape[1], FILTERS), (FILTERS,), (FILTERS, UNITS), (UNITS,), (UNITS,), (1,)]
        scales = [0.4, 0.1, 0.5, 0.1, 0.1, 0.0]
        return cls([(draw.standard_normal(s) * k).astype(np.float32) for s, k in zip(shapes, scales, strict=True)])

    def half_chunks(self, codes: np.ndarray) -> np.ndarray:
        """The filters' summed responses in each half chunk; codes end with a spare half chunk."""
        tables = KINDS @ self.weights[0]
        out = []
        for start in range(0, len(codes) - HALF, PIECE):
            size = min(PIECE, len(codes) - HALF - start)
            response = tables[0][codes[start : start + size : STEP]] + self.weights[1]
            for tap in range(1, TAPS):
                response += tables[tap][codes[start + tap : start + tap + size : STEP]]
            np.maximum(response, 0, out=response)
            out.append(response.reshape(-1, HALF // STEP, FILTERS).sum(axis=1))
        return np.concatenate(out)

    def read(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Probabilities of packed texts, with what fitting needs: the chunks, and each text's strongest chunk for each unit."""
        halves = self.half_chunks(codes)
        chunks = np.vstack([halves[:-1] + halves[1:], halves[-1:]]) / (2 * HALF // STEP)
        units = np.maximum(chunks @ self.weights[2] + self.weights[3], 0)
        units[first[1:] - 1] = units[first[1:] - 2] = -1  # these chunks reach into the spare half chunk or the next text
        best = np.maximum.reduceat(units, first[:-1])
        score = best @ self.weights[4] + self.weights[5]
        return 1 / (1 + np.exp(-np.clip(score, -30, 30))), chunks, units, best

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probabilities of label 1, computed for about a megabyte of texts at a time."""
        found, held, size = [np.empty(0)], [], 0
        for i, text in enumerate(texts):
            held.append(text)
            size += len(text)
            if size > 1 << 20 or i == len(texts) - 1:
                found.append(self.read(*packed_bytes(held))[0].astype(np.float64))
                held, size = [], 0
        return np.concatenate(found)


def packed_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one array, each filled up to at least two half chunks and a spare one, and the half chunk at which each starts.

    The spare half chunk keeps filters at a text's end from reading the next text.
    """
    halves = [max(2, -(-(len(t) + TAPS) // HALF)) + 1 for t in texts]
    first = np.concatenate([[0], np.cumsum(halves)])
    codes = np.frombuffer(b"".join(t.ljust(n * HALF, b"\0") for t, n in zip(texts, halves, strict=True)) + bytes(HALF), np.uint8)
    return codes, first


def fitted(texts: list[str], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 11) -> Network:
    """Fits the network by gradient descent (Adam); classes weigh the same.  Without texts it stays untrained."""
    network, draw = Network.untrained(seed), np.random.default_rng(seed)
    data = [t.encode() for t in texts]
    weight = np.where(labels == 1, 0.5 / max(1e-9, labels.mean()), 0.5 / max(1e-9, 1 - labels.mean())) if len(labels) else labels
    mean, square, step = [0.0] * 6, [0.0] * 6, 0
    for epoch in range(epochs):
        order = draw.permutation(len(data))
        for some in np.array_split(order, max(1, len(order) // batch)) if len(order) else []:
            step += 1
            gradient = _gradient(network, [data[i] for i in some], labels[some], weight[some])
            for i, g in enumerate(gradient):
                g = g + 1e-4 * network.weights[i]
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.99 * square[i] + 0.01 * g * g
                change = mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-6)
                network.weights[i] = (network.weights[i] - rate * (1 - epoch / epochs) * change).astype(np.float32)
    return network


def _gradient(network: Network, texts: list[bytes], labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Gradient of the weighted log loss; it flows through each text's strongest chunks only."""
    codes, first = packed_bytes(texts)
    probability, chunks, units, best = network.read(codes, first)
    error = ((probability - labels) * weight / len(texts)).astype(np.float32)
    to_units = error[:, None] * network.weights[4] * (best > 0)
    strongest = np.stack([first[i] + units[first[i] : first[i + 1]].argmax(axis=0) for i in range(len(texts))])
    used, at = np.unique(strongest, return_inverse=True)
    by_chunk = np.zeros((len(used), UNITS), np.float32)
    np.add.at(by_chunk, (at.reshape(strongest.shape), np.arange(UNITS)), to_units)
    to_filters = by_chunk @ network.weights[2].T / (2 * HALF // STEP)
    seen = KINDS[codes[(used * HALF)[:, None] + np.arange(2 * HALF + TAPS)]]
    taps = np.stack([seen[:, t : t + 2 * HALF : STEP] for t in range(TAPS)], axis=2)
    flat = taps.reshape(-1, TAPS * KINDS.shape[1])
    active = flat @ network.weights[0].reshape(-1, FILTERS) + network.weights[1] > 0
    passed = np.repeat(to_filters, 2 * HALF // STEP, axis=0) * active
    return [(flat.T @ passed).reshape(network.weights[0].shape), passed.sum(axis=0), chunks[used].T @ by_chunk, by_chunk.sum(axis=0),
            error @ best, np.array([error.sum()])]


def scored(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text", name: str = "quality") -> DataFrame:
    """Every row of docs with the probability that its whole text has label 1.  A null text scores as an empty one."""
    table = packed(docs, id_col, text_col).select("text", "row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = network.scores([t or b"" for t in batch.column(0).cast(pa.large_binary()).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=["text", "row", name])

    result = table.mapInArrow(run, T.StructType([*table.schema.fields, T.StructField(name, T.DoubleType())]))
    return unpacked(result, docs.columns, text_col, [name])


def quality(docs: DataFrame, labels: DataFrame, name: str = "quality") -> DataFrame:
    """Fits a network on the labelled documents that may be learned from and scores all documents with it."""
    return scored(docs, fitted(*labelled_sample(docs, labels, "quality", FIT_DOCUMENTS, FIT_BYTES)), name=name)
