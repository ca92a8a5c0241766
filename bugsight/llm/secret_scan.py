"""Finds credentials in texts, also where they are encoded, once or several times over.

A worklist starts with the text itself.  Each layer is scanned, and what it
holds in encoded form becomes further layers: characters written as %XX or
\\uXXXX, and base64 runs that hold text or compressed data.  A layer seen before at
the same place is not scanned again, so the work ends even if a layer unpacks
to itself.  Every layer knows where in the text each of its characters comes
from, so each finding is a span of the text.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from bugsight.llm.rows import packed, slices, unpacked

#: For each kind of secret, its pattern, and the least length of the last group.
KINDS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 12),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"(?<![0-9a-f])([0-9a-f]{16,})"), 16),
}
_ORDER = {kind: at for at, kind in enumerate(KINDS)}

_ESCAPED = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_NOT_TEXT = re.compile(r"[\x00-\x08\x0e-\x1f\x7f-\x9f]")

#: Bytes of unpacked data that one layer holds, and how far it reaches into the one before.
WINDOW, OVERLAP = 1 << 20, 1 << 16

_SECRETS = "array<struct<kind:string,start:long,end:long,depth:int>>"


@dataclass(frozen=True)
class Layer:
    """A text, where each of its characters starts and ends in the document (None for the document), and how often it was unwrapped."""

    text: str
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None
    depth: int = 0

    @cached_property
    def places(self) -> tuple[np.ndarray, np.ndarray]:
        if self.starts is not None:
            return self.starts, self.ends
        at = np.arange(len(self.text) + 1)
        return at[:-1], at[1:]

    def span(self, start: int, end: int) -> tuple[int, int]:
        """Where characters start to end of this layer lie in the document."""
        return (start, end) if self.starts is None else (int(self.starts[start]), int(self.ends[end - 1]))

    def inner(self, text: str, starts: np.ndarray, ends: np.ndarray) -> Layer:
        """A layer whose characters come from these starts and ends in this one."""
        outer_starts, outer_ends = self.places
        return Layer(text, outer_starts[starts], outer_ends[ends - 1], self.depth + 1)


def unescaped(layer: Layer) -> Iterator[Layer]:
    """The layer with %XX and \\uXXXX written out, if it has any that stand for text."""
    pieces: list[str] = []
    starts: list[np.ndarray] = []
    widths: list[np.ndarray] = []
    done = 0

    def add(text: str, start: int, width: np.ndarray) -> None:
        pieces.append(text)
        widths.append(width)
        starts.append(start + np.cumsum(width) - width)

    for found in _ESCAPED.finditer(layer.text):
        run = found[0]
        try:
            if run[0] == "%":
                plain = bytes.fromhex(run.replace("%", "")).decode()
                width = [3 * len(c.encode()) for c in plain]
            else:
                plain = bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be")
                width = [6 * len(c.encode("utf-16-be")) // 2 for c in plain]
        except UnicodeDecodeError:
            continue
        add(layer.text[done : found.start()], done, np.ones(found.start() - done, np.int64))
        add(plain, found.start(), np.array(width))
        done = found.end()
    if pieces:
        add(layer.text[done:], done, np.ones(len(layer.text) - done, np.int64))
        start = np.concatenate(starts)
        yield layer.inner("".join(pieces), start, start + np.concatenate(widths))


def from_base64(layer: Layer) -> Iterator[Layer]:
    """What the layer's base64 runs hold, if that is text or compressed text."""
    for found in _BASE64.finditer(layer.text):
        run = found[0].translate({ord("-"): "+", ord("_"): "/"})
        run = run[: len(run) - (len(run) % 4 == 1)]
        try:
            data = base64.b64decode(run + "=" * (-len(run) % 4))
        except binascii.Error:
            continue
        if data[:2] == b"\x1f\x8b" or (data[0] == 0x78 and int.from_bytes(data[:2], "big") % 31 == 0):
            for text in unpacked_windows(data):
                whole = np.full(len(text), found.start()), np.full(len(text), found.end())
                yield layer.inner(text, *whole)
            continue
        try:
            text = data.decode()
        except UnicodeDecodeError:
            continue
        if not _NOT_TEXT.search(text):
            ends = np.cumsum([len(c.encode()) for c in text])
            starts = np.concatenate([[0], ends[:-1]])
            yield layer.inner(text, found.start() + 8 * starts // 6, found.start() - (-8 * ends // 6))


def unpacked_windows(data: bytes) -> Iterator[str]:
    """The text that gzip or zlib data hold, in overlapping windows, so that memory stays bounded however far they expand.

    Damaged data give what comes before the damage.
    """
    stream, before = zlib.decompressobj(47), b""
    while True:
        try:
            window = stream.decompress(data, WINDOW)
        except zlib.error:
            return
        if not window:
            return
        data = stream.unconsumed_tail
        yield (before + window).decode(errors="replace")
        before = window[-OVERLAP:]


def scanned(layer: Layer) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end in the document of each secret that a layer shows."""
    for kind, (pattern, least) in KINDS.items():
        for found in pattern.finditer(layer.text):
            if found.end(1) - found.start(1) >= least:
                yield kind, *layer.span(found.start(), found.end())


def secrets_in(text: str) -> list[tuple[str, int, int, int]]:
    """Kind, start, end and depth of the secrets in a text, by start, then kind.

    Depth is 0 for those in plain sight.  What a layer shows counts unless a
    plain secret of its kind covers the same span.
    """
    plain = {kind: ([], []) for kind in KINDS}
    for kind, start, end in scanned(Layer(text)):
        plain[kind][0].append(start)
        plain[kind][1].append(end)
    found = {(kind, start, end): 0 for kind, spans in plain.items() for start, end in zip(*spans, strict=True)}

    def covered(kind: str, start: int, end: int) -> bool:
        starts, ends = plain[kind]
        at = bisect_right(starts, start)
        return at > 0 and end <= ends[at - 1]

    root = Layer(text)
    pending: list[Iterator[Layer]] = [from_base64(root), unescaped(root)]
    seen: set[tuple] = set()
    while pending:
        layer = next(pending[-1], None)
        if layer is None:
            pending.pop()
            continue
        mark = (blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16).digest(), layer.span(0, 1))
        if mark in seen:
            continue
        seen.add(mark)
        for secret in scanned(layer):
            if not covered(*secret):
                found.setdefault(secret, layer.depth)
        pending += [from_base64(layer), unescaped(layer)]
    return sorted(((*secret, depth) for secret, depth in found.items()), key=lambda f: (f[1], _ORDER[f[0]], f[2]))


def with_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of docs with column secrets: kind, start, end (exclusive, in characters) and depth of each, by start, then kind.

    Kinds are assign (a credential's name with a value), access (an access key's
    id) and hex (a long hexadecimal number).  depth counts the encodings that
    hide it; 0 is plain text.  Inside compressed data a finding's span is that of
    the data.  A null or empty text has no secrets.  A column named secrets is
    replaced.
    """
    table = packed(docs, id_col, text_col).select("text", "row")
    schema = T.StructType([*table.schema.fields, T.StructField("secrets", T._parse_datatype_string(_SECRETS))])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("depth", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [[dict(zip(("kind", "start", "end", "depth"), f, strict=True)) for f in secrets_in(text or "")]
                     for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=schema.names)

    return unpacked(table.mapInArrow(run, schema), docs.columns, text_col, ["secrets"])
