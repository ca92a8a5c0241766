"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

The encoding of a text's start ends with exactly one token that fits: it is what
its own bytes encode to, and next to the token before it nothing merges across.
So the transducer keeps the last token of each prefix, and finds the next one by
trying what ends there.  No token is longer than the merge list's longest, which
is the lookahead: whatever follows, the final encoding has a token border within
that distance of the end.  Tokens before the point where the paths from all these
borders meet are stable and leave at once.  Words of any length thus take
constant memory.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from bugsight.llm.rows import packed, slices, unpacked

#: Characters of text and ids that are worked on at a time, length of the words that are remembered, and how many are.
PIECE_CHARS = 1 << 16
PIECE_IDS = 1 << 16
WORD_CHARS = 256
REMEMBERED = 250_000

#: What str.split() takes for white space, but tokenizers don't.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
#: How byte-level tokenizers split a text that brings no pattern of its own.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_symbols() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + others.index(b)) for b in range(256)]


class _Memory(dict):
    """Remembers a function's values, up to a bounded number."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.function(key)
        return value


@lru_cache(maxsize=2)
def byte_pairs(definition: str) -> BytePairs:
    """The tokenizer of a definition; a worker keeps it from task to task."""
    return BytePairs(definition)


class BytePairs:
    """A tokenizer read from its JSON file: byte-level pieces, with or without an end-of-word mark."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.lookahead = max(len(a + b) - len(self.end) * b.endswith(self.end or "\0") for a, b in merges)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_split = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        steps = spec.get("normalizer") or {}
        kinds = [s["type"] for s in steps.get("normalizers", [steps] if steps else [])]
        splits = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        pattern = next((s["pattern"]["Regex"] for s in splits if s["type"] == "Split"), _SPLIT)
        self.compose, self.lower = "NFC" in kinds, "Lowercase" in kinds
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.symbols = dict(enumerate(byte_symbols()))
        self.joins_with_space = spec.get("decoder") is None
        self.pieces = {i: piece for piece, i in self.ids.items()} | {i: t for t, i in self.special.items()}
        codes = {c: b for b, c in self.symbols.items()}
        self.bytes = _Memory(lambda i: t.encode() if (t := self.pieces[i]) in self.special else bytes(map(codes.__getitem__, t)))
        self.drops_space = any(s.get("invert") and s.get("behavior") == "Removed" for s in splits)
        self.words = _Memory(lambda word: np.array([self.ids[p] for p in self.tokens(word)], "<u4").tobytes())
        self.runs = _Memory(lambda run: b"".join(map(self.words.function, self.split.findall(self.normalized(run)))))
        self.made = _Memory(self._last_merge)

    def encode(self, text: str) -> Iterator[bytes]:
        """The text's ids as little-endian 32-bit integers, a piece at a time."""
        at = 0
        for match in self.special_split.finditer(text):
            yield from self._plain(text[at : match.start()])
            yield np.array([self.special[match.group()]], "<u4").tobytes()
            at = match.end()
        yield from self._plain(text[at:])

    def _plain(self, text: str) -> Iterator[bytes]:
        for piece in _pieces(text):
            if self.drops_space and not _SEPARATORS.search(piece):
                runs = piece.split()  # tokens don't reach across white space, so what lies between is looked up whole
                if max(map(len, runs), default=0) <= WORD_CHARS:
                    yield b"".join(map(self.runs.__getitem__, runs))
                    continue
            for word in self.split.findall(self.normalized(piece)):
                if len(word) <= WORD_CHARS:
                    yield self.words[word]
                else:
                    yield from (np.array([self.ids[p]], "<u4").tobytes() for p in self.tokens(word))

    def normalized(self, text: str) -> str:
        if self.compose:
            text = unicodedata.normalize("NFC", text)
        if self.lower:  # each character by itself, so a capital sigma has one lower case
            text = text.replace("Σ", "σ").lower()
        return text

    def tokens(self, word: str) -> Iterator[str]:
        """The pieces of one word, each as soon as nothing that follows can change it."""
        symbols = word.encode().decode("latin-1").translate(self.symbols)
        if len(symbols) <= self.lookahead:
            yield from self.merged([*symbols[:-1], symbols[-1] + self.end])[0]
            return
        last = [""]  # the last token of each prefix of what is not stable yet
        before, start = "", 0  # the last stable token, and where it ends
        for end in range(1, len(symbols) + 1):
            mark = self.end if end == len(symbols) else ""
            for at in range(max(start, end - self.lookahead), end):
                piece = symbols[at:end] + mark
                if piece in self.ids and self.made[piece]:
                    previous = last[at - start] or before
                    if not previous or self.border_holds(previous, piece):
                        last.append(piece)
                        break
            if len(last) > 4 * self.lookahead and not mark:
                stable = self._meeting_point(last)
                if stable:
                    yield from self._path(last, stable)
                    before, start = last[stable], start + stable
                    last = ["", *last[stable + 1 :]]
        yield from self._path(last, len(last) - 1)

    def _length(self, piece: str) -> int:
        return len(piece) - (len(self.end) if self.end and piece.endswith(self.end) else 0)

    def _meeting_point(self, last: list[str]) -> int:
        """The last prefix that the paths from all possible borders lead back to."""
        ends = set(range(len(last) - self.lookahead, len(last)))
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - len(last[end]))
        return ends.pop()

    def _path(self, last: list[str], end: int) -> list[str]:
        found = []
        while end:
            found.append(last[end])
            end -= self._length(last[end])
        return found[::-1]

    def border_holds(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens stay apart.

        Undoes the merges beside the border, the latest first.  If the parts that
        touch then could have merged before the undone merge, they would have.
        Of equal merges the left one comes first.
        """
        before = len(self.ranks)
        while self.ranks.get((left, right), before) >= before:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = self.made[left], self.made[right]
            if left_rank > right_rank:
                before, left = left_rank, inner_left
            elif right_rank >= 0:
                before, right = right_rank + 1, inner_right
            else:
                return True
        return False

    def _last_merge(self, piece: str) -> tuple[int, str, str] | None:
        """Rank and halves of the merge that completes a piece, rank -1 for a single symbol; None if its symbols become other tokens."""
        marked = self.end and piece.endswith(self.end) and piece != self.end
        body = piece[: -len(self.end)] if marked else piece
        parts, merge = self.merged([*body[:-1], body[-1] + self.end * bool(marked)])
        return merge if len(parts) == 1 else None

    def merged(self, parts: list[str]) -> tuple[list[str], tuple[int, str, str]]:
        """What the merge list makes of a short run of symbols, and the rank and halves of the last merge."""
        rank_of, none, last = self.ranks.get, len(self.ranks), (-1, "", "")
        ranks = [rank_of(pair, none) for pair in zip(parts, parts[1:])]
        while ranks and (rank := min(ranks)) < none:
            at = ranks.index(rank)
            last = (rank, parts[at], parts[at + 1])
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), none)
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), none)
        return parts, last

    def decode(self, ids: bytes) -> Iterator[str]:
        """The text of encoded ids, a piece at a time.

        Tokenizers without a decoder give their pieces, joined by spaces.  With a
        byte-level one, bytes turn into text as soon as a character is complete.
        """
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), 4 * PIECE_IDS):
            some = np.frombuffer(ids[at : at + 4 * PIECE_IDS], "<u4").tolist()
            if self.joins_with_space:
                yield (" " if at else "") + " ".join(map(self.pieces.__getitem__, some))
            else:
                yield state.decode(b"".join(map(self.bytes.__getitem__, some)))
        yield state.decode(b"", True)


def _pieces(text: str) -> Iterable[str]:
    """The text, cut before single spaces between words, where no token reaches across."""
    start, border = 0, regex.compile(r"(?<=[\p{L}.,]) (?=\p{L})")
    while len(text) - start > PIECE_CHARS:
        cut = border.search(text, start + PIECE_CHARS)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encoded(docs: DataFrame, tokenizer_file: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Every row of docs with n_tokens, ids (binary, little-endian unsigned 32-bit integers) and lossless.

    The ids are those of the whole text; lossless says whether they decode to it.  A null text counts as empty and has no ids.  The tokenizer's file is read by
    the driver and travels with the tasks, so executors need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    table = packed(docs, id_col, text_col).select("text", "row")
    added = [T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()), T.StructField("lossless", T.BooleanType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(definition.value)
        for batch in slices(batches):
            texts = [text or "" for text in batch.column(0).to_pylist()]
            ids = [b"".join(pairs.encode(text)) for text in texts]
            lossless = [not pairs.joins_with_space and "".join(pairs.decode(i)) == text for i, text in zip(ids, texts, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                                              pa.array(lossless)], names=["text", "row", "n_tokens", "ids", "lossless"])

    result = table.mapInArrow(run, T.StructType([*table.schema.fields, *added]))
    return unpacked(result, docs.columns, text_col, ["n_tokens", "ids", "lossless"])


def decoded(rows: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """Every row with column decoded, the text of its ids; null ids give an empty text.  A column of that name is replaced."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = rows.sparkSession.sparkContext.broadcast(file.read())
    kept = rows.select(*[rows[f"`{c}`"] for c in rows.columns if c.lower() != "decoded"])
    at = kept.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(definition.value)
        for batch in slices(batches):
            texts = ["".join(pairs.decode(ids or b"")) for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("decoded", T.StringType())]))
