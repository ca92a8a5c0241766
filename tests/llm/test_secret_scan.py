"""The secret scan on plain and encoded credentials, all of them made up for the test."""

from __future__ import annotations

import base64
import gzip
import random
import re
import string
import zlib
from urllib.parse import quote

import pytest

from bugsight.llm.secret_scan import secrets_in, unpacked_windows, with_secrets

TOKEN = "token=Abcdefgh12345"
KEY = "AKIA" + "ABCDEFGHIJ0123456789"
HEX = "0123456789abcdef" * 2


def plain(text: str) -> list[tuple]:
    """Each pattern as a plain search, whose matches are then measured."""
    patterns = [(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I, lambda m: len(m[2]) >= 12),
                (r"AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 18), (r"[0-9a-f]+", 0, lambda m: len(m[0]) >= 16)]
    found = [(m.start(), at, m.end()) for at, (p, flags, long_enough) in enumerate(patterns) for m in re.finditer(p, text, flags) if long_enough(m)]
    return [(("assign", "access", "hex")[at], start, end) for start, at, end in sorted(found)]


def test_plain_secrets_match_a_plain_search():
    draw = random.Random(3)
    parts = ["password", "PassWd", "api_key", "apikey", "ſecret", "secret", " ", "  ", ":", "=", '"', "'", TOKEN, KEY, HEX, "short", "AKIA", "abcdef", "é", "\n", "x" * 12]
    for _ in range(2_000):
        text = "".join(draw.choices(parts, k=12))
        assert [f[:3] for f in secrets_in(text) if f[3] == 0] == plain(text)


def as_url(text: str) -> str:
    return "".join(f"%{b:02X}" for b in text.encode())


def as_unicode(text: str) -> str:
    units = text.encode("utf-16-be")
    return "".join(f"\\u{units[i]:02x}{units[i + 1]:02x}" for i in range(0, len(units), 2))


ENCODINGS = {
    "url": as_url, "unicode": as_unicode,
    "base64": lambda text: base64.b64encode(text.encode()).decode().rstrip("="),
    "url-safe base64": lambda text: base64.urlsafe_b64encode(text.encode()).decode(),
    "gzip": lambda text: base64.b64encode(gzip.compress(text.encode(), mtime=0)).decode(),
    "zlib": lambda text: base64.b64encode(zlib.compress(text.encode())).decode(),
}


@pytest.mark.parametrize("outer", ENCODINGS)
@pytest.mark.parametrize("inner", ENCODINGS)
def test_nested_encodings_are_unwrapped(outer, inner):
    hidden = ENCODINGS[outer](f"ü {ENCODINGS[inner](f'é😀 {TOKEN}!')} z")
    text = f"Größe 😀 {hidden} end"
    found = [f for f in secrets_in(text) if f[0] == "assign" and f[3] == 2]
    assert found and all(len("Größe 😀 ") <= start < end <= len(text) - len(" end") for _, start, end, _ in found)


def test_spans_are_those_of_the_encoded_characters():
    text = f"a {as_url('é')}{as_url(TOKEN)} b {as_unicode('😀')}{as_unicode(KEY)} c"
    first, second = text.index(as_url(TOKEN)), text.index(as_unicode(KEY))
    assert [f[:3] for f in secrets_in(text)] == [("assign", first, first + 3 * len(TOKEN)), ("access", second, second + 6 * len(KEY))]
    partly = "x password%3D%22" + "Abcdefgh12345%22"
    assert [(kind, partly[start:end]) for kind, start, end, _ in secrets_in(partly)] == [("assign", "password%3D%22Abcdefgh12345")]
    run = base64.b64encode(b"12 " + KEY.encode() + b" 3456").decode()
    (_, start, end, depth), = [f for f in secrets_in("see " + run) if f[0] == "access"]
    assert depth == 1 and KEY.encode() in base64.b64decode(run[(start - 4) // 4 * 4 : -(-(end - 4) // 4) * 4])


def test_secrets_far_into_compressed_data_are_found():
    far = " no secret here," * 200_000 + TOKEN + "." + " more" * 300_000
    text = base64.b64encode(zlib.compress(far.encode())).decode()
    assert [f for f in secrets_in(text) if f[0] == "assign"] == [("assign", 0, len(text.rstrip("=")), 1)]
    assert "".join(w for w in unpacked_windows(zlib.compress(b"cut short" * 9)[:-6])).startswith("cut short")


def test_ordinary_words_hold_no_secrets():
    draw = random.Random(8)
    words = ["".join(draw.choices(string.ascii_letters + "/-_", k=draw.randint(1, 40))) for _ in range(5_000)]
    assert secrets_in(" ".join(words)) == [] and secrets_in(quote("Grüße, 100 % sicher")) == [] and secrets_in("%zz %ff \\ud800 x") == []


def test_rows_stay(spark):
    rows = [(1, TOKEN, "clash"), (1, TOKEN, "clash"), (None, HEX, None), (2, None, None), (3, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    result = with_secrets(table)
    assert result.columns == ["doc_id", "text", "secrets"]
    found = [(r.doc_id, r.text, [tuple(s) for s in r.secrets]) for r in result.collect()]
    assert found == [(i, text, secrets_in(text or "")) for i, text, _ in rows]
    assert with_secrets(table.limit(0)).count() == 0
