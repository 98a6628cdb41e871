"""Secret spans against plain patterns, and against keys and tokens that the tests encode themselves."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import re

import pytest

from spreadline.llm.secret_scan import KINDS, find_secrets, secret_report, secret_spans


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = len(body)
    head = bytes([size]) if size < 128 else bytes([0x80 + (size.bit_length() + 7) // 8]) + size.to_bytes((size.bit_length() + 7) // 8, "big")
    return bytes([tag]) + head + body


def field(data: bytes) -> bytes:
    return len(data).to_bytes(4, "big") + data


# Keys and tokens made up for the tests: right in structure, random in content.
DRAW = random.Random(5)
INTEGERS = [der(2, b"\1" + DRAW.randbytes(n)) for n in (128, 2, 128, 64, 64, 64, 64, 64)]
RSA = der(0x30, der(2, b"\0"), *INTEGERS)
EC = der(0x30, der(2, b"\1"), der(4, DRAW.randbytes(32)), der(0xA0, der(6, bytes.fromhex("2a8648ce3d030107"))))
PKCS8 = der(0x30, der(2, b"\0"), der(0x30, der(6, bytes.fromhex("2b6570"))), der(4, der(4, DRAW.randbytes(32))))
ENCRYPTED = der(0x30, der(0x30, der(6, bytes.fromhex("2a864886f70d01050d")), der(0x30, der(4, DRAW.randbytes(8)))), der(4, DRAW.randbytes(300)))
OPENSSH = b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + b"\0\0\0\1" + field(DRAW.randbytes(51)) + field(DRAW.randbytes(136))
PUBLIC = der(0x30, der(0x30, der(6, bytes.fromhex("2a864886f70d010101")), der(5)), der(3, b"\0" + DRAW.randbytes(270)))


def lines(data: bytes, width: int = 64) -> str:
    digits = base64.b64encode(data).decode()
    return "\n".join(digits[i:i + width] for i in range(0, len(digits), width))


def url(data: object) -> str:
    return base64.urlsafe_b64encode(json.dumps(data).encode()).decode().rstrip("=")


TOKEN = f"{url({'alg': 'HS256', 'typ': 'JWT'})}.{url({'sub': '17'})}.{base64.urlsafe_b64encode(DRAW.randbytes(32)).decode().rstrip('=')}"


def added(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for start, end, kind in secret_spans(text) if kind in ("private_key", "signed_token")]


@pytest.mark.parametrize("key", [RSA, EC, PKCS8, ENCRYPTED, OPENSSH])
def test_private_keys_are_found_in_every_encoding(key):
    wrapped, one_line = lines(key), lines(key, 10 ** 6)
    assert added(f"-----BEGIN X-----\n{wrapped}\n-----END X-----") == [("private_key", wrapped)]
    assert added(f"é {one_line}\nWord follows") == [("private_key", one_line)]
    assert added('"key": "' + wrapped.replace("\n", "\\n") + '"') == [("private_key", wrapped.replace("\n", "\\n"))]
    assert added(f"x={key.hex()}.") == [("private_key", key.hex())]
    assert added(f"x={key.hex().upper()}.") == [("private_key", key.hex().upper())]
    again = lines(f"-----BEGIN X-----\n{wrapped}\n-----END X-----\n".encode(), 10 ** 6)
    assert added(f"KEY_FILE {again}") == [("private_key", again)]


@pytest.mark.parametrize("data", [PUBLIC, RSA[:-30], RSA[:9] + b"\7" + RSA[10:], OPENSSH[:-1], DRAW.randbytes(400)])
def test_other_encodings_are_left_alone(data):
    assert added(lines(data)) == added(data.hex()) == []


def test_signed_tokens_need_a_header_that_names_an_algorithm():
    assert added(f"Bearer {TOKEN}, next") == [("signed_token", TOKEN)]
    head, claims, signature = TOKEN.split(".")
    for wrong in (f"{url({'typ': 'JWT'})}.{claims}.{signature}", f"{url([1])}.{claims}.{signature}", f"{head}.{claims}", f"{head}.{head[:-3]}.{signature}", "eyes.on.you"):
        assert added(wrong) == []


def patterns(text: str) -> list[tuple[str, int, int]]:
    """The three plain patterns, with their least lengths checked afterwards."""
    found = [("assign", *m.span()) for m in re.finditer(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.A) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def test_report_equals_plain_patterns(spark):
    # Texts made up for the test from pieces that nearly are, or are, secrets.
    pieces = ["token", "API_KEY", "apikey", "paſſword", "secret", ' = "', ":", "=", "  ", "'", "AKIA", "AKIA" + "Z9" * 6, "é", "𝔸", "0af3" * 8, "0af3" * 7, "abc", "\n", "Abc/123.", "-_x"]
    texts = [None, "", " ", *("".join(DRAW.choice(pieces) for _ in range(DRAW.randint(1, 60))) for _ in range(400)),
             "word " * 300_000 + "token=12345678", "M" * 70_000, "a1" * 50_000, lines(RSA)]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(None, "secret: abcdefgh", "own"), (0, None, "own")]
    got = secret_report(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert len(got) == len(rows)
    for row, (doc_id, text, _) in zip(got, rows):
        plain = patterns(text or "")
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in plain)
        counts = tuple(sum(k == kind for k, _, _ in plain) for kind in KINDS[:3])
        assert (row.doc_id, row.n_assign, row.n_access, row.n_hex, row.base_sha256) == (doc_id, *counts, hashlib.sha256(listed.encode()).hexdigest())
        assert [s for s in row.spans.split(",") if s.split(":")[0] in KINDS[:3]] == [s for s in listed.split(",") if s] or not listed
    assert got[len(texts) - 1].spans.startswith("private_key:0:")


def test_no_rows(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id string, text string")).collect() == []
