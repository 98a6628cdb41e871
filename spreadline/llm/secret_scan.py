"""Find credentials in texts, and confirm encoded keys by their inner structure.

Three plain patterns report assignments, access-key ids and long hex strings.
Private keys and signed tokens look like any other base64 or hex, so these are
decoded first, and reported only if what comes out is built like a key or a
token: nested lengths that add up, the right parts in the right order, or a
header that names a signing algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which spans with one start are listed.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

# How the encodings below begin: a DER sequence (30 hex, M in base64), an OpenSSH key, a PEM header.
_BASE64_START = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-P][A-Za-z0-9+/]{14}|b3BlbnNzaC1r|LS0tLS1CRUdJ)")
_BASE64_BODY = re.compile(r"[A-Za-z0-9+/]+(?:(?:\r?\n|\\n)[A-Za-z0-9+/]+)*")
_LINE_END = re.compile(r"\r?\n|\\n")
_HEX_START = re.compile(r"(?<![0-9A-Fa-f])(?:30[0-9A-Fa-f]{22}|6[Ff]70656[Ee]7373682[Dd]6[Bb]6579)")
_HEX_BODY = re.compile(r"(?:[0-9A-Fa-f]{2})+")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[wy][A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")

_OPENSSH = b"openssh-key-v1\0"
_INTEGER, _OCTETS, _NAME, _SEQUENCE = 0x02, 0x04, 0x06, 0x30
#: Object identifiers of password-based encryption: PKCS #5 and PKCS #12.
_ENCRYPTION = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c"))


def _der_item(data: bytes, at: int) -> tuple[int, int, int] | None:
    """(tag, start, end) of the contents of the DER item at a position; None if its length makes no sense."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size > 0x80:
        width = size & 0x7F
        size, start = int.from_bytes(data[start:start + width], "big"), start + width
        if width > 8 or size < 0x80:
            return None
    return (tag, start, start + size) if size != 0x80 else None


def _der_items(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """The items that fill a range exactly; None if they don't."""
    items = []
    while start < end:
        item = _der_item(data, start)
        if item is None or item[2] > end:
            return None
        items.append(item)
        start = item[2]
    return items


def _der_key_end(data: bytes) -> int | None:
    """Length of the private key that the data begin with: PKCS #1, DSA, SEC 1, PKCS #8 plain or encrypted."""
    outer = _der_item(data, 0)
    if outer is None or outer[0] != _SEQUENCE or outer[2] > len(data):
        return None
    items = _der_items(data, outer[1], outer[2])
    if not items:
        return None
    tags = [tag for tag, _, _ in items]
    version = data[items[0][1]:items[0][2]] if tags[0] == _INTEGER else None
    if version in (b"\0", b"\1") and tags[1:3] == [_SEQUENCE, _OCTETS]:
        named = _der_items(data, *items[1][1:])
        is_key = bool(named) and named[0][0] == _NAME
    elif tags == [_SEQUENCE, _OCTETS]:
        named = _der_items(data, *items[0][1:])
        is_key = bool(named) and named[0][0] == _NAME and data[named[0][1]:named[0][2]].startswith(_ENCRYPTION)
    elif version == b"\1" and tags[1:2] == [_OCTETS]:
        is_key = items[1][2] - items[1][1] >= 20 and all(tag in (0xA0, 0xA1) for tag in tags[2:])
    else:
        is_key = version == b"\0" and tags in ([_INTEGER] * 9, [_INTEGER] * 6)
    return outer[2] if is_key else None


def _openssh_key_end(data: bytes) -> int | None:
    """Length of the OpenSSH private key that the data begin with: length-prefixed fields around a count of one key."""
    at = len(_OPENSSH)
    for field in ("cipher", "derivation", "options", "count", "public key", "private part"):
        size = int.from_bytes(data[at:at + 4], "big")
        at += 4
        if field == "count":
            if size != 1:
                return None
        else:
            at += size
        if at > len(data):
            return None
    return at


def _key_end(data: bytes) -> int | None:
    """How many bytes the private key takes that the data begin with; None if they hold none."""
    if data.startswith(_OPENSSH):
        return _openssh_key_end(data)
    if data.startswith(b"-----BEGIN "):  # a key file that was encoded once more
        return len(data) if next(_private_keys(data.decode("latin-1")), None) else None
    return _der_key_end(data)


def _der_size(head: bytes) -> int | None:
    """Size of the DER encoding that begins so; None if a private key can't begin so."""
    outer = _der_item(head, 0)
    if outer is None or outer[0] != _SEQUENCE:
        return None
    inner = _der_item(head, outer[1])
    if inner is None or head[outer[1]:outer[1] + 3] not in (b"\2\1\0", b"\2\1\1") and (inner[0] != _SEQUENCE or head[inner[1]] != _NAME):
        return None
    return outer[2]


def _base64_key(text: str, start: int) -> int | None:
    """Where the private key ends that is written in base64 from ``start``, in one line or several."""
    limit = len(text)
    if text[start] == "M":
        size = _der_size(base64.b64decode(text[start:start + 16]))
        if size is None:
            return None
        limit = start + 2 * size + 4  # room for line ends
    end = _BASE64_BODY.match(text, start, limit).end()
    digits = _LINE_END.sub("", text[start:end])
    if len(digits) % 4 == 1:
        digits = digits[:-1]
    taken = _key_end(base64.b64decode(digits + "=" * (-len(digits) % 4)))
    if taken is None:
        return None
    stop = start - (-taken * 4 // 3)
    for line_end in _LINE_END.finditer(text, start, end):
        if line_end.start() < stop:
            stop += len(line_end[0])
    return stop + len(re.match("={0,2}", text[stop:stop + 2])[0])


def _hex_key(text: str, start: int) -> int | None:
    """Where the private key ends that is written in hex from ``start``."""
    limit = len(text)
    if text[start] == "3":
        size = _der_size(bytes.fromhex(text[start:start + 24]))
        if size is None:
            return None
        limit = start + 2 * size
    taken = _key_end(bytes.fromhex(_HEX_BODY.match(text, start, limit)[0]))
    return None if taken is None else start + 2 * taken


def _private_keys(text: str) -> Iterator[tuple[int, int]]:
    """Spans of encoded private keys."""
    for starts, end_of in ((_BASE64_START, _base64_key), (_HEX_START, _hex_key)):
        done = 0
        for match in starts.finditer(text):
            if match.start() >= done:
                end = end_of(text, match.start())
                if end is not None:
                    done = end
                    yield match.start(), end


def _url_decoded(part: str) -> bytes:
    return base64.urlsafe_b64decode(part + "=" * (-len(part) % 4))


def _is_signed_token(header: str, claims: str, signature: str) -> bool:
    """Whether the header is an object that names an algorithm, the claims are an object, and the signature decodes."""
    try:
        head, body = json.loads(_url_decoded(header)), json.loads(_url_decoded(claims))
        return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict) and len(_url_decoded(signature)) > 0
    except (binascii.Error, ValueError, RecursionError):
        return False


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in a text, by start and then by kind as in KINDS."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found += [(start, 3, end) for start, end in _private_keys(text)]
    found += [(m.start(), 4, m.end()) for m in _TOKEN.finditer(text) if _is_signed_token(*m.groups())]
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[dict(zip(("start", "end", "kind"), span)) for span in secret_spans(text.as_py() or "")] for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, _SPANS)], ["id", "spans"])


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The secrets of every text, as (id, spans).

    ``spans`` lists start, end and kind, in characters, the end excluded:

    - ``assign``: a word such as *password* or *token* that is given a value of 8 or more characters
    - ``access``: an access-key id of 16 or more characters
    - ``hex``: 32 or more lower-case hex digits
    - ``private_key``: a private key in base64 or hex, once decoded and parsed to its end
    - ``signed_token``: three base64 parts whose header names a signing algorithm

    Spans of different kinds may overlap. Null and empty texts have none.
    Repeated rows and null ids are kept as they are; other columns are ignored.
    """
    schema = f"id {documents.schema[id_column].dataType.simpleString()}, spans array<struct<start: bigint, end: bigint, kind: string>>"
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_scan, schema).withColumnRenamed("id", id_column)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_report(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per text: how many spans each pattern found, a digest of these spans, and all spans as text.

    The digest (``base_sha256``) changes when the patterns' findings do, and not
    when more encodings are recognised.
    """
    by_pattern = F.filter("spans", lambda s: s.kind.isin(*PATTERN_KINDS))
    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return find_secrets(documents, id_column, text_column).select(
        id_column, *counts, F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
