"""Secrets in texts: patterns, and encoded keys and tokens confirmed by their structure.

A run of base64 or hex letters is only reported as a key or token after it has
been decoded and what it holds has been parsed: nested lengths of a key's DER
encoding, the length-prefixed fields of an SSH key, or the header of a signed token.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame


class Span(NamedTuple):
    start: int
    order: int
    end: int
    kind: str


#: Kinds found by pattern, in the order in which they are listed.
BASE_KINDS = ("assign", "access", "hex")
#: Kinds confirmed by structure. Public keys are reported, but they are no secrets and aren't masked.
CONFIRMED_KINDS = ("der_key", "ssh_key", "signed_token", "public_key")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# A match that is too short can't hide a longer one here, so the least length can stand in the pattern.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# An equals sign inside a run parts a name from its value.
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
#: Key files break base64 into lines between these marks, after header lines if they are encrypted. In JSON and in
#: settings the breaks are escaped.
_BREAK = r"(?:\s|\\+[nrt])"
ARMOURED = re.compile(
    rf"-----BEGIN [A-Z ]*KEY-----(?P<headers>(?:{_BREAK}*[A-Z][A-Za-z-]*: [\w,. -]*{_BREAK})*)(?P<body>[A-Za-z0-9+/=\s\\]+)-----END [A-Z ]*KEY-----"
)
BREAKS = re.compile(r"\\+[nrt]|\s+")
#: The header that names an encrypted key's cipher and its starting value.
CIPHER = re.compile(r"DEK-Info: [\w-]+,(?:[0-9A-Fa-f]{2}){8,}")
# Starting only at the front of a run keeps the search linear in the length of the text.
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")

#: Key types that may stand first in an SSH key.
SSH_TYPES = (b"ssh-rsa", b"ssh-dss", b"ssh-ed25519", b"ecdsa-sha2-nistp256", b"ecdsa-sha2-nistp384", b"ecdsa-sha2-nistp521")
#: DER tags.
INTEGER, BIT_STRING, OCTET_STRING, OBJECT_ID, SEQUENCE = 0x02, 0x03, 0x04, 0x06, 0x30


def decoded(text: str) -> Iterator[bytes]:
    """What the text stands for in hex and in either alphabet of base64."""
    text = BREAKS.sub("", text)
    if len(text) % 2 == 0 and re.fullmatch(r"[0-9a-fA-F]+", text):
        yield bytes.fromhex(text)
    body = text.rstrip("=").replace("-", "+").replace("_", "/")
    if "=" not in body and len(body) % 4 != 1:
        try:
            yield base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
        except binascii.Error:
            pass


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the items that fill ``data`` exactly, or None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def der_key_kind(data: bytes) -> str | None:
    """Whether the bytes are one DER sequence laid out as a private or a public key."""
    whole = der_items(data) if data[:1] == bytes([SEQUENCE]) else None
    parts = der_items(whole[0][1]) if whole and len(whole) == 1 else None
    if not parts:
        return None
    tags = [tag for tag, _ in parts]
    algorithm = lambda part: part[0] == SEQUENCE and (der_items(part[1]) or [(0, b"")])[0][0] == OBJECT_ID
    if tags == [SEQUENCE, BIT_STRING] and algorithm(parts[0]):
        return "public_key"
    private = (
        len(tags) >= 6 and set(tags) == {INTEGER}  # RSA or DSA numbers
        or tags[:2] == [INTEGER, OCTET_STRING] and parts[0][1] == b"\x01"  # elliptic curve
        or tags[:3] == [INTEGER, SEQUENCE, OCTET_STRING] and algorithm(parts[1])  # any private key
        or tags == [SEQUENCE, OCTET_STRING] and algorithm(parts[0])  # an encrypted one
    )
    return "der_key" if private else None


def ssh_key_kind(data: bytes) -> str | None:
    """Whether the bytes are a private SSH key file, or a public key: its type and numbers, each after its length."""
    if data.startswith(b"openssh-key-v1\0"):
        return "ssh_key"
    fields, at = [], 0
    while at + 4 <= len(data):
        size = int.from_bytes(data[at : at + 4], "big")
        fields.append(data[at + 4 : at + 4 + size])
        at += 4 + size
    return "public_key" if at == len(data) and len(fields) >= 2 and fields[0] in SSH_TYPES else None


def key_kind(data: bytes) -> str | None:
    """The kind of key that the bytes are, or that a key file in them holds."""
    if kind := der_key_kind(data) or ssh_key_kind(data):
        return kind
    if b"-----BEGIN " in data:
        kinds = [file_kind(m) for m in ARMOURED.finditer(data.decode("latin-1"))]
        return min(filter(None, kinds), key=CONFIRMED_KINDS.index, default=None)
    return None


def file_kind(armoured: re.Match) -> str | None:
    """The kind of key that a key file holds. Of one that is encrypted as a whole only the length of its blocks can be checked."""
    for data in decoded(armoured["body"]):
        if CIPHER.search(armoured["headers"]) and len(data) % 8 == 0:
            return "der_key"
        if kind := der_key_kind(data) or ssh_key_kind(data):
            return kind
    return None


def is_signed_token(text: str) -> bool:
    """Whether the part before the first dot is a JSON header that names a signing algorithm."""
    for header in decoded(text.partition(".")[0]):
        try:
            found = json.loads(header)
        except (ValueError, RecursionError):
            continue
        if isinstance(found, dict) and isinstance(found.get("alg"), str):
            return True
    return False


def base_spans(text: str) -> list[Span]:
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [Span(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Span(m.start(), 1, m.end(), "access") for m in ACCESS.finditer(text)]
    found += [Span(m.start(), 2, m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found)


def confirmed_spans(text: str) -> list[Span]:
    found = lambda m, kind: Span(m.start(), len(BASE_KINDS) + CONFIRMED_KINDS.index(kind), m.end(), kind)
    files = [found(m, kind) for m in ARMOURED.finditer(text) if (kind := file_kind(m))]
    spans, at = list(files), 0
    for m in ENCODED.finditer(text):
        while at < len(files) and files[at].end <= m.start():
            at += 1
        if at < len(files) and files[at].start < m.end():
            continue  # a line of a key file that is already reported whole
        if kind := next(filter(None, map(key_kind, decoded(m[0]))), None):
            spans.append(found(m, kind))
    return spans + [found(m, "signed_token") for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in the whole ``text`` of every document.

    Returns one row for each row of ``docs``: doc_id; n_assign, n_access and
    n_hex, the number of spans by pattern; base_sha256, the hash of those spans;
    spans, all spans as kind:start:end, ordered by start and then kind, joined by
    commas; and n_confirmed, the number of spans found by structure. Positions count code points and ends are
    exclusive. A null text has no spans.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for value in b.column(1):
                text = value.as_py() or ""
                base, more = base_spans(text), confirmed_spans(text)
                counts = [sum(s.kind == kind for s in base) for kind in BASE_KINDS]
                rows.append((*counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(sorted(base + more)), len(more)))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, columns, kinds)], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_confirmed"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_confirmed long")


def redact(text: str, mask: str = "[secret]") -> str:
    """The text with each span that holds a secret replaced by ``mask``; overlapping spans are one."""
    parts, at = [], 0
    for span in sorted(base_spans(text) + [s for s in confirmed_spans(text) if s.kind != "public_key"]):
        if span.start >= at:
            parts += [text[at : span.start], mask]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The same rows and columns with secrets masked in ``text``. Null texts stay null."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            clean = [None if t is None else redact(t) for t in b.column(place).to_pylist()]
            yield b.set_column(place, b.schema.field(place), pa.array(clean, b.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)
