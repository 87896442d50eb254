"""Secrets in texts: pattern candidates, confirmed by what they decode to.

Assignments to password-like names, access key ids and long hexadecimal runs
are reported as they match. Longer encoded strings are only reported if
their structure proves them: base64 or hexadecimal that decodes to a DER key,
an armoured key whose body does, or a signed token whose header names an
algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Group 2 is the value assigned.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A token starts where no character of one stands before, so a long run is read once.
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+")
#: Armoured keys can have header lines, and their line breaks can be written as \n. Group 2 has the headers, group 3 the body.
ARMOUR = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----((?:(?:\s|\\+[nr])*+[A-Za-z][A-Za-z0-9-]*+:[^\r\n\\]*+)*+)((?:[A-Za-z0-9+/=\s]|\\+[nr/])++)-----END \1-----")
BASE64_KEY = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{39,}={0,2}")
#: A DER sequence starts with byte 0x30.
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{38,}")
KINDS = ("assign", "access", "hex", "signed_token", "private_key", "encoded_key")
#: Algorithms that encrypt a private key by a password: PKCS #5 and PKCS #12.
BY_PASSWORD = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
OPENSSH = b"openssh-key-v1\0"
SEQUENCE, INTEGER, BIT_STRING, OCTET_STRING, OBJECT_ID = 0x30, 0x02, 0x03, 0x04, 0x06


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER elements that fill ``data`` exactly; None if their lengths don't fit."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size, at = int.from_bytes(data[at:at + wide], "big"), at + wide
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


def is_key(data: bytes) -> bool:
    """Whether ``data`` is one DER sequence laid out as a key.

    Accepted are version and integers (RSA, DSA), version and octets (elliptic
    curve), version, algorithm and octets (wrapped private key), password-based
    algorithm and octets (encrypted private key), and algorithm and bits (public key).
    """
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    inner = _elements(outer[0][1]) or []
    tags = [tag for tag, _ in inner]

    def algorithm(i: int) -> bool:
        return (_elements(inner[i][1]) or [(0, b"")])[0][0] == OBJECT_ID

    if tags[:1] == [INTEGER] and len(inner[0][1]) == 1:
        return (len(tags) >= 6 and set(tags) == {INTEGER} or tags[1:2] == [OCTET_STRING] and len(inner[1][1]) >= 16
                or tags[1:3] == [SEQUENCE, OCTET_STRING] and algorithm(1))
    if tags == [SEQUENCE, OCTET_STRING]:
        return algorithm(0) and _elements(inner[0][1])[0][1].startswith(BY_PASSWORD)
    return tags == [SEQUENCE, BIT_STRING] and algorithm(0)


def is_openssh_key(data: bytes) -> bool:
    """Whether ``data`` is an OpenSSH private key: cipher, key derivation and its options, a count, as many public keys, and the private part."""
    if not data.startswith(OPENSSH):
        return False
    at, left = len(OPENSSH), 3
    while left and at + 4 <= len(data):
        at, left = at + 4 + int.from_bytes(data[at:at + 4], "big"), left - 1
    left = int.from_bytes(data[at:at + 4], "big") + 1
    at += 4
    while left and at + 4 <= len(data):
        at, left = at + 4 + int.from_bytes(data[at:at + 4], "big"), left - 1
    return not left and at == len(data)


def _decode(text: str) -> bytes:
    """Bytes of base64 text, with or without padding; empty if it isn't any."""
    text = "".join(text.split()).rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_" if re.search("[-_]", text) else None, validate=True)
    except binascii.Error:
        return b""


def is_armoured_key(block: re.Match) -> bool:
    """Whether the body of an armoured block is a key, or whole cipher blocks if its headers say that it is encrypted."""
    data = _decode(re.sub(r"\\+[nr]|\\", "", block[3]))
    if "ENCRYPTED" in block[2] and "DEK-Info:" in block[2]:
        return len(data) >= 16 and len(data) % 8 == 0
    return is_key(data) or is_openssh_key(data)


def is_encoded_key(data: bytes) -> bool:
    """Whether decoded ``data`` is a key or a text with an armoured one."""
    return is_key(data) or is_openssh_key(data) or b"PRIVATE KEY-----" in data and any(map(is_armoured_key, ARMOUR.finditer(data.decode("latin-1"))))


def is_signed_token(text: str) -> bool:
    """Whether a three-part token has a JSON header that names its algorithm, and a JSON body."""
    try:
        header, body = (json.loads(_decode(part)) for part in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(body, dict)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of all secrets in ``text`` by start, then kind; code points, end exclusive.

    Matches of one kind don't overlap; those of different kinds can.
    """
    spans = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    spans += [(*m.span(), "signed_token") for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    spans += [(*m.span(), "private_key") for m in ARMOUR.finditer(text) if is_armoured_key(m)]
    spans += [(*m.span(), "encoded_key") for m in BASE64_KEY.finditer(text) if is_encoded_key(_decode(m[0]))]
    spans += [(*m.span(), "encoded_key") for m in HEX_KEY.finditer(text) if len(m[0]) % 2 == 0 and is_key(bytes.fromhex(m[0]))]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs(doc_id, text)``: doc_id and ``spans``, an array of (start, end, kind).

    A null or empty text has no spans, repeated rows are scanned as they
    come, and extra columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def run(batches):
        for batch in batches:
            found = [[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, span)], ["doc_id", "spans"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, spans array<struct<start: bigint, end: bigint, kind: string>>")
