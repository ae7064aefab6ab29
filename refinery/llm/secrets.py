"""Secret scans: patterns for common credentials, and keys and tokens confirmed by decoding them.

Long base64 or hex runs are common in ordinary text. A run counts as a key only
if its decoded bytes parse as one: nested lengths that add up exactly, with the
fields that a private key has. A dotted token counts if its header decodes to
JSON that names a signature algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.sources.tables import read_table

# Patterns and the least length of the group that holds the value. ASCII letters only fold case.
PATTERNS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
KINDS = (*PATTERNS, "pem_key", "encoded_key", "signed_token")

_PEM = re.compile(r"-----BEGIN (?:[A-Z0-9]+ ){0,3}PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END (?:[A-Z0-9]+ ){0,3}PRIVATE KEY-----")
# Tried once per run of token characters, from the run's first eyJ on, so that long runs take linear time.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(?>[A-Za-z0-9_-]*?(?=eyJ))(eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*)")
_ENCODED = re.compile(r"[A-Za-z0-9+/_-]{44,}={0,2}")
_HEX_KEY = re.compile(r"(?:[0-9a-f]{2})+|(?:[0-9A-F]{2})+")


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of consecutive DER elements that fill ``data`` exactly, or None."""
    found, at = [], 0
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
        found.append((tag, data[at : at + size]))
        at += size
    return found


def is_private_key(data: bytes) -> bool:
    """Whether bytes are an OpenSSH, PKCS#1, PKCS#8 or SEC1 private key by their structure."""
    magic = b"openssh-key-v1\0"
    if data.startswith(magic):
        at = len(magic)
        for _ in range(3):  # cipher, key derivation, its options
            if at + 4 > len(data):
                return False
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 <= len(data) and 1 <= int.from_bytes(data[at : at + 4], "big") <= 64
    outer = _fields(data) if data[:1] == b"\x30" else None
    inner = _fields(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or len(inner) < 2 or inner[0][0] != 0x02 or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner]
    return tags[1:9] == [0x02] * 8 or tags[1] == 0x04 or (tags[1:3] == [0x30, 0x04] and (_fields(inner[1][1]) or [(0, b"")])[0][0] == 0x06)


def _unbase64(text: str) -> bytes:
    try:
        plain = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _signed(token: str) -> bool:
    try:
        header = json.loads(_unbase64(token.partition(".")[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of every finding, by start and kind."""
    found = [
        (kind, *m.span())
        for kind, (pattern, group, least) in PATTERNS.items()
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    if "PRIVATE KEY-----" in text:
        found += [("pem_key", *m.span()) for m in _PEM.finditer(text) if is_private_key(_unbase64(m[1]))]
    if "eyJ" in text:
        found += [("signed_token", *m.span(1)) for m in _TOKEN.finditer(text) if _signed(m[1])]
    for m in _ENCODED.finditer(text):
        run = m[0]
        if is_private_key(bytes.fromhex(run) if _HEX_KEY.fullmatch(run) else _unbase64(run)):
            found.append(("encoded_key", *m.span()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


_FINDINGS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The key of every row with ``secrets``, an array of (kind, start, end).

    A null or empty text has none; every row gives one row, repeated or not,
    and other columns are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), x)) for x in secret_spans(t or "")] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _FINDINGS)], names=[key, "secrets"])

    source = docs.select(docs[key], docs[text].alias("secrets"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(scan, f"`{key}` {kind}, secrets array<struct<kind:string,start:int,end:int>>")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings in every document, with counts per pattern and a digest of the pattern findings."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    text = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("secrets", lambda x: x["kind"].isin(*PATTERNS))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in PATTERNS), F.sha2(text(base), 256).alias("base_sha256"), text(F.col("secrets")).alias("spans"))
