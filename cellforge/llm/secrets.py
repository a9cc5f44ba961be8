"""Find credentials in texts, confirmed by structure where patterns alone would guess.

Three patterns report as they match: values assigned to a name such as
``password``, access key ids, and long hexadecimal strings. Other candidates
(long base64 or hex strings, armoured blocks) are decoded and parsed first, and
only reported if the bytes really are a private key, with all nested lengths
adding up, or if a dotted token's header and claims are JSON with an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellforge.llm.spans import SPANS, Span, digest, joined, masked
from cellforge.llm.texts import map_texts, read_table

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
LONG_HEX = re.compile(r"[0-9a-f]{16,}")

#: Inside JSON and source strings, line breaks and slashes are escaped, once for each string around them.
ARMOURED = re.compile(r"-----BEGIN [A-Z0-9 ]{1,40}-----((?:[A-Za-z0-9+/=\s]|\\++[nr/])++)-----END")
ESCAPE = re.compile(r"\\+[nr]?")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}={0,2}")
DOTTED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{10,})\.([A-Za-z0-9_-]{2,})\.[A-Za-z0-9_-]*")

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "signed")
PATTERN_KINDS = KINDS[:3]

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30


def decoded(text: str) -> bytes | None:
    """Bytes of a base64 string in either alphabet, with or without padding."""
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def tagged_values(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) items that fill ``data`` exactly under the DER length rules, else None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size = int.from_bytes(data[at:at + width], "big")
            at += width
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_key_sequence(data: bytes) -> bool:
    """A DER private key: RSA or DSA integers, an elliptic curve key, or either in a typed wrapper."""
    outer = tagged_values(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    items = tagged_values(outer[0][1]) or []
    tags = [tag for tag, _ in items]
    if not tags or tags[0] != INTEGER:
        return False
    if len(tags) >= 6 and set(tags) == {INTEGER}:
        return True
    if tags[1:2] == [OCTETS]:
        return items[0][1] == b"\x01" and len(items[1][1]) >= 16
    if tags[1:3] == [SEQUENCE, OCTETS]:
        algorithm = tagged_values(items[1][1])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID
    return False


def is_agent_key(data: bytes) -> bool:
    """The length-prefixed format of SSH key files: cipher, derivation, options, then one or more keys."""
    magic = b"openssh-key-v1\0"
    if not data.startswith(magic):
        return False
    at = len(magic)
    for _ in range(3):
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return at + 4 < len(data) and int.from_bytes(data[at:at + 4], "big") >= 1


def is_private_key(data: bytes | None) -> bool:
    return data is not None and (data[:1] == b"\x30" and is_key_sequence(data) or is_agent_key(data))


def is_signed_token(header: str, claims: str) -> bool:
    """Header and claims decode to JSON objects and the header names an algorithm."""
    try:
        head, body = (json.loads(decoded(part) or b"") for part in (header, claims))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def hex_bytes(text: str) -> bytes | None:
    try:
        return bytes.fromhex(text)
    except ValueError:
        return None


def pattern_spans(text: str) -> list[Span]:
    """Spans of the three plain patterns, by start."""
    found = [("assign", *match.span()) for match in ASSIGNED.finditer(text) if len(match[1]) >= 12]
    if "AKIA" in text:
        found += [("access", *match.span()) for match in ACCESS_KEY.finditer(text)]
    found += [("hex", *match.span()) for match in LONG_HEX.finditer(text)]
    return sorted(found, key=_order)


def confirmed_spans(text: str) -> list[Span]:
    """Spans whose decoded structure proves a private key or a signed token."""
    found = []
    if "-----BEGIN" in text:
        found += [("key", *match.span(1)) for match in ARMOURED.finditer(text) if is_private_key(decoded(ESCAPE.sub("", match[1])))]
    for match in ENCODED.finditer(text):
        if is_private_key(hex_bytes(match[0])) or is_private_key(decoded(match[0])):
            found.append(("key", *match.span()))
    if "ey" in text:  # base64 of an opening brace and quote, or brace and blank
        found += [("signed", *match.span()) for match in DOTTED.finditer(text) if is_signed_token(match[1], match[2])]
    return [span for i, span in enumerate(found) if span not in found[:i]]


def _order(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def secret_spans(text: str) -> list[Span]:
    """All spans of a text, by start and then kind."""
    return sorted(pattern_spans(text) + confirmed_spans(text), key=_order)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document: ``spans``, empty if it holds no secret. A null text counts as empty."""
    return map_texts(docs, lambda: lambda texts: {"spans": [
        [{"kind": kind, "start": start, "end": end} for kind, start, end in secret_spans(text)] for text in texts]},
        f"spans {SPANS}")


def mask_secrets(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per document: the columns ``keep``, and its text with each secret replaced by its kind in brackets.

    A null text becomes empty.
    """
    def mask(text: str) -> str:
        return masked(text, ((start, end, f"[{kind}]") for kind, start, end in secret_spans(text)))
    return map_texts(docs, lambda: lambda texts: {"text": [mask(text) for text in texts]}, "text string", keep)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document: counts and a digest of the pattern spans, and all spans as text."""
    def rows_of():
        def compute(texts: list[str]) -> dict[str, list]:
            columns: dict[str, list] = {f"n_{kind}": [] for kind in PATTERN_KINDS} | {"base_sha256": [], "spans": []}
            for text in texts:
                spans = secret_spans(text)
                base = [span for span in spans if span[0] in PATTERN_KINDS]
                for kind in PATTERN_KINDS:
                    columns[f"n_{kind}"].append(sum(span[0] == kind for span in base))
                columns["base_sha256"].append(digest(base))
                columns["spans"].append(joined(spans))
            return columns
        return compute

    return map_texts(read_table(spark, data_dir, "documents"), rows_of,
                     "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
