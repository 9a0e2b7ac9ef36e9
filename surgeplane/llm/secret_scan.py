"""Secrets in documents, with encoded keys confirmed by their structure.

Assignments, access keys and long hexadecimal strings are found by their form.
Private keys and signed tokens are encoded, so any long word could be one: a
candidate is decoded and only reported if what comes out is built like a key,
with all nested lengths fitting, or begins with a token header.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeplane.llm.tables import read_corpus

#: Kinds found by form, in the order in which spans with one start are listed.
FORMS = ("assign", "access", "hex")
#: Kinds found by structure; they come after the others.
STRUCTURES = ("private_key", "signed_token")
KINDS = FORMS + STRUCTURES

# Patterns begin with the first character of a secret and only then look at what stands
# before it, since Python finds a character much faster than it tests a condition everywhere.
_ASSIGN = re.compile(
    r"""[PSTApsta](?i:(?<=p)assword|(?<=p)asswd|(?<=s)ecret|(?<=t)oken|(?<=a)pi_?key)"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}+")
_HEX = re.compile(r"[0-9a-f](?<![0-9a-f].)[0-9a-f]{23,}+")
ASSIGNED_CHARS = 6

#: Base64 of a DER sequence or of an OpenSSH key, which may go on over several
#: lines; in quoted text their ends are written as \n.
_BASE64_KEY = re.compile(
    r"[Mb](?:(?<![A-Za-z0-9+/].)|(?<=\\n.))(?:(?<=M)[A-P]|(?<=b)3BlbnNzaC1rZXktdjEA)[A-Za-z0-9+/]{38,}+"
    r"(?:(?:\r|\\r)?(?:\n|\\n)[A-Za-z0-9+/]++)*+"
)
_LINE_END = re.compile(r"(?:\r|\\r)?(?:\n|\\n)")
#: The same in hexadecimal digits.
_HEX_KEY = re.compile(r"[36](?<![0-9A-Fa-f].)(?:(?<=3)0|(?<=6)[Ff]70656[Ee]7373682[Dd])[0-9A-Fa-f]{80,}+")
#: Base64 of an opening brace and a quote or white space, then parts after dots.
_TOKEN = re.compile(r"(e(?<![A-Za-z0-9_-].)[wy][A-Za-z0-9_-]++)(?:\.[A-Za-z0-9_-]*+){2}((?:\.[A-Za-z0-9_-]*+){2})?")

_INTEGER, _BITS, _OCTETS, _NAME, _SEQUENCE = 0x02, 0x03, 0x04, 0x06, 0x30
#: The object identifiers of password-based encryption begin with these bytes.
_PASSWORD_ENCRYPTION = bytes.fromhex("2A864886F70D0105")
_OPENSSH = b"openssh-key-v1\0"


def _element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the DER element at ``at``, or None if
    it does not fit before ``end``."""
    if at + 2 > end:
        return None
    length, start = data[at + 1], at + 2
    if length > 0x84 or length == 0x80:
        return None
    if length > 0x80:
        start += length - 0x80
        length = int.from_bytes(data[at + 2 : start], "big")
    return (data[at], start, start + length) if start + length <= end else None


def _elements(data: bytes, at: int, end: int) -> list[tuple[int, int, int]]:
    """The elements that fill ``data[at:end]`` exactly, or none."""
    found = []
    while at < end:
        element = _element(data, at, end)
        if element is None:
            return []
        found.append(element)
        at = element[2]
    return found


def _der_key_bytes(data: bytes) -> int:
    """Length of the DER private key that ``data`` begins with, or 0."""
    outer = _element(data, 0, len(data))
    if outer is None or outer[0] != _SEQUENCE:
        return 0
    parts = _elements(data, *outer[1:])
    tags = [tag for tag, _, _ in parts]
    version = data[parts[0][1] : parts[0][2]] if tags[:1] == [_INTEGER] else b""

    def algorithm(part: tuple[int, int, int]) -> bytes:
        inner = _elements(data, *part[1:])
        return data[inner[0][1] : inner[0][2]] if inner and inner[0][0] == _NAME else b""

    is_key = (
        # RSA and DSA keys are plain rows of numbers.
        (version == b"\0" and tags in ([_INTEGER] * 9, [_INTEGER] * 6))
        # Elliptic curves: the number, then the curve and the public point.
        or (version == b"\1" and tags[1:2] == [_OCTETS] and set(tags[2:]) <= {0xA0, 0xA1})
        # A key of any kind, after the name of its algorithm.
        or (version in (b"\0", b"\1") and tags[1:3] == [_SEQUENCE, _OCTETS] and bool(algorithm(parts[1])))
        or (tags == [_SEQUENCE, _OCTETS] and algorithm(parts[0]).startswith(_PASSWORD_ENCRYPTION))
    )
    return outer[2] if is_key else 0


def _openssh_key_bytes(data: bytes) -> int:
    """Length of the OpenSSH private key that ``data`` begins with, or 0."""

    def after(at: int) -> int:
        """Where the string at ``at`` ends; its length comes first."""
        return at + 4 + int.from_bytes(data[at : at + 4], "big")

    at = after(after(after(len(_OPENSSH))))  # cipher, key derivation and its options
    keys = int.from_bytes(data[at : at + 4], "big")
    if not 0 < keys <= len(data) // 4:
        return 0
    at += 4
    for _ in range(keys + 1):  # the public keys, then the private part
        at = after(at)
    return at if at <= len(data) else 0


def key_bytes(data: bytes) -> int:
    """Length of the private key that ``data`` begins with, or 0."""
    return _openssh_key_bytes(data) if data.startswith(_OPENSSH) else _der_key_bytes(data)


def _base64_keys(text: str) -> Iterator[tuple[int, int]]:
    for match in _BASE64_KEY.finditer(text):
        lines, at = [], match.start()
        for end in _LINE_END.finditer(text, match.start(), match.end()):
            lines.append((at, end.start()))
            at = end.end()
        lines.append((at, match.end()))
        encoded = "".join(text[a:b] for a, b in lines)
        # What follows the key may look like more of it, so cut to whole groups.
        size = key_bytes(base64.b64decode(encoded[: len(encoded) - (len(encoded) % 4 == 1)] + "=="))
        left = -(-size * 4 // 3)
        if not left:
            continue
        for a, b in lines:
            if left <= b - a:
                end = a + left
                for _ in range(-size % 3):  # padding
                    end += text[end : end + 1] == "="
                yield match.start(), end
                break
            left -= b - a


def _hex_keys(text: str) -> Iterator[tuple[int, int]]:
    for match in _HEX_KEY.finditer(text):
        digits = match[0]
        size = key_bytes(binascii.unhexlify(digits[: len(digits) // 2 * 2]))
        if size:
            yield match.start(), match.start() + 2 * size


def _signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    for match in _TOKEN.finditer(text):
        try:
            header = json.loads(base64.urlsafe_b64decode(match[1] + "=="))
        except (ValueError, RecursionError):
            continue
        if isinstance(header, dict) and isinstance(header.get("alg"), str):
            # Encrypted tokens have five parts, signed ones three.
            is_encrypted = "enc" in header and match[2] is not None
            yield match.start(), match.end() if is_encrypted or match[2] is None else match.start(2)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of every secret."""
    text = text or ""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= ASSIGNED_CHARS]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [("private_key", *span) for span in [*_base64_keys(text), *_hex_keys(text)]]
    found += [("signed_token", *span) for span in _signed_tokens(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


_SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def with_secrets(docs: DataFrame) -> DataFrame:
    """Adds ``secrets`` to every document: kind, start and end of each secret in
    ``text``, by start.

    Spans of one kind do not overlap, except that a key may be found in both
    encodings; those of different kinds may, as where a token is assigned.  Null,
    empty and clean texts have an empty list; repeated rows have equal ones.  An
    existing column ``secrets`` is replaced.
    """

    @F.arrow_udf(_SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        rows = ([{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t.as_py())] for t in texts)
        return pa.array(rows, _SPANS_ARROW)

    return docs.withColumn("secrets", scan.asNondeterministic()("text"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: secrets by kind, a digest of those found by form, and all
    spans."""
    found = with_secrets(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))
    by_form = F.filter("secrets", lambda s: s["kind"].isin(*FORMS))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(span_list(by_form), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))
