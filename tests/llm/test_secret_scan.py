"""Every key, token and password here is made up for the test."""

import base64
import hashlib
import json
import re
import struct

import pytest

from surgeplane.llm import secret_scan
from surgeplane.llm.secret_scan import document_secrets, find_secrets, with_secrets


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else bytes([0x82]) + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def number(size):
    return der(2, b"\x11" * size)


NAME = der(0x30, der(6, b"\x2b\x65\x70"))
KEYS = {
    "rsa": der(0x30, der(2, b"\0"), *[number(n) for n in (128, 3, 128, 64, 64, 64, 64, 64)]),
    "curve": der(0x30, der(2, b"\1"), der(4, b"\x22" * 32), der(0xA0, der(6, b"\x2a\x86\x48"))),
    "named": der(0x30, der(2, b"\0"), NAME, der(4, b"\x33" * 34)),
    "encrypted": der(0x30, der(0x30, der(6, bytes.fromhex("2A864886F70D01050D"))), der(4, b"\x44" * 200)),
    "openssh": b"openssh-key-v1\0" + b"".join(
        struct.pack(">I", len(p)) + p for p in (b"none", b"none", b"")) + struct.pack(">I", 1) + b"".join(
        struct.pack(">I", len(p)) + p for p in (b"public" * 8, b"private" * 20)),
}
#: A public key, a certificate-like nesting, a key whose inner length is wrong, and noise.
OTHERS = [
    der(0x30, NAME, der(3, b"\0" * 270)), der(0x30, der(0x30, NAME, NAME), NAME, der(3, b"\0" * 64)),
    KEYS["rsa"].replace(b"\x02\x40", b"\x02\x41", 1), b"\x30\x82\x01\x00" + b"x" * 400, b"openssh-key-v1\0" + b"\xff" * 99,
]


@pytest.mark.parametrize("name", KEYS)
def test_encoded_keys_are_confirmed_and_end_where_their_lengths_say(name):
    encoded = base64.b64encode(KEYS[name]).decode()
    lines = re.findall(".{1,64}", encoded)
    for end in ("\n", "\r\n", "\\n"):
        block = end.join(lines)
        text = f"Key:{end}{block}{end}And more text"
        assert ("private_key", 4 + len(end), 4 + len(end) + len(block)) in find_secrets(text)
    assert ("private_key", 3, 3 + len(encoded)) in find_secrets(f"is {encoded}abcd")
    assert ("private_key", 1, 1 + 2 * len(KEYS[name])) in find_secrets(f"é{KEYS[name].hex().upper()}00ff")


def test_other_encoded_data_is_not_reported():
    for data in OTHERS:
        for text in (base64.b64encode(data).decode(), data.hex().upper()):
            assert "private_key" not in {kind for kind, _, _ in find_secrets(text)}
    assert not find_secrets("M" + "A" * 100_000) and not find_secrets("eyeyey." * 20_000)


def test_tokens_need_a_header_that_names_an_algorithm():
    def part(value):
        return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")

    signed = f"{part({'alg': 'HS256', 'typ': 'JWT'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"
    assert find_secrets(f"Sent {signed}, later") == [("signed_token", 5, 5 + len(signed))]
    assert find_secrets(f"{signed}.x.y") == [("signed_token", 0, len(signed))]
    sealed = f"{part({'alg': 'dir', 'enc': 'A128GCM'})}..aXY.dGV4dA.dGFn"
    assert find_secrets(sealed) == [("signed_token", 0, len(sealed))]
    assert not find_secrets(f"{part({'typ': 'JWT'})}.{part({})}.x") and not find_secrets(f"{part(['alg'])}.a.b") and not find_secrets("eyes.on.you")


def by_form(text):
    """The spans found by form, with plain patterns that are filtered afterwards."""
    word = "password passwd secret token apikey api_key".split()
    plain = {
        "assign": rf"(?:{'|'.join(''.join(f'[{c}{c.upper()}]' if c != '_' else c for c in w) for w in word)})"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)",
    }
    least = {"assign": 6, "access": 20, "hex": 24}
    return sorted((m.start(), i, m.end(), k) for i, k in enumerate(plain) for m in re.finditer(plain[k], text) if len(m[1]) >= least[k])


def test_forms_equal_plain_patterns():
    pieces = [
        "secret=token", " = abcdef", "Api_Key: 'x1/+=-_.y", "passwd", "=", '"', " ", "\n", "AKIA", "ABCDEFGH12345678", "0a1b2c3d4e5f", "ff", "G",
        "toKen=abcdefg", "paſſword=abcdefg", "é\U0001f600", "TOKEN:", "abc", "apikey  =  12345", "6",
    ]
    import random

    draw = random.Random(13)
    for _ in range(3_000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 12)))
        assert [(a, b, k) for k, a, b in find_secrets(text)] == [(a, b, k) for a, _, b, k in by_form(text)]


@pytest.mark.parametrize("before, starts", [
    ("", True), (" ", True), ("\n", True), ("é", True), ("\\n", True), ("n", False), ("A", False), ("7", False),
])
def test_encoded_secrets_start_where_no_other_word_goes_on(before, starts):
    header = base64.urlsafe_b64encode(b'{"alg": "HS256"}').decode().rstrip("=")
    secrets = [base64.b64encode(KEYS[name]).decode() for name in ("named", "openssh")]
    for text in secrets:
        assert [s[1] for s in find_secrets(before + text) if s[0] == "private_key"] == [len(before)] * starts
    token = find_secrets(f"{before}{header}.e30.c2ln")
    assert [s[1] for s in token] == [len(before)] * (starts and before != "\\n")


def test_patterns_let_the_search_skip_to_a_first_character():
    for pattern in (secret_scan._ASSIGN, secret_scan._HEX, secret_scan._BASE64_KEY, secret_scan._HEX_KEY, secret_scan._TOKEN):
        assert re.match(r"\(?[\[a-z]", pattern.pattern), pattern.pattern


def test_odd_rows(documents, odd_rows):
    docs = documents([*odd_rows, (11, "Password: hunter22"), (11, "Password: hunter22")])
    out = with_secrets(docs)
    assert out.columns == [*docs.columns, "secrets"]
    rows = {r.doc_id: [tuple(s) for s in r.secrets] for r in out.collect()}
    assert rows.pop(11) == [("assign", 0, 18)] and not any(rows.values()) and out.count() == len(odd_rows) + 2
    assert with_secrets(documents([])).isEmpty()


def test_the_report_digests_what_was_found_by_form(spark, documents, tmp_path):
    key = base64.b64encode(KEYS["named"]).decode()
    text = f"token = {'0a' * 12} AKIA{'X' * 16} {key}"
    documents([(1, text), (2, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    first, second = document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    spans = "assign:0:32,hex:8:32,access:33:53"
    assert tuple(first) == (1, 1, 1, 1, 1, 0, hashlib.sha256(spans.encode()).hexdigest(), f"{spans},private_key:54:{54 + len(key)}")
    assert tuple(second) == (2, 0, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
