"""Secret scans: pattern spans against the plain patterns, structure against built encodings.

Every key and token here is made up for the tests.
"""

from __future__ import annotations

import base64
import json
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cellforge.llm.secrets import find_secrets, mask_secrets, pattern_spans, secret_report, secret_spans

RNG = random.Random(5)


def item(tag, content):
    size = len(content)
    head = bytes([size]) if size < 128 else bytes([0x82]) + size.to_bytes(2, "big")
    return bytes([tag]) + head + content


def number(size):
    return item(0x02, b"\x01" + RNG.randbytes(size))


RSA_KEY = item(0x30, item(0x02, b"\0") + b"".join(number(n) for n in (128, 3, 128, 64, 64, 64, 64, 64)))
WRAPPED_KEY = item(0x30, item(0x02, b"\0") + item(0x30, item(0x06, b"\x2a\x86\x48") + b"\x05\0") + item(0x04, RSA_KEY))
CURVE_KEY = item(0x30, item(0x02, b"\x01") + item(0x04, RNG.randbytes(32)))
PUBLIC_KEY = item(0x30, item(0x30, item(0x06, b"\x2a\x86\x48") + b"\x05\0") + item(0x03, RNG.randbytes(140)))


def b64(data):
    return base64.b64encode(data).decode()


def url64(value):
    return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")


TOKEN = f"{url64({'alg': 'HS256', 'typ': 'JWT'})}.{url64({'sub': 'someone'})}.c2lnbmF0dXJl"


def kinds(text):
    return [kind for kind, _, _ in secret_spans(text)]


def test_encoded_private_keys_are_confirmed():
    for key in (RSA_KEY, WRAPPED_KEY, CURVE_KEY):
        text = f"see {b64(key)} here"
        assert ("key", 4, len(text) - 5) in secret_spans(text)
        assert "key" in kinds(key.hex())
    block = re.sub("(.{64})", r"\1\n", b64(RSA_KEY))
    assert "key" in kinds(f"-----BEGIN RSA PRIVATE KEY-----\n{block}\n-----END RSA PRIVATE KEY-----")


def test_keys_inside_strings_are_found(documents):
    lines = re.sub("(.{64})", r"\1\n", b64(WRAPPED_KEY))
    for line_break in ("\n", "\r\n"):
        block = f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----\n".replace("\n", line_break)
        once = json.dumps({"type": "service_account", "private_key": block})
        for text in (once, once.replace("/", "\\/"), json.dumps({"file": once})):
            assert kinds(text).count("key") == 1
            masked = mask_secrets(documents([(1, text)])).first().text
            assert "-----BEGIN PRIVATE KEY-----[key]-----END PRIVATE KEY-----" in masked


def test_similar_bytes_are_not_reported():
    assert "key" not in kinds(b64(PUBLIC_KEY))
    assert "key" not in kinds(b64(RSA_KEY[:-20]))
    assert "key" not in kinds(b64(RNG.randbytes(300)))


def test_signed_tokens_need_a_real_header():
    assert secret_spans(f"({TOKEN})") == [("signed", 1, 1 + len(TOKEN))]
    assert kinds(f"{url64({'typ': 'JWT'})}.{url64({})}.abc") == []
    assert kinds("www.something-longer.example.org and keyword.methods.run") == []


def plain(text):
    found = []
    assigned = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for kind, pattern, flags, group, least in (("assign", assigned, re.I | re.A, 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 0, 18),
                                               ("hex", "[0-9a-f]+", 0, 0, 16)):
        found += [(kind, *m.span()) for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["password", "TOKEN", "api_key", "apikey", "=", ":", " ", '"', "AKIA", "abcdef012345", "Z9Q",
                                 "g", "é", "ſecret", "."]), max_size=14).map("".join))
def test_pattern_spans_equal_the_plain_patterns(text):
    assert pattern_spans(text) == plain(text)


def test_long_texts_take_linear_time():
    for text in ("a" * 2_000_000, "f" * 2_000_000, "ey." * 500_000, "token" * 300_000, "-----BEGIN A-----" * 20_000, "-----BEGIN A-----" + "\\" * 2_000_000):
        secret_spans(text)


def test_rows(spark, documents):
    text = 'token = "0123456789abcdef" end'
    docs = documents([(1, None), (2, ""), (3, text), (3, text), (None, "x")])
    found = {row.doc_id: [tuple(span) for span in row.spans] for row in find_secrets(docs).collect()}
    assert found == {1: [], 2: [], None: [], 3: [("assign", 0, 25), ("hex", 9, 25)]}
    assert sorted(row.text for row in mask_secrets(docs).collect()) == ["", "", '[assign]" end', '[assign]" end', "x"]
    assert find_secrets(documents([])).count() == 0


def test_report_covers_the_table(spark, small_corpus):
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{small_corpus}/documents.parquet").collect()}
    rows = secret_report(spark, small_corpus).collect()
    assert {row.doc_id: row.n_assign + row.n_access + row.n_hex for row in rows} == {
        i: len(plain(text)) for i, text in texts.items()}
