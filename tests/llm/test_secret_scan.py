"""Secrets by notation against the plain expressions, and keys and tokens built field by field.

All credentials here are made up for the tests; none opens anything.
"""

import base64
import hashlib
import json
import random
import re

import pytest

from relata.llm import queries, secret_scan

DRAW = random.Random(3)


def field(tag, *content):
    data = b"".join(content)
    size = len(data)
    if size < 128:
        return bytes([tag, size]) + data
    length = size.to_bytes((size.bit_length() + 7) // 8)
    return bytes([tag, 0x80 | len(length)]) + length + data


def number(size):
    return field(2, b"\x01" + DRAW.randbytes(size - 1))


def text_of(data):
    return len(data).to_bytes(4) + data


ZERO, ONE = field(2, b"\0"), field(2, b"\1")
RSA = field(0x30, ZERO, number(128), field(2, b"\1\0\1"), *[number(64) for _ in range(6)])
ALGORITHM = field(0x30, field(6, b"\x2a\x86\x48\x86\xf7\x0d\x01\x01\x01"), field(5))
CURVE = field(0x30, ONE, field(4, DRAW.randbytes(32)), field(0xA1, field(3, b"\0" + DRAW.randbytes(65))))
KEYS = {
    "rsa": RSA,
    "wrapped": field(0x30, ZERO, ALGORITHM, field(4, RSA)),
    "short": field(0x30, ZERO, field(0x30, field(6, b"\x2b\x65\x70")), field(4, field(4, DRAW.randbytes(32)))),
    "curve": CURVE,
    "encrypted": field(0x30, ALGORITHM, field(4, DRAW.randbytes(160))),
    "openssh": b"openssh-key-v1\0" + text_of(b"none") * 2 + text_of(b"") + (1).to_bytes(4) + text_of(DRAW.randbytes(51)) + text_of(DRAW.randbytes(136)),
}
PUBLIC = field(0x30, ALGORITHM, field(3, b"\0", RSA))


def wrapped(data, end="\n"):
    text = base64.b64encode(data).decode()
    return end.join(text[k : k + 64] for k in range(0, len(text), 64))


def keys_in(text):
    return list(secret_scan.private_keys(text))


@pytest.mark.parametrize("kind", KEYS)
def test_private_keys_are_found_whole(kind):
    data = KEYS[kind]
    plain = base64.b64encode(data).decode()
    for form in (plain, wrapped(data), wrapped(data, "\r\n"), wrapped(data, "\\n"), data.hex(), data.hex().upper()):
        for before, after in (("", ""), ("é key: ", " and so on"), ("-----BEGIN PRIVATE KEY-----\n", "\n-----END PRIVATE KEY-----")):
            assert keys_in(before + form + after) == [(len(before), len(before) + len(form))], form
    # A word on the next line isn't part of the key.
    assert keys_in(wrapped(data) + "\nThanks") == [(0, len(wrapped(data)))]


def test_encoded_texts_that_hold_a_key_are_found():
    account = json.dumps({"private_key": f"-----BEGIN PRIVATE KEY-----\n{wrapped(RSA)}\n-----END PRIVATE KEY-----\n"})
    for inner in (account, f"-----BEGIN RSA PRIVATE KEY-----\n{wrapped(RSA)}\n-----END RSA PRIVATE KEY-----"):
        for form in (base64.b64encode(inner.encode()).decode(), wrapped(inner.encode())):
            assert keys_in(f"data: {form} end") == [(6, 6 + len(form))]


def test_what_does_not_parse_is_no_key():
    long = RSA[:4] + b"\x02\x09" + RSA[6:]  # a nested length that doesn't fit
    for data in (PUBLIC, long, RSA[:-1], DRAW.randbytes(400), field(0x30, field(2, b"\1")), b"\x30\x80" + bytes(60), KEYS["openssh"][:-9]):
        assert keys_in(base64.b64encode(data).decode()) == keys_in(data.hex()) == []
    assert keys_in("M" + "A" * 5000) == keys_in("30" * 4000) == keys_in("eyJ" * 3000) == []


def part(value):
    data = value if isinstance(value, bytes) else json.dumps(value).encode()
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


def test_signed_tokens_need_an_algorithm_claims_and_a_signature():
    claims, mark = part({"sub": "ü", "exp": 1}), part(DRAW.randbytes(32))
    good = f"{part({'alg': 'HS256', 'typ': 'JWT'})}.{claims}.{mark}"
    assert list(secret_scan.signed_tokens(f"ß Bearer {good}, then")) == [(9, 9 + len(good))]
    assert len(list(secret_scan.signed_tokens(f"{part({'alg': 'none'})}.{claims}."))) == 1
    for bad in (
        f"{part({'typ': 'JWT'})}.{claims}.{mark}",
        f"{part({'alg': 5})}.{claims}.{mark}",
        f"{part({'alg': 'HS256'})}.{claims}.",
        f"{part({'alg': 'HS256'})}.{part(b'{no')}.{mark}",
        f"{part(b'{' + b'[' * 9000)}.{claims}.{mark}",
        "example.com.au",
    ):
        assert list(secret_scan.signed_tokens(bad)) == []


PLAIN = {
    "assign": r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]+)",
    "hex": r"([0-9a-f]+)",
}
LEAST = {"assign": 8, "access": 16, "hex": 32}


def plain_places(text):
    found = []
    for place, (kind, expression) in enumerate(PLAIN.items()):
        for m in re.finditer(expression, text):
            if len(m[m.lastindex]) >= LEAST[kind]:
                found.append((m.start(), place, kind, m.end()))
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    bits = ["password", "PassWd", "token", "toKen", "ſecret", "secret", "api_key", "APIKEY", "=", ":", " ", "  ", '"', "'", "é",
            "😀", "abcdefgh", "Zz9_", "AKIA", "AKIA0123456789AB", "0123456789abcdef", "deadbeef", "\n", ".", "-", "word "]
    rows = ["".join(draw.choices(bits, k=draw.randint(1, 60))) for _ in range(600)]
    rows += [None, "", "token=token:abcdefghij", "0" * 31, "0" * 32 + "g" + "f" * 40, "x " * 500_000 + "secret=abcdefgh", rows[0]]
    return rows + [f'token = "{base64.b64encode(RSA).decode()}"']


def test_secret_places_report(spark, texts, tmp_path):
    docs = spark.createDataFrame([(k, t, "r", "f") for k, t in enumerate(texts)], "doc_id long, text string, row string, found string")
    docs.union(docs.where("doc_id = 3")).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.secret_places(spark, str(tmp_path)).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        places = plain_places(texts[r.doc_id] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in places)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), texts[r.doc_id]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(p[2] == k for p in places) for k in PLAIN]
        if r.doc_id < len(texts) - 1:
            assert r.spans == listed
    last = next(r for r in got if r.doc_id == len(texts) - 1)
    assert [s.split(":")[0] for s in last.spans.split(",")] == ["assign", "private_key"]


def test_scan_carries_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "secret=abcdefgh", "r", "f")], "doc_id long, text string, row string, found string")
    r = secret_scan.find_secrets(docs).first()
    assert r.row.found == "f" and [tuple(s) for s in r.found.secrets] == [(0, 15, "assign")]
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0
