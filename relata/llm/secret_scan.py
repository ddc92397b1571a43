"""Find secrets in texts: by their notation, and by the structure of what they encode.

Names with a value, access keys and long hex numbers are found by pattern. Long base64
and hex runs and dotted tokens are only candidates: they are decoded, and reported if
the bytes parse as a private key whose nested lengths all fit, as a text that holds such
a key, or as a signed token with a header that names its algorithm.
"""

from __future__ import annotations

import binascii
import json
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from relata.llm.text import measure_texts


class Pattern(NamedTuple):
    """A secret that its notation gives away: kind, expression, the group that counts and its least length."""

    kind: str
    expression: re.Pattern[str]
    group: int
    least: int


PATTERNS = (
    Pattern(
        "assign",
        re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        2,
        8,
    ),
    Pattern("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    # Longer runs only, which gives the same places as dropping the short ones later.
    Pattern("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
#: Kinds in the order in which spans with the same start are listed.
KINDS = (*(p.kind for p in PATTERNS), "private_key", "signed_token")

# Key files wrap their lines; inside quoted strings the line break is written as \n.
_BREAK = r"(?:(?:\\r)?\\n|\r?\n[\x20\t]*)"
#: Base64 begins with M for a key's outer sequence, b3Bl for a key of the OpenSSH format, LS0t for dashes and e for a brace.
_BASE64 = re.compile(
    rf"(?:(?<![A-Za-z0-9+/_-])|(?<=\\n))((?:M[A-P]|b3Bl|LS0t|e[w-z])[A-Za-z0-9+/_-]{{38,}}(?:{_BREAK}[A-Za-z0-9+/_-]+)*={{0,2}})"
)
_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:30|6[Ff]70656[Ee]|2[Dd]2[Dd]2[Dd])[0-9A-Fa-f]{60,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[w-z][A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
_BETWEEN = re.compile(_BREAK)

_INTEGER, _BITS, _OCTETS, _OBJECT_ID, _SEQUENCE = 0x02, 0x03, 0x04, 0x06, 0x30
_OPENSSH = b"openssh-key-v1\x00"


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of the fields that fill ``data`` exactly, or None if their lengths don't."""
    fields, at = [], 0
    while at < len(data):
        head = _header(data, at)
        if head is None or head[2] > len(data):
            return None
        fields.append((data[at], data[head[1] : head[2]]))
        at = head[2]
    return fields


def _header(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the field that begins at ``at``; None if its length is cut or not the shortest form."""
    if at + 2 > len(data):
        return None
    size, start = data[at + 1], at + 2
    if size >= 0x80:
        more = size & 0x7F
        size, start = int.from_bytes(data[start : start + more]), start + more
        if not 1 <= more <= 4 or start > len(data) or size < 0x80 or size >> 8 * (more - 1) == 0:
            return None
    return data[at], start, start + size


def private_key_end(data: bytes) -> int | None:
    """How many bytes a private key at the start of ``data`` takes; None if there is none.

    Keys are RSA, DSA and elliptic-curve keys, keys of any algorithm wrapped with its
    name, encrypted or not, and keys in the OpenSSH format.
    """
    if data.startswith(_OPENSSH):
        return _openssh_end(data)
    head = _header(data, 0)
    if head is None or head[0] != _SEQUENCE or head[2] > len(data):
        return None
    fields = _fields(data[head[1] : head[2]])
    return head[2] if fields and _is_private_key(fields) else None


def _is_private_key(fields: list[tuple[int, bytes]]) -> bool:
    tags = [tag for tag, _ in fields]
    if tags == [_SEQUENCE, _OCTETS]:  # encrypted: what with, and the encrypted key
        return _names_algorithm(fields[0][1]) and len(fields[1][1]) >= 16
    if tags[0] != _INTEGER or fields[0][1] not in (b"\x00", b"\x01"):
        return False
    if tags[1:3] == [_SEQUENCE, _OCTETS]:
        inner = _fields(fields[2][1])
        return _names_algorithm(fields[1][1]) and bool(inner) and inner[0][0] in (_INTEGER, _OCTETS, _SEQUENCE)
    if tags[1:2] == [_OCTETS]:  # elliptic curve: the number, then optional curve and public point
        return fields[0][1] == b"\x01" and len(fields[1][1]) >= 16 and set(tags[2:]) <= {0xA0, 0xA1}
    return set(tags) == {_INTEGER} and len(tags) in (6, 9) and len(fields[1][1]) >= 32


def _names_algorithm(data: bytes) -> bool:
    fields = _fields(data)
    return bool(fields) and fields[0][0] == _OBJECT_ID


def _openssh_end(data: bytes) -> int | None:
    """The format is a row of strings with their lengths: cipher, its key derivation and options, then the keys."""
    at = len(_OPENSSH)
    for part in range(6):
        if part == 3:  # the number of keys
            if data[at : at + 4] != b"\x00\x00\x00\x01":
                return None
            at += 4
            continue
        size = int.from_bytes(data[at : at + 4])
        if at + 4 + size > len(data) or (part in (0, 1, 4, 5) and not size):
            return None
        at += 4 + size
    return at


def _decode(text: str) -> bytes:
    """Base64 in either alphabet; an incomplete last byte is left out."""
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    text = text[: len(text) - (len(text) % 4 == 1)]
    return binascii.a2b_base64(text + "=" * (-len(text) % 4))


def _json_object(part: str) -> dict | None:
    try:
        value = json.loads(_decode(part))
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Places of tokens whose header names an algorithm, whose claims parse, and which carry a signature."""
    for m in _TOKEN.finditer(text):
        header = _json_object(m[1])
        if header and isinstance(header.get("alg"), str) and _json_object(m[2]) is not None:
            if m[3] or header["alg"].lower() == "none":
                yield m.span()


def private_keys(text: str, nested: bool = True) -> Iterator[tuple[int, int]]:
    """Places of private keys in base64 or hex; ``nested`` also finds encoded texts that hold one."""
    for m in _BASE64.finditer(text):
        lines = [(m.start(1), 0)]  # where each line begins, and how many digits stand before it
        digits = []
        at = m.start(1)
        for gap in _BETWEEN.finditer(text, m.start(1), m.end(1)):
            digits.append(text[at : gap.start()])
            at = gap.end()
            lines.append((at, lines[-1][1] + len(digits[-1])))
        digits.append(text[at : m.end(1)])
        data = _decode("".join(digits))
        if end := private_key_end(data):
            count = -(-end * 4 // 3)
            line, before = max(x for x in lines if x[1] < count)
            stop = line + count - before
            while stop < m.end(1) and text[stop] == "=":
                stop += 1
            yield m.start(1), stop
        elif nested and _holds_key(data):
            yield m.span(1)
    for m in _HEX.finditer(text):
        data = bytes.fromhex(text[m.start() : m.end() - (m.end() - m.start()) % 2])
        if end := private_key_end(data):
            yield m.start(), m.start() + 2 * end
        elif nested and _holds_key(data):
            yield m.span()


def _holds_key(data: bytes) -> bool:
    return any(True for _ in private_keys(data.decode("latin-1"), nested=False))


def secrets_in(text: str) -> list[tuple[int, int, int]]:
    """All secrets of a text as (start, place in KINDS, end), sorted; a place may be listed under several kinds."""
    found = [
        (m.start(), kind, m.end())
        for kind, p in enumerate(PATTERNS)
        for m in p.expression.finditer(text)
        if len(m[p.group]) >= p.least
    ]
    for kind, search in ((len(PATTERNS), private_keys), (len(PATTERNS) + 1, signed_tokens)):
        found += [(start, kind, end) for start, end in search(text)]
    return sorted(found)


def find_secrets(docs: DataFrame, text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Every row as struct ``row`` with struct ``found``: secrets, a list of (start, end, kind) by start.

    Places count characters from 0, ends excluded. Null and empty texts and clean ones
    have an empty list. ``keep`` names the columns to carry, by default all. Repeated
    rows are searched each; an empty table gives no rows.
    """

    def make():
        def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
            whole = data.tobytes()
            found = [secrets_in(whole[a:b].decode()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            return {"secrets": [[{"start": s, "end": e, "kind": KINDS[k]} for s, k, e in spans] for spans in found]}

        return measure

    return measure_texts(docs, text_col, make, "secrets array<struct<start: long, end: long, kind: string>>", keep)
