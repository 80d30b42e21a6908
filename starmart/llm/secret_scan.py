"""Find credentials in texts.

An Aho-Corasick pass over each text finds the keywords that every credential
of a known form contains. Patterns are tried only at those places, and forms
that carry a checksum are reported only if it holds.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import zlib

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import ascii_lower, table

#: Kinds in the order in which findings with the same start are listed.
KINDS = ["assign", "access", "hex", "forge", "package", "jwt", "pem"]
BASE_KINDS = KINDS[:3]

#: Keywords (lower case) and the kind whose pattern is tried where they start.
KEYWORDS = {
    "password": "assign",
    "passwd": "assign",
    "secret": "assign",
    "token": "assign",
    "apikey": "assign",
    "api_key": "assign",
    "akia": "access",
    "ghp_": "forge",
    "gho_": "forge",
    "ghu_": "forge",
    "ghs_": "forge",
    "ghr_": "forge",
    "npm_": "package",
    "eyj": "jwt",
    "-----begin ": "pem",
}
ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
CHECKED = re.compile(r"(?:gh[opusr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
JWT = re.compile(r"(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")
JWT_PART = re.compile(r"[A-Za-z0-9_-]*")
PEM = re.compile(
    r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----((?:\s*[A-Za-z][A-Za-z0-9-]*: [^\r\n]*[\r\n])*)([A-Za-z0-9+/=\s]+)-----END \1-----"
)
OPENSSH = b"openssh-key-v1\0"
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

#: Marks lower-case hexadecimal digits with "h", so that a long run of them is a keyword as well.
HEX_CLASS = bytes(ord("h") if chr(c) in "0123456789abcdef" else ord(" ") for c in range(256))


def base62_checksum(body: str) -> str:
    """CRC-32 of a token's random part as six base-62 digits, as forge and package tokens end."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _is_jwt(m: re.Match) -> bool:
    try:
        header = json.loads(base64.urlsafe_b64decode(m[1] + "=" * (-len(m[1]) % 4)))
    except (ValueError, binascii.Error):
        return False
    return isinstance(header, dict) and "alg" in header


def _is_key(m: re.Match) -> bool:
    """Whether the key's bytes have the form and length that its headers or its own fields state."""
    try:
        raw = base64.b64decode("".join(m[3].split()), validate=True)
    except (ValueError, binascii.Error):
        return False
    if m[1].startswith("OPENSSH"):
        return _is_openssh(raw)
    if "ENCRYPTED" in m[2]:
        # Such keys are encrypted as a whole, in full cipher blocks.
        return len(raw) > 0 and len(raw) % (16 if "AES" in m[2] else 8) == 0
    return _is_der(raw)


def _is_openssh(raw: bytes) -> bool:
    """Cipher, key derivation and its options, the number of keys, public keys and the private part, to the last byte."""
    if not raw.startswith(OPENSSH):
        return False
    at, fields, left = len(OPENSSH), [], 3
    while left:
        size = int.from_bytes(raw[at : at + 4])
        fields.append(raw[at + 4 : at + 4 + size])
        at, left = at + 4 + size, left - 1
        if at > len(raw) - 4 * (left > 0):
            return False
        if len(fields) == 3:
            left = int.from_bytes(raw[at : at + 4]) + 1
            at += 4
    # Ciphers that authenticate put a tag of 16 bytes after the private part.
    return len(fields) > 4 and len(raw) - at == (16 if b"gcm" in fields[0] or b"poly1305" in fields[0] else 0)


def _is_der(raw: bytes) -> bool:
    if len(raw) < 4 or raw[0] != 0x30:
        return False
    if raw[1] < 0x80:
        return len(raw) == 2 + raw[1]
    size = raw[1] & 0x7F
    return len(raw) == 2 + size + int.from_bytes(raw[2 : 2 + size])


class Scanner:
    def __init__(self):
        self.keywords = ahocorasick.Automaton()
        for word, kind in KEYWORDS.items():
            self.keywords.add_word(word, (len(word), kind))
        self.keywords.make_automaton()

    def scan(self, text: str | None) -> list[tuple[str, int, int]]:
        """Kind, start and end (in characters, end exclusive) of each finding."""
        text = text or ""
        lower = ascii_lower(text)
        found, done = [], dict.fromkeys(KINDS, 0)
        for start, kind in sorted({(end - n + 1, kind) for end, (n, kind) in self.keywords.iter(lower)}):
            if start < done[kind]:
                continue
            if kind == "assign":
                m = ASSIGN.match(lower, start)
                good = m and len(m[1]) >= 8
            elif kind == "access":
                m = ACCESS.match(text, start)
                good = m and len(m[0]) >= 16
            elif kind == "jwt":
                m = JWT.match(text, start)
                good = m and _is_jwt(m)
                if not m and text.startswith("eyJ", start):  # then no later place in the same run begins one
                    done[kind] = JWT_PART.match(text, start).end()
            elif kind == "pem":
                m = PEM.match(text, start)
                good = m and _is_key(m)
            else:
                m = CHECKED.match(text, start)
                good = m and base62_checksum(m[1]) == m[2]
            if m:
                done[kind] = m.end()
            if good:
                found.append((kind, start, m.end()))
        if b"h" * 32 in text.encode("utf-8", "surrogatepass").translate(HEX_CLASS):
            found += [("hex", m.start(), m.end()) for m in HEX_RUN.finditer(text)]
        return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _joined(found: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)


def find_secrets(documents: DataFrame, result: str = "secrets", text_column: str = "text") -> DataFrame:
    """``documents`` with a struct column ``result``: the findings of each text, and how many of each base kind.

    Every row is scanned on its own, so repeated rows repeat their findings. A
    NULL or empty text has none.
    """
    built: list[Scanner] = []

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        if not built:
            built.append(Scanner())
        rows = []
        for text in texts:
            found = built[0].scan(text)
            base = [x for x in found if x[0] in BASE_KINDS]
            rows.append([*(sum(x[0] == k for x in base) for k in BASE_KINDS), _joined(base), _joined(found)])
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base", "spans"])

    return documents.withColumn(result, scan(F.col(f"`{text_column}`")))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds passwords, tokens and keys."""
    s = F.col("secrets")
    return find_secrets(table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", s["n_assign"].alias("n_assign"), s["n_access"].alias("n_access"), s["n_hex"].alias("n_hex"),
        F.sha2(s["base"], 256).alias("base_sha256"), s["spans"].alias("spans"),
    )
