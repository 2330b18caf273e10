"""Secrets in texts: credentials in assignments, access keys, hex keys and checksummed tokens.

An Aho-Corasick automaton finds all keywords in one pass; a regular expression
runs only anchored at a keyword, so texts without one cost a single scan. Hex
keys have no keyword and are searched for on their own. Tokens that embed a
checksum are reported only when it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "token")

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Tokens of a public code host: prefix, 30 random characters, and their CRC-32 in six base-62 digits.
_TOKEN = re.compile(r"(?:ghp|gho|ghu|ghs|ghr)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def base62_crc32(text: str) -> str:
    """The CRC-32 of ``text`` in six base-62 digits."""
    value, out = zlib.crc32(text.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = _BASE62[digit] + out
    return out


def _automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for word in ("password", "passwd", "secret", "token", "apikey", "api_key"):
        words.add_word(word, (len(word), "assign"))
    words.add_word("akia", (4, "access"))
    for word in ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"):
        words.add_word(word, (4, "token"))
    words.make_automaton()
    return words


_RULES = {
    "assign": (_ASSIGN, lambda m: len(m[1]) >= 12),
    "access": (_ACCESS, lambda m: len(m[0]) >= 18),
    "token": (_TOKEN, lambda m: base62_crc32(m[1]) == m[2]),
}


def find_secrets(text: str, words: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in code points, by start and then kind; per kind leftmost and non-overlapping."""
    found, passed = [], dict.fromkeys(_RULES, 0)
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # lowers A-Z only, so positions stay
    hits = sorted((end + 1 - size, kind) for end, (size, kind) in words.iter(lowered))
    for start, kind in hits:
        pattern, valid = _RULES[kind]
        if start >= passed[kind] and (m := pattern.match(text, start)):
            passed[kind] = m.end()
            if valid(m):
                found.append((start, m.end(), kind))
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    words = _automaton()
    for batch in batches:
        spans = [[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(t or "", words)] for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "secrets": spans})


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end) in code points, end exclusive.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null,
    empty and clean texts give an empty array; repeated rows are scanned each.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(_scan, f"doc_id {id_type}, secrets array<struct<kind:string,start:int,end:int>>")


def secret_spans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every document with its counts of secrets and where they stand."""
    found = scan_secrets(spark.read.parquet(f"{raw_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("secrets", lambda s: s.kind != "token")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"), count("token"))
