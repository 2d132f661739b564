"""Finding secrets in text: known patterns, and strings that compression cannot explain.

Passwords and tokens in assignments, access keys and long hexadecimal strings
are found by pattern. Other candidates are long strings of letters and digits
near a word such as ``key`` or ``credential``. Each is judged by novelty: a
zstandard compressor primed with common identifiers and the surrounding text
compresses the candidate, and the bytes it still needs per character tell
whether the string is new information (a secret) or ordinary text.

Null and empty texts have no spans. Repeated rows are judged alike. Texts are
scanned whole, whatever their length. Spans are in code points, end exclusive.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN, ACCESS, HEX, NOVEL = KINDS = ("assign", "access", "hex", "novel")
MASK = "[secret]"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT = re.compile(r"key|secret|token|passw|credential|auth|bearer|private|signature", re.ASCII | re.IGNORECASE)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

#: Characters before a candidate in which a context word must stand, and around it that prime the compressor.
NEAR, AROUND = 64, 512
#: Compressed bytes a character from which a string counts as new; random base64 needs about 0.75, hexadecimal 0.5.
NOVELTY = 0.7

_IDENTIFIERS = (
    "password passwd secret token api_key apikey access_key private_key public_key client_id client_secret user_name "
    "username authorization bearer credentials signature session_id config settings environment production database "
    "connection string localhost example default value return function import class const static void true false null "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 "
)


def novelty(candidate: str, around: str) -> float:
    """Compressed bytes a character that ``candidate`` adds to the text around it."""
    primer = zstandard.ZstdCompressionDict((_IDENTIFIERS + around).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(
        level=3, dict_data=primer, write_content_size=False, write_checksum=False, write_dict_id=False
    )
    return (len(compressor.compress(candidate.encode())) - len(compressor.compress(b""))) / len(candidate)


def _mixed(candidate: str) -> bool:
    """Whether a string has letters and digits, or several capitals in a row more than once before small letters, as names seldom do."""
    if re.search(r"[0-9]", candidate):
        return bool(re.search(r"[A-Za-z]", candidate))
    return len(re.findall(r"[A-Z]{2,}[a-z]", candidate)) > 1


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then kind."""
    if not isinstance(text, str):
        return []
    found = [(*m.span(), ASSIGN) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), ACCESS) for m in _ACCESS.finditer(text)]
    found += [(*m.span(), HEX) for m in _HEX.finditer(text)]
    known = sorted(found)
    reached = list(accumulate((end for _, end, _ in known), max))
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        if not _mixed(m[0]) or not _CONTEXT.search(text, max(0, start - NEAR), start):
            continue
        # Candidates do not overlap each other, and known spans that begin before this one's end reach so far.
        before = bisect_left(known, (end,))
        if before and reached[before - 1] > start:
            continue
        if novelty(m[0], text[max(0, start - AROUND) : start] + text[end : end + AROUND]) >= NOVELTY:
            found.append((start, end, NOVEL))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, counts of the known kinds, a digest of their spans, and all ``spans``."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [find_secrets(text) for text in batch["text"]]
            known = [[s for s in found if s[2] != NOVEL] for found in spans]
            out = {"doc_id": batch["doc_id"]}
            out |= {f"n_{kind}": [sum(s[2] == kind for s in found) for found in known] for kind in (ASSIGN, ACCESS, HEX)}
            out["base_sha256"] = [hashlib.sha256(_joined(found).encode()).hexdigest() for found in known]
            out["spans"] = [_joined(found) for found in spans]
            yield pd.DataFrame(out)

    schema = "doc_id {}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInPandas(scan, schema.format(docs.schema["doc_id"].dataType.simpleString()))


def _masked(text: str | None) -> str | None:
    out, done = [], 0
    for start, end, _ in find_secrets(text):
        if start >= done:
            out += [text[done:start], MASK]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with each secret replaced by ``MASK``; ``n_chars``, if present, follows the new text."""
    mask = F.pandas_udf(lambda texts: texts.map(_masked, na_action="ignore"), "string")
    masked = docs.withColumn("text", mask("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked
