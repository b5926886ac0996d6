"""Secret scan: known credential forms, and novel strings in sensitive places.

The measure of a candidate is its novelty: the bytes zstandard needs for it when
primed with the text around it and with common identifiers, against those of a
random string in the same alphabet. Words, names and placeholders cost little.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.llm.common import per_text, without

KINDS = ("assign", "access", "hex", "novel")
MIN_NOVELTY = 0.7
CONTEXT_CHARS = 256
SENSITIVE_CHARS = 48  # from a sensitive word, or the string before, to the start of the next string
MIN_CHARS = 16

# Names and placeholders that code puts where a credential could stand.
IDENTIFIERS = (
    "example changeme placeholder dummy sample test undefined none null true false default localhost config settings "
    "environ getenv process.env os.environ request response session username user_name password passwd secret token "
    "api_key apikey access_key client_id client_secret private_key public_key authorization credentials bearer basic "
    "your_api_key your_token_here your_secret_here insert_your_key_here abcdefghijklmnopqrstuvwxyz "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 1234567890 0000000000 xxxxxxxxxxxxxxxx application/json text/html utf-8"
)

# What keys are written in, smallest first: decimal, hexadecimal, base 32 or 36, and base 64.
ALPHABETS = (digits, digits + "abcdef", digits + "ABCDEF", digits + ascii_uppercase, digits + ascii_lowercase,
             digits + ascii_letters + "+/")

_CASE_FREE = re.ASCII | re.IGNORECASE
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _CASE_FREE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SENSITIVE = re.compile(r"authorization|bearer|credential|private[_ -]?key|access[_ -]?key|passphrase|signature|password|"
                        r"passwd|secret|token|api[_ -]?key", _CASE_FREE)
_STRING = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_CHARS},}}")
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_SENSITIVE_PARTS = (*_ASSIGN_WORDS, "authorization", "bearer", "credential", "key", "passphrase", "signature")

FINDINGS = ("kind array<string>, start array<long>, end array<long>, novelty array<double>")


def _needed(data: bytes, around: str) -> int:
    """The bytes that data adds to a compressed text, given the surrounding text and common identifiers."""
    prime = zstandard.ZstdCompressionDict((IDENTIFIERS + around).encode("utf-8", "surrogatepass") + b"\0" * 12,
                                          dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    squeeze = zstandard.ZstdCompressor(level=5, dict_data=prime, write_content_size=False).compress
    fill = b"\0" * 12
    return max(0, len(squeeze(data + fill)) - len(squeeze(fill)))


@lru_cache(4096)
def _random_needs(length: int, alphabet: str) -> int:
    """The bytes that a random string needs, at most its length."""
    return min(length, _needed("".join(Random(length).choices(alphabet, k=length)).encode(), ""))


def novelty(candidate: str, around: str) -> float:
    """Compressed bytes of the candidate, as a share of those of a random string of its length and alphabet.

    Its own length wouldn't do as a measure: a long random string of hex digits
    compresses to half of it.
    """
    data = candidate.encode("utf-8", "surrogatepass")
    if not data:
        return 0.0
    signs = set(candidate.rstrip("="))
    alphabet = next((a for a in ALPHABETS if signs <= set(a)), ALPHABETS[-1])
    # Beyond this length the need of a random string grows in proportion.
    length = min(len(data), 2048)
    return _needed(data, around) / (_random_needs(length, alphabet) * len(data) / length)


def scan_text(text: str | None) -> tuple[list[str], list[int], list[int], list[float]]:
    """Findings of one text by start, then kind: their kinds, character offsets and novelty."""
    if not text:
        return [], [], [], []
    lower = text.lower()
    found = []
    if any(w in lower for w in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]

    def rate(start: int, end: int) -> float:
        # Other copies of a string say nothing about it, so they aren't part of its surroundings.
        string, reach = text[start:end], CONTEXT_CHARS + end - start
        before, after = text[max(0, start - reach):start].replace(string, ""), text[end:end + reach].replace(string, "")
        return novelty(string, before[-CONTEXT_CHARS:] + after[:CONTEXT_CHARS])

    rated = [(*f, rate(f[1], f[2])) for f in found]
    if any(w in lower for w in _SENSITIVE_PARTS):
        # Where known findings begin, and the furthest end up to each of them.
        known = sorted((a, b) for _, a, b in found)
        begins, ends = [a for a, _ in known], list(accumulate((b for _, b in known), max))
        seen = 0
        for mark in _SENSITIVE.finditer(text):
            if mark.end() < seen:
                continue
            seen = mark.end()
            # The window only says where a candidate begins; it is taken whole. The next window opens at its end, as keys
            # come in dotted parts and in lines.
            while m := _STRING.search(text, seen, seen + SENSITIVE_CHARS + MIN_CHARS):
                a, b = _STRING.match(text, m.start()).span()
                known_at = bisect_right(ends, a)
                if known_at < len(begins) and begins[known_at] < b:
                    # What stands before and after a known finding may be others.
                    if begins[known_at] - a < MIN_CHARS:
                        seen = min(b, ends[known_at])
                        continue
                    b = begins[known_at]
                seen = b
                if (rating := rate(a, b)) >= MIN_NOVELTY:
                    rated.append(("novel", a, b, rating))
    rated.sort(key=lambda f: (f[1], KINDS.index(f[0])))
    return tuple(map(list, zip(*rated))) if rated else ([], [], [], [])


def find_secrets(docs: DataFrame) -> DataFrame:
    """docs with `secrets`: an array of (kind, start, end, novelty) found in the whole `text`.

    Kinds: `assign`, a value of 6 or more characters assigned to a password, secret,
    token or API key name; `access`, an access key id; `hex`, 24 or more hex digits;
    `novel`, another string soon after a sensitive word, or after another such string,
    that can't be compressed.
    The first three are reported whatever their novelty. Offsets are characters, end
    exclusive. A null or empty text has none. A column `secrets` is replaced.
    """
    scan = per_text(lambda: scan_text, FINDINGS)
    return without(docs, "secrets", "_found").select("*", scan("text").alias("_found")).select(
        "*", F.arrays_zip("_found.kind", "_found.start", "_found.end", "_found.novelty").alias("secrets")).drop("_found")
