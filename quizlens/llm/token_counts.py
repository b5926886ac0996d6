"""Token counts by the whole-token shortcut.

Most words of a text are one token of the vocabulary. Which ones is proved ahead:
each vocabulary string is encoded by itself, and those that give one token form a
table. Counting then looks words up and runs the merges only for the rest.
"""

from __future__ import annotations

import json
import os
import unicodedata

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quizlens.llm.common import per_text, without

VOCABULARY = "word_bpe_49k.json"
_MEMO = 1_000_000  # words whose counts a task remembers before it starts afresh
_MEMO_LETTERS = 64  # longer ones, such as texts without spaces, rarely return and would fill the memory

# Up to here (Latin letters) every Unicode version agrees on letters, case and
# composition, so Python's tables give what the tokenizer's own would.
_BEYOND_LATIN = regex.compile("[^\\x00-\\u024F]")


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary's words that the tokenizer encodes as exactly one token."""
    marks = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    words = [v.removesuffix("</w>") for v in tokenizer.get_vocab() if v.endswith("</w>") and v not in marks]
    words = [w for w in words if w.isascii() and w]
    return [w for w, e in zip(words, tokenizer.encode_batch(words, add_special_tokens=False)) if len(e.ids) == 1]


class _Memo(dict):
    """Counts by key; a missing one is worked out, and kept unless the key is long."""

    def __init__(self, known: dict[str, int], count) -> None:
        super().__init__(known)
        self.known, self.count = known, count

    def __missing__(self, key: str) -> int:
        if len(key) > _MEMO_LETTERS:
            return self.count(key)
        if len(self) > _MEMO + len(self.known):
            self.clear()
            self.update(self.known)
        n = self[key] = self.count(key)
        return n


def token_counter(definition: str, whole: list[str]):
    """A function that counts a text's tokens as Tokenizer.from_str(definition) would.

    The definition must be a lower-casing word-end BPE that drops white space, so
    that no token spans a space; its split pattern is read from the definition.
    """
    tokenizer = Tokenizer.from_str(definition)
    parsed = json.loads(definition)
    pattern = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
    marks = [t["content"] for t in parsed["added_tokens"]]
    mark = regex.compile("|".join(map(regex.escape, marks))) if marks else None
    encode = tokenizer.encode
    merged = _Memo(dict.fromkeys(whole, 1), lambda piece: len(encode(piece, add_special_tokens=False).ids))

    def count_word(word: str) -> int:
        if _BEYOND_LATIN.search(word):
            normal = tokenizer.normalizer.normalize_str(word)
            pieces = [normal[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        else:
            pieces = pattern.findall(unicodedata.normalize("NFC", word).lower())
        return sum(map(merged.__getitem__, pieces))

    words = _Memo({"": 0}, count_word)

    def count_plain(text: str) -> int:
        return sum(map(words.__getitem__, text.replace("\n", " ").split(" ")))

    def count(text: str | None) -> int:
        if not text:
            return 0
        if mark is None or not any(m in text for m in marks):
            return count_plain(text)
        return len(mark.findall(text)) + sum(map(count_plain, mark.split(text)))

    return count


def count_tokens(docs: DataFrame, folder: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """docs with n_bytes (UTF-8 length of `text`) and n_tokens.

    `folder` holds the vocabulary file and defaults to TOKENIZER_DIR. Counts are
    those of the tokenizers library without added begin and end tokens; a special
    token's string inside a text counts as that one token. A null or blank text
    has 0 tokens. Columns of docs with the new names are replaced.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], vocabulary), encoding="utf-8") as f:
        definition = f.read()
    whole = whole_tokens(Tokenizer.from_str(definition))
    count = per_text(lambda: (lambda text, c=token_counter(definition, whole): (c(text),)), "n_tokens long")
    return without(docs, "n_bytes", "n_tokens").select(
        "*", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count("text")["n_tokens"].alias("n_tokens"))
