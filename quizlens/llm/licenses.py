"""License scan with a positional index of rare words.

License wordings are templates. Document frequencies over the corpus say which of
their words are rarest, and the index holds these with their positions. A file's rare
license words are looked up there: each gives the place where the template would
begin. Where enough of them agree on one place, and it holds the mandatory phrase
and enough of the template's words, the license is found. The index holds two words
more than may be altered, so no license is missed, whichever those are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlens.llm.common import without


INDEXED_LETTERS = 5  # shorter words are common everywhere, so they aren't looked up


@dataclass(frozen=True)
class Template:
    """A license wording in lower-case words, and the phrase in it that must stand unchanged.

    It is found by its rarest words, one of them from that phrase.
    """

    label: str
    text: str
    mandatory: str
    share: float = 0.8  # of the words that must stand in their places

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def shift(self) -> int:
        """Where the mandatory phrase begins."""
        phrase = self.mandatory.split()
        return next(i for i in range(len(self.words)) if self.words[i:i + len(phrase)] == phrase)

    @property
    def alterable(self) -> int:
        """How many words may differ."""
        return len(self.words) - math.ceil(self.share * len(self.words))

    def lookup_words(self, text: str) -> list[str]:
        """The words of a part of the template that can be looked up: the longer ones, or all if there are none."""
        return [w for w in dict.fromkeys(text.split()) if len(w) >= INDEXED_LETTERS] or list(dict.fromkeys(text.split()))


def phrase(label: str, text: str) -> Template:
    """A template that must stand word for word."""
    return Template(label, text, text, 1.0)


# Names by which texts refer to a license.
BASE = (phrase("mit", "mit license"), phrase("apache", "apache license"), phrase("gpl", "general public license"))

# More names, and the opening words of the licenses' own notices.
NOTICES = (
    phrase("lgpl", "lesser general public license"),
    phrase("agpl", "affero general public license"),
    phrase("mpl", "mozilla public license"),
    phrase("cc-by-nc", "licensed under cc by nc"),
    phrase("cc-by-sa", "licensed under cc by sa"),
    phrase("cc", "creative commons attribution"),
    phrase("bsd", "bsd 2 clause"),
    phrase("bsd", "bsd 3 clause"),
    phrase("bsd", "bsd license"),
    phrase("isc", "isc license"),
    # SPDX tags, such as SPDX-License-Identifier: GPL-2.0-only.
    *[phrase(name, f"spdx license identifier {name}") for name in ("mit", "apache", "gpl", "lgpl", "agpl", "mpl", "bsd", "isc", "unlicense")],
    *[phrase("-".join(["cc", *kind.split()]), f"spdx license identifier cc {kind}") for kind in ("by nc", "by sa", "0")],
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files", "hereby granted free of charge"),
    Template("apache", "you may not use this file except in compliance with the license", "except in compliance with"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                    "general public license", "redistribute it and or modify"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met", "source and binary forms"),
)

# Runs of ASCII letters and digits and of everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _array(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def words_column(text: str) -> Column:
    """The words of a text column, with A-Z in small letters."""
    return F.regexp_extract_all(F.translate(text, _CAPITALS, _SMALL), F.lit(WORD), F.lit(0))


def word_rarity(docs: DataFrame, templates: tuple[Template, ...]) -> dict[str, float]:
    """Inverse document frequency of the templates' words that can be looked up, over all docs.

    The templates bound the result, whatever the corpus.
    """
    vocabulary = sorted({w for t in templates for w in t.lookup_words(t.text) + t.lookup_words(t.mandatory)})
    text = F.lower("text")
    # A word's letters are looked for first, which is cheap, then the word itself.
    seen = [F.sum(F.when(text.contains(w), text.rlike(rf"(?<!{_WORD_CHAR}){w}(?!{_WORD_CHAR})").cast("int"))).alias(f"w{i}")
            for i, w in enumerate(vocabulary)]
    row = docs.select("text").agg(F.count("*").alias("docs"), *seen).first()
    return {w: math.log((row["docs"] + 1) / ((row[f"w{i}"] or 0) + 1)) for i, w in enumerate(vocabulary)}


_WORD_CHAR = WORD[:-1]


def rare_positions(template: Template, rarity: dict[str, float]) -> list[tuple[str, int]]:
    """The template's rarest words with their positions, first one of its mandatory phrase: two more than may be altered."""
    sure = max(template.lookup_words(template.mandatory), key=rarity.__getitem__)
    others = sorted((w for w in template.lookup_words(template.text) if w != sure), key=lambda w: -rarity[w])
    return [(sure, template.words.index(sure, template.shift)), *[(w, template.words.index(w)) for w in others[:template.alterable + 1]]]


def find_licenses(docs: DataFrame, base: tuple[Template, ...] = BASE, more: tuple[Template, ...] = NOTICES) -> DataFrame:
    """docs with n_words and `licenses`: an array of (label, base, start, end, share).

    docs needs `text`. start and end number the words a wording covers, from 0, end
    exclusive; share is the part of its words found in place; base tells names in
    `base` from wordings in `more`. Every place is listed, overlapping ones too. A
    null or empty text has no words and no licenses. Columns of docs with the new
    names are replaced.
    """
    templates = (*base, *more)
    rarity = word_rarity(docs, templates)
    index = [rare_positions(t, rarity) for t in templates]
    # Words that must stand unchanged tell which texts need a closer look.
    anchors = sorted({places[0][0] for places in index})
    indexed = sorted({w for places in index for w, _ in places})

    lower = F.lower("text")
    may = lower.contains(anchors[0])
    for w in anchors[1:]:
        may = may | lower.contains(w)
    rows = without(docs, "n_words", "licenses", "_words", "_rare").select(
        "*", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
        F.when(may, words_column("text")).otherwise(F.array().cast("array<string>")).alias("_words"))
    rare = F.filter(F.transform("_words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                    lambda h: h["word"].isin(indexed))
    rows = rows.withColumn("_rare", rare)
    found = [_places(t, places, t in base) for t, places in zip(templates, index)]
    return rows.withColumn("licenses", F.when(F.size("_rare") > 0, F.concat(*found)).otherwise(F.slice(found[0], 1, 0))).drop(
        "_words", "_rare")


def _told(word: str, at: int) -> Column:
    """Where a template would begin, for each place of the word that it has at `at`."""
    return F.transform(F.filter("_rare", lambda h: h["word"] == word), lambda h: h["at"] - at)


def _places(template: Template, index: list[tuple[str, int]], base: bool) -> Column:
    """Where the template stands, from the places on which its rare words agree."""
    words, n = _array(template.words), len(template.words)
    mandatory = template.mandatory.split()
    agree = len(index) - template.alterable
    told = F.sort_array(F.concat(*[_told(word, at) for word, at in index]))
    # Each word names a place once, so a place that enough words name comes so many times in a row.
    ahead = F.arrays_zip(told.alias("place"), F.slice(told, agree, F.greatest(F.size(told), F.lit(1))).alias("later"))
    starts = F.array_distinct(F.transform(F.filter(ahead, lambda t: t["place"] == t["later"]), lambda t: t["place"]))

    def stands(start: Column) -> Column:
        from_ = start + template.shift
        return F.when(from_ >= 0, F.slice("_words", F.greatest(from_, F.lit(0)) + 1, len(mandatory)) == _array(mandatory)
                      ).otherwise(False)

    def share(start: Column) -> Column:
        if template.share == 1:
            return F.lit(1.0)
        same = F.filter(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.get("_words", start + i).eqNullSafe(F.get(words, i)))
        return F.size(same) / F.lit(float(n))

    placed = F.transform(F.filter(starts, stands), lambda s: F.struct(
        F.lit(template.label).alias("label"), F.lit(base).alias("base"), F.greatest(s, F.lit(0)).cast("long").alias("start"),
        F.least(s + n, F.size("_words")).cast("long").alias("end"), share(s).cast("double").alias("share")))
    return F.filter(placed, lambda p: p["share"] >= template.share)
