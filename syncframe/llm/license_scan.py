"""Licence notices in texts, found with a positional index of rare words.

The catalogue holds wordings of licence notices, each with a key phrase.  Most of their
words are common, so only those that the fewest documents of the corpus have are indexed,
each with its position in the phrase.  Where a text has such a word, the phrase would have
to begin as many words earlier; the places that all indexed words of a phrase agree on are
its candidates.  There it must stand, word for word.

Everything is a column expression on a text's own words: the scan moves no rows.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Wording(NamedTuple):
    """A notice of the licence ``label``; ``key`` is the part that must be there word for word."""

    label: str
    notice: str
    key: str


def _phrase(label: str, words: str) -> Wording:
    return Wording(label, words, words)


#: Names by which licences are mentioned.
NAMES = (
    _phrase("gpl", "gnu general public license"),
    _phrase("apache", "apache license"),
    _phrase("cc-by", "cc by"),
    _phrase("mit", "mit license"),
)

#: Versions of licences, and sentences of their texts and of the notices they ask for.
NOTICES = (
    _phrase("agpl", "gnu affero general public license"),
    _phrase("apache-2.0", "apache license version 2 0"),
    Wording("apache-2.0", "you may not use this file except in compliance with the license", "except in compliance with the license"),
    Wording("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    _phrase("bsl-1.0", "boost software license version 1 0"),
    _phrase("cc-by-4.0", "cc by 4 0"),
    _phrase("cc-by-nc-4.0", "cc by nc 4 0"),
    _phrase("cc-by-sa-4.0", "cc by sa 4 0"),
    _phrase("cc-by", "creative commons attribution"),
    _phrase("cc0-1.0", "cc0 1 0 universal"),
    _phrase("epl-2.0", "eclipse public license v 2 0"),
    _phrase("gpl-2.0", "gnu general public license version 2"),
    _phrase("gpl-3.0", "gnu general public license version 3"),
    Wording("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee is hereby granted"),
    _phrase("lgpl", "gnu lesser general public license"),
    Wording("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Wording("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Wording("unlicense", "this is free and unencumbered software released into the public domain", "software released into the public domain"),
)

#: Indexed words of a wording.
RARE_WORDS = 3
#: What stands between words, once A-Z are in lower case.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text: runs of letters, digits and characters beyond ASCII, in lower case.

    The Kelvin sign is the one character that would turn into an ASCII letter of its own; it
    is kept apart, so that a word with it never equals one of the catalogue.
    """
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    return F.array_remove(F.split(lower, BREAKS), "")


def _literals(values: list) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _array(values: list[Column], kind: str) -> Column:
    """An array of this kind, also of no values."""
    return F.array(*values).cast(kind)


def rare_words(docs: DataFrame, catalogue: tuple[Wording, ...]) -> dict[Wording, list[tuple[str, int]]]:
    """For each wording the rarest words of its key phrase, rarest first, with their positions there.

    Rare is what few documents have; only words that stand once in the phrase are taken.  A
    wording whose key phrase has a word that no document has is left out: it can't be found.
    One row for each different word of the phrases comes to the driver.
    """
    vocabulary = sorted({word for wording in catalogue for word in wording.key.split()})
    found = docs.select(F.explode(F.array_intersect(words_of(F.col("text")), _literals(vocabulary))).alias("word")).groupBy("word").count()
    documents = {row["word"]: row["count"] for row in found.collect()}

    def index(words: list[str]) -> list[tuple[str, int]]:
        single = [(documents[word], word, i) for i, word in enumerate(words) if words.count(word) == 1]
        return [(word, i) for _, word, i in sorted(single)[:RARE_WORDS]]

    return {wording: index(wording.key.split()) for wording in catalogue if all(word in documents for word in wording.key.split())}


def _places(wording: Wording, index: list[tuple[str, int]]) -> Column:
    """Where the key phrase begins in ``words``: its rare words agree on the place and it is there word for word.

    ``rare_at`` holds the positions of all indexed words; both count from 0.
    """
    words = F.col("words")

    def starts(word: str, position: int) -> Column:
        return F.transform(F.filter("rare_at", lambda i: F.get(words, i) == word), lambda i: i - position)

    agreed = reduce(F.array_intersect, [starts(*posting) for posting in index])
    return F.filter(agreed, lambda start: reduce(Column.__and__, _same_words(start, wording.key.split())))


def _same_words(start: Column, phrase: list[str]) -> list[Column]:
    """For each word of the phrase whether it stands in ``words``, if the phrase begins at ``start``."""
    return [F.get(F.col("words"), start + i).eqNullSafe(word) for i, word in enumerate(phrase)]


def _likeness(wording: Wording, places: Column) -> Column:
    """The greatest share of the notice's words that stand around a place of its key phrase."""
    notice, key = wording.notice.split(), wording.key.split()
    ahead = next(i for i in range(len(notice)) if notice[i : i + len(key)] == key)
    same = F.transform(places, lambda start: reduce(Column.__add__, [found.cast("int") for found in _same_words(start - ahead, notice)]))
    return F.coalesce(F.array_max(same) / len(notice), F.lit(0.0))


def scan(docs: DataFrame, names: tuple[Wording, ...] = NAMES, notices: tuple[Wording, ...] = NOTICES) -> DataFrame:
    """``docs`` with the licences that each ``text`` mentions.

    Adds ``n_words``; ``n_base``, ``first_word`` and ``last_word``: the number of places that
    hold one of the ``names``, and the first and last word at which one begins (from 0,
    else NULL); ``base_labels``: the licences of those names; ``labels``: these and the ones
    of all ``notices`` found, sorted and joined by commas; and ``score``: the greatest share
    of a found wording's words that the text has (0 if none is found).  Other columns with
    these names are replaced.  A NULL text is an empty one; repeated rows give equal results.
    """
    index = rare_words(docs, (*names, *notices))
    catalogue, words = list(index), F.col("words")
    # A text without the rarest word of any wording is done with.
    rarest, indexed = (sorted({word for postings in index.values() for word, _ in postings[:count]}) for count in (1, RARE_WORDS))
    every = F.sequence(F.lit(0), F.size(words) - 1)
    rare_at = F.when(F.arrays_overlap(words, _literals(rarest)), F.filter(every, lambda i: F.get(words, i).isin(indexed)))
    found = docs.select(F.struct("*").alias("doc"), words_of(F.col("text")).alias("words"))
    found = found.withColumn("rare_at", rare_at if index else F.lit(None).cast("array<int>"))
    places = _array([_places(wording, index[wording]) for wording in catalogue], "array<array<int>>")
    found = found.withColumn("places", F.when(F.col("rare_at").isNotNull(), places))

    def place(of: Wording) -> Column:
        return F.get("places", F.lit(catalogue.index(of)))

    def labels(of: list[Wording]) -> Column:
        seen = _array([F.when(F.size(place(wording)) > 0, F.lit(wording.label)) for wording in of], "array<string>")
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(seen))), ",")

    named = [wording for wording in names if wording in index]
    base = F.coalesce(F.flatten(_array([F.coalesce(place(wording), F.array().cast("array<int>")) for wording in named], "array<array<int>>")), F.array().cast("array<int>"))
    likeness = F.array_max(_array([_likeness(wording, place(wording)) for wording in catalogue], "array<double>"))
    added = {
        "n_words": F.size(words).cast("long"),
        "n_base": F.size(base).cast("long"),
        "first_word": F.array_min(base).cast("long"),
        "last_word": F.array_max(base).cast("long"),
        "base_labels": labels(named),
        "labels": labels(catalogue),
        "score": F.when(F.col("places").isNotNull(), F.coalesce(likeness, F.lit(0.0))).otherwise(F.lit(0.0)),
    }
    # As fields of two columns, no name of ``docs`` is taken for one of those above.
    both = found.select("doc", F.struct(*[column.alias(name) for name, column in added.items()]).alias("scanned"))
    return both.select(*[F.col("doc").getField(name).alias(name) for name in docs.columns if name.lower() not in added], "scanned.*")
