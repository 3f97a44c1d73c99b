"""Licence texts found by a positional index of rare words, in plain DataFrame expressions.

Every licence phrase is looked up by its two rarest words. Where both stand in a file, their
places minus their places in the phrase have to agree on where the phrase begins. There the
whole phrase is verified.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence names that have to be reported wherever their words stand together.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Mandatory phrases of further licences, and of licence texts that don't name themselves.
PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A phrase with the places of its rarest and second-rarest word."""

    label: str
    words: tuple[str, ...]
    rarest: int
    second: int
    named: bool


def words_of(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters, digits and characters beyond ASCII; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def index_templates(docs: DataFrame) -> list[Template]:
    """Order each phrase's words by how few of the documents hold them (highest IDF first).

    Only counts of the phrases' own words reach the driver.
    """
    listed = {**NAMES, **PHRASES}
    vocabulary = sorted({word for phrase in listed for word in phrase.split()})
    held = docs.select(F.explode(F.array_intersect(words_of(F.col("text")), F.array(*map(F.lit, vocabulary)))).alias("word"))
    frequency = {row.word: row["count"] for row in held.groupBy("word").count().collect()}
    templates = []
    for phrase, label in listed.items():
        words = tuple(phrase.split())
        order = sorted(range(len(words)), key=lambda place: (frequency.get(words[place], 0), place))
        templates.append(Template(label, words, order[0], order[1], phrase in NAMES))
    return templates


def _starts(words: Column, places: Column, postings: dict[str, list[tuple[int, int]]]) -> Column:
    """(template, start) for every place of a word that the postings hold: its place minus the offset."""
    listed = F.create_map(*[x for word, entries in postings.items() for x in (F.lit(word), F.array(*[
        F.struct(F.lit(template).alias("template"), F.lit(offset).alias("offset")) for template, offset in entries]))])
    return F.flatten(F.transform(places, lambda at: F.transform(
        F.coalesce(F.element_at(listed, F.get(words, at)), F.array().cast("array<struct<template int, offset int>>")),
        lambda entry: F.struct(entry["template"].alias("template"), (at - entry["offset"]).alias("start")))))


def _postings(templates: list[Template], place: str) -> dict[str, list[tuple[int, int]]]:
    found: dict[str, list[tuple[int, int]]] = {}
    for number, template in enumerate(templates):
        offset = getattr(template, place)
        found.setdefault(template.words[offset], []).append((number, offset))
    return found


def scan_licenses(docs: DataFrame, templates: list[Template]) -> DataFrame:
    """Licence phrases in every whole text, one row for each row of ``docs``.

    ``found`` lists each phrase's ``label``, ``start`` (in words, from 0), ``size`` and whether it
    is one of the ``named`` licences. ``n_words`` counts the text's words. Null and empty texts
    have none. Columns other than ``doc_id`` and ``text`` are not read.
    """
    rarest, second = _postings(templates, "rarest"), _postings(templates, "second")
    listed = F.array(*[F.struct(
        F.lit(t.label).alias("label"), F.array(*map(F.lit, t.words)).alias("words"), F.lit(t.named).alias("named"))
        for t in templates])
    words = F.col("words")
    indexed = sorted({*rarest, *second})
    places = F.filter(F.transform(words, lambda word, at: F.when(word.isin(indexed), at)), lambda at: at.isNotNull())
    held = F.arrays_overlap("words", F.array(*map(F.lit, sorted(rarest))))
    none = F.array().cast("array<struct<label string, start int, size int, named boolean>>")

    def verified(candidate: Column) -> Column:
        phrase = F.get(listed, candidate["template"])["words"]
        return (candidate["start"] >= 0) & F.when(
            candidate["start"] >= 0, F.slice("words", candidate["start"] + 1, F.size(phrase)) == phrase)

    def described(candidate: Column) -> Column:
        template = F.get(listed, candidate["template"])
        return F.struct(template["label"].alias("label"), candidate["start"].alias("start"),
                        F.size(template["words"]).alias("size"), template["named"].alias("named"))

    return (docs.select("doc_id", words_of(F.col("text")).alias("words"))
            .withColumn("places", F.when(held, places))
            .withColumn("agreed", F.when(F.size("places") > 1, F.array_intersect(
                _starts(words, F.col("places"), rarest), _starts(words, F.col("places"), second))))
            .select("doc_id", F.size("words").cast("long").alias("n_words"), F.coalesce(
                F.transform(F.filter("agreed", verified), described), none).alias("found")))


def summarise_licenses(scanned: DataFrame) -> DataFrame:
    """Per row: places of named licences, their first and last word, and sorted distinct labels.

    ``score``, from 0 to 1, grows with the length of the longest phrase found: n / (n + 1) for
    n words, and 0 without any.
    """
    named = F.filter("found", lambda hit: hit["named"])
    joined = lambda hits: F.array_join(F.array_sort(F.array_distinct(hits["label"])), ",")
    longest = F.coalesce(F.array_max(F.col("found")["size"]), F.lit(0))
    return scanned.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(F.col("named")["start"]).cast("long").alias("first_word"),
        F.array_max(F.col("named")["start"]).cast("long").alias("last_word"),
        joined(F.col("named")).alias("base_labels"), joined(F.col("found")).alias("labels"),
        (longest / (longest + 1)).alias("score"))
