"""Licence notices in documents, by Dice similarity over word bigrams.

Passages of a text, wherever they begin and across line breaks, are compared
with short notices and with full licence texts: twice the shared bigrams over
the bigrams of both. A passage can only reach the threshold if it is neither
much shorter nor much longer than the template, so each template has its own
range of lengths. A template is tried only on texts that hold enough of its
bigrams. All of it happens within a row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

LEAST_DICE = 0.8

# Passages begin and end at every word; for long templates, at so many steps of
# their length. What a step may add to a passage is not held against it.
STEPS = 64

# Notices as projects write them, by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
                   "this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
)

# Full texts, in files named by SPDX identifier.
FULL_TEXTS = tuple((path.stem, path.read_text("utf-8"))
                   for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")))
TEMPLATES = NOTICES + FULL_TEXTS


def _normal_words(text: Column) -> Column:
    """Lower-case words of letters, digits and inner points, as in "2.0"."""
    return F.array_remove(
        F.split(F.regexp_replace(F.lower(text), "\\.(?![0-9])", " "), "[^\\p{L}\\p{N}.]+"), "")


def _once(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)``, with the value computed a single time."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def _bigrams(words: Column) -> Column:
    """Hashes of neighbouring words, in their order."""
    return _once(words, lambda all_words: F.slice(
        F.transform(all_words, lambda w, i: F.xxhash64(w, F.get(all_words, i + 1))),
        F.lit(1), F.greatest(F.size(all_words) - 1, F.lit(0))))


def _templates(docs: DataFrame, templates: tuple[tuple[str, str], ...]) -> list[Row]:
    return (docs.sparkSession.createDataFrame(list(templates), "license string, notice string")
            .select("license", _bigrams(_normal_words(F.col("notice"))).alias("bigrams"))
            .select("license", F.array_distinct("bigrams").alias("bigrams"), F.size("bigrams").alias("length"))
            .where("length > 0").collect())


def _as_column(template: Row, least: float) -> Column:
    """A constant with the template's bigrams and the bounds of its passages."""
    size, step = len(template["bigrams"]), max(1, template["length"] // STEPS)
    share = least / (2 - least)  # of the smaller set in the larger, at the threshold
    bounds = {"size": size, "step": step, "need": int(-(-size * share // 1)),
              "shortest": max(1, int(template["length"] * share)),
              "longest": int(template["length"] / share) + 2 * step}
    hashes = F.split(F.lit(",".join(map(str, template["bigrams"]))), ",").cast("array<bigint>")
    return F.struct(F.lit(template["license"]).alias("license"), hashes.alias("bigrams"),
                    *[F.lit(value).alias(name) for name, value in bounds.items()])


def _matches(bigrams: Column, template: Column, least: float) -> Column:
    """Passages similar to a template; those with most shared bigrams sort first."""
    spare = template["step"] - 1  # by which a passage may be too long at either end

    def compared(start: Column, length: Column) -> Column:
        def match(passage: Column) -> Column:
            def rated(common: Column) -> Column:
                own = F.greatest(F.size(passage) - 2 * spare, common)
                return F.struct((-common).alias("order"), (-2 * common / (own + template["size"])).alias("dice"),
                                (start + spare).alias("start"), (start + length - spare).alias("end"),
                                template["license"].alias("license"))
            return _once(F.size(F.array_intersect(passage, template["bigrams"])), rated)
        return _once(F.array_distinct(F.slice(bigrams, start, length)), match)

    starts = F.filter(F.sequence(F.lit(1), F.size(bigrams), template["step"]), lambda i: (
        template["step"] > 1) | F.array_contains(template["bigrams"], F.get(bigrams, i - 1)))
    lengths = F.sequence(template["shortest"], template["longest"], template["step"])
    return F.flatten(F.transform(starts, lambda start: F.filter(
        F.transform(lengths, lambda length: compared(start, length)), lambda m: m["dice"] <= -least)))


def _apart(matches: Column) -> Column:
    """The best of every set of overlapping passages."""
    def add(chosen: Column, new: Column) -> Column:
        taken = F.exists(chosen, lambda old: (new["start"] < old["end"]) & (old["start"] < new["end"]))
        return F.when(taken, chosen).otherwise(F.concat(chosen, F.array(new)))
    return _once(F.sort_array(matches), lambda m: F.aggregate(m, F.slice(m, 1, 0), add))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    templates: tuple[tuple[str, str], ...] = TEMPLATES,
                    least: float = LEAST_DICE) -> DataFrame:
    """One row per row of ``docs`` with its licences.

    Returns the id, ``n_notices`` (passages that match a template),
    ``licenses`` (their identifiers, sorted) and ``dice`` (the best match, 0
    without one). Where passages overlap, the one that shares most bigrams
    with its template counts. A null text has no notice.
    """
    known = _templates(docs, templates)
    constants = F.array(*[_as_column(template, least) for template in known])
    hashes = sorted({bigram for template in known for bigram in template["bigrams"]})

    def found(bigrams: Column) -> Column:
        def possible(shared: Column) -> Column:
            return F.filter(constants, lambda t: (F.size(shared) >= t["need"]) & (
                F.size(F.array_intersect(t["bigrams"], shared)) >= t["need"]))
        tried = _once(F.array_distinct(F.filter(bigrams, lambda x: x.isin(hashes))), possible)
        return _apart(F.flatten(F.transform(tried, lambda t: _matches(bigrams, t, least))))

    def summary(notices: Column) -> Column:
        return F.struct(F.size(notices).cast("long").alias("n_notices"),
                        F.array_sort(F.array_distinct(notices["license"])).alias("licenses"),
                        F.coalesce(-F.array_min(notices["dice"]), F.lit(0.0)).alias("dice"))

    bigrams = _bigrams(_normal_words(F.coalesce(F.col(text_col), F.lit(""))))
    rows = docs.select(F.col(id_col), _once(_once(bigrams, found), summary).alias("found"))
    return rows.select(F.col(id_col), "found.n_notices", "found.licenses", "found.dice")
