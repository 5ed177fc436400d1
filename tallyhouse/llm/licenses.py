"""Licence notices in texts, found by votes of word sequences for the diagonals they share with known notices."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.words import ALPHANUMERIC_FOLDED, Words, _block, ngram_hashes, text_blocks

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
"""Phrases that name a licence wherever they stand, and their labels."""
NOTICES = {
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "gpl-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "lgpl-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "lgpl-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "lgpl-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "agpl-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "agpl-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "apache-2.0-header": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-4.0": "Licensed under CC BY 4.0.",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-sa-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "cc-by-nd-4.0": "Licensed under CC BY-ND 4.0.",
    "cc-by-nc-nd-4.0": "Licensed under CC BY-NC-ND 4.0.",
    "mit-notice": "Released under the MIT License.",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
}
"""Wordings of licence notices, by label."""
DECIDING = {
    "gpl-3.0": ["gnu general", "version 3"], "gpl-2.0": ["gnu general", "version 2"], "gpl-header": ["gnu general"],
    "lgpl-3.0": ["gnu lesser", "version 3"], "lgpl-2.1": ["gnu lesser", "version 2 1"], "lgpl-header": ["gnu lesser"],
    "agpl-3.0": ["gnu affero", "version 3"], "agpl-header": ["gnu affero"], "apache-2.0": ["version 2 0"],
    "cc-by-4.0": ["by 4 0"], "cc-by-nc-4.0": ["by nc 4 0"], "cc-by-sa-4.0": ["by sa 4 0"], "cc-by-nd-4.0": ["by nd 4 0"],
    "cc-by-nc-sa-4.0": ["by nc sa 4 0"], "cc-by-nc-nd-4.0": ["by nc nd 4 0"],
}
"""Words that tell a notice from those of other licences: a span must hold them just so, whatever else differs."""
GRAM_WORDS = 3
NEIGHBOUR = 2
"""Diagonals up to so many words apart belong to one span with inserted or missing words."""
MIN_COVERED = 0.8
"""The part of a notice's words that a span must hold."""


def license_spans(docs: DataFrame, notices: dict[str, str] = NOTICES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Phrases and notices in every text: one row for each document with its id, n_words, phrases and spans.

    phrases holds label and start (in words) of every place of a phrase; spans
    holds label, start, end and covered, the part of the notice's words found
    there. Every window of GRAM_WORDS words of every text is joined with the
    notices' windows. Hits vote for their diagonal, the distance between their
    places; neighbouring diagonals are merged, and spans with too few of the
    notice's words, or without its DECIDING words, are dropped. Null and empty texts have no words and no finds.
    Rows with the same id count as one document.
    """
    grams = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    grams = grams.mapInArrow(_grams, f"id {grams.dtypes[0][1]}, at int, gram long, n_words long, phrases array<struct<label string, start long>>, deciding array<struct<label string, start long>>")
    spark = docs.sparkSession
    known = spark.createDataFrame(_positions(notices), "gram long, label string, place int, size int")
    hits = grams.join(F.broadcast(known), "gram", "left").filter("label is not null or n_words is not null")
    votes = hits.groupBy("id", "label", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.max("n_words").alias("n_words"), F.max("phrases").alias("phrases"), F.max("deciding").alias("deciding"), F.max("size").alias("size"), F.min("at").alias("start"), F.max("at").alias("last"), F.collect_set("place").alias("places")
    )
    line = Window.partitionBy("id", "label").orderBy("diagonal", "start")
    apart = (F.col("diagonal") - F.lag("diagonal").over(line) > NEIGHBOUR) | (F.abs(F.col("start") - F.lag("last").over(line)) > 2 * F.col("size"))
    merged = votes.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(line)).groupBy("id", "label", "span").agg(
        F.max("n_words").alias("n_words"), F.max("phrases").alias("phrases"), F.max("deciding").alias("deciding"), F.max("size").alias("size"), F.min("start").alias("start"), (F.max("last") + GRAM_WORDS).alias("end"), F.flatten(F.collect_list("places")).alias("places")
    )
    words = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + GRAM_WORDS - 1)))))
    checked = merged.withColumn("covered", words / F.greatest("size", F.col("end") - F.col("start")))
    found = F.when(F.col("covered") >= MIN_COVERED, F.struct("label", F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"), "covered"))
    result = checked.groupBy("id").agg(F.max("n_words").alias("n_words"), F.max("phrases").alias("phrases"), F.max("deciding").alias("deciding"), F.collect_list(found).alias("spans"))
    return result.select(F.col("id").alias(id_column), "n_words", "phrases", F.filter("spans", _decided).alias("spans"))


def _decided(span: Column) -> Column:
    """Whether all deciding words of a span's notice stand in it, or right after it where a word was put in between."""
    inside = lambda x: (x["start"] >= span["start"]) & (x["start"] <= span["end"] + NEIGHBOUR)
    there = F.transform(F.filter("deciding", inside), lambda x: x["label"])
    wanted = [(span["label"] != label) | (F.size(F.array_except(F.array(*map(F.lit, words)), there)) == 0) for label, words in DECIDING.items()]
    return reduce(and_, wanted)


def _words(text: str) -> Words:
    row = pa.RecordBatch.from_arrays([pa.array([text])], ["text"])
    return _block(row, [text.encode()]).words(ALPHANUMERIC_FOLDED)


def _positions(notices: dict[str, str]) -> list[tuple[int, str, int, int]]:
    """Each window of each notice: hash, label, place and the notice's length in words."""
    out = []
    for label, text in notices.items():
        words = _words(text)
        hashes, at = ngram_hashes(words, GRAM_WORDS)
        out += [(int(h), label, int(place), len(words.hash)) for h, place in zip(hashes.view(np.int64), at, strict=True)]
    return out


def _places(words: Words, first: np.ndarray, wanted: list[tuple[str, np.ndarray]]) -> list[list[dict]]:
    """For each text, the label and start of every place of the wanted word sequences."""
    places: list[list[dict]] = [[] for _ in range(len(first) - 1)]
    for label, phrase in wanted:
        at = np.flatnonzero(words.hash == phrase[0])
        at = at[at + len(phrase) <= len(words.hash)]
        for k, word in enumerate(phrase):
            at = at[(words.hash[at + k] == word) & (words.text[at + k] == words.text[at])]
        for i in at.tolist():
            text = int(words.text[i])
            places[text].append({"label": label, "start": i - int(first[text])})
    return places


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows of all texts, and one row for each text with its word count, phrases and deciding words."""
    phrases = [(label, _words(phrase).hash) for phrase, label in PHRASES.items()]
    deciding = [(phrase, _words(phrase).hash) for phrase in sorted({x for some in DECIDING.values() for x in some})]
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
    for block in text_blocks(batches):
        words = block.words(ALPHANUMERIC_FOLDED)
        texts = len(block.first) - 1
        first = np.searchsorted(words.text, np.arange(texts + 1))
        names = ["id", "at", "gram", "n_words", "phrases", "deciding"]
        ids = block.rows.column(0)
        found = [pa.array(_places(words, first, wanted), kind) for wanted in (phrases, deciding)]
        yield pa.RecordBatch.from_arrays([ids, pa.nulls(texts, pa.int32()), pa.nulls(texts, pa.int64()), pa.array(np.diff(first)), *found], names)
        hashes, at = ngram_hashes(words, GRAM_WORDS)
        text = words.text[at]
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(text)), pa.array((at - first[text]).astype(np.int32)), pa.array(hashes.view(np.int64)), pa.nulls(len(at), pa.int64()), pa.nulls(len(at), kind), pa.nulls(len(at), kind)], names)
