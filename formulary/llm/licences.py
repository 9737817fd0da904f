"""Find licence notices in documents by how well known notices help to compress them.

Sentences with a licence term are candidates, with the lines and sentences around them as far
as a known notice goes on there.  Each is compressed alone and with every
known notice as a raw dictionary; the notices that save most come first.  A saving
only shows likeness, and notices of one family differ in a word or a number.  So the best
notices are compared word by word, and the differences decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Common wordings of licence notices: (licence, kind, text).
NOTICES = (
    ("MIT", "permissive", "Released under the MIT License."),
    ("MIT", "permissive", "Licensed under the MIT License."),
    ("MIT", "permissive", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("Apache-2.0", "permissive", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "permissive", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "permissive", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-3.0", "copyleft", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "copyleft", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "copyleft", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "copyleft", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "copyleft", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "copyleft", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-3.0", "copyleft", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "copyleft", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "permissive", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "copyleft", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "restricted", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "restricted", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "permissive", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "restricted", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "copyleft", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "restricted", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "restricted", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "restricted", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("ISC", "permissive", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("EPL-2.0", "copyleft", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."),
    ("Unlicense", "public domain", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "public domain", "This work is dedicated to the public domain under CC0 1.0."),
    ("proprietary", "restricted", "All rights reserved."),
)
TERMS = re.compile(r"(?i)licen[sc]|copyright|rights reserved|permission is hereby|redistribut|public\W{1,8}domain|creative commons|\bCC[ -]?(?:BY|0)")
WORD = re.compile(r"[^\W_]+")
#: Words that tell licences of one family apart.
QUALIFIERS = {"sharealike", "noderivatives", "noncommercial", "lesser", "affero"}
#: Best notices, by saving, that are compared word by word; further ones only until one is confirmed.
COMPARED = 4
#: Share of a notice's words that may be missing from the candidate.
MAX_MISSING = 0.1


def _words(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


def _compared(notice: list[str], words: list[str]) -> tuple[int, int, int] | None:
    """Words that differ, first and last word of the notice in ``words``; None if it is not confirmed there."""
    parts = SequenceMatcher(None, notice, words, autojunk=False).get_opcodes()
    equal = [p for p in parts if p[0] == "equal"]
    missing = [w for kind, a, b, _, _ in parts if kind != "equal" for w in notice[a:b]]
    inside = [w for kind, a, _, c, d in parts if kind != "equal" and 0 < a < len(notice) for w in words[c:d]]
    most = MAX_MISSING * len(notice)
    if not equal or len(missing) > most or len(inside) > most or any(w.isdigit() or len(w) <= 2 or w in QUALIFIERS for w in missing + inside):
        return None
    return len(missing) + len(inside), equal[0][3], equal[-1][4] - 1


class NoticeRanker:
    """Known notices, ready as dictionaries."""

    def __init__(self, notices: tuple[tuple[str, str, str], ...] = NOTICES):
        self.notices = [(name, kind, _words(text)) for name, kind, text in notices]
        self.distinct = [set(words) for _, _, words in self.notices]
        #: Characters on each side of a term that may belong to its notice, with room for indents and comment signs.
        self.reach = 4 * max(len(text) for _, _, text in notices)
        self.alone = zstandard.ZstdCompressor(level=19, write_content_size=False)
        self.helped = [
            zstandard.ZstdCompressor(level=19, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for _, _, text in notices
        ]

    def best(self, text: str) -> tuple[str | None, str | None, float, int]:
        """Licence and kind, or None if no notice is confirmed; saving; words that differ.

        A notice is confirmed if the candidate holds nearly all of its words in order and
        neither side has a number or a qualifier that the other lacks there.
        """
        data, words = text.encode(), _words(text)
        alone = len(self.alone.compress(data))
        saving = [1 - len(c.compress(data)) / alone for c in self.helped]
        order = sorted(range(len(saving)), key=lambda i: -saving[i])
        found, known = [], set(words)
        for rank, i in enumerate(order):
            if saving[i] <= 0 or found and rank >= COMPARED:
                break
            if len(self.distinct[i] - known) > MAX_MISSING * len(self.notices[i][2]):
                continue
            name, kind, notice = self.notices[i]
            same = _compared(notice, words)
            if same:
                found.append((same[0], -len(notice), name, kind, saving[i]))
        if found:
            differ, _, name, kind, best = min(found)
            return name, kind, best, differ
        return None, None, saving[order[0]], len(words)

    def around(self, text: str, at: int, done: int) -> tuple[int, int]:
        """Start and end of the sentences and lines that hold the notice at ``at``, none of them before ``done``."""
        places = list(WORD.finditer(text, max(done, at - self.reach), at + self.reach))
        words = [m.group().lower() for m in places]
        known, longest, span = set(words), 0, (at, at)
        for (_, _, notice), distinct in zip(self.notices, self.distinct):
            if len(notice) > longest and len(distinct - known) <= MAX_MISSING * len(notice):
                same = _compared(notice, words)
                if same and places[same[1]].start() <= at < places[same[2]].end():
                    longest, span = len(notice), (places[same[1]].start(), places[same[2]].start())
        return max(done, _sentence_around(text, span[0])[0]), _sentence_around(text, span[1])[1]


def scan_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per sentence with a licence term, with the notice it carries if one is confirmed.

    A notice that goes on over several lines or sentences gives one row.
    ``start`` counts characters from zero.  Texts without such a sentence, NULL and empty
    ones too, give no row.  Repeated rows give their notices each.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranker, known = NoticeRanker(), {}
        for batch in batches:
            rows, at = [], []
            for i, value in enumerate(batch.column(1)):
                content, done = value.as_py() or "", 0
                for term in TERMS.finditer(content):
                    if term.start() < done:
                        continue
                    sentence = ranker.around(content, term.start(), done)
                    done = sentence[1]
                    notice = content[sentence[0] : sentence[1]]
                    if notice not in known:
                        if len(known) >= 10_000:
                            known.clear()
                        known[notice] = ranker.best(notice)
                    at.append(i)
                    rows.append((sentence[0], notice, *known[notice]))
            columns = list(zip(*rows)) if rows else [()] * 6
            kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "start", "notice", "licence", "kind", "saving", "differing_words"],
            )

    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(scan, f"doc_id {kind}, start long, notice string, licence string, kind string, saving double, differing_words long")


_END = re.compile(r"[.;:!?]+(?=\s)|\n")


def _sentence_around(text: str, at: int) -> tuple[int, int]:
    """Start and end of the sentence or line that holds position ``at``."""
    start, reach = 0, 256
    while at > 0:
        lo = max(0, at - reach)
        ends = [m.end() for m in _END.finditer(text, lo, at)]
        if ends or lo == 0:
            start = ends[-1] if ends else 0
            break
        reach *= 4
    end = _END.search(text, at)
    stop = end.end() if end else len(text)
    while start < at and text[start].isspace():
        start += 1
    return start, stop - (stop > at and text[stop - 1] == "\n")
