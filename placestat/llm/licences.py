"""Licence notices in texts, exact or with a few edits.

A notice with k allowed edits is cut into k + 1 pieces; edits can spoil only
k of them, so every match holds one piece unchanged.  Pieces found in the
text give candidate places, and a bounded-error regular expression verifies
the words around each and reports where the match stands.  The words that
tell one licence from another may have no edit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Notice:
    """A phrase of lower-case words, the label it means, and how many character edits it may have.

    `named` is the part of the phrase that tells this licence from others: it
    must stand unchanged, as whole words.  The phrase must not go on with one
    of the words in `unless`.
    """

    phrase: str
    label: str
    edits: int = 0
    named: str = ""
    unless: tuple[str, ...] = ()

    @cached_property
    def pieces(self) -> list[tuple[int, bytes]]:
        """Offset and bytes of the k + 1 pieces; an exact notice is one piece with its spaces."""
        text = f" {self.phrase} ".encode() if not self.edits else self.phrase.encode()
        cuts = [len(text) * i // (self.edits + 1) for i in range(self.edits + 2)]
        return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        if not self.named:
            return regex.compile(rb"(?be)(?:%b){e<=%d}" % (regex.escape(self.phrase.encode()), self.edits))
        before, _, after = f" {self.phrase} ".partition(f" {self.named} ")
        parts = [rb"(?:%b){e<=%d}" % (regex.escape(part.strip().encode()), self.edits) if part.strip() else b"" for part in (before, after)]
        other = b"(?! (?:%b) )" % b"|".join(w.encode() for w in self.unless) if self.unless else b""
        return regex.compile(rb"(?be)%b(?<= )%b(?= )%b%b" % (
            parts[0] + b" " if parts[0] else b"", regex.escape(self.named.encode()), b" " + parts[1] if parts[1] else b"", other))


# Phrases that name a licence outright.
PHRASES = (Notice("mit license", "mit"), Notice("apache license", "apache"), Notice("general public license", "gpl"))
# Opening or operative words of common licence notices.
NOTICES = (
    Notice("released under the mit license", "mit", 2, "mit"),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 5),
    Notice("licensed under the apache license version 2 0", "apache", 3, "apache"),
    Notice("licensed under the gnu general public license version", "gpl", 4, "gnu general"),
    Notice("gnu lesser general public license", "lgpl", 2, "lesser"),
    Notice("gnu affero general public license", "agpl", 2, "affero"),
    Notice("redistribution and use in source and binary forms with or without modification", "bsd", 5),
    Notice("subject to the terms of the mozilla public license", "mpl", 3, "mozilla"),
    Notice("released under the mpl license", "mpl", 2, "mpl"),
    Notice("licensed under cc by nc nd 4 0", "cc-by-nc-nd", 1, "cc by nc nd"),
    Notice("licensed under cc by nc sa 4 0", "cc-by-nc-sa", 1, "cc by nc sa"),
    Notice("licensed under cc by nc 4 0", "cc-by-nc", 1, "cc by nc"),
    Notice("licensed under cc by nd 4 0", "cc-by-nd", 1, "cc by nd"),
    Notice("licensed under cc by sa 4 0", "cc-by-sa", 1, "cc by sa"),
    Notice("licensed under cc by 4 0", "cc-by", 1, "cc by"),
    Notice("creative commons attribution noncommercial", "cc-by-nc", 3, "noncommercial", ("sharealike", "noderivatives", "noderivs")),
    Notice("creative commons attribution noncommercial sharealike", "cc-by-nc-sa", 3, "noncommercial sharealike"),
    Notice("creative commons attribution noncommercial noderivatives", "cc-by-nc-nd", 3, "noncommercial noderivatives"),
    Notice("creative commons attribution sharealike", "cc-by-sa", 3, "attribution sharealike"),
    Notice("this is free and unencumbered software released into the public domain", "unlicense", 4),
    Notice("all rights reserved", "proprietary", 1),
)
# Stands in the header of many licences too, and means something only without them.
NO_LICENCE = "proprietary"
# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def find_notice(text: bytes, notice: Notice) -> Iterator[tuple[int, int, int]]:
    """(start, end, edits) of a notice's places in words joined and framed by single spaces.

    Places of one notice with edits don't overlap; exact phrases may.
    """
    if not notice.edits:
        _, piece = notice.pieces[0]
        at = text.find(piece)
        while at >= 0:
            yield at + 1, at + len(piece) - 1, 0
            at = text.find(piece, at + 1)
        return
    windows, ahead = [], max((len(word) + 2 for word in notice.unless), default=1)
    for offset, piece in notice.pieces:
        at = text.find(piece)
        while at >= 0:
            windows.append((max(0, at - offset - notice.edits), at - offset + len(notice.phrase) + notice.edits + ahead))
            at = text.find(piece, at + 1)
    done = 0
    for lo, hi in sorted(windows):
        while (lo := max(lo, done)) < hi and (m := notice.pattern.search(text, lo, hi)):
            if (edits := sum(m.fuzzy_counts)) <= notice.edits:
                yield m.start(), m.end(), edits
            done = max(m.end(), done + 1)


def scan_licences(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """(key, n_words, found) for every row, found listing each place of each notice.

    A place has its notice's label, whether the notice is exact, its first
    and last word (from 0), its number of edits and its similarity to the
    phrase (0 to 1).  Null and empty texts have no words and no places.
    """
    kind = docs.schema[key].dataType.simpleString()
    place = pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("first_word", pa.int64()),
                       ("last_word", pa.int64()), ("edits", pa.int32()), ("similarity", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for value in batch.column(1):
                words = (value.as_py() or "").encode().translate(TO_WORDS).split()
                joined = b" %b " % b" ".join(words)
                counts.append(len(words))
                places = [(n, *place) for n in notices for place in find_notice(joined, n)]
                if any(n.label != NO_LICENCE for n, *_ in places):
                    places = [place for place in places if place[0].label != NO_LICENCE]
                spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32) if places else np.zeros(0)
                first = np.searchsorted(spaces, [start for _, start, _, _ in places], "right") - 1
                last = np.searchsorted(spaces, [max(start + 1, end - 1) for _, start, end, _ in places]) - 1
                found.append([
                    {"label": n.label, "exact": not n.edits, "first_word": a, "last_word": b, "edits": edits,
                     "similarity": 1 - edits / len(n.phrase)}
                    for (n, _, _, edits), a, b in zip(places, first.tolist(), last.tolist(), strict=True)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(place))],
                names=["key", "n_words", "found"])

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(scan, f"key {kind}, n_words bigint, found array<struct<label string, exact boolean, "
                              "first_word bigint, last_word bigint, edits int, similarity double>>")
            .withColumnRenamed("key", key))
