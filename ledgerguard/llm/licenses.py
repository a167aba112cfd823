"""License notices in texts, found by MinHash over overlapping windows and confirmed shingle by shingle."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Wording of common notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met",
}

SHINGLE = 5
#: Shingles in a cell; a window is three neighbouring cells, and one starts at each cell.
CELL = 4
WINDOW = 3 * CELL
MISS = 0.001
TEXTS_AT_ONCE = 256
PUNCTUATION = b"!\"#'()*+,-./:;<=>?[]_`{|}~"
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def band_count(similarity: float, miss: float = MISS) -> int:
    """Bands of one MinHash row each, so that sets of this Jaccard similarity meet in some band but for ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - similarity))


def shingle_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of the text's runs of five words, without case and punctuation."""
    words = (text or b"").lower().translate(None, PUNCTUATION).split()
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    mixed = np.zeros(n, np.uint64)
    for k, factor in enumerate(FACTORS):
        mixed = (mixed ^ hashed[k:k + n]) * factor
    return mixed ^ mixed >> np.uint64(32)


class NoticeFinder:
    """Retrieves and confirms notices."""

    def __init__(self, notices: dict[str, str], containment: float, seed: int = 5) -> None:
        # The rarest case that must be found: a notice of one shingle within a full window.
        bands = band_count(1 / WINDOW)
        rng = np.random.default_rng(seed)
        self.multipliers = rng.integers(0, 2**63, bands, np.uint64) * np.uint64(2) + np.uint64(1)
        self.containment = containment
        self.names = list(notices)
        self.sets = [np.unique(shingle_hashes(text.encode())) for text in notices.values()]
        # For each band, the notices that can give a window its least hash, and a table of those hashes' first 16 bits.
        # Any shingle of a notice can be the least where a window meets only part of it.
        self.least: list[dict[int, set[int]]] = [{} for _ in range(bands)]
        self.hint = np.zeros((bands, 1 << 16), bool)
        for notice, text in enumerate(notices.values()):
            shingles = shingle_hashes(text.encode())
            for band, factor in enumerate(self.multipliers):
                for value in (shingles * factor).tolist():
                    self.least[band].setdefault(value, set()).add(notice)
                    self.hint[band, value >> 48] = True

    def candidates(self, texts: list[np.ndarray]) -> set[tuple[int, int, int]]:
        """(text, first shingle of a window, notice) for windows that share a band with a notice."""
        shingles = np.concatenate(texts)
        sizes = np.array([len(text) for text in texts])
        cells = -(-sizes // CELL)
        owner = np.repeat(np.arange(len(texts)), cells)
        within = CELL * (np.arange(len(owner)) - np.repeat(cells.cumsum() - cells, cells))
        starts = np.repeat(sizes.cumsum() - sizes, cells) + within
        ends = np.full(len(owner), np.iinfo(np.uint64).max)
        found = set()
        for band, factor in enumerate(self.multipliers if len(owner) else ()):
            lows = np.minimum.reduceat(shingles * factor, starts)
            least = lows.copy()
            for k in range(1, WINDOW // CELL):  # a window ends with its text
                following = np.where(owner[k:] == owner[:-k], lows[k:], ends[k:])
                least[:-k] = np.minimum(least[:-k], following)
            for i in np.flatnonzero(self.hint[band][least >> np.uint64(48)]):
                found.update((int(owner[i]), int(within[i]), notice) for notice in self.least[band].get(int(least[i]), ()))
        return found

    def confirm(self, shingles: np.ndarray, start: int, notice: int) -> tuple[float, int, int] | None:
        """Share of the notice's shingles that the text has near a window, and where they lie."""
        wanted = self.sets[notice]
        first = max(0, start - len(wanted))
        near = shingles[first:start + WINDOW + len(wanted)]
        hits = np.flatnonzero(np.isin(near, wanted))
        share = len(np.unique(near[hits])) / len(wanted)
        return (share, first + int(hits[0]), first + int(hits[-1]) + SHINGLE) if share >= self.containment else None

    def find(self, texts: list[bytes | None]) -> list[tuple[int, str, float, int, int]]:
        """(text, notice, share of its shingles, first word, end word) of the notices in each text.

        Each notice counts once, at its fullest place; where two overlap, the fuller one stands.
        """
        hashed = [shingle_hashes(text) for text in texts]
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for text, start, notice in sorted(self.candidates(hashed)):
            place = self.confirm(hashed[text], start, notice)
            if place and place[0] > best.get((text, notice), (0,))[0]:
                best[text, notice] = place
        kept: list[tuple[int, int, float, int, int]] = []
        for (text, notice), (share, first, end) in sorted(best.items(), key=lambda one: (one[0][0], -one[1][0], one[0][1])):
            if not any(text == other[0] and first < other[4] and other[3] < end for other in kept[-len(self.names):]):
                kept.append((text, notice, share, first, end))
        return [(text, self.names[notice], *place) for text, notice, *place in kept]


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, containment: float = 0.8, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """License notices in every whole text: ``key``, license, containment, first_word and end_word.

    MinHash bands over overlapping windows of the text retrieve notices, with
    a chance under ``MISS`` of missing even a notice of one shingle; a notice
    counts if the text near the window holds at least ``containment`` of its
    five-word shingles. One row for each notice and row of ``docs``, at its
    fullest place (the first of equals); of overlapping notices the fuller one
    counts, then the first named. Null, empty and short texts have none;
    notices under five words are never found; other columns are ignored.
    """
    chosen = {name: words for name, words in (NOTICES if notices is None else notices).items() if len(shingle_hashes(words.encode()))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(chosen, containment)
        for batch in batches:
            rows = [(start + i, *match) for start in range(0, batch.num_rows, TEXTS_AT_ONCE)
                    for i, *match in finder.find(batch.column(1).slice(start, TEXTS_AT_ONCE).to_pylist())]
            at, *columns = zip(*rows, strict=True) if rows else [()] * 5
            kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), *map(pa.array, columns, kinds)],
                names=[key, "license", "containment", "first_word", "end_word"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("binary")).mapInArrow(
        run, f"`{key}` {kind}, license string, containment double, first_word long, end_word long")
