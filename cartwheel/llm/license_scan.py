"""License scans: which documents carry a known license, as its text, its standard header or a short notice.

Notices are compared with overlapping windows of each text, by the set of their runs of five words.
Windows as long as a notice get one minimum hash for each of BANDS bands; a window that shares a
minimum with a notice is a candidate. A window at most an eighth of its length away from a notice
shares at least 7/9 of all runs with it, so all BANDS bands miss it with a chance under 1 in 100,000.
Each candidate is then verified exactly: the share of the notice's runs that the place holds.
Licenses share wording, so a place goes to the notice with the most runs there, less those missing.

Words are runs of ASCII letters and digits and non-ASCII characters, with A to Z in lower case.

- Null and empty texts hold no notice. An empty table gives an empty result.
- A repeated row gives its findings again. Only `doc_id` and `text` are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm.bytescan import byte_class, lower_ascii, mix, shingle_hashes, span_hashes, text_bytes, word_spans
from cartwheel.llm.corpus import documents, map_batches

WIDTH = 5
BANDS = 8
CONTAINED = 0.75

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
    "as published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
    "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.")

#: Headers and short notices as they stand in files and pages, by SPDX license identifier.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License 2.0.",
        "Licensed under the Apache 2.0 license.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Distributed under the MIT License.",
        "Available under the MIT License.",
        "This project is MIT licensed.",
    ),
    "GPL-3.0-only": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License v3.0.",
    ),
    "GPL-2.0-only": ("This work is licensed under the GNU General Public License, version 2.",),
    "GPL-3.0-or-later": (_GNU.format(name="General Public License", version=3),),
    "GPL-2.0-or-later": (_GNU.format(name="General Public License", version=2),),
    "LGPL-3.0-or-later": (_GNU.format(name="Lesser General Public License", version=3),),
    "LGPL-2.1-or-later": (_GNU.format(name="Lesser General Public License", version="2.1"),),
    "AGPL-3.0-or-later": (_GNU.format(name="Affero General Public License", version=3),),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-4.0": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ),
    "CC-BY-SA-4.0": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.",),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.",),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Licensed under the ISC License.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}


@lru_cache(maxsize=1)
def known_notices() -> tuple[tuple[str, str], ...]:
    """(license, text) of all short notices, headers and full license texts."""
    files = sorted((resources.files("cartwheel.llm") / "licenses").iterdir(), key=lambda file: file.name)
    full = [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files if file.name.endswith(".txt")]
    return (*((name, text) for name, texts in NOTICES.items() for text in texts), *full)


SCHEMA = "doc_id long, license string, contained double, first_word long, last_word long"

_WORD = byte_class(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets, _WORD)
    return shingle_hashes(span_hashes(data, starts, ends), first, WIDTH)


def _band(hashes: np.ndarray, band: int) -> np.ndarray:
    return mix(hashes ^ np.uint64((band + 1) * 0xA24BAED4963EE407 % 2**64))


class NoticeIndex:
    """The notices' runs of words, and their minimum hashes in each band, by window length."""

    def __init__(self, notices: tuple[tuple[str, str], ...]) -> None:
        self.names, self.runs = [], []
        self.by_length: dict[int, list[int]] = {}
        for name, text in notices:
            found, _ = _shingles(*text_bytes(pa.array([text])))
            runs = np.unique(found)
            if len(runs) and not any(np.array_equal(runs, other) for other in self.runs):
                self.by_length.setdefault(len(runs), []).append(len(self.runs))
                self.names.append(name)
                self.runs.append(runs)
        self.least = [[_band(runs, band).min() for band in range(BANDS)] for runs in self.runs]

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(notice, starts of windows that share a minimum hash with it)."""
        found: dict[int, list[np.ndarray]] = {}
        for band in range(BANDS):
            values = _band(hashes, band)
            eighths = np.minimum.reduceat(values, np.arange(0, len(values), 8))
            for length, notices in self.by_length.items():
                step = max(1, length // 4)
                if step >= 8:  # long windows are put together from minima of eight
                    step -= step % 8
                    lows = np.minimum.reduceat(eighths, np.arange(0, len(eighths), step // 8))
                else:
                    lows = np.minimum.reduceat(values, np.arange(0, len(values), step)) if step > 1 else values
                least = lows.copy()
                for k in range(1, -(-length // step)):
                    np.minimum(least[:-k], lows[k:], out=least[:-k])
                for notice in notices:
                    found.setdefault(notice, []).append(np.flatnonzero(least == self.least[notice][band]) * step)
        for notice, starts in found.items():
            yield notice, np.unique(np.concatenate(starts))

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, str, float, int, int]]:
        """(text, license, share contained, first and last word) of every license found, best place only."""
        hashes, first = _shingles(data, offsets)
        places: dict[tuple[int, int, int, int], tuple[tuple, np.ndarray]] = {}
        if not len(hashes):
            return []
        for notice, starts in self.candidates(hashes):
            runs = self.runs[notice]
            for start in starts.tolist():
                low, high = max(0, start - len(runs)), start + 2 * len(runs)
                at = low + np.flatnonzero(np.isin(hashes[low:high], runs))
                owner = np.searchsorted(first, at, "right") - 1
                for text in np.unique(owner).tolist():
                    own = at[owner == text]
                    held = len(np.unique(hashes[own]))
                    if held >= CONTAINED * len(runs):
                        begin, end = int(own[0] - first[text]), int(own[-1] - first[text])
                        rank = (len(runs) - 2 * held, begin, -end)
                        places[text, notice, begin, end] = (rank, own)
        taken = np.zeros(len(hashes), bool)
        best: dict[tuple[int, str], tuple[float, int, int]] = {}
        for (text, notice, begin, end), (_, own) in sorted(places.items(), key=lambda item: (item[1][0], item[0])):
            if 2 * taken[own].sum() < len(own):
                taken[own] = True
                share = len(np.unique(hashes[own])) / len(self.runs[notice])
                best.setdefault((text, self.names[notice]), (share, begin, end + WIDTH - 1))
        return [(text, name, *place) for (text, name), place in sorted(best.items())]


@lru_cache(maxsize=4)
def _index(notices: tuple[tuple[str, str], ...]) -> NoticeIndex:
    return NoticeIndex(notices)


def scan_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """One row for each document and license it carries, with the best place in words.

    `notices` are (license, text) pairs, the known ones unless given.
    """
    listed = known_notices() if notices is None else notices

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(listed)
        for batch in batches:
            ids = batch.column("doc_id")
            data, offsets = text_bytes(batch.column("text"))
            i = 0
            while i < len(ids):
                last = max(i + 1, int(np.searchsorted(offsets, offsets[i] + (1 << 20), "right")) - 1)
                found = index.scan(data[offsets[i] : offsets[last]], offsets[i : last + 1] - offsets[i])
                texts, names, shares, begins, ends = zip(*found) if found else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([i + t for t in texts], pa.int64())), pa.array(names, pa.string()),
                     pa.array(shares, pa.float64()), pa.array(begins, pa.int64()), pa.array(ends, pa.int64())],
                    ["doc_id", "license", "contained", "first_word", "last_word"])
                i = last

    return docs.select("doc_id", "text").transform(map_batches, run, SCHEMA)


def scan_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses found in all documents."""
    return scan_licenses(documents(spark, data_dir))
