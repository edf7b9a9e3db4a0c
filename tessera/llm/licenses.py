"""Licence notices inside documents.

Templates of known notices are looked up in overlapping windows of each text.
The windows of a template are a little longer than the template and start a
quarter of its length apart, so a passage that holds 80 % of a template's
shingles lies in a window whose similarity to it is over one half.  Sixteen
bands of one minimum hash then retrieve the template with a probability above
0.99999.  The exact share of its five-word shingles in the window decides.

A template of fewer than five words is one shingle of its own length, and is
looked up among all runs of so many words.

Only letters and digits count: punctuation is taken out of words, and comment
signs at the start of a line are no words.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import SHINGLE, shingle_hashes, slices, text_buffers, word_hashes

BANDS = 16
PERCENT = 80
_TURNS = np.random.default_rng(13).integers(1, 1 << 63, BANDS, dtype=np.uint64) | np.uint64(1)

_GNU = ("This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
        "the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
_GPL, _LGPL, _AGPL = "General Public License", "Lesser General Public License", "Affero General Public License"

# Licence, the notice that announces it, and phrases that tell it from its
# siblings: they must stand in a matched passage word for word.  Several notices
# may name one licence.
TEMPLATES = (
    ("MIT", "Released under the MIT License.", "MIT"),
    ("MIT", "Licensed under the MIT License.", "MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache", "2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at", "Apache License, Version 2.0"),
    ("GPL-3.0", f"This work is licensed under the GNU {_GPL}, version 3.", f"GNU {_GPL}", "version 3"),
    ("GPL-3.0-or-later", _GNU.format(what="program", name=_GPL, version=3), f"GNU {_GPL}", "version 3"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla", "2.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "Attribution 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", "BY-NC 4.0"),
    ("All rights reserved", "All rights reserved."),
    ("GPL-2.0", f"This work is licensed under the GNU {_GPL}, version 2.", f"GNU {_GPL}", "version 2"),
    ("GPL-2.0-or-later", _GNU.format(what="program", name=_GPL, version=2), f"GNU {_GPL}", "version 2"),
    ("LGPL-3.0-or-later", _GNU.format(what="library", name=_LGPL, version=3), _LGPL, "version 3"),
    ("LGPL-2.1-or-later", _GNU.format(what="library", name=_LGPL, version="2.1"), _LGPL, "version 2.1"),
    ("AGPL-3.0-or-later", _GNU.format(what="program", name=_AGPL, version=3), _AGPL, "version 3"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
                "this file except in compliance with the License.", "Mozilla", "1.1"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
     "Attribution-ShareAlike 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
     "Attribution-NonCommercial 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0.", "BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0.", "BY-SA 4.0"),
)


def _plain(texts: pa.Array) -> pa.Array:
    """The texts with nothing but letters, digits and white space."""
    return pc.replace_substring_regex(texts, r"[^\p{L}\p{M}\p{N} \t-\r]+", "")


def _places(text: str) -> np.ndarray:
    """The number that each word with letters or digits has among all words of the text."""
    words = pa.array(re.findall(r"[^ \t-\r]+", text), pa.string())
    return np.flatnonzero(pc.not_equal(_plain(words), "").to_numpy(zero_copy_only=False))


def _holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the words of a phrase follow each other among ``words``."""
    fits = np.ones(max(0, len(words) - len(phrase) + 1), bool)
    for k, word in enumerate(phrase):
        fits &= words[k : k + len(fits)] == word
    return bool(fits.any())


def _apart(found: list[tuple], known: list[np.ndarray]) -> list[tuple]:
    """Of a template's overlapping windows, only the one that holds most of it."""
    kept: list[tuple] = []
    for i, place, share in sorted(found, key=lambda m: (m[0], m[1], -m[2])):
        if kept and kept[-1][0] == i and place - kept[-1][1] < len(known[i]):
            if share > kept[-1][2]:
                kept[-1] = (i, place, share)
        else:
            kept.append((i, place, share))
    return sorted(kept, key=lambda m: (m[1], m[0]))


def _find(templates, percent: int):
    words, first = word_hashes(*text_buffers(_plain(pa.array([t[1] for t in templates], pa.string()))))
    phrases = [[word_hashes(*text_buffers(_plain(pa.array([p]))))[0] for p in t[2:]] for t in templates]
    shingle = np.minimum(np.diff(first), SHINGLE).tolist()  # words in a template's shingles
    known = [np.unique(shingle_hashes(words[a:b], np.array([0, b - a]))[0]) for a, b in zip(first[:-1], first[1:])]
    minima = [(k * _TURNS[:, None]).min(axis=1) for k in known]
    lengths: dict[int, dict[int, list[int]]] = {}  # templates by words in a shingle and number of shingles
    for i, k in enumerate(known):
        if len(k):
            lengths.setdefault(shingle[i], {}).setdefault(len(k), []).append(i)

    def candidates(grams: np.ndarray, wanted: dict[int, list[int]]):
        """(template, first shingle, end) of every window that shares a band."""
        for n, members in wanted.items():
            step = max(1, n // 4)
            across = -(-(n + step - 1) // step)  # steps in a window
            padded = np.r_[grams, np.full(-len(grams) % step + step * across, np.uint64(0))]
            found = np.zeros((len(members), -(-len(grams) // step)), bool)
            for band, turn in enumerate(_TURNS):
                turned = padded * turn
                turned[len(grams):] = np.iinfo(np.uint64).max
                least = turned.reshape(-1, step).min(axis=1)
                window = least[: found.shape[1]].copy()
                for k in range(1, across):
                    np.minimum(window, least[k : k + len(window)], out=window)
                for row, i in enumerate(members):
                    found[row] |= window == minima[i][band]
            for row, i in enumerate(members):
                for start in np.flatnonzero(found[row]) * step:
                    yield i, int(start), min(int(start) + step * across, len(grams))

    def run(batches):
        for batch in slices(batches, "text", 1 << 20):
            words, first = word_hashes(*text_buffers(_plain(batch["text"])))
            hits: list[list] = [[] for _ in range(batch.num_rows)]
            for length, wanted in lengths.items():
                grams, offsets = shingle_hashes(words, first, length)
                for i, start, end in candidates(grams, wanted):
                    while start < end:  # a window may span several texts
                        text = int(np.searchsorted(offsets, start, "right")) - 1
                        stop = min(end, int(offsets[text + 1]))
                        inside = np.flatnonzero(np.isin(grams[start:stop], known[i]))
                        share = len(np.unique(grams[start:stop][inside])) / len(known[i])
                        at = int(first[text]) + start - int(offsets[text])
                        passage = slice(at + inside[0], at + inside[-1] + length) if len(inside) else slice(0)
                        if 100 * share >= percent and all(_holds(words[passage], p) for p in phrases[i]):
                            hits[text].append((i, start + int(inside[0]) - int(offsets[text]), float(share)))
                        start = stop
            hits = [_apart(h, known) for h in hits]
            for text, found in enumerate(hits):
                if found:
                    places = _places(batch["text"][text].as_py())
                    hits[text] = [(i, int(places[place]), share) for i, place, share in found]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "licenses": pa.array([sorted({templates[i][0] for i, _, _ in h}) for h in hits], pa.list_(pa.string())),
                "matches": pa.array([[{"license": templates[i][0], "template": i, "first_word": place, "containment": share}
                                      for i, place, share in h] for h in hits],
                                    pa.list_(pa.struct([("license", pa.string()), ("template", pa.int32()),
                                                        ("first_word", pa.int64()), ("containment", pa.float64())])))})

    return run


def license_scan(docs: DataFrame, templates=TEMPLATES, percent: int = PERCENT) -> DataFrame:
    """Licences announced in each text, one row per input row: doc_id, licenses
    (sorted, distinct) and matches (license, number of the template, first word
    of the passage, share of the template's shingles found).  A null or empty
    text has none; repeated rows are scanned each on its own."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _find(tuple(templates), percent),
        "doc_id long, licenses array<string>, matches array<struct<license: string, template: int, first_word: long, containment: double>>")
