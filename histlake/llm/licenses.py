"""Licence scans with a suffix automaton of licence texts.

The words of all templates and phrases form one generalised suffix automaton. A text
runs through it word by word; at each word the automaton holds the longest run of
words ending there that occurs in any template. Long runs that follow each other in
one template are chained into spans, and a template covered well enough is a label;
where several templates claim the same words, the one covered best. Short phrases and
notices, which count only when whole, are found in the same pass.

Defined cases: a null text is empty; texts without a phrase, notice or template have no
labels, no first and last word, and the share of the best chain as score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from histlake.llm.rows import documents, whole_text

#: Phrases that name a licence, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Passages of licences and notices, with their label.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met""",
    "apache": """you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation""",
    "lgpl": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation""",
    "agpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General
        Public License as published by the Free Software Foundation""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
        commercial or non-commercial, and by any means""",
    "cc": """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this
        Creative Commons Public License. To the extent this Public License may be interpreted as a contract, You are granted the
        Licensed Rights in consideration of Your acceptance of these terms and conditions""",
    "boost": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
        transmit the Software, and to prepare derivative works of the Software""",
    "zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
        for any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose,
        including commercial applications, and to alter it and redistribute it freely""",
    "epl": """This program and the accompanying materials are made available under the terms of the Eclipse Public License""",
    "cddl": """The contents of this file are subject to the terms of the Common Development and Distribution License""",
    "ofl": """This Font Software is licensed under the SIL Open Font License, Version 1.1. This license is copied below, and is also
        available with a FAQ at""",
    "gfdl": """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation
        License""",
}

#: Short notices that name a licence or reserve all rights, with their label.
NOTICES = {
    "mit": ("licensed under MIT", "licensed under the MIT", "SPDX-License-Identifier: MIT"),
    "isc": ("ISC license", "SPDX-License-Identifier: ISC"),
    "bsd": ("BSD license", "BSD 2-clause", "BSD 3-clause", "2-clause BSD", "3-clause BSD", "BSD-style license", "SPDX-License-Identifier: 0BSD"),
    "apache": ("licensed under Apache", "licensed under the Apache", "Apache-2.0", "Apache Software License"),
    "gpl": ("GNU GPL", "GPLv2", "GPLv3", "GPL-2.0", "GPL-3.0", "GPL version 2", "GPL version 3"),
    "lgpl": ("Lesser General Public License", "Library General Public License", "GNU LGPL", "LGPLv2", "LGPLv3", "LGPL-2.1", "LGPL-3.0"),
    "agpl": ("Affero General Public License", "GNU AGPL", "AGPLv3", "AGPL-3.0"),
    "mpl": ("Mozilla Public License", "MPL 1.1", "MPL 2.0", "MPLv2"),
    "unlicense": ("the Unlicense", "unlicense.org", "SPDX-License-Identifier: Unlicense"),
    "boost": ("Boost Software License", "BSL-1.0"),
    "zlib": ("zlib license", "zlib/libpng license", "SPDX-License-Identifier: Zlib"),
    "epl": ("Eclipse Public License", "EPL-1.0", "EPL-2.0"),
    "cddl": ("Common Development and Distribution License", "CDDL-1.0", "CDDL-1.1"),
    "eupl": ("European Union Public License", "EUPL-1.1", "EUPL-1.2"),
    "ofl": ("Open Font License", "OFL-1.1"),
    "gfdl": ("GNU Free Documentation License", "GNU FDL", "GFDL"),
    "artistic": ("Artistic License", "Artistic-2.0"),
    "psf": ("Python Software Foundation License", "PSF license"),
    "wtfpl": ("Do What The Fuck You Want To Public License", "WTFPL"),
    "odbl": ("Open Database License", "ODbL"),
    "cc0": ("CC0", "Creative Commons Zero", "creativecommons.org/publicdomain/zero"),
    "public-domain": ("released into the public domain", "dedicated to the public domain", "placed in the public domain", "is in the public domain"),
    "all-rights-reserved": ("all rights reserved", "alle Rechte vorbehalten", "tous droits réservés", "todos los derechos reservados"),
}

#: The elements of Creative Commons licences after `by`, and how they are written in full.
CC_ELEMENTS = {
    "nc": ("noncommercial", "non commercial"),
    "sa": ("sharealike", "share alike"),
    "nd": ("noderivatives", "noderivs", "no derivatives", "no derivs"),
}
CC_LICENCES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
LONG_RUN = 4
LARGEST_GAP = 10
COVERED = 0.5


def words_of(text: str) -> list[bytes]:
    """Words of ASCII letters, digits and all other characters, with A-Z in lower case."""
    return WORD.findall(text.encode().lower())


def cc_notices(code: str) -> list[str]:
    """How a Creative Commons licence such as `by-nc` is named; a bare `cc by` may be about copies of a letter."""
    full = [" ".join(words) for words in product(("attribution",), *[CC_ELEMENTS[e] for e in code.split("-")[1:]])]
    short = [f"cc {code}"] if "-" in code else [f"under cc {code}", f"cc {code} license"]
    return [*short, *[f"cc {code} {v}" for v in CC_VERSIONS], f"creativecommons.org/licenses/{code}", *[f"creative commons {f}" for f in full]]


def all_notices() -> dict[str, str]:
    """Every notice with its label, in both spellings of `license`."""
    named = {**NOTICES, **{f"cc-{code}": cc_notices(code) for code in CC_LICENCES}}
    return {n.lower().replace("license", spelt): label for label, notices in named.items() for n in notices for spelt in ("license", "licence")}


@dataclass
class State:
    length: int = 0
    link: int = -1
    next: dict[bytes, int] = field(default_factory=dict)
    ends: list[tuple[int, int]] = field(default_factory=list)
    phrases: list[tuple[int, str]] = field(default_factory=list)
    notices: list[tuple[int, str]] = field(default_factory=list)


class Automaton:
    """All runs of words of the templates, with the places where each run ends."""

    def __init__(self, templates: dict[str, str], phrases: dict[str, str], notices: dict[str, str]):
        self.states = [State()]
        self.labels, self.sizes = list(templates), []
        for number, text in enumerate(templates.values()):
            words = words_of(text)
            self.sizes.append(len(words))
            self.insert(words, number)
        for text in (*phrases, *notices):
            self.insert(words_of(text), None)
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            self.states[state.link].ends.extend(state.ends)
        for text, label in phrases.items():
            self.state_of(text).phrases.append((len(words_of(text)), label))
        for text, label in notices.items():
            self.state_of(text).notices.append((len(words_of(text)), label))
        for state in sorted(self.states[1:], key=lambda s: s.length):
            state.phrases = state.phrases + self.states[state.link].phrases
            state.notices = state.notices + self.states[state.link].notices

    def state_of(self, text: str) -> State:
        at = 0
        for word in words_of(text):
            at = self.states[at].next[word]
        return self.states[at]

    def insert(self, words: list[bytes], template: int | None) -> None:
        """Adds all runs of `words`, which end at known places if they belong to a template."""
        last = 0
        for place, word in enumerate(words):
            last = self.extend(last, word)
            if template is not None:
                self.states[last].ends.append((template, place))

    def extend(self, last: int, word: bytes) -> int:
        known = self.states[last].next.get(word)
        if known is not None:
            return known if self.states[known].length == self.states[last].length + 1 else self.split(last, known, word)
        new = len(self.states)
        self.states.append(State(self.states[last].length + 1, 0))
        while last >= 0 and word not in self.states[last].next:
            self.states[last].next[word] = new
            last = self.states[last].link
        if last >= 0:
            known = self.states[last].next[word]
            fits = self.states[known].length == self.states[last].length + 1
            self.states[new].link = known if fits else self.split(last, known, word)
        return new

    def split(self, last: int, known: int, word: bytes) -> int:
        """Separates the shorter runs of a state, which have gained other places to end."""
        copy = len(self.states)
        self.states.append(State(self.states[last].length + 1, self.states[known].link, dict(self.states[known].next)))
        self.states[known].link = copy
        while last >= 0 and self.states[last].next.get(word) == known:
            self.states[last].next[word] = copy
            last = self.states[last].link
        return copy

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, str]], list[tuple[int, int, int]]]:
        """Phrases as (start, label), notices as (first, last, label), and the long runs as (end, length, state)."""
        states, phrases, notices, runs = self.states, [], [], []
        known = states[0].next
        at = length = 0
        for i, word in enumerate(words):
            if word not in known:
                if length >= LONG_RUN:
                    runs.append((i - 1, length, at))
                at = length = 0
                continue
            before = at, length
            while word not in states[at].next:
                at = states[at].link
                length = states[at].length
            at, length = states[at].next[word], length + 1
            if before[1] >= LONG_RUN and length <= before[1]:
                runs.append((i - 1, before[1], before[0]))
            phrases += [(i + 1 - n, label) for n, label in states[at].phrases if n <= length]
            notices += [(i + 1 - n, i, label) for n, label in states[at].notices if n <= length]
        if length >= LONG_RUN:
            runs.append((len(words) - 1, length, at))
        return phrases, notices, runs

    def places(self, state: int, length: int) -> list[tuple[int, int, int]]:
        """Where the end of a run occurs: template, place and the number of words, the longest for each template."""
        found, seen = [], set()
        while length >= LONG_RUN:
            ends = [(template, place, length) for template, place in self.states[state].ends if template not in seen]
            found += ends
            seen |= {template for template, _, _ in ends}
            state = self.states[state].link
            length = self.states[state].length
        return found

    def spans(self, runs: list[tuple[int, int, int]]) -> list[tuple[float, str, int, int]]:
        """Chains runs that continue in a template: covered share, label, first and last word."""
        chains, open_chain = [], {}
        for end, longest, state in runs:
            for template, place, length in self.places(state, longest):
                chain = open_chain.get(template)
                start, first = end - length + 1, place - length + 1
                if chain and first > chain["place"] - LONG_RUN and place > chain["place"] and start - chain["last"] <= LARGEST_GAP:
                    chain["covered"] += min(length, place - chain["place"])
                    chain["place"], chain["last"] = place, end
                else:
                    open_chain[template] = chain = {"template": template, "covered": length, "place": place, "first": start, "last": end}
                    chains.append(chain)
        return [(min(1.0, c["covered"] / self.sizes[c["template"]]), self.labels[c["template"]], c["first"], c["last"]) for c in chains]


def strongest(claims: list[tuple[float, str, int, int]], shared: int) -> set[tuple[int, int, str]]:
    """Of claims (strength, label, first, last) with `shared` words or more in common, the stronger, or both if equal."""
    kept = []
    for claim in sorted(claims, key=lambda c: c[2:]):
        meets = lambda: kept and min(kept[-1][3], claim[3]) - claim[2] + 1 >= shared
        while meets() and kept[-1][0] < claim[0]:
            kept.pop()
        if not meets() or kept[-1][0] == claim[0]:
            kept.append(claim)
    return {(first, last, label) for _, label, first, last in kept}


SCAN = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double, spans string"


def scan(docs: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES, notices: dict[str, str] | None = None) -> DataFrame:
    """Phrases, labels, score, and the spans (label:first:last) of templates and notices of every document.

    Without `notices`, those of `all_notices` are taken.
    """
    automaton = Automaton(templates, phrases, all_notices() if notices is None else notices)

    def run(batches):
        for batch in batches:
            out = defaultdict(list)
            for text in batch.column("text"):
                words = words_of(text.as_py())
                found, named, runs = automaton.scan(words)
                chains = automaton.spans(runs)
                quoted = strongest([c for c in chains if c[0] >= COVERED], LONG_RUN)
                spans = sorted(quoted | strongest([(last - first, label, first, last) for first, last, label in named], 1))
                starts, base = [s for s, _ in found], {label for _, label in found}
                row = (
                    len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                    ",".join(sorted(base | {s[2] for s in spans})), 1.0 if found or named else max((c[0] for c in chains), default=0.0),
                    ",".join(f"{label}:{first}:{last}" for first, last, label in spans),
                )
                for name, value in zip(NAMES, row):
                    out[name].append(value)
            columns = [pa.array(out[n], pa.float64() if n == "score" else pa.int64() if n in NAMES[:4] else pa.string()) for n in NAMES]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *NAMES])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, f"doc_id bigint, {SCAN}")


NAMES = [column.split()[0] for column in SCAN.split(", ")]


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return scan(documents(spark, tables_dir))
