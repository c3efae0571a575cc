"""License notices in documents, found by templates with optional and replaceable wording.

A template is ordinary text with two marks: ``[...]`` is wording that may be left out, and ``<n>`` stands
for up to n words of any kind (names, years). Templates compile to small token automata. A notice counts
when all its mandatory words stand in order and match exactly, however the optional parts are filled. Of the
notices that start at one word the longest counts, so a restricted variant does not pass for the freer license.
The MIT and BSD licenses are compared as whole texts; the others are known by their name or usual notice.
Texts are scanned as word hashes, so automata only run where a template's first word occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from llm.common import read_documents
from llm.textscan import LETTER_OR_DIGIT, scan, slices

#: Wording that is always reported, wherever its words stand one after another.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_BSD_START = ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
              "following conditions are met [1] [a] redistributions of source code must retain the above copyright notice this "
              "list of conditions and the following disclaimer [2] [b] redistributions in binary form must reproduce the above "
              "copyright notice this list of conditions and the following disclaimer in the documentation and or other materials "
              "provided with the distribution ")
_BSD_ADVERTISING = ("[3] [c] all advertising materials mentioning features or use of this software must display the following "
                    "acknowledgement this product includes software developed by <20> ")
_BSD_END = ("[3] [4] [c] [d] [neither the name of <15> nor the names of <3> contributors may be used to endorse or promote products "
            "derived from this software without specific prior written permission] this software is provided by <15> as is "
            "and any express or implied warranties including but not limited to the implied warranties of merchantability and "
            "fitness for a particular purpose are disclaimed in no event shall <15> be liable for any direct indirect incidental "
            "special exemplary or consequential damages including but not limited to procurement of substitute goods or "
            "services loss of use data or profits or business interruption however caused and on any theory of liability "
            "whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use "
            "of this software even if advised of the possibility of such damage")
_MIT = ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
        "files the software to deal in the software without restriction including without limitation the rights to use copy "
        "modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the "
        "software is furnished to do so subject to the following conditions the above copyright notice and this permission "
        "notice [including the next paragraph] shall be included in all copies or substantial portions of the software the "
        "software is provided as is without warranty of any kind express or implied including but not limited to the "
        "warranties of merchantability fitness for a particular purpose and noninfringement in no event shall <15> be liable "
        "for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in "
        "connection with the software or the use or other dealings in the software")

#: Notices in common use, by the label they give.
TEMPLATES = {
    "apache-2": ["licensed under the apache license version 2 [0] [the license]"],
    "bsd": [_BSD_START + _BSD_END, "[released] under the [<1>] bsd [2] [3] [clause] license"],
    "bsd-4": [_BSD_START + _BSD_ADVERTISING + _BSD_END],
    "cc-by": ["licensed under [a] [the] cc by [4] [3] [0] [license]",
              "creative commons attribution [4] [3] [0] [international] license"],
    "cc-by-nc": ["licensed under [a] [the] cc by nc [4] [3] [0]",
                 "creative commons attribution noncommercial [4] [3] [0] [international] license"],
    **{f"cc-by-{short.replace(' ', '-')}": [f"licensed under [a] [the] cc by {short} [4] [3] [0] [license]",
                                            f"creative commons attribution {long} [4] [3] [0] [international] license"]
       for short, long in {"sa": "sharealike", "nd": "noderivatives", "nc sa": "noncommercial sharealike",
                           "nc nd": "noncommercial noderivatives"}.items()},
    "gpl": ["licensed under the gnu general public license [version] [v] [2] [3]",
            "you can redistribute it and or modify it under the terms of the gnu general public license"],
    "gpl-3": ["gnu general public license [as published by the free software foundation either] version 3"],
    "lgpl": ["gnu lesser general public license [version] [2] [3]"],
    "mit": ["[released] under the [terms of the] mit license", _MIT],
    "mpl-2": ["mozilla public license [v] [version] 2 [0]"],
}

ANY = -1
RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double")


class Automaton:
    """States are places in the template; each has word steps to later states and may accept."""

    def __init__(self, template: str, number: dict[str, int]):
        self.steps: list[list[tuple[int, int]]] = [[]]
        open_ends, self.mandatory = {0}, 0
        for part in re.findall(r"\[[^\]]*\]|\S+", template):
            optional = part.startswith("[")
            before = set(open_ends)
            for word in part.strip("[]").split():
                wild = re.fullmatch(r"<(\d+)>", word)
                for _ in range(int(wild[1]) if wild else 1):
                    state = len(self.steps)
                    self.steps.append([])
                    for s in open_ends:
                        self.steps[s].append((ANY if wild else number[word], state))
                    open_ends = open_ends | {state} if wild else {state}
                self.mandatory += not optional and not wild
            if optional:
                open_ends |= before
        self.accepting = open_ends
        self.first = {w for w, _ in self.steps[0]}

    def match(self, words: np.ndarray) -> int:
        """Length of the longest notice that starts with the first of ``words``; 0 if none does."""
        states, longest = {0}, 0
        for n, word in enumerate(words, 1):
            states = {to for s in states for w, to in self.steps[s] if w in (ANY, word)}
            if not states:
                break
            if states & self.accepting:
                longest = n
        return longest


class Scanner:
    """Compiled phrases and templates over one small vocabulary; every other word is number 0."""

    def __init__(self, phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES):
        all_text = " ".join([*phrases, *(t for ts in templates.values() for t in ts)])
        words = sorted(set(re.findall(r"[a-z0-9]+", re.sub(r"<\d+>", " ", all_text))))
        # curly quotes count as letters; templates, unlike phrases, take a quoted word for the word itself
        forms = [form.format(w) for form in ("{}", "\u201c{}", "{}\u201d", "\u201c{}\u201d") for w in words]
        hashes = scan(pa.array(forms), LETTER_OR_DIGIT).hashes()
        order = np.argsort(hashes)
        self.size = len(words) + 1
        self.known, self.number = hashes[order], (order // len(words)) * self.size + order % len(words) + 1
        number = {w: k + 1 for k, w in enumerate(words)}
        self.phrases = [(np.array([number[w] for w in p.split()]), label) for p, label in phrases.items()]
        self.automata = [(Automaton(t, number), label) for label, ts in templates.items() for t in ts]
        self.longest = max(len(a.steps) for a, _ in self.automata) + 1
        # for each word, the templates that can begin with it
        self.begins: dict[int, list[int]] = {}
        for k, (a, _) in enumerate(self.automata):
            for w in a.first:
                self.begins.setdefault(w, []).append(k)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.number[at], 0)

    def places(self, numbers: np.ndarray, row: np.ndarray, phrase: np.ndarray) -> np.ndarray:
        """Where all words of ``phrase`` stand one after another inside one text."""
        n = len(numbers) - len(phrase) + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64)
        at = np.flatnonzero(numbers[:n] == phrase[0])
        for k, word in enumerate(phrase[1:], 1):
            at = at[numbers[at + k] == word]
        return at[row[at] == row[at + len(phrase) - 1]]

    def scan(self, texts: pa.Array) -> dict[str, list]:
        words = scan(texts, LETTER_OR_DIGIT, lower=True)
        numbers, row, first = self.numbers(words.hashes()), words.row, words.first
        n_docs = len(first) - 1
        count, low = np.zeros(n_docs, dtype=np.int64), np.full(n_docs, np.iinfo(np.int64).max)
        high = np.full(n_docs, -1, dtype=np.int64)
        base: dict[int, set[str]] = {}
        for phrase, label in self.phrases:
            at = self.places(numbers, row, phrase)
            within = at - first[row[at]]
            np.add.at(count, row[at], 1)
            np.minimum.at(low, row[at], within)
            np.maximum.at(high, row[at], within)
            for r in np.unique(row[at]):
                base.setdefault(int(r), set()).add(label)
        found = {r: set(labels) for r, labels in base.items()}
        best = {r: min(len(p) for p, label in self.phrases if label in labels) for r, labels in base.items()}
        # two known words in a row: ordinary prose hardly ever starts an automaton
        numbers = numbers % self.size
        starts = np.flatnonzero(np.isin(numbers[:-1], list(self.begins)) & (numbers[1:] > 0)) if len(numbers) > 1 else []
        for at in starts:
            r = int(row[at])
            piece = numbers[at:min(at + self.longest, first[r + 1])]
            lengths = {k: self.automata[k][0].match(piece) for k in self.begins[int(numbers[at])]}
            longest = max(lengths.values())
            for k in (k for k, n in lengths.items() if n == longest > 0):
                automaton, label = self.automata[k]
                found.setdefault(r, set()).add(label)
                best[r] = max(best.get(r, 0), automaton.mandatory)
        joined = lambda of: [",".join(sorted(of.get(r, ()))) for r in range(n_docs)]
        hit = count > 0
        return {"n_words": words.counts, "n_base": count,
                "first_word": pa.array(low, mask=~hit), "last_word": pa.array(high, mask=~hit),
                "base_labels": joined(base), "labels": joined(found),
                # more mandatory words leave less room for chance
                "score": [1 - 2.0 ** -best[r] if r in best else 0.0 for r in range(n_docs)]}


@lru_cache(maxsize=1)
def _scanner() -> Scanner:
    return Scanner()


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Places and labels of license notices in every whole text; a null text has no words."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = _scanner().scan(part.column(1))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), **found})

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(work, RESULT)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return scan_licenses(read_documents(spark, data_dir))
