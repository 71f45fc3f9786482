"""Licence notices in texts, by a trained paragraph classifier.

A paragraph is a line of text, or a run of lines over which a notice is wrapped.
Each is classified by logistic regression on its words and word pairs, one model
per licence family. What fits none of them is of the unknown class; a temperature
fitted on held-out paragraphs makes the probabilities match how often they are
right. A family is then confirmed by comparison with its known notices: the
paragraph shares enough word pairs with one, or names the licence as one does.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.logistic import Features, fit, probability
from touchline.session import read_table, ship_library

#: Usual notices of each family. An SPDX identifier stands for all versions of its licence.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0 (the \"License\")",
               "Licensed under the Apache License, Version 2.0.",
               "Distributed under the Apache License 2.0", "SPDX-License-Identifier: Apache-2.0", "License: Apache-2.0",
               "Apache-2.0"],
    "mit": ["Released under the MIT License.", "This project is licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "The MIT License (MIT)", "SPDX-License-Identifier: MIT", "SPDX-License-Identifier: MIT-0", "License: MIT"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation",
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
            "Lesser General Public License as published by the Free Software Foundation",
            "Licensed under the GNU General Public License v2.0", "Licensed under the GNU Affero General Public License",
            "Released under the GPL v3", "Released under the GPL v2", "SPDX-License-Identifier: GPL-3.0-or-later",
            "License: GPL-3.0-or-later", "GPL-3.0-or-later"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Released under the BSD License.", "Released under the BSD 3-Clause License.", "Released under the BSD 2-Clause License.",
            "SPDX-License-Identifier: BSD-3-Clause", "License: BSD-3-Clause", "BSD-3-Clause"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "The contents of this file are subject to the Mozilla Public License Version 1.1",
            "Licensed under the Mozilla Public License 2.0", "SPDX-License-Identifier: MPL-2.0", "License: MPL-2.0",
            "MPL-2.0"],
    "creative commons": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY 4.0.",
                         "Licensed under CC BY-ND 4.0.", "Licensed under CC BY-NC-SA 4.0.",
                         "Licensed under CC BY-NC-ND 4.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License.",
                         "SPDX-License-Identifier: CC-BY-4.0", "License: CC-BY-4.0", "CC-BY-4.0"],
}
FAMILIES = tuple(NOTICES)
#: Words that name a licence of each family. The GNU licences are one family.
NAMES = {"apache": {"apache", "apache-#"}, "mit": {"mit", "mit-0"}, "gpl": {"gnu", "gpl", "gpl-#"}, "bsd": {"bsd", "bsd-#"},
         "mpl": {"mozilla", "mpl-#"}, "creative commons": {"commons", "cc", "cc-#"}}
#: Words beside a licence's name that do not make it a licence.
_COMMON = frozenset("a an and by cc for in is of or the this to under work".split())
#: About as many documents show what is no licence, picked by a hash.
TRAINING_DOCS = 500
#: Lines that are judged together at most, for notices that are wrapped.
JUDGED_LINES = 4
#: Characters of text that are judged at once.
JUDGED_CHARACTERS = 1 << 18
#: Varied copies of each notice for training.
VARIANTS = 12
#: Features of one family's model.
FEATURES = 300
#: Share of a notice's word pairs that a paragraph must have, or of its own if it is shorter and names the licence.
LEAST_SHARED = 0.6
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
#: SPDX identifiers of each licence, whatever the version. That of MIT is also a common word.
_IDENTIFIER = re.compile(r"(?P<apache>apache-\d.*)|(?P<gpl>[al]?gpl-\d.*)|(?P<bsd>0bsd|bsd-\d-clause.*)|(?P<mpl>mpl-\d.*)|"
                         r"(?P<cc>cc0-\d.*|cc-by-.*)")


def _words(paragraph: str) -> list[str]:
    """The words in lower case; an SPDX identifier becomes its licence's name and ``-#``, and licence is license."""
    words = _WORD.findall(paragraph.lower().replace("licence", "license"))
    for k, word in enumerate(words):
        if ("-" in word or word == "0bsd") and (known := _IDENTIFIER.fullmatch(word)):
            words[k] = f"{known.lastgroup}-#"
    return words


def _pairs(words: list[str]) -> set[str]:
    return {f"{a} {b}" for a, b in zip(words, words[1:])}


def _neighbours(words: list[str]) -> Iterable[tuple[str, ...]]:
    """Each word with the next one; a single word stands alone."""
    return zip(words, words[1:]) if len(words) > 1 else [tuple(words)]


_NOTICES = [(family, frozenset(_neighbours(_words(notice)))) for family in FAMILIES for notice in NOTICES[family]]
#: The notices that have a pair, by their places in the list.
_HOLDERS: dict[tuple[str, ...], list[int]] = {}
for _k, (_, _notice) in enumerate(_NOTICES):
    for _pair in _notice:
        _HOLDERS.setdefault(_pair, []).append(_k)


#: Pairs by which the notices of a family name their licence.
_NAMING = {family: {pair for known, notice in _NOTICES if known == family for pair in notice
                    if not NAMES[family].isdisjoint(pair) and _COMMON.isdisjoint(pair)} for family in FAMILIES}


def _resembles_notice(words: list[str]) -> bool:
    """Whether words are a notice or a piece of one."""
    own = set(_neighbours(words))
    if any(not own.isdisjoint(pairs) for pairs in _NAMING.values()):
        return True
    return any(len(own & notice) >= LEAST_SHARED * min(len(own), len(notice)) for _, notice in _NOTICES)


@dataclass
class Classifier:
    weights: dict[str, np.ndarray]
    intercepts: np.ndarray
    temperature: float = 1.0

    def __post_init__(self) -> None:
        names = [name.split(" ") for name in self.weights]
        #: A number above 0 for each word that stands in a feature.
        self._numbers = {word: k for k, word in enumerate(dict.fromkeys(word for name in names for word in name), 1)}
        codes = np.array([self._code(*(self._numbers[word] for word in name)) for name in names], np.int64)
        order = np.argsort(codes)
        self._codes = np.append(codes[order], 2**62)
        self._values = np.array(list(self.weights.values())).reshape(-1, len(FAMILIES))[order]

    def _code(self, word, following=0):
        """One number for a word, or for two in a row."""
        return word * (len(self._numbers) + 1) + following

    def judge(self, lines: list[list[str]]) -> list[dict[int, str]]:
        """For each line, the families of the paragraphs that begin there, by their number of lines.

        A paragraph has up to JUDGED_LINES lines; those of the unknown class are left out.
        """
        get = self._numbers.get
        words = np.array([get(word, 0) for line in lines for word in line], np.int64)
        line = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
        codes = np.concatenate([self._code(words), self._code(words[:-1], words[1:])])
        # a pair of unknown words, or of a word and an unknown one, is no feature
        known = np.concatenate([words > 0, (words[:-1] > 0) & (words[1:] > 0)])
        first, last = np.concatenate([line, line[:-1]])[known], np.concatenate([line, line[1:]])[known]
        feature = np.searchsorted(self._codes, codes[known])
        use = self._codes[feature] == codes[known]
        first, last, feature = first[use], last[use], feature[use]
        judged: list[dict[int, str]] = [{} for _ in lines]
        for size in range(1, JUDGED_LINES + 1):
            begins = [first - back for back in range(size)]
            inside = [(begin >= 0) & (last < begin + size) & (begin + size <= len(lines)) for begin in begins]
            pairs = np.unique(np.concatenate([begin[x] * len(self._codes) + feature[x] for begin, x in zip(begins, inside)]))
            owner = pairs // len(self._codes)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            if not len(starts):
                continue
            scores = np.add.reduceat(self._values[pairs % len(self._codes)], starts) + self.intercepts
            for k in np.flatnonzero(scores.max(axis=1) > 0).tolist():
                judged[int(owner[starts[k]])][size] = FAMILIES[int(scores[k].argmax())]
        return judged

    def probabilities(self, words: list[str]) -> np.ndarray:
        """Of each family and, last, of the unknown class."""
        found = sorted(x for x in {*words, *_pairs(words)} if x in self.weights)
        return self._calibrated(self.intercepts + sum((self.weights[x] for x in found), np.zeros(len(FAMILIES))))

    def _calibrated(self, scores: np.ndarray) -> np.ndarray:
        odds = np.exp(np.clip(np.append(scores, 0.0) / self.temperature, -30, 30))
        return odds / odds.sum()


def _varied(notice: str, other: list[str], draw: np.random.Generator) -> list[str]:
    """A notice with words missing now and then and some of another paragraph's words around it."""
    words = [word for word in _words(notice) if draw.random() > 0.08]
    a, b = (int(draw.integers(0, 6)) for _ in range(2))
    return other[:a] + words + other[a:a + b]


def train(paragraphs: Iterable[str]) -> Classifier:
    """Train on varied notices and on paragraphs of a corpus.

    Those of the paragraphs that are a notice or a piece of one are left out. One
    in four examples is held out to fit the temperature, and all are used then.
    """
    plain = [words for words in map(_words, dict.fromkeys(paragraphs))
             if words and not _resembles_notice(words)]
    draw = np.random.default_rng(1)
    examples, target = list(plain), [len(FAMILIES)] * len(plain)
    for k, family in enumerate(FAMILIES):
        for notice in NOTICES[family]:
            for _ in range(VARIANTS):
                examples.append(_varied(notice, plain[int(draw.integers(len(plain)))] if plain else [], draw))
                target.append(k)
    features = Features({*words, *_pairs(words)} for words in examples)
    names, classes = list(features.known), np.array(target)

    def fitted(rows: np.ndarray) -> Classifier:
        weights: dict[str, np.ndarray] = {}
        intercepts = np.zeros(len(FAMILIES))
        for k in range(len(FAMILIES)):
            own = (classes == k).astype(float)
            columns = features.most_telling(rows, own, FEATURES)
            w = fit(features.dense(columns)[rows], own[rows])
            for column, value in zip(columns, w):
                weights.setdefault(names[column], np.zeros(len(FAMILIES)))[k] = value
            intercepts[k] = w[-1]
        return Classifier(weights, intercepts)

    held = np.arange(len(examples)) % 4 == 0
    trial = fitted(~held)

    def loss(temperature: float) -> float:
        trial.temperature = temperature
        return -sum(np.log(max(trial.probabilities(examples[k])[classes[k]], 1e-12)) for k in np.flatnonzero(held))

    best = min((0.25, 0.5, 1.0, 2.0, 4.0), key=loss)
    final = fitted(np.ones(len(examples), bool))
    final.temperature = best
    return final


@dataclass
class _Line:
    start: int
    end: int
    words: list[str]
    #: Word pairs that stand in notices, and the one made with the last word of the line before.
    pairs: set[tuple[str, ...]]
    edge: tuple[str, str] | None


def _lines(text: str) -> list[_Line]:
    """The lines that have words."""
    lines, at, last = [], 0, None
    for line in text.split("\n"):
        if words := _words(line):
            lines.append(_Line(at, at + len(line), words, _HOLDERS.keys() & set(_neighbours(words)),
                               (last, words[0]) if last else None))
            last = words[-1]
        at += len(line) + 1
    return lines


def _runs(lines: list[_Line], first: int) -> list[tuple[int, int, str]]:
    """Runs of lines from ``first`` on that share enough with a notice: (pairs shared, last line, family).

    Those that share most come first, and the shorter of equal ones. A notice
    goes on in the next line if the words around the line's end are a further
    pair of it, or if the next line has two further ones. The first line has to
    add as much to the others.
    """
    out = []
    pairs = set(lines[first].pairs)
    if first + 1 < len(lines):
        pairs.add(lines[first + 1].edge)
    for k in {k for pair in pairs for k in _HOLDERS.get(pair, ())}:
        family, notice = _NOTICES[k]
        begun, later, size = lines[first].pairs & notice, set(), len(lines[first].words) - 1
        goes_on = False
        for last in range(first, len(lines)):
            line = lines[last]
            if last > first:
                more, joined = line.pairs & notice, line.edge in notice - later - begun
                if not joined and len(more - later - begun) < 2:
                    break
                goes_on |= joined and last == first + 1
                later |= more | ({line.edge} if joined else set())
                size += len(line.words)
                if not goes_on and len(begun - later) < 2:
                    continue
            found = begun | later
            named = any(not NAMES[family].isdisjoint(pair) for pair in found)
            if found and len(found) >= LEAST_SHARED * (min(max(size, 1), len(notice)) if named else len(notice)):
                out.append((len(found), last, family))
    return sorted(out, key=lambda run: (-run[0], run[1], run[2]))


def _confirmed(lines: list[_Line], first: int, judged: dict[int, str]) -> tuple[str, int] | None:
    """The family that known notices confirm, and the last line of the notice.

    ``judged`` has the families that the classifier sees in paragraphs from there on, by their number of lines.
    """
    for _, last, family in _runs(lines, first):
        if family in judged.values():
            return family, last
    family = judged.get(1)
    if family and not _NAMING[family].isdisjoint(_neighbours(lines[first].words)):
        return family, first
    return None


def find_notices(text: str, classifier: Classifier) -> list[tuple[str, int, int, float]]:
    """Licence notices of a text: (family, start, end, probability), in code points, end exclusive.

    A notice reaches from the start of its first line to the end of its last.
    """
    return next(find_in_all([text], classifier))


def find_in_all(texts: Iterable[str], classifier: Classifier) -> Iterator[list[tuple[str, int, int, float]]]:
    """The notices of each text. Short texts are judged together, which is faster."""
    held, size = [], 0
    for text in texts:
        held.append(_lines(text))
        size += len(text)
        if size > JUDGED_CHARACTERS:
            yield from _find_together(held, classifier)
            held, size = [], 0
    yield from _find_together(held, classifier)


def _find_together(texts: list[list[_Line]], classifier: Classifier) -> Iterator[list[tuple[str, int, int, float]]]:
    # empty lines between texts keep paragraphs from reaching into the next one
    gap = [[]] * JUDGED_LINES
    judged = classifier.judge([words for lines in texts for words in [*(line.words for line in lines), *gap]])
    begin = 0
    for lines in texts:
        out, at = [], 0
        while at < len(lines):
            if judged[begin + at] and (found := _confirmed(lines, at, judged[begin + at])):
                family, last = found
                chances = classifier.probabilities([word for line in lines[at:last + 1] for word in line.words])
                out.append((family, lines[at].start, lines[last].end, float(chances[FAMILIES.index(family)])))
                at = last
            at += 1
        begin += len(lines) + len(gap)
        yield out


def scan(docs: DataFrame, classifier: Classifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find licence notices in every text: doc_id, notices and families (sorted, each once).

    One row per input row. A null text counts as empty and has no notices; ids
    may be null or repeat; other columns are not read.
    """
    ship_library(docs.sparkSession)

    @F.pandas_udf("array<struct<family:string,start:bigint,end:bigint,probability:double>>")
    def notices(texts: pd.Series) -> pd.Series:
        names = ("family", "start", "end", "probability")
        return pd.Series([[dict(zip(names, x)) for x in found] for found in find_in_all(texts.fillna(""), classifier)])

    return (docs.select(docs[id_column].alias("doc_id"), notices(docs[text_column]).alias("notices"))
            .withColumn("families", F.array_sort(F.array_distinct("notices.family"))))


def training_texts(docs: DataFrame) -> list[str]:
    """About TRAINING_DOCS different texts, whatever the order of the table."""
    texts = docs.where("text IS NOT NULL").select("text")
    bound = int(2**31 * min(1.0, TRAINING_DOCS / max(texts.count(), 1)))
    picked = texts.where(F.pmod(F.xxhash64("text"), F.lit(2**31)) < bound)
    return sorted(row["text"] for row in picked.distinct().collect())


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return scan(docs, train(line for text in training_texts(docs) for line in text.split("\n")))
