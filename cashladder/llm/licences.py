"""Licence scan: phrases of licence notices and identifier tags.

One Aho-Corasick automaton finds all phrases and the words of identifier tags in a
single pass over the words of a text; where there are tags, a second one finds their
places.  What follows a tag is read as a licence expression with the shunting-yard
method.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from cashladder.llm.tables import map_batches, texts_of

#: Phrases whose places are counted, and the label of each.
NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Further phrases that name or open a well-known licence.
LICENCE_PHRASES = {
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
}
#: Tags that a licence expression follows, in source files and in package metadata.
TAGS = ("spdx-license-identifier:", "license-expression:")
#: How firmly a notice phrase and an identifier tag state that a licence applies.
PHRASE_WEIGHT, TAG_WEIGHT = 0.6, 0.9

#: Bytes that end a word: ASCII without digits and letters.
_ENDS = bytes(b if b >= 0x80 or 48 <= b < 58 or 97 <= b < 123 else 32 for b in range(256))
_PART = re.compile(r"[()]|[a-z0-9](?:[a-z0-9.+:-]*[a-z0-9+])?")
_BINDS = {"or": 1, "and": 2, "with": 3}


@dataclass(frozen=True)
class Expression:
    """A licence expression: as written, and in postfix order with exceptions joined to their licences."""

    text: str
    postfix: tuple[str, ...]

    @property
    def licences(self) -> set[str]:
        return {part for part in self.postfix if part not in _BINDS}

    def met_by(self, accepted: Collection[str]) -> bool:
        """Whether someone who accepts only these licences may use the work."""
        values: list[bool] = []
        for part in self.postfix:
            if part in _BINDS:
                right, left = values.pop(), values.pop()
                values.append(left and right if part == "and" else left or right)
            else:
                values.append(part in accepted)
        return values[0]


def _valid_start(text: str) -> list[str]:
    """The parts of the longest valid expression that ``text`` starts with; missing closing brackets are added."""
    parts: list[str] = []
    depth, operand = 0, True
    for found in _PART.finditer(text):
        part = found[0]
        excepts = bool(parts) and parts[-1] == "with"
        if operand and part not in _BINDS and part != ")" and not (excepts and part == "("):
            depth += part == "("
            operand = part == "("
        elif not operand and part == "with" and (parts[-1] == ")" or parts[-2:-1] == ["with"]):
            break  # an exception belongs to one licence
        elif not operand and part in _BINDS:
            operand = True
        elif not operand and part == ")" and depth:
            depth -= 1
        else:
            break
        parts.append(part)
    while parts and (parts[-1] in _BINDS or parts[-1] == "("):
        depth -= parts.pop() == "("
    return [*parts, *[")"] * depth]


def read_expression(text: str) -> Expression | None:
    """The licence expression at the start of a text in lower case, or None.

    ``with`` binds closest and joins one exception to one licence, then ``and``, then ``or``.  Reading ends where the
    text stops being an expression, so prose after it does no harm.  Time grows with the length of the text only.
    """
    parts = _valid_start(text)
    postfix: list[str] = []
    waiting: list[str] = []

    def settle() -> None:
        name = waiting.pop()
        if name == "with":
            exception = postfix.pop()
            name = f"{postfix.pop()}-with-{exception}"
        postfix.append(name)

    for part in parts:
        if part == "(":
            waiting.append(part)
        elif part == ")":
            while waiting[-1] != "(":
                settle()
            waiting.pop()
        elif part in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[part]:
                settle()
            waiting.append(part)
        else:
            postfix.append(part)
    while waiting:
        settle()
    return Expression(" ".join(parts).replace("( ", "(").replace(" )", ")"), tuple(postfix)) if postfix else None


def _tagged(automaton, text: str) -> Iterator[Expression]:
    """The expressions behind all tags; each ends with its line or at the next tag."""
    tags = [(end + 1 - length, end + 1) for end, length in automaton.iter(text)]
    for (_, start), (limit, _) in zip(tags, [*tags[1:], (len(text), 0)], strict=True):
        line = text.find("\n", start, limit)
        if expression := read_expression(text[start : limit if line < 0 else line]):
            yield expression


def _scan(notices: dict[str, str], phrases: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
        tag_words = {" ".join(re.findall("[a-z]+", tag)) for tag in TAGS}
        for phrase in {*phrases, *notices, *tag_words}:
            automaton.add_word(f" {phrase} ", phrase)
        for tag in TAGS:
            tags.add_word(tag, len(tag))
        automaton.make_automaton()
        tags.make_automaton()
        names = ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "expressions", "score"]
        kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.list_(pa.string()), pa.float64()]
        for batch in batches:
            rows = []
            for id_, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                lower = (text.as_py() or "").encode().lower()
                words = lower.translate(_ENDS).split(b" ")
                words = [w for w in words if w]
                line = f" {b' '.join(words).decode()} "
                at, word, starts, found = 0, 0, [], set()
                for end, phrase in automaton.iter(line):
                    start = end - len(phrase) - 1
                    # matches come by their end, so a longer one may start before the last
                    word += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
                    at = start
                    found.add(phrase)
                    if phrase in notices:
                        starts.append(word)
                expressions = [*_tagged(tags, lower.decode())] if found & tag_words else []
                found &= notices.keys() | phrases.keys()
                base = {notices[p] for p in found if p in notices}
                labels = base.union((phrases[p] for p in found if p in phrases), *(e.licences for e in expressions))
                score = 1 - (1 - PHRASE_WEIGHT) ** len(found) * (1 - TAG_WEIGHT) ** len(expressions)
                rows.append((id_, len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), [e.text for e in expressions], score))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return run


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: dict[str, str] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """Licence evidence in each text.

    Words are runs of letters and digits; A-Z are lower-cased and non-ASCII characters belong to words.  Returns per
    row: id, ``n_words``, ``n_base`` (all places of ``notices``), ``first_word`` and ``last_word`` (smallest and largest
    start among them, words from 0), ``base_labels`` and ``labels`` (distinct, sorted, comma-joined), ``expressions``
    (what follows identifier tags, in lower case) and ``score`` (0 without evidence, towards 1 with more).  A null or
    empty text has no words and no labels.  Null and repeated ids are returned as they are; other columns are ignored.
    """
    texts = texts_of(docs, id_col, text_col)
    schema = "id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, expressions array<string>, score double"
    return texts.transform(map_batches, _scan(NOTICES if notices is None else notices, LICENCE_PHRASES if phrases is None else phrases), schema).withColumnRenamed("id", id_col)
