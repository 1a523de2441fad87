"""Spelling variants: words of a corpus that are one letter apart, and the common form that each rare one stands for.

The squared distance of two words' letter counts is 2 if one letter is replaced
and 1 if one is added.  Numpy gets these distances for whole blocks of words
from one matrix product; only pairs at the right distance are compared letter by
letter.

A block holds words of one length whose letters fall into ``GROUPS`` groups in the
same numbers.  One changed letter leads to the same block or a few neighbouring
ones, so only those meet, and large blocks are split.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashladder.llm.tables import map_batches, shuffle_partitions, stored, texts_of

#: Words are runs of these characters; each is one byte in Latin-1.
_RUN = re.compile(rb"[a-z\xc0-\xff]+")
#: Letter groups of about equal frequency in European languages; all other letters are the last group.
GROUPS = ("e", "ai", "tnr", "sod")
#: About the most words in a block.
BLOCK_WORDS = 2048
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
_SIDES = [f"g{k}" for k in range(len(GROUPS) + 1)]


def _as_counts(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("text"):
            counts.update(_RUN.findall((text.as_py() or "").encode("latin-1", "replace").lower()))  # others become "?"
            if len(counts) > COUNTED_WORDS:
                yield _as_counts(counts)
                counts = Counter()
    yield _as_counts(counts)


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` for every run of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased."""
    texts = texts_of(docs.withColumn("id", F.lit(0)), "id", text_col)
    return texts.transform(map_batches, _counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each word's letters, and how often it has each letter."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length)
    counts = np.bincount((np.arange(len(words))[:, None] * 256 + letters).ravel(), minlength=256 * len(words)).reshape(-1, 256)
    return letters, counts.astype(np.float32)


def near_pairs(left: list[str], right: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of words in two blocks that are one letter apart.

    All words of a block have the same length; those on the right are as long as those on the left or one letter longer.
    """
    length, more = len(left[0]), len(right[0]) - len(left[0])
    (a, x), (b, y) = _letters(left, length), _letters(right, length + more)
    used = np.flatnonzero(x.any(axis=0) | y.any(axis=0))
    x, y = x[:, used], y[:, used]
    distance = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
    i, j = np.nonzero(distance == (1 if more else 2))
    if not more:
        one = (a[i] != b[j]).sum(axis=1) == 1
    else:
        same_start = (a[i] == b[j, :-1]).cumprod(axis=1).sum(axis=1)
        same_end = (a[i] == b[j, 1:])[:, ::-1].cumprod(axis=1).sum(axis=1)
        one = same_start + same_end >= length
    return i[one], j[one]


def _best(place: np.ndarray, other: np.ndarray, words: list[str], others: list[str], counts: np.ndarray) -> Iterator[tuple[str, int, int, str]]:
    """For each word with near words: how many, and the most frequent one (the first in order, if several)."""
    rank = np.argsort(np.lexsort((np.array(others), -counts)))
    order = np.lexsort((rank[other], place))
    place, other = place[order], other[order]
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(place) else place
    for i, j, n in zip(place[first], other[first], np.diff(np.append(first, len(place))), strict=True):
        yield words[i], int(n), int(counts[j]), others[j]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            left, right, n, m = (batch.column(c)[k] for c in ("words", "other_words", "ns", "other_ns"))
            left, right, n, m = left.as_py(), right.as_py(), n.values.to_numpy(), m.values.to_numpy()
            i, j = near_pairs(left, right)
            found = [*_best(i, j, left, right, m)]
            if not batch.column("same")[k].as_py():  # a block that meets itself has each pair both ways
                found += _best(j, i, right, left, n)
            columns = zip(*found, strict=True) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)], ["word", "near", "near_n", "near_word"])


def _blocks(words: DataFrame) -> DataFrame:
    """Words gathered into blocks: the numbers of letters per group, ``part``, ``parts``, ``words`` and ``ns``."""
    left, sides = F.length("word"), []
    for group in GROUPS:
        n = F.length("word") - F.length(F.translate("word", group, ""))
        sides.append(n.cast("int"))
        left = left - n
    keyed = words.select("word", "n", *[s.alias(c) for s, c in zip([*sides, left.cast("int")], _SIDES, strict=True)])
    sizes = keyed.groupBy(_SIDES).agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("parts"))
    dealt = keyed.join(sizes, _SIDES).withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    rows = dealt.groupBy(*_SIDES, "part", "parts").agg(F.array_sort(F.collect_list(F.struct("word", "n"))).alias("rows"))
    return rows.select(*_SIDES, "part", "parts", F.col("rows.word").alias("words"), F.col("rows.n").alias("ns"))


def _neighbours() -> list[tuple[int, ...]]:
    """Changes of the numbers per group by one letter: none, one more, or one moved (each two blocks meet once)."""
    unit = np.eye(len(_SIDES), dtype=int)
    moved = [tuple((unit[i] - unit[j]).tolist()) for i in range(len(_SIDES)) for j in range(i + 1, len(_SIDES))]
    return [(0,) * len(_SIDES), *map(tuple, unit.tolist()), *moved]


def _near_words(words: DataFrame) -> DataFrame:
    """Each word that has near words: their number, and the most frequent one."""
    blocks = stored(_blocks(words), "word-blocks")
    moves = F.array(*[F.struct(*[(F.col(c) + d).alias(c) for c, d in zip(_SIDES, move, strict=True)]) for move in _neighbours()])
    to = blocks.select(F.col("part").alias("from_part"), F.struct(*_SIDES).alias("home"), F.col("words").alias("other_words"), F.col("ns").alias("other_ns"), F.explode(moves).alias("to")).select("*", "to.*").drop("to")
    parts = blocks.select(*_SIDES, "parts").distinct()
    meeting = to.join(parts, _SIDES).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    own = F.col("home") == F.struct(*_SIDES)
    n, keys = shuffle_partitions(words), [*_SIDES, "part"]
    pairs = meeting.where(~own | (F.col("from_part") <= F.col("part"))).repartition(n, *keys).join(blocks.drop("parts").repartition(n, *keys), keys)
    pairs = pairs.select(
        F.col("other_words").alias("words"), F.col("other_ns").alias("ns"), F.col("words").alias("other_words"), F.col("ns").alias("other_ns"),
        (own & (F.col("from_part") == F.col("part"))).alias("same"),
    )
    found = pairs.transform(map_batches, _compared, "word string, near long, near_n long, near_word string")
    best = F.min_by(F.struct("near_n", "near_word"), F.struct(-F.col("near_n"), "near_word"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.*")


def spelling_variants(docs: DataFrame, text_col: str = "text", letters: int = 6, least: int = 5, factor: int = 5) -> DataFrame:
    """Every word of at least ``letters`` letters that occurs ``least`` times or more, with the word it is a variant of.

    Columns ``word``, ``n`` (occurrences), ``n_near`` (words that differ by one added, missing or other letter),
    ``form`` (the most frequent of them, the first in order if several, if it occurs ``factor`` times as often as the
    word; else null), ``form_n``, and ``root`` (the last form on the way from form to form; the word itself without one).
    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased.  Null, empty and very long texts are
    read like others, and a copy counts again.  Other columns are ignored.
    """
    words = stored(word_counts(docs, text_col).where((F.length("word") >= letters) & (F.col("n") >= least)), "words")
    is_form = F.col("near_n") >= factor * F.col("n")
    forms = words.join(_near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_word")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")
    )
    forms = stored(forms, "word-forms")
    return forms.join(_roots(forms.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(links: DataFrame) -> DataFrame:
    """Follow every link to its end; each round doubles the way covered.  Forms are ever more frequent, so ways are short."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")
