"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three bytes long, counted over
labelled texts and then frozen.  A byte costs its code length in the longest
context that the language knows it in, plus the escapes on the way there.  A text
is of the language that codes it in the fewest bits.

As the statistics are frozen, the cost of a byte depends on the three bytes before
it only.  All costs are worked out once, and texts are scored by table lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashladder.llm.tables import map_batches, releasing, texts_of
from cashladder.llm.textops import LOWER, chunks, text_buffers

#: About the most labelled texts per language that the trees are counted over.
FIT_TEXTS = 4000
UNKNOWN = "und"
_CHUNK = 1 << 20


class CodeTable:
    """Rows of values by 32-bit code, in an open-addressed table that numpy looks up for many codes at once."""

    def __init__(self, codes: np.ndarray, values: np.ndarray):
        self.codes, self.values = codes.astype(np.uint32), values
        self.bits = max(8, int(len(codes)).bit_length() + 3)
        self.slots = np.full(1 << self.bits, -1, dtype=np.int32)
        left, place = np.arange(len(codes), dtype=np.int32), self._place(self.codes)
        self.probes = 0
        while len(left):
            free = self.slots[place] < 0
            self.slots[place[free]] = left[free]
            lost = self.slots[place] != left
            left, place = left[lost], (place[lost] + 1) & (len(self.slots) - 1)
            self.probes += 1

    def _place(self, codes: np.ndarray) -> np.ndarray:
        return ((codes * np.uint32(2654435761)) >> np.uint32(32 - self.bits)).astype(np.int64)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Row of each code, -1 where there is none."""
        if not len(self.codes):
            return np.full(len(codes), -1, dtype=np.int32)
        place = self._place(codes)
        row = self.slots[place]
        open_ = np.flatnonzero((row >= 0) & (self.codes[row] != codes))
        for _ in range(self.probes):
            if not len(open_):
                break
            place[open_] = (place[open_] + 1) & (len(self.slots) - 1)
            row[open_] = self.slots[place[open_]]
            open_ = open_[(row[open_] >= 0) & (self.codes[row[open_]] != codes[open_])]
        row[open_] = -1
        return row


class ContextTrees:
    """Frozen code lengths, in bits, of every byte after every context, for all languages at once."""

    def __init__(self, languages: list[str], grams: np.ndarray, counts: np.ndarray):
        """``grams``: distinct runs of four bytes as big-endian integers; ``counts``: one column per language."""
        self.languages = languages
        costs = np.full((1, len(languages)), 8.0)
        self.costs: list[CodeTable] = []
        self.escapes: list[CodeTable] = []
        for order in range(4):
            codes, row = np.unique(grams & np.uint64(256 ** (order + 1) - 1), return_inverse=True)
            n = np.zeros((len(codes), len(languages)))
            np.add.at(n, row, counts)
            contexts, of = np.unique(codes >> np.uint64(8), return_inverse=True)
            total, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
            np.add.at(total, of, n)
            np.add.at(kinds, of, n > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
                own = np.log2((total + kinds)[of] / n)
            shorter = costs if not order else self._shorter(codes, order)
            self.costs.append(CodeTable(codes, np.where(n > 0, own, escape[of] + shorter).astype(np.float32)))
            self.escapes.append(CodeTable(contexts, escape.astype(np.float32)))

    def _shorter(self, codes: np.ndarray, order: int) -> np.ndarray:
        return self.cost((codes & np.uint64(256**order - 1)).astype(np.uint32), order - 1)

    def cost(self, codes: np.ndarray, order: int = 3) -> np.ndarray:
        """Bits of the last byte of each run of ``order`` + 1 bytes."""
        if order < 0:
            return np.full((len(codes), len(self.languages)), 8.0, dtype=np.float32)
        row = self.costs[order].find(codes)
        if not len(self.costs[order].codes):
            return self.cost(codes, -1)
        out = self.costs[order].values[row]
        new = np.flatnonzero(row < 0)
        if len(new):
            context = self.escapes[order].find(codes[new] >> np.uint32(8))
            escape = np.where(context[:, None] >= 0, self.escapes[order].values[context], np.float32(0))
            out[new] = escape + self.cost(codes[new] & np.uint32(256**order - 1), order - 1)
        return out


def _runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the three before it in its text, A-Z lower-cased; line feeds stand before a text."""
    data = LOWER[data].astype(np.uint32)
    out = data.copy()
    for back in (1, 2, 3):
        before = np.full(len(data), 10, dtype=np.uint32)
        before[back:] = data[:-back] if len(data) > back else data[:0]
        for k in range(back):  # bytes this near a text's start have no such byte before them
            at = offsets[:-1] + k
            before[at[at < offsets[1:]]] = 10
        out |= before << np.uint32(8 * back)
    return out


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text", _CHUNK):
            data, offsets = text_buffers(part.column("text"))
            languages, of = np.unique(np.array(part.column("lang").to_pylist(), dtype=object), return_inverse=True)
            runs = _runs(data, offsets).astype(np.uint64) | np.repeat(of, np.diff(offsets)).astype(np.uint64) << np.uint64(32)
            found, n = np.unique(runs, return_counts=True)
            names = [str(languages[i]) for i in (found >> np.uint64(32)).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array((found & np.uint64(2**32 - 1)).astype(np.int64)), pa.array(n.astype(np.int64))], ["lang", "gram", "n"])


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", fit_texts: int = FIT_TEXTS) -> ContextTrees:
    """Context trees of every non-null value of ``lang_col``.

    Counted over about ``fit_texts`` whole texts per language, chosen by a hash of their ids; this bounds what reaches
    Spark's driver.
    """
    texts = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in texts.groupBy("lang").count().collect()}
    if not sizes:
        return ContextTrees([], np.zeros(0, np.uint64), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, fit_texts / n))])
    chosen = texts.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counted = chosen.transform(map_batches, _counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(sizes)
    grams, row = np.unique(counted["gram"].to_numpy().astype(np.uint64), return_inverse=True)
    counts = np.zeros((len(grams), len(languages)))
    counts[row, np.searchsorted(np.array(languages, dtype=object), np.array(counted["lang"].to_pylist(), dtype=object))] = counted["n"].to_numpy()
    return ContextTrees(languages, grams, counts)


def _predict(trees: ContextTrees, column: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Language, score and bits per byte of each text."""
    names, scores, rates = [], [], []
    for part in chunks(pa.RecordBatch.from_arrays([column], ["text"]), "text", _CHUNK):
        data, offsets = text_buffers(part.column("text"))
        runs = _runs(data, offsets)
        for i, text in enumerate(part.column("text")):
            own = runs[offsets[i] : offsets[i + 1]]
            if not trees.languages or not any(map(str.isalpha, text.as_py() or "")):
                names.append(UNKNOWN), scores.append(0.0), rates.append(None)
                continue
            bits = sum(trees.cost(own[k : k + _CHUNK]).sum(axis=0, dtype=np.float64) for k in range(0, len(own), _CHUNK))
            best = int(bits.argmin())
            names.append(trees.languages[best])
            scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
            rates.append(float(bits[best] / len(own)))
    return pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rates, pa.float64())


def language_of(trees: ContextTrees, text: Column) -> Column:
    """The language of a text as a column; see :func:`identify_languages`."""

    predict = F.arrow_udf(releasing(lambda column: _predict(trees, column)[0]), "string")
    return predict(text)


def identify_languages(docs: DataFrame, trees: ContextTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, ``lang_pred``, ``score`` (the language's posterior probability) and ``bits_per_byte``.

    A text that is null or has no letter gets ``und`` with score 0, as does every text if no language was learned.
    Ties go to the first language in order.  Null and repeated ids are returned as they are; other columns are ignored.
    """
    texts = texts_of(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), *_predict(trees, batch.column("text"))], ["id", "lang_pred", "score", "bits_per_byte"])

    return texts.transform(map_batches, run, "id long, lang_pred string, score double, bits_per_byte double").withColumnRenamed("id", id_col)
