"""Language-model scores of whole documents.

The model factors a word's probability into that of its class, given all words
before it, and that of the word within its class.  A gated recurrent network
predicts classes.  It starts from a sample; then every training document teaches it,
in tasks whose weights are averaged after each round.  The probabilities within
classes come from the counts of all words of all training documents.

A common word is a class of its own.  Other words are classed by their spelling
(their last letters), and spellings by the company they keep, so an unseen word has
a class too.

Counts never travel whole: those of the most common words, a bounded number, go to
every task.  The rarer words of each document meet their counts in a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashladder.llm.recurrent import ClassModel
from cashladder.llm.tables import map_batches, stored, texts_of
from cashladder.llm.textops import LOWER, chunks, text_buffers, word_hashes, word_spans

#: Words whose counts are sent to every task.
COMMON = 200_000
#: Words that are classes of their own, and classes of spellings.
OWN_CLASSES, SPELLING_CLASSES = 96, 32
#: About the most documents that the network starts from, before all others teach it.
FIT_DOCS = 3000
#: Rounds in which tasks teach the network, each with its share of the documents.
ROUNDS = 2
#: Tasks that add up what the others have gathered.
ADDERS = 16
#: Words gathered before they are counted, or scored, together.
GATHER = 2_000_000
#: A word's key: the upper bits of its hash, and a spelling group in the lower.
_SPELLINGS = 4096
_END = np.uint64(_SPELLINGS - 1)


def word_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Key of each word of each text, an end mark after each text, and the texts' offsets."""
    data, offsets = text_buffers(column)
    starts, ends, at = word_spans(data, offsets)
    padded = np.concatenate([np.zeros(2, np.uint8), data]) if len(data) else np.zeros(3, np.uint8)
    last = [np.where(ends - k > starts, LOWER[padded[np.maximum(ends + 1 - k, 0)]], 0).astype(np.uint64) for k in (0, 1, 2)] if len(starts) else [np.zeros(0, np.uint64)] * 3
    spelling = (last[0] * np.uint64(961) + last[1] * np.uint64(31) + last[2]) * np.uint64(2654435761) >> np.uint64(16)
    keys = (word_hashes(data, starts, ends) & ~np.uint64(_SPELLINGS - 1)) | spelling % np.uint64(_SPELLINGS - 1)
    return np.insert(keys, at[1:], _END), at + np.arange(len(at))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def out(parts: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])

    parts, size = [], 0
    for batch in batches:
        for part in chunks(batch, "text"):
            parts.append(word_keys(part.column("text"))[0])
            size += len(parts[-1])
            if size > GATHER:
                yield out(parts)
                parts, size = [], 0
    if parts:
        yield out(parts)


def _keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, at = word_keys(batch.column("text"))
        yield pa.RecordBatch.from_arrays([pa.array([keys[a:b].view(np.int64) for a, b in zip(at, at[1:], strict=False)], pa.list_(pa.int64()))], ["keys"])


def _own_words(common: np.ndarray) -> np.ndarray:
    """Sorted keys of the words that are classes of their own; ``common``: keys from the most frequent on."""
    return np.sort(common[common != _END][:OWN_CLASSES])


def _company(own: np.ndarray):
    """How often each spelling occurs beside each common word in a task's texts, and how often at all, in ``ADDERS`` parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        company = np.zeros((_SPELLINGS, len(own) + 1))
        for batch in batches:
            for part in chunks(batch, "text"):
                keys, at = word_keys(part.column("text"))
                place = np.minimum(np.searchsorted(own, keys), len(own) - 1)
                known = own[place] == keys
                for a, b in zip(at, at[1:], strict=False):
                    around = np.sqrt(np.bincount(place[a:b][known[a:b]], minlength=len(own)) / (b - a))
                    spellings, n = np.unique((keys[a:b][~known[a:b]] & _END).astype(np.int64), return_counts=True)
                    company[spellings] += n[:, None] * np.append(around, 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(ADDERS), pa.int32()), pa.array([x.tobytes() for x in np.split(company, ADDERS)], pa.binary())], ["part", "sums"])

    return run


def _taught(classes: Classes, weights: dict[str, np.ndarray]):
    """A task's weights after it has read its texts, times its number of words, and that number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        model = ClassModel(classes.n)
        model.weights = {k: w.copy() for k, w in weights.items()}
        texts, size, total = [], 0, 0
        for batch in batches:
            for part in chunks(batch, "text"):
                keys, at = word_keys(part.column("text"))
                own = classes(keys)
                texts += [own[a:b] for a, b in zip(at, at[1:], strict=False)]
                size, total = size + len(keys), total + len(keys)
                if size > GATHER:
                    model.go_on(texts)
                    texts, size = [], 0
        model.go_on(texts)
        if total:
            sums = np.append(np.concatenate([w.ravel() for w in model.weights.values()]).astype(np.float64), 1) * total
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId() % ADDERS], pa.int32()), pa.array([sums.tobytes()], pa.binary())], ["part", "sums"])

    return run


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, values in zip(batch.column("part").to_pylist(), batch.column("sums").to_pylist(), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(values)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["part", "sums"])


def _gathered(texts: DataFrame, run) -> list[np.ndarray]:
    """What tasks have gathered from ``texts``, added up by part."""
    schema = "part int, sums binary"
    rows = texts.select("text").transform(map_batches, run, schema).repartition(ADDERS, "part").transform(map_batches, _added, schema).collect()
    return [np.frombuffer(r["sums"]) for r in sorted(rows, key=lambda r: r["part"])]


def _teach(model: ClassModel, classes: Classes, learned: DataFrame) -> None:
    """Every document of ``learned`` teaches the network once."""
    for k in range(ROUNDS):
        sums = _gathered(learned.where(F.pmod(F.xxhash64("id", F.lit("round")), F.lit(ROUNDS)) == k), _taught(classes, model.weights))
        if sums:
            *mean, _ = np.split(sum(sums)[:-1] / sum(sums)[-1], np.cumsum([w.size for w in model.weights.values()]))
            model.weights = {n: x.reshape(w.shape).astype(np.float32) for (n, w), x in zip(model.weights.items(), mean, strict=True)}


class Classes:
    """Assigns every possible word to a class."""

    def __init__(self, own: np.ndarray, company: np.ndarray | None):
        """``own``: sorted keys of the words that are classes; ``company``: as :func:`_company` counts it, to group spellings."""
        self.own = own
        self.n = len(own) + SPELLING_CLASSES + 1
        self.of_spelling = np.full(_SPELLINGS, len(own), dtype=np.int16)
        self.of_spelling[_END] = self.n - 1
        if company is not None:
            self.of_spelling[: _SPELLINGS - 1] += self._grouped(company[:, :-1], company[:, -1])

    def _grouped(self, company: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Group spellings by the common words of the texts that they occur in (k-means)."""
        points = (company / np.maximum(weight, 1)[:, None])[: _SPELLINGS - 1]
        weight = weight[: _SPELLINGS - 1]
        centres = points[np.argsort(-weight, kind="stable")[:SPELLING_CLASSES]]
        for _ in range(12):
            group = ((points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)).argmin(axis=1)
            for k in range(len(centres)):
                if weight[group == k].sum():
                    centres[k] = np.average(points[group == k], axis=0, weights=weight[group == k])
        return group.astype(np.int16)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found = self.of_spelling[(keys & _END).astype(np.int64)]
        if len(self.own):
            place = np.minimum(np.searchsorted(self.own, keys), len(self.own) - 1)
            found = np.where(self.own[place] == keys, place.astype(np.int16), found)
        return found


def _scored(common: np.ndarray, base: np.ndarray, within: np.ndarray, classes: Classes, model: ClassModel):
    """``common``: sorted keys, with the base score of each and its score within its class."""

    def out(ids: list, texts: list[np.ndarray], task: int, done: int) -> pa.RecordBatch:
        keys = np.concatenate(texts)
        at = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        place = np.minimum(np.searchsorted(common, keys), max(0, len(common) - 1))
        known = common[place] == keys if len(common) else np.zeros(len(keys), dtype=bool)
        own = classes(keys)
        sums = [np.add.reduceat(np.where(known, x[place] if len(x) else 0.0, 0.0), at[:-1]) for x in (base, within)]
        score = model.log_likelihood([own[a:b] for a, b in zip(at, at[1:], strict=False)]) / math.log(10)
        rare = [keys[a:b][~known[a:b]].view(np.int64) for a, b in zip(at, at[1:], strict=False)]
        columns = [pa.array(ids, pa.int64()), pa.array((task << 40) + done + np.arange(len(ids))), pa.array(np.diff(at)), pa.array(np.add.reduceat(known, at[:-1], dtype=np.int64)), pa.array(sums[0]), pa.array(sums[1] + score), pa.array(rare, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["id", "row", "n_tokens", "common", "base", "score", "rare"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ids, texts, size, done, task = [], [], 0, 0, TaskContext.get().partitionId()
        for batch in batches:
            for part in chunks(batch, "text"):
                keys, at = word_keys(part.column("text"))
                ids += part.column("id").to_pylist()
                texts += [keys[a:b] for a, b in zip(at, at[1:], strict=False)]
                size += len(keys)
                if size > GATHER:
                    yield out(ids, texts, task, done)
                    done += len(ids)
                    ids, texts, size = [], [], 0
        if ids:
            yield out(ids, texts, task, done)

    return run


def score_documents(docs: DataFrame, training, id_col: str = "doc_id", text_col: str = "text", fit_docs: int = FIT_DOCS) -> DataFrame:
    """Log10 probability of every whole text under a model learned from the rows where ``training`` holds.

    Tokens are runs without ASCII white space, with A-Z lower-cased, and one end mark per text.  Returns per row: id,
    ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (by smoothed word
    frequencies alone) and ``score``.  A null or empty text is its end mark.  Null and repeated ids are scored like
    others; other columns are ignored.  Without training rows every token is unknown.
    """
    texts = texts_of(docs, id_col, text_col, F.coalesce(training, F.lit(False)).alias("training"))
    learned = texts.where("training")
    counts = stored(learned.select("text").transform(map_batches, _counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct, once, twice = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    top = counts.orderBy(F.desc("n"), "key").limit(COMMON).toArrow()
    keys, n = top["key"].to_numpy().astype(np.int64).view(np.uint64), top["n"].to_numpy().astype(np.float64)

    docs_learned = counts.where(F.col("key") == int(_END)).agg(F.coalesce(F.max("n"), F.lit(1))).first()[0]  # each has one end mark
    share = F.pmod(F.xxhash64(F.coalesce("id", F.xxhash64("text"))), F.lit(1_000_000)) < min(1.0, fit_docs / docs_learned) * 1_000_000
    sample = learned.where(share).select("text").transform(map_batches, _keys_of, "keys array<long>").toArrow()["keys"]
    sample = [np.asarray(x.values).astype(np.int64).view(np.uint64) for x in sample]
    own = _own_words(keys)
    classes = Classes(own, np.concatenate(_gathered(learned, _company(own))).reshape(_SPELLINGS, -1) if len(own) else None)
    model = ClassModel(classes.n)
    model.fit([classes(x) for x in sample])
    _teach(model, classes, learned)

    # Within a class, seen words give up a little of their counts to unseen ones.
    less = once / (once + 2 * twice) if once else 0.5
    in_class = F.when(F.col("key").isin([int(k) for k in classes.own.view(np.int64)]), F.lit(-1)).otherwise(F.pmod("key", F.lit(_SPELLINGS)))
    by_spelling = counts.groupBy(in_class.alias("spelling")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()  # one row per spelling group at most
    size, kinds = np.zeros(classes.n), np.zeros(classes.n)
    for row in by_spelling:
        if row["spelling"] >= 0:
            size[classes.of_spelling[row["spelling"]]] += row["n"]
            kinds[classes.of_spelling[row["spelling"]]] += row["kinds"]
    of = classes(keys)
    alone = (of < len(classes.own)) | (of == classes.n - 1)
    floor = total + 0.1 * (distinct + 1)
    with np.errstate(divide="ignore"):
        within = np.where(alone, 0.0, np.log10(np.maximum(n - less, 1e-9) / np.maximum(size[of], 1)))
    order = np.argsort(keys)
    scored = stored(texts.select("id", "text").transform(map_batches, _scored(keys[order], np.log10((n + 0.1) / floor)[order], within[order], classes, model), "id long, row long, n_tokens long, common long, base double, score double, rare array<long>"), "scores")

    spelling = docs.sparkSession.createDataFrame([(k, float(max(size[c], 1)), float(max(less * kinds[c], 0.5))) for k, c in enumerate(classes.of_spelling.tolist())], "spelling int, size double, unseen double")
    rare = scored.select("row", F.explode("rare").alias("key")).join(counts, "key", "left").withColumn("spelling", F.pmod("key", F.lit(_SPELLINGS)).cast("int")).join(F.broadcast(spelling), "spelling")
    seen = F.coalesce("n", F.lit(0))
    sums = rare.groupBy("row").agg(
        F.count("n").alias("seen"),
        F.sum(F.log10((seen + 0.1) / floor)).alias("rare_base"),
        F.sum(F.log10(F.when(seen > 0, F.greatest(seen - less, F.lit(1e-9))).otherwise(F.col("unseen")) / F.col("size"))).alias("rare_score"),
    )
    return scored.join(sums, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("common") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
