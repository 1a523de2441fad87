"""Toxicity of texts, learned from labelled ones.

A recurrent network reads overlapping windows of every text; a text is as toxic as
its worst window.  Labels belong to whole texts, so learning alternates: find each
text's worst windows as the network sees them, then teach it those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashladder.llm.attentive_gru import AttentiveGru, read_words, windows
from cashladder.llm.tables import map_batches, texts_of
from cashladder.llm.textops import chunks, text_buffers

#: About the most labelled texts of either kind that the network learns from.
FIT_TEXTS = 2000
ROUNDS = 8
#: Updates in a round at least; a small sample is gone through more often.
LEAST_UPDATES = 60
BATCH = 64
#: From this score on a text counts as toxic.
THRESHOLD = 0.7


def fit(texts: list[str], labels: np.ndarray, seed: int = 1) -> AttentiveGru:
    """Train a network on whole texts labelled 0 or 1."""
    model, rng = AttentiveGru(seed), np.random.default_rng(seed)
    words, number, at = read_words(*text_buffers(pa.array(texts, pa.large_string())))
    rows, text = windows(at, number, len(words.rows))
    if not len(rows):
        return model.frozen()
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    for turn in range(ROUNDS):
        seen = model.logits(model.gates(words), rows) if turn else rng.standard_normal(len(rows))
        order = np.lexsort((-seen, text))
        chosen = [order[first], first + rng.integers(0, np.diff(np.append(first, len(text))))]
        worst, other = chosen[0], chosen[1][labels[text[first]] == 0]  # any window of a clean text is clean
        picked = np.concatenate([worst, other])
        passes = max(1, round(LEAST_UPDATES * BATCH / len(picked)))
        for _ in range(passes):
            for batch in np.array_split(rng.permutation(picked), -(-len(picked) // BATCH)):
                own, local = np.unique(rows[batch], return_inverse=True)
                real = own[own < len(words.rows)]
                local = np.minimum(local.reshape(len(batch), -1), len(real))
                model.learn(words.take(real), local, labels[text[batch]], np.full(len(batch), 1 / len(batch), np.float32), 0.01 * (1 - turn / ROUNDS))
    return model.frozen()


def scores(model: AttentiveGru, column: pa.Array) -> np.ndarray:
    """Each text's probability of being toxic: that of its worst window; 0 without words."""
    words, number, at = read_words(*text_buffers(column))
    rows, text = windows(at, number, len(words.rows))
    worst = np.full(len(column), -np.inf)
    np.maximum.at(worst, text, model.logits(model.gates(words), rows))
    return np.where(np.isfinite(worst), 1 / (1 + np.exp(-np.clip(worst, -700, 700))), 0.0)


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", fit_texts: int = FIT_TEXTS) -> AttentiveGru | None:
    """A network trained on about ``fit_texts`` whole texts with each label, chosen by a hash of their ids.

    That bounds what reaches Spark's driver, where it is trained.  ``labels`` has a row per id with 0 or 1 in
    ``label_col``; rows without id, label or text are ignored.  None if a label is missing altogether.
    """
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in known.join(docs.select(F.col(id_col).cast("long").alias("id")), "id", "left_semi").groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("label") == 1, min(1.0, fit_texts / sizes[1])).otherwise(min(1.0, fit_texts / sizes[0]))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    sample = texts.join(F.broadcast(chosen), "id").select("text", "label").toPandas()  # about 2 x fit_texts rows
    sample = sample.sort_values(["label", "text"])  # the same network however Spark orders the rows
    return fit(sample["text"].tolist(), sample["label"].to_numpy(np.float32)) if sample["label"].nunique() == 2 else None


def score_toxicity(docs: DataFrame, model: AttentiveGru | None, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Each row's id, ``score`` (probability that the text is toxic) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are read.  A null or empty text, or one without letters, scores 0, as does every text without a model.
    Null and repeated ids are returned as they are; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", 2 << 20):
                score = np.zeros(len(part)) if model is None else scores(model, part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["id", "score", "predicted"])

    return texts_of(docs, id_col, text_col).transform(map_batches, run, "id long, score double, predicted int").withColumnRenamed("id", id_col)
