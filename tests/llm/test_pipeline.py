"""The pipeline's stages on small made-up documents: what goes, what stays, and rows that share an id."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _text(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n))


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], SCHEMA)


def _rows(df):
    return sorted((str(r.doc_id), r.text) for r in df.collect())


@pytest.fixture(scope="module")
def near():
    words = _text(1).split()
    return " ".join(words), " ".join([*words[:60], "changed", *words[61:]])


def test_language_keeps_texts_with_letters(spark):
    docs = _docs(spark, [(1, _text(1)), (2, "12 ! 3"), (3, None), (4, "one")])
    assert {r.doc_id for r in P.known_language(spark, docs, "").collect()} == {1, 4}


def test_exact_copies(spark):
    a, b = _text(1), _text(2)
    docs = _docs(spark, [(5, a), (3, a.upper()), (None, a), (7, b), (7, a), (None, "x"), (None, "X"), (9, None), (8, ""), (3, a.upper())])
    kept = P.one_of_equal(spark, docs, "")
    assert kept.columns == docs.columns
    rows = _rows(kept)
    assert rows[:-1] == sorted([("3", a.upper()), ("7", b), ("8", "")]) and rows[-1] in [("None", "x"), ("None", "X")]


def test_similar_texts_with_repeated_ids(spark, near):
    """Of three rows with one id only the copy goes."""
    one, copy = near
    docs = _docs(spark, [(1, one), (2, copy), (2, _text(5)), (2, _text(6)), (None, _text(7)), (3, None), (4, "")])
    rows = _rows(P.one_of_similar(spark, docs, ""))
    assert len(rows) == 6 and len({("1", one), ("2", copy)} & {*rows}) == 1
    assert {("2", _text(5)), ("2", _text(6)), ("None", _text(7)), ("3", None), ("4", "")} < {*rows}


def test_passages_are_cut(spark):
    shared = _text(3, 80)
    docs = _docs(spark, [(1, f"{_text(10)} {shared}"), (2, f"{shared} {_text(11)}"), (3, shared)])
    got = {r.doc_id: (r.text.split(), r.n_chars == len(r.text)) for r in P.first_of_passages(spark, docs, "").collect()}
    assert got == {1: ((_text(10) + " " + shared).split(), True), 2: (_text(11).split(), True)}


def test_all_stages(spark, near, tmp_path):
    one, copy = near
    _docs(spark, [(1, one), (2, copy), (3, one), (4, "1 2 3"), (5, _text(5, 3000)), (5, "short")]).write.parquet(str(tmp_path / "documents.parquet"))
    packed = P.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} <= {1, 2, 5} and packed.where("length > 2048").isEmpty()
    assert packed.groupBy("doc_id", "piece").count().count() >= 3
    empty = tmp_path / "empty"
    _docs(spark, []).write.parquet(str(empty / "documents.parquet"))
    assert P.run(spark, str(empty)).isEmpty()
