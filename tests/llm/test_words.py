"""Tokenizer alignment, spelling variants and toxicity against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cashladder.llm import spelling
from cashladder.llm.alignment import ByteTokenizer, PieceTokenizer, align_tokenizers, merge_lockstep
from cashladder.llm.attentive_gru import AttentiveGru, read_words, windows
from cashladder.llm.spelling import spelling_variants
from cashladder.llm.textops import text_buffers
from cashladder.llm.toxicity import learn_toxicity, score_toxicity

#: Extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, id string, row int, n double, word string"
ODD = [
    None, "", " ", "a", "  two  spaces \n\n", "Ünï — cödé's, 中文。" * 3, "▁marked", "<s> </s> <|endoftext|> <unk>", "\x00\x07", "x" * 20_000, " " * 3000,
    "word " * 20_000, "नमस्ते दुनिया", "🙂🙂 é", "one two", "one two",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "z", 1, 0.5, "w") for i, t in enumerate(ODD)] + [(None, "one two", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)




def test_lockstep_equals_merging_one_by_one():
    rng = random.Random(1)
    cut = lambda n: np.diff(sorted({0, n, *rng.choices(range(1, n), k=n // 3)})) if n > 1 else np.array([n])
    documents = [(cut(n), cut(n)) for n in [1, 2, 5, 700, 30, 1, 90]]
    first = np.cumsum([0, *(len(a) for a, _ in documents)])
    ends = [np.cumsum(np.concatenate([d[k] for d in documents])) for k in (0, 1)]
    expected, offset = [], (0, 0)
    for a, b in documents:
        at_a, at_b = np.cumsum(a), np.cumsum(b)
        for end in sorted({*at_a.tolist(), *at_b.tolist()}):
            i, j = int(np.searchsorted(at_a, end)), int(np.searchsorted(at_b, end))
            expected.append((offset[0] + i, offset[1] + j, bool(at_a[i] == at_b[j])))
        offset = offset[0] + len(a), offset[1] + len(b)
    for lane in (1, 7, 10_000):
        assert [*zip(*map(np.ndarray.tolist, merge_lockstep(*ends, first, lane)), strict=True)] == expected


def test_alignment(docs, empty):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        own = ByteTokenizer(file.read())
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = PieceTokenizer(file.read())
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    counts, expected = Counter(), {}
    for i, text in enumerate([*ODD, "one two"]):
        a, b = library.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.model.encode(text or "")
        bytes_a, bytes_b = [own.tokens[k] for k in a], [pieces.tokens[k] for k in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            expected[i] = None
            continue
        ends_a, ends_b = np.cumsum([*map(len, bytes_a)]).tolist(), np.cumsum([*map(len, bytes_b)]).tolist()
        both, links, groups, x, y = {*ends_a} & {*ends_b}, [], [], 0, 0
        for end in sorted({*ends_a, *ends_b}):
            links.append((a[int(np.searchsorted(ends_a, end))], b[int(np.searchsorted(ends_b, end))]))
            if end in both:
                x2, y2 = ends_a.index(end, x) + 1, ends_b.index(end, y) + 1
                groups.append(",".join(map(str, a[x:x2])) + "|" + ",".join(map(str, b[y:y2])))
                x, y = x2, y2
        counts.update(links)
        expected[i] = (len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest())
    assert [i for i, e in expected.items() if e is None] == [0, 1, 6]
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows, met = align_tokenizers(docs)
    got = {len(ODD) if r.doc_id is None else r.doc_id: tuple(r)[1:] for r in rows.collect()}
    for i, e in expected.items():
        links = [] if e is None else e[3]
        numbers = (0, 0, 0) if e is None else e[:3]
        assert got[i] == (*numbers, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), "" if e is None else e[4])
    assert {(r.a, r.b): (r["count"], r.best) for r in met.collect()} == {x: (n, n == best[x[1]]) for x, n in counts.items()}
    assert align_tokenizers(empty)[0].count() == 0


def _one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [3, 2048])
def test_spelling_variants(spark, docs, empty, monkeypatch, block):
    """All pairs are compared; small blocks make several parts meet."""
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng, texts = random.Random(2), []
    words = ["".join(rng.choice("aeÉéx") for _ in range(rng.randint(3, 6))) for _ in range(250)]
    for k in range(60):
        texts.append((k, "-".join(rng.choices(words, weights=[1 / (i + 1) for i in range(250)], k=80))))
    table = docs.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    counts = Counter(w.encode().lower().decode() for r in table.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 3 and n >= 2}
    near = {w: [x for x in counts if _one_letter_apart(w, x)] for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: f for w, f in form.items() if counts[f] >= 2 * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    got = spelling_variants(table, letters=3, least=2, factor=2).collect()
    assert {r.word: tuple(r)[1:] for r in got} == {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert len(got) == len(counts) and any(form.get(form[w]) for w in form)
    assert spelling_variants(empty).count() == 0


def test_network_gradient():
    """The gradient equals the slope measured by small changes."""
    model = AttentiveGru(3)
    words, number, at = read_words(*text_buffers(pa.array(["you utter fool " * 9, "one two", "z " * 70], pa.large_string())))
    rows, text = windows(at, number, len(words.rows))
    assert len(rows) == 6 and text.tolist() == [0, 1, 2, 2, 2, 2]
    labels, weight = (text % 2).astype(np.float32), np.ones(len(text), np.float32)
    _, gradient = model.gradient(words, rows, labels, weight)
    places = {"word": words.rows, "letters": words.letters}
    for name, array in (model.weights | model.tables).items():
        total = gradient[name]
        if name in places:
            total = np.zeros_like(array)
            np.add.at(total, places[name], gradient[name])
        at = np.unravel_index(np.abs(total).argmax(), array.shape)
        losses = []
        for change in (0.02, -0.04):
            array[at] += change
            losses.append(model.gradient(words, rows, labels, weight)[0])
        array[at] += 0.02
        assert (losses[0] - losses[1]) / 0.04 == pytest.approx(total[at], rel=0.02)


def test_toxicity(spark, docs, empty):
    """Made-up texts: an invented insult, or a new word that begins like one, somewhere in a toxic text."""
    rng, rows = random.Random(5), []
    for i in range(900):
        words = ["".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(rng.randint(5, 120))]
        if i % 3 == 0:
            words[rng.randrange(len(words))] = rng.choice(["Zonk!", "murx" + rng.choice("abcdefg") * 2])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(table, table.where("doc_id % 5 <> 0"))
    got = {r.doc_id: r.predicted for r in score_toxicity(table, model).collect()}
    held = range(0, 900, 5)
    assert sum(got[i] == (i % 3 == 0) for i in held) >= 0.95 * len(held)
    odd = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert len(odd) == len(ODD) + 1 and all(0 <= s <= 1 for s in odd.values()) and odd[0] == odd[1] == odd[2] == 0
    assert learn_toxicity(empty, table) is None and score_toxicity(docs, None).where("score > 0").count() == 0
    assert score_toxicity(empty, model).count() == 0
