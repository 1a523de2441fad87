"""Text operators against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cashladder.llm.bin_completion import pack
from cashladder.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, encode_texts, read_ranks
from cashladder.llm.chaining import align, chains, common_words, stretches
from cashladder.llm.exact_dedup import distinct_texts, exact_duplicates
from cashladder.llm.html_text import extract_text, visible_text
from cashladder.llm.language_id import identify_languages, learn_languages
from cashladder.llm.licences import LICENCE_PHRASES, NOTICES, read_expression, scan_licences
from cashladder.llm.lm_scoring import score_documents
from cashladder.llm.nearest import nearest_vectors
from cashladder.llm.ngram_jaccard import ngram_jaccard_components
from cashladder.llm.packing import pack_documents
from cashladder.llm.passages import repeated_passages, without_passages
from cashladder.llm.patricia import PatriciaTrie

#: Extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, id string, block int, `row` double"


def _words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, a shared passage, blanks, a very long word and a very long text."""
    base, other = _words(300, 1), _words(300, 2)
    near = [*base[:150], "changed", *base[151:]]
    return {
        5: " ".join(base), 3: " ".join(base).upper(), 8: " ".join(near), 9: " ".join(other),
        11: " ".join([*_words(80, 3), *other[100:190], *_words(80, 4)]), 12: None, 13: "", 14: " \n ", 15: "one two",
        16: "One  two", 17: "x" * 20_000, 18: " ".join(_words(30_000, 5)), 19: "12 34 !", 20: "Ünï — cödé's, 中文。" * 3,
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "aa" if i % 2 else None, "z", 1, 0.5) for i, t in texts.items()]
    return spark.createDataFrame([*rows, (None, "one two", None, None, None, None), rows[0]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty, texts):
    groups = defaultdict(list)
    for i, t in [*texts.items(), (None, "one two"), (5, texts[5])]:
        groups[(t or "").encode().lower()].append(i)
    expected = sorted((str(i), max(x for x in ids if x is not None), len(ids), hashlib.sha256(t).hexdigest()) for t, ids in groups.items() for i in ids)
    got = exact_duplicates(docs, keep="largest").collect()
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    kept = distinct_texts(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_duplicates(empty).count() == distinct_texts(empty).count() == 0


def test_trie_keeps_whole_strings_and_spills():
    rng, trie, want, got = random.Random(1), PatriciaTrie(), {}, defaultdict(lambda: [10**9, 0])
    for i in range(500):
        text = bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 7)))
        trie.insert(text, i)
        want[text] = [want.get(text, [i])[0], want.get(text, [0, 0])[1] + 1]
        for t, best, n in [*trie.spill(700)] if trie.root.weight > 1500 else []:
            got[t] = [min(best, got[t][0]), got[t][1] + n]
    for t, best, n in trie.terminals():
        got[t] = [min(best, got[t][0]), got[t][1] + n]
    assert got == want


def _sets(texts, n):
    out = {}
    for i, t in texts.items():
        w = (t or "").lower().encode().split()
        out[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()}
    return out


@pytest.mark.parametrize(("ngram", "percent"), [(3, 90), (5, 80), (1, 100)])
def test_ngram_jaccard_components(docs, empty, texts, ngram, percent):
    sets, parent = _sets(texts, ngram), {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    got = ngram_jaccard_components(docs, ngram=ngram, percent=percent).collect()
    assert len(got) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {(i, len(sets[i]), parent[i]) for i in texts}
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    assert ngram_jaccard_components(empty).count() == 0


def test_families_of_several_blocks(spark, monkeypatch):
    """A chain of near copies that no single block holds is still one component."""
    from cashladder.llm import ngram_jaccard

    monkeypatch.setattr(ngram_jaccard, "BLOCK_SETS", 8)
    monkeypatch.setattr(ngram_jaccard, "PIVOTS", 2)
    words, rows = _words(200, 7), []
    for i in range(60):
        words[(i * 3) % 200] = f"new{i}"
        rows.append((i, " ".join(words)))
    texts = dict(rows)
    sets, parent = _sets(texts, 1), {i: i for i in texts}
    for _ in range(60):
        for a in texts:
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 95 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    got = ngram_jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"), ngram=1, percent=95).collect()
    assert {r.doc_id: r.component_id for r in got} == parent


def test_large_families_without_bulk_meet_by_key(spark, monkeypatch):
    """Sets that only chance keys join meet those they share a key with, not the whole family."""
    from cashladder.llm import ngram_jaccard

    monkeypatch.setattr(ngram_jaccard, "BLOCK_SETS", 8)
    n = 200
    large = spark.range(n).selectExpr("id", "0L as family", "10L as size")
    keyed = spark.range(n).selectExpr("id", "explode(array(id, id + 1, -1 - id div 100)) as key").where("key >= 0 or id % 10 = 0")
    groups = spark.createDataFrame([(0, 0), (1, 0)], "node long, component long")
    rows = ngram_jaccard._meetings(large, keyed, groups).collect()
    blocks = {}
    for r in rows:
        blocks.setdefault(r.block, set()).add(r.id)
    met = {(a, b) for ids in blocks.values() for a in ids for b in ids if a < b}
    shared = {(a, a + 1) for a in range(1, n - 1)} | {(a, b) for k in (0, 100) for a in range(k, k + 100, 10) for b in range(a + 10, k + 100, 10)}
    assert shared <= met
    assert len(rows) < 3 * n


def test_large_families_with_bulk_meet_as_a_whole(spark, monkeypatch):
    """Where few sets are outside the largest group, keys aren't looked up: there may be hundreds for each set."""
    from cashladder.llm import ngram_jaccard

    monkeypatch.setattr(ngram_jaccard, "BLOCK_SETS", 64)
    large = spark.range(200).selectExpr("id", "0L as family", "10L as size")
    groups = spark.range(190).selectExpr("id as node", "0L as component")
    keyed = spark.range(200).selectExpr("id", "raise_error('looked up') as key")
    blocks = {}
    for r in ngram_jaccard._meetings(large, keyed.withColumn("key", keyed.key.cast("long")), groups).collect():
        blocks.setdefault(r.block, set()).add(r.id)
    met = {(a, b) for ids in blocks.values() for a in ids for b in ids if a < b}
    assert {(a, b) for b in range(190, 200) for a in range(b)} <= met


def test_components_of_few_edges_take_one_task_a_step(spark, monkeypatch):
    """Steps over a small graph don't start a task for each of the session's partitions; results are those of many tasks."""
    from cashladder.llm import graph

    edges = spark.range(300).selectExpr("id as a", "id + if(id % 50 = 49, 0, 1) as b")
    expected = {i: i // 50 * 50 for i in range(300)}
    few = graph.connected_components(edges)
    assert len(few.inputFiles()) == 1
    assert {r.node: r.component for r in few.collect()} == expected
    monkeypatch.setattr(graph, "TASK_EDGES", 100)
    assert {r.node: r.component for r in graph.connected_components(edges).collect()} == expected


def test_byte_bpe_matches_the_tokenizer_and_decodes(docs, empty, texts):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in encode_texts(docs).where("doc_id is not null").collect():
        text = texts[r.doc_id] or ""
        assert r.ids == own.encode_ordinary(text)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    bpe, rng = ByteBpe(ranks), random.Random(2)
    for _ in range(300):
        piece = "".join(rng.choice("abthe") for _ in range(rng.randint(1, 400)))
        assert bpe.encode(piece.encode()) == own._core_bpe.encode_single_piece(piece.encode())
    assert encode_texts(empty).count() == 0


def test_packing(docs, empty, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    rows = pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    ids, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids[r.doc_id][r.start] = r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in texts.items():
        assert [x for _, part in sorted(ids[i].items()) for x in part] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert len(sequences) <= -(-sum(r.length for r in rows) // 2048) + 1
    assert pack_documents(empty).count() == 0


def test_bin_completion_beats_best_fit():
    assert sum(n for _, n in pack({6: 2, 5: 2, 4: 2, 3: 1, 2: 1}, 10)) == 4  # 35 of 40 places: three bins can't do
    assert sum(n for _, n in pack({7: 1, 5: 2, 4: 1, 3: 2, 2: 1, 1: 1}, 10)) == 3  # best fit alone fills them, too
    assert pack({}, 10) == []


def test_licences(docs, empty):
    spark = docs.sparkSession
    rows = [(1, "All rights reserved. CC BY, cc-by; general PUBLIC license"), (2, "SPDX-License-Identifier: MIT OR (Apache-2.0 AND BSD-3-Clause)\nrest"), (3, None)]
    got = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (10, 4, 0, 7, "cc-by,gpl,reserved")
    assert got[2].labels == "apache-2.0,bsd-3-clause,mit" and got[2].n_base == 0 and got[2].first_word is None
    assert got[3].n_words == 0 and got[3].score == 0
    assert got[2].expressions == ["mit or (apache-2.0 and bsd-3-clause)"]
    assert scan_licences(docs).count() == docs.count() and scan_licences(empty).count() == 0


def test_licence_places_equal_those_of_a_plain_search(spark):
    """Made-up texts of phrase words in any order, so that phrases overlap, repeat and break off."""
    rng = random.Random(8)
    parts = sorted({word for phrase in [*NOTICES, *LICENCE_PHRASES] for word in phrase.split()})
    texts = [rng.choice((" ", ", ", "\n")).join(rng.choice([*NOTICES, *LICENCE_PHRASES, *parts]) for _ in range(60)) for _ in range(100)]
    for row in scan_licences(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect():
        words = re.findall("[a-z0-9]+", texts[row.doc_id])
        places = [(k, label) for phrase, label in NOTICES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))


def test_licence_expressions():
    found = read_expression("gpl-2.0 with classpath-exception and mit or isc. more words")
    assert found.licences == {"gpl-2.0-with-classpath-exception", "mit", "isc"}
    assert found.met_by({"isc"}) and not found.met_by({"mit"}) and found.met_by({"mit", "gpl-2.0-with-classpath-exception"})
    assert read_expression("mit and (isc or zlib)").met_by({"mit", "zlib"}) and not read_expression("mit and (isc or zlib)").met_by({"isc", "zlib"})
    assert read_expression("and or") is None and read_expression("()") is None and read_expression("(mit").text == "(mit)"
    pairs = read_expression(" and ".join(f"(a{k} or b{k})" for k in range(10_000)))
    assert len(pairs.licences) == 20_000 and pairs.met_by({f"a{k}" for k in range(10_000)})


def test_languages(spark, docs, empty):
    """Made-up languages with letters of their own frequency; a fifth of the texts is held out."""
    rng = random.Random(3)
    rows = [(i, " ".join("".join(rng.choices("abcde", (5, 4, 3, 2, 1) if i % 2 else (1, 2, 3, 4, 5), k=5)) for _ in range(40)), "odd" if i % 2 else "even") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = learn_languages(table.where("doc_id % 5 <> 0"))
    got = {r.doc_id: r.lang_pred for r in identify_languages(table.where("doc_id % 5 = 0"), trees).collect()}
    assert sum(got[i] == ("odd" if i % 2 else "even") for i in got) >= 0.95 * len(got)
    odd = {r.doc_id: r for r in identify_languages(docs, trees).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {12, 13, 14, 19} and odd[12].score == 0
    assert identify_languages(docs, learn_languages(empty)).where("lang_pred <> 'und'").count() == 0


def test_language_model(spark, docs, empty):
    """Made-up texts in which each word foretells the next: the model must beat word frequencies on held-out texts."""
    rng, rows = random.Random(4), []
    for i in range(400):
        at, words = rng.randrange(20), []
        for _ in range(60):
            at = (at + rng.choice((1, 1, 1, 2))) % 20
            words.append(f"w{at}")
        rows.append((i, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    from pyspark.sql import functions as F

    held = [r for r in score_documents(table, F.col("doc_id") % 10 != 0).collect() if r.doc_id % 10 == 0]
    assert len(held) == 40 and all(r.n_tokens == 61 == r.n_known and r.train_tokens == 360 * 61 for r in held)
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    odd = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") > 10).collect()}
    assert odd[12].n_tokens == 1 and all(np.isfinite(r.score) and r.score <= 0 for r in odd.values())
    assert all(r.n_known == 0 for r in score_documents(docs, F.lit(False)).collect())
    assert score_documents(empty, F.lit(True)).count() == 0


def test_language_model_learns_from_all_documents(spark):
    """Made-up texts that count downwards, when the first sample had only upward ones: they must teach the network, too."""
    from cashladder.llm import lm_scoring as lm

    rng = random.Random(6)
    text = lambda step: " ".join(f"w{(k * step + first) % 20}" for first in [rng.randrange(20)] for k in range(60))
    keys = lambda rows: [lm.word_keys(pa.array([t]))[0] for t in rows]
    own = lm._own_words(np.unique(np.concatenate(keys([text(1)]))))
    classes = lm.Classes(own, None)
    model = lm.ClassModel(classes.n)
    model.fit([classes(x) for x in keys([text(1) for _ in range(50)])])
    held = [classes(x) for x in keys([text(-1) for _ in range(50)])]
    before = model.log_likelihood(held).sum()
    lm._teach(model, classes, spark.createDataFrame([(i, text(-1)) for i in range(2000)], "id long, text string").repartition(2))
    assert model.log_likelihood(held).sum() > 0.5 * before


def test_language_network_gradient():
    """The gradient is the slope of the loss, and later windows use the large arrays of earlier ones again."""
    import tracemalloc

    from cashladder.llm.recurrent import ClassModel

    rng = np.random.default_rng(2)
    model = ClassModel(128)
    target, seen, _ = model._laid_out([rng.integers(0, 128, n) for n in rng.integers(1, 60, 400)], 128)
    target, seen, h = target[:32], seen[:32], np.zeros((128, 32), np.float32)
    gradient = {k: g.copy() for k, g in model._gradient(target, seen, h)[0].items()}

    def loss() -> float:
        states, total = h, 0.0
        for goal, row in zip(target, seen, strict=True):
            states = model._step(row, np.where((row == 128)[:, None], np.float32(0), states))[0]
            out = (states @ model.weights["v"] + model.weights["b"]).astype(np.float64)
            real = goal < 128
            total -= (out[real, goal[real]] - np.log(np.exp(out[real]).sum(axis=1))).sum()
        return total / (target < 128).sum()

    for name, g in gradient.items():
        way = np.sign(g) * np.float32(1e-3)
        model.weights[name] += way
        above = loss()
        model.weights[name] -= 2 * way
        slope = (above - loss()) / 2e-3
        model.weights[name] += way
        assert slope == pytest.approx(np.abs(g).sum(), rel=0.02)

    tracemalloc.start()
    model._gradient(target, seen, h)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 7e6


def test_passages(docs, empty, texts):
    found = repeated_passages(docs)
    spans = {(r.doc_id, r.source_id): (r.start_word, r.end_word) for r in found.collect()}
    assert spans[11, 9] == (80, 170)
    assert spans[5, 3] == (0, 300) and spans[8, 3] == (0, 300)
    assert {i for i, _ in spans} == {5, 8, 11}
    cut = {r.doc_id: r.text for r in without_passages(docs, found).collect()}
    assert cut[11].split() == [*_words(80, 3), *_words(80, 4)]
    assert all(cut[i] == t for i, t in texts.items() if i not in (5, 8, 11)) and not cut[5].strip()
    assert repeated_passages(empty).count() == 0


def test_passages_of_which_earlier_documents_have_excerpts(spark):
    """Made-up texts: short excerpts in many earlier documents don't hide who has the whole passage."""
    rows = []
    for k in range(12):
        passage = _words(80, 100 + k)
        for n, start in enumerate((0, 20, 40)):
            rows.append((100 * k + n, " ".join([*_words(30, 1000 + 10 * k + n), *passage[start : start + 40], *_words(30, 2000 + 10 * k + n)])))
        rows += [(100 * k + n, " ".join([*_words(30, 3000 + 10 * k + n), *passage, *_words(30, 4000 + 10 * k + n)])) for n in (50, 51)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.source_id, r.start_word, r.end_word) for r in found} == {(100 * k + 51, 100 * k + 50, 30, 110) for k in range(12)}


def test_chains_and_alignment():
    assert chains([(0, 0), (10, 10), (20, 20), (25, 5), (30, 30), (200, 200)], 8) == [[(0, 0), (10, 10), (20, 20), (30, 30)], [(25, 5)], [(200, 200)]]
    assert common_words([1, 2, 3, 4, 5], [2, 9, 4, 5, 1]) == 3
    a, b = np.arange(100), np.arange(100)
    b[50] = 999
    assert align(a, b, [(10, 10), (60, 60)], 8) == (0, 100, 0, 100, 99)


def test_passages_with_new_words_between():
    """Two copied passages stay passages when the words between them are others, as many or more."""
    b = np.arange(300)
    for new in (30, 45):
        a = np.concatenate([np.arange(1000, 1020), b[50:105], np.arange(2000, 2000 + new), b[135:190], np.arange(3000, 3020)])
        shift = 75 + new - 135
        chain = [(25, 55), (60, 90), (140 + shift, 140), (175 + shift, 175)]
        assert stretches(a, b, chain, 8, 50, 80) == [(20, 75, 50, 105, 55), (75 + new, 130 + new, 135, 190, 55)]
        assert stretches(a, b, chain, 8, 56, 80) == []


def test_html():
    page = "<title>t</title><p>One <b>two</b>three<p>four<ul><li>a<li>b</ul><table><tr><td>1<td>22<tr><td>333<td>4</table><div hidden>no</div><div style='display: none'>no</div>end<script>'</p>'</script>&amp; x"
    assert visible_text(page) == "One twothree\n\nfour\n\n- a\n- b\n\n1    22\n333  4\n\nend& x"
    assert visible_text(None) == visible_text("") == "" and visible_text("<p a='") == "<p a='" and visible_text("a < b") == "a < b"


def test_html_cells_keep_their_lines():
    page = "<table><tr><td>menu<td><p>One<p>Two<ul><li>a<li>b</ul><table><tr><td>1<td>22<tr><td>333<td>4</table><td><pre>x\n  y</pre><tr><td>a<td><td>c</table>end"
    assert visible_text(page) == "menu\n\nOne\n\nTwo\n\n- a\n- b\n\n1    22\n333  4\n\nx\n  y\n\na    c\n\nend"


def test_html_of_any_depth():
    """Made-up pages with very many open or broken tags; time must not grow with the square of their number."""
    n = 100_000
    assert visible_text("<div>" * n + "deep") == "deep" and visible_text("<a" * n) == "<a" * n
    assert visible_text("<a " * n + '" <b>x') == "x" and visible_text('<a ">"' * n) == '"' * n and visible_text('<a ">">' * n + "b") == "b"
    assert visible_text("<table><tr><td>a" * n).count("a") == n and visible_text("<ul><li>x" * n).count("x") == n
    assert visible_text("<pre>" + "<b>x\n" * n).count("x") == n and visible_text("a<!-- " * n + ">") == "a"


def test_html_table(spark):
    pages = spark.createDataFrame([(1, "u", "<p>x", 3), (None, None, None, None)], "page_id long, url string, html string, text int")
    assert sorted((str(r.page_id), r.text) for r in extract_text(pages).collect()) == [("1", "x"), ("None", "")]


def test_nearest_vectors(spark):
    """Most of the exact nearest vectors are found; copies come by id; unusable vectors take no part."""
    points = np.random.default_rng(1).standard_normal((1500, 12)).astype(np.float32)
    points[::2] /= np.linalg.norm(points[::2], axis=1, keepdims=True) * 4  # lengths differ
    points[:40] = points[0] * 100
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] * 12), (5003, [1.0]), (None, [1.0] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 1500, 20):
        scores = points.astype(float) @ points[q].astype(float)
        scores[q] = -np.inf
        hits += len({*np.lexsort((np.arange(1500), -scores))[:10].tolist()} & {*got[q]})
    assert hits >= 0.9 * 750 and set(got) == set(range(0, 1500, 20))
    assert got[0] == list(range(1, 11))
    assert nearest_vectors(table.limit(0), table).count() == 0


def test_nearest_vectors_beside_a_very_long_one(spark):
    points = np.random.default_rng(2).standard_normal((2000, 12))
    points[7] *= 10_000
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = defaultdict(set)
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10).collect():
        got[r.query_id].add(r.vec_id)
    hits = 0
    for q in range(0, 2000, 20):
        scores = points @ points[q]
        scores[q] = -np.inf
        hits += len({*np.argsort(-scores)[:10].tolist()} & got[q])
    assert hits >= 0.9 * 1000
