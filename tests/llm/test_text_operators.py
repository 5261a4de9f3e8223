"""Text operators against plain Python versions, on small rows with nulls, blanks, ties and repeated rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from stratum.llm import byte_bpe, repeated_lines, repeated_passages, sequence_packing, shards, toxicity, vector_graph, weighted_minhash, winnowing
from stratum.llm.main_text import main_text
from stratum.sources.io import Records

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = [f"word{i}" for i in range(400)]
LONG = " ".join(WORDS)
ROWS = [
    (1, LONG + "\nA shared line of text"), (2, "Other start " + " ".join(WORDS[100:200]) + "\n  a SHARED line of text\t"), (3, None), (4, ""), (5, " \n\t"),
    (6, "It's  don't we'll\n\n x 12 ÄÖ 漢字 😀..."), (7, LONG + "\nA shared line of text"), (7, LONG + "\nA shared line of text"), (None, "a shared line of text"), (8, "x" * 5000),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "extra", 7) for i, t in ROWS], "doc_id long, text string, row string, n_lines int")


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_repeated_lines(docs):
    got = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert (None, "a shared line of text", 1, 0) in got
    assert (1, "", 2, 2) not in got and (1, LONG, 2, 1) in got
    assert (7, "", 2, 2) in got and (3, None, 1, 0) in got and (5, " \n\t", 2, 0) in got


def test_repeated_lines_equal_a_plain_version(spark):
    random = np.random.default_rng(3)
    lines = ["A line of many documents", " a LINE of many documents\t", "short", "", "ÄÖ is not lowered here", "äö is not lowered here", "only once, 1", "x" * 9, "y" * 10]
    rows = [(int(i), "\n".join(random.choice(lines, random.integers(1, 9)))) for i in range(80)] + [(200, None), (201, "")]
    split = {i: (t or "").split("\n") for i, t in rows}
    keys = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\v\f\r")) for x in own] for i, own in split.items()}
    holders = {k: sorted(i for i in keys if k in keys[i]) for own in keys.values() for k in own}
    want = set()
    for i, own in split.items():
        kept = [x for x, k in zip(own, keys[i], strict=True) if len(k) < 10 or len(holders[k]) < 2 or holders[k][0] == i]
        want.add((i, "\n".join(kept), len(own), len(own) - len(kept)))
    got = repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in got} == want


def test_repeated_passages(docs):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in ROWS]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    want = []
    for (doc_id, _), w in zip(ROWS, split, strict=True):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = repeated_passages.without_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_repeated_passages_carry_columns_of_any_name(spark):
    names = ["none", "filler", "row", "key", "matches", "c0", "a.b"]
    rows = spark.createDataFrame([(1, LONG, *names), (2, LONG, *names)], ["doc_id", "text", *names])
    got = repeated_passages.without_repeats(rows).toPandas()
    assert got[names].to_numpy().tolist() == [names, names] and got.n_removed.tolist() == [400, 400]


def test_tokens_equal_those_of_a_known_encoder_and_decode_to_the_text(docs, ranks):
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.codec(ranks).ranks, special_tokens={})
    got = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert sorted((str(r.doc_id), r.ids, bytes(r.decoded)) for r in got) == sorted((str(i), known.encode_ordinary(t or ""), (t or "").encode()) for i, t in ROWS)


def test_packing_covers_every_token_once(docs, ranks):
    packed = sequence_packing.pack_documents(docs, ranks, 64).toPandas()
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= 64
    assert packed.length.sum() == sum(len(i) + 1 for i in byte_bpe.encode(docs, ranks).toPandas().ids)
    assert (packed[packed.piece > 0].length == 64).all()


def test_shards_are_even_and_numbered_without_gaps(spark, scratch_dir):
    rows = spark.range(3000).selectExpr("id as doc_id", "repeat('é', cast(id % 90 as int)) as text")
    placed = shards.shard_documents(rows, scratch_dir, 8).toPandas()
    loads = placed.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() < 0.02 * loads.mean()
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in placed.groupby("shard"))


def test_a_new_shard_takes_slots_and_no_others_move(spark, scratch_dir):
    loads = {s: 10 for s in range(64)}
    old = shards.first_map(loads, 4, 64)
    new = shards.rebalanced(old, loads, 5)
    assert {new[s] for s in old if new[s] != old[s]} == {4}
    maps = Records(spark, scratch_dir)
    maps.write({str(s): str(shard) for s, shard in new.items()})
    assert shards.slot_map(maps, loads, 5, 64) == new


def test_grown_data_move_few_slots(spark, scratch_dir):
    rows = spark.range(4000).selectExpr("id as doc_id", "repeat('x', cast(id % 50 as int)) as text").unionByName(spark.createDataFrame([(None, None), (7, "x")], "doc_id long, text string"))
    before = shards.shard_documents(rows.where("doc_id < 3000 or doc_id is null"), scratch_dir).collect()
    after = shards.shard_documents(rows, scratch_dir).collect()
    old, new = ({r.virtual_slot: r.shard for r in found} for found in (before, after))
    assert sum(new[s] != shard for s, shard in old.items()) < len(old) / 10
    held = [[r for r in after if r.shard == s] for s in range(8)]
    sizes = [sum(r["size"] for r in own) for own in held]
    assert len(after) == 4002 and max(sizes) - min(sizes) < 0.05 * max(sizes)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in held)


def test_fingerprints_find_shared_passages(docs):
    assert set(winnowing.winnow(LONG)[1]) & set(winnowing.winnow("Q" * 50 + LONG[300:331] + "Z" * 50)[1])
    rows = winnowing.compare_edits(docs).collect()
    assert len(rows) == len(ROWS)
    assert len({r.fingerprint for r in rows if r.doc_id in (1, 7)}) == 1
    for r in rows:
        text = next(t for i, t in ROWS if i == r.doc_id) or ""
        assert r.positions == winnowing.winnow(text)[0].tolist() and 8 * len(r.positions) == len(r.fingerprint)


def test_winnowing_equals_a_search_of_every_window():
    text = "abracadabra, " * 9 + LONG[:400]
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    hashes = winnowing.rolling(winnowing.mix(points + np.uint64(1)), 5)
    want = {max(range(i, i + 4), key=lambda j: (-int(hashes[j]), j)) for i in range(len(hashes) - 3)}
    assert winnowing.winnow(text, 5, 4)[0].tolist() == sorted(want)


def test_near_duplicates(spark):
    changed = " ".join(["new", *WORDS[1:]])
    rows = spark.createDataFrame([(1, LONG), (2, changed), (3, " ".join(reversed(WORDS))), (4, None), (5, ""), (6, LONG), (6, LONG)], "doc_id long, text string")
    groups = {(r.doc_id, r.class_id) for r in weighted_minhash.near_duplicate_groups(rows).collect()}
    assert groups == {(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 1)}
    assert sorted(r.doc_id for r in weighted_minhash.first_of_each_group(rows).collect()) == [1, 3, 4, 5]


def _template_texts(n, changes, seed):
    """Texts of one template, each with other words at so many places."""
    random = np.random.default_rng(seed)
    out = []
    for i in range(n):
        words = list(WORDS[:300])
        for place in random.choice(300, changes, replace=False):
            words[place] = f"own{i}x{place}"
        out.append(" ".join(words))
    return out


def _brute_force_groups(texts, threshold=0.8):
    runs = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    columns = {r: k for k, r in enumerate(set().union(*runs))}
    table = np.zeros((len(texts), len(columns)), np.float32)
    for i, own in enumerate(runs):
        table[i, [columns[r] for r in own]] = 1
    both, sizes = table @ table.T, table.sum(1)
    near = both / (sizes[:, None] + sizes - both) >= threshold
    group = np.arange(len(texts))
    while (lower := np.where(near, group, len(texts)).min(1)).tolist() != group.tolist():
        group = lower
    return group.tolist()


def test_near_duplicates_of_a_large_group_equal_brute_force(spark):
    texts = _template_texts(1500, 5, 1)
    want = _brute_force_groups(texts)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in weighted_minhash.near_duplicate_groups(rows).collect()}
    assert 1 < len(set(want)) < len(want)
    assert [got[i] for i in range(len(texts))] == want


def test_near_duplicates_weigh_what_a_text_repeats(spark):
    passage = " ".join(WORDS[:40])
    texts = [" ".join([passage] * n + WORDS[100:120]) for n in (2, 3, 20, 21)]
    runs = [Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in map(str.split, texts)]
    alike = [(a, b) for a in range(4) for b in range(a) if (runs[a] & runs[b]).total() / (runs[a] | runs[b]).total() >= 0.8]
    got = {r.doc_id: r.class_id for r in weighted_minhash.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert alike == [(3, 2)] and got == {0: 0, 1: 1, 2: 2, 3: 2}


def test_nearest_vectors(spark):
    rows = [(i, [float((i * j) % 7 - 3) for j in range(1, 9)]) for i in range(1, 80)]
    odd = [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [None] * 8)]
    found = vector_graph.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") == 20, 5).orderBy("rank").collect()
    own = dict(rows)
    want = sorted((-sum(a * b for a, b in zip(own[20], v, strict=True)), i) for i, v in rows if i != 20)[:5]
    assert [(-r.score, r.vec_id) for r in found] == want


def test_nearest_vectors_find_nearly_all_of_a_full_search(spark):
    vectors = np.random.default_rng(5).normal(size=(3000, 32)).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = {(r.query_id, r.vec_id) for r in vector_graph.nearest(rows, F.col("vec_id") % 20 == 0, 10, shard_rows=1000, query_rows=64).collect()}
    near = vectors[::20].astype(np.float64) @ vectors.T
    near[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    want = {(i * 20, int(j)) for i, order in enumerate(np.argsort(-near, 1)[:, :10]) for j in order}
    assert len(got) == 1500 and len(got & want) >= 0.95 * len(want)


def test_toxicity_learns_from_held_out_words(spark):
    rows = [(i, f"{WORDS[i % 97]} {'nastyword' if i % 3 == 0 else 'kindword'} {WORDS[i % 89]}", i % 3 == 0) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean").withColumn("toxic", F.col("toxic").cast("int"))
    model = toxicity.fit(table.drop("toxic"), table.where("doc_id < 400").select("doc_id", "toxic"))
    scored = toxicity.with_scores(table.where("doc_id >= 400"), model).toPandas()
    assert ((scored.score >= toxicity.CUT) == (scored.toxic == 1)).mean() > 0.95
    assert model.scores([None, ""]).max() < toxicity.CUT


def test_toxicity_thresholds_follow_the_shares_of_all_labels(spark):
    # Nothing tells toxic texts from the others, which are nine times as many.
    rows = [(i, f"doubtful {WORDS[i % 7]}", int(i % 10 == 0)) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.select("doc_id", "toxic"), most=400)
    assert (model.scores([t for _, t, _ in rows]) >= toxicity.CUT).mean() < 0.1


def test_main_text():
    page = "<html><head><title>T</title></head><body><nav><a>Menu</a></nav><div class='content'><h1>Head</h1><p>First &amp; long  paragraph of text<br>goes on.<p>Short.</div><div class='sidebar'>Else</div><div id='comments'><p>A reader</p></div><footer>End</footer>"
    assert main_text(page) == "Head\nFirst & long paragraph of text goes on.\nShort."
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize("around", ["<article class='post category-social'>", "<div class='content no-sidebar'>", "<div class='overflow-hidden'>", "<div class='sidebar'><article>", "<div class='social'>"])
def test_main_text_is_not_hidden_by_the_names_around_it(around):
    assert main_text(f"<body><div class='site-footer'>End</div>{around}<p>{LONG}</p><div class='related-posts'>Else</div>") == LONG


@pytest.mark.parametrize("part", ["<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>", "<section><p>{}</p></section>", "<table><tr><td>{}</td></tr></table>"])
def test_main_text_keeps_what_stands_around_a_long_part(part):
    before, after = LONG[:300].strip(), LONG[300:600].strip()
    assert main_text(f"<body><div><p>{before}</p>{part.format(LONG[:2000].strip())}<p>{after}</p></div>") == "\n".join([before, LONG[:2000].strip(), after])


SENTENCE = "A sentence of the article that is long enough to count as text on any page."


@pytest.mark.parametrize(
    "page",
    [
        f"<article><p>{SENTENCE}</p><p class='advert'>Buy this.</p><p class='notice'>Note that.</p></article>",
        f"<article><p>{SENTENCE}<span class='ad'> Buy <b>this</b></span></p></article><div><p>{SENTENCE} Read on.</p></div>",
        f"<form><nav>Menu</nav>Search<article><p>{SENTENCE}</p></article><input></form>",
        f"<div class='{'advert_' * 5000}!'><p>{SENTENCE}</p></div>",
        f"<div><ul><li class='promo-box'>Buy<p>this</p></li></ul><p>{SENTENCE}</p></div>",
    ],
)
def test_main_text_is_the_article_alone(page):
    assert main_text(f"<html><body>{page}</body></html>") == SENTENCE
