"""Clusters, phrases and quality rules against plain Python versions. All rows are made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from stratum.llm import byte_bpe, phrases, ptolemaic_clusters, quality_rules

WORD = r"[^\x20\x09-\x0D]+"


def test_clusters_equal_a_full_comparison(spark):
    rng = np.random.default_rng(5)
    centers = rng.normal(0, 1, (9, 64))
    rows = [(i, [float(x) for x in centers[i % 9] + rng.normal(0, 0.1, 64)]) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(60)]
    odd = [(2000, None), (2001, [1.0] * 63), (2002, [1.0] * 63 + [None]), (2003, [float("nan")] * 64), (2004, [float("inf")] + [0.0] * 63)]
    zero = (2005, [0.0] * 64)
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd + [zero]], "vec_id long, embedding array<double>, cluster int")
    got = {r.vec_id: r for r in ptolemaic_clusters.cluster(table, clusters=12).collect()}

    ids = [i for i, _ in rows] + [2005]
    vectors = np.floor(256 * np.array([v for _, v in [*rows, zero]])).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centroids = vectors[order[:12]].copy()
    for n in range(6):
        away = ((vectors[:, None] - centroids) ** 2).sum(2)
        which = away.argmin(1)
        for c in np.unique(which) if n < 5 else []:
            centroids[c] = vectors[which == c].sum(0) // (which == c).sum()
    assert set(got) == set(ids)
    for i, c, d in zip(ids, which.tolist(), away.min(1).tolist(), strict=True):
        digest = hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
        inertia = int(away.min(1)[which == c].sum())
        assert tuple(got[i]) == (i, c, d, inertia, int(away.min(1).sum()), digest)


def test_lower_bounds_rule_out_most_centroids_of_separate_groups():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-400, 400, (20, 64))
    vectors = centroids[rng.integers(0, 20, 500)] + rng.integers(-9, 9, (500, 64))
    near = ptolemaic_clusters.pivot_distances(vectors, centroids)
    which, distance, compared = ptolemaic_clusters.assign(vectors, near, centroids, centroids)
    away = ((vectors[:, None] - centroids) ** 2).sum(2)
    assert (which == away.argmin(1)).all() and (distance == away.min(1)).all()
    assert compared < 2 * len(vectors)


def test_clusters_of_too_large_and_of_no_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    assert ptolemaic_clusters.cluster(spark.createDataFrame([(1, None)], kind)).collect() == []
    only = ptolemaic_clusters.cluster(spark.createDataFrame([(None, [0.5] * 64), (3, [0.5] * 64)], kind)).collect()
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in only) == [("3", 0, 0), ("None", 0, 0)]
    with pytest.raises(Exception, match="component of"):
        ptolemaic_clusters.cluster(spark.createDataFrame([(1, [1e9] * 64)], kind)).collect()


def _phrases(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    counts, totals, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    for lang, found in counts.items():
        common = {p: a for p, a in found.items() if a >= least and " " in p}
        ranked = []
        for p, a in common.items():
            words = p.split(" ")
            if any(f" {p} " in f" {q} " and q != p and 100 * b >= 80 * a for q, b in common.items()):
                continue
            cuts = [(found[" ".join(words[:k])], found[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            ranked.append((-score, -a, p.encode(), left, right))
        out += [(lang, i, p.decode(), -a, x, y, totals[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def test_phrases_equal_a_full_count(spark):
    random.seed(3)
    some = ["New", "york", "Ähre", "of", "the", "x\xa0y", " ", "a"]
    rows = [(random.choice(["", " ", "\t"]).join([" ".join(random.choices(some, weights=[9, 9, 3, 5, 5, 1, 1, 2], k=random.randint(1, 40))), random.choice([". the end", "\nof New york ", " ,"])]), random.choice(["en", "de", None])) for _ in range(150)]
    # One passage in many texts, and a very long text without a boundary.
    rows += [("so it was in New york of the north", "en")] * 40 + [("la " * 30_000, "fr"), (None, "en"), ("", None), (" \t\n", "de")]
    table = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, phrase int")
    for least, top in ((5, 1000), (30, 7)):
        got = phrases.collocations(table, least=least, top=top)
        assert sorted(map(tuple, got.collect())) == _phrases(rows, least, top)
    assert phrases.collocations(table.limit(0)).collect() == []


def test_chunks_cover_every_word_once_and_repeat_with_their_passage():
    random.seed(1)
    passage = " ".join(f"w{random.randint(0, 500)}" for _ in range(600))
    words, begins, ends, more = phrases.cut_chunks([passage, "other start " + passage, None])
    owned = ends - begins - 3 * more
    assert owned.sum() == len(words.starts) and (np.cumsum(owned)[:-1] == begins[1:]).all()
    texts = phrases._joined(words, begins, ends).to_pylist()
    assert len(texts) > 20 and len(set(texts)) <= len(texts) // 2 + 2


def test_quality_counts_equal_a_plain_version(spark):
    random.seed(7)
    plain = "The house of the old man is on a hill and it was built by hand in the year of the flood"
    texts = [None, "", " \n\t", plain, plain + "\n" + plain, "a b c d e " * 4000, "\n".join(["one # two", "one # two", " ", "x"] * 3), "<1>|$%&*# " * 12, "ÄÖ 漢字 😀 " * 5]
    texts += [" ".join(random.choices("abcd", k=random.randint(1, 60))) + random.choice(["", "...", "\na b"]) for _ in range(60)]
    table = spark.createDataFrame([(i, t, "x", True) for i, t in enumerate(texts)], "doc_id long, text string, n_words string, kept boolean")
    got = {r.doc_id: r for r in quality_rules.judge(table).collect()}
    for i, text in enumerate(texts):
        words, lines = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
        seen = Counter(tuple(words[j : j + 5]) for j in range(len(words) - 4))
        repeated = {k for j in range(len(words) - 4) if seen[tuple(words[j : j + 5])] > 1 for k in range(j, j + 5)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept) and r.kept == (r.failed_rules == [])
    assert got[3].kept and got[7].failed_rules == ["repeated_runs", "symbols", "few_letters", "few_stop_words"]


def test_quality_needs_no_user_functions(spark):
    plan = quality_rules.judge(spark.createDataFrame([(1, "a")], "doc_id long, text string"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_token_digests_of_a_very_long_text(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    random.seed(2)
    long = "".join(random.choice(["it's", " we'll", "  ", "\n", " 12", "ab", "漢字", "... ", " x"]) for _ in range(900_000))
    assert len(long) > 2 * byte_bpe._AT_ONCE and len(list(byte_bpe.parts_of(long))) > 1
    known = tiktoken.Encoding("own", pat_str=r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""", mergeable_ranks=byte_bpe.codec(ranks).ranks, special_tokens={})
    table = spark.createDataFrame([(1, long), (2, None), (3, "a text")], "doc_id long, text string").withColumn("ids", F.lit(1))
    for r in byte_bpe.round_trip_digests(table, ranks).collect():
        text = {1: long, 2: "", 3: "a text"}[r.doc_id]
        ids = known.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
