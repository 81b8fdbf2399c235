"""Whole results of text operators against plain versions that look at everything.

All texts and urls are made up for the tests.
"""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import bpe, near_duplicates, packing, quality, queries, urls
from tests.conftest import data_root


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(queries.tokenizer_path())
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(5)
    vocabulary = ["stone", "river", "Über", "naïve", "x1", "don't", "日本", "\U0001f389", "42", "end."]
    made = [" ".join(random.choice(vocabulary, n)) for n in random.integers(1, 400, 40)]
    return [None, "", " \n\t ", "a", "<|endoftext|>", "z" * 5000, *made, made[0]]


def frame_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_groups_at_the_threshold(spark):
    """Pairs with 180 of 200 shingles in common are linked, pairs with one fewer are not."""
    random, made = np.random.default_rng(7), []
    for group in range(12):
        base = [f"g{group}w{i}" for i in range(192)]
        for changed in (0, 10, 11):
            # The last words differ, so as many of the 190 shingles do.
            made.append(" ".join(base[:192 - changed] + [f"c{group}v{changed}n{i}" for i in range(changed)]))
        chain = list(base)
        for step in range(4):  # each links to the one before, the last no more to the first
            chain[int(random.integers(0, 192))] = f"g{group}s{step}"
            made.append(" ".join(chain).upper())
    made += ["", None, "one two", "one  two", "one two three", made[3]]

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets, group_of = [shingles(t) for t in made], list(range(len(made)))
    for a, b in combinations(range(len(made)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((group_of[a], group_of[b]))
            group_of = [low if g == high else g for g in group_of]
    got = near_duplicates.near_duplicates(frame_of(spark, made), words=3, similarity=0.9, miss=1e-12)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == {
        i: (len(s), group_of[i]) for i, s in enumerate(sets)}


def test_packed_pieces_are_the_documents(spark, texts, encode):
    got = defaultdict(list)
    for r in packing.packed(frame_of(spark, texts), queries.tokenizer_path(), 2, 128).collect():
        got[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for key, text in enumerate(texts):
        ids, pieces = np.array([*encode(text), 2], "<u4"), sorted(got[key])
        assert [p[0] for p in pieces] == list(range(-(-len(ids) // 128)))
        assert [p[2] for p in pieces[1:]] == [128] * (len(pieces) - 1)
        assert [p[1] for p in pieces] == np.cumsum([0, *[p[2] for p in pieces]])[:-1].tolist() and sum(p[2] for p in pieces) == len(ids)
        assert all(zlib.crc32(ids[start:start + n].tobytes()) == crc for _, start, n, crc in pieces)


def test_round_trip_digests(spark, texts, encode):
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in bpe.round_trips(frame_of(spark, texts), queries.tokenizer_path()).collect()}
    assert got == {i: (len(encode(t)), hashlib.sha256(np.array(encode(t), "<u4").tobytes()).hexdigest(),
                       hashlib.sha256((t or "").encode()).hexdigest()) for i, t in enumerate(texts)}


def test_plain_counts_reject_short_and_repeating_texts(spark):
    def failed(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(runs)
        repeated = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(8)}
        return len(words) < 20 or 100 * len(repeated) > 30 * len(words)

    once = [f"w{i}" for i in range(80)]
    made = [None, "", " ".join(once[:19]), " ".join(once[:20]), " ".join(once[:8] * 2 + once[8:45]), " ".join(once[:8] * 2 + once[8:46]),
            " ".join(once[:9] * 2 + once[9:50]), "a " * 50]
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality.quality(frame_of(spark, made).withColumn("lang", F.lit("en"))).collect()}
    assert {i: f for i, (f, _) in got.items()} == {i: failed(t) for i, t in enumerate(made)}
    assert {f for f, _ in got.values()} == {True, False} and not any(f and kept for f, kept in got.values())


def test_labelled_urls_teach_rules(spark):
    """Every combination of tokens is counted over hosts and compared with what FP-growth finds."""
    random, words = np.random.default_rng(2), ["win", "bets", "news", "shop", "blog"]
    labels = []
    for host in range(300):
        tokens = sorted(random.choice(words, random.integers(1, 4), replace=False))
        labels.append((f"http://h{host}.com/{'/'.join(tokens)}", bool({"win", "bets"} <= set(tokens)) or random.random() < 0.02))
    labels += [(None, True), ("http://x.com/shop", None), labels[0]]
    pages = [f"http://new.com/{'/'.join(c)}" for n in range(4) for c in combinations(words, n)] + ["http://a.net/news", "http://a.org/fr/win/bets", None]

    sets = [(set(re.findall("[a-z0-9]+", u.split("://")[1])), b) for u, b in dict.fromkeys(labels) if u and b is not None]
    rules = []
    for n in range(1, 5):
        for c in combinations(["com", *words], n):
            having = [b for tokens, b in sets if set(c) <= tokens]
            if sum(having) >= urls.MIN_HOSTS and sum(having) >= urls.MIN_CONFIDENCE * len(having):
                rules.append(set(c))
    assert {"win", "bets"} in rules and {"news"} not in rules
    want = {i: "block" if any(r <= set(re.findall("[a-z0-9]+", u.split("://")[1])) for r in rules) else "allow" for i, u in enumerate(pages[:-3])}
    want |= {len(pages) - 3: "block", len(pages) - 2: "allow", len(pages) - 1: "allow"}  # listed rules come first
    frames = [spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"), spark.createDataFrame(labels, "url string, blocked boolean")]
    assert {r.page_id: r.verdict for r in urls.verdicts(frames[0], labels=frames[1]).collect()} == want


def test_held_out_languages_are_named_right(spark):
    folder = f"{data_root()}/sf0.01"
    known = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null and text rlike '\\\\p{L}'").select("doc_id", "lang")
    found = queries.document_languages(spark, folder).where("held_out").join(known, "doc_id").collect()
    assert len(found) > 100 and sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
