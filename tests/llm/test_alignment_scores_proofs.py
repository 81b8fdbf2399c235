"""Tokenizer alignment, quality scores and manifests against brute force, on rows built here.

All texts are made up for the tests.
"""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import alignment, classifier, manifest, queries

TEXTS = [None, "", " ", "one", "a  b   c \n d", "It's 12 o'clock, isn't it?", "café 日本 \U0001f389 x́", "<|endoftext|> <s> and </s>",
         "with ▁ inside", "  two spaces  ", "one", "the same words, the same words " * 30, "x" * 500, "tab\tand\r\nline"]


def brute_alignment(texts):
    """Every number from the libraries' tokens and a comparison of all pairs of them."""
    import sentencepiece
    from tokenizers import Tokenizer
    first = Tokenizer.from_file(queries.tokenizer_path())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_path(name=queries.PIECES))
    letters = {c: b for b, c in enumerate(map(chr, range(256))) if 33 <= b < 127 or 161 <= b < 173 or b >= 174}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in letters)}

    def ends(parts):
        return np.cumsum([len(p) for p in parts]).tolist()

    rows, links = [], []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            rows.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        a_ends, b_ends = ends(a_bytes), ends(b_bytes)
        pairs = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                 if max([0, *a_ends][i], [0, *b_ends][j]) < min(a_ends[i], b_ends[j])]
        groups, at = [], 0
        for cut in sorted(set(a_ends) & set(b_ends)):
            groups.append("|".join(",".join(str(t) for t, e in zip(ids, es) if at < e <= cut) for ids, es in ((a, a_ends), (b, b_ends))))
            at = cut
        rows.append((len(a), len(b), len(groups), len(pairs), sha256(";".join(groups).encode()).hexdigest()))
        links.append(pairs)
    counts = Counter(p for pairs in links for p in pairs)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(*row[:4], sum(counts[p] == highest[p[1]] for p in pairs), sum(counts[p] for p in pairs), row[4])
            for row, pairs in zip(rows, links)]


@pytest.mark.parametrize("slice_bytes", [1, 8 << 20])
def test_alignment_equals_comparing_all_tokens(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(alignment, "SLICE", slice_bytes)
    docs = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string")
    paths = queries.tokenizer_path(), queries.tokenizer_path(name=queries.PIECES)
    got = alignment.fitted(docs, *paths).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    assert Counter(map(tuple, got)) == Counter((i or None, *row) for i, row in enumerate(brute_alignment(TEXTS)))
    assert alignment.fitted(docs.limit(0), *paths).count() == 0


def test_galloping_finds_every_place():
    random = np.random.default_rng(2)
    for size in (1, 2, 10, 1000):
        for _ in range(50):
            a, b = (np.unique(np.append(random.integers(1, size + 1, random.integers(1, size + 1)), size)) for _ in range(2))
            assert alignment.gallop(a, b).tolist() == np.searchsorted(b, a).tolist()


def test_held_out_documents_are_scored_right(spark):
    random, rows = np.random.default_rng(5), []
    good, poor = "river garden window teacher bread morning letter".split(), "CLICK!! $$$ wi##n fr33 b0nus >>> ***".split()
    for i in range(400):
        mixed = [*random.choice(good, 30), *random.choice(poor, 20 if i % 2 else 1)]
        rows.append((i, " ".join(random.permutation(mixed)), i % 2 == 0))
    docs = spark.createDataFrame([*[r[:2] for r in rows], (900, None), (901, ""), (None, rows[0][1]), rows[0][:2]], "doc_id long, text string")
    labels = spark.createDataFrame([(i, g) for i, _, g in rows if i % 5] + [(5000, True), (None, False), (1, None)], "doc_id long, good boolean")
    got = classifier.scored(docs, labels).collect()
    assert len(got) == len(rows) + 4 and all(0 <= r.score <= 1 for r in got)
    scores = {r.doc_id: r.score for r in got}
    assert all((scores[i] > 0.5) == g for i, _, g in rows if i % 5 == 0)
    assert scores[900] == scores[901] and scores[None] == scores[0]
    assert [r.score for r in classifier.scored(docs.limit(1), labels.limit(0)).collect()] == [0.5]
    assert classifier.scored(docs.limit(0), labels).count() == 0


def brute_manifest(rows):
    """{(source, id, leaf): proofs} and the root, level by level as written down."""
    def h(*parts):
        return sha256("".join(parts).encode()).hexdigest()

    def climb(nodes):
        """The top of a list of digests, and for each its siblings on the left and right, level by level."""
        steps, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for i, place in enumerate(at):
                first = place - place % 3
                steps[i].append((nodes[first:place], nodes[place + 1:first + 3]))
            at = [p // 3 for p in at]
            nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        return nodes[0], steps

    low = lambda value: (value is not None, value if value is not None else 0)
    sources = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted([r for r in rows if r[0] == s], key=lambda r: (low(r[1]), r[2])) for s in sources}
    tops = {s: climb([r[2] for r in leaves]) for s, leaves in trees.items()}
    root, above = climb([tops[s][0] for s in sources])
    found = Counter()
    for s, upper in zip(sources, above):
        for leaf, steps in zip(trees[s], tops[s][1]):
            found[*leaf, tops[s][0], h(*[x for left, right in steps + upper for x in left + right])] += 1
    return found, root


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 5}, {"b": 1, None: 4}, {"a": 1, "": 2, None: 3, "é": 82, "b": 260, "z": 81}])
def test_manifest_equals_building_every_tree(spark, sizes):
    made = [(s, i // 2 or None, sha256(f"{s}{i // 3}".encode()).hexdigest()) for s, n in sizes.items() for i in range(n)]
    rows = spark.createDataFrame([(*r, "kept") for r in made], "source string, doc_id long, leaf string, path_of string")
    proven, root = manifest.manifest(rows.repartition(5))
    path = F.col("path")
    got = proven.select("source", "doc_id", "leaf", "subroot", manifest.proof_digest(path), manifest.folded(F.col("leaf"), path),
                        manifest.folded(F.sha2("leaf", 256), path)).collect()
    want, want_root = brute_manifest(made)
    assert root == want_root and Counter(tuple(r[:5]) for r in got) == want
    assert {r[5] for r in got} == {root} and root not in {r[6] for r in got}


def test_manifest_without_rows(spark):
    proven, root = manifest.manifest(spark.createDataFrame([], "source string, doc_id long, leaf string"))
    assert root is None and proven.count() == 0
