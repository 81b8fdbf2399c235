"""Near-duplicate documents: the n-gram Jaccard join.

A document is its set of word shingles. Documents with equal sets are one
node. Nodes become candidates by signatures: the set is dealt out by hash into
small parts, and two sets of high similarity have many parts exactly equal.
Candidates that hang together form a cell. Within a cell, documents are laid
out in tiles by set size, because sets of very different size cannot be
similar; in a tile, hashed bitmaps bound every overlap from above, and only
pairs that pass are compared exactly by intersecting their sorted arrays.

A pair that the tile already knows to be connected is not compared again, and
a tile returns at most one link a document, so a large group of copies costs
no pairs.
"""

from __future__ import annotations

from math import ceil, exp, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelstats.llm.components import components
from reelstats.llm.scratch import stored
from reelstats.llm.shingles import joined, shingle_set

#: Upper growth of set sizes within a band; similar sets are in one band or in neighbouring ones.
BAND_GROWTH = 1.5
#: Shingles in a part. More make chance matches rarer and need more signatures.
PART = 8
#: Up to this set size there are more parts than a similar pair can have differences.
SMALL_SET = 64
#: Documents and shingles that a tile holds before it is split.
TILE_DOCUMENTS, TILE_SHINGLES = 2048, 4_000_000

_U = np.uint64


def _edges() -> np.ndarray:
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_GROWTH)))
    return np.array(edges)


EDGES = _edges()


def bands_of(size: int, similarity: float) -> list[int]:
    """The set's own size band, and the one below if a similar set can be there."""
    own = int(np.searchsorted(EDGES, size, "right")) - 1
    return [own, own - 1] if own and size * similarity <= EDGES[own] - 1 else [own]


def signature_count(similarity: float, miss: float) -> int:
    """Signatures so that a pair at the threshold shares none with a chance below ``miss``."""
    return ceil(log(miss) / log1p(-exp(-PART * (1 - similarity) / similarity)))


def signatures(shingles: np.ndarray, similarity: float, count: int) -> np.ndarray:
    """About ``count`` hashes of random parts of the set, in each of its bands.

    The band fixes how many parts there are, so that both sets of a pair are
    dealt out alike; further rounds deal anew until there are enough parts.
    """
    n, found = len(shingles), [np.empty(0, _U)]
    for band in bands_of(n, similarity) if n else []:
        upper = int(EDGES[band + 1]) - 1
        differ = int(upper * (1 - similarity) / similarity + 1e-9)
        if not differ:
            continue  # sets this small are similar only if they are equal
        parts = differ + 1 if upper < SMALL_SET else -(-upper // PART)
        rounds = -(-count // parts)
        seeds = np.broadcast_to(np.arange(1, rounds + 1, dtype=_U)[:, None], (rounds, n))
        mixed = joined(np.broadcast_to(shingles, (rounds, n)), seeds)
        part = ((mixed >> _U(32)) * _U(parts) >> _U(32)).astype(np.int64) + np.arange(rounds)[:, None] * parts
        keep = part < count
        part, mixed = part[keep], mixed[keep]
        order = np.argsort(part, kind="stable")
        part = part[order]
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        if len(starts):
            found.append(joined(np.add.reduceat(mixed[order], starts), part[starts].astype(_U) + _U(band << 40)))
    return np.concatenate(found)


def _node(shingles: np.ndarray) -> int:
    return xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def described(docs: DataFrame, words: int, similarity: float, miss: float) -> DataFrame:
    """``doc_id, n_shingles, node, signatures`` of every document with an id; equal sets have equal nodes."""
    count = signature_count(similarity, miss)

    def describe(batches):
        for batch in batches:
            sizes, nodes, found = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                shingles = shingle_set((text.as_py() or b"").lower(), words)
                sizes.append(len(shingles))
                nodes.append(_node(shingles) if len(shingles) else None)
                found.append(signatures(shingles, similarity, count).view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
            values = np.concatenate([np.empty(0, np.int64), *found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                names=["doc_id", "n_shingles", "node", "signatures"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, node long, signatures array<long>")


def cells(features: DataFrame) -> DataFrame:
    """``node, root`` for every node that shares a signature with another one."""
    keyed = features.select("node", F.explode("signatures").alias("signature"))
    shared = stored(keyed.groupBy("signature").agg(F.min("node").alias("hub"), F.max("node").alias("other"))
                    .where("hub <> other").select("signature", "hub"), "shared-signatures")
    return components(keyed.join(shared, "signature").select(F.col("node").alias("a"), F.col("hub").alias("b")))


def _tiled(placed: DataFrame, similarity: float) -> DataFrame:
    """Each member of a cell with its tiles (cell, band, low, high).

    A tile beyond the size limits is split: its documents are dealt into
    chunks, and every pair of chunks is a tile of its own.
    """
    edges = F.array(*[F.lit(int(e)) for e in EDGES])
    own = F.size(F.filter(edges, lambda e: e <= F.col("n"))) - 1
    below = F.when((own > 0) & (F.col("n") * similarity <= F.element_at(edges, own + 1) - 1), own - 1)
    banded = placed.withColumn("band", F.explode(F.array_compact(F.array(own, below))))
    chunks = stored(banded.groupBy("root", "band").agg(F.ceil(F.greatest(
        F.count("*") / TILE_DOCUMENTS, F.sum("n") / TILE_SHINGLES)).alias("chunks"), F.count("*").alias("members"))
        .where("members > 1").drop("members"), "tile-sizes")
    dealt = banded.join(chunks, ["root", "band"]).withColumn("own", F.pmod(F.xxhash64("node"), "chunks"))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .select("first_doc", "node", "n", "root", "band", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high"), "own"))


def links(nodes: np.ndarray, sets: list[np.ndarray], chunk: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that connect whatever is similar within a tile, as few as that takes.

    Only pairs from different chunks are compared if the tile has two.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    nodes, sets, chunk = nodes[order], [sets[i] for i in order], chunk[order]
    sizes, group, found = np.array([len(s) for s in sets]), np.arange(len(sets)), []
    bits = 1 << max(6, min(16, int(8 * sizes[-1] - 1).bit_length()))
    maps = np.zeros((len(sets), bits // 64), _U)
    for i, s in enumerate(sets):
        flags = np.zeros(bits, np.uint8)
        flags[(s >> _U(64 - bits.bit_length() + 1)).astype(np.int64)] = 1
        maps[i] = np.packbits(flags).view(_U)
    two = chunk.min() != chunk.max()
    for i in range(len(sets) - 1):
        stop = int(np.searchsorted(sizes, sizes[i] / similarity + 1e-9, "right"))
        rest = np.arange(i + 1, stop)
        rest = rest[(group[rest] != group[i]) & ((chunk[rest] != chunk[i]) if two else True)]
        if not len(rest):
            continue
        # Each bit set on one side only stands for a shingle at least that the other lacks.
        mine = sizes[i] - np.bitwise_count(maps[i] & ~maps[rest]).sum(1, dtype=np.int64)
        theirs = sizes[rest] - np.bitwise_count(maps[rest] & ~maps[i]).sum(1, dtype=np.int64)
        total = sizes[i] + sizes[rest]
        for j in rest[np.minimum(mine, theirs) * (1 + similarity) >= similarity * total - 1e-6]:
            if group[j] == group[i]:
                continue
            at = np.searchsorted(sets[j], sets[i])
            at[at == len(sets[j])] = 0
            overlap = int((sets[j][at] == sets[i]).sum())
            if overlap * (1 + similarity) >= similarity * int(sizes[i] + sizes[j]) - 1e-6:
                found.append((int(nodes[i]), int(nodes[j])))
                group[group == group[j]] = group[i]
    return found


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, miss: float = 1e-6) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document (columns doc_id, text).

    Documents link when their shingle sets have at least this Jaccard
    similarity; ``component_id`` is the smallest doc_id reachable by links.
    A-Z count as lower case. Empty or null texts link with nothing, nor do
    rows without a doc_id, whose component is null. Rows that share a doc_id
    are separate documents.
    """
    features = stored(described(docs.where("doc_id is not null"), words, similarity, miss), "shingles")
    nodes = stored(features.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n")), "nodes")
    tiles = _tiled(cells(features).join(nodes, "node"), similarity)
    members = stored(tiles, "tiles")

    def shingled(batches):
        for batch in batches:
            keys, rows = [], []
            for key, text in zip(batch.column("doc_id"), batch.column("text").cast(pa.binary())):
                shingles = shingle_set((text.as_py() or b"").lower(), words)
                keys.append((key.as_py(), _node(shingles)))
                rows.append(shingles.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64()),
                                              pa.array(rows, pa.binary())], names=["first_doc", "node", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_py(), _U) for x in table.column("shingles")]
        found = links(table.column("node").to_numpy(), sets, table.column("own").to_numpy(), similarity)
        return pa.table({"a": pa.array([f[0] for f in found], pa.int64()), "b": pa.array([f[1] for f in found], pa.int64())})

    wanted = members.select(F.col("first_doc").alias("doc_id")).distinct()
    arrays = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(
        shingled, "first_doc long, node long, shingles binary").dropDuplicates(["first_doc", "node"])
    compared = members.join(arrays, ["first_doc", "node"]).groupBy("root", "band", "low", "high").applyInArrow(
        compare, "a long, b long")
    linked = components(compared)
    roots = nodes.join(linked, "node", "left").select("node", "first_doc", F.coalesce("root", "node").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    ids = stored(roots.join(smallest, "root").select("node", "component_id"), "components")
    known = features.select("doc_id", "n_shingles", "node").join(ids, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    unnamed = described(docs.where("doc_id is null"), words, similarity, miss).select(
        "doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id"))
    return known.unionByName(unnamed)
