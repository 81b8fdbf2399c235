"""Language identification in two steps: first the family, then the language.

Texts become shares of hashed letter trigrams. A linear support vector machine
for each pair of families votes for the family; within it, one for each pair
of its languages votes for the language. Closely related languages are thus
told apart by machines that have only seen each other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Families by language code; a language in none of them is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nl no sv".split(),
    "romance": "ca es fr gl it pt ro".split(),
    "slavic": "bg cs hr mk pl ru sk sl sr uk".split(),
    "uralic": "et fi hu".split(),
}
UNKNOWN = "und"

BUCKETS = 4096
#: At most about so many labelled texts of a language, and of all languages, are fitted on.
TEXTS_PER_LANGUAGE = 500
MOST_TEXTS = 8_000
#: Bytes of text that are hashed at once.
SLICE = 1 << 20


def features(text: str) -> np.ndarray | None:
    """Unit-length roots of trigram shares over the whole text; None without a letter.

    Everything but letters counts as one space, so digits, markup and
    punctuation do not speak for a language.
    """
    if not any(map(str.isalpha, text)):
        return None
    counts = np.zeros(BUCKETS)
    lowered = text.lower()
    for at in range(0, len(lowered), SLICE):
        codes = np.frombuffer(lowered[max(0, at - 2):at + SLICE].encode("utf-32-le"), "<u4").astype(np.uint64)
        letters = ((codes >= 97) & (codes <= 122)) | ((codes >= 0xC0) & (codes != 0xD7) & (codes != 0xF7)
                                                      & ((codes < 0x2000) | (codes >= 0x2C00)) & (codes < 0x1F000))
        codes = np.where(letters, codes, np.uint64(32))
        keep = np.ones(len(codes), bool)
        keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
        codes = codes[keep]
        if len(codes) > 2:
            mixed = (codes[:-2] * np.uint64(961) + codes[1:-1] * np.uint64(31) + codes[2:]) * np.uint64(0x9E3779B97F4A7C15)
            counts += np.bincount((mixed >> np.uint64(52)).astype(np.int64), minlength=BUCKETS)
    roots = np.sqrt(counts)
    return (roots / max(np.linalg.norm(roots), 1e-9)).astype(np.float32)


def fit_machine(rows: np.ndarray, positive: np.ndarray, cost: float = 1.0, rounds: int = 20) -> np.ndarray:
    """Weights (the last one is the bias) of a linear support vector machine, by dual coordinate descent."""
    x = np.hstack([rows, np.ones((len(rows), 1), np.float32)]).astype(np.float64)
    y = np.where(positive, 1.0, -1.0)
    alpha, weights = np.zeros(len(x)), np.zeros(x.shape[1])
    norms, order = (x * x).sum(1) + 0.5 / cost, np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            step = max(alpha[i] - (y[i] * (x[i] @ weights) - 1 + alpha[i] * 0.5 / cost) / norms[i], 0.0) - alpha[i]
            if step:
                alpha[i] += step
                weights += step * y[i] * x[i]
    return weights


@dataclass
class Votes:
    """One machine for each pair of classes."""

    classes: list[str]
    machines: dict[tuple[int, int], np.ndarray]

    @classmethod
    def fit(cls, rows: np.ndarray, labels: list[str]) -> Votes:
        classes, known = sorted(set(labels)), np.array(labels)
        machines = {}
        for a, b in combinations(range(len(classes)), 2):
            two = (known == classes[a]) | (known == classes[b])
            machines[a, b] = fit_machine(rows[two], known[two] == classes[a])
        return cls(classes, machines)

    def predict(self, row: np.ndarray) -> tuple[str, float]:
        """The class with most votes, and how surely it won its own pairs (0.5 to 1)."""
        support = np.zeros((len(self.classes), len(self.classes)))
        for (a, b), weights in self.machines.items():
            sure = 1 / (1 + np.exp(-4 * (row @ weights[:-1] + weights[-1])))
            support[a, b], support[b, a] = sure, 1 - sure
        best = max(range(len(self.classes)), key=lambda i: ((support[i] > 0.5).sum(), support[i].sum()))
        return self.classes[best], min([1.0, *np.delete(support[best], best)])


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


@dataclass
class LanguageModel:
    families: Votes | None
    languages: dict[str, Votes]

    @classmethod
    def fit(cls, rows: np.ndarray, labels: list[str]) -> LanguageModel:
        if not labels:
            return cls(None, {})
        by_family = defaultdict(list)
        for i, label in enumerate(labels):
            by_family[family_of(label)].append(i)
        return cls(Votes.fit(rows, [family_of(x) for x in labels]),
                   {f: Votes.fit(rows[at], [labels[i] for i in at]) for f, at in by_family.items()})

    def predict(self, text: str | None) -> tuple[str, float]:
        row = features(text) if text else None
        if row is None or self.families is None:
            return UNKNOWN, 0.0
        family, sure = self.families.predict(row)
        language, surer = self.languages[family].predict(row)
        return language, float(sure * surer)


def fit(labelled: DataFrame) -> LanguageModel:
    """Fit on a bounded sample of ``labelled`` (text, lang, both not null).

    Rows are chosen by a hash of their text, so the sample is the same on
    every run and copies of one text count once. Features are made on the
    executors; the driver gets at most ``MOST_TEXTS`` of them.
    """
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_TEXTS // 10).collect()}
    if not sizes:
        return LanguageModel.fit(np.empty((0, BUCKETS)), [])
    each = min(TEXTS_PER_LANGUAGE, MOST_TEXTS // len(sizes))
    share = F.element_at(F.create_map(*[x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(min(1.0, 1.5 * each / n)))]), F.col("lang"))
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.select("text", "lang").where(chance < share).distinct()

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(features(text), lang) for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist())]
            rows = [(r.tobytes(), lang) for r, lang in rows if r is not None]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["row", "lang"])

    rows = sorted({(r["lang"], bytes(r["row"])) for r in sample.mapInArrow(described, "row binary, lang string").limit(MOST_TEXTS).collect()})
    return LanguageModel.fit(np.array([np.frombuffer(r, np.float32) for _, r in rows]).reshape(len(rows), BUCKETS), [lang for lang, _ in rows])


def identified(docs: DataFrame, labelled: Column, extra: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, after fitting on those where ``labelled`` holds.

    ``extra`` adds columns of the input. Null text, or text without a letter,
    is ``und`` with score 0; so is everything if nothing is labelled.
    """
    model = fit(docs.where(labelled & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    carried = docs.select("doc_id", "text", *[c.alias(n) for n, c in (extra or {}).items()])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # some machines of fixed size
    names = [c for c in carried.columns if c != "text"]

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema if f.name != "text")
    return carried.mapInArrow(predicted, f"{schema}, lang_pred string, score double")
