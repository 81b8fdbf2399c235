"""Quality rules: reject documents whose characters or words are unlike their language.

Every document gets plain counts (words, symbols, repeated lines, repeated
eight-word windows) and two histograms: characters by class, and the common
function words of each known language. The same histograms summed over all
documents of a language are that language's reference. The nearest one is
found by Jensen-Shannon distances. A document is kept if its characters are
close to that reference and it has any of the language's common words. Short
documents have noisy histograms, so each test applies from a minimum length on.

Every language with enough documents has a reference: its common words are
listed here or counted from those documents. A document of any other language,
or in a script that no reference has, only has to consist of letters mostly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.columns import let, words
from reelstats.llm.scratch import stored
from reelstats.operators.current import keep_top

#: Most common function words by language code.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "en": "the of and to in is that for it as was with be by on not he this are or".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur".split(),
}

#: Common words of other languages are counted if they have so many documents, for the largest so many of them.
MIN_DOCUMENTS = 50
MOST_LANGUAGES = 30

#: Character classes in the order they are taken out of a text; the rest is the last class.
CLASSES = [("lower", "[a-z]+"), ("upper", "[A-Z]+"), ("other_letter", r"\p{L}+"), ("digit", "[0-9]+"),
           ("punctuation", r"""[.,;:!?'"()\-]+""")]
REST = "symbol"
SYMBOLS = r"[#*$%&|<>]+"

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Characters and words from which the two histograms are stable enough to judge.
MIN_CHARS_FOR_CLASSES = 200
MIN_WORDS_FOR_COMMON = 50
MAX_CLASS_DISTANCE = 0.30
#: Share of letters that a text of a language without a reference has at least.
MIN_LETTERS = 0.5


def common_words(docs: DataFrame) -> dict[str, list[str]]:
    """The listed common words, and for every other ``lang`` value with enough documents those that most of them have.

    Texts of listed languages are not read. What reaches the driver is some
    words for each of ``MOST_LANGUAGES`` languages.
    """
    others = docs.where(F.col("lang").isNotNull() & ~F.col("lang").isin(sorted(COMMON_WORDS)))
    sizes = others.groupBy("lang").count().where(F.col("count") >= MIN_DOCUMENTS)
    large = [r["lang"] for r in sizes.orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()]
    if not large:
        return COMMON_WORDS
    found = (others.where(F.col("lang").isin(large)).select("lang", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
             .groupBy("lang", "word").count())
    most = len(COMMON_WORDS["en"])
    top = keep_top(found, ["lang"], [F.desc("count"), F.col("word")], most).groupBy("lang").agg(F.collect_list("word").alias("words"))
    return COMMON_WORDS | {r["lang"]: r["words"] for r in top.collect()}


def measured(docs: DataFrame, common: dict[str, list[str]]) -> DataFrame:
    """Counts and histograms of every row: one narrow pass, no shuffle.

    Null text counts as empty. Rows and ids are taken as they come, repeated
    or null. A column ``row``, if there is one, is carried along.
    """
    all_common = sorted({w for ws in common.values() for w in ws})
    text = F.coalesce(F.col("text"), F.lit(""))
    measures = let(words(text), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.array_join(ws, "").alias("ink"),
        _repeated_words(ws).alias("n_repeat_words"),
        let(F.filter(ws, lambda w: w.isin(all_common)), lambda hits: let(
            F.array_distinct(hits),
            lambda found: F.map_from_arrays(
                found, F.transform(found, lambda w: F.size(hits) - F.size(F.array_remove(hits, w)))),
        )).alias("common"),
    ))
    carried = [c for c in ("row",) if c in docs.columns]
    df = docs.select(*carried, "doc_id", "lang", text.alias("text")).withColumn("m", measures)
    # A column for each step: the shrinking rest is then replaced once and measured twice.
    df, counts = df.withColumn("r0", F.col("m.ink")), []
    for i, (name, pattern) in enumerate(CLASSES):
        df = df.withColumn(f"r{i + 1}", F.regexp_replace(f"r{i}", pattern, ""))
        counts.append((F.length(f"r{i}") - F.length(f"r{i + 1}")).alias(name))
    last = f"r{len(CLASSES)}"
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return df.select(
        *carried, "doc_id", "lang", "m.n_words",
        F.length("m.ink").cast("long").alias("word_chars"),
        (F.length(last) - F.length(F.regexp_replace(last, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        F.col("m.n_repeat_words").cast("long").alias("n_repeat_words"),
        F.struct(*counts, F.length(last).alias(REST)).alias("classes"),
        F.col("m.common").alias("common"),
    )


def _repeated_words(ws: Column) -> Column:
    """Words inside windows that occur twice or more in the document.

    Windows are compared by 64-bit hashes. Only a document with an equal pair
    sorts its windows by (hash, position); a window equal to a neighbour in
    that order is repeated, and the covered words follow from the gaps
    between repeated positions.
    """
    def doubled(hs: Column, apart: int) -> Column:
        """Hashes of runs twice as long: each joined with the one ``apart`` positions on."""
        return let(hs, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + apart))))

    runs = doubled(doubled(doubled(F.transform(ws, lambda w: F.xxhash64(w)), 1), 2), 4)
    hashes = F.when(F.size(ws) >= WINDOW, F.slice(runs, 1, F.greatest(F.size(ws) - (WINDOW - 1), F.lit(0))))

    def covered(hs: Column) -> Column:
        ordered = F.array_sort(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(ordered, lambda o: F.filter(
            o, lambda x, i: (x["h"] == F.get(o, i - 1)["h"]) | F.coalesce(x["h"] == F.get(o, i + 1)["h"], F.lit(False))))
        return let(F.array_sort(F.transform(repeated, lambda x: x["i"])), lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
            F.lit(0), lambda total, step: total + step))

    return let(hashes, lambda hs: F.when(F.size(F.array_distinct(hs)) < F.size(hs), covered(hs)).otherwise(0))


def references(measures: DataFrame, common: dict[str, list[str]]) -> dict[str, dict[str, dict[str, float]]]:
    """Shares of character classes and common words per known language.

    Summed over all documents of the language. What reaches the driver is one
    row per language and one per common word.
    """
    known = measures.where(F.col("lang").isin(sorted(common)))
    names = [name for name, _ in CLASSES] + [REST]
    totals = known.groupBy("lang").agg(
        F.sum("n_words").alias("n_words"), *[F.sum(f"classes.{n}").alias(n) for n in names]).collect()
    counts = (known.select("lang", F.explode("common").alias("word", "n"))
              .groupBy("lang", "word").agg(F.sum("n").alias("n")).collect())
    found: dict[str, dict[str, dict[str, float]]] = {}
    for row in totals:
        chars = sum(row[n] for n in names)
        if chars and row["n_words"]:
            found[row["lang"]] = {
                "classes": {n: row[n] / chars for n in names},
                "common": {c["word"]: c["n"] / row["n_words"] for c in counts
                           if c["lang"] == row["lang"] and c["word"] in common[row["lang"]]},
            }
    return found


def _distance(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2, so from 0 to 1) between two histograms."""
    def part(x: Column, middle: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)

    terms = F.zip_with(shares, F.array(*[F.lit(float(q)) for q in reference]),
                       lambda p, q: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x), F.lit(0.0)))


def _with_rest(shares: Column) -> Column:
    """Shares of some words, and what all other words have."""
    return let(shares, lambda s: F.array_append(s, F.greatest(
        F.lit(0.0), 1 - F.aggregate(s, F.lit(0.0), lambda total, x: total + x))))


def judged(measures: DataFrame, refs: dict[str, dict[str, dict[str, float]]]) -> DataFrame:
    """Add ``base_failed``, the distances to the nearest language and ``kept``.

    A text whose language has no reference is judged by the plain counts and
    its share of letters.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    n_words = F.greatest(F.col("n_words"), F.lit(1))
    near = []
    for language, ref in sorted(refs.items()):
        by_class = _distance(F.array(*[F.col(f"classes.{c}") / chars for c in ref["classes"]]), list(ref["classes"].values()))
        common = sorted(ref["common"])
        reference = [ref["common"][w] for w in common]
        reference.append(max(0.0, 1 - sum(reference)))
        # More of a common word than usual is no difference: a short text easily has that.
        found = F.array(*[F.least(F.coalesce(F.col("common")[w], F.lit(0)) / n_words, F.lit(ref["common"][w]))
                          for w in common]).cast("array<double>")
        has_common = F.arrays_overlap(F.map_keys("common"), F.array(*[F.lit(w) for w in common]).cast("array<string>"))
        # A text without any of the words is as far away as can be.
        without = _distance(F.array(*[F.lit(0.0)] * len(common), F.lit(1.0)), reference)
        by_word = F.coalesce(F.try_divide(_distance(_with_rest(found), reference), without), F.lit(0.0))
        near.append(F.struct((by_class + by_word).alias("sum"), by_class.alias("class_distance"),
                             by_word.alias("common_distance"), F.lit(language).alias("language"),
                             (has_common | F.lit(not common)).alias("has_common")))
    if near:
        nearest = F.array_min(F.array(*near))
    else:
        nearest = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("class_distance"),
                           F.lit(0.0).alias("common_distance"), F.lit(None).cast("string").alias("language"),
                           F.lit(True).alias("has_common"))
    df = measures.withColumn("base_failed", base_failed).withColumn("near", nearest)
    own = F.coalesce(F.col("lang").isin(sorted(refs)), F.lit(False)) if refs else F.lit(False)
    far = F.col("near.class_distance") > MAX_CLASS_DISTANCE
    # Without a language of its own a text is judged by the nearest one, unless that has another script.
    comparable = own | (F.col("lang").isNull() & ~(far & (F.col("classes.other_letter") > chars / 2)))
    letters = F.col("classes.lower") + F.col("classes.upper") + F.col("classes.other_letter")
    unlike = ((F.col("word_chars") >= MIN_CHARS_FOR_CLASSES) & F.when(comparable, far).otherwise(letters < MIN_LETTERS * chars)) | (
        (F.col("n_words") >= MIN_WORDS_FOR_COMMON) & own & ~F.col("near.has_common"))
    return df.select(
        *[c for c in ("row",) if c in df.columns], "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~unlike).alias("kept"),
        F.col("near.language").alias("nearest_language"),
        F.round("near.class_distance", 6).alias("class_distance"),
        F.round("near.common_distance", 6).alias("common_distance"))


def quality(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict of every document (columns doc_id, text, lang).

    One row per input row. Null or empty text has no words and is rejected.
    The texts are read once; the references and the verdicts both come from
    the stored measures, a few hundred bytes a document.
    """
    common = common_words(docs)
    measures = stored(measured(docs.select("doc_id", "lang", "text"), common), "quality")
    return judged(measures, references(measures, common))


def kept_rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    rows = docs.select("doc_id", "lang", "text", F.struct("*").alias("row"))
    common = common_words(docs)
    measures = stored(measured(rows, common), "quality")
    return judged(measures, references(measures, common)).where("kept").select("row.*")
