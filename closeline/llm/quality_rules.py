"""Quality rules whose limits adapt to each language and source.

Fixed rules reject texts that are too short or mostly repetition. The rest is
judged against its own kind: mergeable quantile sketches of a few measures are
kept per (lang, source), a group's limits are set well outside its usual range
(blended with that of its language and the corpus, the more the fewer documents it has),
and a document beyond any of its limits is rejected. Everything is built-in
Spark expressions; texts are read in place and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.functions.lineage import materialize
from closeline.llm.tables import BLANK_CLASS, read

#: Least number of words, and the largest percentage of words in repeated 3-word windows.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Limits lie this many interquartile ranges beyond the quartiles of the group.
FENCE = 6.0

#: The measures and the least range that each is given, so that a uniform group keeps some room.
#: Those of repetition leave the limits of such a group below the fixed one.
MEASURES = {"word_length": 0.5, "symbol_share": 0.02, "dup_line_share": 0.07, "repeat_share": 0.07}

#: What is known beforehand, of the language or the corpus, weighs as much as this many documents.
PRIOR = 50

#: Threshold tables of at most this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_GROUPS = 10_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body refers to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeat_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur twice or more in the text."""

    def repeated(hashed: Column) -> Column:
        same = lambda x, other: F.coalesce(F.get(hashed, other).getField("h") == x.getField("h"), F.lit(False))
        starts = F.filter(hashed, lambda x, i: same(x, i - 1) | same(x, i + 1))
        covered = F.transform(starts, lambda x: F.array(x.getField("i"), x.getField("i") + 1, x.getField("i") + 2))
        return F.size(F.array_distinct(F.flatten(covered)))

    def counted(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(placed, repeated))

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.size(w) - 2), lambda h, i: F.xxhash64(h, F.get(w, i + 1), F.get(w, i + 2)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) >= 3, _let(_let(hashes, windows), counted)).otherwise(0)


def with_measures(documents: DataFrame) -> DataFrame:
    """``documents`` with one more column ``measures``, a struct of counts over the whole text."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def counts(parts: Column) -> Column:
        words, lines = parts.getField("words"), parts.getField("lines")
        found = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_repeat_words": _let(words, _repeat_words),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_lines": F.size(lines),
        }
        return F.struct(*(x.cast("long").alias(name) for name, x in found.items()))

    words = F.filter(F.split(text, f"{BLANK_CLASS}+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return documents.withColumn("measures", _let(F.struct(words.alias("words"), lines.alias("lines")), counts))


def _ratios(m: Column) -> dict[str, Column]:
    words = F.greatest(m.getField("n_words"), F.lit(1))
    return {
        "word_length": m.getField("word_chars") / words,
        "symbol_share": m.getField("n_symbols") / words,
        "dup_line_share": m.getField("n_dup_lines") / F.greatest(m.getField("n_lines"), F.lit(1)),
        "repeat_share": m.getField("n_repeat_words") / words,
    }


def _fails_base(m: Column) -> Column:
    few = m.getField("n_words") < MIN_WORDS
    return few | (100 * m.getField("n_repeat_words") > MAX_REPEAT_PERCENT * m.getField("n_words"))


def _quartiles(prefix: str = "") -> list[Column]:
    """Number of documents and quartiles of each measure, from the columns of sketches."""
    found = [F.col("n").alias(f"{prefix}n")]
    for name in MEASURES:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        found += [low.alias(f"{prefix}{name}_low"), high.alias(f"{prefix}{name}_high")]
    return found


def _blended(name: str) -> tuple[Column, Column]:
    """Lower and upper limit of a measure.

    The quartiles of the corpus are blended with those of the language, and the
    result with those of the group, by the number of documents. Where the two
    sides of a blend differ, the usual range is at least a share of what separates them.
    """
    low, high, apart = F.col(f"all_{name}_low"), F.col(f"all_{name}_high"), F.lit(0.0)
    for prefix in ("lang_", ""):
        own = F.col(f"{prefix}n") / (F.col(f"{prefix}n") + PRIOR)
        own_low, own_high = F.col(f"{prefix}{name}_low"), F.col(f"{prefix}{name}_high")
        between = F.greatest(F.abs(own_low - low), F.abs(own_high - high))
        apart = (1 - own) * apart + own * (1 - own) * between
        low, high = own * own_low + (1 - own) * low, own * own_high + (1 - own) * high
    room = FENCE * F.greatest(high - low, F.lit(MEASURES[name]), apart)
    return low - room, high + room


def learn_limits(measured: DataFrame) -> DataFrame:
    """Limits per (lang, source), learned from all documents that pass the fixed rules.

    Each group has one sketch per measure, merged across tasks; sketches of
    groups merge into those of the languages and of the corpus.
    """
    passed = ~_fails_base(F.col("measures"))
    ratios = {name: F.when(passed, x) for name, x in _ratios(F.col("measures")).items()}
    groups = measured.groupBy("lang", "source").agg(
        F.count_if(passed).alias("n"), *(F.kll_sketch_agg_double(x).alias(name) for name, x in ratios.items())
    )
    groups = materialize(groups.where("n > 0"))
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in ratios)]
    languages = groups.groupBy(F.col("lang").alias("of_lang")).agg(*merged).select("of_lang", *_quartiles("lang_"))
    corpus = groups.agg(*merged).select(*_quartiles("all_"))
    known = groups.select("lang", "source", *_quartiles()).join(languages, F.col("lang").eqNullSafe(F.col("of_lang")))
    limits = {name: _blended(name) for name in ratios}
    return known.crossJoin(F.broadcast(corpus)).select(
        "lang", "source", *(x.alias(f"{name}_{end}") for name, ends in limits.items() for end, x in zip(("low", "high"), ends, strict=True))
    )


def judge(measured: DataFrame) -> DataFrame:
    """Rows of ``with_measures`` with ``base_failed`` and ``kept``."""
    limits = materialize(learn_limits(measured))
    names = [c for c in limits.columns if c not in ("lang", "source")]
    limits = limits.select(
        F.col("lang").alias("group_lang"), F.col("source").alias("group_source"), F.struct(*names).alias("limits")
    )
    if limits.count() <= BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    judged = measured.join(
        limits,
        F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source")),
        "left",
    )
    within = F.lit(True)
    for name, x in _ratios(F.col("measures")).items():
        within &= x.between(F.col("limits").getField(f"{name}_low"), F.col("limits").getField(f"{name}_high"))
    base_failed = _fails_base(F.col("measures"))
    return judged.select(
        *(measured[c] for c in measured.columns),
        base_failed.alias("base_failed"),
        (~base_failed & F.coalesce(within, F.lit(False))).alias("kept"),
    )


def rate(documents: DataFrame) -> DataFrame:
    """Columns doc_id, lang, source, ``measures``, ``base_failed`` and ``kept`` of every document.

    Null texts count as empty and fail, as does any text under MIN_WORDS words.
    Null languages and sources form groups of their own. Repeated rows are
    judged one by one, alike; further columns of the input are ignored. Groups
    without a document that passes the fixed rules have no limits, and none of
    their documents is kept. Texts are read once.
    """
    return judge(materialize(with_measures(documents).select("doc_id", "lang", "source", "measures")))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns, whatever these are called.

    Texts are measured twice, once for the limits and once for the verdict,
    which costs less at scale than storing or shuffling them.
    """
    whole = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document")
    return judge(with_measures(documents.select("text", "lang", "source", whole))).where("kept").select("document.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    rated = rate(read(spark, tables_dir, "documents"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rated.select("doc_id", *(F.col("measures").getField(c).alias(c) for c in names), "base_failed", "kept")
