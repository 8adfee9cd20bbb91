"""Quality rules whose cutoffs come with a guarantee: few good texts are rejected, in every stratum.

A rule rejects texts in which a measure (the share of repeated words, say) exceeds a
cutoff. Labelled good texts that nothing was fitted on tell how many good texts each
cutoff would cost. A cutoff is usable if so few of them fail that, by the exact
binomial distribution, a true rate above the allowed one would rarely show so few.
Cutoffs are tried from the most lenient on, and the strictest usable one counts; so
one test level serves all cutoffs of a rule, and the levels of all rules and strata
add up to the allowed risk.

All steps are built-in DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.components import stored

#: Cutoffs of a rule shrink by this factor from one to the next.
RATIO = 0.9
CUTOFFS = 60

#: The measures that rules look at, with the most lenient cutoff of each.
RULES = {
    "symbols": ("n_symbols / word_chars", 1.0),
    "repeated words": ("n_repeat_words / n_words", 1.0),
    "repeated lines": ("n_dup_lines / n_lines", 1.0),
    "capitals": ("n_capitals / word_chars", 1.0),
    "exclamations": ("n_exclamations / n_words", 2.0),
    "word length": ("word_chars / n_words", 100.0),
}

SPACES = r"[\x20\x09-\x0D]+"


def measure_texts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Counts over each whole text; a null text has none. Only the columns `keep` stay.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with a
    word), n_dup_lines (those equal to an earlier one), n_repeat_words (words in runs
    of three that occur twice or more in the text), n_capitals, n_exclamations, and
    text_id, equal for equal texts. Runs of words are told apart by 64-bit hashes.
    """
    kept = [F.col(c) for c in keep]
    # Each step names its result, so that the functions of the next one don't compute it again per element.
    split = docs.select(
        *kept,
        F.xxhash64("text").alias("text_id"),
        F.coalesce(F.array_remove(F.split("text", SPACES), ""), F.array().cast("array<string>")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        *[F.coalesce(F.regexp_count("text", F.lit(p)), F.lit(0)).cast("long").alias(n) for n, p in _CHARACTERS.items()],
    )
    kept += [F.col(c) for c in ["text_id", *_CHARACTERS]]
    runs = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, at: F.struct(F.xxhash64(word, F.get("words", at + 1), F.get("words", at + 2)).alias("run"), at.alias("at")),
    )
    counted = split.select(
        *kept,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
        F.sort_array(runs).alias("runs"),
    )
    kept += [F.col(c) for c in ["n_words", "word_chars", "n_lines", "n_dup_lines"]]
    again = F.filter(
        "runs",
        lambda r, i: (r["run"] == F.get("runs", i + 1)["run"]) | ((i > 0) & (r["run"] == F.get("runs", F.greatest(i - 1, F.lit(0)))["run"])),
    )
    placed = counted.select(*kept, F.sort_array(F.transform(again, lambda r: r["at"])).alias("again"))
    # A run covers three words, or fewer up to the next repeated run.
    covered = F.transform("again", lambda at, i: F.least(F.coalesce(F.get("again", i + 1) - at, F.lit(3)), F.lit(3)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda sum_, n: sum_ + n)
    return placed.select(*kept, total.alias("n_repeat_words"))


_CHARACTERS = {"n_symbols": r"[#*$%&|<>]", "n_capitals": r"\p{Lu}", "n_exclamations": "[!?]"}


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """The chance of at most so many successes, summed in logarithms; above the expected number it is given as 1."""

    def add(state: Column, i: Column) -> Column:
        step = F.when(i == 0, 0.0).otherwise(F.ln((trials - i + 1) / i) + math.log(rate / (1 - rate)))
        term = state["term"] + step
        high, low = F.greatest(term, state["sum"]), F.least(term, state["sum"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    start = F.struct((trials * math.log1p(-rate)).alias("term"), F.lit(-1e300).alias("sum"))
    few = successes <= trials * rate
    summed = F.aggregate(F.sequence(F.lit(0).cast("long"), F.when(few, successes)), start, add)
    return F.when(few, F.exp(summed["sum"])).otherwise(1.0)


def _strictness(rule: str) -> Column:
    """The number of the first cutoff that a text's measure exceeds; null if it exceeds none."""
    measure, lenient = RULES[rule]
    value = F.expr(f"try_divide({measure.replace(' / ', ', ')})")
    first = F.greatest(F.floor(F.ln(value / lenient) / math.log(RATIO)) + 1, F.lit(0))
    return F.when((value > 0) & (first < CUTOFFS), first)


def certified_cutoffs(good: DataFrame, stratum: str, false_rejections: float = 0.02, risk: float = 0.05) -> DataFrame:
    """For each stratum the strictest usable cutoff of each rule, as a map from the rule to the cutoff's number.

    `good` has the measures of labelled good texts; equal texts count once. With a
    chance of at least 1 - `risk`, all rules together reject at most the share
    `false_rejections` of the good texts in every stratum at once. A stratum with too
    few labelled texts for that gets no cutoff, and a rule that it lacks rejects nothing.
    """
    texts = good.dropDuplicates([stratum, "text_id"])
    firsts = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), _strictness(r).alias("cutoff")) for r in RULES]))
    counts = texts.select(stratum, firsts.alias("first")).groupBy(stratum, "first.rule", "first.cutoff").agg(F.count("*").alias("texts"))
    # From here on there are at most 61 rows for each stratum and rule.
    known = counts.withColumn("good", F.sum("texts").over(Window.partitionBy(stratum, "rule")))
    fails = F.map_from_entries(F.collect_list(F.struct(F.coalesce("cutoff", F.lit(CUTOFFS)), "texts"))).alias("fail")
    failing = stored(known.groupBy(stratum, "rule", "good").agg(fails), "good-texts")
    level = risk / max(failing.count(), 1)
    tries = failing.select(stratum, "rule", "good", "fail", F.explode(F.sequence(F.lit(0), F.lit(CUTOFFS - 1))).alias("cutoff"))
    up_to = F.aggregate(F.sequence(F.lit(0), "cutoff"), F.lit(0).cast("long"), lambda n, c: n + F.coalesce(F.element_at("fail", c.cast("long")), F.lit(0)))
    chance = binomial_cdf(F.col("failed"), F.col("good"), false_rejections / len(RULES))
    usable = tries.withColumn("failed", up_to).where(chance <= level)
    best = usable.groupBy(stratum, "rule").agg(F.max("cutoff").alias("cutoff"))
    return best.groupBy(stratum).agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add `rejected_by`, the rules that a text breaks; texts of a stratum without cutoffs break none."""
    limits = cutoffs.select(F.col(stratum).alias("of"), "cutoffs")
    joined = measured.join(limits, F.col(stratum).eqNullSafe(F.col("of")), "left")
    broken = [F.when(_strictness(r) <= F.element_at("cutoffs", F.lit(r)), F.lit(r)) for r in RULES]
    return joined.withColumn("rejected_by", F.array_compact(F.array(*broken))).drop("of", "cutoffs")


def judge_documents(docs: DataFrame, good: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measures of every document and the rules it breaks, with cutoffs from the documents whose ids are in `good`.

    One row per input row. Rows with one doc_id are all judged, and all count as good
    if that id does.
    """
    measured = stored(measure_texts(docs, ["doc_id", stratum]), "quality")
    labelled = measured.join(good.select("doc_id").distinct(), "doc_id", "left_semi")
    # Stored, so that its size is known when the join is planned.
    return apply_cutoffs(measured, stored(certified_cutoffs(labelled, stratum), "cutoffs"), stratum)
