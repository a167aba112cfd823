"""Text quality rules, tried cheapest rejection first."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerguard.llm.words import word_array
from ledgerguard.sources.sinks import materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 5
SAMPLE_FRACTION = 0.01


def _repeat_words(measured: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words within five-word windows that the text holds twice or more."""
    n = F.size("words")
    hashed = measured.withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(w)))
    windows = hashed.withColumn("windows", F.when(n > WINDOW, F.transform(
        F.sequence(F.lit(0), n - WINDOW),
        lambda i: F.xxhash64(*[F.get("word_hashes", i + k) for k in range(WINDOW)]),
    )).otherwise(F.array().cast("array<long>"))).drop("word_hashes")
    # Only texts with a repeated window are sorted: equal windows then stand side by side.
    ranked = windows.withColumn("ranked", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )).drop("windows")
    repeated = ranked.withColumn("starts", F.sort_array(F.transform(
        F.filter("ranked", lambda w, k: (w["h"] == F.get("ranked", k + 1)["h"]).eqNullSafe(True)
                 | (w["h"] == F.get("ranked", k - 1)["h"]).eqNullSafe(True)),
        lambda w: w["i"],
    ))).drop("ranked")
    covered = F.aggregate(
        F.transform("starts", lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", k + 1) - s, F.lit(WINDOW)))),
        F.lit(0), lambda total, words: total + words)
    return repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")


def text_measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Word, symbol and repetition counts of every whole text.

    Returns ``key``, words and the five counts. Null and empty texts count 0
    everywhere; repeated rows stay; other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    read = docs.select(
        F.col(key).alias("key"),
        word_array(F.col(text)).alias("words"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(body, "\n"), lambda line: F.trim(F.translate(line, "\t\x0b\f\r", "    ")) != "").alias("lines"),
    )
    counted = read.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
    }).drop("lines")
    return _repeat_words(counted).withColumnRenamed("key", key)


def _share(words: Column, test: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(words, test)) / F.size(words)


def quality_rules() -> dict[str, Column]:
    """Conditions on the columns of text_measures under which a text of at least one word is rejected, by name."""
    words = F.col("words")
    return {
        "symbols": F.col("n_symbols") > 0.1 * F.col("n_words"),
        "duplicate_lines": F.col("n_dup_lines") * 10 > F.col("n_words"),
        "word_length": ~(F.col("word_chars") / F.col("n_words")).between(2.5, 15),
        "capitals": _share(words, lambda w: (F.length(w) > 1) & w.rlike(r"^\P{Ll}*\p{Lu}\P{Ll}*$")) > 0.5,
        "no_letters": _share(words, lambda w: w.rlike(r"\p{L}")) < 0.5,
        "stutter": F.size(F.filter(words, lambda w, i: (i > 0) & (w == F.get("words", i - 1)))) > 0.3 * F.size(words),
    }


def rule_order(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by rejected rows per second on ``sample``, best first.

    Each rule is timed over the sample beside a pass that tests nothing. A
    rule that rejects nothing goes last; the order affects speed alone.
    """
    def seconds(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        hits = sample.where(condition).count()
        return time.perf_counter() - began, hits

    idle, _ = seconds(F.col("n_words") < 0)
    value = {}
    for name, condition in rules.items():
        spent, hits = seconds(condition)
        value[name] = hits / max(spent - idle, 0.001)
    return sorted(rules, key=lambda name: -value[name])


def apply_quality_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 10,
                        max_repeat_pct: int = 20, sample_fraction: float = SAMPLE_FRACTION, seed: int = 11) -> DataFrame:
    """Measures of every text, whether it fails the base rule, and whether it is kept.

    A text fails the base rule with fewer than ``min_words`` words or more than
    ``max_repeat_pct`` percent of them in repeated windows. The others go
    through the rules in the order that a sample of ``sample_fraction`` of the
    documents suggests, and stop at the first that rejects them. Null and empty
    texts fail the base rule; an empty table gives an empty result.
    """
    rules = quality_rules()
    sample = materialize(text_measures(docs.sample(sample_fraction, seed), key, text), "quality-sample")
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words")))
    order = rule_order(sample.where(~base_failed), rules)
    kept = F.when(base_failed, False)
    for name in order:
        kept = kept.when(rules[name], False)
    measured = text_measures(docs, key, text)
    return measured.select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), kept.otherwise(True).alias("kept"))


def good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass all quality rules, with all their columns."""
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("body"))
    # Spark would move a plain filter below the measures and repeat them all there; it can't move one on a row number.
    judged = apply_quality_rules(whole, key="row", text="body").withColumn("number", F.monotonically_increasing_id())
    return judged.where(F.col("kept") & (F.col("number") >= 0)).select("row.*")
