"""Quality rules whose cutoffs limit the share of good documents they reject.

Each text gets countable measures (symbols, repeated lines, repeated phrases,
words in capitals).  A document's severity is its worst measure relative to the
measure's usual limit.  Per stratum (language), rated documents decide how
strict the severity cutoff may be: cutoffs are tested from the laxest on, and one
passes if an exact binomial test shows that good documents are falsely rejected
in at most ``max_false`` of cases.  Testing stops at the first failure (fixed
sequence), and the error level is divided by the number of strata, so with
probability ``confidence`` the limit holds in every stratum at once.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.quality_grades import ratings
from martlens.session import checkpoint
from martlens.sources.tables import read_table

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_lines")
#: Usual limits: symbols per character, repeated lines per line, repeated words and words in capitals per word.
LIMITS = {"symbols": 0.1, "dup_lines": 0.3, "repeats": 0.2, "capitals": 0.3}
#: Severity cutoffs from the laxest to the strictest.
CUTOFFS = tuple(round(5 * 0.9 ** i, 4) for i in range(30))
#: How much the share of good documents lost counts against the share of poor documents caught.
FALSE_WEIGHT = 10
#: Below this many words, or above this percentage of words in repeated phrases, a text fails in any case.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, total = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(covered, i)
            covered = i + 3
    return total


def measure_text(text: str | None) -> tuple[int, ...]:
    """The counts named in ``MEASURES`` over the whole text; words are runs without ASCII white space."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), sum(map(bytes.isupper, words)), len(lines))


def measures(text: Column) -> Column:
    """Struct of the measures of a text column."""

    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(measure_text, texts), columns=list(MEASURES), dtype="int64")

    return measure(text.cast("string"))


def base_failed(m: str) -> Column:
    c = lambda name: F.col(f"{m}.{name}")
    return (c("n_words") < MIN_WORDS) | (100 * c("n_repeat_words") > MAX_REPEAT_PERCENT * c("n_words"))


def severity(m: str) -> Column:
    """The worst measure relative to its limit; 0 for a text without words."""
    c = lambda name: F.col(f"{m}.{name}")
    share = lambda part, whole, limit: F.coalesce(F.try_divide(c(part), c(whole)) / limit, F.lit(0.0))
    return F.greatest(share("n_symbols", "word_chars", LIMITS["symbols"]),
                      share("n_dup_lines", "n_lines", LIMITS["dup_lines"]),
                      share("n_repeat_words", "n_words", LIMITS["repeats"]),
                      share("n_upper_words", "n_words", LIMITS["capitals"]))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p): small values show that the true rate is below ``p``."""
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p)
            + (n - i) * math.log1p(-p) for i in range(k + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def choose_cutoff(good: list[int], poor: list[int], max_false: float, level: float) -> float | None:
    """Severity cutoff of one stratum, or None if its ratings prove no cutoff safe.

    ``good[i]`` and ``poor[i]`` count rated documents above ``CUTOFFS[i]`` but not above
    ``CUTOFFS[i - 1]``; a last entry counts the rest.  Among the cutoffs proved safe, the
    one that best separates poor from good is taken, the laxest on a tie.
    """
    n, n_poor = sum(good), max(1, sum(poor))
    best, gain, lost, caught = None, 0.0, 0, 0
    for i, cutoff in enumerate(CUTOFFS):
        lost, caught = lost + good[i], caught + poor[i]
        if n == 0 or lost > max_false * n or binomial_tail(lost, n, max_false) > level:
            break
        if caught / n_poor - FALSE_WEIGHT * lost / n > gain:
            best, gain = cutoff, caught / n_poor - FALSE_WEIGHT * lost / n
    return best


def measure_documents(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id``, ``stratum``, the measures ``m`` and the severity of every document."""
    measured = documents.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                                measures(F.col("text")).alias("m"))
    return measured.withColumn("severity", severity("m"))


def learn_cutoffs(measured: DataFrame, labels: DataFrame, max_false: float = 0.02,
                  confidence: float = 0.95) -> dict[str, float]:
    """Cutoff per stratum, from all rated documents; strata without a safe cutoff are left out.

    Good documents that are not among ``measured`` do not count in the share.  Abusive
    documents say nothing about form and are not used.  Only counts per stratum and
    cutoff reach the driver (languages are few).
    """
    level = sum((F.col("severity") <= c).cast("int") for c in CUTOFFS)
    counts = (measured.select("doc_id", "stratum", level.alias("level"))
              .join(ratings(labels).where("grade > 0"), "doc_id").groupBy("stratum", "level")
              .agg(F.count_if(F.col("grade") == 2).alias("good"), F.count_if(F.col("grade") == 1).alias("poor"))
              .collect())
    table: dict[str, tuple[list[int], list[int]]] = {}
    for r in counts:
        good, poor = table.setdefault(r["stratum"], ([0] * (len(CUTOFFS) + 1), [0] * (len(CUTOFFS) + 1)))
        good[r["level"]], poor[r["level"]] = r["good"], r["poor"]
    chosen = {s: choose_cutoff(*x, max_false, (1 - confidence) / len(table)) for s, x in table.items()}
    return {s: c for s, c in chosen.items() if c is not None}


def within_cutoff(cutoffs: dict[str, float]) -> Column:
    """Whether a measured document is no more severe than its stratum allows; without a cutoff all are."""
    passes = F.lit(True)
    for stratum, cutoff in sorted(cutoffs.items()):
        passes = F.when(F.col("stratum") == stratum, F.col("severity") <= cutoff).otherwise(passes)
    return passes


def split_ratings(labels: DataFrame, held_out: float = 0.25) -> tuple[DataFrame, DataFrame]:
    """Ratings to train other models on, and a share of the documents' ratings held out for the cutoffs.

    All ratings of a document fall on one side; those without a document are in neither.
    """
    place = F.pmod(F.xxhash64(F.lit("held out"), F.col("doc_id").cast("long")), F.lit(10_000))
    known, limit = labels.where("doc_id IS NOT NULL"), int(held_out * 10_000)
    return known.where(place >= limit), known.where(place < limit)


def apply_rules(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measures and verdict of every document, by fixed rules and then by the learned cutoffs.

    The limit on false rejections holds for documents that pass the fixed rules.
    Null and empty texts have no words and fail; a null stratum is a stratum of
    its own; repeated rows get the same verdict; other columns are ignored.
    Texts are read once: their measures go to the checkpoint folder.
    """
    measured = checkpoint(measure_documents(documents, stratum))
    cutoffs = learn_cutoffs(measured.where(~base_failed("m")), labels)
    return measured.select("doc_id", *[f"m.{m}" for m in MEASURES], F.round("severity", 6).alias("severity"),
                           base_failed("m").alias("base_failed"), (~base_failed("m") & within_cutoff(cutoffs)).alias("kept"))


def keep_accepted(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The documents within the learned cutoffs, with all their columns.

    No text is dropped for being short, so the limit on false rejections holds for all
    good documents, if ``labels`` had no part in choosing ``documents`` (see
    :func:`split_ratings`).  Null texts and others without a word are dropped.  Repeated
    rows share one verdict, and a null stratum is a stratum of its own.  Texts are measured again for the verdict, which is cheaper than moving them
    to meet a table of verdicts.
    """
    cutoffs = learn_cutoffs(measure_documents(documents, stratum).where("m.n_words > 0"), labels)
    rows = documents.select(F.struct("*").alias("row"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                            measures(F.col("text")).alias("m"))
    return rows.withColumn("severity", severity("m")).where((F.col("m.n_words") > 0) & within_cutoff(cutoffs)).select("row.*")


def apply_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn cutoffs from the rated documents and judge all documents."""
    return apply_rules(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
