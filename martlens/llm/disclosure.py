r"""Removal of personal data, and of the words that give it away.

Personal values are found by their form: mail addresses, IP addresses, payment cards
and phone numbers.  A name or nickname has no such form, but it tends to stand near
the same value again and again.  So the corpus is asked how much each word tells
about each value near which it occurs:

    disclosure = 1 + log(P(value | word)) / log(1 / P(value))

the share of the value's information content that the word gives away: 1 if the value
is near wherever the word stands, 0 if the word tells nothing.  Words above a first
threshold are generalised to their initial, words above a second one are removed, in
all texts, also where the value itself is missing.

Everything runs in Spark's own functions.  Patterns never start anew inside a run of
characters that failed already, so time stays in proportion to a text's length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.session import run_folder
from martlens.sources.tables import read_table, stored

#: Patterns of personal values.  A match starts where a run of its characters does, or where the last match ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
#: Words are runs of letters and their accents.
LETTER = r"[\p{L}\p{M}]"
#: Characters on either side of a value in which words count as near it.
SCOPE = 100
#: Different surroundings in which a word must be near a value before it counts.
CONTEXTS = 3
#: Disclosure from which a word is generalised, and from which it is removed.
GENERALISE, REMOVE = 0.75, 0.9
#: Numbers added up in one go by :func:`running_totals`.
RUN = 256


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(numbers: Column) -> Column:
    """Sums of an array's first 1, 2, 3 ... numbers; runs are added up by themselves, then joined."""

    def totals(values: Column) -> Column:  # starts with a 0
        add = lambda done, x: F.array_append(done, F.element_at(done, -1) + x)
        return F.aggregate(values, F.array(F.lit(0).cast("long")), add)

    def join(runs: Column) -> Column:
        before = totals(F.transform(runs, lambda run: F.element_at(run, -1)))
        return bind(before, lambda b: F.flatten(F.transform(runs, lambda run, i: F.transform(
            F.slice(run, 2, RUN), lambda x: x + F.get(b, i)))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(RUN))
    return bind(F.transform(starts, lambda s: totals(F.slice(numbers, s, RUN))), join)


def find_all(text: Column, pattern: Column) -> Column:
    """All matches of a pattern: ``start``, ``end`` (in characters), ``match``, and the text ``before`` and ``after`` it."""

    def place(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(matches, lambda m, i: (F.length(F.get(gaps, i)) + F.length(m)).cast("long"))
        return bind(running_totals(lengths), lambda ends: F.transform(matches, lambda m, i: F.struct(
            (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("match"),
            F.right(F.get(gaps, i), F.lit(SCOPE)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(SCOPE)).alias("after"))))

    none = F.array().cast("array<struct<start:bigint,end:bigint,match:string,before:string,after:string>>")
    return bind(F.regexp_extract_all(text, pattern, F.lit(0)), lambda matches: F.when(F.size(matches) == 0, none).otherwise(
        bind(F.split(text, pattern, -1), lambda gaps: place(matches, gaps))))


def replace_all(text: Column, pattern: Column, new: Callable[[Column], Column]) -> Column:
    """The text with each match ``m`` of a pattern replaced by ``new(m)``."""
    return bind(F.regexp_extract_all(text, pattern, F.lit(0)), lambda matches: F.when(F.size(matches) == 0, text).otherwise(
        F.array_join(F.transform(F.split(text, pattern, -1), lambda gap, i: F.concat(
            gap, F.when(i < F.size(matches), new(F.get(matches, i))).otherwise(""))), "")))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    each = F.transform(F.split(F.reverse(number), ""), lambda d, i: doubled(d.cast("int"), i))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def is_personal(kind: str, value: Column) -> Column:
    """Whether a match of a kind's pattern is a value of that kind."""
    if kind == "ip":
        return value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    if kind == "card":
        return F.when(F.length(digits(value)).between(13, 19), passes_luhn(digits(value))).otherwise(False)
    return F.length(digits(value)).between(9, 15) if kind == "phone" else F.lit(True)


def personal_values(text: Column, kind: str) -> Column:
    """All values of one kind in a text, as :func:`find_all` gives them."""
    return F.filter(find_all(text, F.lit(PATTERNS[kind])), lambda v: is_personal(kind, v["match"]))


def without_addresses(text: Column) -> Column:
    """The text with mail addresses blanked out, so that their parts are not taken for words."""
    return replace_all(text, F.lit(PATTERNS["email"]), lambda m: F.repeat(F.lit(" "), F.length(m)))


def words(text: Column) -> Column:
    """The different words of a text."""
    return F.array_distinct(F.split(text, LETTER.replace("[", "[^") + "+"))


def revealing_words(documents: DataFrame, folder: str) -> DataFrame:
    """``word`` (lower case) and ``disclosure`` of all words that tell much about a personal value near them.

    Frequencies are those of all documents.  A word counts only if it is near a value in
    several different surroundings: copies of a text, exact or near, share the least
    hash of the words around the value, so that they count about once.
    """
    texts = documents.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    values = F.flatten(F.array(*[F.transform(personal_values(F.col("text"), kind), lambda v: F.struct(
        F.concat(F.lit(f"{kind}:"), F.lower(v["match"]) if kind in ("email", "ip") else digits(v["match"])).alias("value"),
        words(F.lower(F.concat_ws(" ", v["before"], v["after"]))).alias("near"))) for kind in PATTERNS]))
    found = stored(texts.select(F.explode(values).alias("v")).select("v.*"), f"{folder}/values")
    pairs = found.select("value", F.xxhash64("near").alias("around"), F.explode("near").alias("word"),
                         F.array_min(F.transform("near", lambda w: F.xxhash64(w))).alias("context"))
    contexts = pairs.groupBy("value", "word", "context").agg(F.count("*").alias("n"), F.count_distinct("around").alias("k"))
    evidence = (contexts.groupBy("value", "word")
                .agg(F.sum("n").alias("together"), (F.sum("k") * F.sum("k") / F.sum(F.col("k") * F.col("k"))).alias("contexts"))
                .where(F.col("contexts") >= CONTEXTS - 1e-9))
    candidates = stored(evidence.join(found.groupBy("value").agg(F.count("*").alias("uses")), "value"), f"{folder}/candidates")
    everywhere = (texts.select(F.explode(words(F.lower(without_addresses(F.col("text"))))).alias("word"))
                  .join(candidates.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("texts")))
    information = F.log(F.lit(float(max(1, texts.count()))) / F.col("uses"))
    disclosure = 1 + F.log(F.least(F.lit(1.0), F.col("together") / F.col("texts"))) / information
    told = candidates.where(information > 0).join(everywhere, "word").groupBy("word").agg(F.max(disclosure).alias("disclosure"))
    return stored(told.where(F.col("disclosure") >= GENERALISE), f"{folder}/words")


def any_of(forms: Column) -> Column:
    """A pattern for these words, whole ones only; null if there are none."""
    return F.when(F.size(forms) > 0, F.concat(F.lit(f"(?<!{LETTER})(?:"), F.array_join(forms, "|"), F.lit(f")(?!{LETTER})")))


def mark_words(documents: DataFrame, revealing: DataFrame, folder: str) -> DataFrame:
    """Add ``removed`` and ``generalised``: patterns of the revealing words in each text, null where there are none."""
    key = F.sha2("text", 256)
    texts = documents.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    used = (texts.select(key.alias("text_key"), F.explode(words(without_addresses(F.col("text")))).alias("form"))
            .join(revealing, F.lower("form") == F.col("word")))
    chosen = lambda condition: any_of(F.sort_array(F.collect_set(F.when(condition, F.col("form")))))
    patterns = stored(used.groupBy("text_key").agg(chosen(F.col("disclosure") >= REMOVE).alias("removed"),
                                                   chosen(F.col("disclosure") < REMOVE).alias("generalised")), f"{folder}/texts")
    own = [name for name in texts.columns if name not in ("removed", "generalised")]
    return texts.select(*own, key.alias("text_key")).join(patterns, "text_key", "left").drop("text_key")


def find_disclosures(documents: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and its ``spans`` (kind, start, end; in characters, end exclusive), one row per document.

    Spans are ordered by kind, revealing words (``word``) last, then by start.  Null and
    empty texts have none; repeated rows have the same; other columns are ignored.
    ``folder`` must be new; it takes what is learnt from the corpus.
    """
    marked = mark_words(documents.select("doc_id", "text"), revealing_words(documents, folder), folder)
    text = F.col("text")
    spans = lambda kind, found: F.transform(found, lambda v: F.struct(F.lit(kind).alias("kind"), v["start"], v["end"]))
    hidden = [F.when(F.col(name).isNotNull(), spans("word", find_all(without_addresses(text), F.col(name))))
              for name in ("removed", "generalised")]
    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    hidden = F.sort_array(F.concat(*[F.coalesce(h, empty) for h in hidden]))
    return marked.select("doc_id", F.concat(*[spans(kind, personal_values(text, kind)) for kind in PATTERNS], hidden).alias("spans"))


def sanitise(documents: DataFrame, folder: str) -> DataFrame:
    """The documents with personal values replaced by their kind, and revealing words by their initial or ``[removed]``.

    Null texts become empty; repeated rows stay; all other columns pass unchanged.
    """
    marked = mark_words(documents, revealing_words(documents, folder), folder)
    text = F.col("text")
    for kind in ("email", "phone", "card", "ip"):
        marked = marked.withColumn("text", replace_all(text, F.lit(PATTERNS[kind]), lambda m, kind=kind: F.when(
            is_personal(kind, m), F.lit(f"[{kind}]")).otherwise(m)))
    for name, new in (("removed", lambda m: F.lit("[removed]")), ("generalised", lambda m: F.concat(F.left(m, F.lit(1)), F.lit(".")))):
        marked = marked.withColumn("text", F.when(F.col(name).isNull(), text).otherwise(replace_all(text, F.col(name), new)))
    return marked.select(*documents.columns)


def find_disclosures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind, a digest of the values' spans, and all spans as text."""
    found = find_disclosures(read_table(spark, tables_dir, "documents"), run_folder(spark, "disclosure"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "word")), 256)
                        .alias("base_sha256"), listed(F.col("spans")).alias("spans"))
