"""Document fingerprints from closed syncmers.

A text is a row of words, each hashed; in scripts without spaces each character is a word.  Of all runs of three words, those whose
smallest hash stands at an edge are anchors (closed syncmers).  Whether a run is an
anchor depends on the run alone, so a passage keeps its anchors wherever it
stands, and edits elsewhere do not move them.

A fingerprint is the sketch of a text's anchors: the largest hashes of anchors, as
hexadecimal text.  The likeness of two fingerprints estimates the share of anchors
that two texts have in common.

Anchors of longer runs also tell where texts have passages in common
(:func:`shared_passages`): both copies of a passage have them at the same places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Anchors in a fingerprint; texts with fewer are compared exactly.
SKETCH = 64
#: Where a text is split: at white space, and after each character of a script that is written without it.
SPLIT = r"\s+|(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def word_hashes(text: Column) -> Column:
    return F.transform(F.array_remove(F.split(text, SPLIT), ""), lambda w: F.xxhash64(w))


def anchors(text: Column) -> Column:
    """Anchors of a text by position: at each word the 32-bit hash of the anchor around it, or null.

    A text of fewer than three words is one anchor as a whole; null counts as empty.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))

    def around(h: Column) -> Column:
        # get() is null beyond the ends, where an anchor has two words.
        return F.when(F.size(h) < 3, F.array(F.hash(text))).otherwise(F.transform(h, lambda x, i: F.when((x >= F.get(h, i - 1)) | (x >= F.get(h, i + 1)),
                                                  F.hash(F.get(h, i - 1), x, F.get(h, i + 1)))))

    return F.get(F.transform(F.array(word_hashes(text)), around), F.lit(0))  # binds the hashes once


def sketch(text: Column) -> Column:
    """The largest distinct anchor hashes of a text, in falling order."""
    return F.array_compact(F.slice(F.sort_array(F.array_distinct(anchors(text)), asc=False), 1, SKETCH))


def fingerprint(sketch: Column) -> Column:
    """A sketch as text, eight hexadecimal digits per anchor."""
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common anchors (0 to 1) from the largest anchors of both texts together."""
    both = F.slice(F.sort_array(F.array_union(a, b), asc=False), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(a, b), both)) / F.size(both)


def compare_texts(documents: DataFrame) -> DataFrame:
    """Fingerprint ``text``, ``edited_text`` and ``next_text`` of each row and compare the first with the others.

    Null texts count as empty and equal texts have equal fingerprints.  Repeated rows
    give repeated results; other columns are ignored.
    """
    sketched = documents.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
        *[sketch(F.col(f"{name}text")).alias(f"{name}sketch") for name in ("", "edited_", "next_")])
    return sketched.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("sketch")).alias("fingerprint"),
                           fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
                           likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                           likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def shared_passages(documents: DataFrame, words: int = 50) -> DataFrame:
    """Passages that also stand in another text, or earlier in the same one, each with its first place.

    One row per passage and first place: ``doc_id``, ``start`` and ``end`` (in words from 0, end
    exclusive), ``source_id`` and ``source_start``.  The first place is that in the text with the
    lowest id.  Every common passage of at least ``words`` words is found; up to a fifth of
    ``words`` may be missing at each end, and somewhat shorter passages may be found too.

    A run of words is an anchor if its smallest hash stands at an edge, and the passage that
    starts with it is looked up by its hash.  Of any ``run - 1`` runs in a row one is an
    anchor, so both copies of a passage are looked up at the same places.  However often a
    passage occurs, each copy meets only the first one.

    Null and short texts have no passages.  Repeated rows count once, different texts with
    one id are told apart, and other columns are ignored.
    """
    run = words // 5 + 1
    length = words - run + 2

    def look_up(h: Column) -> Column:
        starts = F.when(F.size(h) >= length, F.sequence(F.lit(1), F.size(h) - length + 1))
        edge = lambda i: F.least(F.get(h, i - 1), F.get(h, i + run - 2))
        chosen = F.filter(starts, lambda i: F.array_min(F.slice(h, i, run)) == edge(i))
        return F.transform(chosen, lambda i: F.struct((i - 1).alias("start"), F.xxhash64(F.slice(h, i, length)).alias("passage")))

    text = F.col("text").cast("string")
    placed = documents.select("doc_id", F.xxhash64(text).alias("version"),
                              F.explode(F.flatten(F.transform(F.array(word_hashes(text)), look_up))).alias("at")).select("doc_id", "version", "at.*")
    place = F.struct("doc_id", "version", "start")
    first = placed.groupBy("passage").agg(F.min(place).alias("first"), F.max(place).alias("final")).where("first <> final").drop("final")
    copies = placed.join(first, "passage").where(~place.eqNullSafe(F.col("first"))).select(
        "doc_id", "version", "start", F.col("first.doc_id").alias("source_id"), F.col("first.version").alias("source_version"),
        (F.col("start") - F.col("first.start")).alias("shift")).distinct()
    line = ["doc_id", "version", "source_id", "source_version", "shift"]
    order = Window.partitionBy(*line).orderBy("start")
    gap = F.coalesce(F.col("start") - F.lag("start").over(order) >= run, F.lit(False))
    joined = copies.withColumn("gap", gap.cast("int")).withColumn("part", F.sum("gap").over(order))
    return joined.groupBy(*line, "part").agg(F.min("start").alias("start"), (F.max("start") + length).alias("end")).select(
        "doc_id", "start", "end", "source_id", (F.col("start") - F.col("shift")).alias("source_start"))
