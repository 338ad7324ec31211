"""Near-duplicate join: texts whose five-word shingles have a Jaccard similarity of at least 0.8.

A MinHash LSH forest finds the candidates.  Every text has one signature per tree;
texts that share a prefix of a tree's signature meet in that tree's branch.  Long
prefixes make small branches but miss pairs, so the matched prefix is shortened,
one value at a time, until the estimated recall reaches the target.  All candidates
are verified exactly on their whole shingle sets.

Texts with equal shingle sets are joined first and go on as one.  Large branches
are compared in blocks, and only link counts and one edge per text leave a block,
so a group of n similar texts never becomes n * n rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.session import checkpoint
from martlens.sources.tables import read_table

WORDS = 5
TREES, DEPTH = 16, 6
#: Texts per block of a branch.
BLOCK = 1024
FACTORS = np.random.default_rng(5).integers(1, 1 << 63, (TREES * DEPTH, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of five words; a shorter text is one run, an empty one has none."""
    words = (text or "").split()
    if not words:
        return np.empty(0, np.uint64)
    crc = zlib.crc32
    hashed = np.fromiter((crc(w.encode("utf-8", "replace")) for w in words), np.uint64, len(words))
    runs = np.full(max(1, len(words) - WORDS + 1), min(len(words), WORDS), np.uint64)
    for i in range(min(len(words), WORDS)):
        runs = (runs ^ hashed[i:i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(runs: np.ndarray) -> bytes:
    """MinHash values of a text, tree after tree, four bytes each."""
    low = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(runs), 4096):
        low = np.minimum(low, (FACTORS * runs[i:i + 4096]).min(axis=1))
    return (low >> np.uint64(32)).astype(">u4").tobytes()


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, because each text is spread over many rows."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def text_key() -> Column:
    """A number that tells apart the texts of rows that share an id."""
    return F.xxhash64(F.col("text").cast("string"))


def sign_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, a digest of the shingle set and its signature; both null for a text without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs = [shingles(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array([xxhash.xxh3_128_digest(r.tobytes()) if len(r) else None for r in runs], pa.binary()),
                 pa.array([signature(r) if len(r) else None for r in runs], pa.binary())], ["doc_id", "text_key", "content", "signature"])

    return documents.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, text_key long, content binary, signature binary")


def find_probability(similarity: np.ndarray, depth: int) -> np.ndarray:
    """Chance that two texts of this similarity share a prefix of this depth in some tree."""
    return 1 - (1 - similarity ** depth) ** TREES


def compare_block(table: pa.Table, threshold: float, depth: int) -> pa.Table:
    """Links among the texts of one block, or between those of two blocks.

    Per text with links: the documents it is linked to, the smallest id it is
    connected with, and its pairs found and estimated to exist.
    """
    ids, first = np.unique(table["rep"].to_numpy(), return_index=True)
    table = table.take(first)
    tree, across = table["tree"][0].as_py(), table["one"][0].as_py() != table["other"][0].as_py()
    own, copies = table["own"].to_numpy(), table["copies"].to_numpy()
    prefixes = np.array([np.frombuffer(s, ">u4").reshape(TREES, DEPTH)[:, :depth] for s in table["signature"].to_pylist()])
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    sizes = np.array(list(map(len, sets)))
    ends = np.cumsum(sizes)
    known, flat = np.unique(np.concatenate(sets), return_inverse=True)
    places = np.split(flat, ends[:-1])
    marked = np.zeros(len(known), np.int8)
    n = len(ids)
    links, found, expected, root = np.zeros(n, np.int64), np.zeros(n), np.zeros(n), np.arange(n)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(n - 1):
        same = (prefixes[i + 1:] == prefixes[i]).all(axis=2)
        # A pair is compared in the first tree where it meets, and only there.
        meets = same[:, tree] & ~same[:, :tree].any(axis=1)
        meets &= np.minimum(sizes[i + 1:], sizes[i]) >= threshold * np.maximum(sizes[i + 1:], sizes[i])
        if across:
            meets &= own[i + 1:] != own[i]
        candidates = np.flatnonzero(meets) + i + 1
        if not len(candidates):
            continue
        marked[places[i]] = 1
        common = np.array([np.count_nonzero(marked[places[j]]) for j in candidates])
        marked[places[i]] = 0
        similarity = common / (sizes[candidates] + sizes[i] - common)
        near = similarity >= threshold
        linked = candidates[near]
        links[i] += copies[linked].sum()
        links[linked] += copies[i]
        found[i] += len(linked)
        expected[i] += (1 / find_probability(similarity[near], depth)).sum()
        for j in linked:
            a, b = top(i), top(j)
            root[max(a, b)] = min(a, b)
    rows = np.flatnonzero(links)
    return pa.table({"rep": ids[rows], "links": links[rows], "low": ids[[top(i) for i in rows]] if len(rows) else ids[:0],
                     "found": found[rows], "expected": expected[rows]})


def find_links(documents: DataFrame, texts: DataFrame, threshold: float, depth: int) -> DataFrame:
    """Verified links among distinct texts whose signatures share a prefix of ``depth`` values in some tree.

    ``texts`` has one row per distinct text: its number ``rep``, ``copies``, ``signature``, and ``first``, the
    ``doc_id`` and ``text_key`` of a document with this text.
    """
    branches = texts.select("rep", F.posexplode(F.array(*[
        F.xxhash64(F.lit(t), F.substring("signature", 1 + 4 * DEPTH * t, 4 * depth)) for t in range(TREES)])).alias("tree", "branch"))
    shared = (branches.groupBy("tree", "branch").agg(F.count("*").alias("n"), F.sum(F.xxhash64("rep").cast("decimal(20)")).alias("who"))
              .where("n > 1"))
    # Branches with the same texts in several trees are compared once, in the first.
    shared = shared.groupBy("n", "who").agg(F.min(F.struct("tree", "branch")).alias("b")).select("b.tree", "b.branch", "n")
    members = branches.join(shared, ["tree", "branch"]).groupBy("rep").agg(F.collect_list(F.struct("tree", "branch", "n")).alias("branches"))
    wanted = members.join(texts, "rep")
    schema = ("branch long, one int, other int, tree int, own int, rep long, copies long, signature binary, shingles binary")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in schema.split(", ")]
        for batch in slices(batches):
            rows = []
            for r in batch.to_pylist():
                runs = shingles(r["text"]).tobytes()
                for b in r["branches"]:
                    blocks = -(-b["n"] // BLOCK)
                    own = xxhash.xxh3_64_intdigest(str(r["rep"])) % blocks
                    rows += [(b["branch"], min(own, o), max(own, o), b["tree"], own, r["rep"], r["copies"], r["signature"], runs)
                             for o in range(blocks)]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    here = (F.col("id").eqNullSafe(F.col("first.doc_id"))) & (F.col("text_key") == F.col("first.text_key"))
    read = documents.select(F.col("doc_id").cast("long").alias("id"), text_key().alias("text_key"), F.col("text").cast("string")).join(wanted, here)
    return read.select("rep", "copies", "signature", "branches", "text").mapInArrow(deal, schema).groupBy("branch", "one", "other").applyInArrow(
        lambda table: compare_block(table, threshold, depth), "rep long, links long, low long, found double, expected double")


def connected(edges: DataFrame) -> DataFrame:
    """Components of a graph with edges ``a``, ``b``: every node but the smallest of a component, with that smallest (``low``).

    Each round ties all neighbours of a node to the smallest of them, until nothing changes.
    """
    state = checkpoint(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    size = lambda s: s.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
    before, now = None, size(state)
    while now != before:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lows = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        tied = both.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lows.select("a", "low"))
        state = checkpoint(tied.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        before, now = now, size(state)
    return state.select("a", F.col("b").alias("low"))


def group_near_duplicates(documents: DataFrame, threshold: float, recall: float) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``first`` of its group, ``n_copies`` and ``n_links``.

    ``first`` is the least ``doc_id`` and ``text_key`` of the group; null for a text without words.
    """
    signed = checkpoint(sign_documents(documents))
    # Texts go by numbers of their own, so documents that share an id are no trouble.
    texts = checkpoint(signed.where("content IS NOT NULL").groupBy("content").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.count("*").alias("copies"), F.first("signature").alias("signature"))
    ).withColumn("rep", F.monotonically_increasing_id())
    for depth in range(DEPTH - 1, 0, -1):
        links = checkpoint(find_links(documents, texts.drop("content"), threshold, depth))
        found, expected = links.agg(F.sum("found"), F.sum("expected")).first()
        if not expected or found / expected >= recall:
            break
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected(links.select(F.col("rep").alias("a"), F.col("low").alias("b"))).withColumnRenamed("a", "rep")
    placed = checkpoint(texts.drop("signature").join(counts, "rep", "left").join(groups, "rep", "left")
                        .withColumn("group", F.coalesce("low", "rep")))
    linked = placed.where("links > 0").groupBy("group").agg(F.min("first").alias("least"))
    classes = placed.join(linked, "group", "left").select("content", "copies", "links", F.coalesce("least", "first").alias("first"))
    return signed.select("doc_id", "text_key", "content").join(classes, "content", "left").select(
        "doc_id", "text_key", "first", F.coalesce("copies", F.lit(1)).alias("n_copies"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))


def join_near_duplicates(documents: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id``, ``class_id``, ``n_copies`` and ``n_links``, one row per document.

    ``class_id`` is the smallest id that a document is linked to over any number of
    links, or its own.  ``n_copies`` counts the documents with the same shingles,
    itself included, and ``n_links`` all other documents at least ``threshold`` similar.

    Null, empty and blank texts have no shingles and no links.  Repeated rows are copies of
    each other, and texts that share an id are compared like any others.  Texts of any length are
    compared whole.  Other columns are ignored.
    """
    return group_near_duplicates(documents, threshold, recall).select(
        "doc_id", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"), "n_copies", "n_links")


def keep_one_of_each(documents: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One document of each group of near-duplicates, the one of least id, with all its columns.

    A group holds all documents tied by links, also over others in between.  Of a row that
    is repeated one stays.  Documents without words all stay.
    """
    grouped = group_near_duplicates(documents, threshold, recall)
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    kept = (grouped.where(F.col("first").isNull() | is_first)
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
            (F.first(F.col("first").isNotNull()) & (F.count("*") > 1)).alias("_repeated")))
    marked = documents.withColumn("_own", text_key())
    left = marked.join(kept, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_key")))
    once = left.where("NOT _repeated").unionByName(left.where("_repeated").dropDuplicates(["_id", "_key"]))
    return once.select(*documents.columns)


def join_near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near-duplicates among all documents."""
    return join_near_duplicates(read_table(spark, tables_dir, "documents"))
