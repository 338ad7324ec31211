"""A Merkle manifest of a document table: one root digest, and a short proof for every row.

Rows are leaves of one hash tree per language; the languages' roots are leaves of a
tree above them.  Only every eighth level is stored, as a table of its own.  A proof
needs the levels between: for each stored level they are worked out again from the
nodes of one subtree of 256 at a time, give up the siblings on every path, and are
dropped.  So storage stays near that of the leaves, and no group holds more than one
subtree's nodes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlens.session import run_folder
from martlens.sources.tables import read_table, stored

#: Levels from one stored level to the next; a subtree between them has up to 2 ** STEP nodes at its foot.
STEP = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of a row's fields: each is ``-`` if null, else its length in bytes, a colon and its value."""
    values = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def number_rows(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Add ``position`` within the ``tree`` from 0 in the given order, and the tree's ``size``.

    Rows are sorted by range over all tasks, so a tree of any size is spread, and are
    written with their place before they are counted: a repeated task changes nothing.
    """
    keys = ["tree", *order, "tie"]
    in_order = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    # Numbers rise by one within a task and jump from one task to the next.
    placed = stored(in_order.drop("tie").withColumn("place", F.monotonically_increasing_id()).withColumn(
        "part", F.spark_partition_id()), f"{folder}/rows")
    parts = placed.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    starts = parts.select("tree", "part", F.sum("n").over(tree).alias("size"),
                          (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return (placed.join(stored(starts, f"{folder}/parts"), ["tree", "part"])
            .withColumn("position", F.col("place") + F.col("shift")).drop("part", "place", "shift"))


def subtrees(level: DataFrame) -> DataFrame:
    """The nodes of a stored level by ``block``, with all ``levels`` from them to the next stored one, or to the root.

    Two neighbours become one node of the next level; a last one without a neighbour is hashed alone.
    """
    whole = F.col("size") <= 2 ** STEP
    others = [name for name in level.columns if name not in ("tree", "position", "size", "digest")]
    blocks = level.groupBy("tree", F.shiftright("position", STEP).alias("block")).agg(
        F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("position", "digest", *others))).alias("nodes"))

    def above(nodes: Column) -> Column:
        pair = lambda i: F.sha2(F.concat(F.get(nodes, i), F.coalesce(F.get(nodes, i + 1), F.lit(""))), 256)
        return F.when(whole & (F.size(nodes) == 1), nodes).otherwise(
            F.transform(F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2)), pair))

    return blocks.withColumn("levels", F.aggregate(
        F.sequence(F.lit(1), F.lit(STEP)), F.array(F.transform("nodes", lambda n: n["digest"])),
        lambda levels, _: F.array_append(levels, above(F.element_at(levels, -1)))))


def store_levels(leaves: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Write every ``STEP``-th level of each tree above the leaves; returns all stored levels and the trees' roots."""
    levels = [leaves]
    while levels[-1].where("size > 1").head(1):
        root = F.element_at(F.element_at("levels", -1), 1)
        nodes = subtrees(levels[-1].where("size > 1").select("tree", "position", "size", "digest")).select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("size") / 2 ** STEP).alias("size"), root.alias("digest"))
        levels.append(stored(nodes, f"{folder}/level={len(levels) * STEP:02}"))
    return levels, reduce(DataFrame.unionByName, [level.where("size = 1").select("tree", "digest") for level in levels])


def with_paths(levels: list[DataFrame], folder: str) -> DataFrame:
    """The leaves with their ``path``: for each level from the foot to the root the sibling's digest and whether it is on the left.

    Where a node has no sibling, the digest is empty.
    """
    higher = None
    for number, level in reversed(list(enumerate(levels))):
        def path(position: Column) -> Column:
            def step(nodes: Column, i: Column) -> Column:
                at = F.call_function("shiftright", (position % 2 ** STEP).cast("int"), i)
                return F.when((F.col("size") > 2 ** STEP) | (F.size(nodes) > 1), F.struct(
                    F.coalesce(F.get(nodes, at.bitwiseXOR(F.lit(1))), F.lit("")).alias("digest"), (at % 2 == 1).alias("left")))
            return F.array_compact(F.transform(F.slice("levels", 1, STEP), step))

        own = subtrees(level).select("tree", "block", F.explode(F.transform("nodes", lambda n: F.struct(
            n.alias("node"), path(n["position"]).alias("path")))).alias("n")).select("tree", "block", "n.node.*", "n.path")
        if higher is not None:
            own = (own.join(higher, ["tree", "block"], "left")
                   .withColumn("path", F.concat("path", F.coalesce("rest", F.array().cast("array<struct<digest:string,left:boolean>>"))))
                   .drop("rest"))
        if number:
            higher = stored(own.select("tree", F.col("position").alias("block"), F.col("path").alias("rest")), f"{folder}/paths={number}")
    return own.drop("block")


def fold(leaf: Column, path: Column) -> Column:
    """The root to which a leaf leads with the siblings on its path."""
    join = lambda node, s: F.when(s["left"], F.concat(s["digest"], node)).otherwise(F.concat(node, s["digest"]))
    return F.aggregate(path, leaf, lambda node, s: F.sha2(join(node, s), 256))


def build_manifest(documents: DataFrame, folder: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Write the manifest's stored levels into ``folder``, which must be new, and return a proof for every row.

    Columns: ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root``, ``path`` (siblings from
    the leaf to the root, see :func:`fold`), and those of ``extra``, computed from the documents' columns.

    A language's rows are ordered by ``doc_id``, null first, then by digest, so repeated
    rows are leaves of their own.  Null is a value of its own in every column.  No
    documents give no rows.  Other columns do not count.
    """
    rows = documents.select(F.col("doc_id").cast("long"), leaf_digest([F.col(name) for name in FIELDS]).alias("digest"),
                            F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("tree"),
                            *[column.alias(name) for name, column in (extra or {}).items()])
    levels, subroots = store_levels(number_rows(rows, ["doc_id", "digest"], f"{folder}/leaves"), f"{folder}/languages")
    top = number_rows(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest"), ["language"], f"{folder}/subroots")
    top_levels, roots = store_levels(top, f"{folder}/top")
    ends = (with_paths(top_levels, f"{folder}/top").join(roots.withColumnRenamed("digest", "root"), "tree")
            .select(F.col("language").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("last")))
    return (with_paths(levels, f"{folder}/languages").join(stored(ends, f"{folder}/ends"), "tree")
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "last").alias("path"), *(extra or {})))


def verify_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the manifest of all documents, then verify every row, of which one in seven was tampered with.

    The tampering, which a manifest must reveal, adds 1 to ``n_chars``.
    """
    fields = {name: F.col(name) for name in FIELDS} | {"n_chars": F.col("n_chars") + 1}
    chosen = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0) & F.col("n_chars").isNotNull()
    tampered = F.when(chosen, leaf_digest([fields[name] for name in FIELDS]))
    proofs = build_manifest(read_table(spark, tables_dir, "documents"), run_folder(spark, "manifest"), {"tampered": tampered})
    siblings = F.array_join(F.transform("path", lambda s: s["digest"]), "")
    folded = proofs.withColumn("folded_root", fold(F.coalesce("tampered", "leaf"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
