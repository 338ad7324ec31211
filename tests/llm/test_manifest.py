"""The Merkle manifest on small made-up tables, against a tree built in plain Python."""

import hashlib
import tempfile

import pytest
from pyspark.sql import functions as F

from martlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, position string, leaf string"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root and each leaf's siblings, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path += nodes[i ^ 1:(i ^ 1) + 1]
        nodes, at = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], paths


def rows_of(sizes: dict) -> list[tuple]:
    rows = [(i * 10 + n, "s", lang, i, f"text é {i}", "x", "x", "x") for n, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    return rows


@pytest.mark.parametrize("step", [2, 8])
def test_proofs_match_a_plain_tree(spark, monkeypatch, step):
    monkeypatch.setattr(manifest, "STEP", step)
    rows = rows_of({"en": 37, None: 1, "de": 4, "": 5, "fr": 2}) + [(None, None, "en", None, None, "x", "x", "x")] * 2 + [(7, "s", "en", 1, "a" * 100_000, *"xxx")]
    documents = spark.createDataFrame(rows, SCHEMA)
    proofs = manifest.build_manifest(documents, tempfile.mkdtemp() + "/m")
    changed = F.when(F.col("doc_id") == 7, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    got = proofs.withColumn("folded", manifest.fold(changed, F.col("path"))).collect()
    want, subroots = [], []
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        subroot, paths = tree([leaf_of(r) for r in own])
        subroots.append(subroot)
        want += [(r[0], leaf_of(r), subroot, path, lang) for r, path in zip(own, paths)]
    root, tops = tree(subroots)
    want = sorted((str(i), leaf, sub, root, "".join(path + tops[langs.index(lang)])) for i, leaf, sub, path, lang in want)
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, "".join(s.digest for s in r.path)) for r in got) == want
    assert all((r.folded == root) == (r.doc_id != 7) for r in got)


def test_empty_and_single_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert manifest.build_manifest(empty, tempfile.mkdtemp() + "/m").count() == 0
    one = spark.createDataFrame([(1, None, None, None, "", *"xxx")], SCHEMA)
    got = manifest.build_manifest(one, tempfile.mkdtemp() + "/m").first()
    assert got.root == got.subroot == got.leaf == h("1:1", "-", "-", "-", "0:") and got.path == []
