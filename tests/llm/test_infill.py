"""Fill-in-the-middle examples on made-up texts, against a plain cut over characters."""

import hashlib
import random
import re

import numpy as np

from martlens.llm import infill

SCHEMA = "doc_id long, text string, form string, first string, example string"


def plain_cut(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_examples_match_a_plain_cut(spark):
    rng = random.Random(4)
    parts = ["word", "a", " ", "\n", "é", "中文", "🙂", "1", "<", "<S", "P>", "\r\n", "\x00", "ß", "́"]
    texts = [None, "", " ", "a<M>b", "plain", "é" * 50, "word " * 300_000, "x" * 1_000_000, "🙂" * 9]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400)]
    rows = [*enumerate(texts), (None, "no id"), (5, texts[5])]
    got = infill.cut_texts(spark.createDataFrame([(i, t, *"xxx") for i, t in rows], SCHEMA))
    found = sorted(tuple(r) for r in got.na.fill(-1).collect())
    want = [(i, *plain_cut(i, t or "")) for i, t in rows]
    assert found == sorted(tuple(-1 if v is None else v for v in r) for r in want)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}
    back = got.select(infill.restore(got.example, got.form).alias("text")).collect()
    assert sorted(r.text for r in back) == sorted(t or "" for _, t in rows)
    assert infill.cut_texts(got.limit(0).withColumnRenamed("example", "text")).count() == 0


def test_positions_convert_both_ways():
    text = "aé中🙂 b" * 50 + "ascii only"
    index = infill.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    at = np.array([len(text[:i].encode()) for i in chars])
    assert (index.to_bytes(chars) == at).all() and (index.to_chars(at) == chars).all()
    assert len(index.at) == 150
