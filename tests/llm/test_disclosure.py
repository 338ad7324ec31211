"""Personal data and revealing words in made-up texts, against Python's own patterns."""

import random
import re
import tempfile

from pyspark.sql import functions as F

from martlens.llm import disclosure

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
SCHEMA = "doc_id long, text string, spans string, removed string, word string"


def luhn(number: str) -> bool:
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def valid(kind: str, value: str) -> bool:
    number = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 13 <= len(number) <= 19 and luhn(number), "phone": 9 <= len(number) <= 15}[kind]


def plain_spans(text: str) -> list[tuple]:
    return [(kind, *m.span()) for kind, p in PLAIN.items() for m in re.finditer(p, text) if valid(kind, m[0])]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, *"xxx") for i, t in enumerate(texts)], SCHEMA)


def scan(df):
    found = disclosure.find_disclosures(df, tempfile.mkdtemp() + "/d").collect()
    return {r.doc_id: [tuple(s) for s in r.spans] for r in found}


def test_values_match_plain_patterns(spark):
    rng = random.Random(2)
    # Made-up values, whole and broken.
    parts = ["a@b.example", "x_%@y-z.co.example", "@", ".", "_", "é", " ", "-", "+", "1.2.3.4", "001.255.256.9", "4111111111111111",
             "4111 1111 1111 1111", "+1 (555) 010-9999", "12", "🙂", "a@b", "(", "7", "word"]
    texts = [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "0.0.0.0", "+12345678", *parts]
    texts += ["".join(rng.choices(parts, k=rng.randint(2, 30))) for _ in range(500)] + ["4111111111111111 é " * 3000]
    got = scan(frame(spark, texts))
    for i, text in enumerate(texts):
        assert [s for s in got[i] if s[0] != "word"] == plain_spans(text or ""), text


def test_long_runs_take_time_in_proportion(spark):
    runs = ["a", "1", "a.", "a@", "+1", "+1(", "1 ", " "]
    assert len(scan(frame(spark, [run * (1_000_000 // len(run)) for run in runs] + ["1." * 50_000, "a@b.c." * 20_000]))) == 10


def test_words_near_one_value_are_hidden_everywhere(spark):
    rng = random.Random(1)
    vocabulary = [a + b + c for a in "bdgklm" for b in ("an", "or", "il", "us") for c in ("ta", "ne", "ri", "so", "dul")]
    prose = lambda: " ".join(rng.choices(vocabulary, k=60))
    # A made-up person whose name stands near one address; copies of a text with another address prove nothing.
    named = [f"{prose()} Zorvath zv.17@mail.example {prose()}" for _ in range(6)]
    copied = prose().replace(" ", " rare ", 1)
    texts = named + [f"{prose()} ZORVATH {prose()}"] + [f"{copied} other@mail.example {copied}"] * 50 + [prose() for _ in range(300)]
    got = scan(frame(spark, texts))
    hidden = {texts[i][a:b] for i, spans in got.items() for kind, a, b in spans if kind == "word"}
    assert hidden == {"Zorvath", "ZORVATH"} and all([k for k, _, _ in got[i]] == ["email", "word"] for i in range(6))
    assert not any(got[i] for i in range(57, 357))
    clean = disclosure.sanitise(frame(spark, texts + [None]), tempfile.mkdtemp() + "/d")
    assert clean.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ") and clean.where(F.col("text").rlike("(?i)zorvath|@")).count() == 0
    assert clean.where("text LIKE '%[removed] [email]%' OR text LIKE '%Z. [email]%'").count() == 6


def test_no_documents(spark):
    assert scan(frame(spark, [])) == {}
