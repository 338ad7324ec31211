"""Secret scans that link the parts of a credential.

Strong findings stand alone: assignments such as ``password = ...``, access
identifiers and long hexadecimal keys.  Weak candidates are harmless by
themselves: a random-looking string, an account name, an endpoint address.  They
are reported only when the complementary parts lie within the same scope, found
by an interval join of the parts' positions:

* a random-looking string next to an access identifier or account name,
* an account name next to a secret,
* an endpoint next to both an identifier and a secret.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed; the first three are the strong ones.
KINDS = ("assign", "access", "hex", "account", "secret", "endpoint")
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
ACCOUNT = re.compile(r"""(?ai:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}""")
SECRET = re.compile(r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/_-]{32,}={0,2}")
# Words without an address are matched too, and left out, so that no word is tried more than once.
ENDPOINT = re.compile(r"""([a-z][a-z0-9+]*+://[^\s"'<>]+)|[a-z][a-z0-9+]*+""")
#: Parts at most this many characters apart are in the same scope.
SCOPE = 400

Span = tuple[int, int, str]


def strong_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping findings of each strong kind: (start, end, kind)."""
    found = []
    if ":" in text or "=" in text:
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


def near(spans: list[Span], others: list[Span], scope: int) -> list[Span]:
    """Interval join: the spans that have one of the others within ``scope`` characters."""
    others = sorted(others)
    starts, reach = [o[0] for o in others], []
    for o in others:  # the furthest end so far, so that one look-up decides
        reach.append(max(o[1], reach[-1] if reach else 0))
    kept = []
    for s in spans:
        i = bisect_left(starts, s[1] + scope + 1)
        if i and reach[i - 1] >= s[0] - scope:
            kept.append(s)
    return kept


def looks_random(s: str) -> bool:
    return any(map(str.isdigit, s)) and any(map(str.isupper, s)) and any(map(str.islower, s))


def find_spans(text: str | None, scope: int = SCOPE) -> list[Span]:
    """All findings in a whole text, ordered by start, then kind; none for a null or empty text."""
    text = text or ""
    strong = strong_spans(text)
    accounts = [(*m.span(), "account") for m in ACCOUNT.finditer(text)] if ":" in text or "=" in text else []
    identifiers = [s for s in strong if s[2] == "access"] + accounts
    linked: list[Span] = []
    if identifiers:
        known = sorted(strong)
        weak = [(*m.span(), "secret") for m in SECRET.finditer(text) if looks_random(m[0])]
        covered = set(near(weak, known, -1)) if known else set()  # already part of a strong finding
        secrets = near([w for w in weak if w not in covered], identifiers, scope)
        keys = [s for s in strong if s[2] != "access"] + secrets
        linked = secrets + near(accounts, keys, scope)
        if "://" in text:
            endpoints = [(*m.span(), "endpoint") for m in ENDPOINT.finditer(text) if m[1]]
            linked += near(near(endpoints, identifiers, scope), keys, scope)
    return sorted(strong + linked, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and its ``spans`` (start, end, kind; in code points, end exclusive), one row per document.

    Null and empty texts have no spans; repeated rows are scanned alike; other columns are ignored.
    Texts are scanned whole, in time proportional to their length.
    """

    @F.pandas_udf("array<struct<start:long,end:long,kind:string>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in find_spans(t)] for t in texts], dtype=object)

    return documents.select("doc_id", scan(F.col("text").cast("string")).alias("spans"))


def redact(documents: DataFrame, mark: str = "[removed]") -> DataFrame:
    """The documents with every finding in ``text`` replaced by ``mark``; a column ``n_chars`` follows the text.

    Null texts stay null, repeated rows stay.
    """

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, at = [], 0
            for start, end, _ in find_spans(text):
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            out.append("".join(parts) + text[at:] if parts else text)
        return pd.Series(out, dtype=object)

    cleaned = documents.withColumn("text", clean(F.col("text").cast("string")))
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return cleaned


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan all documents: counts of the strong kinds, a digest of their spans, and all spans as text."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    strong = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:3]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(span_list(strong), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
