"""Byte-level BPE encoding and decoding with a rank queue on a hierarchical bitmap.

Merging always takes the adjacent pair with the lowest rank.  Positions wait in one
bucket per rank; a two-level bitmap marks the ranks with waiting positions, and its
lowest set bit is the next rank.  Parts form a linked list, so a merge touches only
its neighbours, and entries outdated by a merge are skipped when they come up.  A
pre-token of n bytes takes about n steps, however long it is.

One queue serves many pre-tokens: they stand in one list, set apart by a byte that
UTF-8 never holds, so no pair reaches across.  Pre-tokens do not affect each other, so a
full bucket is merged in all of them at once, one position in each.
"""

from __future__ import annotations

import base64
import os
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.word_cache import WordCache
from martlens.sources.tables import read_table

#: Pattern that splits a text into pre-tokens: contractions, words, numbers, marks and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bits of a rank that choose within a word of the bitmap; the others choose the word.
WORD_BITS = 8
LOW_BITS = (1 << WORD_BITS) - 1
#: A byte that UTF-8 text never holds.
BARRIER = b"\xff"
#: From this many positions on, a bucket is merged in steps of many positions.
MANY = 48
#: Pre-tokens that share a queue: enough to fill its buckets.
TOGETHER = 50_000


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from a file with a base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def two_views(values: np.ndarray) -> tuple[array, np.ndarray]:
    """The same memory as an array with fast single access and as a numpy array."""
    single = array("q", values.astype(np.int64).tobytes())
    return single, np.frombuffer(single, np.int64)


def changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it; the first always does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


class Neighbours:
    """Which tokens join with a neighbour on one side, from rows of (token, neighbour, joined token)."""

    def __init__(self, rows: np.ndarray):
        tokens, self.others, self.joined = rows[np.lexsort((rows[:, 1], rows[:, 0]))].T.copy()
        self.bounds = np.searchsorted(tokens, np.arange(tokens.max(initial=0) + 2)).tolist()

    def ranks(self, token: int, others: np.ndarray) -> np.ndarray:
        """Rank of the token joined with each of the others; -1 where they form none."""
        low, high = self.bounds[token:token + 2] if token + 1 < len(self.bounds) else (0, 0)
        if low == high:
            return np.full(len(others), -1)
        at = low + np.minimum(np.searchsorted(self.others[low:high], others), high - low - 1)
        return np.where(self.others[at] == others, self.joined[at], -1)


class ByteBPE:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.merged = {token: rank for token, rank in ranks.items() if len(token) > 1 and BARRIER not in token}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        splits = np.array([(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in self.merged.items()
                           for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]).reshape(-1, 3)
        self.behind, self.ahead = Neighbours(splits), Neighbours(splits[:, [1, 0, 2]])
        self.pair_ranks = np.full(1 << 16, -1)
        for token, rank in self.merged.items():
            if len(token) == 2:
                self.pair_ranks[token[0] << 8 | token[1]] = rank

    def __getstate__(self) -> tuple:
        return self.ranks, self.pattern

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def merge(self, pre_tokens: list[bytes]) -> list[list[int]]:
        """Ids of each pre-token."""
        rank_of, data = self.merged.get, BARRIER + b"".join(t + BARRIER for t in pre_tokens)
        codes = np.frombuffer(data, np.uint8).astype(np.int64)
        pairs = np.append(self.pair_ranks[codes[:-1] << 8 | codes[1:]], -1)
        owner = np.cumsum(codes == BARRIER[0])  # number of the pre-token at each position
        # By start of a part: its id, the rank of its pair, and the linked list of parts.  Each is
        # seen twice, for single steps and for steps of many positions.
        ids, all_ids = two_views(self.byte_ids[codes])
        waiting, all_waiting = two_views(pairs)
        after, all_after = two_views(np.arange(1, len(data) + 2))
        before, all_before = two_views(np.arange(-1, len(data)))
        buckets: dict[int, list[int]] = {}
        words: dict[int, int] = {}  # of the bitmap, by their number
        summary = 0  # which words have bits

        def put(ranks: np.ndarray, starts: np.ndarray) -> None:
            """Let positions wait for their ranks; those below 0 never merge."""
            nonlocal summary
            some = np.flatnonzero(ranks >= 0)
            order = some[np.argsort(ranks[some], kind="stable")]
            ranks, starts = ranks[order], starts[order].tolist()
            firsts = np.flatnonzero(changes(ranks))
            ends = [*firsts[1:].tolist(), len(starts)]
            for rank, a, b in zip(ranks[firsts].tolist(), firsts.tolist(), ends, strict=False):
                if rank in buckets:
                    buckets[rank] += starts[a:b]
                else:
                    buckets[rank] = starts[a:b]
                    high = rank >> WORD_BITS
                    words[high] = words.get(high, 0) | 1 << (rank & LOW_BITS)
                    summary |= 1 << high

        put(pairs, np.arange(len(pairs)))
        while summary:
            high = (summary & -summary).bit_length() - 1
            word = words[high]
            rank = high << WORD_BITS | (word & -word).bit_length() - 1
            words[high] = word = word & (word - 1)
            if not word:
                summary &= summary - 1
            bucket = buckets.pop(rank)
            bucket.sort()
            if len(bucket) >= MANY:
                start = np.array(bucket)
                start = start[all_waiting[start] == rank]
                first = changes(owner[start])
                if 2 * np.count_nonzero(first) >= max(MANY, len(start)):
                    # One merge in each pre-token at once; its other positions wait for their turn.
                    put(np.full(len(start) - np.count_nonzero(first), rank), start[~first])
                    start = start[first]
                    gone, left = all_after[start], all_before[start]
                    end = all_after[gone]
                    all_after[start], all_before[end] = end, start
                    all_ids[start], all_ids[gone], all_waiting[gone] = rank, -1, -1
                    changed = np.concatenate([start, left])
                    new = np.concatenate([self.behind.ranks(rank, all_ids[end]), self.ahead.ranks(rank, all_ids[left])])
                    all_waiting[changed] = new
                    put(new, changed)
                    continue
            lower = False
            for done, start in enumerate(bucket, 1):
                if waiting[start] != rank:
                    continue  # outdated by an earlier merge
                gone = after[start]
                after[start] = end = after[gone]
                before[end] = start
                ids[start], ids[gone], waiting[gone] = rank, -1, -1
                left = before[start]
                waiting[start] = right = rank_of(data[start:after[end]], -1)
                waiting[left] = new = rank_of(data[left:end], -1)
                if right >= 0 or new >= 0:
                    for i, new in ((start, right), (left, new)):
                        if new in buckets:
                            buckets[new].append(i)
                        elif new >= 0:
                            buckets[new] = [i]
                            high = new >> WORD_BITS
                            words[high] = words.get(high, 0) | 1 << (new & LOW_BITS)
                            summary |= 1 << high
                            lower = lower or new < rank
                if lower:  # that pair goes first, the rest of this bucket waits
                    if done < len(bucket):
                        put(np.full(len(bucket) - done, rank), np.array(bucket[done:]))
                    break

        parts = all_ids.copy()
        parts[codes == BARRIER[0]] = -2
        parts = parts[parts != -1]
        ends = np.flatnonzero(parts == -2).tolist()
        flat = parts.tolist()
        return [flat[a + 1:b] for a, b in zip(ends, ends[1:])]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text; strings that look like special tokens are ordinary text."""
        split = [[t.encode("utf-8", "replace") for t in self.split(x)] for x in texts]
        ids = {t: [self.ranks[t]] if t in self.ranks else None for t in chain.from_iterable(split)}
        new = [t for t, known in ids.items() if known is None]
        for i in range(0, len(new), TOGETHER):
            ids.update(zip(new[i:i + TOGETHER], self.merge(new[i:i + TOGETHER]), strict=True))
        return [ids[x[0]] if len(x) == 1 else [i for t in x for i in ids[t]] for x in split]

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Bytes behind each list of ids; null stays null."""
        table = pa.array([self.tokens.get(i) for i in range(max(self.tokens) + 1)], pa.binary())
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, table.take(ids.values), mask=ids.is_null()), b"")


def load_bpe(path: str) -> ByteBPE:
    with open(path, "rb") as f:
        return ByteBPE(read_ranks(f.read()))


def encode_column(bpe: ByteBPE, text: Column) -> Column:
    """Token ids of whole texts; none for a null or empty text."""
    cache = SparkSession.active().sparkContext.broadcast(WordCache(bpe.encode))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        packed = list(cache.value.ids(texts.to_pylist()))
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))

    return encode(text.cast("string"))


def decode_column(bpe: ByteBPE, ids: Column) -> Column:
    """Bytes of the texts behind token ids; null stays null."""
    shared = SparkSession.active().sparkContext.broadcast(bpe)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return shared.value.decode(ids)

    return decode(ids)


def encode_documents(documents: DataFrame, bpe: ByteBPE) -> DataFrame:
    """``doc_id`` and token ``ids`` of every document.

    Null and empty texts have no ids; repeated rows are encoded alike; other columns are ignored.
    """
    return documents.select("doc_id", encode_column(bpe, F.col("text")).alias("ids"))


def round_trip_job(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode all documents and decode them again, with digests of the ids and of the decoded bytes."""
    bpe = load_bpe(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), bpe)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(decode_column(bpe, F.col("ids")), 256).alias("decoded_sha256"))
