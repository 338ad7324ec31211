"""Packing of tokenised documents into fixed-length training sequences.

Documents are cut into pieces no longer than a sequence.  Pieces are dealt at
random into groups of bounded size, and each group is packed by itself with
first-fit decreasing: longest piece first, into the first sequence with room.  A
tournament tree over the sequences' free room finds that one in logarithmic time.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlens.llm.byte_bpe import PATTERN
from martlens.sources.tables import read_table

END_OF_TEXT = 0
#: Pieces per group, at most about so many: enough for tight packing, few enough for one task's memory.
GROUP_PIECES = 16384
#: White space of this length is more than the fast encoder can take.
LONG_SPACE = 50_000


class DocumentTokenizer:
    """Byte-level BPE from a tokenizer's JSON file.

    The ids are those of the tokenizers library.  A faster encoder gives the same ones,
    except for texts with very long white space, which it cannot read.  Only these
    load the library's own tokenizer, which takes much memory.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.content = f.read()
        self.fast = fast_encoder(os.path.basename(path), json.loads(self.content))

    def exact(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def ids(self, text: str) -> np.ndarray:
        if len(text) >= LONG_SPACE and re.search(rf"(?<!\s)\s{{{LONG_SPACE}}}", text):
            return np.array(self.exact().encode(text, add_special_tokens=False).ids)
        return self.fast.encode_to_numpy(text, disallowed_special=())


def fast_encoder(name: str, content: dict) -> tiktoken.Encoding:
    """The same vocabulary for the fast encoder.

    The file writes bytes as characters: printable ones as themselves, the rest as
    the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of.update({chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))})
    special = {t["content"] for t in content.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def first_fit_decreasing(lengths: list[int], room: int) -> tuple[list[int], list[int]]:
    """Sequence and offset of each piece; lengths must be between 1 and ``room`` and sorted downwards."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    tree = [room] * (2 * leaves)  # node i has the most room among its leaves
    sequences, offsets = [], []
    for length in lengths:
        i = 1
        while i < leaves:
            i *= 2
            if tree[i] < length:
                i += 1
        sequences.append(i - leaves)
        offsets.append(room - tree[i])
        tree[i] -= length
        while i > 1:
            i //= 2
            most = max(tree[2 * i], tree[2 * i + 1])
            if tree[i] == most:
                break
            tree[i] = most
    return sequences, offsets


def tokenize_pieces(documents: DataFrame, tokenizer: DocumentTokenizer, room: int, with_ids: bool) -> DataFrame:
    """Pieces of every document: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and perhaps ``ids``."""
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.append(tokenizer.ids(text or ""), END_OF_TEXT).astype("<u4")
                for start in range(0, len(ids), room):
                    piece = ids[start:start + room].tobytes()
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids), piece)[:5 + with_ids])
            names = [field.split()[0] for field in schema.split(", ")]
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64())
                                              for n, c in zip(names, columns, strict=True)], names)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def place_pieces(group: pa.Table, room: int) -> pa.Table:
    """Sequence and offset of each piece of a group; the pieces' ids stay where they are in memory."""
    keys = group.select(["length", "doc_id", "start"])
    order = pc.sort_indices(keys, sort_keys=[("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]).to_numpy()
    placed = np.empty((2, len(order)), np.int64)
    placed[:, order] = first_fit_decreasing(group["length"].to_numpy()[order].tolist(), room)
    first = group["bundle"][0].as_py() << 32
    return (group.drop_columns("bundle").append_column("sequence_id", pa.array(first + placed[0]))
            .append_column("offset", pa.array(placed[1])))


def pack_documents(documents: DataFrame, tokenizer: DocumentTokenizer, room: int = 1024, with_ids: bool = True) -> DataFrame:
    """Place every token of every document in a sequence of at most ``room`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and with ``with_ids`` the token ``ids`` as little-endian unsigned
    32-bit numbers.  Each document ends with token 0, which is all that null and
    empty texts have.  Repeated rows are packed once each; other columns are ignored.
    Texts of any length are packed whole.
    """
    # A token has at least one byte, so there are no more pieces than this.
    size = documents.agg(F.count("*") + F.coalesce(F.sum(F.octet_length(F.col("text").cast("string"))), F.lit(0)) / room).first()[0]
    groups = 1 + int(size) // GROUP_PIECES
    pieces = tokenize_pieces(documents, tokenizer, room, with_ids)
    dealt = pieces.withColumn("bundle", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))

    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes) + ", sequence_id long, offset long"
    return dealt.groupBy("bundle").applyInArrow(lambda group: place_pieces(group, room), schema)


def pack_documents_job(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place all documents in sequences of at most 1024 tokens."""
    tokenizer = DocumentTokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer, with_ids=False)
