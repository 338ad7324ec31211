"""Fill-in-the-middle examples: texts cut in three, with the middle part moved to the end.

Cuts fall between units: runs of ASCII letters, or single other characters.  Work is
done on UTF-8 bytes, in which almost every character takes one byte.  Only the
exceptions are recorded: where the multibyte characters stand and how many bytes
they have in excess.  A binary search in that list turns a byte position into a
character position or back; stretches of ASCII need nothing but a subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts so many are cut, and of 100 cut ones so many start with their suffix.
CUT_SHARE, SUFFIX_FIRST_SHARE = 90, 20

_LETTER = np.zeros(256, bool)
_LETTER[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True


class CharacterIndex:
    """Character positions in a UTF-8 text, from its multibyte characters alone."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)  # first bytes of multibyte characters
        lead = data[self.at]
        #: Bytes in excess of one a character, up to and including each exception.
        self.excess = np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))
        #: The exceptions' positions counted in characters.
        self.char_at = self.at - self.excess + np.diff(self.excess, prepend=0)

    def to_chars(self, byte: np.ndarray) -> np.ndarray:
        """Characters before each byte position, which must be a character's first byte or the end."""
        return self._shift(byte, self.at, -1)

    def to_bytes(self, char: np.ndarray) -> np.ndarray:
        """Bytes before each character position."""
        return self._shift(char, self.char_at, 1)

    def _shift(self, position: np.ndarray, exceptions: np.ndarray, sign: int) -> np.ndarray:
        position = np.asarray(position, np.int64)
        before = np.searchsorted(exceptions, position)
        return position + sign * np.concatenate([[0], self.excess])[before]


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Byte positions at which a unit starts."""
    letter = _LETTER[data]
    inside = (data & 0xC0) == 0x80  # bytes after a character's first one
    inside[1:] |= letter[1:] & letter[:-1]
    return np.flatnonzero(~inside)


def cut_points(data: np.ndarray, first: int, second: int) -> tuple[int, np.ndarray]:
    """The number of units, and the byte positions of both cuts, which the two numbers choose among all."""
    ends = np.append(unit_starts(data), len(data))
    return len(ends) - 1, ends[sorted((first % len(ends), second % len(ends)))]


def cut_texts(documents: DataFrame, seed: int = 1) -> DataFrame:
    """Turn each document into an example: ``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars``, ``example``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``: the text as it is, with null lengths.  Empty texts, texts that hold a
    mark and one in ten others stay plain.  ``doc_id`` and the seed alone decide, so
    repeated rows give the same example each time.  Null texts and null ids count as
    empty ones; other columns are ignored.  A text of any length is cut as a whole.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (numbers[2] % 100 >= CUT_SHARE), "plain")
            .when(numbers[3] % 100 < SUFFIX_FIRST_SHARE, "spm").otherwise("psm"))
    ready = documents.select(F.col("doc_id").cast("long"), text.alias("text"), form.alias("form"), numbers[0].alias("first"),
                             numbers[1].alias("second"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
        for batch in batches:
            units, lengths, examples = [], [], []
            forms = batch["form"].to_pylist()
            for text, form, first, second in zip(batch["text"].cast(pa.binary()), forms, batch["first"].to_pylist(),
                                                 batch["second"].to_pylist(), strict=True):
                raw = text.as_buffer()
                data = np.frombuffer(raw, np.uint8)
                n, (a, b) = cut_points(data, first, second)
                units.append(n)
                if form == "plain":
                    lengths.append((None, None))
                    examples.append(raw.to_pybytes())
                    continue
                chars = CharacterIndex(data[:b]).to_chars([a, b])
                lengths.append((int(chars[0]), int(chars[1] - chars[0])))
                whole = raw.to_pybytes()
                prefix, middle, suffix = whole[:a], whole[a:b], whole[b:]
                parts = (p, prefix, s, suffix, m, middle) if form == "psm" else (s, suffix, p, prefix, m, middle)
                examples.append(b"".join(parts))
            prefixes, middles = zip(*lengths, strict=True) if lengths else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(units, pa.int64()), batch["form"], pa.array(prefixes, pa.int64()),
                 pa.array(middles, pa.int64()), pa.array(examples, pa.binary()).cast(pa.string())],
                ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "example"])

    return ready.mapInArrow(cut, "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, example string")


def restore(example: Column, form: Column) -> Column:
    """The text from which an example was made."""
    after = lambda mark: F.substr(example, F.locate(mark, example) + F.lit(len(mark)))
    until = lambda text, mark: F.substring_index(text, mark, 1)
    psm = F.concat(until(after(PREFIX), SUFFIX), after(MIDDLE), until(after(SUFFIX), MIDDLE))
    spm = F.concat(until(after(PREFIX), MIDDLE), after(MIDDLE), until(after(SUFFIX), PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(example)


def cut_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make examples of all documents; digests of each example and of the text restored from it."""
    examples = cut_texts(read_table(spark, tables_dir, "documents"))
    return examples.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                           F.sha2("example", 256).alias("output_sha256"),
                           F.sha2(restore(F.col("example"), F.col("form")), 256).alias("restored_sha256"))
