"""Scoring of documents by masked pseudo-likelihood.

A small network predicts each word from the words on both sides of it.  The sum of
these conditional log-probabilities over a text scores it: fluent text is
predictable from both sides, junk is not.

Every word that the corpus holds at least ``LEAST_COUNT`` times is predicted as
itself, up to ``MOST_WORDS`` of them, so the vocabulary grows with the corpus.  Rarer words are predicted by
length, and the words of one length share its probability equally.  The network
takes yes-or-no decisions down a Huffman tree of all words, about as many as a word
has bits of information, so a word costs little however large the vocabulary is.

Training goes over all words of all documents, by default in one round.  With more rounds the words of
each text are dealt into masks, and each round predicts those of the next mask.  Every partition trains a copy
of the network, and the changes are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.session import run_folder
from martlens.sources.tables import read_table, stored

LEAST_COUNT = 5
#: The driver and every task hold the vocabulary, so it stops growing at so many words; only the most frequent count then.
MOST_WORDS = 400_000
BY_LENGTH = 19
WINDOW = 2
OFFSETS = tuple(o for o in range(-WINDOW, WINDOW + 1) if o)
#: Numbers per word and per decision; the last one of a decision is its bias.
WIDTH = 16
STEP = 2048
#: Rows of the weights that are averaged together.
BLOCK = 1024


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-case words of all texts in one array, and the word count of each text."""
    split = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    words, owners = pc.list_flatten(split), pc.list_parent_indices(split)
    filled = pc.not_equal(words, "")
    return words.filter(filled), np.bincount(owners.filter(filled).to_numpy(), minlength=len(texts))


def huffman_tree(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each leaf and decision but the root: twice its parent decision, plus 1 on the yes side.

    Then the depth of each leaf, and the count below each leaf and decision.
    Decisions are numbered upwards from the deepest, the root comes last.
    """
    n = len(counts)
    order = np.argsort(counts, kind="stable")
    leaves, weights = [*counts[order].tolist(), np.inf], []
    parents, names = np.zeros(2 * n - 1, np.int32), order.tolist()
    leaf = inner = 0
    for k in range(n - 1):
        weight = 0
        for side in (0, 1):
            if inner == k or leaves[leaf] <= weights[inner]:
                parents[names[leaf]] = 2 * k + side
                weight += leaves[leaf]
                leaf += 1
            else:
                parents[n + inner] = 2 * k + side
                weight += weights[inner]
                inner += 1
        weights.append(weight)
    depths, at = np.zeros(n, np.uint8), np.arange(n)
    while len(below := np.flatnonzero(at < 2 * n - 2)):
        depths[below] += 1
        at[below] = n + (parents[at[below]] >> 1)
    return parents, depths, np.concatenate([counts, np.array(weights)])


@dataclass
class WindowNetwork:
    """The vocabulary, its tree, and the weights.

    Leaves of the tree are the ``words``, then the lengths of rarer words; ``shares`` has the
    logarithm of each length's number of words.  Rows of the weights are the vectors of all
    leaves and of the place beside a text, then those of the decisions, then a matrix per offset.
    """

    words: pa.Array
    shares: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    weights: np.ndarray

    @property
    def classes(self) -> dict[str, int]:
        """The words that are predicted as themselves, with their leaves."""
        return {w: i for i, w in enumerate(self.words.to_pylist())}

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Views of the weights: word vectors, decisions, and the matrices of the offsets, one below the other."""
        n = len(self.depths)
        return self.weights[:n + 1], self.weights[n + 1:2 * n], self.weights[2 * n:]

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leaves of all texts in one array, set apart by outside places; where words stand in it; word counts."""
        words, sizes = split_words(texts)
        lengths = np.minimum(pc.utf8_length(words).to_numpy(), BY_LENGTH) - 1
        found = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy()
        places = np.arange(len(words)) + WINDOW * np.repeat(np.arange(1, len(texts) + 1), sizes)
        flat = np.full(len(words) + WINDOW * (len(texts) + 1), len(self.depths), np.int32)
        flat[places] = np.where(found < 0, len(self.words) + lengths, found)
        return flat, places, sizes

    def look_around(self, flat: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leaves beside the given places, their vectors in one row per place, and hidden values; the last of these is always 1."""
        vectors, _, turns = self.parts()
        beside = flat[np.add.outer(at, OFFSETS)].ravel()
        seen = vectors.take(beside, axis=0).reshape(len(at), -1)
        hidden = np.tanh(seen @ turns)
        hidden[:, -1] = 1
        return beside, seen, hidden

    def deepest_first(self, flat: np.ndarray, at: np.ndarray) -> np.ndarray:
        return at[np.argsort(255 - self.depths[flat[at]], kind="stable")]

    def climb(self, leaves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Decisions and their sides from the leaves, deepest first, up to the root; leaves at the root drop off the end."""
        n, at = len(self.depths), leaves
        ended = np.cumsum(np.bincount(self.depths[leaves]))
        for level in range(len(ended) - 1):
            step = self.parents[at[:len(leaves) - ended[level]]]
            yield step >> 1, step & 1
            at = n + (step >> 1)

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word count and summed log-probability of each text."""
        flat, places, sizes = self.read(texts)
        decisions, logs = self.parts()[1], np.zeros(len(flat))
        for i in range(0, len(places), STEP):
            at = self.deepest_first(flat, places[i:i + STEP])
            hidden, found = self.look_around(flat, at)[-1], np.zeros(len(at), np.float32)
            for nodes, sides in self.climb(flat[at]):
                against = np.einsum("ij,ij->i", decisions.take(nodes, axis=0), hidden[:len(nodes)]) * (1 - 2 * sides).astype(np.float32)
                found[:len(nodes)] -= np.log(1 + np.exp(np.minimum(against, 80)))
            logs[at] = found
        rare = flat[places] - len(self.words)
        logs = logs[places] - np.where(rare < 0, 0, self.shares[np.maximum(rare, 0)])
        sums = np.bincount(np.repeat(np.arange(len(texts)), sizes), weights=logs, minlength=len(texts))
        return sizes, sums.astype(float)  # without any word, bincount counts in integers

    def count(self, leaves: np.ndarray) -> np.ndarray:
        """How many of these leaves are each leaf, and lie below each decision."""
        n = len(self.depths)
        numbers = np.bincount(leaves, minlength=2 * n - 1)
        used = self.deepest_first(np.arange(n), np.flatnonzero(numbers[:n]))
        for nodes, _ in self.climb(used):
            np.add.at(numbers, n + nodes, numbers[used[:len(nodes)]])
        return numbers

    def train(self, texts: pa.Array, rng: np.random.Generator, mask: int, masks: int, rate: float) -> int:
        """Predict the words of one of the masks that every text is dealt into; gives their number."""
        flat, places, sizes = self.read(texts)
        in_text = np.arange(len(places)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        places = rng.permutation(places[in_text % masks == mask])
        vectors, decisions, turns = self.parts()
        n, size = len(self.depths), min(STEP, max(64, len(places) // 64))
        # What many words of a batch share moves by their mean, what one word has for itself by its own error.
        rates = (rate / np.maximum(1, self.count(flat[places]) * (size / max(1, len(places))))).astype(np.float32)
        rates_in, rates_out = np.append(rates[:n], np.float32(rate / size)), rates[n:]
        for i in range(0, len(places), size):
            at = self.deepest_first(flat, places[i:i + size])
            beside, around, hidden = self.look_around(flat, at)
            back = np.zeros_like(hidden)
            for nodes, sides in self.climb(flat[at]):
                rows, seen = decisions.take(nodes, axis=0), hidden[:len(nodes)]
                error = 1 / (1 + np.exp(np.minimum(-np.einsum("ij,ij->i", rows, seen), 80))) - sides.astype(np.float32)
                back[:len(nodes)] += error[:, None] * rows
                add_rows(decisions, nodes, seen * (-error * rates_out[nodes])[:, None])
            back *= 1 - hidden * hidden
            change = (back @ turns.T).reshape(-1, WIDTH)
            turns -= around.T @ back * np.float32(rate / len(at))
            add_rows(vectors, beside, change * -rates_in[beside][:, None])
        return len(places)


def add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add to rows of a table, some of them repeatedly."""
    pairs = WIDTH // 2  # two numbers are added as one complex number, which takes half the places
    cells = np.add.outer(rows.astype(np.int64) * pairs, np.arange(pairs))
    np.add.at(table.reshape(-1).view(np.complex64), cells.ravel(), values.reshape(-1).view(np.complex64))


def count_words(documents: DataFrame) -> DataFrame:
    """Exact counts ``n`` of each ``word`` in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = split_words(batch["text"])[0].value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    counts = documents.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def new_network(documents: DataFrame) -> WindowNetwork:
    """A network that knows how frequent words are, but not yet what stands beside them."""
    known = stored(count_words(documents), run_folder(documents.sparkSession, "words"))
    # How many words are so frequent: as many numbers as there are different counts.
    ranks = known.where(F.col("n") >= LEAST_COUNT).groupBy("n").agg(F.count("*").alias("words")).toArrow().sort_by([("n", "descending")])
    fits = ranks.filter(pc.less_equal(pc.cumulative_sum(ranks["words"]), MOST_WORDS))["n"]
    own = F.col("n") >= (fits[-1].as_py() if len(fits) else LEAST_COUNT)
    counts = known.groupBy(F.when(own, F.col("word")).alias("word"),
                                            F.when(~own, F.least(F.length("word"), F.lit(BY_LENGTH))).alias("length"))
    found = counts.agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    frequent, rare = found.filter(pc.is_valid(found["word"])), found.filter(pc.is_valid(found["length"]))
    # A length's words include one that the corpus does not have.
    totals, words = np.ones((2, BY_LENGTH), np.int64)
    totals[rare["length"].to_numpy() - 1] += rare["n"].to_numpy()
    words[rare["length"].to_numpy() - 1] += rare["words"].to_numpy()
    parents, depths, below = huffman_tree(np.concatenate([frequent["n"].to_numpy(), totals]))
    n, rng = len(depths), np.random.default_rng(11)
    weights = np.zeros((2 * n + len(OFFSETS) * WIDTH, WIDTH), np.float32)
    weights[:n + 1] = rng.normal(0, 0.5, (n + 1, WIDTH))
    weights[2 * n:] = rng.normal(0, WIDTH ** -0.5, (len(OFFSETS) * WIDTH, WIDTH))
    sides = np.zeros(2 * n - 2)
    sides[parents[:-1]] = below[:-1]
    weights[n + 1:2 * n, -1] = np.log(sides[1::2] / sides[::2])
    return WindowNetwork(frequent["word"].combine_chunks(), np.log(words), parents, depths, weights)


def average_changes(pieces: pa.Table) -> pa.Table:
    """Mean change of each row of one block, over the copies that changed it, by the words they saw."""
    total, seen = np.zeros((BLOCK, WIDTH)), np.zeros((BLOCK, 1))
    for piece in pieces.to_pylist():
        rows = np.frombuffer(piece["rows"], np.int16)
        total[rows] += np.frombuffer(piece["changes"], np.float16).reshape(-1, WIDTH) * float(piece["seen"])
        seen[rows] += piece["seen"]
    rows = np.flatnonzero(seen)
    return pa.table({"block": pieces["block"][:1], "rows": [rows.astype(np.int16).tobytes()],
                     "changes": [(total[rows] / seen[rows]).astype(np.float16).tobytes()], "seen": pieces["seen"][:1]}, CHANGES)


CHANGES = pa.schema([("block", pa.int32()), ("rows", pa.binary()), ("changes", pa.binary()), ("seen", pa.int64())])


def train_network(documents: DataFrame, rounds: int = 1, share: float = 1.0, rate: float = 0.5) -> WindowNetwork:
    """Train on all documents; each round predicts the next ``share`` of every text's words.

    As many rounds as there are such shares predict every word once.
    """
    network, masks = new_network(documents), round(1 / share)
    for turn in range(rounds):
        shared = documents.sparkSession.sparkContext.broadcast(network)

        def fit(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            start, seen, rng = shared.value, 0, np.random.default_rng(turn)
            own = replace(start, weights=start.weights.copy())
            for batch in batches:
                seen += own.train(batch["text"], rng, turn % masks, masks, rate / (1 + turn))
            for block in range(0, len(own.weights) if seen else 0, BLOCK):
                changes = own.weights[block:block + BLOCK] - start.weights[block:block + BLOCK]
                rows = np.flatnonzero(changes.any(axis=1))
                if len(rows):
                    yield pa.RecordBatch.from_arrays([pa.array([block // BLOCK], pa.int32()), pa.array([rows.astype(np.int16).tobytes()]),
                                                      pa.array([changes[rows].astype(np.float16).tobytes()]), pa.array([seen])], schema=CHANGES)

        schema = "block int, rows binary, changes binary, seen long"
        copies = documents.select(F.col("text").cast("string")).mapInArrow(fit, schema)
        network = replace(network, weights=network.weights.copy())
        for mean in copies.groupBy("block").applyInArrow(average_changes, schema).toArrow().to_pylist():
            rows = np.frombuffer(mean["rows"], np.int16).astype(np.int64) + mean["block"] * BLOCK
            network.weights[rows] += np.frombuffer(mean["changes"], np.float16).reshape(-1, WIDTH)
        shared.destroy()  # each executor holds a copy on its disk
    return network


def score_documents(documents: DataFrame, network: WindowNetwork) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (summed over all words) and ``per_word`` of every document.

    Null and empty texts have no words, a sum of 0 and no ``per_word``.  Repeated rows
    score alike; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums = shared.value.score(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(sums)],
                                             ["doc_id", "n_words", "log_likelihood"])

    scored = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, n_words long, log_likelihood double")
    return scored.withColumn("per_word", F.try_divide("log_likelihood", "n_words"))


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on all documents and score all of them."""
    documents = read_table(spark, tables_dir, "documents")
    return score_documents(documents, train_network(documents))
