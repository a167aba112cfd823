"""Benchmark passages in training texts, found by latent semantic retrieval and confirmed word by word."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Passages that share a latent space; it keeps as many dimensions, so that it loses nothing of any of them.
BLOCK_PASSAGES = 256
#: Blocks compared in one pass over the texts; more passages take more passes, not more memory.
PASS_BLOCKS = 8
MIN_COSINE = 0.4
MIN_SIMILARITY = 0.8
#: From this similarity on a passage counts as copied; below, as a paraphrase that must also give the answer.
COPY_SIMILARITY = 0.95
ANSWER_WORDS = 5
MIN_ANSWER = 0.4
SMALLEST_WINDOW = 16


def split_words(text: bytes | None) -> list[str]:
    return (text or b"").decode("utf-8", "replace").lower().split()


def common_subsequence(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence of two word lists, a word of ``b`` at a time over all of ``a`` as bits."""
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    whole = (1 << len(a)) - 1
    row = whole
    for word in b:
        match = row & places.get(word, 0)
        row = (row + match | row - match) & whole
    return len(a) - row.bit_count()


def document_frequencies(docs: DataFrame, text: str, ids: dict[str, int]) -> tuple[np.ndarray, int]:
    """In how many texts each known word occurs, and the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = Counter(), 0
        for batch in batches:
            for body in batch.column(0):
                seen.update(ids.keys() & set(split_words(body.as_py())))
            rows += batch.num_rows
        words = [ids[word] for word in seen]
        yield pa.RecordBatch.from_arrays([pa.array([-1, *words], pa.int64()), pa.array([rows, *seen.values()], pa.int64())],
                                         names=["word", "texts"])

    counted = docs.select(F.col(text).cast("binary")).mapInArrow(count, "word long, texts long")
    found = dict(counted.groupBy("word").agg(F.sum("texts")).collect())
    return np.array([found.get(i, 0) for i in range(len(ids))], float), found.get(-1, 0)


def latent_basis(passages: DataFrame, ids: dict[str, int], weights: np.ndarray, rank: int, rounds: int = 3,
                 seed: int = 3) -> np.ndarray:
    """Right singular vectors of the passages' TF-IDF matrix, by randomised subspace iteration.

    Each round multiplies the matrix and its transpose with the current basis,
    partition by partition, and makes the sum orthogonal again.
    """
    basis = np.random.default_rng(seed).standard_normal((len(ids), rank))
    for _ in range(rounds):
        basis = np.linalg.qr(basis)[0]

        def multiply(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for body in batch.column(0):
                    words = np.array([ids[word] for word in split_words(body.as_py()) if word in ids], np.int64)
                    if len(words):
                        latent = weights[words] @ basis[words]
                        np.add.at(total, words, weights[words, None] * latent)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

        parts = passages.mapInArrow(multiply, "total binary").toLocalIterator()
        basis = sum(np.frombuffer(row["total"]).reshape(basis.shape) for row in parts)
    return np.linalg.qr(basis)[0]


def _windows(quarters: np.ndarray) -> np.ndarray:
    """Sums over windows of four neighbouring quarters, one starting at each."""
    total = quarters.copy()
    for k in (1, 2, 3):
        total[:-k] += quarters[k:]
    return total


def _quarters_by_size(shortest: np.ndarray, sizes: list[int]) -> Iterator[np.ndarray]:
    """Sums over the quarters of windows of each size, sizes ascending, from those of the smallest window."""
    size, sums = SMALLEST_WINDOW, shortest
    for wanted in sizes:
        while size < wanted:
            if len(sums) % 2:
                sums = np.concatenate([sums, np.zeros_like(sums[:1])])
            size, sums = 2 * size, sums[::2] + sums[1::2]
        yield sums


class PassageBlock:
    """Benchmark passages in a latent space of their own, to compare windows of texts with."""

    def __init__(self, passages: list[list[str]], ids: dict[str, int], weights: np.ndarray, outside: float, basis: np.ndarray) -> None:
        # One more row stands for all words that no passage has; they only lengthen a window's vector.
        self.squares = np.append(weights, outside) ** 2
        self.rows = np.vstack([weights[:, None] * basis, np.zeros(basis.shape[1])]).astype(np.float32)
        self.ids = ids
        vectors = np.array([self.rows[[ids[word] for word in words]].sum(axis=0) for words in passages])
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        sizes = np.array([max(SMALLEST_WINDOW, 1 << (len(words) - 1).bit_length()) for words in passages])
        self.by_size = [(int(size), np.flatnonzero(sizes == size), vectors[sizes == size].T) for size in np.unique(sizes)]

    def candidates(self, words: list[str]) -> set[tuple[int, int, int]]:
        """(passage, first word, end word) of windows whose cosine with the passage is high enough.

        Windows are as long as the passage or up to twice that, four to a length.
        """
        unknown, get, quarter = len(self.ids), self.ids.get, SMALLEST_WINDOW // 4
        known = np.full(-(-len(words) // quarter) * quarter, unknown, np.int64)
        known[:len(words)] = [get(word, unknown) for word in words]
        squares = self.squares[known]
        squares[len(words):] = 0
        inside = np.where(known < unknown, squares, 0)
        known = known.reshape(-1, quarter)
        sizes, worth, needed = [size for size, *_ in self.by_size], [], np.zeros(len(known), bool)
        for (size, members, vectors), *sums in zip(
                self.by_size, *(_quarters_by_size(values.reshape(-1, quarter).sum(axis=1), sizes) for values in (squares, inside)), strict=True):
            length, within = map(_windows, sums)
            # A cosine is at most the share of the window's vector that lies in known words.
            windows = np.flatnonzero(within >= MIN_COSINE ** 2 * length)
            worth.append((size, members, vectors, windows, length[windows]))
            step = size // SMALLEST_WINDOW
            reached = (windows[:, None] * step + np.arange(4 * step)).ravel()
            needed[reached[reached < len(needed)]] = True
        latent = np.zeros((len(known), self.rows.shape[1]), np.float32)
        latent[needed] = sum(self.rows[column] for column in known[needed].T)
        found = set()
        for (size, members, vectors, windows, length), sums in zip(worth, _quarters_by_size(latent, sizes), strict=True):
            if not len(windows):
                continue
            cosines = _windows(sums)[windows] @ vectors / np.sqrt(np.maximum(length, 1e-9))[:, None]
            for window, item in zip(*np.nonzero(cosines >= MIN_COSINE), strict=True):
                start = int(windows[window]) * size // 4
                found.add((int(members[item]), start, min(start + size, len(words))))
        return found


class LeakFinder:
    """Compares windows of texts with the passages of several blocks."""

    def __init__(self, blocks: list[tuple]) -> None:
        self.items = [(name, split_words(text)) for items, *_ in blocks for name, text in items]
        self.blocks, first = [], 0
        for items, *space in blocks:
            self.blocks.append((first, PassageBlock([words for _, words in self.items[first:first + len(items)]], *space)))
            first += len(items)

    def candidates(self, words: list[str]) -> set[tuple[int, int, int]]:
        return {(first + item, *window) for first, block in self.blocks for item, *window in block.candidates(words)}

    def find(self, text: bytes | None) -> list[tuple[object, float, bool, int, int]]:
        """(item, similarity, answer found, first word, end word) for each benchmark passage in the text, at its best place."""
        words = split_words(text)
        best: dict[int, tuple[float, bool, int, int]] = {}
        for item, first, end in sorted(self.candidates(words)) if words else ():
            wanted = self.items[item][1]
            first, end = max(0, first - len(wanted) // 2), min(len(words), end + len(wanted) // 2)
            near = words[first:end]
            similarity = common_subsequence(wanted, near) / len(wanted)
            answer = wanted[-ANSWER_WORDS:]
            answered = common_subsequence(answer, near) >= MIN_ANSWER * len(answer)
            leaked = similarity >= COPY_SIMILARITY or (similarity >= MIN_SIMILARITY and answered)
            if leaked and similarity > best.get(item, (0,))[0]:
                best[item] = similarity, answered, first, end
        return [(self.items[item][0], *place) for item, place in sorted(best.items())]


def leak_finders(docs: DataFrame, benchmark: DataFrame, text: str, item: str, item_text: str) -> Iterator[Broadcast]:
    """The benchmark's blocks, broadcast in groups of at most ``PASS_BLOCKS``.

    Words weigh by their rarity in ``docs``. Words outside a block weigh as its
    own do on average, so that a window's cosine doesn't depend on the corpus's size.
    """
    passages = benchmark.select(F.col(item).alias("item"), F.col(item_text).cast("binary").alias("body")).where(
        F.length(F.trim(F.coalesce(F.col(item_text), F.lit("")))) > 0)
    # The benchmark is a test set: its passages are few beside the texts and are compared with all of them.
    items = [(row["item"], bytes(row["body"])) for row in passages.orderBy("item", "body").toLocalIterator()]
    items = [one for one in items if split_words(one[1])]
    if not items:
        return
    vocabulary = sorted({word for _, body in items for word in split_words(body)})
    places = {word: i for i, word in enumerate(vocabulary)}
    texts, total = document_frequencies(docs, text, places)
    weights = np.log((total + 1) / (texts + 1)) + 0.1
    spark, blocks = docs.sparkSession, []
    for some in batched(items, BLOCK_PASSAGES):
        own = sorted({word for _, body in some for word in split_words(body)})
        ids, own_weights = {word: i for i, word in enumerate(own)}, weights[[places[word] for word in own]]
        bodies = spark.createDataFrame([(body,) for _, body in some], "body binary")
        basis = latent_basis(bodies, ids, own_weights, min(len(some), len(own)))
        blocks.append((some, ids, own_weights, float(np.sqrt((own_weights**2).mean())), basis.astype(np.float32)))
        if len(blocks) == PASS_BLOCKS:
            yield spark.sparkContext.broadcast(blocks)
            blocks = []
    if blocks:
        yield spark.sparkContext.broadcast(blocks)


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                         item_text: str = "text") -> DataFrame:
    """Benchmark passages in every whole text: ``key``, ``item``, similarity, answered, first_word and end_word.

    Words are weighted by their rarity in ``docs``; a randomised SVD of the
    weighted vectors of each block of passages gives a latent space; windows of
    each text near a passage there are compared with it word by word. A passage
    leaks if the text has at least 95 % of its words in order, or 80 % and its
    answer (the passage's last words). One row for each text and passage. Null
    and blank texts and passages match nothing; repeated rows are reported
    each; an empty benchmark finds nothing; other columns are ignored.
    """
    key_kind, item_kind = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    schema = f"`{key}` {key_kind}, `{item}` {item_kind}, similarity double, answered boolean, first_word long, end_word long"
    item_type = to_arrow_type(benchmark.schema[item].dataType)
    found = docs.sparkSession.createDataFrame([], schema)

    def search(blocks: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = LeakFinder(blocks.value)
            for batch in batches:
                rows = [(i, *match) for i, body in enumerate(batch.column(1)) for match in finder.find(body.as_py())]
                at, *columns = zip(*rows, strict=True) if rows else [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())),
                     *map(pa.array, columns, (item_type, pa.float64(), pa.bool_(), pa.int64(), pa.int64()))],
                    names=[key, item, "similarity", "answered", "first_word", "end_word"])
        return run

    for number, blocks in enumerate(leak_finders(docs, benchmark, text, item, item_text)):
        some = docs.select(key, F.col(text).cast("binary")).mapInArrow(search(blocks), schema)
        found = found.unionAll(some) if number else some
    return found


def without_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                            item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, dropped in the pass that finds them.

    Each row is judged by its own text, so null and repeated keys make no difference.
    """
    def search(blocks: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = LeakFinder(blocks.value)
            for batch in batches:
                bodies = batch.column(batch.schema.get_field_index(text)).cast(pa.binary())
                yield batch.filter(pa.array([not finder.find(body.as_py()) for body in bodies], pa.bool_()))
        return run

    kept = docs
    for blocks in leak_finders(docs, benchmark, text, item, item_text):
        kept = kept.mapInArrow(search(blocks), docs.schema)
    return kept
