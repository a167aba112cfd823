"""Log probabilities of texts under a two-word model with deleted interpolation."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerguard.sources.sinks import materialize

#: Tokens that are numbered together, and text bytes for each bucket of counts.
CHUNK_TOKENS = 2_000_000
BUCKET_BYTES = 16_000_000
END = np.uint64(0x9E3779B97F4A7C15)
HELD_OUT, TUNING = 0, 1
FOLDS = 10
CODEC = "zstd"


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes together, then all second ones, and so on."""
    planes = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()
    head = np.array([len(numbers), numbers.itemsize], np.int64).tobytes()
    return head + (pa.compress(planes, CODEC, asbytes=True) if planes else b"")


def unpack(packed: bytes) -> np.ndarray:
    length, width = np.frombuffer(packed[:16], np.int64).tolist()
    if not length:
        return np.empty(0, f"<u{width}")
    planes = np.frombuffer(pa.decompress(packed[16:], length * width, CODEC, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, length).T).view(f"<u{width}").reshape(length)


def rises(numbers: np.ndarray) -> np.ndarray:
    """Differences of sorted numbers, which pack better."""
    return np.diff(numbers, prepend=numbers.dtype.type(0))


def bigram_keys(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    mixed = (contexts * np.uint64(0xC2B2AE3D27D4EB4F)) ^ tokens
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x165667B19E3779F9)
    return mixed ^ mixed >> np.uint64(32)


def _chunks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Runs of whole texts: their distinct words' hashes in order, and each token's place among them."""
    kind = docs.schema[key].dataType
    schema = f"chunk long, names array<{kind.simpleString()}>, folds array<int>, sizes array<long>, words binary, tokens binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, texts, arrow = 0, [], None

        def chunk() -> pa.RecordBatch:
            names, folds, tokens = zip(*texts, strict=True)
            words, word = np.unique(np.concatenate(tokens), return_inverse=True)
            return pa.RecordBatch.from_pylist([{
                "chunk": number, "names": names, "folds": folds, "sizes": list(map(len, tokens)), "words": pack(rises(words)),
                "tokens": pack(word.astype(np.uint32))}], schema=arrow)

        for batch in batches:
            arrow = arrow or pa.schema([
                ("chunk", pa.int64()), ("names", pa.list_(batch.schema.types[0])), ("folds", pa.list_(pa.int32())),
                ("sizes", pa.list_(pa.int64())), ("words", pa.binary()), ("tokens", pa.binary())])
            for name, fold, body in zip(*batch.columns, strict=True):
                words = (body.as_py() or b"").lower().split()
                hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
                texts.append((name.as_py(), fold.as_py(), np.append(hashes, END)))
                held += len(hashes) + 1
                if held >= CHUNK_TOKENS:
                    yield chunk()
                    number, held, texts = number + 1, 0, []
        if texts:
            yield chunk()

    fold = (F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % FOLDS).cast("int")
    return docs.select(key, fold, F.col(text).cast("binary")).mapInArrow(run, schema)


class Chunk:
    """A chunk's tokens: places of each token, the one before it and their pair among the sorted words and pairs."""

    def __init__(self, row: dict) -> None:
        self.sizes = np.array(row["sizes"])
        self.first = self.sizes.cumsum() - self.sizes
        self.fold = np.repeat(row["folds"], self.sizes)
        self.words = unpack(row["words"]).cumsum(dtype=np.uint64)
        self.word = unpack(row["tokens"])
        self.context = np.roll(self.word, 1)
        self.context[self.first] = np.searchsorted(self.words, END)
        self.pairs, self.pair = np.unique(bigram_keys(self.words[self.context], self.words[self.word]), return_inverse=True)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _chunk_counts(chunks: DataFrame, buckets: int) -> DataFrame:
    """Counts of every chunk's distinct words (order 1) and pairs (order 2), cut into ``buckets`` ranges of hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk, counts = Chunk(row), []
            for order, keys, place in ((1, chunk.words, chunk.word), (2, chunk.pairs, chunk.pair)):
                rest, tuning = (np.bincount(place[own], minlength=len(keys)).astype(np.uint32)
                                for own in (chunk.fold > TUNING, chunk.fold == TUNING))
                bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                starts = np.flatnonzero(np.diff(bucket, prepend=-1))
                counts += [(order, int(bucket[a]), row["chunk"], pack(rises(keys[a:b])), pack(rest[a:b]), pack(tuning[a:b]))
                           for a, b in pairwise([*starts.tolist(), len(keys)])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*counts, strict=True), (
                    pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()), strict=True)],
                names=["order", "bucket", "chunk", "keys", "rest", "tuning"])

    return chunks.mapInArrow(run, "order int, bucket long, chunk long, keys binary, rest binary, tuning binary")


def _add_up(bucket: pd.DataFrame) -> pd.DataFrame:
    """Corpus-wide counts of one bucket's keys, handed back to every chunk in its own order."""
    keys = [unpack(packed).cumsum(dtype=np.uint64) for packed in bucket["keys"]]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = [np.bincount(place, np.concatenate([unpack(packed) for packed in bucket[name]]), len(distinct)).astype(np.uint64)
              for name in ("rest", "tuning")]
    cuts = np.cumsum([len(own) for own in keys])[:-1]
    known = int(np.count_nonzero(totals[0] + totals[1]))
    return pd.DataFrame({
        "chunk": bucket["chunk"], "order": bucket["order"], "bucket": bucket["bucket"], "known": [known] + [0] * (len(keys) - 1),
        "rest": [pack(totals[0][own]) for own in np.split(place, cuts)],
        "tuning": [pack(totals[1][own]) for own in np.split(place, cuts)],
    })


def _estimates(chunk: Chunk, counts: list[dict], names: tuple[str, ...], tokens: float) -> tuple[np.ndarray, ...]:
    """For each token: bucket of its context's count, the pair's and the word's maximum-likelihood estimates, and the word's count."""
    counts = sorted(counts, key=lambda row: row["bucket"])
    single, pairs = (sum(np.concatenate([unpack(row[name]) for row in counts if row["order"] == order]).astype(float) for name in names)
                     for order in (1, 2))
    seen, count = single[chunk.context], single[chunk.word]
    return np.log2(seen + 1).astype(int), pairs[chunk.pair] / np.maximum(seen, 1), count / max(tokens, 1), count


STEPS = 4.0


def _level(share: np.ndarray) -> np.ndarray:
    """Shares on a logarithmic scale of quarter octaves; -1000 for none."""
    return np.where(share > 0, np.round(STEPS * np.log2(np.maximum(share, 1e-300))), -1000).astype(int)


def mixture_weights(counts: pd.DataFrame, uniform: float, rounds: int = 60) -> np.ndarray:
    """Weights of the pair, word and uniform estimates for each context bucket, by expectation-maximisation.

    ``counts`` says how often the tuning texts hold each (bucket, pair level,
    word level). Buckets without tuning tokens keep the weights of the whole.
    """
    shares = np.stack([np.where(counts[name] > -1000, 2.0 ** (counts[name] / STEPS), 0) for name in ("pair", "word")]
                      + [np.full(len(counts), uniform)], axis=1)
    times = counts["n"].to_numpy(float)

    def learn(own: np.ndarray, weights: np.ndarray) -> np.ndarray:
        for _ in range(rounds if own.any() else 0):
            parts = shares[own] * weights
            parts *= (times[own] / parts.sum(axis=1))[:, None]
            weights = np.maximum(parts.sum(axis=0) / times[own].sum(), 1e-6)
            weights /= weights.sum()
        return weights

    whole = learn(np.ones(len(counts), bool), np.full(3, 1 / 3))
    return np.array([learn((counts["bucket"] == bucket).to_numpy(), whole) for bucket in range(64)])


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Base-10 log probability of every whole text, and what it rests on.

    A text's tokens are its words, letters A to Z lowered, and one end. A tenth
    of the texts, by checksum of ``key``, is held out of all counts. The
    probability of a token mixes its share after the token before it, its share
    of all tokens, and an equal share for every known word and one unknown. The
    mixture depends on how often the context was seen; its weights are learned
    by expectation-maximisation on a second tenth, against the counts of the
    other eight.

    Tasks count the distinct words and pairs of their own texts; these travel
    once, as sorted hashes, to be added up, and only their totals travel back,
    so no word and no pair, however common, gathers in one task.

    Returns ``key``, held_out, n_tokens, n_known, train_tokens, base_score (one
    share with 0.1 added to each count) and score. Null and blank texts are one
    end; repeated rows count each; null keys have the checksum of an empty
    text; an empty table gives an empty result; other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = materialize(_chunks(docs, key, text), "model-texts")
    totals = materialize(_chunk_counts(chunks, size // BUCKET_BYTES + 1).groupBy("order", "bucket").applyInPandas(
        _add_up, "chunk long, order int, bucket long, known long, rest binary, tuning binary"), "model-counts")
    distinct = totals.where("order = 1").agg(F.sum("known")).first()[0] or 0
    by_fold = dict(chunks.select(F.explode(F.arrays_zip("folds", "sizes")).alias("text")).groupBy("text.folds")
                   .agg(F.sum("text.sizes")).collect())
    train = sum(n for fold, n in by_fold.items() if fold != HELD_OUT)
    rest, uniform = train - by_fold.get(TUNING, 0), 1 / (distinct + 1)
    # As long as the chunk's own list of words and pairs.
    counted = chunks.join(totals.groupBy("chunk").agg(F.collect_list(F.struct("order", "bucket", "rest", "tuning")).alias("counts")), "chunk")

    def tune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk(row)
            own = chunk.fold == TUNING
            bucket, pair, word, _ = _estimates(chunk, row["counts"], ("rest",), rest)
            levels = pd.DataFrame({"bucket": bucket[own], "pair": _level(pair[own]), "word": _level(word[own])})
            summed = levels.groupby(["bucket", "pair", "word"]).size().reset_index(name="n")
            yield pa.RecordBatch.from_pandas(summed.astype(np.int64), preserve_index=False)

    held = counted.mapInArrow(tune, "bucket long, pair long, word long, n long").groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n"))
    weights = mixture_weights(held.orderBy("bucket", "pair", "word").toPandas(), uniform)
    kind = docs.schema[key].dataType

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk(row)
            bucket, pair, word, count = _estimates(chunk, row["counts"], ("rest", "tuning"), train)
            mix = weights[bucket]
            model = np.log10(mix[:, 0] * pair + mix[:, 1] * word + mix[:, 2] * uniform)
            base = np.log10((count + 0.1) / (train + 0.1 * (distinct + 1)))
            known, base, model = (np.add.reduceat(values, chunk.first) for values in ((count > 0).astype(np.int64), base, model))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["names"], to_arrow_type(kind)), pa.array(np.array(row["folds"]) == HELD_OUT), pa.array(chunk.sizes),
                 pa.array(known), pa.array(np.full(len(known), train, np.int64)), pa.array(base), pa.array(model)],
                names=[key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.mapInArrow(
        score, f"`{key}` {kind.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
