"""Token ids of a corpus in compressed files that answer lookups without being unpacked."""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from ledgerguard.sources.sinks import checkpoint_root

#: Text bytes for each range of documents, and token ids for each shard within it.
RANGE_BYTES = 48_000_000
SHARD_TOKENS = 4_000_000
#: Text bytes whose words are encoded once, and words for each call of the tokenizer.
STEP_BYTES = 32_000_000
JOINED_WORDS = 2000
BLOCK_BYTES = 64


class WaveletMatrix:
    """A sequence of numbers as one plane of bits for each binary digit, highest first.

    Each plane orders the numbers of the plane above by their bit there, zeros
    first, so counting the ones before a place (rank) follows a number down the
    planes, and finding the n-th one (select) follows it up again.
    """

    def __init__(self, length: int, planes: np.ndarray) -> None:
        self.length, self.planes = length, planes
        blocks = np.pad(planes, ((0, 0), (0, -planes.shape[1] % BLOCK_BYTES))).reshape(len(planes), -1, BLOCK_BYTES)
        ones = np.bitwise_count(blocks).sum(axis=2, dtype=np.int64)
        self.before = np.concatenate([np.zeros((len(planes), 1), np.int64), ones.cumsum(axis=1)], axis=1)
        self.zeros = length - self.before[:, -1]

    @classmethod
    def build(cls, numbers: np.ndarray, digits: int) -> WaveletMatrix:
        planes = np.zeros((digits, -(-len(numbers) // 8)), np.uint8)
        numbers = numbers.astype(np.min_scalar_type((1 << digits) - 1))
        for plane, digit in enumerate(range(digits - 1, -1, -1)):
            bit = (numbers >> digit & 1).astype(bool)
            planes[plane] = np.packbits(bit)
            numbers = np.concatenate([numbers[~bit], numbers[bit]])
        return cls(len(numbers), planes)

    def _ones(self, plane: int, place: int) -> int:
        """Ones of a plane before ``place``."""
        block = place // (8 * BLOCK_BYTES)
        last = self.planes[plane, block * BLOCK_BYTES: place // 8]
        ones = int(self.before[plane, block]) + int(np.bitwise_count(last).sum())
        return ones + (int(self.planes[plane, place // 8]) >> (8 - place % 8)).bit_count() if place % 8 else ones

    def _bit(self, plane: int, place: int) -> int:
        return int(self.planes[plane, place // 8]) >> (7 - place % 8) & 1

    def access(self, place: int) -> int:
        """The number at ``place``."""
        number = 0
        for plane in range(len(self.planes)):
            bit = self._bit(plane, place)
            ones = self._ones(plane, place)
            place = int(self.zeros[plane]) + ones if bit else place - ones
            number = number << 1 | bit
        return number

    def _range(self, number: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``number`` before ``end`` lie below the last plane."""
        start = 0
        for plane in range(len(self.planes)):
            first, last = self._ones(plane, start), self._ones(plane, end)
            if number >> (len(self.planes) - 1 - plane) & 1:
                start, end = int(self.zeros[plane]) + first, int(self.zeros[plane]) + last
            else:
                start, end = start - first, end - last
        return start, end

    def count(self, number: int, end: int | None = None) -> int:
        """How often ``number`` occurs before ``end``."""
        start, end = self._range(number, self.length if end is None else end)
        return end - start

    def find(self, number: int, nth: int) -> int:
        """Place of the ``nth`` occurrence of ``number``, from 0."""
        start, end = self._range(number, self.length)
        if not 0 <= nth < end - start:
            raise IndexError(f"{number} occurs {end - start} times")
        place = start + nth
        for plane in range(len(self.planes) - 1, -1, -1):
            one = number >> (len(self.planes) - 1 - plane) & 1
            rank = place - int(self.zeros[plane]) if one else place
            low, high = 0, self.length
            while low < high:  # the least end that has rank + 1 such bits before it
                middle = (low + high) // 2
                ones = self._ones(plane, middle)
                low, high = (middle + 1, high) if (ones if one else middle - ones) <= rank else (low, middle)
            place = low - 1
        return place

    def numbers(self) -> np.ndarray:
        """The whole sequence, put back in order plane by plane."""
        ordered = np.zeros(self.length, np.uint32)
        for plane in range(len(self.planes) - 1, -1, -1):
            bit = np.unpackbits(self.planes[plane], count=self.length).astype(bool)
            zeros, above = int(self.zeros[plane]), np.empty_like(ordered)
            above[~bit] = ordered[:zeros]
            above[bit] = ordered[zeros:] | np.uint32(1 << (len(self.planes) - 1 - plane))
            ordered = above
        return ordered


class WordEncoder:
    """Encodes texts by their distinct words.

    Byte-level vocabularies cut a text before each space that follows another
    character than white space. So the ids of such pieces, end to end, are
    those of the text. Texts with white space before a space or at their end
    are encoded whole, and so are those that spell out a special token.
    """

    WHOLE = r"[\s\pZ\x0b\x1c-\x1f\x{85}]( |\z)"

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task a core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        special = self.tokenizer.get_added_tokens_decoder().values()
        self.whole = "|".join([self.WHOLE, *(re.escape(token.content) for token in special)])
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))  # a character stands for a byte

    def encode_all(self, texts: Iterable[str]) -> list[np.ndarray]:
        return [np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32) for text in texts]

    def encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words``, each with a space before it, and where each word's end."""
        ids = np.concatenate(self.encode_all(" " + " ".join(some) for some in batched(words.to_pylist(), JOINED_WORDS)))
        reached, ends = self.n_bytes[ids].cumsum(), (pc.binary_length(words).to_numpy() + 1).cumsum(dtype=np.int64)
        after = np.searchsorted(reached, ends)
        if (reached[after] != ends).any():
            raise ValueError("token files need a byte-level vocabulary")
        return ids, after + 1

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Ids of each text."""
        whole = pc.match_substring_regex(texts, self.whole)
        parted = iter(self._encode_parted(texts.filter(pc.invert(whole))))
        encoded = iter(self.encode_all(texts.filter(whole).to_pylist()))
        return [next(encoded if one else parted) for one in whole.to_pylist()]

    def _encode_parted(self, texts: pa.StringArray) -> list[np.ndarray]:
        parts = pc.split_pattern(texts, " ", max_splits=1)
        firsts = self.encode_all(pc.list_element(parts, 0).to_pylist())
        rest = pc.list_flatten(pc.list_slice(parts, 1))
        has_rest = pc.equal(pc.list_value_length(parts), 2).to_pylist()
        if not len(rest):
            return firsts
        split = pc.split_pattern(rest, " ")
        words = split.flatten().dictionary_encode()
        ids, ends = self.encode_words(words.dictionary)
        place, lengths = words.indices.to_numpy(), np.diff(ends, prepend=0)
        length = lengths[place]
        after = length.cumsum()
        joined = ids[np.repeat(ends[place] - after, length) + np.arange(after[-1])]
        others = iter(np.split(joined, after[split.offsets.to_numpy()[1:-1] - 1]))
        return [np.concatenate([first, next(others)]) if more else first for first, more in zip(firsts, has_rest, strict=True)]


def write_token_shards(docs: DataFrame, tokenizer_path: str, end_id: int, out_dir: str | None = None, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Encode every whole text, add ``end_id`` to each, and write the ids in ``key`` order.

    Each shard is one compressed Parquet file of one row: a wavelet matrix of
    the shard's ids, with its documents' keys and where each ends. Returns the
    table read back from ``out_dir``, which must be new; without it a new
    folder under the session's shared one is taken. Null and empty texts have
    the end id alone; null keys come first; rows of equal key are ordered by
    text; an empty table gives no shards.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()  # sent with the job: executors need no copy of the file
    end = np.array([end_id], np.uint32)
    schema = StructType([
        StructField("range", IntegerType()), StructField("shard", IntegerType()),
        StructField("keys", ArrayType(docs.schema[key].dataType)), StructField("ends", ArrayType(LongType())),
        StructField("length", LongType()), StructField("digits", IntegerType()), StructField("planes", BinaryType())])
    arrow_schema = to_arrow_schema(schema)

    def shard(part: int, number: int, keys: list, ids: list[np.ndarray], digits: int) -> pa.RecordBatch:
        ends = np.cumsum([len(one) for one in ids])[1::2]
        matrix = WaveletMatrix.build(np.concatenate(ids), digits)
        row = {"range": part, "shard": number, "keys": keys, "ends": ends.tolist(), "length": matrix.length, "digits": digits,
               "planes": matrix.planes.tobytes()}
        return pa.RecordBatch.from_pylist([row], schema=arrow_schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number, keys, ids, held = WordEncoder(tokenizer), TaskContext.get().partitionId(), 0, [], [], 0
        digits = max(encoder.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        for batch in batches:
            steps = pc.binary_length(batch.column(1)).to_numpy().cumsum(dtype=np.int64) // STEP_BYTES
            for start, stop in pairwise([0, *(np.flatnonzero(np.diff(steps)) + 1).tolist(), batch.num_rows]):
                some = batch.slice(start, stop - start)
                for one, encoded in zip(some.column(0).to_pylist(), encoder.encode(some.column(1)), strict=True):
                    keys.append(one)
                    ids += [encoded, end]
                    held += len(encoded) + 1
                    if held >= SHARD_TOKENS:
                        yield shard(part, number, keys, ids, digits)
                        number, keys, ids, held = number + 1, [], [], 0
        if keys:
            yield shard(part, number, keys, ids, digits)

    whole = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("body"))
    size = whole.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    path = out_dir or f"{checkpoint_root(docs.sparkSession)}/token-shards-{uuid.uuid4().hex}"
    ordered = whole.repartitionByRange(size // RANGE_BYTES + 1, key).sortWithinPartitions(key, "body")
    ordered.mapInArrow(write, schema).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)
    return read_token_shards(docs.sparkSession, path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def load_shard(length: int, digits: int, planes: bytes) -> WaveletMatrix:
    """The wavelet matrix of one row of a shard table."""
    return WaveletMatrix(length, np.frombuffer(planes, np.uint8).reshape(digits, -1))


def token_digest(shards: DataFrame, key: str = "doc_id") -> DataFrame:
    """What the files hold of each document: ``key``, start (ids of all documents before it), n_tokens and ids_crc32."""
    kind = shards.schema["keys"].dataType.elementType.simpleString()
    schema = f"range int, shard int, key {kind}, first long, n_tokens long, ids_crc32 long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = load_shard(one["length"], one["digits"], one["planes"]).numbers().astype("<u4")
                ends = np.array(one["ends"], np.int64)
                firsts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(firsts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([one["range"]] * len(ends), pa.int32()), pa.array([one["shard"]] * len(ends), pa.int32()),
                     pa.array(one["keys"], batch.schema.field("keys").type.value_type), pa.array(firsts), pa.array(ends - firsts),
                     pa.array(sums, pa.int64())], names=["range", "shard", "key", "first", "n_tokens", "ids_crc32"])

    before = Window.orderBy("range", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("range", "shard", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("before"))
    return shards.mapInArrow(read, schema).join(starts, ["range", "shard"]).select(
        F.col("key").alias(key), (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
