"""Byte-level BPE: texts to token ids and back, from a published vocabulary file.

A word's symbols form a doubly linked list, and a priority queue holds the
ranks of neighbouring pairs that the vocabulary can merge.  The lowest rank
merges first, the leftmost of equals; an entry whose symbols have merged in
the meantime is stale and skipped.  Words repeat, so their ids are kept in a
bounded cache.  Decoding concatenates the vocabulary's strings.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise
from sys import getsizeof

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How byte-level tokenizers split text into words before merging.
split_other = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+").findall
# The same for `re`, which is faster; its classes agree on all characters but those that OTHER finds.
split_latin = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+").findall
OTHER = re.compile("[^\t-\r -~\u00a0-\u00b1\u00b4-\u00b8\u00ba\u00bb\u00bf-\u02af]").search
CACHED_BYTES = 128 << 20  # about what a worker's known words may take


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """What the tokenizer file says: vocabulary strings as bytes, merges by rank, added tokens."""

    strings: tuple[bytes, ...]  # by id
    ranks: dict[int, int]  # pair of ids, as one number -> rank of its merge
    unions: tuple[int, ...]  # by rank, the id of the merged pair
    added: dict[str, int]


def parse_vocabulary(content: str) -> Vocabulary:
    """Read a tokenizer file in JSON with byte-level BPE."""
    spec = json.loads(content)
    ids = spec["model"]["vocab"]
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    strings = [b""] * (1 + max([*ids.values(), *added.values()]))
    for token, i in ids.items():
        strings[i] = bytes(byte_of[c] for c in token)
    for token, i in added.items():
        strings[i] = token.encode()
    ranks, unions = {}, []
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        ranks[ids[left] << 32 | ids[right]] = rank
        unions.append(ids[left + right])
    return Vocabulary(tuple(strings), ranks, tuple(unions), added)


def merge_symbols(symbols: list[int], vocabulary: Vocabulary) -> list[int]:
    """Ids of a word, from the ids of its single bytes."""
    rank_of, unions = vocabulary.ranks.get, vocabulary.unions
    n = len(symbols)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    live = [rank_of(a << 32 | b, -1) for a, b in pairwise(symbols)]  # rank of each symbol with its neighbour
    live.append(-1)
    queue = [rank << 32 | i for i, rank in enumerate(live) if rank >= 0]
    heapify(queue)
    while queue:
        entry = heappop(queue)
        i = entry & 0xFFFFFFFF
        rank = entry >> 32
        if live[i] != rank:
            continue  # stale: the symbol or its neighbour has merged since
        union = symbols[i] = unions[rank]
        j = after[i]
        k = after[i] = after[j]
        symbols[j] = live[j] = live[i] = -1
        if k < n:
            before[k] = i
            if (found := rank_of(union << 32 | symbols[k])) is not None:
                live[i] = found
                heappush(queue, found << 32 | i)
        if i:
            h = before[i]
            if (found := rank_of(symbols[h] << 32 | union)) is not None:
                live[h] = found
                heappush(queue, found << 32 | h)
            else:
                live[h] = -1
    return [s for s in symbols if s >= 0]


class Cache(dict):
    """Ids by word, emptied whenever they would take more than CACHED_BYTES."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.held = encode, 0

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        size = getsizeof(word) + getsizeof(ids) + 100  # with the entry itself
        if self.held + size > CACHED_BYTES:
            self.clear()
            self.held = 0
        if size <= CACHED_BYTES:
            self[word] = ids
            self.held += size
        return ids


class Codec:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        single = {s: i for i, s in enumerate(vocabulary.strings) if len(s) == 1}
        self.bytes = [single[bytes([b])] for b in range(256)]
        self.word = Cache(self._word).__getitem__
        self.split_added = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(vocabulary.added, key=len, reverse=True)) + ")").split

    def _word(self, word: str) -> bytes:
        """Ids of one word, as bytes of an array."""
        return array("I", merge_symbols([self.bytes[b] for b in word.encode()], self.vocabulary)).tobytes()

    def _ids(self, text: str) -> bytes:
        return b"".join(map(self.word, split_other(text) if OTHER(text) else split_latin(text)))

    def encode(self, text: str) -> array:
        """Ids of a text; an added token's string in it gives that token."""
        ids = array("I")
        if not any(token in text for token in self.vocabulary.added):
            ids.frombytes(self._ids(text))
            return ids
        for i, part in enumerate(self.split_added(text)):
            if i % 2:
                ids.append(self.vocabulary.added[part])
            else:
                ids.frombytes(self._ids(part))
        return ids

    def decode(self, ids: array) -> str:
        """Text of the ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.vocabulary.strings.__getitem__, ids)).decode(errors="replace")


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Content of a tokenizer file: from Spark's storage for a URI, else from the driver's disk."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as f:
        return f.read()


_CODECS: dict[int, Codec] = {}


def codec_of(content: bytes, digest: int) -> Codec:
    """The process's codec of a vocabulary file, built once and kept between tasks."""
    if digest not in _CODECS:
        _CODECS.clear()
        _CODECS[digest] = Codec(parse_vocabulary(content.decode()))
    return _CODECS[digest]


def encode_texts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                 keep_ids: bool = True) -> DataFrame:
    """Token ids and the text decoded from them, for every row's whole text.

    `vocabulary` is the content of a tokenizer file.  Returns key, n_tokens,
    ids (array<int>), decoded, and SHA-256 digests of both: of the ids as
    little-endian unsigned 32-bit integers and of the decoded text in UTF-8.
    A null or empty text has no ids and decodes to the empty text.  Without
    `keep_ids`, ids and decoded are left out.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary.encode())
    digest = hash(vocabulary)
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(sent.value, digest)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = [codec.encode(t.as_py() or "") for t in part.column(1)]
                yield _rows(part.column(0), ids, codec.decode, keep_ids)

    ids = "ids array<int>, decoded string, " if keep_ids else ""
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(encode, f"key {kind}, n_tokens bigint, {ids}ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("key", key))


def _rows(key: pa.Array, ids: list[array], decode: Callable[[array], str], keep_ids: bool) -> pa.RecordBatch:
    texts = [decode(x) for x in ids]
    columns = {"key": key, "n_tokens": pa.array(map(len, ids), pa.int64())}
    if keep_ids:
        columns |= {"ids": pa.array(ids, pa.list_(pa.int32())), "decoded": pa.array(texts, pa.string())}
    columns["ids_sha256"] = pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids])
    columns["decoded_sha256"] = pa.array([hashlib.sha256(x.encode()).hexdigest() for x in texts])
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
