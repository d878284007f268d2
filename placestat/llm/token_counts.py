"""Token counts of texts by compiled transducers, without producing the tokens.

Two deterministic transducers do the work of a BPE tokenizer with word ends.

The first reads kinds of characters and says where words begin.  It has few
states, so a chunk of text is a small map: from every state before it to the
state after it.  All chunks are mapped side by side, the maps compose in a
parallel prefix scan, and a second pass, now with known states, reads off
the beginnings.

The second reads a word's bytes; each of its transitions carries the change
in the number of tokens.  It is compiled from the merges by a weighted subset
construction, as far as the words met so far need it.  That works because BPE
is local: a row of tokens is a text's encoding exactly if no two neighbours
would merge across their border.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from placestat.llm.bpe import byte_characters
from placestat.llm.columns import prefix_sums, range_hash

CHUNK = 32  # characters that one state map covers
PIECE = 1 << 21  # characters that one numpy pass works on
GROUP = 500  # texts that one pass joins
STATES = 1 << 18  # compiled word states kept at once
KNOWN_WORDS = 1 << 19  # words whose counts are kept
SHORT_WORD = 50  # longest of them, in characters
WORD_END = 256  # added to a word's last byte
END_MARK = "</w>"

# Kinds of characters.  Letters that can follow an apostrophe in 's 't 'm 'd, 're 've and 'll have kinds of their own.
SPACE, OTHER, DIGIT, LETTER, QUOTE, SHORT, BEFORE_E, L, E = range(9)
UNSEEN = 255
# States between characters: a word must begin; inside letters; inside other signs; after an
# apostrophe that began a word; after such an apostrophe and r or v; after one and l.
FRESH, LETTERS, SIGNS, QUOTED, NEEDS_E, NEEDS_L = range(6)
HERE, BEFORE = 1, 2  # a word begins at this character; one began at the character before


def _begin(kind: int) -> tuple[int, int]:
    """State and output when a word ends before a character of this kind."""
    if kind == SPACE:
        return FRESH, 0
    return {DIGIT: FRESH, OTHER: SIGNS, QUOTE: QUOTED}.get(kind, LETTERS), HERE


def _step(state: int, kind: int) -> tuple[int, int]:
    letter = kind in (LETTER, SHORT, BEFORE_E, L, E)
    if state == LETTERS and letter:
        return LETTERS, 0
    if state in (SIGNS, QUOTED) and kind in (OTHER, QUOTE):
        return SIGNS, 0
    if state == QUOTED and kind in (SHORT, BEFORE_E, L):
        return {SHORT: FRESH, BEFORE_E: NEEDS_E, L: NEEDS_L}[kind], 0
    if (state, kind) in ((NEEDS_E, E), (NEEDS_L, L)):
        return FRESH, 0
    if state in (NEEDS_E, NEEDS_L):  # no contraction: the letter after the apostrophe began a word
        after, out = (LETTERS, 0) if letter else _begin(kind)
        return after, out | BEFORE
    return _begin(kind)


NEXT, OUT = np.moveaxis(np.array([[_step(s, k) for s in range(6)] for k in range(9)], np.uint8), 2, 0)


KINDS = np.full(0x110000, UNSEEN, np.uint8)


def kinds_of(points: np.ndarray) -> np.ndarray:
    """Kind of each character, by the character classes of the tokenizers library."""
    kinds = KINDS[points]
    if (unseen := kinds == UNSEEN).any():
        new = np.unique(points[unseen])
        text = new.tobytes().decode("utf-32-le")
        KINDS[new] = OTHER
        for pattern, kind in ((r"\s+", SPACE), (r"\p{L}+", LETTER), (r"\p{N}+", DIGIT)):
            for _, (start, end) in pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(text):
                KINDS[new[start:end]] = kind
        for letters, kind in (("'", QUOTE), ("stmd", SHORT), ("rv", BEFORE_E), ("l", L), ("e", E)):
            KINDS[[ord(c) for c in letters]] = kind
        kinds = KINDS[points]
    return kinds


def composed(maps: np.ndarray) -> np.ndarray:
    """Prefix scan of state maps: row i becomes the map of chunks 0 to i together."""
    maps, reach = maps.copy(), 1
    while reach < len(maps):
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], 1)
        reach *= 2
    return maps


def word_spans(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of a text, given the kinds of its characters; the last is a space."""
    n = len(kinds)
    chunks = np.full(-(-n // CHUNK) * CHUNK, SPACE, np.uint8)
    chunks[:n] = kinds
    chunks = chunks.reshape(-1, CHUNK).T.astype(np.intp) * 6
    maps = np.tile(np.arange(6, dtype=np.uint8), (chunks.shape[1], 1))
    flat_next, flat_out = NEXT.ravel(), OUT.ravel()
    for kind in chunks:
        maps = flat_next.take(kind[:, None] + maps, mode="clip")
    state = np.full(chunks.shape[1], FRESH, np.uint8)
    state[1:] = composed(maps)[:-1, FRESH]
    out = np.empty(chunks.shape, np.uint8)
    for i, kind in enumerate(chunks):
        step = kind + state
        out[i] = flat_out.take(step, mode="clip")
        state = flat_next.take(step, mode="clip")
    out = out.T.ravel()[:n]
    begins = (out & HERE).astype(bool)
    begins[:-1] |= out[1:] >= BEFORE
    ends = (kinds[:-1] != SPACE) & (begins[1:] | (kinds[1:] == SPACE))
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def distinct_words(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the first word equal to each distinct one, and for every word which of them it is."""
    sums = prefix_sums(points)
    _, first, which = np.unique(range_hash(sums, starts, ends) + ends.astype(np.uint64) - starts.astype(np.uint64),
                                return_index=True, return_inverse=True)
    lengths = ends - starts
    same = (lengths == lengths[first][which]).all()
    if same:
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        same = (points[within + np.repeat(starts, lengths)] == points[within + np.repeat(starts[first][which], lengths)]).all()
    return (first, which) if same else (np.arange(len(starts)),) * 2  # two words with one hash


class WordTransducer:
    """Counts the tokens of one word; compiled while it runs.

    A state holds, for each place where the token under way may have begun:
    its node in the tree of tokens, what the token before it may merge with,
    and how many tokens the word had there, less those it has now.
    """

    def __init__(self, ids: dict[str, int], merges: list):
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.ranks, self.parts, self.ranks_of = {}, {}, {}
        for rank, pair in enumerate(merges):
            texts = pair.split(" ") if isinstance(pair, str) else pair
            left, right = (ids[s] for s in texts)
            self.ranks[left, right] = rank
            self.ranks_of.setdefault(left, []).append(rank)
            self.parts[ids["".join(texts)]] = left, right, rank
        self.children: dict[int, int] = {}  # node and symbol, as one number -> node
        self.token: dict[int, int] = {}
        for string, i in ids.items():
            last = string.endswith(END_MARK) and len(string) > len(END_MARK)
            symbols = [byte_of[c] for c in (string.removesuffix(END_MARK) if last else string)]
            symbols[-1] += WORD_END * last
            node = 0
            for symbol in symbols:
                node = self.children.setdefault(node << 9 | symbol, len(self.children) + 1)
            self.token[node] = i
        self.inner = {key >> 9 for key in self.children}
        self.context = lru_cache(None)(self._context)
        self.apart = lru_cache(1 << 19)(self._apart)
        self.known: dict[str, int] = {}
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.steps: dict[int, tuple[int, int]] = {}

    def number(self, state: tuple) -> int:
        found = self.numbers.setdefault(state, len(self.states))
        if found == len(self.states):
            self.states.append(state)
        return found

    def _border(self, token: int, side: int) -> Iterator[tuple[int, float]]:
        """Tokens that stand at one end of `token` while it is merged, each with the rank that ends it."""
        end = float("inf")
        while True:
            yield token, end
            if token not in self.parts:
                return
            *halves, end = self.parts[token]
            token = halves[side]

    def _context(self, token: int) -> tuple:
        """What can merge across the token's end: left parts, each with the last rank at which it is there.

        Tokens with equal contexts are the same to all that follows.
        """
        found = []
        for a, end in self._border(token, 1):
            ranks = self.ranks_of.get(a, ())
            if alive := bisect_left(ranks, end):
                found.append((a, ranks[alive - 1]))
        return tuple(found)

    def _apart(self, context: tuple, right: int) -> bool:
        """Whether BPE leaves a token apart from the one before it."""
        for b, end in self._border(right, 0):
            for a, last in context:
                # Of equal ranks the leftmost pair merges first.
                if self.ranks.get((a, b), end + 1) <= min(last, end):
                    return False
        return True

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Transition from a state: the next one and the change in the number of tokens."""
        grown, token, change = [], None, 0
        for node, before, lag in self.states[state]:
            child = self.children.get(node << 9 | symbol)
            if child is None:
                continue
            if child in self.inner:
                grown.append((child, before, lag))
            whole = self.token.get(child)
            if token is None and whole is not None and self.apart(before, whole):
                token, change = whole, lag + 1
        if symbol >= WORD_END:
            return 0, change
        if len(self.states) >= STATES:
            self.forget()
        after = [(child, before, lag - change) for child, before, lag in grown]
        return self.number((*after, (0, self.context(token), 0))), change

    def count(self, word: str) -> int:
        """Number of tokens of a word that is not empty; short words are looked up from the second time on."""
        if (found := self.known.get(word)) is None:
            found = self.run(word)
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            if len(word) <= SHORT_WORD:
                self.known[word] = found
        return found

    def run(self, word: str) -> int:
        symbols = word.encode()
        state, total, steps = self.number(((0, (), 0),)), 0, self.steps
        for symbol in (*symbols[:-1], symbols[-1] + WORD_END):
            key = state << 9 | symbol
            if (step := steps.get(key)) is None:
                step = self._compile(state, symbol)
                if steps is self.steps:
                    steps[key] = step
                steps = self.steps  # a new, empty table if the old one was full
            state, change = step
            total += change
        return total


class TokenCounter:
    """Counts the tokens of texts as the tokenizer of a vocabulary file does."""

    def __init__(self, content: str):
        spec = json.loads(content)
        self.words = WordTransducer(spec["model"]["vocab"], spec["model"]["merges"])
        self.added = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]))
        self.normal = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str

    def __call__(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; a text ends every word, so all are read as one."""
        counts = np.array([len(self.added.findall(t)) for t in texts], np.int64)
        clean = [self.added.sub("\n", t) if n else t for t, n in zip(texts, counts, strict=True)]
        clean = [t.lower() if t.isascii() else self.normal(t) for t in clean]
        bounds = np.cumsum([0, *(len(t) + 1 for t in clean)])
        text = "\n".join([*clean, ""])
        at, size = 0, PIECE
        while at < len(text):
            part = text[at:at + size]
            points = np.frombuffer(part.encode("utf-32-le"), np.uint32)
            starts, ends = word_spans(kinds_of(points))
            stop = len(part)
            if at + stop < len(text):  # the last word may go on, and reading can start again where one begins
                if len(starts) == 1 and starts[0] == 0:
                    size *= 2
                    continue
                if len(starts):
                    stop = int(starts[-1])
                    starts, ends = starts[:-1], ends[:len(starts) - 1]
            first, which = distinct_words(points, starts, ends)
            found = np.array([self.words.count(part[a:b]) for a, b in zip(starts[first], ends[first], strict=True)], np.int64)
            np.add.at(counts, np.searchsorted(bounds, starts + at, "right") - 1, found[which])
            at, size = at + stop, PIECE
        return counts


_COUNTERS: dict[int, TokenCounter] = {}


def counter_of(content: bytes, digest: int) -> TokenCounter:
    """The process's counter for a vocabulary file, built once and kept between tasks."""
    if digest not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[digest] = TokenCounter(content.decode())
    return _COUNTERS[digest]


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of every row's whole text.

    `vocabulary` is the content of a tokenizer file with lower-case BPE and
    word ends.  Counts are those of the tokenizers library without added
    tokens; the strings of special tokens within a text are one token each.
    Returns key, n_bytes (UTF-8) and n_tokens, one row for each given row,
    repeated and null keys included.  A null or empty text has 0 of both.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary.encode())
    digest = hash(vocabulary)
    kind = docs.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(sent.value, digest)
        for batch in batches:
            for start in range(0, len(batch), GROUP):
                part = batch.slice(start, GROUP)
                texts = pc.fill_null(part.column(1), "")
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(counter(texts.to_pylist()))],
                    names=["key", "n_bytes", "n_tokens"])

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(count, f"key {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("key", key))
