"""Byte-level BPE encoding and decoding over whole tables.

Texts are cut into pieces as the split pattern of the public byte-level vocabularies does: contractions, words,
numbers and signs with the blank before them, and runs of white space. No pattern is run over the texts. Each character
has a class, each class is a function from one state to the next, and such functions can be composed in any grouping; so
the state before every character comes from a blocked scan over arrays, many texts at once. Pieces are then merged into
token ids, each distinct piece once per worker. The ids give back the byte offsets of all tokens, and the text.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.llm.batches import map_slices

LETTER, NUMBER, SIGN, SPACE_RUN, BLANK, BREAK, SHORT, LONG = range(8)
"""Classes: letters, numbers, signs; white space before more of it or the end; a single blank and other single
white space before something else; an apostrophe that may begin a contraction with one or two letters."""
START, IN_LETTERS, IN_NUMBERS, IN_SIGNS, IN_SPACE, AFTER_BLANK, ONE_MORE, TWO_MORE = range(8)

#: Next state by class and state.
NEXT = np.zeros((8, 8), dtype=np.uint8)
NEXT[LETTER] = IN_LETTERS
NEXT[LETTER, [ONE_MORE, TWO_MORE]] = START, ONE_MORE
NEXT[NUMBER] = IN_NUMBERS
NEXT[SIGN] = IN_SIGNS
NEXT[SPACE_RUN] = IN_SPACE
NEXT[BLANK] = AFTER_BLANK
NEXT[BREAK] = START
NEXT[SHORT], NEXT[LONG] = ONE_MORE, TWO_MORE
NEXT[[SHORT, LONG], IN_SIGNS] = NEXT[[SHORT, LONG], AFTER_BLANK] = IN_SIGNS

#: Whether a piece begins at a character, by class and state: it doesn't where the state before it goes on.
BEGINS = np.ones((8, 8), dtype=bool)
BEGINS[LETTER, [IN_LETTERS, AFTER_BLANK, ONE_MORE, TWO_MORE]] = False
BEGINS[NUMBER, [IN_NUMBERS, AFTER_BLANK]] = False
BEGINS[[[SIGN], [SHORT], [LONG]], [IN_SIGNS, AFTER_BLANK]] = False
BEGINS[SPACE_RUN, IN_SPACE] = False

#: Letters after an apostrophe that make a contraction.
ONE_LETTER, TWO_LETTERS = "stmd", ("re", "ve", "ll")
SCAN_WIDTH = 64
CACHE_PIECES = 300_000


@functools.cache
def transition_functions() -> tuple[np.ndarray, np.ndarray]:
    """All functions that sequences of classes make, as rows of next states, and the table that composes two of them."""
    functions = [tuple(range(8)), *dict.fromkeys(map(tuple, NEXT.tolist()))]
    number = {f: i for i, f in enumerate(functions)}
    table: dict[tuple[int, int], int] = {}
    done = 0
    while done < len(functions):
        done = len(functions)
        for a in range(done):
            for b in range(done):
                if (a, b) not in table:
                    both = tuple(functions[b][s] for s in functions[a])
                    if both not in number:
                        number[both] = len(functions)
                        functions.append(both)
                    table[a, b] = number[both]
    composed = np.zeros((done, done), dtype=np.uint16)
    for (a, b), c in table.items():
        composed[a, b] = c
    return np.array(functions, dtype=np.uint8), composed


@functools.cache
def _function_of_class() -> np.ndarray:
    functions = {tuple(f): i for i, f in enumerate(transition_functions()[0].tolist())}
    return np.array([functions[tuple(row)] for row in NEXT.tolist()], dtype=np.uint16)


def states_before(steps: np.ndarray) -> np.ndarray:
    """The state before each step: an exclusive scan that composes transition functions, given by number.

    The array is laid out in rows of `SCAN_WIDTH`. Columns are composed one after the other for all rows at once, then the rows'
    totals are scanned in the same way, and each row continues from the state it starts in.
    """
    functions, composed = transition_functions()
    if len(steps) <= SCAN_WIDTH:
        out, state = np.empty(len(steps), dtype=np.uint8), START
        for i, c in enumerate(steps.tolist()):
            out[i] = state
            state = functions[c, state]
        return out
    rows = -(-len(steps) // SCAN_WIDTH)
    padded = np.zeros(rows * SCAN_WIDTH, dtype=np.uint16)
    padded[:len(steps)] = steps
    grid = np.ascontiguousarray(padded.reshape(rows, SCAN_WIDTH).T)
    before = np.zeros_like(grid)
    for column in range(1, SCAN_WIDTH):
        before[column] = composed[before[column - 1], grid[column - 1]]
    totals = composed[before[-1], grid[-1]]
    first = states_before(totals)
    return functions[before, first[None, :]].T.reshape(-1)[:len(steps)]


@functools.cache
def character_classes() -> np.ndarray:
    """Letter, number, white space or sign for every code point, as the tokenizer library's own tables have it."""
    table = np.full(0x110000, SIGN, dtype=np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([i]): i for i in range(256)}
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE_RUN)):
        finder = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(finder.encode_ordinary(every)).decode("utf-8")
        table[np.frombuffer(found.encode("utf-32-le"), dtype=np.uint32)] = kind
    return table


def piece_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces begin in an array of code points. `ends` marks the extra character after each text."""
    kinds = character_classes()[points]
    space = kinds == SPACE_RUN
    last = space.copy()
    # White space goes on if more of it or the end of the text follows; else its last character stands alone.
    last[:-1] &= ~(space[1:] | ends[1:])
    last[-1:] = False
    kinds[last] = np.where(points[last] == 0x20, BLANK, BREAK)
    quotes = np.flatnonzero(points[:-2] == 0x27) if len(points) > 2 else np.zeros(0, dtype=np.int64)
    if len(quotes):
        one, two = points[quotes + 1], points[quotes + 2]
        kinds[quotes[np.isin(one, [ord(c) for c in ONE_LETTER])]] = SHORT
        for a, b in TWO_LETTERS:
            kinds[quotes[(one == ord(a)) & (two == ord(b))]] = LONG
    kinds[ends] = BREAK
    states = states_before(_function_of_class()[kinds])
    return np.flatnonzero(BEGINS[kinds, states])


class Vocabulary:
    """A rank file's tokens: ids of pieces and bytes of ids."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self.lengths = np.array(list(map(len, self.tokens)), dtype=np.int64)
        self._merge = tiktoken.Encoding("pieces", pat_str=r"\s+", mergeable_ranks=ranks,
                                        special_tokens={})._core_bpe.encode_single_piece
        self._ids: dict[bytes, bytes] = {}

    def _merged(self, piece: bytes) -> bytes:
        ids = self._ids[piece] = np.array(self._merge(piece), dtype=np.uint32).tobytes()
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        joined = "\0".join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        ends = np.zeros(len(points), dtype=bool)
        ends[np.cumsum([len(t) + 1 for t in texts]) - 1] = True
        starts = piece_starts(points, ends)
        width = 1 + (points >= 0x80) + (points >= 0x800).astype(np.int64) + (points >= 0x10000)
        at = np.concatenate([[0], np.cumsum(width)])
        data = joined.encode("utf-8")
        edges = at[np.append(starts, len(points))].tolist()
        pieces = [data[a:b] for a, b in zip(edges, edges[1:])]
        if len(self._ids) > CACHE_PIECES:
            self._ids.clear()
        known = self._ids
        merged = self._merged
        ids = np.frombuffer(b"".join([known.get(p) or merged(p) for p in pieces]), dtype=np.uint32)
        # Tokens cover the bytes without a gap, so their offsets find the texts' ends again.
        offsets = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        after = np.searchsorted(offsets, at[1:][ends]).tolist()
        return [ids[a:b - 1] for a, b in zip([0, *after], after)]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The byte at which each token starts, and at last the length of the text."""
        return np.concatenate([[0], np.cumsum(self.lengths[ids])])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file, read once per worker."""
    return Vocabulary(path)


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded(docs: DataFrame, ranks: str) -> DataFrame:
    """`doc_id`, token `ids` and each token's byte `offsets` for every row; a null text is empty and has no tokens."""

    def start():
        def encode(ids, texts):
            tokens = vocabulary(ranks).encode([t or "" for t in texts])
            return ids, tokens, [vocabulary(ranks).offsets(t)[:-1] for t in tokens]

        return encode

    return map_slices(docs.select("doc_id", F.col("text")), start, "doc_id long, ids array<int>, offsets array<long>")


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode every text, decode the ids, and return digests of both: `doc_id, n_tokens, ids_sha256, decoded_sha256`.

    Ids are digested as decimal numbers with one blank between them. Ids never leave the task that makes them.
    """

    def start():
        known = vocabulary(ranks)
        digits = list(map(str, range(len(known.tokens))))

        def check(ids, texts):
            tokens = known.encode([t or "" for t in texts])
            listed = [" ".join(map(digits.__getitem__, t.tolist())).encode() for t in tokens]
            return (ids, list(map(len, tokens)), [hashlib.sha256(x).hexdigest() for x in listed],
                    [hashlib.sha256(known.decode(t)).hexdigest() for t in tokens])

        return check

    return map_slices(docs.select("doc_id", F.col("text")), start,
                      "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
