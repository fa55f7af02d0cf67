"""Substring deduplication over sliding sentence spans.

Every run of several consecutive sentences with enough words is hashed, and the hashes are compared over all documents. A
repeated run stays where it comes first, by document and position; elsewhere its sentences are removed. Sentences are cut at
clause marks too, and long clauses before words whose hash is the smallest around, so that a passage pasted into the middle of
a sentence lines up with its other copies after a few words. Any passage of over 50 words holds a whole run, however it is
punctuated.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.llm.batches import map_slices, saved, saved_for_now, schema_of, worked_out

#: A run has at least so many sentences, and at least so many words.
SENTENCES = 3
WORDS = 20
#: A run with a larger share of all runs is common: there can be no more than a thousand of these, so they are sent to every task.
COMMON_SHARE = 1 / 1000
CUT = "text string, n_sentences long, n_removed long, removed_words long"
#: Among so many word boundaries in a row, there is a cut. A cut depends on as many words around it, less one, on either side; then
#: at most 15 words pass before a run starts, 27 within it and 8 after it.
WINDOW = 8
_MARKS = r".!?;:,|\n。｡．！？；：，、؟؛،۔।॥።։"
_SENTENCE = re.compile(rf"[^{_MARKS}]*(?:[{_MARKS}]+\s*|\Z)")
#: Chinese and Japanese characters, which have no blanks between words: a cut may be before each, and two count as a word.
_WIDE = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"\s*(?:[{_WIDE}]|[^\s{_WIDE}]+)\s*")
_ASCII_WORD = re.compile(r"\s*\S+\s*")
_WIDE_ONE = re.compile(rf"[{_WIDE}]")
_WIDE_PAIR = re.compile(rf"[{_WIDE}]{{2}}")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))


def over_windows(choose: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The smallest or largest value of every `WINDOW` (a power of two) values in a row."""
    by = 1
    while by < WINDOW:
        values = choose(values[:-by], values[by:])
        by *= 2
    return values


def cuts(hashed: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where long clauses are cut, given the hashes of their words in a row and where each clause starts."""
    hashed = hashed.copy()
    # The start of a clause is a cut already: with the smallest value, it spares the words around it.
    hashed[first] = 0
    highest = over_windows(np.maximum, np.pad(over_windows(np.minimum, hashed), WINDOW - 1))
    return np.flatnonzero(hashed <= highest)


def word_hashes(words: Iterable[str]) -> np.ndarray:
    """A 64-bit hash of each word; words hold no blanks."""
    encoded = " ".join(words).encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), dtype=np.uint64, count=len(encoded))


def sentences(text: str) -> list[str]:
    """The sentences and clauses of a text, long ones in pieces; joined, they are the text."""
    clauses = [s for s in _SENTENCE.findall(text) if s]
    words = list(map((_ASCII_WORD if text.isascii() else _WORD).findall, clauses))
    flat = list(chain.from_iterable(w for w in words if len(w) > WINDOW))
    if not flat:
        return clauses
    first = np.cumsum([0, *(len(w) for w in words if len(w) > WINDOW)])[:-1]
    at = [*cuts(word_hashes(" ".join(flat).lower().split()), first).tolist(), len(flat)]
    pieces, k, end = [], 0, 0
    for clause, own in zip(clauses, words):
        if len(own) <= WINDOW:
            pieces.append(clause)
            continue
        end += len(own)
        while at[k] < end:
            pieces.append("".join(flat[at[k]:at[k + 1]]))
            k += 1
    return pieces


def measured(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """The words of a text and its sentences, as numbers.

    These are the hash of each word; for each sentence with words, and for the end, its first word and the number of words before it
    (as `n_words` counts); the place of each such sentence in `sentences`; and the number of all sentences. Only texts of scripts without blanks have to be
    cut into pieces for this.
    """
    if _WIDE_ONE.search(text):
        split = [s.lower().split() for s in sentences(text)]
        start = np.cumsum([0, *(len(s) for s in split if s)])
        counted = np.cumsum([0, *(n_words(s) for s in split if s)])
        return word_hashes(chain.from_iterable(split)), start, counted, np.flatnonzero(list(map(len, split))), len(split)
    split = [s.lower().split() for s in _SENTENCE.findall(text) if s]
    n = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    before = np.cumsum(n) - n
    hashed = word_hashes(chain.from_iterable(split))
    start = before[(n > 0) & (n <= WINDOW)]
    long = n > WINDOW
    if long.any():
        words = np.flatnonzero(np.repeat(long, n))
        start = np.sort(np.concatenate([start, words[cuts(hashed[words], np.cumsum(n[long]) - n[long])]]))
    blank = before[n == 0]
    place = np.arange(len(start)) + np.searchsorted(blank, start, side="right")
    start = np.append(start, len(hashed))
    return hashed, start, start, place, len(place) + len(blank)


def n_words(words: list[str]) -> int:
    """The number of words, where two characters of a script without blanks count as one."""
    return sum(1 if w.isascii() else max(1, len(_WIDE_PAIR.findall(w))) for w in words)


def runs(text: str, least: int = SENTENCES, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and last sentence of the shortest long-enough run from each sentence. Case and blanks don't count.

    Hashes of runs are differences of a running polynomial over their words, so the work doesn't depend on their length. Sentences without
    words belong to no run.
    """
    hashed, first_word, counted, place, _ = measured(text)
    n = len(place)
    if n < least:
        return np.zeros(0, dtype=np.int64), place[:0], place[:0]
    end = np.maximum(np.searchsorted(counted, counted[:-1] + words), np.arange(n) + least)
    start = np.flatnonzero(end <= n)
    end = end[start]
    power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(hashed), _BASE)]))
    unpower = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(hashed), _UNBASE)]))
    running = np.concatenate([[np.uint64(0)], np.cumsum(hashed * power[:-1])])
    value = (running[first_word[end]] - running[first_word[start]]) * unpower[first_word[start]]
    value = (value ^ (value >> np.uint64(32))) * _BASE + (end - start).astype(np.uint64)
    return value.view(np.int64), place[start], place[end - 1]


def hashed_runs(docs: DataFrame) -> DataFrame:
    """`run` (hash), `doc_id`, `text_hash`, `first` and `last` sentence for every run of every document."""

    def start():
        def find(ids, texts, marks):
            found = [runs(t or "") for t in texts]
            counts = np.array([len(f[0]) for f in found], dtype=np.int64)
            at = np.repeat(np.arange(len(ids)), counts).tolist()
            columns = [np.concatenate([f[i] for f in found]) for i in range(3)]
            return columns[0], [ids[i] for i in at], [marks[i] for i in at], *columns[1:]

        return find

    return map_slices(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), start,
                      "run long, doc_id long, text_hash long, first int, last int")


def later_copies(found: DataFrame) -> DataFrame:
    """For each document, `spans`: first and last sentence of its runs that occurred before.

    Runs are first counted, which merges equal ones before they are shuffled; only the repeated ones are then ordered. Common runs
    are looked up without a shuffle, so none of them fills a task. Rows equal in id and text are one document.
    """
    repeated = saved(found.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "run-counts")
    common = F.col("n") > (repeated.agg(F.sum("n")).first()[0] or 0) * COMMON_SHARE
    sent, shuffled = repeated.where(common).select("run"), repeated.where(~common).select("run")
    copies = saved(found.join(F.broadcast(sent), "run").withColumn("common", F.lit(True)).unionByName(
        found.join(F.broadcast(sent), "run", "left_anti").join(shuffled, "run").withColumn("common", F.lit(False))), "repeated-runs")
    place = F.struct("doc_id", "text_hash", "first")
    later = []
    for part in (True, False):
        runs_here = copies.where(F.col("common") == part)
        earliest = runs_here.groupBy("run").agg(F.min(place).alias("earliest"))
        later.append(runs_here.join(F.broadcast(earliest) if part else earliest, "run").where(~place.eqNullSafe(F.col("earliest"))))
    return later[0].unionByName(later[1]).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("first", "last")).alias("spans"))


def cut(docs: DataFrame) -> DataFrame:
    """Each row of `docs` as struct `doc`, and what is left of its text as struct `cut`: `text`, `n_sentences`, `n_removed` and
    `removed_words`."""
    with saved_for_now(hashed_runs(docs), "sentence-runs") as found:
        copies = saved(later_copies(found), "spans")
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    joined = rows.join(copies, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("text_hash")), "left")

    def start():
        return lambda texts, spans: zip(*[remove(t, s) for t, s in zip(texts, spans)])

    return joined.select("doc", worked_out({"text": F.col("doc.text"), "spans": F.col("spans")}, start, CUT).alias("cut"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with `text` cut, and with `n_sentences`, `n_removed` and `removed_words`, in place of any that it has.

    Documents come by id, null first. A text with nothing to remove, empty or null, stays as it is; one that holds only earlier
    text becomes empty. No row is dropped.
    """
    new = [f.name for f in schema_of(CUT)]
    kept = [F.col("cut.text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c == "text" or c not in new]
    return cut(docs).select(*kept, *[F.col(f"cut.{c}") for c in new if c != "text"])


def remove(text: str | None, spans: list[dict] | None) -> tuple[str | None, int, int, int]:
    """The text without the sentences of the spans, and the numbers of sentences, removed ones and removed words."""
    if not spans:
        return text, measured(text or "")[-1], 0, 0
    parts = sentences(text)
    depth = np.zeros(len(parts) + 1, dtype=np.int64)
    for span in spans:
        depth[span["first"]] += 1
        depth[span["last"] + 1] -= 1
    gone = np.cumsum(depth)[:-1] > 0
    left = "".join(p for p, g in zip(parts, gone) if not g)
    return left, len(parts), int(gone.sum()), sum(len(p.split()) for p, g in zip(parts, gone) if g)
