"""Language-model scoring with a hashed maximum-entropy model.

The probability of a word is that of its class after the words before it, times its share of the class. Frequent words
are classes of their own; the others are grouped by their last two bytes, which a word unseen in training has too. The
class follows a softmax whose weights are found by hashing n-gram and skip features of the preceding words. Weights are
learned by stochastic gradients over all training text, on many shards at a time, averaged after each round. Word counts
stay distributed: the most frequent words (a fixed number) are known to every task, the others are joined.

Within a class, a known word has its count less a discount, and what the discounts free goes to unseen words. Over the known words
and one unseen word for each class, probabilities add up to 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.llm.batches import SLICE_ROWS, hashes, map_slices, saved

CLASSES = 64
#: Classes of a single word each; the first is the end of a text.
OWN_CLASSES = 24
HEAD_WORDS = 65_536
#: Weight rows for each of the features.
FEATURE_ROWS = 4096
FEATURES = 4
DISCOUNT = 0.75
END = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))
#: Settings of the fit: rounds, words for each gradient step and its length.
ROUNDS, STEP_WORDS, STEP = 3, 4096, 0.15
#: Partitions are joined to so many shards, or to shards of so many words if that makes more: each has weights of its own to hand on.
SHARDS, SHARD_WORDS = 12, 16_000_000
COUNT_WORDS = 4_000_000
#: Tokens or weight rows that are worked on together: few enough for a processor's cache.
BLOCK = 1024
#: Feature rows with so many tokens in a step are summed one by one.
OFTEN = 32
#: Exponentials of differences up to this are normal numbers in single precision.
FAR_APART = 80.0
_EACH_CLASS = np.ones(CLASSES, dtype=np.float32)


@dataclass
class Tokens:
    """The words of several texts in a row, with an end after each text."""

    distinct: np.ndarray  # hashes of the different words, that of an end last
    which: np.ndarray  # place of each token among them
    group: np.ndarray  # class of a word by its last two bytes, before words get classes of their own
    ends: np.ndarray  # where each text's end stands

    @property
    def hashed(self) -> np.ndarray:
        return self.distinct[self.which]


def tokens_of(texts: list[str | None]) -> Tokens:
    """Words between blanks, with A-Z in lower case. A null or empty text has only its end."""
    data = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    joined = b"\n".join([b"", *data, b""])
    raw = np.frombuffer(joined, dtype=np.uint8)
    space = (raw == 32) | (raw - np.uint8(9) < 5)  # below 9 it wraps around
    first, last = np.flatnonzero(space[:-1] & ~space[1:]) + 1, np.flatnonzero(~space[:-1] & space[1:])
    before = np.where(space[last - 1], 32, raw[last - 1]).astype(np.int64)
    group = OWN_CLASSES + (before * 31 + raw[last]) * 40503 % 65536 % (CLASSES - OWN_CLASSES)
    # Most words occur many times, so each different one is hashed once. They are found with a blank after each, to be split again.
    kept = ~space
    kept[last + 1] = True
    text, starts = np.where(space, np.uint8(32), raw)[kept], np.concatenate([[0], np.cumsum(last - first + 2)])
    found = pa.Array.from_buffers(pa.large_binary(), len(last), [None, pa.py_buffer(starts), pa.py_buffer(text)]).dictionary_encode()
    distinct = np.append(hashes(b"".join(found.dictionary.buffers()[2:]).split()), END)
    words = np.searchsorted(last, np.cumsum([len(d) + 1 for d in data]))
    return Tokens(distinct, np.insert(found.indices.to_numpy(), words, len(distinct) - 1), np.insert(group, words, 0), words + np.arange(len(words)))


@dataclass
class Counts:
    """What every task knows of the training words; its size doesn't depend on the corpus."""

    tokens: int
    distinct: int
    head: np.ndarray  # hashes of the most frequent words, ascending
    head_counts: np.ndarray
    head_class: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray

    def classes(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """The class of each token, and its place among the frequent words or -1."""
        if not len(self.head):
            return tokens.group, np.full(len(tokens.group), -1)
        at = np.minimum(np.searchsorted(self.head, tokens.distinct), len(self.head) - 1)
        at = np.where(self.head[at] == tokens.distinct, at, -1)[tokens.which]
        return np.where(at >= 0, self.head_class[at], tokens.group), at

    def unseen(self) -> np.ndarray:
        """For each class, log10 of the share of an unseen word."""
        return np.log10(np.where(self.class_tokens > 0, DISCOUNT * self.class_words / np.maximum(self.class_tokens, 1), 1.0))


def count_words(docs: DataFrame) -> DataFrame:
    """`word` (hash), `kind` (class by its ending) and `n` over all texts. Tasks add up their own words first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Tokens] = []

        def counted():
            every = np.concatenate([t.distinct for t in held])
            words, first, at = np.unique(every, return_index=True, return_inverse=True)
            n = np.bincount(at, weights=np.concatenate([np.bincount(t.which, minlength=len(t.distinct)) for t in held])).astype(np.int64)
            kinds = [np.zeros(len(t.distinct), dtype=np.int32) for t in held]
            for kind, t in zip(kinds, held):
                kind[t.which] = t.group
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(np.concatenate(kinds)[first]), pa.array(n)],
                                              names=["word", "kind", "n"])

        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                held.append(tokens_of(batch.slice(first, SLICE_ROWS).column(0).to_pylist()))
                if sum(len(t.which) for t in held) > COUNT_WORDS:
                    yield counted()
        if held:
            yield counted()

    return docs.select("text").mapInArrow(run, "word long, kind int, n long").groupBy("word").agg(
        F.first("kind").alias("kind"), F.sum("n").alias("n"))


def gather(words: DataFrame) -> Counts:
    """The sums and the frequent words of a table of counts."""
    tokens, distinct = words.agg(F.sum("n"), F.count(F.lit(1))).first()
    head = words.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toArrow()
    word, kind, n = (head[c].to_numpy() for c in ("word", "kind", "n"))
    by_class = np.zeros((2, CLASSES))
    for row in words.groupBy("kind").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        by_class[:, row["kind"]] = row["n"], row["words"]
    own = {int(END.view(np.int64)): 0}
    for w in word[:2 * OWN_CLASSES].tolist():
        if len(own) < OWN_CLASSES:
            own.setdefault(w, len(own))
    classes = kind.astype(np.int64)
    for i in np.flatnonzero(np.isin(word, list(own))).tolist():
        by_class[:, kind[i]] -= n[i], 1
        classes[i] = own[int(word[i])]
        by_class[:, classes[i]] += n[i], 1
    hashed = word.view(np.uint64)
    order = np.argsort(hashed)
    return Counts(tokens or 0, distinct, hashed[order], n[order], classes[order], *by_class)


def word_rows(hashed: np.ndarray) -> np.ndarray:
    """The weight row, among those for words, of each word."""
    return ((hashed >> np.uint64(20)) % np.uint64(FEATURE_ROWS)).astype(np.uint16)


def features(words: np.ndarray, classes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Weight rows of each token: the word before it, the two classes before it, and two pairs further back.

    `words` has the tokens' `word_rows`, `ends` the places of the texts' ends. All rows fit into 16 bits, which sort quickly.
    """
    n = len(classes)
    place = np.arange(n) - np.repeat(np.concatenate([[0], ends[:-1] + 1]), np.diff(ends, prepend=-1))

    def back(values: np.ndarray, by: int) -> np.ndarray:
        """The value so many tokens earlier in the same text; before its start, that of an end."""
        out = np.zeros_like(values)
        out[by:] = values[:max(n - by, 0)]
        return np.where(place >= by, out, 0)

    one, two, three, four = (back(classes, by) for by in (1, 2, 3, 4))
    pairs = [back(words, 1), one * CLASSES + two, two * CLASSES + three, three * CLASSES + four]
    return np.stack([i * FEATURE_ROWS + p % FEATURE_ROWS for i, p in enumerate(pairs)])


def new_room() -> np.ndarray:
    """Memory for the arrays of a step, which `descend` and `class_logs` overwrite: using it again is quicker than getting new memory."""
    return np.empty((3, FEATURES * STEP_WORDS, CLASSES), dtype=np.float32)


def taken(table: np.ndarray, rows: np.ndarray, out: np.ndarray) -> np.ndarray:
    """These rows of a table, at the start of `out`."""
    return np.take(table, rows, axis=0, out=out[:len(rows)], mode="clip")  # other modes copy once more


def class_scores(weights: np.ndarray, rows: np.ndarray, out: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """Scores of all classes for tokens with these feature rows; the last weight row is the bias.

    They are shifted so that none is above 0 and each token has one whose exponential is far from vanishing.
    """
    scores = taken(weights, rows[0], out)
    for row in rows[1:]:
        scores += taken(weights, row, spare)
    scores += weights[-1]
    highest = scores.max()
    # One shift for all tokens is quicker than one for each, and as good while no two scores are far apart.
    scores -= highest if highest - scores.min() < FAR_APART else scores.max(axis=1, keepdims=True)
    return scores


def class_logs(weights: np.ndarray, rows: np.ndarray, classes: np.ndarray, room: np.ndarray) -> np.ndarray:
    """For tokens with these feature rows, the natural log of the probability of each one's class."""
    logs = np.empty(len(classes), dtype=weights.dtype)
    for low in range(0, len(classes), BLOCK):
        here = classes[low:low + BLOCK]
        scores = class_scores(weights, rows[:, low:low + BLOCK], room[0], room[1])
        own = scores[np.arange(len(here)), here]
        logs[low:low + BLOCK] = own - np.log(np.exp(scores, out=scores) @ _EACH_CLASS)
    return logs


def sums_by_row(values: np.ndarray, rows: np.ndarray, out: np.ndarray, spare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct feature rows of some tokens, and for each the sum of `values` over its tokens.

    The rows come with the most frequent first. So the second tokens of all rows that have two are added at once, then the third ones, and
    so on; only the few rows with `OFTEN` tokens or more are summed one by one.
    """
    token = np.argsort(rows, axis=1, kind="stable").ravel()  # a feature's rows all come before those of the next
    counts = np.bincount(rows.ravel())
    used = np.flatnonzero(counts)
    n = counts[used]
    by_count = np.argsort(-n.astype(np.int16), kind="stable")
    used, first, n = used[by_count], (np.cumsum(n) - n)[by_count], n[by_count]
    total = taken(values, token[first], out)
    often = np.count_nonzero(n >= OFTEN)
    for i in range(often):
        total[i] = taken(values, token[first[i]:first[i] + n[i]], spare).sum(axis=0)
    more = len(n) - np.cumsum(np.bincount(n))  # rows with more than so many tokens
    for k in range(1, n[often] if often < len(n) else 0):
        total[often:more[k]] += taken(values, token[first[often:more[k]] + k], spare)
    return used, total


def descend(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, classes: np.ndarray, room: np.ndarray) -> None:
    """One gradient step on a few tokens, scaled by each weight's gradients so far."""
    slope = room[0, :len(classes)]
    for low in range(0, len(classes), BLOCK):
        part = class_scores(weights, rows[:, low:low + BLOCK], slope[low:low + BLOCK], room[1])
        np.exp(part, out=part)
        part /= (part @ _EACH_CLASS)[:, None]
    slope[np.arange(len(classes)), classes] -= 1
    used, total = sums_by_row(slope, rows, room[1], room[2])
    for low in range(0, len(used), BLOCK):
        here, change = used[low:low + BLOCK], total[low:low + BLOCK]
        sums = taken(squares, here, room[2])
        sums += np.multiply(change, change, out=room[2, BLOCK:BLOCK + len(here)])
        squares[here] = sums
        change /= np.sqrt(sums, out=sums)
        change *= STEP
        left = taken(weights, here, room[2])
        left -= change
        weights[here] = left
    total = slope.sum(axis=0)
    squares[-1] += total * total
    weights[-1] -= STEP * total / np.sqrt(squares[-1])


def classified(docs: DataFrame, counts: Counts) -> DataFrame:
    """What the fit needs of all texts, a slice of them in each row: `classes` and `words` (see `word_rows`) of the tokens, and `ends`."""

    def start():
        def classify(texts):
            tokens = tokens_of(texts)
            classes, _ = counts.classes(tokens)
            parts = classes.astype(np.uint8), word_rows(tokens.hashed), tokens.ends.astype(np.int64)
            return [[part.tobytes()] for part in parts]

        return classify

    return map_slices(docs.select("text"), start, "classes binary, words binary, ends binary")


def fit(docs: DataFrame, counts: Counts, rounds: int = ROUNDS) -> np.ndarray:
    """The class weights, learned on all documents.

    In each round every shard goes on from the common weights over its own documents, and the results are averaged, each by its
    number of words. Spark adds up the changes row by row, so the driver gets one array, however many shards there are.
    """
    texts = saved(classified(docs, counts), "fit-classes").coalesce(max(SHARDS, counts.tokens // SHARD_WORDS))
    weights = np.zeros((FEATURES * FEATURE_ROWS + 1, CLASSES), dtype=np.float32)
    weights[-1] = np.log((counts.class_tokens + 1) / (counts.class_tokens.sum() + CLASSES))
    context = docs.sparkSession.sparkContext
    columns = [f"c{i}" for i in range(CLASSES)]
    for _ in range(rounds):
        common = context.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, squares, n, room = common.value.copy(), np.full_like(common.value, 1.0), 0, new_room()
            for batch in batches:
                for part in zip(*batch.columns):
                    classes, words, ends = (np.frombuffer(p.as_buffer(), dtype=t) for p, t in zip(part, (np.uint8, np.uint16, np.int64)))
                    classes = classes.astype(np.uint16)
                    rows = features(words, classes, ends)
                    for low in range(0, len(classes), STEP_WORDS):
                        descend(own, squares, rows[:, low:low + STEP_WORDS], classes[low:low + STEP_WORDS], room)
                    n += len(classes)
            own -= common.value
            moved = np.flatnonzero(own.any(axis=1))
            change = own[moved] * np.float32(n)
            yield pa.RecordBatch.from_arrays([pa.array(moved.astype(np.int32)), *map(pa.array, change.T.copy())], names=["row", *columns])

        changes = texts.mapInArrow(run, ", ".join(["row int", *(f"{c} float" for c in columns)]))
        total = changes.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
        common.destroy()
        if total.num_rows:
            weights = weights.copy()
            weights[total["row"].to_numpy()] += np.stack([total[c].to_numpy() for c in columns], axis=1) / counts.tokens
    return weights


def scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """`docs` without its text, with `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`, in place of any that it has.

    Both scores are log10 probabilities of the whole text with its end: `base_score` by single words with one added to each
    count, `score` by the model. Words are compared by 64-bit hashes. Without training text, every word is unseen.
    """
    words = saved(count_words(training), "word-counts")
    counts = gather(words)
    weights = fit(training, counts)
    known = docs.sparkSession.sparkContext.broadcast((counts, weights))
    rest = [c for c in docs.columns if c not in ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest)
    none = math.log10(counts.tokens + counts.distinct + 1)

    def start():
        counts, weights = known.value
        unseen = counts.unseen()
        share = np.log10(np.maximum(counts.head_counts - DISCOUNT, DISCOUNT) / np.maximum(
            counts.class_tokens[counts.head_class], 1)) if len(counts.head) else np.zeros(1)
        single = counts.head_class < OWN_CLASSES
        share[:len(single)][single] = 0.0
        base = np.log10(counts.head_counts + 1.0) if len(counts.head) else np.zeros(1)
        room = new_room()

        def score(*columns):
            *columns, texts = columns
            tokens = tokens_of(texts)
            classes, at = counts.classes(tokens)
            rows = features(word_rows(tokens.hashed), classes.astype(np.uint16), tokens.ends)
            log = class_logs(weights, rows, classes, room).astype(float) / math.log(10)
            often = at >= 0
            log += np.where(often, share[at], unseen[classes])
            first = np.concatenate([[0], tokens.ends[:-1] + 1])
            add = lambda values: np.add.reduceat(values, first)
            rare = [h[~o].view(np.int64) for h, o in zip(np.split(tokens.hashed, first[1:]), np.split(often, first[1:]))]
            return (*columns, np.diff(tokens.ends, prepend=-1), add(often.astype(np.int64)),
                    add(np.where(often, base[at], 0.0)), add(log), rare)

        return score

    scored = saved(map_slices(docs.select(*rest, "text"), start,
                              f"{fields}, n_tokens long, _known long, _base double, _score double, _rare array<long>"
                              ).withColumn("_row", F.monotonically_increasing_id()), "scored")
    # What is known of the less frequent words is added where they occur: their counts, and their share of their class.
    unseen = F.array(*[F.lit(float(DISCOUNT * n)) for n in counts.class_words])
    rare = scored.select("_row", F.explode("_rare").alias("word")).join(words, "word").groupBy("_row").agg(
        F.count(F.lit(1)).alias("_more"), F.sum(F.log10(F.col("n") + 1)).alias("_more_base"),
        F.sum(F.log10((F.col("n") - DISCOUNT) / unseen[F.col("kind")])).alias("_more_score"))
    more = lambda name: F.coalesce(name, F.lit(0))
    return scored.join(rare, "_row", "left").select(
        *rest, "n_tokens", (F.col("_known") + more("_more")).alias("n_known"), F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("_base") + more("_more_base") - F.col("n_tokens") * none).alias("base_score"),
        (F.col("_score") + more("_more_score")).alias("score"))
