"""Language identification by compression.

For each language a Zstandard dictionary is filled with raw text in that language. A text is compressed with every
dictionary; the one that makes it smallest names its language. If the runner-up does about as well, the answer is
marked as rejected.
"""

from __future__ import annotations

import math
import re

import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrkit.llm.batches import worked_out

UNKNOWN = "und"
#: Bounds of the labelled sample: rows for each language, and bytes kept of them in its dictionary.
SAMPLE_DOCS = 96
DICTIONARY_BYTES = 60_000
LEVEL = 6
#: Saved bytes against the runner-up that make the answer three times as likely.
BYTES_PER_STEP = 4.0
#: Bytes by which the runner-up must be larger. Of 4,000 labelled texts that taught nothing, this rejects 25 of 31 wrong answers and 7 of
#: 3,969 right ones.
LEAST_MARGIN = 3
_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The words of a text in lower case, one blank apart: layout, numbers and signs say nothing about a language."""
    return _NO_LETTERS.sub(" ", text.lower()).encode("utf-8", "surrogatepass")


def learn(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Dictionary text by language, from `text` and `lang` of a bounded sample of labelled rows.

    Each row gives a part of its text, an equal share of the dictionary at most, from a place chosen by hash: many texts open with menus or
    notices in another language. The sample is the parts that hash lowest, each taken once however many rows have it, so it depends
    neither on copies nor on partitions or order. Rows without text or language teach nothing.
    """
    share = max(1, dictionary_bytes // sample_docs)
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - share + 1, F.lit(1))).cast("int") + 1
    rows = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        "lang", F.col("text").substr(start, F.lit(share)).alias("text")).withColumn("_h", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("_h")
    # At most `sample_docs` hashes for each language: small enough to be sent to every task.
    lowest = rows.select("lang", "_h").distinct().withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= sample_docs)
    sample = rows.join(F.broadcast(lowest), ["lang", "_h"]).groupBy("lang", "_n").agg(F.min("text").alias("text")).collect()
    texts: dict[str, list[str]] = {}
    for row in sorted(sample, key=lambda r: (r["lang"], r["_n"])):
        texts.setdefault(row["lang"], []).append(row["text"])
    return {lang: letters(" ".join(t))[:dictionary_bytes] for lang, t in texts.items()}


class Compressors:
    """One compressor for each language."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = LEVEL):
        self.languages = sorted(dictionaries)
        self.by_language = []
        for language in self.languages:
            raw = zstandard.ZstdCompressionDict(dictionaries[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=level)
            self.by_language.append(zstandard.ZstdCompressor(level=level, dict_data=raw, write_content_size=False,
                                                             write_dict_id=False))

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """The language, a score from 0 to 1 (the share of belief in it if saved bytes are evidence) and the bytes saved against the
        runner-up, which are without bound if no other language is known."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0, 0.0
        data = letters(text)
        sizes = [len(c.compress(data)) for c in self.by_language]
        least = min(sizes)
        belief = 1 / sum(math.exp(max(-700.0, (least - s) / BYTES_PER_STEP)) for s in sizes)
        return self.languages[sizes.index(least)], belief, sorted([*sizes, math.inf])[1] - least


def verdict(text: Column, dictionaries: dict[str, bytes], least_margin: float = LEAST_MARGIN) -> Column:
    """A struct of `lang_pred`, `score` and `accepted` for a text.

    `lang_pred` is `und` with score 0 if the text is null or has no letter. Of languages that compress equally well, the
    first by name is named. `accepted` is false for `und` and if the runner-up takes less than `least_margin` bytes more.
    """
    def start():
        compressors = Compressors(dictionaries)

        def predict(texts):
            found = [compressors.predict(t) for t in texts]
            return [f[0] for f in found], [f[1] for f in found], [f[0] != UNKNOWN and f[2] >= least_margin for f in found]

        return predict

    return worked_out({"text": text}, start, "lang_pred string, score double, accepted boolean")


def identify(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = LEAST_MARGIN) -> DataFrame:
    """`docs` with the `verdict` on its text as columns `lang_pred`, `score` and `accepted`, in place of any that it has."""
    found = verdict(F.col("text"), dictionaries, least_margin)
    return docs.withColumns({name: found[name] for name in ("lang_pred", "score", "accepted")})
