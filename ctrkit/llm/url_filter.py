"""Allow or block web addresses: by rules for hosts and paths, and elsewhere by the words that their names are made of.

Host names run words together, so they are split first: of all ways to cut a name, the one whose words are most likely is
taken, by how often each word occurs in a collection of texts. The words of host and path then go to a naive Bayes classifier. It
learns from the addresses themselves: those with an unwanted word in their host are its examples of what to block, and so it
finds others by the company such words keep.

A name's possible words are looked up by a join, so the collection can have any number of words; each different name is split once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrkit.llm.batches import map_slices, saved
from ctrkit.llm.terms import term_counts

#: Words in host names that nobody wants in a text corpus: betting, pornography, pharmacy spam and advertising.
UNWANTED = ("ads", "adult", "bet", "bets", "betting", "casino", "gambling", "lottery", "pills", "poker", "porn", "sex", "slots", "spam",
            "viagra", "xxx")
#: How often each unwanted word is taken to occur at least, as a share of all words.
UNWANTED_SHARE = 1e-4
#: Letters of the longest known word, and of the longest name that is split: the limit for a part of a host name.
LONGEST_WORD = 20
LONGEST_NAME = 63
#: Words that each class is given beforehand, in the proportions of all addresses.
SMOOTHING_WORDS = 100
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NAME = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
_MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>"


def visible_text(html: Column | str) -> Column:
    """A page's text without its markup, scripts and styles."""
    return F.regexp_replace(html, _MARKUP, " ")


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """What lies between `://` and the path, with A-Z in lower case, and the path up to `?` or `#`. Both are empty without `://`."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """`rule` and `verdict` of the longest rule that fits, or null.

    A rule is a host in lower case with the start of a path, like `example.org/en/`; it also holds for all subdomains. Of rules of
    one length the last by name wins. The list becomes part of the query, so it should have thousands of rules at most.
    """
    found = F.array(*[F.when(
        ((host == name) | host.endswith("." + name)) & path.startswith(start),
        F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
        for rule, verdict in rules for name, start in [(rule.partition("/")[0], "/" + rule.partition("/")[2])]])
    return F.array_max(found) if rules else F.lit(None).cast("struct<length int, rule string, verdict string>")


def word_frequencies(texts: DataFrame) -> DataFrame:
    """`word` and its occurrences `n` in `text`, over words that are short enough to be looked for in names."""
    counts = term_counts(texts, []).where(F.length("term").between(1, LONGEST_WORD)).groupBy(F.col("term").alias("word")).agg(
        F.sum("n").alias("n"))
    return saved(counts, "word-frequencies")


def likeliest_words(name: str, known: list, total: float) -> list[str]:
    """The cut of `name` whose words are most likely. `known` has (start from 1, length, occurrences) of its known words.

    A stretch that is no known word is ten times less likely for each further letter.
    """
    if len(name) > LONGEST_NAME:
        return [name]
    cost = {(start - 1, start - 1 + length): math.log(total / n) for start, length, n in known}
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(min((best[start][0] + min(cost.get((start, end), math.inf), math.log(total) + (end - start - 1) * math.log(10)), start)
                        for start in range(end)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def split_names(names: DataFrame, frequencies: DataFrame) -> DataFrame:
    """`name` and its `words`, for a table of different names."""
    total = float(frequencies.agg(F.sum("n")).first()[0] or 1)
    unwanted = names.sparkSession.createDataFrame([(w, math.ceil(total * UNWANTED_SHARE)) for w in UNWANTED], "word string, n long")
    frequencies = frequencies.unionByName(unwanted).groupBy("word").agg(F.max("n").alias("n"))
    stretches = F.expr(f"""flatten(transform(sequence(1, length(name)), s -> transform(
        sequence(1, least({LONGEST_WORD}, length(name) - s + 1)), l -> struct(s AS start, l AS length, substr(name, s, l) AS word))))""")
    short = F.length("name") <= LONGEST_NAME
    looked_up = names.where(short).select("name", F.inline(stretches)).join(frequencies, "word", "left").groupBy("name").agg(
        F.collect_list(F.when(F.col("n").isNotNull(), F.struct("start", "length", "n"))).alias("known"))
    whole = names.where(~short).select("name", F.array(F.col("name")).alias("words"))

    def start():
        return lambda name, known: [name, [likeliest_words(n, [tuple(k.values()) for k in ks], total + 1) for n, ks in zip(name, known)]]

    return map_slices(looked_up, start, "name string, words array<string>").unionByName(whole)


def address_words(urls: DataFrame, frequencies: DataFrame) -> DataFrame:
    """`row` and its `words`, those of the host first; words of the path start with a slash. Needs `row`, `host` and `path`."""
    def names(c: str) -> Column:
        return F.regexp_extract_all(F.translate(c, _UPPER, _LOWER), F.lit(_NAME), F.lit(0))

    def tagged(c: str, sign: str) -> Column:
        return F.transform(names(c), lambda name: F.struct(F.lit(sign).alias("sign"), name.alias("name")))

    parts = urls.select("row", F.posexplode(F.concat(tagged("host", ""), tagged("path", "/"))).alias("at", "part")).select(
        "row", "at", "part.*")
    words = saved(split_names(parts.select("name").distinct(), frequencies), "split-names")
    here = F.transform("words", lambda w: F.concat(F.col("sign"), w))
    return parts.join(words, "name").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", here.alias("words")))).alias(
        "parts")).select("row", F.flatten("parts.words").alias("words"))


def learn(examples: DataFrame) -> tuple[DataFrame, float]:
    """The weight of each `word`, positive if it speaks for blocking, and the weight of an address without words.

    `examples` has `words` and `blocked`. A word's share in each class is smoothed towards its share in all addresses, so rare words
    say little.
    """
    counts = examples.select(F.explode("words").alias("word"), "blocked").groupBy("word").agg(
        F.count_if("blocked").alias("b"), F.count_if(~F.col("blocked")).alias("a"))
    b, a = [float(n or 0) for n in counts.agg(F.sum("b"), F.sum("a")).first()]
    blocked, allowed = examples.agg(F.count_if("blocked"), F.count_if(~F.col("blocked"))).first()
    usual = SMOOTHING_WORDS * (F.col("a") + F.col("b")) / F.lit(max(a + b, 1.0))
    weight = F.log((F.col("b") + usual) / (b + SMOOTHING_WORDS)) - F.log((F.col("a") + usual) / (a + SMOOTHING_WORDS))
    return counts.select("word", weight.alias("weight")), math.log((blocked + 1) / (allowed + 1))


def judge(pages: DataFrame, texts: DataFrame, rules: Sequence[tuple[str, str]] = (), unwanted: Sequence[str] = UNWANTED,
          key: str = "page_id") -> DataFrame:
    """For each row of `pages` its `host` and `path`, the `rule` that fits and the `verdict`, `allow` or `block`.

    The verdict is the rule's, or else follows from `score`, the log odds that the address is unwanted. `words` are those of
    host and path. `texts` (column `text`) teaches how frequent words are. An address that is null or has no `://` has no
    words, and is blocked only if most addresses are. Keys can be missing or repeated; other columns are ignored.
    """
    host, path = host_and_path("url")
    urls = saved(pages.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), host.alias("host"), path.alias(
        "path")), "urls")
    words = address_words(urls, word_frequencies(texts))
    examples = saved(words.withColumn("blocked", F.arrays_overlap("words", F.array(*map(F.lit, unwanted)))), "url-words")
    weights, start = learn(examples)
    scores = examples.select("row", F.explode("words").alias("word")).join(weights, "word").groupBy("row").agg(
        F.sum("weight").alias("weight"))
    found = urls.join(examples.select("row", "words"), "row", "left").join(scores, "row", "left").select(
        "key", "host", "path", fitting_rule(F.col("host"), F.col("path"), rules).alias("found"),
        (F.coalesce("weight", F.lit(0.0)) + start).alias("score"), F.coalesce("words", F.array().cast("array<string>")).alias("words"))
    verdict = F.coalesce("found.verdict", F.when(F.col("score") > 0, "block").otherwise("allow"))
    return found.select(F.col("key").alias(key), "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "score",
                        "words")
