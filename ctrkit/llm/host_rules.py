"""Quality rules by host: documents fail simple rules, and hosts whose documents mostly fail are rejected as a whole.

Only built-in functions are used. The counts of a document are taken inside its row; what is shuffled are sums for each
host, so a host with a third of all documents is no heavier than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrkit.llm.batches import saved

BLANK = r"[\\x20\\x09-\\x0D]"
WORD = r"[^\\x20\\x09-\\x0D]+"
MIN_WORDS = 50
#: A rule's limit for a document.
SYMBOLS_PER_WORD = 0.1
DUPLICATE_LINES = 0.3
#: A host is rejected if the shrunk share of its documents that fail one of the rules is above this.
HOST_LIMIT = 0.5
RULES = ("fails_length", "fails_repeats", "fails_symbols", "fails_lines")


def bind(value: str, name: str, body: str) -> str:
    """SQL that computes `value` once and names it within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def repeated_words() -> str:
    """SQL over `w` (words): the number of words inside three-word windows that occur twice or more in the row.

    A window is a number: high bits from its hash, low bits its position. Sorting brings equal windows together, where the
    words themselves are compared; the positions found are then sorted and their windows joined up, at most three
    words each. The work grows as n log n with the number of words.
    """
    window = "shiftleft(xxhash64(w[i], w[i + 1], w[i + 2]), b) | i"
    same = ("shiftright(x, b) = shiftright(s[{o}], b) AND w[at(x)] = w[at(s[{o}])] "
            "AND w[at(x) + 1] = w[at(s[{o}]) + 1] AND w[at(x) + 2] = w[at(s[{o}]) + 2]")
    place = "CAST(({v} & (shiftleft(1L, b) - 1)) AS INT)"
    for seen, plain in (("at(x)", place.format(v="x")), ("at(s[{o}])", place.format(v="s[{o}]"))):
        same = same.replace(seen, plain)
    repeated = (f"transform(filter(s, (x, k) -> (k > 0 AND {same.format(o='k - 1')}) "
                f"OR (k + 1 < size(s) AND {same.format(o='k + 1')})), x -> {place.format(v='x')})")
    covered = (f"aggregate(array_sort({repeated}), named_struct('last', -3, 'n', 0L), "
               "(a, p) -> named_struct('last', p, 'n', a.n + least(3, p - a.last)), a -> a.n)")
    windows = f"sort_array(transform(sequence(0, size(w) - 3), i -> {window}))"
    return f"CASE WHEN size(w) < 4 THEN 0L ELSE {bind('CAST(ceil(log2(size(w))) AS INT)', 'b', bind(windows, 's', covered))} END"


def text_counts(docs: DataFrame) -> DataFrame:
    """`docs` without its text, with the counts the rules need. A null text has no words, lines or symbols."""
    lines = rf"filter(split(_text, '\n', -1), l -> l RLIKE '{WORD}')"
    counted = docs.withColumn("_text", F.coalesce("text", F.lit(""))).withColumns({
        "_words": F.expr(bind(f"regexp_extract_all(_text, '{WORD}', 0)", "w",
                              f"named_struct('n', CAST(size(w) AS BIGINT), 'repeated', {repeated_words()})")),
        "_lines": F.expr(bind(lines, "l", "named_struct('n', size(l), 'unique', size(array_distinct(l)))")),
        "word_chars": F.expr(f"CAST(char_length(_text) - regexp_count(_text, '{BLANK}') AS BIGINT)"),
        "n_symbols": F.expr("CAST(regexp_count(_text, '[#*$%&|<>]') AS BIGINT)"),
    })
    return counted.select(
        "doc_id", "source", F.col("_words.n").alias("n_words"), "word_chars", "n_symbols",
        F.expr("CAST(_lines.n - _lines.unique AS BIGINT)").alias("n_dup_lines"),
        F.col("_words.repeated").alias("n_repeat_words"), F.col("_lines.n").cast("long").alias("n_lines"))


def _rules() -> dict[str, Column]:
    words = F.col("n_words")
    return {"fails_length": words < MIN_WORDS,
            "fails_repeats": 100 * F.col("n_repeat_words") > 50 * words,
            "fails_symbols": F.col("n_symbols") > SYMBOLS_PER_WORD * words,
            "fails_lines": F.col("n_dup_lines") > DUPLICATE_LINES * F.col("n_lines")}


def host_rates(judged: DataFrame, host: str = "source") -> DataFrame:
    """One row per host: documents, and the share that fails each rule, shrunk towards the share over all hosts.

    The prior of a rule is a beta distribution with the mean and the spread of the hosts' shares, less the spread that
    chance alone gives to hosts of their sizes. A host with few documents therefore stays near the mean. Documents
    without a host form none.
    """
    hosts = judged.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count(F.lit(1)).alias("n_docs"), *[F.sum(F.col(r).cast("long")).alias(r) for r in RULES])
    for rule in RULES:
        share = F.col(rule) / F.col("n_docs")
        mean = F.sum(rule) / F.sum("n_docs")
        # One row for all hosts, which Spark broadcasts.
        prior = hosts.agg(mean.alias("_mean"), (F.sum(F.col("n_docs") * share * share) / F.sum("n_docs")).alias("_square"),
                          (F.count(F.lit(1)) / F.sum("n_docs")).alias("_chance")).select(
            "_mean", (F.col("_mean") * (1 - F.col("_mean"))).alias("_most"),
            (F.col("_square") - F.col("_mean") ** 2).alias("_spread"), "_chance")
        mean_, most, spread, chance = prior.first() or (0.0, 0.0, 0.0, 0.0)
        between = max((spread or 0.0) - (most or 0.0) * (chance or 0.0), 1e-6)
        strength = min(max((most or 0.0) / between - 1, 1.0), 1e6)
        hosts = hosts.withColumn(rule + "_rate", (F.col(rule) + F.lit(strength * (mean_ or 0.0))) / (
            F.col("n_docs") + F.lit(strength)))
    return hosts


def judge(docs: DataFrame, host_limit: float = HOST_LIMIT) -> DataFrame:
    """One row per document: its counts, `base_failed`, its host's verdict and `kept`.

    `base_failed`: fewer than 50 words, or over half of the words in repeated windows. `host_rejected`: for one of the
    rules, the host's shrunk rate of failures is above `host_limit`. A document without a host is judged alone.
    """
    counts = saved(text_counts(docs).withColumns(_rules()), "text-counts")
    rates = host_rates(counts)
    worst = F.greatest(*[F.col(f"{r}_rate") for r in RULES])
    hosts = rates.select(F.col("source").alias("_host"), worst.alias("host_rate"))
    failed = F.col("fails_length") | F.col("fails_repeats")
    rejected = F.coalesce(F.col("host_rate") > host_limit, F.lit(False))
    return counts.join(hosts, F.col("source") == F.col("_host"), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & ~rejected).alias("kept"), "host_rate", rejected.alias("host_rejected"))
