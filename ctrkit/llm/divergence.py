"""How far the sources of a language differ in their words, and which words set a source apart.

Each group (a source within a language) gives every kept term a share `p`, in billionths and smoothed by one occurrence. A group
differs from another by the sum over all terms of (p - q)^2 / q, rounded down term by term: all numbers are whole, so the result is
exact and the same in every run.

Most terms are missing in most groups. So each group starts from what two groups without any term would have, corrects that for
the terms that one side has, and then goes through its own terms only: the index says which peers have a term, and the
difference is added to those peers' places in one array. Terms are dealt to buckets, each with its part of the index; what
leaves a bucket is one number for each pair of groups, however many terms they share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrkit.llm.batches import saved
from ctrkit.llm.terms import term_counts

SCALE = 1_000_000_000
#: Documents of its language that a term needs to be kept.
LEAST_DOCS = 3
TOP_TERMS = 200
#: Entries (a term in a group) of a bucket, and pairs of groups that a task adds up at once.
BUCKET_ENTRIES = 50_000
BLOCK_PAIRS = 2_000_000
GROUP = ["lang", "source"]


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + terms)), exact for any count."""
    whole = F.lit(SCALE).cast("decimal(12,0)") * (count + 1).cast("decimal(20,0)")
    return F.call_function("div", whole, (total + terms).cast("decimal(20,0)")) + 1


def distance(p, q):
    """(p - q)^2 / q, rounded down, over columns or arrays of whole numbers."""
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), q)
    return (p - q) ** 2 // q


def kept_terms(docs: DataFrame, least_docs: int = LEAST_DOCS, block_pairs: int = BLOCK_PAIRS) -> tuple[DataFrame, DataFrame]:
    """The index, one row for each group and kept term that it has, and the groups with their totals.

    Null texts, languages and sources count as empty. A group's `n` is its occurrences of kept terms, `n_terms` the number
    of terms its language keeps; groups without any term are there too. The groups of a language are cut into `blocks`, so that a block's
    pairs with all groups are no more than `block_pairs`, or one group's.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in GROUP], "text")
    # The second shuffle key is left out, so that a term's groups lie together and its language's totals need no shuffle.
    counted = term_counts(named, GROUP).repartition("lang", "term").groupBy(*GROUP, "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    counted = saved(counted.withColumns({"lang_n": F.sum("n").over(of_term), "lang_docs": F.sum("docs").over(of_term)}).where(
        (F.col("lang_docs") >= least_docs) | (F.col("term") == "")), "term-counts")
    langs = counted.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count_if(F.col("term") != "").alias("n_terms"))
    peers = F.count(F.lit(1)).over(Window.partitionBy("lang"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = saved(counted.groupBy(*GROUP).agg(F.sum("n").alias("total")).join(langs, "lang").withColumns({
        "p0": F.when(F.col("n_terms") > 0, share(F.lit(0), F.col("total"), F.greatest("n_terms", F.lit(1)))),
        "block": F.floor(place / F.greatest(F.floor(F.lit(block_pairs) / peers), F.lit(1))).cast("int")}).withColumn(
        "blocks", F.max("block").over(Window.partitionBy("lang")) + 1), "term-groups")
    index = counted.where(F.col("term") != "").drop("lang_docs").join(groups, GROUP).select(
        *GROUP, "term", "blocks", share(F.col("n"), F.col("total"), F.col("n_terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")).alias("lang_p"))
    return saved(index, "term-index"), groups


def accumulate(term: np.ndarray, group: np.ndarray, p: np.ndarray, p0: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each `wanted` group and every group, the sum over these terms of their distance less that of two groups without the term.

    `term`, `group` and `p` are the entries of the index, numbered from 0; `p0` is each group's share of a term it hasn't.
    """
    by_term = np.argsort(term, kind="stable")
    starts = np.searchsorted(term[by_term], np.arange(term.max(initial=-1) + 2))
    peers, peer_p = group[by_term], p[by_term]
    by_group = np.argsort(group, kind="stable")
    rows = np.searchsorted(group[by_group], np.arange(len(p0) + 1))
    # Equal shares of a group give equal corrections: each counts once, times the terms that have it.
    pairs, times = np.unique(np.stack([group, p]), axis=1, return_counts=True)
    sums = np.zeros((len(wanted), len(p0)), dtype=np.int64)
    for here, g in zip(sums, wanted):
        own_p0 = p0[g]
        none = distance(own_p0, p0)
        np.add.at(here, pairs[0], times * (distance(own_p0, pairs[1]) - none[pairs[0]]))
        for own_p, n in zip(pairs[1][pairs[0] == g], times[pairs[0] == g]):
            here += n * (distance(own_p, p0) - none)
        own = by_group[rows[g]:rows[g + 1]]
        first, size = starts[term[own]], starts[term[own] + 1] - starts[term[own]]
        at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        q, peer, own_p = peer_p[at], peers[at], np.repeat(p[own], size)
        np.add.at(here, peer, distance(own_p, q) - distance(own_p, p0[peer]) - distance(own_p0, q) + none[peer])
    return sums


def _bucket_sums(key: tuple, index: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    names = groups["source"].to_numpy()
    wanted = np.flatnonzero(groups["block"] == key[2])
    sums = accumulate(pd.factorize(index["term"])[0], pd.Index(names).get_indexer(index["source"]), index["p"].to_numpy(np.int64),
                      groups["p0"].to_numpy(np.int64), wanted)
    return pd.DataFrame({"lang": key[0], "source": np.repeat(names[wanted], len(names)), "item": np.tile(names, len(wanted)),
                         "value": sums.ravel()})


def between_sources(index: DataFrame, groups: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """`lang`, `source`, `item` (each other source of the language) and `value`, how far the source is from it."""
    n = index.count() // bucket_entries + 1
    of_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("of_block")
    cells = index.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.lit(n)).alias("bucket"), of_block)
    everywhere = groups.where("n_terms > 0").withColumn("bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast(
        "long")))).select("lang", "source", "p0", "block", "bucket", of_block)
    key = ["lang", "bucket", "of_block"]
    sums = cells.groupBy(*key).cogroup(everywhere.groupBy(*key)).applyInPandas(
        _bucket_sums, "lang string, source string, item string, value bigint").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"))
    peers = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    pairs = groups.join(peers, "lang").where("source != item").join(sums, ["lang", "source", "item"], "left")
    none = F.col("n_terms") * distance(F.col("p0"), F.col("q0"))
    return pairs.select("lang", "source", "item", F.coalesce(none + F.coalesce("value", F.lit(0)), F.lit(0)).alias("value"))


def ranked(df: DataFrame, top: int | None = None) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    found = df.withColumn("rank", F.row_number().over(order))
    return found if top is None else found.where(F.col("rank") <= top)


def audit(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """For each source of each language its distance to every other source there (`part` is 'pair'), and the terms it has more of
    than its language as a whole (`part` is 'term', the `top_terms` with the largest distance), ranked from the largest.

    Needs `text`, `lang` and `source`; other columns are ignored. Nulls count as empty, repeated rows each time, and equal values
    are ranked by item. A source without terms has distances too; if a language keeps no term, they are 0.
    """
    index, groups = kept_terms(docs, least_docs)
    terms = index.where("p > lang_p").select(*GROUP, F.col("term").alias("item"), distance(F.col("p"), F.col("lang_p")).alias("value"))
    parts = [("pair", ranked(between_sources(index, groups))), ("term", ranked(terms, top_terms))]
    pairs, words = [df.select(*GROUP, F.lit(name).alias("part"), "item", "value", "rank") for name, df in parts]
    return pairs.unionByName(words)
