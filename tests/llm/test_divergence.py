"""The divergence audit against sums over every term and pair, on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ctrkit.llm import divergence

FIELDS = "doc_id long, text string, lang string, source string, value string, rank string"
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def low(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def plain_audit(rows, top=200):
    counts, with_term, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        found = [low(t) for t in TERM.findall(text or "")]
        counts[lang, source].update(found)
        with_term[lang].update(set(found))
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        terms = [t for t, n in with_term[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in terms)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(terms)) for t in terms}

        def far(p, q):
            return (p - q) ** 2 // q

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(far(p[s][t], p[o][t]) for t in terms), o.encode(), o) for o in sources - {s}]
            words = [(-far(p[s][t], whole[t]), t.encode(), t) for t in terms if counts[lang, s][t] and p[s][t] > whole[t]]
            for part, ranks in (("pair", sorted(pairs)), ("term", sorted(words)[:top])):
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, _, item) in enumerate(ranks)}
    return out


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["The", "of", "ÄRGER", "ärger", "É", "日本", "it's", "x1y", "b"] + [f"w{c}" for c in "abcdefghijklmnopqrstuvwxyz"]
    made = [(i, " ".join(draw.choices(words[:draw.randint(3, len(words))], k=draw.randint(1, 60))), draw.choice(["en", "de", None]),
             draw.choice(["a", "b", "B", "ß", None]), "v", "r") for i in range(150)]
    odd = [(900, None, "en", "silent", None, None), (901, "", "xx", "a", None, None), (902, "12 !", "xx", None, None, None),
           (903, "The " * 50000, "en", "loud", None, None), (904, "rare", "de", "a", None, None), (904, "rare", "de", "a", None, None)]
    return made + odd


def test_matches_sums_over_all_terms(spark, rows):
    docs = spark.createDataFrame(rows, FIELDS).repartition(4)
    got = [tuple(r) for r in divergence.audit(docs).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_audit(rows)


def test_buckets_and_blocks_do_not_matter(spark, rows):
    docs = spark.createDataFrame(rows, FIELDS)
    whole = divergence.between_sources(*divergence.kept_terms(docs))
    parts = divergence.between_sources(*divergence.kept_terms(docs, block_pairs=9), bucket_entries=10)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, parts.collect()))


def test_only_the_first_terms_are_listed(spark, rows):
    got = {tuple(r) for r in divergence.audit(spark.createDataFrame(rows, FIELDS), top_terms=2).collect()}
    assert got == plain_audit(rows, top=2)


def test_empty_table(spark):
    assert divergence.audit(spark.createDataFrame([], FIELDS)).count() == 0
