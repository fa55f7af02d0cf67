"""The URL filter on made-up addresses: plain parsing and rules, every cut of a name, and names that taught nothing."""

from __future__ import annotations

import itertools
import math
import re

import pytest

from ctrkit.llm import url_filter

RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
URLS = [
    "http://a.example.org/es/1", "http://example.org/es", "https://EXAMPLE.ORG/en/12?q=/de/", "http://notexample.org/en/1", "http://org",
    "http://org/", "http://x.com/fr/", "http://x.com/FR/", "http://x.com/de/a#b", "http://x.com?/de/", "http://x.com.net/de/", "ftp://È.com/de/é",
    "no address", None, "", "://", "a://b://c/d", "http://user@h.com:80/de/", "http://x.com/de\n/x", "http://" + "a" * 5000 + "/b" * 3000,
    "http://x.com/de/a#b"]
CLEAN = ["garden", "river", "music", "history", "bread", "maps", "school", "theatre"]


def plain_judgement(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(rule), rule, verdict) for rule, verdict in RULES for name, start in [rule.split("/", 1)]
            if ("." + host).endswith("." + name) and path.startswith("/" + start)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(" ".join(CLEAN) + " cheap best online win free the of <b>",)] * 20 + [(None,)], "text string")


def test_parsing_and_rules(spark, texts):
    pages = spark.createDataFrame([(i % 19, u, "extra", 1) for i, u in enumerate(URLS)], "page_id long, url string, row string, score int")
    got = url_filter.judge(pages, texts, RULES).collect()
    want = [(i % 19, *plain_judgement(u)) for i, u in enumerate(URLS)]
    assert sorted(map(repr, ((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"] if r["rule"] else None) for r in got))) == sorted(
        map(repr, want))
    assert all(r["verdict"] in ("allow", "block") for r in got)


def test_names_are_cut_where_words_are_likeliest():
    counts, total = {"the": 50, "rapist": 1, "therapist": 20, "her": 30, "free": 9, "bets": 5}, 1000.0

    def cost(word):
        return math.log(total / counts[word]) if word in counts else math.log(total) + (len(word) - 1) * math.log(10)

    for name in ("therapist", "freebets", "freexyzbets", "herthe", "a", "thefreeher"):
        known = [(i + 1, len(w), n) for w, n in counts.items() for i in range(len(name)) if name.startswith(w, i)]
        cuts = [[name[a:b] for a, b in itertools.pairwise([0, *inner, len(name)])] for k in range(len(name))
                for inner in itertools.combinations(range(1, len(name)), k)]
        got = url_filter.likeliest_words(name, known, total)
        assert "".join(got) == name
        assert math.isclose(sum(map(cost, got)), min(sum(map(cost, cut)) for cut in cuts))
    assert url_filter.likeliest_words("freebets", [(1, 4, 9), (5, 4, 5)], total) == ["free", "bets"]


def test_unwanted_company_is_found(spark, texts):
    """Names without an unwanted word of their own are blocked if their words mostly stand beside one."""
    clean = [f"http://www.{a}{b}.net/{a}/{i}" for i, (a, b) in enumerate(itertools.permutations(CLEAN, 2))] * 5
    bad = [f"http://{a}{b}.net/{i}" for i in range(6) for a in ("cheap", "best", "free") for b in ("casino", "pills", "poker")]
    asked = {"http://cheapbestfree.net/1": "block", "http://www.breadmaps.net/5": "allow", "http://unheardof.net/": "allow"}
    pages = spark.createDataFrame(list(enumerate([*clean, *bad, *asked])), "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.judge(pages, texts).collect()}
    verdicts = [got[i]["verdict"] for i in range(len(got))]
    assert set(verdicts[:len(clean)]) == {"allow"} and set(verdicts[len(clean):-len(asked)]) == {"block"}
    assert verdicts[-len(asked):] == list(asked.values())
    assert got[len(clean)]["words"] == ["cheap", "casino", "net"]


def test_markup_is_no_text(spark):
    page = "<p>one<br>two</p><SCRIPT type='x'>\nvar three;</script ><style>four</style> five <!-- six -->"
    (row,) = spark.createDataFrame([(page,)], "html string").select(url_filter.visible_text("html")).collect()
    assert row[0].split() == ["one", "two", "five"]


def test_empty_table(spark, texts):
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string"), texts.limit(0), RULES).count() == 0
