"""A vocabulary that grows day by day, against the same rules in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from ctrkit.operators import vocab_store
from ctrkit.plans import mobile
from ctrkit.sources.logs import read_mobile_ad_log
from ctrkit.spec import MOBILE_FIELDS, mobile_policy, shop_policy


def _grown(parts, fields, start, next_id, least):
    """Ids and counts after all parts, the first of which `start` was fitted on."""
    ids, counts = {key: (i, None) for key, i in start.items()}, Counter()
    for step, rows in parts:
        counts.update((f, r[f]) for r in rows for f in fields if r[f] is not None)
        new = [k for k, n in counts.items() if n >= least and k not in ids]
        for key in sorted(new, key=lambda k: (fields.index(k[0]), -counts[k], k[1].encode())):
            ids[key] = (next_id, step)
            next_id += 1
    return {(*key, *found, counts[key]) for key, found in ids.items()}


def test_new_values_get_the_next_ids(spark, scratch):
    def rows(text):
        return spark.createDataFrame([(a if a != "-" else None, "x") for a in text], "a string, b string")

    vocab_store.start(rows("ppq-"), ["a", "b"], mobile_policy(2), scratch)
    # Field a holds the rare id 0 and p, field b its rare id 2 and x: the next free id is 4.
    vocab_store.add(rows("qrzzzé-"), ["a", "b"], "1", scratch)
    vocab_store.add(rows("rrééa-"), ["a", "b"], "2", scratch)
    vocab_store.add(rows(""), ["a", "b"], "3", scratch)
    got = {(r["field"], r["value"], r["feature_id"], r["added"], r["cnt"]) for r in vocab_store.vocabulary(spark, scratch).collect()}
    assert got == {("a", "p", 1, None, 2), ("b", "x", 3, None, 17), ("a", "z", 4, "1", 3), ("a", "q", 5, "1", 2), ("a", "r", 6, "2", 3),
                   ("a", "é", 7, "2", 3)}
    with pytest.raises(ValueError, match="doesn't follow"):
        vocab_store.add(rows("p"), ["a", "b"], "2", scratch)
    with pytest.raises(ValueError, match="has been started"):
        vocab_store.start(rows("p"), ["a", "b"], mobile_policy(2), scratch)


def test_a_store_must_be_started(spark, scratch):
    empty = spark.createDataFrame([], "a string")
    with pytest.raises(ValueError, match="start one first"):
        vocab_store.add(empty, ["a"], "1", f"{scratch}/none")
    with pytest.raises(ValueError, match="start one first"):
        vocab_store.vocabulary(spark, f"{scratch}/none")
    with pytest.raises(ValueError, match="one minimum count"):
        vocab_store.start(empty, ["a"], shop_policy(), f"{scratch}/none")


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_the_mobile_log_day_by_day(spark, request, scratch, folder):
    data = request.getfixturevalue(folder)
    fields = list(MOBILE_FIELDS)
    rows = [r.asDict() for r in read_mobile_ad_log(spark, data).collect()]
    parts = {}
    for r in rows:
        late = r["hour"] is not None and r["hour"] >= mobile.HOLDOUT_HOUR
        parts.setdefault(r["hour"][:6] if late else "", []).append(r)
    days = sorted(parts)
    assert len(days) > 1
    # Stopped after the first day, then resumed from what was written.
    first = mobile.refresh_vocabulary(spark, data, until=days[1], out_dir=scratch).collect()
    got = mobile.refresh_vocabulary(spark, data, out_dir=scratch).collect()
    start = {(r["field"], r["value"]): r["feature_id"] for r in got if r["added_day"] is None}
    counts = Counter((f, r[f]) for r in parts.get("", []) for f in fields if r[f] is not None)
    kept = Counter(f for (f, _), n in counts.items() if n >= 5)
    assert set(start) == {k for k, n in counts.items() if n >= 5}
    want = _grown([(d or None, parts[d]) for d in days], fields, start, sum(kept.values()) + len(fields), 5)
    assert {tuple(r[c] for c in ("field", "value", "feature_id", "added_day", "cnt")) for r in got} == want
    assert len(got) == len(want)
    ids = {(r["field"], r["value"]): r["feature_id"] for r in got}
    assert all(ids[r["field"], r["value"]] == r["feature_id"] for r in first)
