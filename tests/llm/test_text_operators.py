"""Text operators against plain brute-force versions, exact round trips and held-out accuracy, on small invented rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import struct
import zlib
from collections import Counter

import numpy as np
import pytest

from ctrkit.llm import (byte_bpe, fingerprints, host_rules, id_store, language, licenses, maxent, mixing, near_duplicates,
                        repeated_spans)
from ctrkit.llm.graph import connected
from ctrkit.session import run_dir

FIELDS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the of and to in is that it was for on are with as his they be at one have this".split(),
         "de": "der die und den von das mit sich des auf ist im dem nicht ein eine als auch es an".split()}


def invented(n: int, seed: int = 1, length: int = 120) -> list[tuple]:
    """Made-up texts of random words in two languages, with the odd rows every operator has to bear."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        lang = "en" if i % 3 else "de"
        words = [draw.choice(WORDS[lang]) + draw.choice(["", "", "en", "s", "er"]) for _ in range(draw.randint(5, length))]
        text = " ".join(w + draw.choice(["", "", "", "", ".", ",", "\n"]) for w in words)
        rows.append((i, text, lang, f"host{i % 4}" if i % 7 else None, len(text)))
    return rows


ODD = [(900, None, None, None, None), (901, "", "en", "host1", 0), (902, " \n\t ", None, "host2", 4), (903, "one", "en", None, 3),
       (904, "one", "en", None, 3), (905, "ß 日本 \U0001F600 \x00 it's 3.5", "xx", "host3", 17), (906, "### !!! 12", None, "host1", 10),
       (907, "word " * 30000, "en", "host1", 150000)]


@pytest.fixture(scope="module")
def rows():
    made = invented(120)
    copy = [(500 + i, made[i][1], *made[i][2:]) for i in range(20)]
    near = [(600 + i, made[i][1] + " tail", *made[i][2:]) for i in range(20, 40)]
    return made + copy + near + ODD


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, FIELDS).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], FIELDS)


def words(text):
    return (text or "").encode().lower().split()


def test_every_operator_takes_an_empty_table(empty):
    assert fingerprints.edit_likeness(empty).count() == 0
    assert licenses.license_scan(empty).count() == 0
    assert host_rules.judge(empty).count() == 0
    assert near_duplicates.components(empty).count() == 0
    assert language.identify(empty, language.learn(empty)).count() == 0
    assert mixing.mixed_words(empty).count() == 0
    assert byte_bpe.round_trip(empty, byte_bpe.rank_file()).count() == 0
    assert maxent.scores(empty.select("doc_id", "text"), empty).count() == 0
    assert repeated_spans.without_repeats(empty).count() == 0


def test_fingerprints_follow_the_next_lower_id(docs, rows):
    texts = {r[0]: r[1] or "" for r in rows}
    order = sorted(texts, reverse=True)
    got = {r["doc_id"]: r for r in fingerprints.edit_likeness(docs).collect()}
    assert len(got) == len(rows)
    for i, following in zip(order, order[1:] + order[:1]):
        half = len(texts[i]) // 2
        edited = texts[i][:len(texts[i]) - half] + texts[following][:half]
        row = got[i]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["n_chars"] == len(texts[i])
        assert row["fingerprint"] == fingerprints.digest(texts[i])
        assert row["near_next"] == fingerprints.likeness(row["fingerprint"], fingerprints.digest(texts[following]))
        assert 0 <= row["near_edited"] <= 1
    assert got[903]["fingerprint"] == got[904]["fingerprint"]


def test_half_edited_texts_stay_closer_than_others(spark):
    docs = spark.createDataFrame([r for r in invented(60, 5, 400) if len(r[1]) > 600], FIELDS)
    got = fingerprints.edit_likeness(docs).collect()
    assert np.mean([r["near_edited"] > r["near_next"] for r in got]) > 0.9


def test_license_scan(spark):
    texts = ["A first line.\nreleased under the mit license\nmore", "The weather is fine today.",
             "This work is licensed under the GNU General Public License, version 2.1.", None, ""]
    got = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    assert [r["best_license"] for r in got.collect()] == ["MIT", None, "GPL", None, None]


def test_each_notice_states_its_own_licence_alone(spark):
    """Alone, within a sentence, and as a source file's comment."""
    notices = [(name, text) for name, texts in licenses.NOTICES.items() for text in texts]
    around = ["{}", "Copyright 2020 Acme. {} All rights reserved by the town of Springfield and its people.", "# A module.\n# {}\nimport this"]
    texts = [shape.format(text) for _, text in notices for shape in around]
    got = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    wrong = [(texts[i], r["licenses"]) for i, r in enumerate(got) if r["licenses"] != [notices[i // len(around)][0]]]
    assert not wrong


def test_a_denied_or_unknown_licence_is_none(spark):
    texts = ["This work is not licensed under the MIT License.", "It isn't licensed under the Apache License, Version 2.0. Ask us.",
             "Licensed under the Acme License.", "This work is licensed under the GNU Free Documentation License, version 3."]
    got = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["licenses"] for r in got] == [[]] * len(texts)


def test_license_scan_finds_notices_within_larger_passages(spark):
    mit = licenses.NOTICES["MIT"][2].split()
    comment = "\n".join(f" * {' '.join(mit[i:i + 9])}" for i in range(0, len(mit), 9))
    filler = " ".join(f"word{i}" for i in range(300))
    texts = ["Copyright 2020 Acme. Licensed under the MIT License. All rights reserved.", f"/*\n * {filler}\n{comment}\n * {filler}\n */",
             f"{filler} This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License. {filler}",
             f"{filler} licensed under the terms of the city {filler}"]
    got = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    assert [r["licenses"] for r in got.collect()] == [["MIT"], ["MIT"], ["CC-BY-SA"], []]


def repeated_words(found):
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    uses = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if uses[w] > 1 for k in range(3)})


def test_host_rules_count_as_plain_python_does(docs, rows):
    got = {r["doc_id"]: r for r in host_rules.judge(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        found = [w.decode() for w in (text or "").encode().split()]
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        row, repeats = got[i], repeated_words(found)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(found), sum(map(len, found)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), repeats)
        assert row["base_failed"] == (len(found) < 50 or 100 * repeats > 50 * len(found))


def test_a_failing_host_takes_its_documents_along(spark):
    fine = " ".join(f"w{i}" for i in range(80))
    made = [(i, fine if i % 10 == 0 else "short", "en", "bad", 0) for i in range(100)]
    made += [(100 + i, fine if i % 10 else "short", "en", f"good{i % 5}", 0) for i in range(500)]
    got = {r["doc_id"]: r["kept"] for r in host_rules.judge(spark.createDataFrame(made, FIELDS)).collect()}
    assert not any(got[i] for i in range(100))
    assert sum(got[100 + i] for i in range(500)) == 450


def test_components_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = words(text)
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    got = near_duplicates.components(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == root
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_connected_joins_long_chains(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 102), (101, 102), (7, 3)]
    got = {r["node"]: r["root"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 102: 100}


def test_language_on_held_out_texts(spark):
    train = spark.createDataFrame(invented(80, 2), FIELDS)
    test = spark.createDataFrame(invented(80, 3) + ODD, FIELDS)
    got = language.identify(test, language.learn(train)).collect()
    told = [r for r in got if r["doc_id"] < 900]
    assert np.mean([r["lang"] == r["lang_pred"] for r in told]) > 0.95
    assert {r["doc_id"] for r in got if r["lang_pred"] == "und"} == {900, 901, 902, 906}
    assert all(0 <= r["score"] <= 1 for r in got)


def test_texts_that_two_languages_fit_equally_well_are_rejected(spark):
    known = {lang: " ".join(w * 3).encode() for lang, w in WORDS.items()}
    known["same"] = known["en"]
    docs = spark.createDataFrame([(" ".join(WORDS["en"]),), (" ".join(WORDS["de"]),)], "text string")
    assert [r["accepted"] for r in language.identify(docs.coalesce(1), known).collect()] == [False, True]
    del known["same"]
    assert all(r["accepted"] for r in language.identify(docs, known).collect())


def test_a_dictionary_learns_more_than_how_texts_open(spark):
    """Made-up German texts that all open with an English menu."""
    rows = [(i, "menu " * 400 + " ".join(f"{w}{'abcdefghij'[i % 10]}" for w in WORDS["de"] * 40), "de", None, 0) for i in range(40)]
    learned = language.learn(spark.createDataFrame(rows, FIELDS))["de"]
    assert learned.count(b"menu") < 0.8 * len(learned.split())


def test_copies_of_a_text_do_not_fill_a_dictionary(spark):
    made = invented(60, 4)
    copies = [(1000 + i, *made[i % 6][1:]) for i in range(300)]
    alone, among_copies = (language.learn(spark.createDataFrame(r, FIELDS), sample_docs=8) for r in (made, made + copies))
    assert alone == among_copies and set(alone) == {"en", "de"}


def test_mix_meets_its_targets(docs, rows):
    got = mixing.mixed_words(docs).collect()
    assert len(got) == len(rows)
    size = {r[0]: len(words(r[1])) for r in rows}
    assert all(r["size"] == size[r["doc_id"]] and 0 <= r["taken"] <= 2 * r["size"] for r in got)
    source = {r[0]: r[3] for r in rows}
    names = sorted({s for s in source.values() if s}) + [None]
    total = {s: sum(size[i] for i in size if source[i] == s) for s in names}
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while True:
        left = 1.5 * sum(total.values()) - sum(target.values())
        over = {s for s in open_ if left * weight[s] / sum(weight[o] for o in open_) > 2 * total[s]}
        if not over:
            break
        target |= {s: 2 * total[s] for s in over}
        open_ -= over
    target |= {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
    for s in names:
        mine = [r for r in got if source[r["doc_id"]] == s]
        assert mine[0]["target"] == pytest.approx(target[s])
        assert sum(r["taken"] for r in mine) == pytest.approx(target[s], abs=2)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mixed_words(docs.repartition(3)).collect()))


def test_the_mixed_documents_hold_every_source_early(docs):
    got = mixing.mixed_documents(docs).collect()
    assert max(Counter(r["doc_id"] for r in got).values()) == 2
    assert got[0].asDict().keys() == set(docs.columns)


def own_tokens():
    import base64

    import tiktoken

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(byte_bpe.rank_file(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_byte_bpe_equals_the_library_on_any_mixture_of_characters():
    draw, encode = random.Random(4), own_tokens()
    parts = ["'", "s", "t", "re", "ve", "ll", " ", "  ", "\n", "\t", "1", "²", "!", "\0", "é", "日", "\U0001F600", "'re", "\x85", "S"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(3000)]
    known = byte_bpe.vocabulary(byte_bpe.rank_file())
    for text, ids in zip(texts, known.encode(texts)):
        assert ids.tolist() == encode(text)
        assert known.decode(ids) == text.encode()


def test_byte_bpe_round_trip(docs, rows):
    encode = own_tokens()
    got = {r["doc_id"]: r for r in byte_bpe.round_trip(docs, byte_bpe.rank_file()).collect()}
    for i, text, *_ in rows:
        ids = encode(text or "")
        assert tuple(got[i]) == (i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                                 hashlib.sha256((text or "").encode()).hexdigest())


def test_language_model_counts_and_probabilities(docs, rows):
    told = docs.select("doc_id", "text")
    got = {r["doc_id"]: r for r in maxent.scores(told, told.where("doc_id % 2 = 0")).collect()}
    seen = Counter(w for i, t, *_ in rows if i % 2 == 0 for w in [*words(t), b"\n"])
    n, distinct = sum(seen.values()), len(seen)
    for i, text, *_ in rows:
        tokens = [*words(text), b"\n"]
        base = sum(math.log10((seen[w] + 1) / (n + distinct + 1)) for w in tokens)
        row = got[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(w in seen for w in tokens), n)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] < 0


def test_language_model_learns_the_order_of_words(spark):
    """Texts repeat twenty words in a fixed order, from anywhere on; single-word counts can't tell the next one."""
    names = [f"word{i}" for i in range(20)]
    texts = [" ".join(names[(i + k) % 20] for k in range(100)) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = maxent.scores(docs.where("doc_id >= 200"), docs.where("doc_id < 200")).collect()
    assert len(got) == 100
    assert sum(r["score"] for r in got) > 0.5 * sum(r["base_score"] for r in got)


def test_language_model_learns_from_every_document(spark):
    """Each of four texts has words in an order of its own, which no other of the many documents teaches."""
    texts = [" ".join(f"{start}{k % 5}" for k in range(400)) for start in "abcd"]
    docs = spark.createDataFrame([(t,) for t in texts * 40 + ["other"] * 50_000], "text string")
    got = maxent.scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), docs.repartition(4)).collect()
    assert len(got) == 4 and all(r["score"] > 0.3 * r["base_score"] for r in got)


def test_language_model_step_adds_up_every_token():
    """A gradient step equals one that adds token by token, for rare, frequent and constant feature rows."""
    draw = np.random.default_rng(5)
    for n, kinds in ((1, 1), (700, 1), (3000, 40), (4096, 4096)):
        rows = np.stack([i * maxent.FEATURE_ROWS + draw.integers(0, kinds, n) for i in range(maxent.FEATURES)])
        classes = draw.integers(0, maxent.CLASSES, n)
        weights = draw.normal(0, 30 if n == 700 else 1, (maxent.FEATURES * maxent.FEATURE_ROWS + 1, maxent.CLASSES)).astype(np.float32)
        scores = weights[rows].sum(axis=0, dtype=float) + weights[-1]
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        room = maxent.new_room()
        logs = maxent.class_logs(weights, rows, classes, room)
        assert logs == pytest.approx(np.log(np.maximum(chance[np.arange(n), classes], 1e-300)), rel=1e-3, abs=1e-3)
        chance[np.arange(n), classes] -= 1
        total = np.zeros(weights.shape)
        for row in rows:
            np.add.at(total, row, chance)
        total[-1] = chance.sum(axis=0)
        squares = np.ones_like(weights)
        want = weights - maxent.STEP * total / np.sqrt(1 + total ** 2)
        maxent.descend(weights, squares, rows, classes, room)
        assert np.allclose(weights, want, atol=1e-3) and np.allclose(squares, 1 + total ** 2, rtol=1e-3, atol=1e-3)


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(3).integers(-2 ** 62, 2 ** 62, 5000))
    assert sorted(id_store.PerfectHash.of(keys).slots(keys)) == list(range(len(keys)))


def test_id_store_returns_what_the_tokenizer_gave(spark, docs, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    path = run_dir(spark, "test-ids")
    id_store.write(docs, file, path, shard_tokens=2000)
    shards = spark.read.parquet(path)
    got = {r["doc_id"]: tuple(r) for r in id_store.read_digests(shards).collect()}
    before = 0
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert got[i] == (i, before, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        before += len(ids)
    wanted = spark.createDataFrame([(0,), (777,)], "doc_id long")
    found = {r["doc_id"]: r["ids"] for r in id_store.look_up(shards, wanted).collect()}
    assert found == {0: [*tokenizer.encode(rows[0][1], add_special_tokens=False).ids, 1], 777: None}


def test_repeated_passages_stay_where_they_come_first(spark):
    passage = " ".join(f"{chr(97 + i % 26)}{i}" + ("." if i % 9 == 8 else "") for i in range(60))
    own = [" ".join(f"d{d}w{i}" + ("." if i % 7 == 6 else "") for i in range(70)) for d in range(4)]
    texts = [own[0], f"{own[1]} {passage} after.", f"{passage} {own[2]}", own[3], None, "", "One. Two. One. Two."]
    got = repeated_spans.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r["doc_id"]: r["text"] for r in got.collect()}
    assert [found[i] for i in (0, 1, 3, 4, 5, 6)] == [texts[i] for i in (0, 1, 3, 4, 5, 6)]
    assert own[2] in found[2]
    assert len(found[2].split()) <= len(own[2].split()) + 10


def test_every_shared_passage_of_over_fifty_words_holds_a_run():
    """Made-up passages without marks, cut anywhere, between words of their own on both sides; also of Chinese characters."""
    draw = random.Random(8)
    for k in range(300):
        made = [f"w{draw.randrange(10 ** (1 + k % 4))}" + draw.choice(["", "", "", "." if k % 3 == 0 else ""]) for _ in range(51)]
        wide = "".join(chr(draw.randrange(0x4E00, 0x9000)) + ("。" if k % 2 and i % 30 == 29 else "") for i in range(104))
        for passage, blank in ((" ".join(made), " "), (wide, "")):
            around = [[blank.join(draw.choice("abcdefg一二三四五六") + str(side) for _ in range(30)) for side in (i, i + 1)] for i in (0, 2)]
            texts = [f"{a}{blank}{passage}{blank}{b}" for a, b in around]
            assert all("".join(repeated_spans.sentences(t)) == t for t in texts)
            one, other = (set(repeated_spans.runs(t)[0].tolist()) for t in texts)
            assert one & other


@pytest.mark.parametrize("text", ["", " \n \n", "a b c. " * 9, " x.\n\n\n y, z; " * 8, " ".join(f"w{i}" for i in range(70)), "漢字仮名 a b。" * 20,
                                  "Ä b " * 40 + "\n \n c. d", "a \x1c b. \x1f c, d e f g " * 5])
def test_sentences_as_numbers_match_their_texts(text):
    from ctrkit.llm import repeated_spans as spans

    pieces = spans.sentences(text)
    words = [p.lower().split() for p in pieces]
    hashed, start, counted, place, n = spans.measured(text)
    assert "".join(pieces) == text and n == len(pieces)
    assert list(place) == [i for i, w in enumerate(words) if w]
    assert list(hashed) == list(spans.word_hashes(w for own in words for w in own))
    assert list(np.diff(start)) == [len(w) for w in words if w]
    assert list(np.diff(counted)) == [spans.n_words(w) for w in words if w]
