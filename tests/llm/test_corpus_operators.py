"""Corpus operators over small tables with odd rows, against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from refinery.llm import embeddings, fertility, language, mixing, personal, pieces, secrets, simhash, substrings, toxicity
from refinery.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans int, row string"


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    """Prose of two invented languages with nulls, empty and long texts, copies, ties and clashing column names."""
    rng = random.Random(4)
    syllables = {"aa": ["the", "ing", "er", "on", "sh"], "bb": ["ción", "que", "ez", "ñar", "ll"]}
    prose = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(n))
    passage = prose("aa", 50)
    texts = [(prose(lang, rng.randint(5, 90)), lang) for lang in ("aa", "bb") * 30]
    texts += [(f"{prose('aa', 20)} {passage} {prose('aa', 20)}", "aa") for _ in range(3)]
    texts += [texts[0], texts[0], (None, "aa"), ("", "bb"), (" \n", None), ("12 34", "aa"), (prose("aa", 30_000), "aa"), ("x " * 200, None)]
    rows = [(i, text, lang, random.Random(i).choice(["s1", "s2", None]), 0, i, "r") for i, (text, lang) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().split()


def test_repeated_passages_equal_brute_force(docs):
    rows = {r["doc_id"]: words(r["text"]) for r in docs.collect()}
    for window, crowded in ((35, substrings.CROWDED), (35, 1), (6, 20)):
        count = Counter(tuple(w[i : i + window]) for w in rows.values() for i in range(len(w) - window + 1))
        for r in substrings.remove_repeats(docs, window, crowded).collect():
            w = rows[r["doc_id"]]
            gone = {i + k for i in range(len(w) - window + 1) if count[tuple(w[i : i + window])] > 1 for k in range(window)}
            assert r["kept"].encode() == b" ".join(x for i, x in enumerate(w) if i not in gone)
            assert (r["n_words"], r["n_removed"]) == (len(w), len(gone))


def test_passages_of_texts_without_an_id_are_removed(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(None, f"one {passage}"), (None, f"one {passage}"), (7, f"{passage} seven"), (None, None), (8, passage.replace("w20", "x"))]
    found = substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((r["doc_id"], r["kept"]) for r in found), key=key) == sorted([(None, ""), (None, ""), (7, "seven"), (None, ""), (8, rows[4][1])], key=key)


def test_stretches_with_one_group_name_are_compared_by_their_words():
    stretches = [(1, 5, b"a b c d e"), (2, 0, b"x b c d y"), (3, 9, b"a b c")]
    found = substrings.repeated_spans(pd.DataFrame(stretches, columns=["doc_id", "start", "words"]), 3)
    assert sorted(found.itertuples(index=False, name=None)) == [(1, 5, 9), (2, 1, 4), (3, 9, 12)]


def test_suffixes_are_sorted_in_more_groups_where_more_runs_repeat(docs, monkeypatch):
    dealt = lambda: int(re.search(r"pmod\(xxhash64\(name[^)]*\), (?:cast\()?(\d+)", substrings.remove_repeats(docs)._jdf.queryExecution().toString())[1])
    usual = dealt()
    monkeypatch.setattr(substrings, "GROUP_RUNS", 2)
    assert dealt() > 2 * usual


def test_near_pairs_equal_brute_force_also_in_crowds(spark):
    rng = np.random.default_rng(0)
    prints = {int(b) ^ sum(1 << int(k) for k in set(rng.integers(0, 63, rng.integers(0, 4)))) for b in rng.integers(0, 2**62, 40) for _ in range(8)}
    rows = list(enumerate(sorted(prints)))
    table = spark.createDataFrame(rows, "id long, print long")
    expected = {(i, j) for i, a in rows for j, b in rows if i < j and (a ^ b).bit_count() <= 2}
    for crowded in (simhash.CROWDED, 2):
        assert {tuple(sorted(r)) for r in simhash.near_pairs(table, 2, crowded).collect()} == expected


def test_near_duplicates_keep_one_document_and_all_columns(docs):
    found = {r["doc_id"]: r["component_id"] for r in simhash.group(docs).collect()}
    assert found[63] == found[64] == 0
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(found.values()))


def test_components_of_chains_and_repeats(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20, 60)] + [(3, 1), (1, 3), (2, 2), (9, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{i: 20 for i in range(21, 61)}, 3: 1, 9: 1}


def test_links_of_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    vectors = [(i, [float(x) for x in base[i % 30] + rng.normal(size=16) * 0.03 * (i % 5)], i % 2) for i in range(300)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0][1], None), (904, [None] * 16, 0), (905, [1.0], 0), (906, [2.0], 0)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, label int")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in vectors}
    links = {i: sum(i != j and a == b and unit[i] @ unit[j] >= 0.98 for j, _, b in vectors) for i, _, a in vectors}
    for block in (embeddings.BLOCK, 7):
        found = {r["vec_id"]: r for r in embeddings.near_duplicates(table, block=block).collect()}
        assert sum(found[i]["n_links"] for i in links) >= 0.9 * sum(links.values())
        assert all(found[i]["n_links"] <= n for i, n in links.items())
        assert [found[i]["n_links"] for i in range(900, 907)] == [0, 0, 0, 0, 0, 1, 1]
        assert found[906]["component_id"] == 905 and not found[906]["kept"]


def test_mix_follows_its_targets(docs, nothing):
    planned = mixing.plan(docs).toPandas()
    assert (planned["size"] == planned["doc_id"].map({r["doc_id"]: len(words(r["text"])) for r in docs.collect()})).all()
    per_source = planned.groupby("source", dropna=False).first()
    assert per_source["target"].sum() == pytest.approx(1.5 * planned["size"].sum())
    assert (per_source["target"] <= 2 * per_source["source_size"] + 1e-6).all() and planned["copies"].between(0, 2).all()
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == planned["copies"].sum()
    assert mixing.plan(docs).exceptAll(mixing.plan(docs)).isEmpty() and mixing.mix(nothing).isEmpty()


def test_language_is_learned_and_odd_texts_are_undetermined(docs, nothing):
    network = language.learn(docs, docs["doc_id"] % 4 != 2)
    found = {r["doc_id"]: r for r in language.identify(docs, network).collect()}
    labelled = {r["doc_id"]: r["lang"] for r in docs.where("doc_id < 60").collect()}
    assert sum(found[i]["lang_pred"] == lang for i, lang in labelled.items()) >= 58
    assert [found[i]["lang_pred"] for i in range(65, 69)] == ["und"] * 4
    assert language.keep_identified(docs, network).columns == docs.columns
    assert language.learn(nothing, nothing["doc_id"] > 0) is None


def test_texts_in_no_labelled_language_are_rejected(spark, docs):
    """The foreign sentences and the random signs are made up for the test."""
    foreign = [
        "Вчера вечером мы долго гуляли по набережной и говорили о том, как изменился город.",
        "昨天晚上我们在河边散步，谈论这座城市这些年来的变化。后来下雨了，大家都回家了。",
        random.Random(1).randbytes(150).hex(),
        "".join(random.Random(3).choices([chr(c) for c in range(33, 127)], k=300)),
    ]
    rows = spark.createDataFrame([(900 + i, text, None, None, 0, 0, "r") for i, text in enumerate(foreign)], SCHEMA)
    kept = {r["doc_id"] for r in corpus_pipeline.identified_language(spark, docs.union(rows), "").collect()}
    assert len(kept & set(range(60))) >= 58 and not kept & set(range(900, 904))


def test_personal_data_is_found_and_replaced(spark):
    text = "é mail x@y.org, call +1 (743) 555-3824 or 10.0.0.7 with 4111 1111 1111 1111."
    rows = spark.createDataFrame([(1, text, 3), (2, None, 1), (3, "1 " * 30_000, 1), (4, "ab@" * 9_000, 1)], "doc_id long, text string, spans int")
    found = {r["doc_id"]: r["spans"] for r in personal.digests(personal.find(rows)).collect()}
    assert found == {1: "email:7:14,phone:21:38,ip:42:50,card:56:75", 2: "", 3: "", 4: ""}
    clean = {r["doc_id"]: r["text"] for r in personal.redact(rows).collect()}
    assert clean[1] == "é mail <EMAIL>, call <PHONE> or <IP> with <CARD>." and clean[2] is None


def test_widely_held_credentials_are_examples(spark):
    """The credentials are made up."""
    shared, own = "token = 'abcdef123456'", "AKIA" + "Q7RT2WX9" * 2
    rows = [(i, shared, f"s{i}") for i in range(3)] + [(3, f"{shared} {own} secret:short", None), (4, None, "s")]
    found = {r["doc_id"]: r for r in secrets.digests(secrets.scan(spark.createDataFrame(rows, "doc_id long, text string, source string"))).collect()}
    assert (found[0]["n_example"], found[3]["n_live"], found[3]["n_example"]) == (1, 1, 1)
    assert found[3]["spans"] == "assign:0:21,access:23:43"
    assert found[4]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_repositories_and_looks_decide_about_credentials(spark):
    """One owner's credential in many repositories is an example; one that looks typed is a placeholder. All are made up."""
    texts = [(f"r{i}", "password=k3Jx9vQ2mT") for i in range(5)] + [("r1", "secret: changeme99"), ("r1", "secret: aaaaaaaaaa"), ("r1", "secret: 8fJq2LmZ0x")]
    rows = spark.createDataFrame([(i, text, repository, "me") for i, (repository, text) in enumerate(texts)], "doc_id long, text string, repository string, owner string")
    verdicts = lambda most: [r["spans"][0]["verdict"] for r in secrets.scan(rows, "repository", "owner", example_repositories=most).orderBy("doc_id").collect()]
    assert verdicts(5) == ["example"] * 5 + ["placeholder", "placeholder", "live"]
    assert verdicts(6) == ["live"] * 5 + ["placeholder", "placeholder", "live"]


def test_spans_of_crowded_texts_equal_brute_force(spark):
    """Server logs with thousands of addresses, made up for the test."""
    rng = random.Random(6)
    line = lambda: f"{rng.choice(['é', '😀', 'from', ''])} {'.'.join(str(rng.randint(0, 255)) for _ in range(4))} call 212-555-{rng.randint(1000, 9999)}\n"
    texts = ["".join(line() for _ in range(n)) for n in (1, 63, 64, 65, 30_000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found, clean = ({r["doc_id"]: r[1] for r in df.collect()} for df in (personal.find(rows), personal.redact(rows)))
    for i, text in enumerate(texts):
        addresses = [(m.start(), m.end()) for m in re.finditer(r"\d+\.\d+\.\d+\.\d+", text)]
        assert [(s["start"], s["end"]) for s in found[i] if s["kind"] == "ip"] == addresses
        marked, at = [], 0
        for s in found[i]:
            marked.append(f"{text[at:s['start']]}<{s['kind'].upper()}>")
            at = s["end"]
        assert clean[i] == "".join(marked) + text[at:]


def test_toxicity_separates_held_out_texts(spark):
    rng = random.Random(8)
    plain = lambda: " ".join(rng.choices(["stone", "river", "you", "cloud", "tree", "walk"], k=30))
    rows = [(i, plain() + (" you zorgwit! " + plain() if i % 4 == 0 else ""), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels, labels["doc_id"] % 5 != 0)
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score(docs, model).collect()}
    assert sum(found[i] == y for i, _, y in rows if i % 5 == 0) >= 78 and found[900] == 0
    assert toxicity.learn(docs, labels.where("toxic = 0"), labels["doc_id"] > 0) is None


def test_calibration_keeps_tied_rows_together():
    x, y = np.repeat([0.0, 1.0, 2.0], 100), np.concatenate([np.zeros(100), np.repeat([0.0, 1.0], [95, 5]), np.ones(100)])
    for order in (np.arange(300), np.arange(300)[::-1]):
        curve = toxicity.isotonic(x[order], y[order], np.ones(300))
        assert np.interp([0.0, 1.0, 2.0], *curve) == pytest.approx([0.005, 0.0545, 0.995], abs=1e-3)


def test_calibration_matches_a_plain_isotonic_fit():
    rng = np.random.default_rng(2)
    x, weight = rng.integers(0, 30, 400) / 7, rng.integers(1, 5, 400) * 1e9
    y = (rng.random(400) < x / 5).astype(float)
    levels = np.unique(x)
    total, count = (np.array([v[x == level].sum() for level in levels]) for v in (weight * y, weight))
    mean = lambda a, b: total[a : b + 1].sum() / count[a : b + 1].sum()
    plain = [max(min(mean(a, b) for b in range(i, len(levels))) for a in range(i + 1)) for i in range(len(levels))]
    assert np.interp(levels, *toxicity.isotonic(x, y, weight)) == pytest.approx(plain, abs=1e-6)


def test_toxicity_scores_do_not_depend_on_how_much_is_sampled(spark):
    rng = random.Random(8)
    plain = lambda: " ".join(rng.choices(["stone", "river", "you", "cloud", "tree", "walk"], k=30))
    # An invented insult stands in a tenth of the clean texts and in half of the toxic ones.
    rows = [(i, i % 10 == 0, plain() + (" zorgwit" if i % 20 in (0, 1, 3) else "")) for i in range(4000)]
    docs = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, y, _ in rows], "doc_id long, toxic int")
    means = []
    for size in (10_000, 300):
        model = toxicity.learn(docs, labels, labels["doc_id"] >= 0, size)
        means.append(np.mean([r["score"] for r in toxicity.score(docs, model).collect()]))
    assert means == pytest.approx([0.1, 0.1], abs=0.04)


def prose_of_many_sizes(n, seed=6):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(["the", "ing", "er", "on", "sh"], k=rng.randint(1, 4))) for _ in range(rng.randint(40, 90))) for _ in range(n)]


def test_copies_of_a_text_do_not_change_the_verdict_on_others(spark, model_file):
    texts = prose_of_many_sizes(200)
    verdicts = []
    for copies in (0, 600):
        table = spark.createDataFrame(list(enumerate(texts + texts[:1] * copies)), "doc_id long, text string").selectExpr("*", "'aa' AS lang")
        verdicts.append({r["doc_id"]: r["kept"] for r in fertility.judge(table, model_file).where("doc_id < 200").collect()})
    assert verdicts[0] == verdicts[1] and sum(verdicts[0].values()) >= 190


def test_texts_of_rare_sizes_and_languages_are_judged_too(spark, model_file):
    texts = prose_of_many_sizes(200)
    signs = " ".join("".join(random.Random(i).choices("☃☂♞✈⚙", k=6)) for i in range(700))
    rows = [(i, t, "aa") for i, t in enumerate(texts)]
    rows += [(900, " ".join(texts[:20]), "aa"), (901, signs, "aa"), (902, texts[0] + " on", "bb"), (903, signs, "bb"), (904, signs, None)]
    found = {r["doc_id"]: r for r in fertility.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model_file).collect()}
    assert len(found) == len(rows) and not any(found[i]["base_failed"] for i in range(900, 905))
    assert [found[i]["kept"] for i in range(900, 905)] == [True, False, True, False, False]


def test_every_operator_takes_an_empty_table_and_keeps_rows(docs, nothing, model_file):
    labels = nothing.selectExpr("doc_id", "n_chars AS toxic")
    for table, n in ((docs, docs.count()), (nothing, 0)):
        results = [
            fertility.judge(table, model_file), pieces.encoding_digests(table, model_file), simhash.group(table), secrets.scan(table),
            personal.find(table), substrings.digests(table), mixing.plan(table), toxicity.score(table, toxicity.learn(table, labels, labels["doc_id"] > 0)),
            language.identify(table, None), personal.redact(table),
        ]
        assert [r.count() for r in results] == [n] * len(results)
    vectors = nothing.selectExpr("doc_id AS vec_id", "array(1.0D) AS embedding", "spans AS label")
    assert embeddings.near_duplicates(vectors).isEmpty()


def test_pipeline_decodes_to_clean_texts(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    out = corpus_pipeline.run(spark, scratch)
    texts = [r["decoded"] for r in out.collect()]
    assert texts and all(re.search(r"[a-z]", t) for t in texts)
