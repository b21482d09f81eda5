"""The other text operators: brute force, round trips and held-out accuracy on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratewise.llm import fingerprints, jobs, language, mixing, packing, quality, search, sharding, topics, urls

DOCS = "doc_id long, text string, lang string, source string, size int, shard int"


def docs_of(spark, rows):
    return spark.createDataFrame([(*r, 0, 0) for r in rows], DOCS).repartition(3)


def invented(n=120):
    rng = random.Random(2)
    syllables = {"aa": ["tion", "the", "ing", "er"], "bb": ["eau", "ou", "é", "que"], "cc": ["ción", "os", "ñ", "que"]}
    out = []
    for i in range(n):
        lang = rng.choice([*syllables])
        words = ["".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(rng.choice([3, 40, 200]))]
        out.append((i, " ".join(words), lang, rng.choice(["s1", "s2", "s2", "s2", None])))
    return [*out, (n, None, None, "s1"), (n + 1, "", "aa", "s1"), (n + 2, "12 34 !", None, "s3"), (n + 3, "the " * 30_000, "aa", "s2")]


def test_shards_fit_and_share_their_prefix(spark):
    rows = invented()
    got = sharding.shard(docs_of(spark, rows), limit_bytes=4000).collect()
    assert len(got) == len(rows)
    sizes, members = defaultdict(int), Counter(r["shard"] for r in got)
    for r in got:
        sizes[r["shard"]] += r["bytes"]
    assert all(sizes[r["shard"]] == r["shard_bytes"] for r in got)
    assert [s for s, b in sizes.items() if b > 4000] == [r["shard"] for r in got if r["bytes"] > 4000]
    assert not any(a != b and b.startswith(a) for a in members for b in members if sizes[a] <= 4000 and sizes[b] <= 4000)
    # A shard is only split if it and its sibling don't fit together.
    small = {s: b for s, b in sizes.items() if b <= 4000 and len(s) > 1}
    assert all(b + sum(x for t, x in small.items() if t.startswith(s[:-1] + "10"[int(s[-1])])) > 4000 for s, b in small.items())


def test_equal_rows_share_a_shard(spark):
    got = sharding.shard(docs_of(spark, [(1, "abc", "aa", "s")] * 3 + [(2, None, None, None)]), limit_bytes=5).collect()
    assert len({r["shard"] for r in got if r["doc_id"] == 1}) == 1
    assert sharding.shard(docs_of(spark, [(1, "a", "aa", "s")]).limit(0)).collect() == []


def test_languages_of_held_out_texts(spark):
    docs = docs_of(spark, invented())
    found = language.identify(docs, language.fit(docs.where("doc_id % 2 = 0"))).collect()
    assert len(found) == docs.count()
    long = [r for r in found if r["lang"] and r["doc_id"] % 2 and len(r["text"]) > 100]
    assert np.mean([r["lang"] == r["lang_pred"] for r in long]) > 0.98
    assert {r["doc_id"] for r in found if r["lang_pred"] == "und"} == {120, 121, 122}
    assert all(0 <= r["score"] <= 1 for r in found)


def test_language_filters_for_more_languages_than_a_mask_holds(spark):
    rows = [(i, " ".join(chr(0x4E00 + 50 * i + k) * 2 for k in range(40)), f"l{i:02}", None) for i in range(70)]
    docs = docs_of(spark, rows)
    found = language.identify(docs, language.fit(docs)).collect()
    assert all(r["lang"] == r["lang_pred"] for r in found)
    nothing = language.fit(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify(docs, nothing).collect()} == {"und"}


@pytest.mark.parametrize("part", [20_000, 5])
def test_mix_reaches_its_targets(spark, monkeypatch, part):
    monkeypatch.setattr(mixing, "PART_DOCS", part)
    rows = [r for r in invented() if len(r[1] or "") < 9000]
    docs = docs_of(spark, rows)
    got = mixing.schedule(docs, mixing.rank_weights(docs)).collect()
    sizes = {r[0]: len((r[1] or "").split()) for r in rows}
    assert {r["doc_id"]: r["size"] for r in got} == sizes
    total, taken, target = sum(sizes.values()), Counter(), {}
    for r in got:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(total)
    assert target["s3"] == 9  # three times its three words; the others share the rest 1 : 2 : 1
    assert target["s2"] == pytest.approx(2 * target["s1"]) and target[None] == pytest.approx(target["s1"])
    texts = mixing.mixed(docs, mixing.rank_weights(docs))
    assert texts.columns == docs.columns
    words = Counter()
    for r in texts.collect():
        words[r["doc_id"]] += len(r["text"].split())
    assert words == Counter({r["doc_id"]: r["taken"] for r in got if r["taken"]})


def test_mix_of_no_rows(spark):
    docs = docs_of(spark, invented()).limit(0)
    assert mixing.schedule(docs, mixing.rank_weights(docs)).collect() == []


def test_packing_keeps_every_id_once(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "SHARD_DOCS", 16)
    rows = invented() + [(500, "a<|endoftext|>b\r\n  c's 12中文 ", None, None)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs_of(spark, rows), length=256).collect():
        ids = np.frombuffer(r["ids"], "<u4")
        assert len(ids) == r["length"] > 0
        pieces[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], len(ids)))
    for i, text, *_ in rows:
        parts = sorted(pieces[i], key=lambda p: p[0])
        ids = np.concatenate([p[1] for p in parts])
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [p[0] for p in parts] == np.cumsum([0] + [len(p[1]) for p in parts])[:-1].tolist()
        assert {p[2] for p in parts} == {len(ids)}
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist()
        size = sum(n for _, n in parts)
        assert size <= 256 and size & (size - 1) == 0
    assert packing.pack(docs_of(spark, rows).limit(0)).collect() == []


def test_related_documents_are_packed_together():
    topics = [np.arange(100 * t, 100 * t + 100, dtype=np.uint32) for t in range(4)]
    rng = np.random.default_rng(1)
    docs = [rng.choice(topics[n % 4], 64) for n in range(32)]
    packer = packing.Packer(256, 0)
    packer.add([*range(32)], docs)
    packer.finish()
    windows = defaultdict(set)
    for name, *_, sequence, _ in packer.rows:
        windows[sequence].add(name % 4)
    assert np.mean([len(t) for t in windows.values()]) < 1.6


def test_related_documents_meet_from_all_over_the_table(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCS", 64)
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60 * 30)]
    rows = [(8 * t + k, " ".join(rng.choices(words[30 * t : 30 * t + 30], k=24))) for t in range(60) for k in range(8)]
    # Every partition holds one document of each topic.
    table = spark.createDataFrame(spark.sparkContext.parallelize(sorted(rows, key=lambda r: r[0] % 8), 8), "doc_id long, text string")
    windows = defaultdict(set)
    for r in packing.pack(table, length=256).collect():
        windows[r["sequence_id"]].add(r["doc_id"] // 8)
    assert np.mean([len(t) for t in windows.values()]) < 2.5


def test_every_document_counts_for_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "START_DOCS", 4)
    seen, rarity, fill = [], topics.rarity, topics.Shards.fill
    monkeypatch.setattr(topics, "rarity", lambda holders, docs=0: seen.append((holders.max(), docs)) or rarity(holders, docs))
    monkeypatch.setattr(topics.Shards, "fill", lambda self, loads: seen.append(loads.sum()) or fill(self, loads))
    rows = [(i, f"text {i}") for i in range(5000)]
    assert packing.pack(spark.createDataFrame(rows, "doc_id long, text string")).agg(F.count_distinct("doc_id")).first()[0] == 5000
    tokens = sum(len(packing.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))(text)) + 1 for _, text in rows)
    assert seen[0] == (5000, 5000)
    assert seen[-1] == pytest.approx(5000 / packing.SHARD_DOCS + tokens / packing.SHARD_TOKENS)


def test_all_tokens_of_a_seed_count():
    rng = np.random.default_rng(2)
    docs = [np.minimum(rng.zipf(1.3, 200), 3000).astype(np.uint32) for _ in range(80)]
    sets, sizes = [Counter(d.tolist()) for d in docs], [len(d) for d in docs]
    df = Counter(t for s in sets for t in s)
    idf = {t: np.log1p((80 - n + 0.5) / (n + 0.5)) if n > 1 else 0 for t, n in df.items()}
    expected = [sum(idf[t] * s[t] * 2.2 / (s[t] + 1.2 * (0.25 + 0.75 * n / np.mean(sizes))) for t in sets[0] if t in s) for s, n in zip(sets, sizes)]
    assert len(sets[0]) > 40
    index = packing.Index(docs)
    assert index.neighbours(index.found[0]) == pytest.approx(expected, rel=1e-4)
    assert index.neighbours(index.found[0], 0) == pytest.approx(expected, rel=1e-4)


def test_a_large_group_of_copies_is_dealt_over_several_shards():
    rng = np.random.default_rng(3)
    weights = topics.rarity([])
    copy = topics.vector(rng.integers(0, 5000, 200), weights)
    vectors = np.array([copy] * 300 + [topics.vector(rng.integers(0, 5000, 200), weights) for _ in range(300)])
    shards = topics.Shards(vectors, np.full(600, 1 / 50), 20)
    sizes = Counter(shards.shard(v, n) for n, v in enumerate(vectors))
    assert len(sizes) >= 12 and max(sizes.values()) <= 60


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(search, "BLOCK", 40)
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=24) * rng.choice([0.1, 1, 3])).astype(np.float32).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(50)]  # ties
    odd = [(900, None), (950, []), (1000, [float("nan")] * 24), (1050, [None] * 24), (1100, [float("inf")] * 24), (None, rows[0][1])]
    table = spark.createDataFrame([(i, v, 1, 1) for i, v in rows + odd], "vec_id long, embedding array<float>, id int, score int").repartition(3)
    ids = np.array([i for i, _ in rows] + [950])
    whole = np.floor(256 * np.array([v for _, v in rows] + [[0.0] * 24], np.float32).astype(float)).astype(np.int64)  # an empty vector is all zeros
    expected = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[q]
        order = [j for j in np.lexsort((ids, -scores)) if j != q][:5]
        expected += [(ids[q], n + 1, ids[j], scores[j]) for n, j in enumerate(order)]
    got = search.top_inner_products(table, F.col("vec_id") % 50 == 0)
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert search.top_inner_products(table.limit(0), F.lit(True)).collect() == []


def test_span_hashes_answer_equality_and_extensions():
    a, b = fingerprints.PrefixHashes("xx the same passage, then this"), fingerprints.PrefixHashes("the same passage, but that é")
    assert a.span(3, 10) == b.span(0, 10) and a.span(3, 10) != b.span(1, 10)
    assert a.common_extension(3, b, 0) == len("the same passage, ")
    assert a.common_extension(0, b, 0) == 0 and a.common_extension(3, a, 3) == a.size - 3


def test_fingerprints_tell_edits_from_other_texts(spark):
    rows = [r for r in invented() if r[1] is None or len(r[1]) > 400 or not r[1]]
    docs = docs_of(spark, rows).withColumn("edited", F.concat("text", F.lit(" and more")))
    found = fingerprints.add_fingerprints(docs, {"mark": "text", "edited_mark": "edited"}).withColumn(
        "near", fingerprints.likeness_of("mark", "edited_mark")).collect()
    assert len({r["mark"] for r in found}) == len({r["text"] or "" for r in found})
    assert min(r["near"] for r in found if r["text"] and len(r["text"]) < 5000) > 0.5  # one long text repeats a single word
    long = [r["mark"] for r in found if r["text"] and len(r["text"]) < 5000]
    assert np.mean([fingerprints.likeness(a, b) for a, b in zip(long, long[1:])]) < 0.5
    assert fingerprints.likeness(long[0], long[0]) == 1


def test_quality_of_held_out_texts_and_sparse_sites(spark):
    good = [(i, t, lang, "site" if i % 3 else None) for i, t, lang, _ in invented(200) if t and len(t) > 100]
    rows = [(i, t.upper() + " !!!" if i % 4 == 0 else t, lang, s) for i, t, lang, s in good] + [(900, None, None, None), (901, "", None, "new")]
    docs = docs_of(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i, *_ in good if i % 2 == 0 or i % 3 == 0], "doc_id long, quality int")
    found = quality.classify(docs, quality.fit(docs, labels), F.col("source"), F.col("lang")).collect()
    assert len(found) == len(rows)
    known = {r["doc_id"] for r in labels.collect()}
    assert np.mean([r["keep"] == (r["doc_id"] % 4 != 0) for r in found if r["doc_id"] not in known and r["doc_id"] < 900]) > 0.95
    assert all(0 <= r["quality"] <= 1 and 0 <= r["site_rate"] <= 1 for r in found)
    assert quality.classify(docs.limit(0), quality.fit(docs, labels), F.col("source"), F.col("lang")).collect() == []


def test_quality_features_do_not_depend_on_the_texts_beside():
    texts = ["ab", "", "Cd. e", None, "zz top", "é"]
    together = quality.features(pa.array(texts, pa.string()))
    assert all((together[i] == quality.features(pa.array([t], pa.string()))[0]).all() for i, t in enumerate(texts))


def test_url_rules(spark):
    expected = {
        "http://a.example.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://EXAMPLE.org/en/17?x=/es/": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "https://x.com/de/login": ("x.com", "/de/login", "com/de/", "block"),
        "https://x.com/fr/login": ("x.com", "/fr/login", "com/fr/", "allow"),
        "https://x.net/a/login": ("x.net", "/a/login", None, "block"),
        "https://x.net/a/login-help\n": ("x.net", "/a/login-help\n", None, "allow"),
        "x.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old", 1) for u in [*expected, None, "x.com/de/"]], "url string, host string, token int")
    found = urls.judge(pages, urls.rule_table(spark, urls.site_rules(jobs.SITES))).collect()
    assert len(found) == len(expected) + 2
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == expected


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choices(["tion", "the", "ing", "er", "ou"], k=3)) for _ in range(120))
    clean = [text() for _ in range(30)]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(clean)]
    rows += [(100, clean[3], None, "s", 0), (101, clean[4] + " end", "en", "s", 0), (102, None, None, None, None), (103, "12 34", "en", "s", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, "")
        assert left.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()} == dict(enumerate(clean))
