"""Near duplicates and repeated passages against brute force on small made-up texts."""

from __future__ import annotations

import random

import pytest

from ratewise.llm import near_duplicates as nd
from ratewise.llm import repeats
from ratewise.llm.components import components

SCHEMA = "doc_id long, text string, id string, row int, seed int"


def rows_of(spark, texts):
    """A table whose other columns have the names that the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in texts], SCHEMA).repartition(3)


def invented(n, size=60):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeß") for _ in range(4))
    out = []
    for i in range(n):
        if i % 3 and out:  # an edited copy of an earlier text
            words = rng.choice(out)[1].split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = word()
        else:
            words = [word() for _ in range(size + rng.randrange(30))]
        out.append((i, rng.choice([" ", "\n", "\t "]).join(words)))
    return out + [(n, None), (n + 1, ""), (n + 2, "one"), (n + 3, " one "), (n + 4, "one two"), (n + 5, "… "), (None, "one")]


def brute_classes(texts, threshold=0.8):
    sets = {}
    for i, text in texts:
        words = (text or "").replace(" ", " ").split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words and i is not None else set()
    links = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])} for i in sets}
    out = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (min(seen) if i is not None else None, len(links[i]))
    return out


@pytest.mark.parametrize("block", [1024, 4])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_DOCS", block)  # with small blocks, groups are compared in several tasks
    texts = invented(60)
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in nd.near_duplicates(rows_of(spark, texts)).collect()}
    assert got == brute_classes(texts)
    assert sum(n > 0 for _, n in got.values()) > 20


def test_near_duplicates_of_repeated_rows_and_empty_tables(spark):
    found = nd.near_duplicates(rows_of(spark, [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")])).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 2), (1, 1, 2), (2, 1, 2)]
    assert nd.near_duplicates(rows_of(spark, [(1, "x")]).limit(0)).collect() == []


def test_prefix_shortens_until_the_recall_is_met():
    depth = nd.prefix_length(0.8, 40, 0.999)
    assert 1 - (1 - 0.8**depth) ** 40 >= 0.999 > 1 - (1 - 0.8 ** (depth + 1)) ** 40


def test_pairs_at_the_threshold_are_found(spark):
    rng, texts = random.Random(8), []
    for i in range(0, 10_000, 2):
        words = [f"{rng.getrandbits(60):x}" for _ in range(10)]
        texts += [(i, " ".join(words[:9])), (i + 1, " ".join(words[1:]))]  # 8 of 10 words are common
    found = nd.near_duplicates(rows_of(spark, texts), threshold=0.8, ngram=1)
    assert found.where("n_links = 0").count() / 10_000 < 0.002


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(41)} | {(99, 99), (100, 99)}


def brute_repeats(texts, window):
    seen, out = {}, {}
    for i, text in sorted((t for t in texts if t[0] is not None), key=lambda t: t[0]):
        words = (text or "").replace(" ", "_").split()
        gone = set()
        for k in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[k : k + window]), i) < i:
                gone.update(range(k, k + window))
        out[i] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    return out


@pytest.mark.parametrize("common", [5000, 2])
def test_repeats_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "BUCKET_DOCS", common)  # at 2, most minimisers count as common
    texts = invented(50)
    got = repeats.remove_repeats(rows_of(spark, texts), window=12, seed=4)
    assert got.columns == ["doc_id", "text", "id", "row", "seed", "n_words", "n_removed"]
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], (r["text"] or "").replace(" ", "_").split()) for r in got.collect()}
    assert got.pop(None) == (1, 0, ["one"])
    assert got == brute_repeats(texts, 12)
    assert sum(n for _, n, _ in got.values()) > 500


def test_repeats_between_rows_with_one_id_stay(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = rows_of(spark, [(1, text), (1, text), (1, "other " + text), (2, "more " + text)])
    got = sorted((r["doc_id"], r["n_removed"], r["text"]) for r in repeats.remove_repeats(rows, window=12, seed=4).collect())
    assert got == [(1, 0, "other " + text), (1, 0, text), (1, 0, text), (2, 30, "more")]
    assert repeats.remove_repeats(rows.limit(0)).collect() == []
