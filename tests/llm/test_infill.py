"""Fill-in-the-middle examples against a version in plain Python, on small made-up texts."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from ratewise.llm.infill import fill_in_middle, restore

TEXTS = [None, "", " ", "word", "  two words ", "a\tb\n\nc  d", "日本 語 é", "x\x00y z", "holds <P> itself", "holds <M>", "<S", "a <P b S> c", "> <", "w " * 50_000,
         *(" ".join(f"w{i}{j}" for j in range(i)) + " " * (i % 3) for i in range(2, 80))]


def expected(doc_id, text, seed=42):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_equals_plain_python_and_restores(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS * 3)] + [(None, "no id at all", "clash"), (7, TEXTS[7], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(4)
    got = fill_in_middle(docs).withColumn("back", restore(F.col("output"), F.col("form"))).collect()
    found = sorted(((r["doc_id"], *r[1:6]) for r in got), key=repr)
    assert found == sorted(((i, *expected(i, t)) for i, t, _ in rows), key=repr)
    assert {r["form"] for r in got} == {"plain", "spm", "psm"}
    texts = {i: t or "" for i, t, _ in rows}
    assert all(r["back"] == texts[r["doc_id"]] for r in got)


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
