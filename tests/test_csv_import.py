"""Import of raw CSV files: inferred types, and no record lost. All records are made up, some damaged on purpose."""

from __future__ import annotations

from ratewise.sources.csv import import_csv

FIRST = '''User ID,Full Name,Mean Score,Visits
1,"Ann, ""the first""",7.5,12
2,,8.0,
3,"two
lines",6.25,n/a
4,short record,5.0
'''
SECOND = '''User ID,Full Name,Mean Score,Visits
5,  spaces kept ,,3
6,one,2.0,4,too many
7,"12",1.0,5
''' + "".join(f"{i},name {i},3.5,{i}\n" for i in range(8, 40))


def test_every_record_is_good_or_kept_as_it_stands(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    for name, text in (("a.csv", FIRST), ("b.csv", SECOND)):
        (tmp_path / "raw" / name).write_text(text, encoding="utf-8")
    found = import_csv(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert found.good.dtypes == [("User_ID", "bigint"), ("Full_Name", "string"), ("Mean_Score", "double"), ("Visits", "bigint")]
    good = {r["User_ID"]: tuple(r)[1:] for r in found.good.collect()}
    assert {i: good[i] for i in (1, 2, 5, 7)} == {
        1: ('Ann, "the first"', 7.5, 12), 2: (None, 8.0, None), 5: ("  spaces kept ", None, 3), 7: ("12", 1.0, 5)}
    damaged = sorted(r["raw"] for r in found.damaged.collect())
    assert damaged == ['3,"two\nlines",6.25,n/a', "4,short record,5.0", "6,one,2.0,4,too many"]
    assert (found.good_count, found.damaged_count) == (len(good), 3) == (36, 3)
