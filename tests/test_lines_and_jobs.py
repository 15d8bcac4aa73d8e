"""Raw rating lines: classification, text files with line numbers, jobs and incremental loading."""

from __future__ import annotations

import os
import tempfile

import pytest

from corate.plans import jobs
from corate.sources import lines as ln

# Made-up rating lines covering every class; the odd ones are deliberately malformed.
LINES = [
    "user_id,business_id,stars",
    "u1,a,5",
    "u1,b,3.0",
    "",
    "   \t",
    "u4,d,3,extra",
    "u5,e, 2.0",
    'u2,"b,4',
    "u3,c",
    "u3,c,x",
    "u3,c,nan",
    "u3,c,inf",
    "u3,c,",
    "User_Id,business_id,stars",
    "user_id,business_id,stars",
    "u6,f,4..0",
    "u6,f,1e1",
    "u7,g,\t4\t",
]


@pytest.fixture()
def lines_df(spark):
    rows = [("drops/ratings/train/part-1.csv", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def test_classification(lines_df):
    got = {r.line_no: (r.line_class, r.reason, r.user_id, r.business_id, r.rating) for r in ln.classify_lines(lines_df).collect()}
    assert got[1][0] == "header" and got[15][0] == "header"
    assert got[14] == ("bad", "bad_rating", None, None, None)
    assert got[2] == ("good", None, "u1", "a", 5.0)
    assert got[4][0] == "blank" and got[5][0] == "blank"
    assert got[6] == ("good", None, "u4", "d", 3.0)
    assert got[7] == ("good", None, "u5", "e", 2.0)
    assert got[8] == ("good", None, "u2", '"b', 4.0)
    assert got[9] == ("bad", "too_few_fields", None, None, None)
    for no in (10, 11, 12, 13, 16):
        assert got[no] == ("bad", "bad_rating", None, None, None)
    assert got[17] == ("good", None, "u6", "f", 10.0)
    assert got[18] == ("good", None, "u7", "g", 4.0)


def test_latest_line_wins(spark):
    rows = [
        ("x/train/b.csv", 1, "u1,a,1"),
        ("x/train/a.csv", 5, "u1,a,2"),
        ("x/train/b.csv", 2, "u1,a,3"),
        ("x/test/c.csv", 9, "u1,a,5"),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    assert [tuple(r) for r in ln.latest_line_ratings(lines).collect()] == [("u1", "a", 3.0)]


def test_read_rating_files_numbers_lines(spark):
    root = tempfile.mkdtemp(prefix="corate-files-")
    os.makedirs(f"{root}/train")
    body = ["user_id,business_id,stars"] + [f"u{i},b{i % 7},{1 + i % 5}" for i in range(3000)]
    with open(f"{root}/train/r.csv", "w") as fh:
        fh.write("\n".join(body) + "\n")
    with open(f"{root}/train/s.csv", "w") as fh:
        fh.write("user_id,business_id,stars\nz1,b1,2\n")
    got = ln.read_rating_files(spark, root).collect()
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file_path), {})[r.line_no] = r.line
    assert by_file["r.csv"] == {i + 1: line for i, line in enumerate(body)}
    assert by_file["s.csv"] == {1: "user_id,business_id,stars", 2: "z1,b1,2"}


def test_read_ratings_drops_or_fails(spark):
    root = tempfile.mkdtemp(prefix="corate-read-")
    with open(f"{root}/r.csv", "w") as fh:
        fh.write("user_id,business_id,stars\nu1,a,5\nuser_id,business_id,stars\n\nu2,b, 3.5\nu3,c,oops\n")
    got = sorted(tuple(r) for r in ln.read_ratings(spark, root, on_bad="drop").collect())
    assert got == [("u1", "a", 5.0), ("u2", "b", 3.5)]
    with pytest.raises(Exception, match="bad rating line"):
        ln.read_ratings(spark, root, on_bad="error").collect()
