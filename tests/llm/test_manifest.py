"""The dataset manifest against a tree built in one piece."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tessellake.llm.manifest import dataset_manifest, folded_root

FIELDS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, leaf string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(nodes):
    """Top of a tree, and what stands before and after each node's ancestors, level by level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 16, len(nodes))) for a in range(0, len(nodes), 16)]
        for run in runs:
            for j in run:
                for i in below[j]:
                    paths[i].append(("".join(nodes[run[0]:j]), "".join(nodes[j + 1:run[-1] + 1])))
        nodes, below = [digest("".join(nodes[j] for j in run)) for run in runs], [[i for j in run for i in below[j]] for run in runs]
    return nodes[0], paths


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    tops, inside = [], []
    for source in sources:
        by_source[source].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        top, paths = tree([leaf(r) for r in by_source[source]])
        tops.append(top)
        inside.append(paths)
    root, upper = tree(tops)
    return [(row[0], leaf(row), tops[i], root, path + upper[i])
            for i, source in enumerate(sources) for row, path in zip(by_source[source], inside[i], strict=True)]


def test_manifest_equals_one_tree(spark):
    rows = [(i * 3, "große" if i % 3 else "a", f"Text {i} é", "clash") for i in range(700)]
    rows += [(1, None, None, None), (None, "a", "no id", None), (5, "", "", None), (5, "", "", None), (9, "Z", "x" * 300_000, None)]
    rows += [(i, f"source {i % 40}", "t", None) for i in range(57)]
    found = dataset_manifest(spark.createDataFrame(rows, SCHEMA).repartition(7), FIELDS).collect()
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [(w.before, w.after) for w in r.witness]) for r in found]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


@pytest.mark.parametrize("count", [0, 1, 2])
def test_small_tables(spark, count):
    rows = [(i, "s", "t", None) for i in range(count)]
    found = dataset_manifest(spark.createDataFrame(rows, SCHEMA), FIELDS).collect()
    assert sorted(r.root for r in found) == [w[3] for w in expected(rows)] if rows else not found


def test_a_changed_row_is_found(spark):
    rows = spark.createDataFrame([(i, "s", f"Text {i}", None) for i in range(40)], SCHEMA)
    made = dataset_manifest(rows, FIELDS, extra={"wrong": F.sha2("text", 256)})
    counts = made.select((folded_root(F.col("leaf"), F.col("witness")) == F.col("root")).alias("own"),
                         (folded_root(F.col("wrong"), F.col("witness")) == F.col("root")).alias("other")).collect()
    assert all(r.own and not r.other for r in counts)
