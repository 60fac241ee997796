"""Merkle proofs against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from orderlens.llm import manifest


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests):
    """Root, and for every leaf the siblings on its way up."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for leaf, place in enumerate(at):
            run = digests[place // 3 * 3:place // 3 * 3 + 3]
            paths[leaf] += run[:place % 3] + run[place % 3 + 1:]
            at[leaf] = place // 3
        digests = [h(*digests[i:i + 3]) for i in range(0, len(digests), 3)]
    return digests[0], paths


def plain(rows):
    """(group, key, digest, subroot, root, digest of the path) of every row."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1], r[2]))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[0])]
    trees = [plain_tree([r[2] for r in g]) for g in groups]
    root, above = plain_tree([top for top, _ in trees])
    return [(*row, top, root, h(*path, *upper)) for g, (top, paths), upper in zip(groups, trees, above)
            for row, path in zip(g, paths)]


def found(spark, rows):
    leaves = spark.createDataFrame(rows, "source string, doc_id long, digest string")
    proofs = manifest.prove(leaves, "source", "doc_id")
    assert proofs.where(manifest.fold(F.col("digest"), F.col("path")) != F.col("root")).count() == 0
    return [tuple(r) for r in proofs.select("source", "doc_id", "digest", "subroot", "root",
                                            manifest.path_digest(F.col("path"))).collect()]


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_matches_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** levels)
    sizes = {None: 4, "": 1, "Z": 2, "a": 3, "é": 9, "large": 82, "one more": 28}
    rows = [(s, i * 7, h(f"{s}{i}")) for s, n in sizes.items() for i in range(n)]
    rows += [("repeated", 5, h("x")), ("repeated", 5, h("x")), ("repeated", 5, h("y"))]
    assert sorted(found(spark, rows), key=repr) == sorted(plain(rows), key=repr)


def test_smallest_trees(spark):
    assert found(spark, []) == []
    assert found(spark, [("a", 1, h("1"))]) == [("a", 1, h("1"), h("1"), h("1"), h())]


def test_row_digests_tell_rows_apart(spark):
    row = spark.createDataFrame([(1, "ä", None)], "id long, text string, lang string")
    assert row.select(manifest.row_digest(F.col("id"), F.col("text"), F.col("lang"))).first()[0] == h("1:1", "2:ä", "-")
