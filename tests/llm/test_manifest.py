"""The manifest against a tree that is hashed again from its leaves."""

from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_of(level):
    while len(level) > 1:
        level = [digest(*level[k : k + 8]) for k in range(0, len(level), 8)]
    return level[0]


def follow(leaf, slots, siblings):
    for slot, others in zip(slots, siblings, strict=True):
        leaf = digest(others[: 64 * slot], leaf, others[64 * slot :])
    return leaf


def leaf_rows(sizes):
    rows = []
    for tree, size in sizes.items():
        for k in range(size):
            old = digest(f"{tree}-{k}")
            rows.append((tree, 3 * k, old, digest("changed", old) if k % 3 == 0 else old, "x"))
    return rows


@pytest.mark.parametrize("sizes", [{None: 1}, {"a": 9}, {None: 1, "": 8, "b": 65, "é": 513, "z": 4200}, {f"t{k:02}": 1 + k for k in range(20)}])
def test_roots_equal_a_tree_hashed_from_its_leaves(spark, sizes):
    rows = leaf_rows(sizes)
    trees = sorted(sizes, key=lambda t: (t is not None, (t or "").encode()))
    leaves = {t: [r[2] for r in rows if r[0] == t] for t in trees}
    subroots = {t: root_of(leaves[t]) for t in trees}
    root = root_of(list(subroots.values()))
    found = manifest.prove(spark.createDataFrame(rows, "tree string, id long, digest string, changed string, root string").repartition(7)).collect()
    assert sorted((r["tree"] or "", r["id"], r["digest"]) for r in found) == sorted((r[0] or "", r[1], r[2]) for r in rows)
    changed = {(r[0], r[1]): r[3] for r in rows}
    for r in found:
        assert (r["subroot"], r["root"]) == (subroots[r["tree"]], root)
        assert follow(r["digest"], r["slots"], r["siblings"]) == root
        assert r["folded"] == follow(changed[r["tree"], r["id"]], r["slots"], r["siblings"])
        assert (r["folded"] == root) == (r["id"] % 9 != 0)


def test_repeated_and_missing_ids(spark):
    rows = [(None, None, digest("n"), digest("n")), ("a", 1, digest("x"), digest("x")), ("a", 1, digest("x"), digest("x")), ("a", None, digest("y"), digest("y"))]
    found = manifest.prove(spark.createDataFrame(rows, "tree string, id long, digest string, changed string")).collect()
    assert len(found) == 4
    assert {r["root"] for r in found} == {root_of([digest("n"), root_of([digest("y"), digest("x"), digest("x")])])}
    assert manifest.prove(spark.createDataFrame([], "tree string, id long, digest string, changed string")).count() == 0


def test_row_digest_tells_values_and_nulls_apart(spark):
    rows = spark.createDataFrame([(1, "é", None), (1, "-", ""), (None, None, None)], "a long, b string, c string")
    found = [r[0] for r in rows.select(manifest.row_digest([F.col(c) for c in "abc"])).collect()]
    assert found == [digest("1:12:é-"), digest("1:11:-0:"), digest("---")]


def test_unchanged_leaves_are_folded_too():
    """A root that the leaves don't lead to is found out even if no leaf has changed."""
    leaves = [digest("x"), digest("y")]
    run = [{"tree": "a", "position": k, "total": 2, "id": k, "name": None, "digest": leaf, "changed": leaf} for k, leaf in enumerate(leaves)]
    above = {"subroot": digest(*leaves), "root": digest("another root"), "slots": [], "siblings": []}
    found = manifest._prove(pa.Table.from_pylist(run), pa.Table.from_pylist([above]))
    assert found["folded"].to_pylist() == [digest(*leaves)] * 2
