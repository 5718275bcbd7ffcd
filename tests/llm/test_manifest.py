"""The Merkle manifest against trees held as plain lists."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from riskloom.llm.manifest import audit, field_digest, place


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def way(tree, at):
    for nodes in tree[:-1]:
        yield at % 2, nodes[at ^ 1] if at ^ 1 < len(nodes) else None
        at //= 2


def expected(rows):
    """Rows are ``(id, tree, leaf, found)``."""
    trees = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[2])):
        trees[row[1]].append(row)
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    built = {name: levels([row[2] for row in trees[name]]) for name in names}
    top = levels([built[name][-1][0] for name in names])
    for number, name in enumerate(names):
        for at, (row, _, leaf, node) in enumerate(trees[name]):
            steps = [*way(built[name], at), *way(top, number)]
            for right, other in steps:
                node = digest(node) if other is None else digest(other, node) if right else digest(node, other)
            yield (row, leaf, built[name][-1][0], top[-1][0],
                   digest(*(other for _, other in steps if other)), node, node == top[-1][0])


def test_layout_places_every_node_once_and_keeps_subtrees_together():
    for height in range(9):
        nodes = [place(height + 1, depth, np.arange(1 << depth)) for depth in range(height + 1)]
        assert sorted(np.concatenate(nodes)) == list(range((2 << height) - 1))
    # Four levels: a top of three nodes, then four subtrees of three.
    assert [place(4, 2, np.arange(4)).tolist(), place(4, 3, np.arange(4)).tolist()] == [
        [3, 6, 9, 12], [4, 5, 7, 8]]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2}, {"a": 3, None: 1}, {"é": 5, "b": 64, "": 65, "z": 700},
                                   {f"t{i}": i % 4 + 1 for i in range(40)}])
def test_trees_of_all_sizes(spark, sizes):
    rows = []
    for name, size in sizes.items():
        for i in range(size):
            leaf = digest(f"{name} {i}")
            rows.append((len(rows) * 7 % 1009, name, leaf, digest("changed") if i % 5 == 3 else leaf))
    df = spark.createDataFrame(rows, "id bigint, tree string, leaf string, found string").repartition(4)
    assert sorted(map(tuple, audit(df).collect())) == sorted(expected(rows))


def test_repeated_and_missing_ids(spark):
    rows = [(i, "a", digest(str(n)), digest(str(n))) for n, i in enumerate([None, None, 3, 3, 3, 1])]
    rows.append(rows[2])
    df = spark.createDataFrame(rows, "id bigint, tree string, leaf string, found string")
    result = [tuple(r) for r in audit(df).collect()]
    assert sorted(result, key=str) == sorted(expected(rows), key=str) and all(r[-1] for r in result)
    assert audit(df.limit(0)).collect() == []


def test_fields_are_told_apart(spark):
    df = spark.createDataFrame([(12, "é", None), (1, "2é", ""), (None, None, None)], "a int, b string, c string")
    assert [r[0] for r in df.select(field_digest("a", "b", "c")).collect()] == [
        digest("2:122:é-"), digest("1:13:2é0:"), digest("---")]
