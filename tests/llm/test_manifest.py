"""Merkle proofs against trees built whole, in plain Python."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from examlake.llm import manifest


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([h("".join(out[-1][i : i + 2])) for i in range(0, len(out[-1]), 2)])
    return out


def beside(tree: list[list[str]], i: int) -> list[str]:
    out = []
    for nodes in tree[:-1]:
        out += nodes[i ^ 1 : (i ^ 1) + 1]
        i >>= 1
    return out


def value(x) -> str:
    return "-" if x is None else f"{len(str(x).encode())}:{x}"


def expected(docs: list[tuple]) -> list[tuple]:
    """Of (doc_id, text, lang, source, n_chars): doc_id, leaf, subroot, root, proof and verdict."""
    langs = sorted({d[2] for d in docs}, key=lambda x: (x is not None, (x or "").encode()))
    leaf = {d: h("".join(map(value, (d[0], d[3], d[2], d[4], d[1])))) for d in docs}
    groups = [sorted((d for d in docs if d[2] == lang), key=lambda d: (d[0] is not None, d[0] or 0, leaf[d])) for lang in langs]
    trees = [levels([leaf[d] for d in group]) for group in groups]
    top = levels([tree[-1][0] for tree in trees])
    out = []
    for branch, (group, tree) in enumerate(zip(groups, trees)):
        for i, d in enumerate(group):
            changed = d[0] is not None and crc32(str(d[0]).encode()) % 7 == 0 and d[4] is not None
            out.append((d[0], leaf[d], tree[-1][0], top[-1][0], h("".join(beside(tree, i) + beside(top, branch))), not changed))
    return out


def documents(n: int) -> list[tuple]:
    random = np.random.default_rng(5)
    out = [(i * 3, f"text {i} é", [None, "", "en", "pt", "en"][random.integers(5)], f"s{i % 3}", i) for i in range(n)]
    return out + [(n * 3 + 1, None, "only", None, None), (n * 3 + 2, "", "en", "", 0), (n * 3 + 3, "x" * 100_000, "en", "a", 2**31 - 1)]


@pytest.mark.parametrize("bits", [2, 12])  # with 2, trees reach over many blocks and several storeys
def test_proofs_match_whole_trees(spark, tmp_path, monkeypatch, bits):
    monkeypatch.setattr(manifest, "LEVELS", bits)
    monkeypatch.setattr(manifest, "BLOCK", 1 << bits)
    docs = documents(150)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet")
    got = manifest.proven_documents(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    rows = got.collect()
    assert all((r.folded_root == r.root) == r.verified for r in rows)
    key = lambda r: (r[0], r[1])
    assert sorted([(*r[:5], r[6]) for r in rows], key=key) == sorted(expected(docs), key=key)


def test_repeated_rows_and_null_ids_have_places_of_their_own(spark):
    leaves = [("en", i, h(str(i)), h(str(i))) for i in (None, None, 1, 1, 1, 2)]
    df = spark.createDataFrame(leaves, "tree string, id long, leaf string, claimed string")
    rows = manifest.prove(df).collect()
    tree = levels([x[2] for x in leaves])
    assert {r.root for r in rows} == {tree[-1][0]} and all(r.verified for r in rows)
    assert sorted(r.proof_sha256 for r in rows) == sorted(h("".join(beside(tree, i))) for i in range(6))
    assert manifest.prove(df.limit(0)).isEmpty()
    one = manifest.prove(df.limit(1)).first()
    assert one.root == one.leaf == one.folded_root and one.proof_sha256 == h("")


def test_a_set_of_leaves_needs_few_nodes():
    random = np.random.default_rng(1)
    for size in (1, 2, 5, 13, 64):
        tree = levels([h(str(i)) for i in range(size)])
        for _ in range(20):
            leaves = np.unique(random.integers(0, size, 4))
            lacks = manifest.missing_nodes(leaves, size)
            nodes = {(0, int(i)): tree[0][i] for i in leaves} | {(k, i): tree[k][i] for k, i in lacks}
            manifest.derive(nodes, leaves, manifest.levels_of(size))
            for i in leaves.tolist():
                path = manifest.siblings(nodes, i, manifest.levels_of(size))
                assert [a + b for a, b in path if a + b] == beside(tree, i)
                assert manifest.fold(tree[0][i], path) == tree[-1][0]
            # Without any one of them, some proof fails: none is derived from the others.
            below = {(k, int(i) >> k) for i in leaves for k in range(len(tree))}
            assert not below & set(lacks) and len(lacks) == len(set(lacks))
