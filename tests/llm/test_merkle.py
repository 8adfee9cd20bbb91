"""The Merkle manifest against trees built level by level in plain Python, on small tables and rows made up here."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from turnstile.llm.merkle import address, build_block, build_manifest, row_digest, tree_size
from turnstile.llm.queries import manifest_proofs


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def runs(levels: list[list[str]], leaf: int) -> list[tuple[int, list[str]]]:
    """The leaf's place in its run of up to 16 nodes, and that run, on each level below the root."""
    found = []
    for level in levels[:-1]:
        found.append((leaf % 16, level[leaf - leaf % 16 : leaf - leaf % 16 + 16]))
        leaf //= 16
    return found


def proofs(groups: dict, claimed: dict) -> list[tuple]:
    """Rows (leaf, subroot, root, digest of siblings, folded root) for leaves by group."""
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree(groups[g]) for g in order]
    top = tree([t[-1][0] for t in trees])
    rows = []
    for number, levels in enumerate(trees):
        for place, leaf in enumerate(levels[0]):
            path = runs(levels, place) + runs(top, number)
            siblings = digest("".join(d for slot, run in path for i, d in enumerate(run) if i != slot))
            now = claimed.get(leaf, leaf)
            for slot, run in path:
                now = digest("".join([*run[:slot], now, *run[slot + 1 :]]))
            rows.append((leaf, levels[-1][0], top[-1][0], siblings, now))
    return rows


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_every_node_has_an_address_of_its_own(levels):
    places = np.concatenate([address(levels, d, np.arange(16**d)) for d in range(levels)])
    assert sorted(places.tolist()) == list(range(tree_size(levels)))


def test_a_block_ends_with_its_last_node():
    assert len(build_block([digest("a")], 0)) == 1
    assert len(build_block([digest("a")] * 17, 2)) < tree_size(3)


def test_proofs_of_large_small_and_nameless_groups(spark):
    """One group needs two layers of blocks, 40 have a single leaf, and one has no name."""
    names = ["big"] * 4200 + [None] * 17 + [f"é{i}" for i in range(40)]
    rows = [(g, i, digest(str(i))) for i, g in enumerate(names)]
    groups: dict = {}
    for g, _, leaf in rows:
        groups.setdefault(g, []).append(leaf)
    wrong = {digest("7"): digest("x"), digest("4216"): digest("y")}
    frame = spark.createDataFrame([(*r, wrong.get(r[2], r[2])) for r in rows], "name string, id long, digest string, claimed string")
    manifest = build_manifest(frame.repartition(5), "name", ["id"])
    found = manifest.proofs("claimed").select("digest", "subroot", "root", "proof_sha256", "folded_root")
    assert sorted(map(tuple, found.collect())) == sorted(proofs(groups, wrong))


def test_empty_table(spark):
    manifest = build_manifest(spark.createDataFrame([], "name string, id long, digest string"), "name", ["id"])
    assert manifest.root is None and manifest.proofs("digest").count() == 0


def test_values_that_read_alike_have_different_digests(spark):
    frame = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("", None)], "a string, b string")
    found = {r[0] for r in frame.select(row_digest(frame.a, frame.b)).collect()}
    assert len(found) == 5 and digest("2:ab1:c") in found and digest("0:-") in found


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_documents_with_repeated_rows_and_nulls(spark, request, tables):
    folder = request.getfixturevalue(tables)
    groups: dict = {}
    claimed, expected = {}, []
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    for r in docs:
        leaf, small = (
            digest("".join(map(field, (r.doc_id, r.source, r.lang, r.n_chars, text))))
            for text in (r.text, r.text and r.text.translate({c: c + 32 for c in range(65, 91)}))
        )
        groups.setdefault(r.source, []).append((r.doc_id, leaf))
        if crc32(str(r.doc_id).encode()) % 5 == 0:
            claimed[leaf] = small
    expected = proofs({g: [leaf for _, leaf in sorted(leaves)] for g, leaves in groups.items()}, claimed)
    found = manifest_proofs(spark, folder)
    columns = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    assert sorted(map(tuple, found.select(*columns).collect())) == sorted(expected)
    assert found.where("verified <> (folded_root = root)").count() == 0 and found.where("not verified").count() > 0
