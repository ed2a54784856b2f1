"""Test the Merkle manifest against a reference tree built in pure Python."""

import random
from dataclasses import replace
from hashlib import sha256

import pytest

from skuloom.llm import jobs
from skuloom.llm.merkle import LEAF_COLUMNS, Manifest, build_manifest
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    make_text,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_rows, collect_sorted_tuples

pytestmark = pytest.mark.side_by_side


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    values = (row[name] for name in LEAF_COLUMNS)
    return digest(
        *("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values)
    )


def compute_root_from_proof(node_hash, proof):
    for step in proof:
        node_hash = digest(step["before"], node_hash, step["after"])
    return node_hash


def tree(nodes, fan_out):
    """Return the Merkle root of ``nodes`` and an inclusion proof for each node."""
    proofs, subtree_size = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)]
        for i, proof in enumerate(proofs):
            group_index, offset = divmod(i // subtree_size, fan_out)
            before = groups[group_index][:offset]
            after = groups[group_index][offset + 1 :]
            proof.append({"before": "".join(before), "after": "".join(after)})
        nodes, subtree_size = [
            digest(*group) for group in groups
        ], subtree_size * fan_out
    return nodes[0], proofs


def brute_force(rows, fan_out=8):
    partitions = []
    for lang in sorted({row["lang"] for row in rows}, key=lambda x: (x is not None, x)):
        partition_rows = (row for row in rows if row["lang"] == lang)
        leaves = sorted(
            (row["doc_id"] is not None, row["doc_id"], hash_leaf(row))
            for row in partition_rows
        )
        partitions.append((leaves, *tree([leaf for *_, leaf in leaves], fan_out)))
    root, subroot_proofs = tree([subroot for _, subroot, _ in partitions], fan_out)
    return [
        {
            "doc_id": doc_id,
            "leaf": leaf,
            "subroot": subroot,
            "root": root,
            "proof": proof + subroot_proof,
        }
        for (leaves, subroot, proofs), subroot_proof in zip(partitions, subroot_proofs)
        for (_, doc_id, leaf), proof in zip(leaves, proofs)
    ]


def make_corpus():
    rng = random.Random(0)
    sizes = {
        "en": 530,
        None: 65,
        "": 9,
        "de": 8,
        "Z": 1,
        "é": 2,
        "😀": 64,
        "￿": 1,
        "x": 3,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    ids = rng.sample(range(-5000, 5000), len(langs))
    rows = [
        make_document(doc_id, make_text(doc_id, 5), lang)
        for doc_id, lang in zip(ids, langs)
    ]
    rows += [
        make_document(6000 + i, text, source=None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[0],
        rows[0],
        rows[1] | {"text": "same id"},
        make_document(7000, make_text(0, 200_000)),
    ]
    return [*rows, make_document(None, "a"), make_document(None, None)]


@pytest.mark.parametrize(("session", "fan_out"), [("spark", 8), ("strained", 3)])
def test_proofs_match_brute_force(spark, strained, session, fan_out):
    rows = make_corpus()
    docs_df = documents(spark if session == "spark" else strained, rows)
    docs_df = with_extra_columns(
        docs_df, "part", "LEAF", "node", "row_no", "found_leaf"
    )
    manifest = build_manifest(docs_df, fan_out=fan_out)
    expected = brute_force(rows, fan_out)
    assert_same_rows(collect_rows(manifest.proofs()), expected)
    assert all(
        compute_root_from_proof(row["leaf"], row["proof"]) == row["root"]
        for row in expected
    )
    assert collect_sorted_tuples(manifest.verify(docs_df), "verified") == [
        (True,)
    ] * len(rows)
    assert (
        manifest.rebuilt_root() == expected[0]["root"]
        and manifest.absent_from(docs_df).isEmpty()
    )


def test_single_row_root_equals_leaf_hash(spark):
    row = make_document(1, "only")
    proofs_df = build_manifest(documents(spark, [row])).proofs()
    assert collect_sorted_tuples(proofs_df, "leaf", "subroot", "root", "proof") == [
        (*[hash_leaf(row)] * 3, [])
    ]


def test_empty_manifest_has_no_root(spark):
    manifest = build_manifest(documents(spark, []))
    assert manifest.root() is None and manifest.proofs().collect() == []
    assert manifest.rebuilt_root() is None
    assert collect_sorted_tuples(
        manifest.verify(documents(spark, ["new"])), "root", "verified"
    ) == [(None, False)]


def test_saved_manifest_detects_modified_added_and_deleted_rows(spark, tmp_path):
    rows = [
        make_document(i, make_text(i, 5), "en" if i % 3 else "de") for i in range(30)
    ]
    updated_rows = [
        rows[0] | {"text": ""},
        rows[1] | {"source": None},
        rows[2] | {"lang": "de"},
    ]
    updated_rows += [*rows[4:], make_document(99, "added")]
    for name, content in (("then", rows), ("now", updated_rows)):
        documents(spark, content).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    manifest_dir = f"{tmp_path}/manifest"
    expected = brute_force(rows)
    assert_same_rows(
        collect_rows(jobs.dataset_manifest(spark, f"{tmp_path}/then", manifest_dir)),
        expected,
    )
    assert Manifest.load(spark, manifest_dir).root() == expected[0]["root"]
    states = dict(
        collect_sorted_tuples(
            jobs.verify_dataset(spark, f"{tmp_path}/now", manifest_dir), "*"
        )
    )
    expected_changes = {
        0: "altered",
        1: "altered",
        2: "altered",
        3: "gone",
        99: "added",
    }
    assert states == dict.fromkeys(range(30), "intact") | expected_changes


def test_tampered_manifest_fails_verification_against_published_root(spark):
    rows = [make_document(i, make_text(i, 5)) for i in range(5)]
    published_root = brute_force(rows)[0]["root"]
    # Simulate tampering: replace one document's text and rebuild the manifest to match.
    tampered_df = documents(spark, [rows[0] | {"text": "swapped"}, *rows[1:]])
    manifest = build_manifest(tampered_df)
    assert (
        collect_sorted_tuples(
            manifest.verify(tampered_df, manifest.root().upper()), "verified"
        )
        == [(True,)] * 5
    )
    assert (
        collect_sorted_tuples(manifest.verify(tampered_df, published_root), "verified")
        == [(False,)] * 5
    )


def test_published_root_detects_row_deleted_from_manifest(spark, tmp_path):
    rows = [make_document(i, make_text(i, 5)) for i in range(7)]
    published_root = brute_force(rows, fan_out=3)[0]["root"]
    remaining_df = documents(spark, rows[:-1])
    remaining_df.write.parquet(f"{tmp_path}/documents.parquet")
    full_manifest = build_manifest(documents(spark, rows), fan_out=3)
    full_manifest.save(f"{tmp_path}/whole")
    states_df = jobs.verify_dataset(
        spark, str(tmp_path), f"{tmp_path}/whole", published_root.upper()
    )
    assert collect_sorted_tuples(states_df.filter("state <> 'intact'"), "*") == [
        (6, "gone")
    ]

    # Simulate tampering: delete the last row's leaf. All remaining proofs are still valid.
    tampered_manifest = replace(
        full_manifest, leaves=full_manifest.leaves.filter("doc_id < 6")
    )
    assert (
        collect_sorted_tuples(
            tampered_manifest.verify(remaining_df, published_root), "verified"
        )
        == [(True,)] * 6
    )
    tampered_manifest.save(f"{tmp_path}/forged")
    with pytest.raises(ValueError, match="do not make up the root"):
        jobs.verify_dataset(spark, str(tmp_path), f"{tmp_path}/forged", published_root)


def test_counts_missing_duplicates_and_ignores_extra_copies(spark):
    repeated = make_document(1, "thrice")
    null_id_row = make_document(None, None)
    first = make_document(2, "first")
    second = make_document(2, "second")
    edited = make_document(3, "draft")
    manifest = build_manifest(
        documents(spark, [*[repeated, null_id_row] * 3, first, second, edited])
    )
    current_rows = [
        repeated,
        null_id_row,
        null_id_row,
        first,
        first,
        edited | {"text": "final"},
    ]
    assert collect_sorted_tuples(
        manifest.absent_from(documents(spark, current_rows)), "*"
    ) == [(1, 2), (2, 1), (None, 1)]


def test_diffs_releases_using_only_manifests(spark, tmp_path):
    rows = [
        make_document(i, make_text(i, 5), ("de", "en", None)[i // 8]) for i in range(24)
    ]
    # The "en" partition is unchanged, but changes to earlier partitions shift its manifest position.
    updated_rows = [
        rows[0] | {"text": None},
        rows[1] | {"lang": "af"},
        *rows[3:],
        rows[5],
    ]
    updated_rows += [make_document(99, "", "af"), make_document(None, "no id", "af")]
    for name, content in (("then", rows), ("now", updated_rows)):
        build_manifest(documents(spark, content)).save(f"{tmp_path}/{name}/manifest")
    changes_df = jobs.release_changes(
        spark, f"{tmp_path}/now", since=f"{tmp_path}/then"
    )
    added = dict.fromkeys([5, 99, None], "added")
    assert (
        dict(collect_sorted_tuples(changes_df, "*"))
        == {0: "altered", 1: "altered", 2: "gone"} | added
    )
    old_manifest = Manifest.load(spark, f"{tmp_path}/then/manifest")
    empty_manifest = Manifest(
        old_manifest.leaves.limit(0), old_manifest.parents.limit(0)
    )
    assert collect_sorted_tuples(
        empty_manifest.changes_since(old_manifest), "state"
    ) == [("gone",)] * len(rows)
    with pytest.raises(ValueError, match="different columns"):
        old_manifest.changes_since(
            Manifest(old_manifest.leaves, old_manifest.parents, ["text"])
        )
