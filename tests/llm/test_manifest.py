"""Tests for Merkle manifests against a reference implementation that builds the full tree."""

import hashlib
import shutil
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from sojourn.llm import queries
from sojourn.llm.manifest import Manifest, TreeShape, witness_digest
from sojourn.llm.witnesses import MerkleFrontier
from tests.builders import table
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_rows, collect_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)
CONFLICTING_COLUMNS = [
    f"1 AS {name}"
    for name in ("part", "node", "position", "block", "witness", "root", "id", "leaf")
]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes, arity):
    """Return the root hash and each leaf's witness: its left and right siblings at every level."""
    positions, witnesses = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for position, witness in zip(positions, witnesses):
            siblings, offset = sibling_groups[position // arity], position % arity
            witness.append(
                ("".join(siblings[:offset]), "".join(siblings[offset + 1 :]))
            )
        nodes, positions = [digest(*siblings) for siblings in sibling_groups], [
            position // arity for position in positions
        ]
    return nodes[0], witnesses


def compute_root_from_witness(node_hash, witness):
    for left_siblings, right_siblings in witness:
        node_hash = digest(left_siblings, node_hash, right_siblings)
    return node_hash


def compute_expected_proofs(rows, arity=8):
    """Yield ``(row, subroot, root, witness)`` for each row."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            compute_leaf_hash(row),
        )

    partitions = [
        list(partition_rows)
        for _, partition_rows in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [
        build_merkle_tree([compute_leaf_hash(row) for row in partition_rows], arity)
        for partition_rows in partitions
    ]
    root, subroot_witnesses = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    for partition_rows, (subroot, witnesses), subroot_witness in zip(
        partitions, subtrees, subroot_witnesses
    ):
        yield from (
            (row, subroot, root, witness + subroot_witness)
            for row, witness in zip(partition_rows, witnesses)
        )


def compute_expected_verification(rows, modify_row):
    """Yield the expected ``write_and_verify_manifest`` output for a copy with ``modify_row`` applied to each row."""
    for row, subroot, root, witness in compute_expected_proofs(rows):
        computed_root = compute_root_from_witness(
            compute_leaf_hash(modify_row(row)), witness
        )
        yield row[0], compute_leaf_hash(row), subroot, root, digest(
            *map("".join, witness)
        ), computed_root, computed_root == root


@given(st.integers(1, 90), st.integers(2, 9))
def test_incremental_witnesses_match_full_tree(num_leaves, arity):
    leaves = [digest(str(i)) for i in range(num_leaves)]
    frontier = MerkleFrontier(arity)
    witnesses = [[] for _ in leaves]
    for leaf, witness in zip(leaves, witnesses):
        frontier.append(leaf, witness)
    assert (frontier.close(), witnesses) == build_merkle_tree(leaves, arity)


def test_witness_is_extended_as_soon_as_siblings_are_complete():
    frontier = MerkleFrontier(2)
    witness = []
    witness_lengths = []
    frontier.append(digest("first"), witness)
    for i in range(7):
        frontier.append(digest(str(i)))
        witness_lengths.append(len(witness))
    assert witness_lengths == [1, 1, 2, 2, 2, 2, 3]


def test_proofs_span_multiple_block_tiers(spark, tmp_path):
    partition_sizes = {
        "hot": 82,
        "full": 9,
        "over": 10,
        "lone": 1,
        None: 3,
        "": 2,
        "é": 4,
        "😀": 1,
        "～": 1,
        "Z": 1,
    }
    rows = [
        (size - 3 * n, None, lang, n, f"text {n}")
        for lang, size in partition_sizes.items()
        for n in range(size)
    ]
    rows += [
        (7, "s", "odd", None, text)
        for text in [*EDGE_CASE_TEXTS, "x", "long " * 500_000]
    ] + [(None,) * 5]
    docs_df = table(spark, DOCUMENT_SCHEMA, rows).selectExpr("*", *CONFLICTING_COLUMNS)
    Manifest.write(
        docs_df, f"{tmp_path}/manifest", shape=TreeShape(arity=3, block_height=2)
    )

    manifest = Manifest(spark, f"{tmp_path}/manifest")
    expected = list(compute_expected_proofs(rows, arity=3))
    assert manifest.root() == expected[0][2]
    assert_rows(
        manifest.verify(docs_df).select(
            "doc_id", "part", "leaf", "subroot", witness_digest("witness"), "verified"
        ),
        [
            (
                row[0],
                row[2],
                compute_leaf_hash(row),
                subroot,
                digest(*map("".join, witness)),
                True,
            )
            for row, subroot, _, witness in expected
        ],
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_extended_manifest_matches_full_rebuild(spark, tmp_path, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    # (existing IDs, new IDs) for each partition. A block holds nine leaves.
    ids_by_lang = {
        "appended": (range(22), range(22, 40)),
        "full block": (range(9), [9]),
        "short block": (range(2), [2, 3]),
        "in between": (range(0, 60, 2), [21, 99]),
        "untouched": (range(11), []),
        "new": ([], range(10)),
        None: ([None, 1, 2], [None, 2]),
    }
    existing_rows, new_rows = (
        [
            (n, None, lang, None, f"{n}")
            for lang, id_batches in ids_by_lang.items()
            for n in id_batches[batch]
        ]
        for batch in (0, 1)
    )
    base_manifest = Manifest.write(
        table(spark, DOCUMENT_SCHEMA, existing_rows),
        f"{tmp_path}/first",
        shape=TreeShape(arity=3, block_height=2),
    )
    extended_manifest = base_manifest.extended(
        table(spark, DOCUMENT_SCHEMA, new_rows).selectExpr("*", *CONFLICTING_COLUMNS),
        f"{tmp_path}/second",
    )
    assert_rows(
        extended_manifest.proofs().select(
            "leaf", "subroot", "root", witness_digest("witness")
        ),
        [
            (compute_leaf_hash(row), subroot, root, digest(*map("".join, witness)))
            for row, subroot, root, witness in compute_expected_proofs(
                existing_rows + new_rows, 3
            )
        ],
    )
    assert base_manifest.root() == next(compute_expected_proofs(existing_rows, 3))[2]


def test_append_does_not_rehash_complete_blocks(spark, tmp_path):
    rows = [(n, None, "en", None, "x") for n in range(14)]
    shape = TreeShape(arity=2, block_height=2)
    base_manifest = Manifest.write(
        table(spark, DOCUMENT_SCHEMA, rows[:10]), f"{tmp_path}/first", shape=shape
    )
    # Corrupt the leaf hashes in the two complete blocks, so rehashing them would change the root.
    shutil.copytree(
        base_manifest.path, tmp_path / "spoilt", ignore=shutil.ignore_patterns("leaves")
    )
    corrupted_leaves_df = spark.read.parquet(f"{base_manifest.path}/leaves").withColumn(
        "node", expr("if(position < 8, '', node)")
    )
    corrupted_leaves_df.write.parquet(f"{tmp_path}/spoilt/leaves")
    extended_manifest = Manifest(spark, f"{tmp_path}/spoilt").extended(
        table(spark, DOCUMENT_SCHEMA, rows[10:]), f"{tmp_path}/second"
    )
    assert extended_manifest.root() == next(compute_expected_proofs(rows, 2))[2]


def test_only_modified_rows_fail_verification(spark):
    def modify_row(row):
        return (*row[:4], row[4].upper()) if row[0] % 5 == 0 else row

    rows = [
        (doc_id, "web", "de" if doc_id % 4 else "en", 1, "x1"[doc_id % 2])
        for doc_id in range(100)
    ]
    result_df = queries.write_and_verify_manifest(
        table(spark, DOCUMENT_SCHEMA, rows),
        table(spark, DOCUMENT_SCHEMA, map(modify_row, rows)),
    )
    assert_rows(
        result_df, expected := list(compute_expected_verification(rows, modify_row))
    )
    assert sum(not row[-1] for row in expected) == 10


def test_single_leaf_is_root_and_missing_or_added_rows_are_detected(spark, tmp_path):
    row = (1, "web", "en", 1, "x")
    unlisted_row = (2, "web", "en", 1, "x")
    manifest = Manifest.write(
        table(spark, DOCUMENT_SCHEMA, [row]), f"{tmp_path}/manifest"
    )
    assert manifest.root() == compute_leaf_hash(row) and collect_rows(
        manifest.proofs().select("witness")
    ) == [([],)]
    assert_rows(
        manifest.verify(table(spark, DOCUMENT_SCHEMA, [unlisted_row])).select(
            "folded_root", "verified"
        ),
        [(None, False)],
    )
    assert_rows(
        manifest.unlisted(table(spark, DOCUMENT_SCHEMA, [row, unlisted_row])).select(
            "doc_id"
        ),
        [(2,)],
    )


def test_empty_manifest_has_no_root(spark, tmp_path):
    manifest = Manifest.write(table(spark, DOCUMENT_SCHEMA, []), f"{tmp_path}/manifest")
    assert manifest.root() is None and not collect_rows(manifest.proofs())
    assert (
        manifest.extended(table(spark, DOCUMENT_SCHEMA, []), f"{tmp_path}/later").root()
        is None
    )


def test_tree_shape_rejects_arity_of_one():
    with pytest.raises(ValueError):
        TreeShape(arity=1)
