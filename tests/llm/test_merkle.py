"""Test the manifest against a single-process reference Merkle tree. Tampered rows are synthetic."""

import hashlib
from itertools import groupby

import pytest

from haulmap.llm.jobs import (
    MANIFEST_FIELDS,
    audit_report,
    check_manifest,
    read_table,
    write_manifest,
)
from haulmap.llm.merkle import BAND_LEAVES, ROW_LIMIT_CONF, Manifest, build_manifest
from tests.llm.samples import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support.compare import rows
from tests.support.inputs import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)
AUDIT_COLUMNS = (
    "leaf_no",
    "doc_id",
    "leaf",
    "subroot",
    "root",
    "proof",
    "folded_root",
    "verified",
)


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(digests, fanout):
    """Return the root hash and, for each digest, its ``(left, right)`` siblings at every level."""
    paths, leaves_per_node = [[] for _ in digests], 1
    while len(digests) > 1:
        groups = [
            digests[start : start + fanout] for start in range(0, len(digests), fanout)
        ]
        for leaf_index, path in enumerate(paths):
            group_index, slot = divmod(leaf_index // leaves_per_node, fanout)
            path.append((groups[group_index][:slot], groups[group_index][slot + 1 :]))
        digests, leaves_per_node = [
            sha256_hex(*group) for group in groups
        ], leaves_per_node * fanout
    return digests[0], paths


def reference_audit(docs, tamper=lambda row: row, fanout=8):
    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf_of(row),
        )

    partitions = [
        list(partition)
        for _, partition in groupby(sorted(docs, key=sort_key), key=lambda row: row[2])
    ]
    subtrees = [
        reference_merkle_tree(list(map(leaf_of, partition)), fanout)
        for partition in partitions
    ]
    (root, upper_paths), audit_rows = (
        reference_merkle_tree([subroot for subroot, _ in subtrees], fanout),
        [],
    )
    for partition, (subroot, paths), upper_path in zip(
        partitions, subtrees, upper_paths
    ):
        for row, path in zip(partition, paths):
            computed_hash, proof = leaf_of(tamper(row)), []
            for left, right in path + upper_path:
                computed_hash = sha256_hex(*left, computed_hash, *right)
                proof = proof + left + right
            audit_rows.append(
                (
                    len(audit_rows),
                    row[0],
                    leaf_of(row),
                    subroot,
                    root,
                    proof,
                    computed_hash,
                    computed_hash == root,
                )
            )
    return audit_rows


def shouted(row):
    return (*row[:4], row[4] and row[4].upper()) if (row[0] or 1) % 3 == 0 else row


@pytest.mark.parametrize("fanout", [3, 8])
def test_proofs_and_recomputed_roots_match_reference_tree(spark, task_rows, fanout):
    task_rows(100)
    partition_sizes = {
        "en": 2 * BAND_LEAVES + 1,
        None: 9,
        "": 8,
        "Z": 1,
        "é": 65,
        "\U0001f600": 2,
        "～": 64,
    }
    langs = [lang for lang, size in partition_sizes.items() for _ in range(size)] + [
        f"l{k}" for k in range(10)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 300_000),
        *(random_text(seed, 5) for seed in range(len(langs))),
    ]
    docs = [
        (k * 37 % 1_201 - 50, k % 2 * "web" or None, lang, k or None, texts[k])
        for k, lang in enumerate(langs)
    ]
    df = with_conflicting_columns(
        create_df(spark, docs, DOCUMENT_SCHEMA).repartition(3),
        "digest",
        "key",
        "part",
        "node",
        "leaf",
        "root",
    )
    spark.conf.set(ROW_LIMIT_CONF, 10)
    audit_df = build_manifest(df, MANIFEST_FIELDS, fanout=fanout).audit(
        create_df(spark, map(shouted, docs), DOCUMENT_SCHEMA)
    )
    assert spark.conf.get(ROW_LIMIT_CONF) == "10"
    spark.conf.unset(ROW_LIMIT_CONF)
    assert rows(audit_df, *AUDIT_COLUMNS) == reference_audit(docs, shouted, fanout)


def test_duplicate_rows_and_duplicate_or_null_ids_get_separate_leaves(spark):
    docs = [(1, "s", "en", 1, "a")] * 300 + [
        (1, "s", "en", 1, "b"),
        (None,) * 5,
        (None,) * 4 + ("",),
    ]
    docs += [(3, "s", "en", 1, "c")] * 2
    manifest = build_manifest(create_df(spark, docs, DOCUMENT_SCHEMA), MANIFEST_FIELDS)
    assert rows(
        manifest.audit(create_df(spark, map(shouted, docs), DOCUMENT_SCHEMA)),
        *AUDIT_COLUMNS,
    ) == reference_audit(docs, shouted)


def test_single_leaf_is_root_and_empty_table_has_no_root(spark):
    row = (3, "web", "en", 2, "hi")
    (report,) = audit_report(
        create_df(spark, [row], DOCUMENT_SCHEMA),
        create_df(spark, [shouted(row)], DOCUMENT_SCHEMA),
    ).collect()
    assert tuple(report) == (
        3,
        *[leaf_of(row)] * 3,
        sha256_hex(),
        leaf_of(shouted(row)),
        False,
    )
    empty_manifest = build_manifest(
        create_df(spark, [], DOCUMENT_SCHEMA), MANIFEST_FIELDS
    )
    assert (
        empty_manifest.root,
        empty_manifest.audit(create_df(spark, [row], DOCUMENT_SCHEMA)).collect(),
    ) == (None, [])
    with pytest.raises(ValueError, match="fanout"):
        build_manifest(create_df(spark, [], DOCUMENT_SCHEMA), MANIFEST_FIELDS, fanout=1)


def test_saved_manifest_detects_modified_deleted_and_added_documents(
    spark, data_dir, tmp_path
):
    docs = rows(read_table(spark, data_dir, "documents"), *MANIFEST_FIELDS)
    manifest_dir = str(tmp_path / "manifest")
    with pytest.raises(FileNotFoundError):
        Manifest.load(spark, manifest_dir)
    assert rows(
        write_manifest(spark, data_dir, manifest_dir), *AUDIT_COLUMNS
    ) == reference_audit(docs)

    deleted = docs[0]
    modified = (*docs[1][:4], "other words")
    added = (-1, None, None, None, "new")
    updated_df = create_df(spark, [modified, added, *docs[2:]], DOCUMENT_SCHEMA)
    updated_df.write.parquet(str(tmp_path / "documents.parquet"))
    failures = check_manifest(spark, str(tmp_path), manifest_dir).where("NOT verified")
    assert rows(failures.selectExpr("doc_id", "folded_root IS NULL")) == [
        (deleted[0], True),
        (modified[0], False),
    ]
    assert rows(Manifest.load(spark, manifest_dir).unlisted(updated_df)) == [
        (-1, leaf_of(added)),
        (modified[0], leaf_of(modified)),
    ]
