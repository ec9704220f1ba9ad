"""Compare the manifest with reference Merkle trees built level by level."""

import pytest

from kerbline.llm import merkle
from kerbline.llm.merkle import (
    WITNESS_TYPE,
    TreeShape,
    audit_corpus,
    build_manifest,
    extend_manifest,
    verify_documents,
)
from tests.llm.brute import manifest_entries
from tests.llm.corpus import make_docs_df, read_table_rows
from tests.support import assert_same_rows, make_df, collect_rows

COLUMNS = ("doc_id", "source", "text")


def make_leaf_rows(source, ids):
    return [{"doc_id": n, "text": f"{n}", "source": source} for n in ids]


def make_manifest_df(spark, rows, arity=3):
    digest_schema = f"leaf string, subroot string, root string, witness {WITNESS_TYPE}"
    entries = manifest_entries(rows, COLUMNS, arity)
    return make_df(
        spark,
        entries,
        f"doc_id bigint, source string, position bigint, {digest_schema}",
    )


def test_manifest_matches_brute_force(spark, small):
    manifest_df = build_manifest(spark.read.parquet(f"{small}/documents.parquet"))
    assert_same_rows(
        manifest_df,
        manifest_entries(read_table_rows(small, "documents"), TreeShape().columns),
    )


@pytest.mark.parametrize(("arity", "block_levels"), [(3, 1), (2, 3)])
def test_block_partitioning_preserves_witnesses(
    spark, no_broadcasts, arity, block_levels
):
    sizes = [1, 2, 3, 4, 8, 9, 10, 26, 27, 28, 64, 65]
    rows = [
        {"doc_id": -7 * n, "text": f"{n}", "source": f"size {size}"}
        for size in sizes
        for n in range(size)
    ]
    manifest_df = build_manifest(
        make_docs_df(spark, rows), TreeShape(COLUMNS, arity, block_levels)
    )
    assert_same_rows(manifest_df, manifest_entries(rows, COLUMNS, arity))


def test_single_leaf_is_root(spark):
    (entry,) = collect_rows(
        build_manifest(make_docs_df(spark, [{"doc_id": 1}]), TreeShape(COLUMNS))
    )
    assert entry["leaf"] == entry["subroot"] == entry["root"] and entry["witness"] == []


def test_verifies_only_unchanged_documents_with_valid_witnesses(spark):
    rows = [{"doc_id": n, "text": "", "source": "web"} for n in range(5)]
    manifest_df = build_manifest(make_docs_df(spark, rows), TreeShape(COLUMNS))
    tampered_df = manifest_df.selectExpr(
        "* EXCEPT (witness)", "if(doc_id = 3, reverse(witness), witness) AS witness"
    )
    current_rows = [
        rows[0],
        rows[1] | {"text": None},
        rows[2] | {"source": "books"},
        rows[3],
        rows[4] | {"doc_id": 9},
    ]
    results = collect_rows(
        verify_documents(
            make_docs_df(spark, current_rows), tampered_df, TreeShape(COLUMNS)
        ).orderBy("doc_id")
    )
    assert [row["verified"] for row in results] == [True, False, False, False, False]
    assert [row["position"] for row in results] == [0, 1, 2, 3, None]


@pytest.mark.parametrize(("arity", "block_levels"), [(3, 1), (2, 3)])
def test_extend_manifest_matches_full_rebuild(
    spark, no_broadcasts, arity, block_levels
):
    # Maps each source to (number of existing even IDs, IDs to add).
    cases = {
        "unchanged": (20, []),
        "one full block": (arity**block_levels, []),
        "full blocks": (24, [100]),
        "a level more": (26, range(100, 160)),
        "in the middle": (40, [35]),
        "at the start": (10, [-1]),
        "again at the end of a block": (30, [46, 46]),
        "a lone leaf": (1, [5]),
        "new": (0, range(10)),
        None: (17, [50]),
    }
    existing_rows = [
        row
        for source, (size, _) in cases.items()
        for row in make_leaf_rows(source, range(0, 2 * size, 2))
    ]
    new_rows = [
        row for source, (_, ids) in cases.items() for row in make_leaf_rows(source, ids)
    ]
    shape = TreeShape(COLUMNS, arity, block_levels)
    extended_df = extend_manifest(
        make_manifest_df(spark, existing_rows, arity),
        make_docs_df(spark, new_rows),
        shape,
    )
    assert_same_rows(
        extended_df, manifest_entries(existing_rows + new_rows, COLUMNS, arity)
    )


def test_append_rebuilds_only_last_partial_block(spark, monkeypatch):
    def spy_placed_leaves(leaves_df, original=merkle._placed_leaves):
        processed_ids.extend(row["doc_id"] for row in collect_rows(leaves_df))
        return original(leaves_df)

    processed_ids = []
    rows = make_leaf_rows("web", range(103))
    shape = TreeShape(COLUMNS, 3, 2)
    monkeypatch.setattr(merkle, "_placed_leaves", spy_placed_leaves)
    extended_df = extend_manifest(
        make_manifest_df(spark, rows[:101]), make_docs_df(spark, rows[101:]), shape
    )
    assert sorted(processed_ids) == [99, 100, 101, 102]
    assert verify_documents(make_docs_df(spark, rows), extended_df, shape).where(
        "verified"
    ).count() == len(rows)


def compute_merkle_root(rows):
    return next((entry["root"] for entry in manifest_entries(rows, COLUMNS)), None)


def test_audit_detects_changed_missing_added_and_duplicate_documents(spark):
    rows = make_leaf_rows("web", range(5)) + make_leaf_rows(None, [5, 5, None])
    current_rows = [
        rows[0],
        rows[1] | {"text": ""},
        rows[3],
        rows[3],
        rows[4] | {"source": "books"},
        rows[5],
        {"doc_id": 9},
    ]
    audit_df = audit_corpus(
        make_docs_df(spark, current_rows),
        make_manifest_df(spark, rows),
        compute_merkle_root(rows),
        TreeShape(COLUMNS, 3, 1),
    )
    assert {row[0]: row[1:] for row in audit_df.collect()} == {
        1: (1, 1, "changed"),
        2: (1, 0, "missing"),
        3: (0, 1, "added"),
        4: (1, 1, "changed"),
        5: (1, 0, "missing"),
        9: (0, 1, "added"),
        None: (1, 0, "missing"),
    }


def test_audit_raises_when_document_and_manifest_entry_are_both_missing(spark):
    rows = make_leaf_rows("web", range(5))
    docs_df = make_docs_df(spark, rows[1:])
    manifest_df = make_manifest_df(spark, rows).where("doc_id > 0")
    with pytest.raises(ValueError, match="give the root"):
        audit_corpus(
            docs_df, manifest_df, compute_merkle_root(rows), TreeShape(COLUMNS)
        )


def test_audit_handles_edge_cases(spark, edge_rows):
    docs_df = make_docs_df(spark, edge_rows, clashing=True)
    assert audit_corpus(
        docs_df,
        make_manifest_df(spark, edge_rows),
        compute_merkle_root(edge_rows),
        TreeShape(COLUMNS),
    ).isEmpty()


def test_extend_manifest_handles_edge_cases(spark, edge_rows):
    manifest_df = make_manifest_df(spark, edge_rows[::2])
    new_docs_df = make_docs_df(spark, edge_rows[1::2], clashing=True)
    extended_df = extend_manifest(manifest_df, new_docs_df, TreeShape(COLUMNS, 3, 1))
    assert_same_rows(extended_df, manifest_entries(edge_rows, COLUMNS))


def test_build_and_verify_handle_edge_cases(spark, edge_rows):
    docs_df = make_docs_df(spark, edge_rows, clashing=True)
    shape = TreeShape(COLUMNS)
    manifest_df = build_manifest(docs_df, shape)
    assert_same_rows(manifest_df, manifest_entries(edge_rows, COLUMNS))
    verified_df = verify_documents(docs_df, manifest_df, shape).select(
        "doc_id", "verified"
    )
    assert_same_rows(
        verified_df, [{"doc_id": row["doc_id"], "verified": True} for row in edge_rows]
    )
