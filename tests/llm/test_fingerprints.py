import pytest

from kerbline.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from tests.llm.corpus import make_docs_df, drop_clashing_columns
from tests.support import make_df, collect_rows


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


VERSIONS = {
    "same": (
        make_paragraphs(range(30)),
        make_paragraphs(reversed(range(30))) + "\r\n\n  paragraph 3 ",
    ),
    "few_of_many": (make_paragraphs(range(3000)), make_paragraphs(range(4, 3003))),
    "rewritten": (make_paragraphs(range(100)), make_paragraphs(range(60, 200))),
    "unrelated": (make_paragraphs(range(900)), make_paragraphs(range(1000, 1900))),
    "new": (None, make_paragraphs(range(5))),
    "nothing": ("", None),
}


@pytest.fixture(scope="module")
def versions(spark):
    rows = [{"name": name, "a": a, "b": b} for name, (a, b) in VERSIONS.items()]
    digest_cols = {"in_a": paragraph_digests("a"), "in_b": paragraph_digests("b")}
    fingerprint_cols = {
        "print_a": fingerprint("a"),
        "print_b": fingerprint("b"),
        "wide_b": fingerprint("b", 64),
    }
    return make_df(spark, rows, "name string, a string, b string").withColumns(
        digest_cols | fingerprint_cols
    )


def assert_recovers_the_difference(row):
    assert row["removed"] == sorted(set(row["in_a"]) - set(row["in_b"]))
    assert row["added"] == sorted(set(row["in_b"]) - set(row["in_a"]))


def test_compare_versions_recovers_diff_and_retries_with_wider_fingerprints(versions):
    rows_by_name = {
        row["name"]: row for row in collect_rows(compare_versions(versions, "a", "b"))
    }
    for row in rows_by_name.values():
        assert_recovers_the_difference(row)
    assert {
        name: (row["likeness"], row["attempts"] > 1)
        for name, row in rows_by_name.items()
    } == {
        "same": (1, False),
        "few_of_many": (2996 / 3003, False),
        "rewritten": (0.2, True),
        "unrelated": (0, True),
        "new": (0, False),
        "nothing": (1, False),
    }


def test_compare_fingerprints_recovers_small_diffs(versions):
    for row in collect_rows(compare_fingerprints(versions, "print_a", "print_b")):
        assert (row["print_a"] == row["print_b"]) == (
            row["name"] in ("same", "nothing")
        )
        assert len(row["print_a"]) < 1600
        if row["name"] in ("rewritten", "unrelated"):
            assert row["removed"] is row["added"] is None
        else:
            assert_recovers_the_difference(row)
    assert {
        row["removed"]
        for row in collect_rows(compare_fingerprints(versions, "print_a", "wide_b"))
    } == {None}


def test_compare_versions_handles_edge_cases(spark, edge_rows):
    docs_df = make_docs_df(spark, edge_rows, clashing=True).withColumn(
        "print", fingerprint()
    )
    diff_df = compare_versions(docs_df, "text", "source")
    rows = drop_clashing_columns(collect_rows(diff_df), "removed", "likeness")
    assert len(rows) == len(edge_rows)
    for row in rows:
        paragraphs = {
            line.replace("\r", "").strip(" ")
            for line in (row["text"] or "").split("\n")
        } - {""}
        assert len(row["removed"]) == len(paragraphs)
        assert row["likeness"] == (not paragraphs and row["source"] is None)
        assert (row["print"] == "16") == (not paragraphs)


def test_compare_fingerprints_handles_edge_cases(spark, edge_rows):
    docs_df = make_docs_df(spark, edge_rows, clashing=True).selectExpr(
        "*", r"concat_ws('\n', text, 'the end') AS longer"
    )
    fingerprints_df = docs_df.withColumns(
        {"before": fingerprint(), "after": fingerprint("longer")}
    )
    rows = drop_clashing_columns(
        collect_rows(compare_fingerprints(fingerprints_df, "before", "after")),
        "removed",
    )
    assert [(row["removed"], len(row["added"])) for row in rows] == [([], 1)] * len(
        edge_rows
    )
