"""Small test corpora. All texts are synthetic."""

import random
import zlib

import pyarrow.parquet as pq

from tests.support import make_df

SYLLABLES = "ba ke li mo nu ra se ti vo wu zé çor pan dex".split()

# Names that collide with the operators' output or intermediate columns, and names that need quoting.
CLASHING_COLUMNS = (
    "size key digest lines words label node rank start found hit state old part weight version component_id taken"
    " n_tokens quality toxicity secrets removed kept n_lines epoch leaks likeness a.b _range"
    " number groups segment pair tree position leaf root row entry id witness bytes gaps first nearby personal_data"
).split()
SCHEMA = "doc_id bigint, text string, source string"


def generate_text(seed, n_words, words_per_line=None):
    """Generate random text with no long overlap between seeds, in lines of ``words_per_line`` words if given."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    step = words_per_line or max(n_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def apply_word_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def documents(texts, first_id=0):
    return [
        {"doc_id": first_id + i, "text": text, "source": "web"}
        for i, text in enumerate(texts)
    ]


def make_edge_case_documents():
    """Return documents covering nulls in every column, empty and very long texts, and duplicate rows and ids."""
    page = generate_text("page", 120, 12)
    long_text = generate_text("long", 30_000, 15)
    rows = [
        (1, None, "web"),
        (2, "", "web"),
        (3, " \n\t\r\n", None),
        (4, "One", "books"),
        (5, "one", None),
        (6, page, "books"),
        (6, page, "books"),
        (6, generate_text("other", 90, 9), "web"),
        (None, page, "web"),
        (None, generate_text("nameless", 100, 10), None),
        (None, None, None),
        (
            -(2**63),
            generate_text("least", 40, 8) + "\n\n" + page.replace("\n", "\r\n", 1),
            "Éditions",
        ),
        (2**63 - 1, long_text, "web"),
        (
            7,
            long_text[:3000] + " 日本語 😀 \x00 nbsp here " + long_text[-3000:],
            "books",
        ),
        (8, "x" * 3000, "empty"),
        (9, "", "silent"),
    ]
    return [dict(zip(("doc_id", "text", "source"), row)) for row in rows]


def make_docs_df(spark, rows, clashing=False):
    df = make_df(spark, rows, SCHEMA)
    extra_columns = (
        [f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS] if clashing else []
    )
    return df.selectExpr("*", *extra_columns)


def drop_clashing_columns(rows, *output_columns):
    """Assert that the clashing columns other than ``output_columns`` are unchanged, then drop them."""
    passthrough_columns = [
        name for name in CLASHING_COLUMNS if name not in output_columns
    ]
    assert all(row[name] == name for row in rows for name in passthrough_columns)
    return [
        {name: value for name, value in row.items() if name not in passthrough_columns}
        for row in rows
    ]


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def held_out_f1(scores, labels, label_column, positive=1):
    """Return the F1 score of ``predicted`` on the labelled held-out documents."""
    assert all(
        row["held_out"] == is_held_out(row["doc_id"]) and 0 <= row["score"] <= 1
        for row in scores
    )
    ground_truth = {
        row["doc_id"]: row[label_column] for row in labels if is_held_out(row["doc_id"])
    }
    predicted_positives = {
        row["doc_id"]
        for row in scores
        if row["predicted"] == positive and row["doc_id"] in ground_truth
    }
    actual_positives = {
        doc_id for doc_id, label in ground_truth.items() if label == positive
    }
    return (
        2
        * len(predicted_positives & actual_positives)
        / (len(predicted_positives) + len(actual_positives))
    )
