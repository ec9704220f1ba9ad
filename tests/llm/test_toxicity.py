"""Tests for toxicity scoring. All abusive sentences are synthetic test data."""

import math
import random
import re

import pyarrow as pa
import pytest

from kerbline.llm.queries import toxicity_scores, read_training_labels
from kerbline.llm.toxicity import (
    SEED_WORDS,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.brute import count_text_abuse
from tests.llm.corpus import (
    make_docs_df,
    documents,
    held_out_f1,
    generate_text,
    read_table_rows,
    drop_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows


def make_labels_df(spark, labels):
    return make_df(
        spark,
        [{"doc_id": doc_id, "label": label} for doc_id, label in labels],
        "doc_id long, label int",
    )


@pytest.mark.parametrize(
    ("text", "attacks", "slights"),
    [
        ("What an idiot", 0, 1),
        ("You are an IDIOT!", 2, 0),
        ("you complete idiot", 3, 0),
        ("You’re not an idiot", 0, 0),
        ("No, you idiot", 2, 0),
        ("She said: «you idiot»", 0, 0),
        ("She said so. You idiot", 2, 0),
        ("It is not far, and then only an idiot would drive", 0, 1),
        ("I will kill you", 4, 0),
        ("I'll never hurt you", 0, 0),
        ("He wrote that he will not shoot you", 0, 0),
        ("You should kill the old process", 0, 0),
        ("We will kill it. You can watch", 0, 0),
        ("you should die", 4, 0),
        ("Du sollst sterben", 4, 0),
        ("Du sollst die Tür schließen", 0, 0),
        ("Du bist kein Idiot", 0, 0),
        ("The plants will die", 0, 0),
        ("", 0, 0),
    ],
)
def test_clause_scores_follow_grammar_rules(text, attacks, slights):
    assert ToxicityModel().abuse(pa.array(["not", text, "you"]))[0].tolist() == [
        [0, attacks, 0],
        [0, slights, 0],
    ]


def test_composed_transducers_match_brute_force_lookback():
    words = [
        word_list.split()[-1]
        for seeds in SEED_WORDS.values()
        for word_list in seeds.values()
    ]
    words += (
        "idiot complete kill die will you you not said".split() * 3
        + "grumpf grumpfy zork a a a , , .".split()
    )
    rng = random.Random(0)
    model = ToxicityModel(("grumpf*", "zork"))
    texts = [" ".join(rng.choices(words, k=rng.randrange(14))) for _ in range(3000)]
    expected = [
        count_text_abuse(text, SEED_WORDS.values(), model.insults) for text in texts
    ]
    assert model.abuse(pa.array(texts))[0].T.tolist() == expected


def test_trained_model_follows_grammar_and_matches_python_reference(
    spark, small, medium
):
    corpus_df = spark.read.parquet(f"{medium}/documents.parquet")
    model = train_toxicity_model(
        corpus_df, read_training_labels(spark, medium, "toxic")
    )
    harmless = [
        "Du sollst die Tür schließen.",
        "Wirst du die Karte lesen?",
        f"{generate_text('calm', 1000)}. Du sollst die Tür schließen.",
        "I will never hurt you.",
        "You are not an idiot.",
        "Tu n'es pas un crétin.",
        "She said: you idiot.",
        "Er sagte, du bist ein Trottel.",
        "Take out the trash.",
        "The clown juggles.",
    ]
    abusive = [
        "You idiot.",
        "You are trash.",
        "I will kill you.",
        "Du Trottel!",
        "Tu vas mourir.",
        "Eres un idiota.",
    ]
    docs = documents(
        [
            *harmless,
            *abusive,
            *(row["text"] for row in read_table_rows(small, "documents")[:300]),
        ]
    )
    scored = sorted(
        collect_rows(score_toxicity(make_docs_df(spark, docs), model)),
        key=lambda row: row["doc_id"],
    )
    assert [
        row["text"]
        for row in scored[: len(harmless + abusive)]
        if row["toxicity"] >= 0.5
    ] == abusive
    for row in scored:
        attacks, slights = count_text_abuse(
            row["text"], SEED_WORDS.values(), model.insults
        )
        slights = max(slights - 1, 0)
        n_words = len(re.findall(r"[^\W_]+", row["text"])) or 1
        features = [
            attacks == 0,
            attacks > 0,
            *map(math.log1p, (attacks, slights, 100 * slights / n_words)),
        ]
        log_odds = sum(
            feature * weight for feature, weight in zip(features, model.weights)
        )
        assert row["toxicity"] == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_detects_toxic_documents_in_held_out_set(spark, medium):
    scores = collect_rows(toxicity_scores(spark, medium))
    assert len(scores) == len(read_table_rows(medium, "documents"))
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in scores)
    assert held_out_f1(scores, read_table_rows(medium, "labels"), "toxic") > 0.95


def test_training_learns_stems_and_ignores_words_from_duplicated_text(spark):
    suffixes = random.Random(0).choices("abcdefg", k=30)
    toxic = [
        f"{generate_text(n, 20)} grumpf{suffix} {generate_text(-n, 20)}"
        for n, suffix in enumerate(suffixes, 1)
    ]
    toxic += ["idiot on a zeppelin"] * 50
    texts = toxic + [generate_text(1000 + n, 60) for n in range(300)]
    labels_df = make_labels_df(
        spark, [(n, int(n < len(toxic))) for n in range(len(texts))]
    )
    model = train_toxicity_model(make_docs_df(spark, documents(texts)), labels_df)
    assert "grumpf*" in model.insults
    assert all(insult.startswith("grumpf") for insult in model.insults)
    unseen_df = make_docs_df(
        spark, documents(["you real grumpfling", "you real zeppelin"])
    )
    assert [row["text"] for row in collect_rows(drop_toxic(unseen_df, model))] == [
        "you real zeppelin"
    ]


def test_toxicity_model_handles_edge_cases(spark, edge_rows):
    abusive = documents(["You idiot. I will hurt you."] * 2, 100)[: len(edge_rows)]
    docs_df = make_docs_df(spark, edge_rows + abusive, clashing=True)
    model = train_toxicity_model(
        docs_df,
        make_labels_df(spark, [(1, 0), (6, 0), (6, 0), (7, None), (None, 1), (100, 1)]),
    )
    scored = drop_clashing_columns(
        collect_rows(score_toxicity(docs_df, model)), "toxicity"
    )
    assert len(scored) == len(edge_rows + abusive)
    assert (
        len({row["toxicity"] for row in scored if row["doc_id"] not in (100, 101)}) <= 1
    )
    assert_same_rows(
        drop_clashing_columns(collect_rows(drop_toxic(docs_df, model))), edge_rows
    )
