"""Score toxicity from the clauses of a text that match :mod:`kerbline.llm.grammar`.

Training on labelled documents extends the lexicon with corpus-specific insults, in any language, and fits the weights
that map clause scores to a toxicity probability.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import with_columns, summarize
from kerbline.llm.additive import logistic
from kerbline.llm.batches import TokenizedTexts, to_list_array, map_text_batches
from kerbline.llm.frames import sample_labelled_docs
from kerbline.llm.grammar import (
    OUTCOMES,
    ROLES,
    TRIGGERS,
    TransitionTable,
    score_clause,
    build_transition_table,
)
from kerbline.runtime import materialize_as_parquet

# Seed lexicon by language and role. An apostrophe ends a word, so "don't" is listed as "don".
SEED_WORDS = {
    "english": {
        "insult": "idiot idiots moron morons imbecile cretin stupid loser losers scum scumbag jerk bastard asshole",
        "intensifier": "absolute complete total utter damn bloody fucking",
        "violence": "kill murder stab shoot strangle hurt",
        "doom": "die rot suffer",
        "intent": "will ll shall should gonna going hope deserve",
        "target": "you your yourself yourselves",
        "negation": "not no never nobody nor don doesn didn isn aren wasn won wouldn ain",
        "report": "said says wrote writes called calls shouted claimed quoted",
    },
    "german": {
        "insult": "idiot dummkopf trottel arschloch abschaum",
        "intensifier": "verdammter totaler",
        "violence": "töte erschieße",
        "doom": "sterben verrecken",
        "intent": "werde wirst sollst",
        "target": "du dich euch",
        "negation": "nicht kein keine nie niemals",
        "report": "sagte schrieb nannte",
    },
    "french": {
        "insult": "idiot abruti crétin imbécile connard",
        "intensifier": "espèce",
        "violence": "tuerai",
        "doom": "mourir crever",
        "intent": "vais vas",
        "target": "tu toi vous",
        "negation": "pas jamais",
        "report": "dit écrit",
    },
    "spanish": {
        "insult": "idiota imbécil estúpido gilipollas",
        "intensifier": "maldito",
        "violence": "mataré",
        "doom": "morir",
        "intent": "vas voy ojalá",
        "target": "tú usted eres",
        "negation": "no nunca",
        "report": "dijo escribió",
    },
}
CLAUSE_DELIMITERS = b".!?;\n"
STEM_LENGTHS = range(4, 10)

# Prior log-odds weight for each feature (see ToxicityModel.measures), and the regularization strength.
PRIOR_WEIGHTS = (-4.0, 0.0, 1.5, 3.0, 0.5)
PRIOR_STRENGTH = 1.0

_PAUSE_ROLE_INDEX = ROLES.index("pause")


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over grammar-based features.

    ``insults`` extends every language's lexicon. An entry ending in ``*`` matches any longer word with that prefix.
    """

    insults: tuple[str, ...] = ()
    weights: tuple[float, ...] = PRIOR_WEIGHTS

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(logistic(self.measures(texts) @ self.weights))

    def measures(self, texts: pa.Array) -> np.ndarray:
        """Return features per text: no-attack and has-attack flags, and log-scaled attacks, slights and slight density.

        Attacks and slights are weighted separately. The first slight is ignored, since an isolated word may be harmless.
        """
        (attacks, slights), n_words = self.abuse(texts)
        slights = np.maximum(slights - 1, 0)
        density = 100 * slights / np.maximum(n_words, 1)
        return np.column_stack(
            [attacks == 0, attacks > 0, *np.log1p([attacks, slights, density])]
        )

    def abuse(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return clause scores summed by grammar outcome and text, and the word count of each text."""
        words = TokenizedTexts.normalized(texts)
        encoded = words.strings().dictionary_encode()
        roles = self._roles(encoded.dictionary)
        word_ids = encoded.indices.to_numpy()
        bounds = np.append(
            0,
            np.searchsorted(
                words.starts,
                np.flatnonzero(np.isin(words.data, list(CLAUSE_DELIMITERS))),
            ),
        )
        follows_comma = np.zeros(len(word_ids) + 1, bool)
        follows_comma[
            np.searchsorted(words.starts, np.flatnonzero(words.data == ord(",")))
        ] = True
        is_trigger = np.isin(roles, [ROLES.index(role) for role in TRIGGERS]).any(
            axis=0
        )

        totals = np.zeros((len(OUTCOMES), len(texts)))
        for clause in np.unique(
            np.searchsorted(bounds, np.flatnonzero(is_trigger[word_ids]), "right") - 1
        ):
            span = slice(bounds[clause], bounds[clause + 1])
            role_seqs = np.insert(
                roles[:, word_ids[span]],
                np.flatnonzero(follows_comma[span]),
                _PAUSE_ROLE_INDEX,
                axis=1,
            )
            # Use the language with the most lexicon matches, so the German article "die" is not flagged as abuse.
            n_matches = np.count_nonzero(role_seqs, axis=1)
            scores = max(
                score_clause(self._table, seq)
                for seq in role_seqs[n_matches == n_matches.max()].tolist()
            )
            totals[:, np.searchsorted(words.bounds, span.start, "right") - 1] += scores
        return totals, np.diff(words.bounds)

    def _roles(self, words: pa.Array) -> np.ndarray:
        """Look up the role of each word in each language."""
        vocab, roles, stem_pattern = self._lexicon
        word_roles = roles[
            :, pc.index_in(words, vocab).fill_null(len(vocab)).to_numpy()
        ]
        if stem_pattern:
            has_stem = pc.match_substring_regex(words, stem_pattern).to_numpy(
                zero_copy_only=False
            )
            word_roles[:, has_stem & ~word_roles.any(axis=0)] = ROLES.index("insult")
        return word_roles

    @cached_property
    def _lexicon(self) -> tuple[pa.Array, np.ndarray, str]:
        """The vocabulary, its roles by language (the last column is for unknown words), and a regex of the stems."""
        learned_roles = {
            word: "insult" for word in self.insults if not word.endswith("*")
        }
        lexicons = [
            learned_roles
            | {word: role for role, words in seeds.items() for word in words.split()}
            for seeds in SEED_WORDS.values()
        ]
        vocab = sorted(set().union(*lexicons))
        roles = [
            [ROLES.index(lexicon.get(word, "word")) for word in (*vocab, "")]
            for lexicon in lexicons
        ]
        stem_pattern = "|".join(
            rf"\Q{stem[:-1]}\E" for stem in self.insults if stem.endswith("*")
        )
        return (
            pa.array(vocab),
            np.array(roles, np.int8),
            stem_pattern and f"^(?:{stem_pattern}).",
        )

    @cached_property
    def _table(self) -> TransitionTable:
        return build_transition_table()


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000
) -> ToxicityModel:
    """Fit a model on the full texts of a sample of ``labels`` (``doc_id``, ``label``; 1 is toxic).

    At most ``max_rows`` ids are sampled by hash. Words are counted in Spark; only the selected terms and five features
    per sampled text are collected to the driver. Null labels and labels without a matching document are ignored. If
    none remain, the model falls back to ``SEED_WORDS`` and ``PRIOR_WEIGHTS``.
    """
    sample = materialize_as_parquet(sample_labelled_docs(docs, labels, max_rows))
    model = ToxicityModel(_select_toxic_terms(sample))

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            model.measures(texts).ravel(),
            np.arange(len(texts) + 1) * len(PRIOR_WEIGHTS),
        )

    training_data = sample.select(
        map_text_batches(extract_features, "array<double>").alias("x"), "label"
    )
    training_data = (
        materialize_as_parquet(training_data)
        .orderBy(F.xxhash64("x"), "label")
        .limit(max_rows)
        .toArrow()
    )
    features = (
        training_data["x"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PRIOR_WEIGHTS))
    )
    return replace(
        model,
        weights=_fit_logistic_regression(features, training_data["label"].to_numpy()),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add ``toxicity``: the probability, from 0 to 1, that the full ``text`` is toxic. No other column is used.

    Null and empty texts score the same as any non-abusive text, and there is no length limit. Rows are scored
    independently, so identical texts get identical scores, and duplicates and null ids are preserved. An existing
    ``toxicity`` column is overwritten, and empty input gives empty output.
    """
    return docs.withColumn("toxicity", _toxicity_score_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, unchanged."""
    return docs.where(_toxicity_score_column(model) < threshold)


def _toxicity_score_column(model: ToxicityModel) -> Column:
    return map_text_batches(model.scores, "double")


def _select_toxic_terms(
    sample: DataFrame, min_lift: float = 20, min_llr: float = 10
) -> tuple[str, ...]:
    """Select words and stems that are at least ``min_lift`` times as frequent in toxic texts as in clean ones.

    Terms need a log-likelihood ratio of at least ``min_llr`` to rule out chance. Toxic occurrences are deduplicated by
    their two neighbouring words; otherwise every rare word in a heavily duplicated toxic text would be selected as an
    insult. A stem must have at least three distinct continuations.
    """

    def tokenize(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.normalized(texts)
        return to_list_array(words.strings(), words.bounds)

    texts = sample.select(
        "label", map_text_batches(tokenize, "array<string>").alias("words")
    )
    contexts_expr = "inline(transform(words, (word, i) -> (word AS word, xxhash64(get(words, i - 1), get(words, i + 1)))))"
    toxic = (
        texts.where("label = 1")
        .selectExpr(contexts_expr)
        .distinct()
        .selectExpr("word", "1 AS label")
    )
    clean = (
        texts.where("label = 0")
        .selectExpr("explode_outer(words) AS word", "0 AS label")
        .dropna()
    )
    counts = materialize_as_parquet(
        summarize(
            toxic.union(clean), ["word"], toxic="sum(label)", clean="sum(1 - label)"
        )
    )
    n_toxic, n_clean = counts.selectExpr("sum(toxic)", "sum(clean)").first()
    if not n_toxic or not n_clean:
        return ()

    stems = with_columns(counts, cut=F.explode(F.lit(list(STEM_LENGTHS)))).where(
        "cut < length(word)"
    )
    stems = summarize(
        stems,
        [F.expr("left(word, cut + 1) AS start")],
        toxic="sum(toxic)",
        clean="sum(clean)",
    )
    stem = F.expr("left(start, length(start) - 1) || '*' AS word")
    stems = summarize(
        stems,
        [stem],
        toxic="sum(toxic)",
        clean="sum(clean)",
        ways="count_if(toxic > 0)",
    )
    terms = counts.union(stems.where("ways >= 3").drop("ways"))
    terms = with_columns(
        terms, expected=f"(clean + 0.5D) * {n_toxic} / {n_clean}"
    ).where(f"toxic >= {min_lift} * expected")
    # Poisson log-likelihood ratio.
    terms = with_columns(
        terms, surprise="toxic * (ln(toxic / expected) - 1) + expected"
    )
    return tuple(
        sorted(
            terms.where(f"surprise >= {min_llr}")
            .select("word")
            .toArrow()["word"]
            .to_pylist()
        )
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, n_iterations: int = 50
) -> tuple[float, ...]:
    """Fit the weights with Newton's method, regularized by a Gaussian prior centred on ``PRIOR_WEIGHTS``."""
    weights = np.array(PRIOR_WEIGHTS)
    for _ in range(n_iterations):
        predicted = logistic(features @ weights)
        gradient = features.T @ (labels - predicted) - PRIOR_STRENGTH * (
            weights - PRIOR_WEIGHTS
        )
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + PRIOR_STRENGTH * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
    return tuple(weights.tolist())
