import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import CONFLICTING_COLUMNS, documents, labels, random_words
from yieldmill.llm import queries
from yieldmill.llm.arrays import RaggedArray
from yieldmill.llm.factorization import FactorizationMachine, fit_factorization_machine
from yieldmill.llm.quality import (
    FourierFeatures,
    _compute_statistics_matrix,
    fit_quality,
    fit_isotonic,
)
from yieldmill.llm.scoring import is_held_out, filter_below_threshold, score_documents
from yieldmill.llm.statistics import compute_text_statistics
from yieldmill.llm.tables import read_training_labels
from yieldmill.llm.toxicity import fit_toxicity

# Synthetic placeholders for insults and group names.
INSULTS = ["zork", "quib", "wexl", "yarg"]
GROUPS = ["elves", "gnomes", "trolls", "pixies"]


def generate_prose(rng):
    return "\n".join(
        random_words(rng, rng.randint(8, 40)).capitalize() + "."
        for _ in range(rng.randint(2, 8))
    )


def generate_low_quality_text(rng):
    """Generate text with word lengths above or below those of prose, so no linear rule on length separates them."""
    text = generate_prose(rng)
    return rng.choice(
        [
            text.replace("a ", "a").replace("é ", "é"),
            " ".join(text),
            text.replace(" ", " ### "),
        ]
    )


def accuracy(model, examples):
    scores = model(pa.array([text for text, _ in examples]))
    return np.mean((scores >= 0.5) == [label for _, label in examples])


def fit_classifier(spark, fit, examples, **fit_kwargs):
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    return fit(
        docs_df,
        labels(spark, [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]),
        **fit_kwargs,
    )


def test_text_statistics_match_hand_computed_values():
    stats = compute_text_statistics(
        pa.array(["Go go go go\n#1 END.\n#1 END.", None, " \n \n"])
    )
    expected = {
        "digits": 2 / 20,
        "capitals": 7 / 20,
        "symbols": 2 / 20,
        "repeated_words": 4 / 8,
        "commonest_word": 3 / 8,
    }
    expected |= {
        "repeated_pairs": 2 / 8,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
        "plain_words": 6 / 8,
    }
    assert {name: stats[name][0] for name in expected} == pytest.approx(expected)
    assert not np.any([values[1:] for values in stats.values()])


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(np.zeros(3), rng.normal(size=(3, 20_000)))(points)
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2), abs=0.03
    )


def test_isotonic_regression_pools_violators_by_weight():
    pooled = fit_isotonic(
        np.array([0.1, 0.8, 0.6, 0.2, 0.9]), np.array([1, 1, 1, 3, 1])
    )
    assert pooled == pytest.approx([0.1, 0.4, 0.4, 0.4, 0.9])


def test_quality_model_is_accurate_and_calibrated_with_noisy_labels(spark):
    rng = random.Random(0)
    examples = [
        (generate_prose(rng), 1) if i % 2 else (generate_low_quality_text(rng), 0)
        for i in range(3000)
    ]
    model = fit_classifier(
        spark,
        fit_quality,
        [(text, label ^ (rng.random() < 0.2)) for text, label in examples[500:]],
    )
    assert accuracy(model, examples[:500]) > 0.97
    assert model(
        pa.array([text for text, label in examples[:500] if label])
    ).mean() == pytest.approx(0.8, abs=0.04)


def test_distributed_fit_matches_direct_ridge_solution(spark):
    rng = random.Random(3)
    examples = [
        (generate_prose(rng), 1) if i % 3 else (generate_low_quality_text(rng), 0)
        for i in range(300)
    ]
    model = fit_classifier(spark, fit_quality, examples, n_frequencies=16, penalty=0.1)
    texts, targets = zip(*examples)
    design_matrix = np.vstack(
        [
            model.features(_compute_statistics_matrix(pa.array(texts))),
            np.sqrt(0.1) * np.eye(32),
        ]
    )
    expected_weights = np.linalg.lstsq(
        design_matrix, np.append(targets - np.mean(targets), np.zeros(32))
    )[0]
    assert model.weights == pytest.approx(expected_weights, abs=1e-4)


def test_factorization_machine_scores_all_pairs_and_passes_gradient_check():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=5), rng.normal(size=(2, 5)))
    rows = RaggedArray(np.array([0, 2, 3]), np.array([0, 3]))
    interactions = model.factors.T @ model.factors
    logit = (
        0.3
        + model.weights[[0, 2, 3]].sum()
        + interactions[0, 2]
        + interactions[0, 3]
        + interactions[2, 3]
    )
    base_score = model.forward(rows)[0]
    gradient = model.gradients(rows, np.array([1]))[2][1, 2]
    assert base_score == pytest.approx(1 / (1 + np.exp(-logit)))
    model.factors[1, 2] += 1e-6
    assert -np.log(model.forward(rows)[0] / base_score) / 1e-6 == pytest.approx(
        gradient, rel=1e-4
    )


def test_toxicity_model_learns_insult_group_interaction_that_linear_model_misses(spark):
    rng, examples = random.Random(0), []
    for i in range(4000):
        insults = rng.sample(INSULTS, 2)
        groups = rng.sample(GROUPS, 2)
        injected_terms = [[insults[0], groups[0]], insults, groups, *[[]] * 5][i % 8]
        examples.append(
            (
                " ".join(
                    [random_words(rng, 15), *injected_terms, random_words(rng, 15)]
                ),
                int(i % 8 == 0),
            )
        )
    hard_examples = [example for i, example in enumerate(examples[:800]) if i % 8 < 3]
    assert (
        accuracy(fit_classifier(spark, fit_toxicity, examples[800:]), hard_examples)
        > 0.97
    )
    assert (
        accuracy(
            fit_classifier(spark, fit_toxicity, examples[800:], rank=0), hard_examples
        )
        < 0.8
    )


@pytest.mark.parametrize("n_words", [10, 400])
def test_toxicity_model_learns_pure_pairwise_interaction(spark, n_words):
    rng, examples = random.Random(0), []
    for _ in range(1200):
        insult, group = rng.randrange(2), rng.randrange(2)
        examples.append(
            (
                f"{INSULTS[insult]} {random_words(rng, n_words)} {GROUPS[group]}",
                int(insult == group),
            )
        )
    assert (
        accuracy(fit_classifier(spark, fit_toxicity, examples[300:]), examples[:300])
        > 0.95
    )


def test_factorization_machine_predicts_positive_rate_per_feature_set():
    feature_sets = np.array([[0, 2], [0, 3], [1, 2], [1, 3]])
    positive_rates = np.array([0.8, 0.3, 0.1, 0.6])
    targets = (np.arange(1000) < 1000 * positive_rates[:, None]).ravel().astype(int)
    model = fit_factorization_machine(
        RaggedArray(feature_sets.repeat(1000, axis=0).ravel(), np.arange(0, 8001, 2)),
        targets,
        4,
        4,
    )
    assert model.forward(RaggedArray(feature_sets.ravel(), np.arange(0, 9, 2)))[
        0
    ] == pytest.approx(positive_rates, abs=0.04)


def test_toxicity_model_learns_rare_terms_in_large_vocabulary(spark):
    rng = random.Random(0)
    common_terms = [f"{i}x" for i in range(40_000)]
    examples = [(" ".join(rng.sample(common_terms, 100)), 0) for _ in range(2000)]
    examples += [
        (f"{text} {INSULTS[i % 4]}", 1) for i, (text, _) in enumerate(examples[:8])
    ]
    model = fit_classifier(spark, fit_toxicity, examples[8:])
    assert (model(pa.array(INSULTS)) > 10 * model(pa.array([""]))).all()


def test_detects_toxic_terms_at_end_of_long_document(spark):
    rng = random.Random(1)
    examples = [
        (
            f"{random_words(rng, rng.randrange(300))} {'zork, QUIB!' * (n % 5 == 0)}",
            int(n % 5 == 0),
        )
        for n in range(600)
    ]
    model = fit_classifier(spark, fit_toxicity, examples, max_examples=400)
    long_text = random_words(rng, 200_000)
    filtered_df = filter_below_threshold(
        documents(
            spark, [(1, long_text), (2, f"{long_text} Zork quib"), (3, None), (4, "")]
        ),
        model,
        0.5,
    )
    assert sorted(row.doc_id for row in filtered_df.select("doc_id").collect()) == [
        1,
        3,
        4,
    ]


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_edge_case_rows_are_scored_on_text_only(spark, fit):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "a b"),
        (4, "b c"),
        (5, "b d " * 700_000),
        (6, "b"),
    ]
    labels_df = labels(
        spark,
        [
            (1, 0),
            (2, 1),
            (3, 1),
            (3, 0),
            (None, 1),
            (4, 0),
            (5, 0),
            (6, None),
            (7, 1),
            (8, 5),
        ],
    )
    scored = score_documents(
        documents(spark, rows), fit(documents(spark, rows), labels_df)
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert len({(row.text or "", round(row.score, 9)) for row in scored}) == 5
    assert {row[name] for row in scored for name in CONFLICTING_COLUMNS} == {"mine"}


@pytest.mark.parametrize(
    ("fit", "expected"), [(fit_quality, 1 / 2), (fit_toxicity, 1 / 3)]
)
def test_model_fitted_on_empty_input_returns_default_score(spark, fit, expected):
    model = fit(documents(spark, []), labels(spark, []))
    assert model(pa.array(["any text", None])) == pytest.approx([expected] * 2)
    assert score_documents(documents(spark, []), model).collect() == []


def test_training_labels_exclude_held_out_rows(spark, data_dir):
    assert read_training_labels(spark, data_dir, "toxic").where(is_held_out()).isEmpty()


@pytest.mark.parametrize(
    ("query", "kind"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_on_sample_tables(spark, sample_dir, query, kind):
    input_dir = Path(sample_dir).with_name("sf0.1")
    held_out_df = (
        query(spark, str(input_dir))
        .where("held_out")
        .join(spark.read.parquet(f"{input_dir}/labels.parquet"), "doc_id")
    )
    assert (
        held_out_df.agg(avg((col("predicted") == col(kind)).cast("int"))).first()[0]
        > 0.97
    )
