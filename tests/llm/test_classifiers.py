"""Tests for text feature extraction, both training algorithms, and accuracy on held-out documents."""

import mmap
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from ludolens.llm import jobs
from ludolens.llm.features import FeatureSet
from ludolens.llm.linear_models import (
    Indicators,
    LinearModel,
    get_consistent_labels,
    filter_by_prediction,
    sample_examples,
    score_documents,
)
from ludolens.llm.quality_classifier import (
    dual_coordinate_descent,
    log_count_ratios,
    train_quality_classifier,
)
from ludolens.llm.ragged import lengths_to_offsets
from ludolens.llm.toxicity import risk_gradient, train_toxicity_classifier
from tests.llm.corpus import (
    count_row_occurrences,
    documents,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_dataframe, read_stored_rows


def make_indicator_matrix(*rows):
    return Indicators(
        np.array([column for row in rows for column in row]),
        lengths_to_offsets([len(row) for row in rows]),
    )


def insulting(seed):
    """Generate prose followed by three synthetic insults, each an inflection of one of two stems."""
    rng = random.Random(seed)
    insults = [
        rng.choice(["grumpf", "snorkl"]) + "".join(rng.choices("aeiostn", k=3))
        for _ in range(3)
    ]
    return f"{prose(seed)} {' '.join(insults)}"


@pytest.fixture(scope="module")
def quality_model(spark):
    rows = [
        (doc_id, prose(doc_id, 10 + 3 * doc_id) if doc_id % 3 else junk(doc_id))
        for doc_id in range(120)
    ]
    labels = create_dataframe(
        spark,
        "doc_id long, label int",
        [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(120)],
    )
    return train_quality_classifier(
        with_conflicting_columns(documents(spark, [*rows, rows[0], (None, None)])),
        labels,
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    """Train a toxicity model with half of the toxic documents labelled positive and the rest unlabelled."""
    rows = [
        (doc_id, prose(doc_id) if doc_id % 5 else insulting(doc_id))
        for doc_id in range(500)
    ]
    positive_ids = create_dataframe(
        spark, "doc_id long", [(doc_id,) for doc_id in (None, 0, *range(0, 600, 10))]
    )
    return train_toxicity_classifier(
        with_conflicting_columns(documents(spark, [*rows, (None, None), (501, None)])),
        positive_ids,
        0.2,
    )


def test_features_are_independent_of_other_texts_in_batch():
    def extract_features(feature_set, *texts):
        rows, columns = feature_set.indicators(pa.array(texts))
        return [set(columns[rows == row]) for row in range(len(texts))]

    all_features = FeatureSet(2, 5, (3, 4))
    texts = ["a", "a", "", " a a", "b!! É", " \n", "walked"]
    assert extract_features(all_features, *texts) == [
        extract_features(all_features, text)[0] for text in texts
    ]
    assert list(
        map(len, extract_features(FeatureSet(word_grams=2), "a b, A\tb", "", " "))
    ) == [6, 0, 0]
    walked, walking = extract_features(
        FeatureSet(stem_lengths=(3, 4, 5)), "Walked", "walking"
    )
    assert len(walked & walking) == 2


def test_log_count_ratios_match_known_values():
    ratios = log_count_ratios(
        make_indicator_matrix([0, 1], [0]), make_indicator_matrix([1, 2]), width=3
    )
    assert np.exp(ratios) == pytest.approx(
        [(3 / 6) / (1 / 5), (2 / 6) / (2 / 5), (1 / 6) / (2 / 5)]
    )


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(80, 3))
    signs = np.sign(points @ [2, -1, 0] + 0.5 + rng.normal(size=80))
    examples = [
        (np.arange(3), point, sign) for point, sign in zip(points, signs, strict=True)
    ]
    solution = np.append(*dual_coordinate_descent(examples, 3, cost=0.5, seed=0))

    def objective(model):
        return (
            model @ model / 2
            + 0.5 * np.maximum(0, 1 - signs * (points @ model[:3] + model[3])).sum()
        )

    assert objective(solution) <= 1.002 * min(
        map(objective, solution + rng.normal(size=(3000, 4)) * 0.05)
    )


@pytest.mark.parametrize("overfitted", [False, True])
def test_non_negative_risk_gradient_matches_finite_differences(overfitted):
    positive = make_indicator_matrix([0], [0, 1])
    unlabelled = make_indicator_matrix([0], [1], [1], [], [], [])
    prior = 0.4
    parameters = np.array([8.0 if overfitted else 0.5, 0.2, -3.0])

    def risk(model):
        positive_mean, unlabelled_mean = (
            np.mean(1 / (1 + np.exp(-rows.times(model[:2]) - model[2])))
            for rows in (positive, unlabelled)
        )
        negative_risk = unlabelled_mean - prior * positive_mean
        assert (negative_risk < 0) == overfitted
        return (
            -negative_risk
            if overfitted
            else prior * (1 - positive_mean) + negative_risk
        )

    numerical_gradient = [
        (risk(parameters + step) - risk(parameters - step)) / 2e-5
        for step in 1e-5 * np.eye(3)
    ]
    assert risk_gradient(parameters, positive, unlabelled, prior) == pytest.approx(
        numerical_gradient, abs=1e-8
    )


def test_quality_model_classifies_unseen_junk_and_prose_of_any_length(quality_model):
    assert (
        quality_model.scores(pa.array([junk(seed) for seed in range(1000, 1040)])) < 0.5
    ).all()
    assert (
        quality_model.scores(
            pa.array([prose(999, num_words) for num_words in (20, 200, 2000, 40_000)])
        )
        > 0.5
    ).all()


def test_toxicity_model_detects_unseen_insults_regardless_of_document_length(
    toxicity_model,
):
    long_text = prose(999, 40_000)
    assert (
        toxicity_model.scores(
            pa.array(
                [*map(insulting, range(1000, 1040)), f"{long_text} {insulting(7)}"]
            )
        )
        > 0.5
    ).all()
    assert (
        toxicity_model.scores(pa.array([*map(prose, range(1000, 1040)), long_text, ""]))
        < 0.5
    ).all()


@pytest.mark.parametrize("name", ["quality_model", "toxicity_model"])
def test_edge_case_scores_depend_only_on_text(spark, request, name):
    model = request.getfixturevalue(name)
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    scored_rows = [
        (*row, model.scores(pa.array([row[1] or ""]))[0])
        for row in make_edge_case_rows()
    ]
    assert sorted(
        score_documents(docs, model).collect(), key=lambda row: (row[0] or 0, row[1])
    ) == sorted(
        ((doc_id, score, int(score >= 0.5)) for doc_id, _, score in scored_rows),
        key=lambda row: (row[0] or 0, row[1]),
    )
    assert (
        scored_rows[0][2]
        == scored_rows[1][2]
        == pytest.approx(1 / (1 + np.exp(-model.bias)))
    )
    negative_rows = [row[:2] for row in scored_rows if row[2] < 0.5]
    assert count_row_occurrences(
        filter_by_prediction(docs, model, label=0)
    ) == count_row_occurrences(
        with_conflicting_columns(documents(spark, negative_rows))
    )
    assert score_documents(docs.limit(0), model).count() == 0


def test_handles_invalid_labels_and_insufficient_training_data(spark):
    rows = [(1, 1), (1, 1), (1, None), (2, 0), (2, 1), (3, 7), (None, 0), (9, 0)]
    labels = create_dataframe(spark, "doc_id long, label int", rows)
    docs = documents(spark, [(1, "a"), (2, "b"), (3, "c")])
    assert set(count_row_occurrences(get_consistent_labels(labels))) == {(1, 1), (9, 0)}
    assert set(
        count_row_occurrences(
            score_documents(docs, train_quality_classifier(docs, labels)),
            "score",
            "predicted",
        )
    ) == {(0.5, 1)}
    assert set(
        count_row_occurrences(
            score_documents(
                docs, train_toxicity_classifier(docs, labels.limit(0), 0.1)
            ),
            "predicted",
        )
    ) == {(0,)}


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [(doc_id, prose(doc_id, 5)) for doc_id in range(50)])
    first, second = (
        sample_examples(df, docs, FeatureSet(), 7, seed=1)
        for df in (docs, docs.repartition(5))
    )
    assert len(first) == 7 and np.array_equal(first.columns, second.columns)


@pytest.mark.parametrize(
    ("job", "folds", "fold"), [(jobs.score_quality, 3, 1), (jobs.score_toxicity, 5, 0)]
)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, tmp_path_factory, job, folds, fold
):
    def compute_scores(perturbed):
        texts = [[prose, junk, insulting][doc_id % 3](doc_id) for doc_id in range(90)]
        flip_mask = [
            perturbed and zlib.crc32(b"%d" % doc_id) % folds == fold
            for doc_id in range(90)
        ]
        labels = [
            (n, int((n % 3 != 1) != flip), int((n % 3 == 2) != flip))
            for n, flip in enumerate(flip_mask)
        ]
        rows = [
            (doc_id, text, f"lang {perturbed}", f"source {perturbed}")
            for doc_id, text in enumerate(texts)
        ]
        return count_row_occurrences(
            job(spark, write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels))
        )

    assert compute_scores(perturbed=True) == compute_scores(perturbed=False)


@pytest.mark.parametrize(
    ("job", "column", "least_recalls"),
    [
        (jobs.score_quality, "quality", (0.97, 0.99)),
        (jobs.score_toxicity, "toxic", (0.98, 0.8)),
    ],
)
def test_recall_of_both_classes_on_held_out_documents(
    spark, large_dir, job, column, least_recalls
):
    labels = {
        row["doc_id"]: row[column] for row in read_stored_rows(large_dir, "labels")
    }
    held_out = job(spark, large_dir).filter("held_out").collect()
    for label, min_recall in enumerate(least_recalls):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if labels.get(row.doc_id) == label
                ]
            )
            >= min_recall
        )


def test_model_save_and_load_preserves_scores(
    spark, tmp_path, quality_model, toxicity_model
):
    texts = pa.array(["", prose(900), junk(901), insulting(902)])
    for name, model in {"quality": quality_model, "toxicity": toxicity_model}.items():
        model.save(spark, str(tmp_path / name))
        scores = LinearModel.load(spark, str(tmp_path / name)).scores(texts).tolist()
        assert scores == model.scores(texts).tolist() and len(set(scores)) > 1


def test_training_releases_freed_memory_to_os(spark):
    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    docs = documents(spark, [(1, prose(1)), (2, junk(2))])
    labels = create_dataframe(spark, "doc_id long, label int", [(1, 1), (2, 0)])
    # Fragment the heap: free 240 MB between live blocks so the allocator does not release it automatically.
    blocks = [np.ones(2**16, np.uint8) for _ in range(2**12)]
    blocks = blocks[15::16]
    rss_before = get_rss_bytes()
    train_quality_classifier(docs, labels)
    assert get_rss_bytes() < rss_before - 100 * 2**20
