"""Tests for toxicity scoring. The abusive texts are synthetic and mostly use invented words."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus, prose
from waymark.llm import queries
from waymark.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic, fit_toxicity
from waymark.llm.toxicity_features import FEATURES, TokenizedTexts

INSULTS = ("snorf", "wibbler", "quaxling", "quaxlot")


def make_toxic_text(seed: int, insults=INSULTS, length: int = 60) -> str:
    rng = random.Random(seed)
    words = prose(seed, length).split()
    for i in rng.sample(range(length), length // 20):
        words[i] = rng.choice(insults)
    return " ".join(words)


def make_labelled_corpus(spark, examples: list[tuple[str, int]], partitions: int = 3):
    docs_df = make_corpus(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)], partitions
    )
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    return docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")


EXAMPLES = [
    (make_toxic_text(i), 1) if i % 6 == 0 else (prose(i), 0) for i in range(600)
]
EXAMPLES += [(f"{make_toxic_text(1000, length=400)} copy{i}", 1) for i in range(40)] + [
    (None, 0),
    ("", None),
    ("snorf", 7),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(*make_labelled_corpus(spark, EXAMPLES))


def score_texts(spark, model, texts) -> list[float]:
    return [
        score
        for _, score in collect_sorted_rows(
            model.score(make_corpus(spark, enumerate(texts))), "doc_id", "score"
        )
    ]


def test_features_match_hand_computed_values():
    texts = pa.array(
        [
            " YOU big 1d10t!!! what a fool ",
            "",
            "fool you",
            "you",
            "fool, f.o.o.l idiots",
        ]
    )
    feature_matrix = TokenizedTexts(texts).features(
        pa.array(["idiot", "fool", "idiot-"]), np.array([1.0, 0.5, 0.8])
    )
    first, empty, _, _, last = (dict(zip(FEATURES, row)) for row in feature_matrix)
    assert first == pytest.approx(
        {
            "word_density": 1.5 / 6,
            "word_sure_density": 1.0625 / 6,
            "word_sure_hits": 1.0625,
            "word_strongest": 1,
        }
        | {
            "word_second_strongest": 0.5,
            "stem_density": 0.8 / 6,
            "stem_sure_density": 0.8**4 / 6,
        }
        | {
            "stem_sure_hits": 0.8**4,
            "stem_strongest": 0.8,
            "stem_second_strongest": 0,
            "second_person_rate": 1 / 6,
        }
        | {
            "addressed_density": 0.5 / 6,
            "addressed_closeness": 0.5,
            "capitals_rate": 1 / 6,
            "exclamation_rate": 0.5,
        }
        | {
            "punctuation_run_rate": 1 / 6,
            "obfuscation_rate": 1 / 6,
            "obfuscated_density": 1 / 6,
        }
        | {"log_words": np.log(6)}
    )
    assert not any(empty.values())
    assert (
        last["addressed_closeness"],
        last["word_density"],
        last["stem_strongest"],
    ) == (0, 1 / 3, 0.8)


def test_detects_unseen_toxic_texts_including_obfuscated_and_trailing_insults(
    spark, model
):
    toxic_texts = [
        make_toxic_text(2000),
        make_toxic_text(2001, ["Sn0rf!", "w.i.b.b.l.e.r"]),
        f"{prose(1, 300)} {'snorf wibbler ' * 8}",
    ]
    scores = score_texts(spark, model, [*toxic_texts, *map(prose, range(3000, 3100))])
    assert (
        min(scores[:3]) >= THRESHOLD
        and max(scores[3:]) < 0.3
        and min(scores) >= 0
        and max(scores) <= 1
    )


def test_near_duplicates_do_not_bias_lexicon(model):
    strong_entries = {
        row["entry"] for row in model.lexicon.to_pylist() if row["strengths"][-1] > 0.7
    }
    assert strong_entries == {*INSULTS, "snorf-", "wibbl-", "quaxl-"}


def test_learns_word_that_is_toxic_only_near_second_person_pronoun(spark):
    def make_text(seed: int, variant: int) -> str:
        return (
            f"{prose(seed)} you snorf",
            f"you {prose(seed)} snorf",
            f"you {prose(seed)}",
            prose(seed),
        )[variant]

    model = fit_toxicity(
        *make_labelled_corpus(
            spark, [(make_text(i, i % 4), int(i % 4 == 0)) for i in range(800)]
        )
    )
    targeted_score, *other_scores = score_texts(
        spark, model, [make_text(5000, variant) for variant in range(4)]
    )
    assert targeted_score >= THRESHOLD and max(other_scores) < 0.3


def test_refitting_and_reloading_give_the_same_scores(spark, model, tmp_path):
    fit_toxicity(*make_labelled_corpus(spark, EXAMPLES, partitions=7)).save(
        spark, str(tmp_path)
    )
    texts = [make_toxic_text(i, length=20 + i) + prose(i, 10 * i) for i in range(30)]
    assert score_texts(
        spark, ToxicityModel.load(spark, str(tmp_path)), texts
    ) == score_texts(spark, model, texts)


def test_toxicity_scores_query_is_accurate_and_calibrated_on_held_out_labels(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.1"
    labelled_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    true_positives, actual_positives, predicted_positives, brier_score = (
        labelled_df.filter("held_out")
        .selectExpr(
            "sum(toxic * predicted)",
            "sum(toxic)",
            "sum(predicted)",
            "avg(pow(score - toxic, 2))",
        )
        .first()
    )
    assert (
        true_positives > 0.9 * actual_positives
        and true_positives > 0.95 * predicted_positives
        and brier_score < 0.015
    )


def test_held_out_labels_are_excluded_from_training(spark):
    docs_df, labels_df = make_labelled_corpus(spark, EXAMPLES)
    masked_labels_df = labels_df.withColumn(
        "toxic", when(queries.held_out(), col("toxic")).otherwise(0)
    )
    assert score_texts(
        spark,
        queries.train_toxicity_model(docs_df, masked_labels_df),
        [make_toxic_text(0)],
    ) == [0]


def test_handles_edge_case_rows(odd_docs, model):
    actual = collect_sorted_rows(model.score(odd_docs), "score", "features")
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.3 and passthrough == "features" for score, passthrough in actual
    )
    filtered_df = drop_toxic(odd_docs, model)
    assert filtered_df.dtypes == odd_docs.dtypes and collect_sorted_rows(
        filtered_df, "score"
    ) == [("score",)] * len(EDGE_CASE_ROWS)


def test_fits_on_small_set_of_edge_case_labels(odd_docs):
    labels = [(1, 0), (1, 1), (2, 0), (None, 1), (5, None), (404, 1)]
    model = fit_toxicity(
        odd_docs,
        odd_docs.sparkSession.createDataFrame(labels, "doc_id long, toxic int"),
    )
    assert all(
        0 <= score <= 1
        for (score,) in collect_sorted_rows(model.score(odd_docs), "score")
    )


def test_handles_empty_input(no_docs, model):
    untrained_model = fit_toxicity(no_docs, no_docs.selectExpr("doc_id", "1 AS toxic"))
    assert (
        drop_toxic(no_docs, untrained_model).isEmpty()
        and drop_toxic(no_docs, model).isEmpty()
    )
