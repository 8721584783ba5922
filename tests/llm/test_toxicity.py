import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from modelmill.llm.jobs import toxicity_scores
from modelmill.llm.sampling import LabelledSample, sample_labelled_texts
from modelmill.llm.subwords import SubwordHasher, softmax
from modelmill.llm.toxicity import NEUTRAL_WEIGHT, SUBWORDS, ToxicityModel
from modelmill.runtime import create_local_dataframe
from tests.llm.texts import documents, random_text, read_table_as_dict
from tests.support import auc

# The toxic examples are synthetic test data.
INSULTS = ("nincompoop", "blockhead", "dunderhead")


def fit(texts, labels):
    class_sizes = {label: labels.count(label) for label in set(labels)}
    return ToxicityModel.from_sample(
        LabelledSample(pa.array(texts, pa.binary()), np.array(labels), class_sizes)
    )


@pytest.fixture(scope="module")
def training():
    labels = [int(i % 5 == 0) for i in range(300)]
    return [
        f"{random_text(i, 40)} {INSULTS[i % 3] * y}" for i, y in enumerate(labels)
    ], labels


@pytest.fixture(scope="module")
def model(training):
    return fit(*training)


def test_subwords_are_boundary_marked_ngrams_and_full_word_regardless_of_context():
    bags = SubwordHasher(3, 4, 22).bags(
        pa.array(["Café", "  café!!", "x-café", None, "42"])
    )
    text_indices, subwords = bags.members()
    subword_sets = [set(subwords[text_indices == i]) for i in range(5)]
    assert len(subword_sets[0]) == len(
        ["<ca", "caf", "afé", "fé>", "<caf", "café", "afé>", "<café>"]
    )
    assert (
        subword_sets[0] == subword_sets[1]
        and subword_sets[0] < subword_sets[2]
        and not subword_sets[3]
        and not subword_sets[4]
    )


def test_flags_unseen_misspellings_of_insults(model):
    last_words = ["nincompooop", "BLOCKHEDD", "dunderh3ad", "kitten"]
    scores = model.score(
        pa.array([f"{random_text('new', 40)} {word}" for word in last_words])
    )
    assert list(scores >= 0.3) == [True, True, True, False]


def test_flags_insult_at_end_of_long_text(model):
    clean_text = "quite a pleasant day " * 20_000
    assert list(
        model.score(pa.array([clean_text, clean_text + INSULTS[0]])) >= 0.3
    ) == [False, True]


def test_near_duplicate_toxic_texts_do_not_make_neutral_words_toxic(training):
    passage = random_text("copied", 80)
    near_duplicates = [
        f"{passage} {INSULTS[0]} {random_text(i, 1)}" for i in range(200)
    ]
    assert (
        fit(training[0] + near_duplicates, training[1] + [1] * 200).score(
            pa.array([passage])
        )[0]
        < 0.3
    )


def reference_score(model, text: str) -> float:
    """Compute the softmax score from the weighted mean embedding, hashing each word separately."""
    words = set(re.findall(r"\s*\S+", text))
    bag = np.concatenate(
        [SUBWORDS.bags(pa.array([word])).subwords for word in ["", *words]]
    )
    weights = np.exp(model.salience[bag], dtype=float)
    mean_embedding = weights @ model.embeddings[bag] / (weights.sum() + NEUTRAL_WEIGHT)
    exp_logits = np.exp(mean_embedding @ model.output + model.bias)
    return exp_logits[1] / exp_logits.sum()


def test_scores_match_reference_and_all_seen_subwords_are_trained(model, training):
    texts = [*training[0][:10], "", "again again blockhead again"]
    expected = [reference_score(model, text) for text in texts]
    np.testing.assert_allclose(model.score(pa.array(texts)), expected, rtol=1e-4)
    assert (
        model.embeddings[SUBWORDS.bags(pa.array(training[0])).subwords]
        .any(axis=1)
        .all()
    )


def test_gradients_match_finite_differences(training):
    subwords, bags = (
        SUBWORDS.bags(pa.array(training[0][:8])).without_repeats().compacted()
    )
    labels = np.array(training[1][:8])
    class_weights = np.array([1, 3])
    rng = np.random.default_rng(0)
    params = [
        rng.normal(size=shape)
        for shape in ((len(subwords), 4), len(subwords), (4, 2), 2)
    ]
    subword_counts = np.zeros((8, len(subwords)))
    np.add.at(subword_counts, bags.occurrences(), 1)

    def loss(embeddings, salience, output, bias):
        weights = subword_counts * np.exp(salience)
        mean_embeddings = (
            weights @ embeddings / (weights.sum(axis=1, keepdims=True) + NEUTRAL_WEIGHT)
        )
        return -class_weights[labels] @ np.log(
            softmax(mean_embeddings @ output + bias)[np.arange(8), labels]
        )

    for i, gradient in enumerate(
        ToxicityModel(*params).gradients(bags, labels, class_weights)
    ):
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            loss(*params[:i], params[i] + delta, *params[i + 1 :])
            for delta in (perturbation, -perturbation)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_learns_from_text_pairs_differing_by_one_insult():
    clean_texts = [random_text(i, 60) for i in range(60)]
    paired_model = fit(
        clean_texts + [f"{text} {INSULTS[1]}" for text in clean_texts[:20]],
        [0] * 60 + [1] * 20,
    )
    scores = paired_model.score(
        pa.array([clean_texts[0], f"{random_text('new', 60)} {INSULTS[1]}"])
    )
    assert list(scores >= 0.3) == [False, True]


def test_threshold_is_inclusive_for_multi_megabyte_text(spark, model):
    docs_df = documents(spark, ["quite a pleasant day " * 150_000 + INSULTS[0]])
    score = model.transform(docs_df).first().score
    assert (
        score >= 0.3
        and model.transform(docs_df, threshold=score).first().predicted == 1
    )
    assert model.keep_harmless(docs_df, threshold=score).isEmpty()


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(label):
    model = fit([random_text(i, 20) for i in range(30)], [label] * 30)
    assert (model.score(pa.array(["anything"]))[0] >= 0.3) == label


def test_held_out_documents_meet_auc_and_accuracy_thresholds(spark, small):
    labels = read_table_as_dict(small, "labels", "doc_id", "toxic")
    rows = toxicity_scores(spark, small).collect()
    assert len(rows) == len(read_table_as_dict(small, "documents", "doc_id", "lang"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        auc(
            [labels[row.doc_id] for row in held_out_rows],
            [row.score for row in held_out_rows],
        )
        > 0.85
    )
    assert np.mean([labels[row.doc_id] == row.predicted for row in held_out_rows]) > 0.9


def test_save_load_round_trip_preserves_scores(spark, model, training, tmp_path):
    with pytest.raises(FileNotFoundError):
        ToxicityModel.load(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    texts = pa.array(training[0])
    assert (
        ToxicityModel.load(spark, str(tmp_path)).score(texts) == model.score(texts)
    ).all()


def test_scores_all_edge_case_rows(model, odd_docs):
    scored_df = model.transform(odd_docs)
    assert scored_df.columns == [
        *odd_docs.drop("score", "predicted").columns,
        "score",
        "predicted",
    ]
    rows = scored_df.collect()
    assert len(rows) == odd_docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert len({(row.score, row.predicted) for row in rows if not row.text}) == 1
    assert model.keep_harmless(odd_docs).columns == odd_docs.columns


def test_empty_input_produces_constant_model_and_no_rows(spark, no_docs):
    model = ToxicityModel.fit(
        no_docs, create_local_dataframe(spark, [(1, None)], "doc_id long, toxic int")
    )
    assert model.score(pa.array(["anything", None])) == pytest.approx(0.1)
    assert model.transform(no_docs).count() == 0


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = documents(spark, [f"{i:0100d}" for i in range(2000)])
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 10 = 0) as toxic")

    def draw_sample(df, **limits):
        column_names = {"key": "doc_id", "text": "text", "label": "toxic"}
        return sample_labelled_texts(df, labels_df, **column_names, **limits, seed=0)

    row_limited = draw_sample(docs_df, max_rows=200, max_bytes=10**6)
    assert len(row_limited.texts) == 200 and 70 < row_limited.labels.sum() < 130
    assert row_limited.class_sizes == {0: 1800, 1: 200}
    byte_limited = draw_sample(
        docs_df.union(docs_df).repartition(3), max_rows=200, max_bytes=5000
    )
    assert byte_limited.texts == row_limited.texts[:50]
