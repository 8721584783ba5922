import numpy as np
import pytest
from modelmill.plans.credit.saved_models import row_embeddings, saved_wide_deep_scoring
from modelmill.plans.credit.tables import CATEGORICAL_COLUMNS
from modelmill.plans.vision import canvases
from modelmill.plans.vision.preparation import normalize_images
from modelmill.plans.vision.tables import saved_autoencoder
from tests.plain_networks import ReferenceNetwork
from tests.plain_pictures import reference_bicubic, reference_model_input
from tests.support import assert_standard_normal, to_sorted_pandas, load


def test_wide_and_deep_logits_match_reference(spark, awkward):
    reference = ReferenceNetwork(awkward, "wide_deep")
    accounts = load(awkward, "credit_accounts").sort_values("account_id")
    embeddings = to_sorted_pandas(
        row_embeddings(spark, awkward), "account_id"
    ).embedding
    logits = np.concatenate(
        [reference.run("fc1 leak:.01 fc2 leak:.01 fc3", x) for x in embeddings]
    )
    for name in CATEGORICAL_COLUMNS:
        code_to_index = {
            code: index
            for index, code in enumerate(reference.tensors[f"{name}.codes"], 1)
        }
        logits += reference.tensors[f"{name}.wide"][
            [code_to_index.get(code, 0) for code in accounts[name]]
        ]
    result = to_sorted_pandas(saved_wide_deep_scoring(spark, awkward), "account_id")
    assert np.allclose(
        result.logit, logits + reference.tensors["wide.bias"], rtol=1e-10, atol=1e-12
    )
    assert (result.y_predicted == (result.probability > 0.5)).all()


def test_unknown_model_name_raises(spark, tiny):
    with pytest.raises(ValueError, match="no model is saved"):
        saved_wide_deep_scoring(spark, tiny, model_name="other")


def test_decoded_latent_vector_matches_reference(spark, tiny):
    latent_df = spark.range(1).selectExpr("array_repeat(0D, 128) as z")
    decoded = saved_autoencoder(spark, tiny, "vae").decode(latent_df).first().decoded
    assert np.allclose(decoded, ReferenceNetwork(tiny, "vae").decode(np.zeros(128)))


def test_canvas_requests_are_reconstructed_or_rejected(spark, small, tmp_path):
    requests = load(small, "canvas_requests").drop_duplicates().set_index("request_id")
    result = to_sorted_pandas(
        canvases.canvas_reconstruction(spark, small, tmp_path), "request_id"
    )
    rejected = load(tmp_path, "rejected_reconstruct_requests")
    expected_ids = requests.index[requests.kind == "reconstruct"]
    assert len(rejected) and sorted(
        [*result.request_id, *rejected.request_id]
    ) == sorted(expected_ids)
    for row in result.drop_duplicates("model_name").itertuples():
        reference = ReferenceNetwork(small, row.model_name)
        mu, log_var = reference.encode(
            reference_model_input(requests.canvas_a[row.request_id])
        )
        assert np.allclose([row.mu, row.log_var], [mu, log_var])
        assert np.allclose(row.decoded, reference.decode(row.z))
        upscaled = reference_bicubic(
            np.floor(255 * (row.decoded + 1) / 2).reshape(28, 28), 150
        )
        assert (
            np.abs(np.frombuffer(row.picture, np.uint8) - upscaled.ravel()).max() <= 1
        )


def test_canvas_interpolation_is_linear_in_latent_space(spark, small, tmp_path):
    requests = load(small, "canvas_requests").drop_duplicates().set_index("request_id")
    result = to_sorted_pandas(
        canvases.canvas_interpolation(spark, small, tmp_path), "request_id"
    )
    noise = [
        np.stack(result[f"z_{s}"] - result[f"mu_{s}"])
        / np.exp(np.stack(result[f"log_var_{s}"]) / 2)
        for s in "ab"
    ]
    assert_standard_normal((noise[0] + noise[1]) / np.sqrt(2))
    for row in result.drop_duplicates("model_name").itertuples():
        reference = ReferenceNetwork(small, row.model_name)
        mu, _ = reference.encode(
            reference_model_input(requests.canvas_b[row.request_id])
        )
        assert np.allclose(row.mu_b, mu)
        strip = np.zeros((32, 302))
        for frame_index, step in enumerate([*range(9), 10]):
            frame = row.frames[frame_index]
            assert np.allclose(
                frame, reference.decode(row.z_a + step / 10 * (row.z_b - row.z_a))
            )
            strip[2:30, 2 + 30 * frame_index : 30 + 30 * frame_index] = (
                255 * (frame.reshape(28, 28) + 1) / 2
            )
        assert row.strip == strip.astype(np.uint8).tobytes()
    assert load(tmp_path, "enlarged_strips").picture.map(len).tolist() == [
        1500 * 300
    ] * len(result)
