"""Run inference on `canvas_requests`, using the saved autoencoder named in each request."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from modelmill.functions import rasters
from modelmill.functions.arrow import to_numpy
from modelmill.functions.rasters import ImageShape
from modelmill.networks.autoencoders import MODEL_TYPES
from modelmill.networks.latent import MORPH_WEIGHTS, LatentModel
from modelmill.operators.images import drawings_to_input, resize_images
from modelmill.operators.vectorized import append_columns
from modelmill.plans.vision.tables import GRAY_SHAPE, saved_autoencoder
from modelmill.runtime import run_concurrently, materialize, resolve_output_dir, spread
from modelmill.sources.tables import read_table, write_table

__all__ = ["canvas_interpolation", "canvas_reconstruction", "canvas_to_input"]

KEY = "request_id"
CANVAS_SIDE = 150
STRIP_SHAPE = ImageShape(
    1,
    GRAY_SHAPE.height + 2 * rasters.BORDER,
    len(MORPH_WEIGHTS) * (GRAY_SHAPE.width + rasters.BORDER) + rasters.BORDER,
)
UPSCALED_STRIP_SHAPE = ImageShape(1, 300, 1500)


def canvas_to_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid RGBA drawing to the downscaled grayscale input the autoencoders expect."""
    canvases = read_table(spark, data_dir, "canvas_requests").selectExpr(
        KEY, "stack(2, 'a', canvas_a, 'b', canvas_b) as (canvas, drawing)"
    )
    valid_canvases = canvases.filter(_has_expected_length("drawing"))
    inputs = drawings_to_input(
        valid_canvases, {"drawing": "pixels"}, CANVAS_SIDE, GRAY_SHAPE
    )
    return inputs.dropDuplicates([KEY, "canvas"])


def canvas_reconstruction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Reconstruct each drawing with its autoencoder and upscale the result to the canvas size.

    Invalid requests are written to a separate table with the rejection reason.
    """

    def upscale(batch):
        images = rasters.to_bytes(to_numpy(batch["decoded"])).reshape(
            -1, GRAY_SHAPE.height, GRAY_SHAPE.width
        )
        return [rasters.resize_bicubic(images, CANVAS_SIDE, CANVAS_SIDE)]

    job_dir = resolve_output_dir(spark, "canvas_reconstruction", output_dir)
    reconstruct = partial(LatentModel.reconstruct, key=KEY, seed=seed)
    reconstructed = _process_requests(
        spark, data_dir, job_dir, "reconstruct", {"canvas_a": "image"}, reconstruct
    )
    return append_columns(
        reconstructed.drop("mse"), upscale, "picture binary", batch_rows=128
    )


def canvas_interpolation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Interpolate between two drawings in latent space and tile the ten frames into a strip.

    Also writes the strips upscaled for display, and the rejected requests.
    """

    def tile_frames(batch):
        frames = rasters.to_bytes(to_numpy(batch["frames"].flatten()))
        frames = frames.reshape(batch.num_rows, -1, GRAY_SHAPE.height, GRAY_SHAPE.width)
        return [
            np.stack(
                [rasters.tile(sequence, per_row=len(sequence)) for sequence in frames]
            )
        ]

    job_dir = resolve_output_dir(spark, "canvas_interpolation", output_dir)
    canvas_cols = {"canvas_a": "image_a", "canvas_b": "image_b"}
    interpolate = partial(LatentModel.interpolate, key=KEY, seed=seed)
    interpolated = _process_requests(
        spark, data_dir, job_dir, "interpolate", canvas_cols, interpolate
    )
    strips = materialize(
        append_columns(interpolated, tile_frames, "strip binary", batch_rows=128)
    )
    upscaled = resize_images(
        strips.select(KEY, "strip"),
        "strip",
        STRIP_SHAPE,
        UPSCALED_STRIP_SHAPE,
        "picture",
    )
    write_table(upscaled, job_dir, "enlarged_strips")
    return strips


def _has_expected_length(canvas_col: str) -> Column:
    return length(canvas_col).eqNullSafe(4 * CANVAS_SIDE**2)


def _process_requests(
    spark: SparkSession,
    data_dir: str,
    job_dir: str,
    kind: str,
    canvas_cols: Mapping[str, str],
    inference_fn: Callable[[LatentModel, DataFrame], DataFrame],
) -> DataFrame:
    """Apply `inference_fn` to the valid requests of one `kind` and write out the rejected ones.

    Drawings are downscaled before deduplication to reduce shuffle size.
    """
    reason = when(~col("model_name").isin(*MODEL_TYPES), "unknown model")
    for canvas_col in canvas_cols:
        reason = reason.when(~_has_expected_length(canvas_col), f"broken {canvas_col}")
    requests = read_table(spark, data_dir, "canvas_requests").filter(
        col("kind") == kind
    )
    requests = requests.withColumn("reason", reason)
    rejected = requests.filter("reason is not null").dropDuplicates([KEY])
    accepted = requests.filter("reason is null").select(KEY, "model_name", *canvas_cols)
    downscaled = drawings_to_input(
        accepted, canvas_cols, CANVAS_SIDE, GRAY_SHAPE
    ).dropDuplicates([KEY])
    inputs, _, *models = run_concurrently(
        spark,
        lambda: spread(materialize(downscaled), KEY),
        partial(write_table, rejected, job_dir, f"rejected_{kind}_requests"),
        *[partial(saved_autoencoder, spark, data_dir, name) for name in MODEL_TYPES],
    )
    results = [
        inference_fn(model, inputs.filter(col("model_name") == name))
        for name, model in zip(MODEL_TYPES, models)
    ]
    return reduce(DataFrame.union, results)
