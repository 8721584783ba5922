"""Jobs that validate, transform and batch the labelled images."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count_if, lit, size, when

from modelmill.operators.images import tile_images
from modelmill.operators.sharding import assign_batches, assign_workers, for_each_epoch
from modelmill.plans.vision.tables import (
    GRAY_SHAPE,
    KEY,
    make_color_reader,
    read_color_images,
    read_gray_images,
)
from modelmill.runtime import run_concurrently, materialize, resolve_output_dir, spread
from modelmill.sources.tables import write_table

__all__ = [
    "augment_images",
    "epoch_batches",
    "image_grids",
    "image_set_load",
    "normalize_images",
    "worker_shards",
]


def image_set_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid images by set and split, quarantine invalid ones, and count both by class."""
    output_path = resolve_output_dir(spark, "image_set_load", output_dir)
    color_images = read_color_images(spark, data_dir).withColumn(
        "image_set", lit("color")
    )
    images = color_images.unionByName(
        read_gray_images(spark, data_dir).withColumnRenamed("dataset", "image_set")
    )
    is_valid = col("whole")
    partition_cols = ["image_set", "split"]
    run_concurrently(
        spark,
        partial(
            write_table,
            images.filter(is_valid).drop(is_valid),
            output_path,
            "images",
            partition_cols,
        ),
        partial(
            write_table,
            images.filter(~is_valid).drop(is_valid),
            output_path,
            "broken_images",
        ),
    )
    pixel_sum = aggregate("pixels", lit(0), lambda acc, pixel: acc + pixel)
    mean_pixel = F.sum(when(is_valid, pixel_sum)) / F.sum(
        when(is_valid, size("pixels"))
    )
    return images.groupBy(*partition_cols, "class_name").agg(
        count_if(is_valid).alias("n_whole"),
        count_if(~is_valid).alias("n_broken"),
        mean_pixel.alias("mean_pixel"),
    )


def normalize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid color image to a standardized [channel][y][x] tensor."""
    images = spread(
        read_color_images(spark, data_dir).filter("whole").select(KEY, "pixels"), KEY
    )
    return make_color_reader().to_tensors(images)


def augment_images(
    spark: SparkSession, data_dir: str, *, epoch: int = 0, seed: int = 0
) -> DataFrame:
    """Shift, flip and normalize one epoch's training images, reporting the offsets and flips."""
    images = (
        read_color_images(spark, data_dir)
        .filter("whole and split = 'train'")
        .select(KEY, "pixels")
    )
    augmented = make_color_reader(seed).transform(
        spread(images, KEY).withColumn("epoch", lit(epoch))
    )
    return augmented.select(KEY, "offset_y", "offset_x", "flipped", "pixels")


def image_grids(
    spark: SparkSession, data_dir: str, *, per_sheet: int = 64
) -> DataFrame:
    """Tile all valid grayscale images into grids for visual inspection."""
    group_cols = ["dataset", "split"]
    images = read_gray_images(spark, data_dir)
    batches = assign_batches(
        images.filter("whole"), [KEY], per_sheet, group_cols, like=images
    )
    return tile_images(batches, GRAY_SHAPE, [*group_cols, "batch_no"], "row_no")


def epoch_batches(
    spark: SparkSession, data_dir: str, *, epochs: int = 30, seed: int = 0
) -> DataFrame:
    """Assign batches per epoch: 256 reshuffled images for training, 64 in key order otherwise."""
    images = (
        read_gray_images(spark, data_dir)
        .filter("whole")
        .select(KEY, "dataset", "split")
    )
    is_train = col("split") == "train"
    return assign_batches(
        for_each_epoch(materialize(images), epochs),
        [KEY],
        when(is_train, 256).otherwise(64),
        ["epoch", "dataset", "split"],
        shuffle=is_train,
        seed=seed,
    ).select("epoch", KEY, "dataset", "split", "row_no", "batch_no")


def worker_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    epochs: int = 5,
    workers: int = 4,
    batch_size: int = 768,
    seed: int = 0,
) -> DataFrame:
    """Split each epoch's training images into equal shards and batches for parallel workers."""
    images = read_color_images(spark, data_dir).filter(
        "whole and labelled and split = 'train'"
    )
    ids = materialize(images.select(KEY))
    ids_per_epoch = for_each_epoch(ids, epochs)
    assignments = assign_workers(
        ids_per_epoch, [KEY], ids.count(), workers, batch_size, seed
    )
    return assignments.select("epoch", "slot", "worker", "batch_no", KEY, "is_padding")
