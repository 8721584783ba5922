"""Readers for the image tables, and their pixel normalization settings."""

from pyspark.sql import DataFrame, SparkSession

from modelmill.functions.rasters import ImageShape
from modelmill.networks.latent import LatentModel
from modelmill.operators.images import Augmentation, PixelReader
from modelmill.sources.image_sets import read_image_table
from modelmill.sources.tables import read_table
from modelmill.sources.tensors import read_tensors

KEY = "image_id"
COLOR_SHAPE = ImageShape(3, 32, 32)
GRAY_SHAPE = ImageShape(1, 28, 28)

# Class names and per-channel (RGB) means and standard deviations of the color images.
COLOR_CLASSES = (
    "plane",
    "car",
    "bird",
    "cat",
    "deer",
    "dog",
    "frog",
    "horse",
    "ship",
    "truck",
)
CHANNEL_MEANS = (0.4914, 0.4822, 0.4465)
CHANNEL_STDS = (0.2023, 0.1994, 0.2010)

GRAY_CLASSES = tuple(str(digit) for digit in range(10))


def read_color_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all color images, including invalid ones."""
    return read_image_table(spark, data_dir, "color_images", COLOR_SHAPE, COLOR_CLASSES)


def read_gray_images(
    spark: SparkSession, data_dir: str, shape: ImageShape = GRAY_SHAPE
) -> DataFrame:
    """Read all grayscale images, including invalid ones."""
    return read_image_table(spark, data_dir, "gray_images", shape, GRAY_CLASSES)


def make_color_reader(seed: int | None = None) -> PixelReader:
    """Build a reader that standardizes each channel. With a `seed`, it first augments per epoch."""
    augmentation = None if seed is None else Augmentation(("epoch", KEY), seed)
    return PixelReader(COLOR_SHAPE, CHANNEL_MEANS, CHANNEL_STDS, augmentation)


def saved_autoencoder(spark: SparkSession, data_dir: str, name: str) -> LatentModel:
    """Load the autoencoder stored in `saved_tensors` under `name`, which is its model type."""
    weights = read_tensors(read_table(spark, data_dir, "saved_tensors"), name)
    return LatentModel.restore(spark, name, GRAY_SHAPE, weights)
