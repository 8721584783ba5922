"""Size-bounded, class-balanced sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length

from modelmill.functions.columns import column
from modelmill.functions.randomness import uniform
from modelmill.runtime import collect_bounded

MAX_CLASSES = 1000


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated texts in random order, their labels, and the source row count per label."""

    texts: pa.Array
    labels: np.ndarray
    class_sizes: dict


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str,
    text: str,
    label: str,
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> LabelledSample:
    """Collect a roughly class-balanced sample of at most `max_rows` texts and `max_bytes` in total.

    Sampling depends only on the ids and the seed. Ids are sampled first, so only the selected texts
    are shuffled. Rows with a null id, label or text are skipped, as are texts larger than a quarter
    of `max_bytes`. Duplicate ids are deduplicated, keeping the greatest label.
    """
    labels = labels.select(
        column(key).alias("id"), column(label).alias("label")
    ).dropna()
    texts = docs.select(
        column(key).alias("id"), column(text).cast("binary").alias("text")
    )
    counts_df = labels.groupBy("label").count()
    counts = collect_bounded(counts_df, MAX_CLASSES, "the list of classes")
    class_sizes = dict(zip(counts["label"].to_pylist(), counts["count"].to_pylist()))

    # A row's expected rank in a random ordering of its class. Sorting by it interleaves classes.
    expected_rank = uniform("labelled sample", seed, "id") * col("count")
    sampled_ids = (
        labels.join(
            broadcast(docs.sparkSession.createDataFrame(counts, counts_df.schema)),
            "label",
        )
        .select("id", "label", expected_rank.alias("turn"))
        .filter(col("turn") <= max_rows)
        .distinct()
        .orderBy("turn", "id", "label")
        .limit(max_rows)
    )
    ids_within_budget = (
        texts.join(broadcast(sampled_ids), "id")
        .groupBy("id")
        .agg(
            *(F.max(c).alias(c) for c in ("label", "turn")),
            F.max(length("text")).alias("size"),
        )
        .filter(col("size") <= max_bytes // 4)
        .withColumn("used", F.sum("size").over(Window.orderBy("turn", "id")))
        .filter(col("used") <= max_bytes)
    )
    sample = (
        texts.join(broadcast(ids_within_budget), "id")
        .groupBy("id", "label", "turn")
        .agg(F.max("text").alias("text"))
        .toArrow()
        .sort_by([("turn", "ascending"), ("id", "ascending")])
    )
    return LabelledSample(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), class_sizes
    )
