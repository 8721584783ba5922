"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. All but the last preserve the `documents` schema.
Both classifiers are trained on the corpus in the data directory and applied to the input rows.
The language stage drops texts that are null or contain no letters. The near-deduplication stage
drops rows with a null id and keeps one row per id.

Each stage returns a lazy DataFrame that needs small Arrow batches, so it lowers the session's
`ARROW_BATCH_SETTING`. `run` restores it; callers of individual stages must do so after writing.
"""

import json
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from modelmill.llm.jobs import (
    PACKING_TOKENIZER,
    fit_languages,
    fit_toxicity,
    resolve_tokenizer_path,
)
from modelmill.llm.packing import pack_documents
from modelmill.llm.simhash import drop_near_duplicates
from modelmill.llm.substrings import remove_duplicate_substrings
from modelmill.runtime import resolve_output_dir, spread
from modelmill.sources.files import Folder
from modelmill.sources.tables import read_table, write_table

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20
PROGRESS_FILE = "_progress.json"


def _with_arrow_batch_limit(
    stage: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Wrap a stage to cap the session's Arrow batches at a few megabytes. The cap stays in effect.

    By default a batch can reach 64 MB, with several copies on both the JVM and Python sides of
    each task, all of them outside the executor heap.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_arrow_batch_limit
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents flagged by the toxicity model, leaving the rest unchanged.

    Rows are scored independently, without truncation. Null and empty texts are kept, and scores at
    the threshold are dropped. Other columns pass through, and empty input yields empty output.
    """
    return fit_toxicity(spark, sf_dir).keep_harmless(spread(docs, "doc_id"))


@_with_arrow_batch_limit
def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only documents identified as one of the corpus languages, leaving them unchanged.

    Rows are classified independently, without truncation. Texts that are null or contain no
    letters are dropped. Other columns pass through, and empty input yields empty output.
    """
    return fit_languages(spark, sf_dir).keep_accepted(spread(docs, "doc_id"))


@_with_arrow_batch_limit
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each cluster unchanged.

    Texts are compared without truncation, and texts with no words are duplicates of each other.
    Other columns pass through, and empty input yields empty output.
    """
    return drop_near_duplicates(docs, shingle=4, max_bits=4)


@_with_arrow_batch_limit
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of 20-word spans, and drop documents that have no words left.

    `n_chars` is recomputed for modified texts. All other documents, including empty ones, are
    unchanged. Texts are searched without truncation, other columns pass through, and empty input
    yields empty output.
    """
    nested_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("row")
    )
    deduped_df = remove_duplicate_substrings(nested_df, window=20).filter(
        "n_removed = 0 or n_removed < n_words"
    )
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        length = when(col("n_removed") > 0, F.length("text")).otherwise(
            columns["n_chars"]
        )
        columns["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return deduped_df.select(*(expr.alias(name) for name, expr in columns.items()))


@_with_arrow_batch_limit
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each chunk's token ids and position in a packed sequence.

    Null texts are treated as empty, and texts over 2,048 tokens are split into chunks. Rows are
    deduplicated by id, other columns are ignored, and empty input yields no chunks.
    """
    return pack_documents(
        spread(docs, "doc_id"), resolve_tokenizer_path(PACKING_TOKENIZER), capacity=2048
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output as a Parquet table.

    An interrupted run with the same data and output directories resumes after its last completed
    stage. Rerunning a finished pipeline starts from scratch and overwrites its tables.
    """
    output_path = resolve_output_dir(spark, "corpus_pipeline", output_dir)
    progress_dir = Folder.at(spark, output_path)
    original_batch_bytes = spark.conf.get(ARROW_BATCH_SETTING)
    completed_stages = json.loads(progress_dir.read(PROGRESS_FILE) or "{}").get(
        str(sf_dir), 0
    )
    docs = read_table(spark, sf_dir, "documents")
    try:
        for stage_index, (name, stage) in enumerate(STAGES):
            if stage_index >= completed_stages:
                progress_dir.write(
                    PROGRESS_FILE, json.dumps({str(sf_dir): stage_index}).encode()
                )
                write_table(stage(spark, docs, sf_dir), output_path, name)
            docs = read_table(spark, output_path, name)
    finally:
        spark.conf.set(ARROW_BATCH_SETTING, original_batch_bytes)
    progress_dir.write(PROGRESS_FILE, b"{}")
    return docs
