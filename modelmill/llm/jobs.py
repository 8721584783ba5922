"""Batch jobs that run each corpus operator over full tables.

The input tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`embeddings` (vec_id, embedding) and `pages` (page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from modelmill.llm.alignment import Aligner, count_links, score_links
from modelmill.llm.bpe import BytePairCodec
from modelmill.llm.divergence import audit_sources
from modelmill.llm.language import LanguageModel
from modelmill.llm.neighbours import search_all
from modelmill.llm.packing import pack_documents
from modelmill.llm.quality import evaluate_document_quality
from modelmill.llm.sharding import ShardTable, write_shards
from modelmill.llm.simhash import near_duplicate_groups
from modelmill.llm.substrings import remove_duplicate_substrings
from modelmill.llm.suffixes import remove_duplicate_byte_spans
from modelmill.llm.toxicity import ToxicityModel
from modelmill.llm.warc import (
    plan_revisits,
    read_archives,
    resolve_revisits,
    write_archives,
)
from modelmill.runtime import resolve_output_dir, spread
from modelmill.sources.tables import read_table, write_table

__all__ = [
    "toxicity_scores",
    "embedding_neighbours",
    "language_predictions",
    "document_shards",
    "host_quality",
    "packed_sequences",
    "archived_pages",
    "simhash_components",
    "token_round_trip",
    "repeat_removal",
    "seen_byte_removal",
    "source_divergence",
    "tokenizer_alignment",
]

PACKING_TOKENIZER = "byte_bpe_50k.json"
MERGE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
# A document is in the holdout set if crc32(doc_id) % modulus == remainder.
TOXICITY_HOLDOUT = {"modulus": 4, "remainder": 2}
LANGUAGE_HOLDOUT = {"modulus": 5, "remainder": 0}


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out(modulus: int, remainder: int) -> Column:
    """Return a boolean column flagging documents held out of training for evaluation."""
    return crc32(col("doc_id").cast("string")) % modulus == remainder


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labels outside the holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(
        ~held_out(**TOXICITY_HOLDOUT)
    )
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), train_labels_df)


def fit_languages(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Fit the language identification model on the documents outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    return LanguageModel.fit(docs.filter(~held_out(**LANGUAGE_HOLDOUT)))


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for toxicity, with a quarter of the labels held out."""
    scored_df = fit_toxicity(spark, data_dir).transform(
        _read_texts(spark, data_dir), threshold=threshold
    )
    is_held_out = held_out(**TOXICITY_HOLDOUT).alias("held_out")
    return scored_df.select("doc_id", is_held_out, "score", "predicted")


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours by cosine similarity for every `query_every`-th embedding."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return search_all(
        embeddings_df, embeddings_df.filter(col("vec_id") % query_every == 0), k
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a fifth of the labels held out."""
    predictions_df = fit_languages(spark, data_dir).transform(
        _read_texts(spark, data_dir)
    )
    is_held_out = held_out(**LANGUAGE_HOLDOUT).alias("held_out")
    return predictions_df.select(
        "doc_id", is_held_out, "lang_pred", "score", "rejected"
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 64
) -> DataFrame:
    """Assign every document to a shard, and write the shards if `output_dir` is given."""
    shard_table = ShardTable.fill(f"shard-{i:05d}" for i in range(shards))
    sharded_df = shard_table.place(read_table(spark, data_dir, "documents"), "doc_id")
    return (
        write_shards(sharded_df, f"{output_dir}/shards") if output_dir else sharded_df
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document using the quality rules and the reputation of its source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return evaluate_document_quality(docs)


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, heuristically minimizing their number."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(
        _read_texts(spark, data_dir), tokenizer_path, with_ids=with_ids
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as deduplicated WARC archives, and list the records read back from them."""
    archive_dir = f"{resolve_output_dir(spark, 'archived_pages', output_dir)}/archives"
    write_archives(plan_revisits(read_table(spark, data_dir, "pages")), archive_dir)
    records_df = resolve_revisits(read_archives(spark, archive_dir, payloads=False))
    summary_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return records_df.select(*summary_cols)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components of SimHashes within Hamming distance 4."""
    groups_df = near_duplicate_groups(
        _read_texts(spark, data_dir), shingle=4, max_bits=4
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and hash both results."""
    codec = BytePairCodec.load(resolve_tokenizer_path(MERGE_RANKS, tokenizer_dir))
    return codec.round_trip(_read_texts(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeat_removal(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    """Remove passages of `window` words that occurred earlier, and hash the remaining words."""
    deduped_df = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")["doc_id", "text"], window=window
    )
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def seen_byte_removal(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Remove spans of `window` bytes found in an earlier document, and hash the remaining bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_byte_spans(docs, window=window).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare term distributions across each language's sources, and list their overused terms."""
    return audit_sources(spread(read_table(spark, data_dir, "documents"), "doc_id"))


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Align two tokenizations of every document, and score the links by their corpus counts.

    Writes two tables: `links` (per document) and `link_counts` (the mapping between vocabularies).
    """
    resolved_dir = resolve_output_dir(spark, "tokenizer_alignment", output_dir)
    tokenizer_paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (PACKING_TOKENIZER, PIECE_MODEL)
    )
    links_df = write_table(
        Aligner.load(*tokenizer_paths).summarize(_read_texts(spark, data_dir)),
        resolved_dir,
        "links",
    )
    scored_df = score_links(
        links_df, write_table(count_links(links_df), resolved_dir, "link_counts")
    )
    count_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return scored_df.select("doc_id", *count_cols, "groups_sha256")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
