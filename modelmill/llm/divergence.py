"""Term-distribution divergence between sources of the same language, and the terms that drive it.

Term frequencies are smoothed, scaled to integers and compared by triangular discrimination
(Topsoe 2000), so sums are exact regardless of aggregation order. Apart from the few reported terms,
only numbers are shuffled: a `group` id for each (lang, source), and the term ids of a `Lexicon`.
Group ids are consecutive within a language, and the lowest, `first_group`, identifies the language.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    desc,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from modelmill.functions.columns import column, div, explode_range
from modelmill.llm.terms import DIGEST_BITS, Lexicon
from modelmill.operators.joins import lookup_join
from modelmill.operators.ordering import number_rows
from modelmill.runtime import materialize

SCALE = 10**9
PSEUDO_COUNT = 2
SOURCES_PER_TILE = 64
TERMS_PER_BLOCK = 16_384
GROUP_BYTES = 96


def audit_sources(
    docs: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_docs: int = 10,
    top: int = 10,
    digest_bits: int = DIGEST_BITS,
    sources_per_tile: int = SOURCES_PER_TILE,
    terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Report pairwise divergence and overused terms for every source within each language.

    Returns the columns `lang`, `source`, `part`, `item`, `value` and `rank`.

    A language's vocabulary is the V terms that appear in at least `min_docs` of its rows. For a
    language or source with N occurrences of these terms, each term has the smoothed frequency
    p = 1 + floor(`SCALE` (count + 2) / (N + 2 V)). The divergence between two frequencies is
    floor((p - q)^2 / (p + q)). Rows with part 'pair' sum it over the vocabulary against each other
    source. Rows with part 'term' list the `top` terms that occur in a source more frequently than
    in its language overall. Ranks are by descending value, with ties broken by the item's UTF-8
    bytes.

    A null text, language or source is treated as an empty string. Sources without terms still get
    'pair' rows, duplicate rows are each counted, texts are never truncated, other columns are
    ignored, and empty input returns no rows. The last three arguments only tune execution and do
    not affect the result.
    """
    input_cols = {"lang": lang, "source": source, "text": text}
    normalized_df = docs.select(
        *(
            coalesce(column(name).cast("string"), lit("")).alias(alias)
            for alias, name in input_cols.items()
        )
    )
    groups_df = _assign_group_ids(normalized_df)
    row_bytes = octet_length("lang") + octet_length("source") + GROUP_BYTES
    groups_bytes = groups_df.agg(F.sum(row_bytes)).first()[0] or 0

    lexicon = Lexicon.of(normalized_df, digest_bits)
    texts_df = lookup_join(
        normalized_df,
        groups_df["lang", "source", "group"],
        ["lang", "source"],
        groups_bytes,
    )
    counts_df = lookup_join(
        lexicon.count(texts_df),
        groups_df["group", "first_group"],
        ["group"],
        groups_bytes,
    )
    vocab_counts_df = materialize(_filter_terms_by_min_docs(counts_df, min_docs))
    groups_df = materialize(_with_totals(groups_df, vocab_counts_df))
    freqs_df = lookup_join(
        vocab_counts_df.drop("first_group"),
        groups_df.drop("lang", "source"),
        ["group"],
        groups_bytes,
    )
    freqs_df = freqs_df.withColumn("p", _smoothed_frequency(col("n"), "total"))

    source_names_df = groups_df.select(
        col("group").alias("other"), col("source").alias("item")
    )
    pairs_df = _compute_pairwise_divergence(
        groups_df, freqs_df, sources_per_tile, terms_per_block
    )
    pairs_df = lookup_join(pairs_df, source_names_df, ["other"], groups_bytes)
    terms_df = lexicon.spell(
        _top_overused_terms(freqs_df, top, groups_bytes)
    ).withColumnRenamed("term", "item")
    report_df = _rank_items(pairs_df, "pair").union(
        _rank_items(terms_df, "term").filter(col("rank") <= top)
    )
    report_df = lookup_join(
        report_df, groups_df["group", "lang", "source"], ["group"], groups_bytes
    )
    return report_df.select("lang", "source", "part", "item", "value", "rank")


def _assign_group_ids(df: DataFrame) -> DataFrame:
    groups_df = materialize(df.select("lang", "source").distinct())
    groups_df = materialize(number_rows(groups_df, ["lang", "source"], name="group"))
    languages_df = groups_df.groupBy("lang").agg(
        F.min("group").alias("first_group"), F.count("*").alias("n_sources")
    )
    return materialize(groups_df.join(languages_df, "lang"))


def _filter_terms_by_min_docs(counts_df: DataFrame, min_docs: int) -> DataFrame:
    """Keep terms found in at least `min_docs` documents of a language.

    Each term has one row per source, with its language-wide count added as `lang_n`.
    """
    term_window = Window.partitionBy("first_group", "term_id")
    lang_totals = {
        "lang_n": F.sum("n").over(term_window),
        "n_docs": F.sum("n_docs").over(term_window),
    }
    return (
        counts_df.withColumns(lang_totals)
        .filter(col("n_docs") >= min_docs)
        .drop("n_docs")
    )


def _with_totals(groups_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add vocabulary size `n_terms` and token counts per group (`total`) and language (`lang_total`)."""
    group_totals_df = counts_df.groupBy("group").agg(F.sum("n").alias("total"))
    lang_totals_df = counts_df.groupBy("first_group").agg(
        F.sum("n").alias("lang_total"), count_distinct("term_id").alias("n_terms")
    )
    return (
        groups_df.join(group_totals_df, "group", "left")
        .join(lang_totals_df, "first_group", "left")
        .fillna(0)
    )


def _smoothed_frequency(count: Column, total_col: str) -> Column:
    scaled = (count + PSEUDO_COUNT).cast("decimal(20,0)") * SCALE
    return 1 + div(
        scaled, greatest(col(total_col) + PSEUDO_COUNT * col("n_terms"), lit(1))
    )


def _top_overused_terms(
    freqs_df: DataFrame, top_k: int, groups_bytes: int
) -> DataFrame:
    """Return each group's `top_k` overused terms by divergence, including ties at the cutoff."""
    p, q = col("p"), col("q")
    overused_df = freqs_df.withColumn(
        "q", _smoothed_frequency(col("lang_n"), "lang_total")
    ).filter(p > q)
    overused_df = overused_df.select(
        "group", "term_id", div((p - q) * (p - q), p + q).alias("value")
    )
    row_number = F.row_number().over(Window.partitionBy("group").orderBy(desc("value")))
    top_k_df = overused_df.withColumn("place", row_number).filter(col("place") <= top_k)
    cutoffs_df = materialize(
        top_k_df.groupBy("group").agg(F.min("value").alias("cutoff"))
    )
    return lookup_join(overused_df, cutoffs_df, ["group"], groups_bytes).filter(
        "value >= cutoff"
    )


def _compute_pairwise_divergence(
    groups_df: DataFrame, freqs_df: DataFrame, tile_size: int, block_size: int
) -> DataFrame:
    """Compute the divergence `value` between each `group` and every `other` group of its language.

    Each language's frequency matrix is partitioned into tiles of sources and blocks of terms. A task
    compares two tiles on one block, which bounds its memory and avoids a row per pair and term.
    """
    cogroup_keys = ["first_group", "block", "low_tile", "high_tile"]

    def group_by_tile_pair(df, block, *columns):
        tile = div(col("group") - col("first_group"), tile_size)
        partner_tile = col("partner")
        df = df.withColumn("partner", explode_range(ceil(col("n_sources") / tile_size)))
        tile_pair = {
            "low_tile": least(tile, partner_tile),
            "high_tile": greatest(tile, partner_tile),
        }
        df = df.withColumn("block", block).withColumns({"tile": tile, **tile_pair})
        return df.select(
            *(col(name).alias(name) for name in (*cogroup_keys, *columns))
        ).groupBy(*cogroup_keys)

    num_blocks = greatest(ceil(col("n_terms") / block_size), lit(1))
    groups_df = groups_df.withColumn("unused_p", _smoothed_frequency(lit(0), "total"))
    member_cols = "group", "tile", "partner", "unused_p", "n_terms"
    members = group_by_tile_pair(groups_df, explode_range(num_blocks), *member_cols)
    entries = group_by_tile_pair(
        freqs_df, pmod(xxhash64("term_id"), num_blocks), "group", "term_id", "p"
    )
    partial_sums_df = members.cogroup(entries).applyInArrow(
        _compute_block_divergence, "group long, other long, value long"
    )
    return partial_sums_df.groupBy("group", "other").agg(F.sum("value").alias("value"))


def _compute_block_divergence(members: pa.Table, entries: pa.Table) -> pa.Table:
    """Compute one term block's partial sums of the pairwise divergences.

    Block 0 contributes a baseline that assumes zero counts for every term in both sources. Each
    block then adds the correction for its own terms.
    """
    members = members.sort_by("group")
    group_ids, tiles, partner_tiles, baseline_freqs = (
        members[name].to_numpy() for name in ("group", "tile", "partner", "unused_p")
    )
    term_ids, term_indices = np.unique(
        entries["term_id"].to_numpy(), return_inverse=True
    )
    freqs = np.repeat(baseline_freqs[:, None], len(term_ids), axis=1)
    freqs[group_ids.searchsorted(entries["group"].to_numpy()), term_indices] = entries[
        "p"
    ].to_numpy()
    baseline_weight = members["n_terms"][0].as_py() * (
        members["block"][0].as_py() == 0
    ) - len(term_ids)

    left, right = np.nonzero(
        (partner_tiles[:, None] == tiles) & (group_ids[:, None] < group_ids)
    )
    values = baseline_weight * _triangular_discrimination(
        baseline_freqs[left], baseline_freqs[right]
    )
    for row in np.unique(left):
        values[left == row] += _triangular_discrimination(
            freqs[row], freqs[right[left == row]]
        ).sum(axis=1)
    left, right = np.concatenate([left, right]), np.concatenate([right, left])
    return pa.table(
        {
            "group": group_ids[left],
            "other": group_ids[right],
            "value": np.tile(values, 2),
        }
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _rank_items(items_df: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(desc("value"), "item")
    )
    return items_df.select(
        "group", lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
