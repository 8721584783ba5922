"""Document-level quality rules, and host-level verdicts based on each host's failure rate.

A host's failure rate is shrunk towards the corpus mean by a beta prior fitted to all hosts. A few
bad pages therefore get a small host rejected only if failure rates vary widely between hosts.
Only built-in Spark functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from modelmill.functions.columns import column
from modelmill.llm.corpus import WORD_PATTERN
from modelmill.operators.joins import lookup_join
from modelmill.runtime import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
URL_HOST_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
)
# Bounds on the prior's strength, expressed as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 1.0, 1000.0
VERDICT_BYTES = 64


@dataclass(frozen=True)
class WarningRules:
    """Soft rules that good pages occasionally violate, so they only count against the host."""

    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    min_word_length: int = 2
    max_word_length: int = 20

    def broken(self) -> dict[str, Column]:
        """Map each rule name to its violation condition on the `compute_text_metrics` columns.

        The word length bounds apply to a text's mean word length.
        """
        n_words = col("n_words")
        word_chars = col("word_chars")
        n_lines = col("n_lines")
        word_length_ok = word_chars.between(
            self.min_word_length * n_words, self.max_word_length * n_words
        )
        return {
            "symbols": 100 * col("n_symbols") > self.max_symbol_percent * n_words,
            "dup_lines": 100 * col("n_dup_lines") > self.max_dup_line_percent * n_lines,
            "word_length": ~word_length_ok,
        }


@dataclass(frozen=True)
class BetaPrior:
    """Prior on a host's failure rate, with pseudo-counts of `alpha` failures and `beta` passes."""

    alpha: float
    beta: float

    @classmethod
    def fit(cls, hosts_df: DataFrame) -> "BetaPrior":
        """Match the mean and overdispersion of `host_failed` out of `host_docs` (Kleinman 1973).

        Falls back to the strongest prior if the data shows no evidence that hosts differ.
        """
        n_docs = col("host_docs").cast("double")
        n_failed = col("host_failed").cast("double")
        n_hosts, total_docs, total_failed, sum_sq_docs, weighted_sum_sq = hosts_df.agg(
            count("*"),
            F.sum(n_docs),
            F.sum(n_failed),
            F.sum(n_docs**2),
            F.sum(n_failed**2 / n_docs),
        ).first()
        mean = total_failed / total_docs if n_hosts else 0.0
        strength = STRONGEST_PRIOR
        if 1 < n_hosts < total_docs and 0 < mean < 1:
            excess_dispersion = (weighted_sum_sq - total_failed * mean) / (
                mean * (1 - mean)
            ) - (n_hosts - 1)
            if excess_dispersion > 0:
                correlation = excess_dispersion / (
                    total_docs - sum_sq_docs / total_docs - (n_hosts - 1)
                )
                strength = min(max(1 / correlation - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)
        return cls(mean * strength, (1 - mean) * strength)

    def shrink(self, n_failed: Column, n_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failed + self.alpha) / (n_docs + self.alpha + self.beta)


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL or hostname, without `www.`, or null if there is none."""
    host = regexp_extract(lower(trim(url.cast("string"))), URL_HOST_PATTERN, 1)
    return nullif(rtrim(host, lit(".")), lit(""))


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the metrics used by the quality rules. Null is treated as empty text.

    `n_lines` counts lines containing a word, `n_dup_lines` counts those that duplicate an earlier
    line, and `n_repeat_words` counts words covered by a trigram that occurs more than once.
    """
    text = coalesce(text.cast("string"), lit(""))
    words_expr = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines_expr = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words, lines):
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(size(words) > 3, _repeated_words(words)).otherwise(
                0
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return _evaluate_once(
        words_expr,
        lambda words: _evaluate_once(
            lines_expr, lambda lines: build_metrics(words, lines)
        ),
    )


def compute_host_verdicts(evaluated_df: DataFrame, max_host_rate: float) -> DataFrame:
    """Return each host's document count, count violating any rule, shrunk rate and rejection flag."""
    has_violation = col("base_failed") | (size("warnings") > 0)
    hosts_df = materialize(
        evaluated_df.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("host_docs"), count_if(has_violation).alias("host_failed")
        )
    )
    failure_rate = BetaPrior.fit(hosts_df).shrink(col("host_failed"), col("host_docs"))
    return hosts_df.withColumns(
        {"host_rate": failure_rate, "host_rejected": failure_rate > max_host_rate}
    )


def evaluate_document_quality(
    docs_df: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    origin: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_host_rate: float = 0.5,
    warnings: WarningRules = WarningRules(),
) -> DataFrame:
    """Return one row per input row with its key, text metrics, host verdict and `kept` flag.

    A document fails if it is too short or too repetitive, which includes null and empty texts. It
    is also rejected if its host's shrunk rate of documents that fail or have `warnings` exceeds
    `max_host_rate`. Values equal to a threshold pass. Documents without a host skip the host check.
    Duplicate rows count separately, null keys are passed through, and other columns are ignored.
    Empty input returns no rows. Texts are never truncated or shuffled.
    """
    metrics_df = docs_df.select(
        column(key).alias("id"),
        inline(array(compute_text_metrics(column(text)))),
        extract_host(column(origin)).alias("host"),
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    violated_rules = array(
        *(when(is_violated, rule) for rule, is_violated in warnings.broken().items())
    )
    check_cols = {"base_failed": base_failed, "warnings": array_compact(violated_rules)}
    evaluated_df = materialize(metrics_df.withColumns(check_cols))
    hosts_df = compute_host_verdicts(evaluated_df, max_host_rate)
    size_bytes = (
        hosts_df.agg(F.sum(octet_length("host") + VERDICT_BYTES)).first()[0] or 0
    )
    is_kept = ~col("base_failed") & ~col("host_rejected").eqNullSafe(True)
    return lookup_join(evaluated_df, hosts_df, ["host"], size_bytes).select(
        col("id").alias(key),
        *evaluated_df.drop("id", "host").columns,
        is_kept.alias("kept"),
        *hosts_df.columns,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often a lambda references it."""
    return transform(array(value), func)[0]


def _repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Sorting makes equal trigrams adjacent, so the cost is O(n log n) rather than O(n^2).
    """
    trigrams = transform(
        sequence(lit(0), size(words) - 3),
        lambda pos: struct(
            concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("run"),
            pos.alias("at"),
        ),
    )

    def count_covered_words(sorted_trigrams):
        def is_duplicate(trigram, i):
            prev_text = get(sorted_trigrams, i - 1)["run"]
            next_text = get(sorted_trigrams, i + 1)["run"]
            return trigram["run"].eqNullSafe(prev_text) | trigram["run"].eqNullSafe(
                next_text
            )

        starts = F.filter(sorted_trigrams, is_duplicate)["at"]
        positions = flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
        return size(array_distinct(positions))

    return _evaluate_once(sort_array(trigrams), count_covered_words)
