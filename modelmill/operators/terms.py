"""Distributed vocabularies of any size for categorical columns and feature crosses."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    octet_length,
    posexplode,
    size,
    when,
    zip_with,
)
from pyspark.sql.types import DoubleType, FloatType

from modelmill.functions.columns import column, constant, finite_or_null
from modelmill.operators.joins import lookup_join
from modelmill.operators.ordering import number_rows
from modelmill.runtime import materialize

ENTRY_OVERHEAD_BYTES = 96


@dataclass(frozen=True)
class TermTable:
    """A vocabulary with one row per `term` (named column group) and `category` (value combination).

    An input row has no category for a term if any of the term's values is null or non-finite.
    """

    terms: Mapping[str, Sequence[str]]
    table: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, terms: Mapping[str, Sequence[str]]
    ) -> "TermTable":
        """Build the vocabulary of observed categories, each with `n_rows` and a 1-based `wide_id`.

        IDs are ordered by term, then by the smallest `key` at which the category occurs.
        """
        exploded_terms = posexplode(
            array(*(category(df, names) for names in terms.values()))
        )
        melted = df.select(
            column(key).alias("id"), exploded_terms.alias("term_no", "category")
        )
        categories = melted.dropna(subset="category").groupBy("term_no", "category")
        categories = materialize(
            categories.agg(F.min("id").alias("first"), count("*").alias("n_rows"))
        )
        vocabulary = number_rows(categories, ["term_no", "first"]).select(
            (col("row_no") + 1).alias("wide_id"),
            constant(list(terms), "array<string>")[col("term_no")].alias("term"),
            "category",
            "n_rows",
        )
        return cls(terms, materialize(vocabulary))

    def fetch(
        self, df: DataFrame, field: str, output_col: str, field_bytes: int = 8
    ) -> DataFrame:
        """Look up `field` for each term and add the results as an array, with null if unmatched.

        Each term uses a broadcast or shuffle join depending on the measured size of its entries.
        Skewed categories are spread across multiple tasks.
        """
        joined, lookup_cols = df, []
        for term, names in self.terms.items():
            join_key = category(df, names).alias("_category")
            lookup_col = f"_found_{len(lookup_cols)}"
            entries = self.table.filter(col("term") == term).select("category", field)
            n_entries, key_bytes = self._sizes.get(term, (0, 0))
            joined = lookup_join(
                joined.withColumn("_category", join_key),
                entries.toDF("_category", lookup_col),
                ["_category"],
                key_bytes + n_entries * (ENTRY_OVERHEAD_BYTES + field_bytes),
                like=df.select(join_key),
            )
            lookup_cols.append(lookup_col)
        return joined.withColumn(output_col, array(*lookup_cols)).drop(
            "_category", *lookup_cols
        )

    def embed(
        self, df: DataFrame, default_vectors: Mapping[str, Sequence[float]]
    ) -> DataFrame:
        """Add an `embedding` column that concatenates the `vector` looked up for each term.

        `default_vectors` maps each term to the vector used for missing or unseen categories.
        """
        with_vectors = self.fetch(
            df, "vector", "embedding", 8 * max(map(len, default_vectors.values()))
        )
        defaults = constant(
            [list(default_vectors[term]) for term in self.terms], "array<array<double>>"
        )
        vectors = zip_with(
            "embedding", defaults, lambda vector, default: coalesce(vector, default)
        )
        return with_vectors.withColumn("embedding", flatten(vectors))

    @cached_property
    def _sizes(self) -> dict[str, tuple[int, int]]:
        category_bytes = octet_length(concat_ws("", "category")) + 16 * size("category")
        term_stats = self.table.groupBy("term").agg(count("*"), F.sum(category_bytes))
        return {
            term: (n_entries, key_bytes)
            for term, n_entries, key_bytes in term_stats.collect()
        }


def category(df: DataFrame, names: Sequence[str]) -> Column:
    """Return the columns' values as an array of lossless strings, or null if any is missing."""

    def normalize(name):
        is_float = isinstance(df.schema[name].dataType, (FloatType, DoubleType))
        # Adding zero normalizes -0.0 to 0.0.
        return (
            finite_or_null(column(name).cast("double") + 0.0)
            if is_float
            else column(name)
        )

    values = [normalize(name) for name in names]
    all_not_null = reduce(and_, (value.isNotNull() for value in values))
    return when(all_not_null, array(*(value.cast("string") for value in values)))
