"""Columns, reader and preprocessing pipeline for `bank_contacts`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelmill.functions.columns import vector
from modelmill.operators.cleaning import ModeImputer, OutlierCap
from modelmill.operators.encoding import Vocabulary
from modelmill.operators.profiling import value_counts
from modelmill.runtime import run_concurrently, materialize
from modelmill.sources.tables import read_table

KEY = "contact_id"
LABEL = "y"
CLASSES = ("no", "yes")
DATA_COLUMNS = (
    "age",
    "job",
    "marital",
    "education",
    "in_default",
    "housing",
    "loan",
    "contact",
    "contact_month",
    "day_of_week",
    "duration",
    "campaign",
    "pdays",
    "previous",
    "poutcome",
    LABEL,
)
SKEWED_COLUMNS = ("age", "duration", "campaign")
NEAR_CONSTANT_COLUMNS = ("pdays", "previous")
NUMBER_COLUMNS = SKEWED_COLUMNS + NEAR_CONSTANT_COLUMNS
TEXT_COLUMNS = tuple(name for name in DATA_COLUMNS if name not in NUMBER_COLUMNS)
MODEL_FEATURES = tuple(
    name for name in DATA_COLUMNS if name not in (*NEAR_CONSTANT_COLUMNS, LABEL)
)


def read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `bank_contacts`, which has one row per marketing call."""
    return read_table(spark, data_dir, "bank_contacts")


def filter_valid_contacts(contacts: DataFrame) -> DataFrame:
    """Keep contacts with a yes/no label and no nulls in the model features."""
    return contacts.filter(col(LABEL).isin(*CLASSES)).dropna(subset=MODEL_FEATURES)


@dataclass(frozen=True)
class Cleaning:
    """Preprocessing pipeline fitted on the contacts and applied to both contacts and prospects."""

    imputer: ModeImputer
    vocabulary: Vocabulary
    cap: OutlierCap

    @classmethod
    def fit(cls, contacts: DataFrame) -> "Cleaning":
        """Fit the mode imputer, vocabulary and outlier fences."""

        def fit_text_stages():
            counts = materialize(value_counts(contacts, TEXT_COLUMNS))
            imputer = ModeImputer.from_counts(counts)
            return imputer, Vocabulary.of_values(
                imputer.surviving(counts), TEXT_COLUMNS
            )

        text_stages, outlier_cap = run_concurrently(
            contacts.sparkSession,
            fit_text_stages,
            lambda: OutlierCap.fit(contacts, SKEWED_COLUMNS),
        )
        return cls(*text_stages, outlier_cap)

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute, cap and encode. Nulls are preserved, and unseen categories are encoded as -1."""
        cleaned = self.cap.transform(
            self.imputer.transform(df.drop(*NEAR_CONSTANT_COLUMNS))
        )
        return self.vocabulary.transform(cleaned)

    def examples(self, contacts: DataFrame) -> DataFrame:
        """Build `features` and a 0/1 `label` for contacts that pass `filter_valid_contacts`."""
        label = (col(LABEL) == CLASSES[1]).cast("int")
        labelled = (
            filter_valid_contacts(contacts).withColumn("label", label).drop(LABEL)
        )
        features = vector(MODEL_FEATURES).alias("features")
        return materialize(self.transform(labelled).select(KEY, features, "label"))
