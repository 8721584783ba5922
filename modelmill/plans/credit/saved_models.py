"""Jobs that apply the saved boosted-tree and wide-and-deep models to credit card accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from modelmill.functions.columns import constant, finite_vector
from modelmill.models.trees import (
    Ensemble,
    evaluate_until_stop,
    learning_curve,
    top_feature_names,
    top_features,
)
from modelmill.networks.predictors import Inputs, Predictor
from modelmill.operators.cleaning import Scaler
from modelmill.operators.splitting import labelled
from modelmill.operators.terms import TermTable
from modelmill.plans.credit.tables import (
    AMOUNT_COLUMNS,
    CATEGORICAL_COLUMNS,
    FEATURES,
    KEY,
    read_accounts,
)
from modelmill.runtime import materialize, spread
from modelmill.sources.tables import read_table
from modelmill.sources.tensors import read_embeddings, read_tensors

__all__ = [
    "boosted_early_stopping",
    "gain_importance",
    "joined_row_embeddings",
    "row_embeddings",
    "saved_trees_scoring",
    "saved_wide_deep_scoring",
    "top_feature_projection",
]


def load_boosted_model(spark: SparkSession, data_dir: str) -> Ensemble:
    """Load the saved boosted-tree model from `tree_nodes`."""
    return Ensemble.from_nodes(read_table(spark, data_dir, "tree_nodes"))


def score_accounts(model: Ensemble, accounts: DataFrame) -> DataFrame:
    """Score a batch or stream, replacing features with `margin`, `probability`, `y_predicted`."""
    return model.transform(accounts).withColumn(
        "y_predicted", (col("margin") > 0).cast("int")
    )


def saved_trees_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's default risk with the saved boosted-tree model."""
    model = load_boosted_model(spark, data_dir)
    return score_accounts(
        model, read_accounts(spark, data_dir).select(KEY, *model.features)
    )


def boosted_early_stopping(
    spark: SparkSession, data_dir: str, *, patience: int = 50
) -> DataFrame:
    """Evaluate the saved model after each tree, up to where early stopping would have triggered."""
    model = load_boosted_model(spark, data_dir)
    accounts = read_accounts(spark, data_dir)
    valid_metrics = evaluate_until_stop(model, labelled(accounts, "valid"), patience)
    return learning_curve(model, labelled(accounts, "train"), valid_metrics, patience)


def gain_importance(spark: SparkSession, data_dir: str, *, k: int = 25) -> DataFrame:
    """Return the saved model's top `k` features, ranked by mean gain per split."""
    return top_features(read_table(spark, data_dir, "tree_nodes"), k)


def top_feature_projection(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Select the saved model's top `k` features from all accounts, for retraining."""
    feature_names = top_feature_names(read_table(spark, data_dir, "tree_nodes"), k)
    return read_accounts(spark, data_dir).select(
        KEY,
        "split",
        constant(feature_names, "array<string>").alias("feature_names"),
        finite_vector(feature_names).alias("features"),
        "label",
    )


def row_embeddings(
    spark: SparkSession, data_dir: str, *, model_name: str = "wide_deep"
) -> DataFrame:
    """Embed each account using the saved network's category embeddings and scaled amounts."""
    predictor = _load_predictor(spark, data_dir, model_name)
    encoded = predictor.inputs.transform(read_accounts(spark, data_dir))
    return predictor.model.embed(encoded).select(KEY, "embedding", "label")


def joined_row_embeddings(
    spark: SparkSession, data_dir: str, *, model_name: str = "wide_deep"
) -> DataFrame:
    """Compute `row_embeddings` with joins, for embedding tables too large to broadcast."""
    tensors = read_table(spark, data_dir, "saved_tensors")
    vectors = materialize(read_embeddings(tensors, model_name))
    oov_vectors = dict(
        vectors.filter("code is null").select("layer", "vector").collect()
    )
    vocab_vectors = vectors.dropna().selectExpr(
        "layer as term", "array(string(code)) category", "vector"
    )
    scaler_stats = read_tensors(
        tensors.filter("tensor_name like '%.amounts.%'"), model_name
    )
    inputs = Inputs(
        Scaler.of(
            AMOUNT_COLUMNS, scaler_stats["amounts.mean"], scaler_stats["amounts.std"]
        ),
        None,
    )

    term_table = TermTable(
        {name: [name] for name in CATEGORICAL_COLUMNS}, vocab_vectors
    )
    embedded = term_table.embed(
        inputs.transform(read_accounts(spark, data_dir)), oov_vectors
    )
    return embedded.select(
        KEY, concat("embedding", "amounts").alias("embedding"), "label"
    )


def saved_wide_deep_scoring(
    spark: SparkSession, data_dir: str, *, model_name: str = "wide_deep"
) -> DataFrame:
    """Score each account's default risk with the saved network. Fails on an invalid checkpoint."""
    accounts = spread(read_accounts(spark, data_dir).select(KEY, *FEATURES), KEY)
    scored = _load_predictor(spark, data_dir, model_name).transform(accounts)
    return scored.withColumn("y_predicted", (col("logit") > 0).cast("int"))


def _load_predictor(spark: SparkSession, data_dir: str, model_name: str) -> Predictor:
    weights = read_tensors(read_table(spark, data_dir, "saved_tensors"), model_name)
    return Predictor.from_tensors(spark, weights, CATEGORICAL_COLUMNS, AMOUNT_COLUMNS)
