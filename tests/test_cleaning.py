import pytest

from modelmill.operators import encoding, joins
from modelmill.operators.cleaning import ModeImputer, OutlierCap, Scaler
from modelmill.operators.encoding import Vocabulary
from tests.support import to_sorted_pandas, values


@pytest.fixture
def table(spark):
    """Return a factory for DataFrames whose only data column has a dot in its name."""
    return lambda cells, data_type: spark.createDataFrame(
        enumerate(cells), f"id int, `x.y` {data_type}"
    )


@pytest.mark.parametrize(
    "cells, exclude, expected",
    [
        (["unknown", "b", "b", None], False, ["b", "b", "b", None]),
        (["unknown", "unknown", "a"], False, ["unknown", "unknown", "a"]),
        (["unknown", "unknown", "a"], True, ["a", "a", "a"]),
    ],
)
def test_imputes_unknown_values_with_mode(table, cells, exclude, expected):
    df = table(cells, "string")
    imputer = ModeImputer.fit(df, ["x.y"], exclude_sentinel=exclude)
    assert values(imputer.transform(df), "x.y") == expected


@pytest.mark.parametrize(
    "cells, expected",
    [
        ([1, 2, 3, 4, 5, 100, None], [1, 2, 3, 4, 5, 8, None]),
        ([-19, -18, -17, -16, -15, 80], [-19, -18, -17, -16, -15, -11]),
    ],
)
def test_caps_outliers_at_iqr_fence_truncated_toward_zero(table, cells, expected):
    df = table(cells, "int")
    assert values(OutlierCap.fit(df, ["x.y"]).transform(df), "x.y") == expected


def test_scaler_uses_population_stddev_of_training_data(table):
    scaler = Scaler.fit(table([1.0, 2.0, 3.0, float("nan")], "double"), ["x.y"])
    scaled = values(
        scaler.transform(table([1.0, 5.0, float("inf"), None], "double")), "x.y"
    )
    assert scaled == pytest.approx([-1.224745, 3.674235, None, None])


def test_scaler_fitted_on_all_null_column_returns_null(table):
    scaler = Scaler.fit(table([None], "double"), ["x.y"])
    assert values(scaler.transform(table([1.0], "double")), "x.y") == [None]


def test_factorize_assigns_codes_in_order_of_first_appearance(table):
    encoded_df = encoding.factorize(
        table(["b", "a", None, "b"], "string"), ["x.y"], "id"
    )
    assert values(encoded_df, "x.y") == [0, 1, -1, 0]


def test_label_encode_sorts_each_column_by_its_native_type(table):
    df = table([10, 2, 10, None], "int").selectExpr("*", "string(`x.y`) as text")
    encoded_df = encoding.label_encode(df, ["x.y", "text"])
    assert values(encoded_df, "x.y") == [1, 0, 1, None]
    assert values(encoded_df, "text") == [0, 1, 0, None]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 30])
def test_large_vocabulary_encodes_skewed_column(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 1_000)
    df = spark.range(24_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id)) as title", "string(id % 2) as flag"
    )
    vocabulary = Vocabulary.by_value(df.filter("id > 1"), ["title", "flag"])
    input_pdf = to_sorted_pandas(df, "id")
    encoded_pdf = to_sorted_pandas(vocabulary.transform(df), "id")
    codes = {title: code for code, title in enumerate(sorted(set(input_pdf.title[2:])))}
    assert encoded_pdf.title.tolist() == [
        codes.get(title, -1) for title in input_pdf.title
    ]
    assert (encoded_pdf.flag == encoded_pdf.id % 2).all()
