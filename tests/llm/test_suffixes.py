import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelmill.llm.jobs import seen_byte_removal
from modelmill.llm.radix import sort_suffixes
from modelmill.llm.suffixes import remove_duplicate_byte_spans
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text, read_table_as_dict


def reference_dedup(texts: dict, window: int) -> dict:
    """Remove windows seen in earlier documents; return retained bytes and removed spans by ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[offset : offset + window] for offset in range(len(data) - window + 1)
        ]
        removed_mask = bytearray(len(data))
        for offset, window_bytes in enumerate(windows):
            if window_bytes in seen:
                removed_mask[offset : offset + window] = b"\x01" * window
        seen.update(windows)
        spans, start = [], 0
        for is_removed, run in groupby(removed_mask):
            length = len(list(run))
            spans += [(start, length)] * is_removed
            start += length
        results[doc_id] = (
            bytes(
                byte for byte, is_removed in zip(data, removed_mask) if not is_removed
            ),
            spans,
        )
    return results


def assert_matches_reference(result_df, texts: dict, window: int):
    rows = result_df.collect()
    actual = {
        row.doc_id: (bytes(row.kept), list(map(tuple, row.removed))) for row in rows
    }
    assert len(rows) == len(texts) and actual == reference_dedup(texts, window)
    for row in rows:
        assert row.n_bytes == len((texts[row.doc_id] or "").encode())
        assert row.n_removed == row.n_bytes - len(row.kept)


@given(
    st.lists(st.sampled_from([0, 97, 255]), max_size=300).map(bytes), st.integers(1, 30)
)
def test_suffixes_are_sorted_by_prefix(data, depth):
    data += data
    starts = np.arange(max(len(data) - depth + 1, 0))[::-1]
    order, is_group_start = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    windows = [data[start : start + depth] for start in starts[order]]
    assert sorted(order) == list(range(len(starts))) and windows == sorted(windows)
    assert is_group_start.tolist() == [
        a != b for a, b in zip([None, *windows], windows)
    ]


def test_job_matches_brute_force(spark, tiny):
    expected = reference_dedup(
        read_table_as_dict(tiny, "documents", "doc_id", "text"), 50
    )
    rows = seen_byte_removal(spark, tiny).collect()
    assert len(rows) == len(expected) and any(row.n_removed for row in rows)
    for doc_id, n_bytes, n_removed, n_spans, digest in rows:
        retained, spans = expected[doc_id]
        assert (n_bytes - n_removed, n_spans) == (len(retained), len(spans))
        assert digest == hashlib.sha256(retained).hexdigest()


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    line = random_text("line", 30)[:50]
    other_line = random_text("other", 30)[:50]
    texts = {
        -5: f"{line}|{line}",
        2: f"<{line[:49]}>",
        3: other_line[:25],
        4: other_line[25:],
        2**40: f"({line})é{line}{line}[{other_line}]",
    }
    rows = {
        row.doc_id: row
        for row in remove_duplicate_byte_spans(documents(spark, texts)).collect()
    }
    assert [rows[doc_id].n_removed for doc_id in texts] == [0, 0, 0, 0, 150]
    assert list(map(tuple, rows[2**40].removed)) == [(1, 50), (54, 100)]
    assert rows[2**40].kept.decode() == f"()é[{other_line}]"


@pytest.mark.parametrize(
    "window, layout",
    [
        (1, {}),
        (9, {"crowd": 3}),
        (50, {"shard_bytes": 1500, "max_fan_out": 4, "crowd": 10}),
        (120, {}),
    ],
)
def test_matches_reference_across_window_sizes_and_sharding_options(
    spark, window, layout
):
    rng = random.Random(window)
    parts = [
        *(random_text(seed, rng.randint(1, 30)) for seed in range(25)),
        "é" * 90,
        "ab" * 80,
    ]
    texts = {
        doc_id: "".join(rng.choices(parts, k=rng.randint(0, 5)))
        for doc_id in range(-20, 50)
    }
    assert_matches_reference(
        remove_duplicate_byte_spans(documents(spark, texts), window=window, **layout),
        texts,
        window,
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result_df = remove_duplicate_byte_spans(odd_docs)
    assert_matches_reference(result_df, dict(enumerate(EDGE_CASE_TEXTS)), 50)
    passthrough_columns = odd_docs.drop("text", "kept").columns
    assert result_df.columns == [
        *passthrough_columns,
        "kept",
        "n_bytes",
        "n_removed",
        "removed",
    ]
    assert remove_duplicate_byte_spans(no_docs).count() == 0


def test_multi_megabyte_texts_are_searched_without_truncation(spark):
    long_text = random_text("long", 500_000)
    filler = "x" * 2_000_000
    texts = [long_text + filler[:50], f"new: {long_text[-60:]}!", filler]
    rows = (
        remove_duplicate_byte_spans(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.n_removed for row in rows] == [0, 60, len(filler)]
