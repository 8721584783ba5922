import hashlib
import random

import numpy as np
import pytest

from modelmill.llm import substrings
from modelmill.llm.jobs import repeat_removal
from modelmill.llm.substrings import find_longest_repeats, remove_duplicate_substrings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_as_dict,
    words,
)


def reference_dedup(texts: dict, window: int) -> dict:
    """Return the retained words and the positions of removed words for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        tokens, removed = words(texts[doc_id]), set()
        for start in range(len(tokens) - window + 1):
            ngram = tuple(tokens[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id] = [
            word for i, word in enumerate(tokens) if i not in removed
        ], sorted(removed)
    return results


def assert_matches_reference(rows, texts: dict, window: int):
    expected = reference_dedup(texts, window)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        retained, removed = expected[row.doc_id]
        assert words(row.text) == retained
        assert [
            start + offset for start, length in row.removed for offset in range(length)
        ] == removed
        assert (row.n_words, row.n_removed) == (
            len(retained) + len(removed),
            len(removed),
        )
        assert removed or row.text == texts[row.doc_id]


def test_job_matches_brute_force_with_single_file_scan(spark, small):
    texts = read_table_as_dict(small, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(retained) + len(removed),
            len(removed),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, (retained, removed) in reference_dedup(texts, 20).items()
    ]
    result_df = repeat_removal(spark, small)
    assert sorted(map(tuple, result_df.collect())) == expected
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


@pytest.mark.parametrize(("window", "max_fan_out"), [(1, 100), (7, 3), (13, 100)])
def test_dense_repeats_match_reference_across_window_sizes_and_fan_outs(
    spark, window, max_fan_out
):
    rng = random.Random(window)
    doc_ids = [rng.randint(-(2**62), 2**62) for _ in range(60)]
    texts = {
        doc_id: "".join(rng.choices(["a ", "b\n", "a\t "], k=rng.randrange(90)))
        for doc_id in doc_ids
    }
    deduped_df = remove_duplicate_substrings(
        documents(spark, texts), window=window, max_fan_out=max_fan_out
    )
    assert_matches_reference(deduped_df.collect(), texts, window)


def test_preserves_repeats_below_window_size_and_remaining_whitespace(spark):
    passage = random_text(0, 20)
    texts = [
        passage,
        random_text(0, 19),
        f"a\nb {passage}\n c\td",
        f"e\n{passage} ",
        f" {passage} ",
    ]
    rows = (
        remove_duplicate_substrings(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.text for row in rows] == [*texts[:2], "a\nb c\td", "e", ""]


def test_edge_case_rows_preserve_passthrough_columns(odd_docs, no_docs):
    deduped_df = remove_duplicate_substrings(odd_docs)
    assert deduped_df.columns == [
        *odd_docs.drop("n_words").columns,
        "n_words",
        "n_removed",
        "removed",
    ]
    rows = deduped_df.collect()
    assert_matches_reference(rows, dict(enumerate(EDGE_CASE_TEXTS)), 20)
    assert {(row.shard, row.others, row["a.b"]) for row in rows} == {("extra",) * 3}
    assert remove_duplicate_substrings(no_docs).count() == 0


def test_short_hashes_are_deduplicated_only_within_same_destination():
    hash_records = np.zeros((substrings.SHORT_FIELDS, 3), np.uint32)
    hash_records[substrings.KEY], hash_records[substrings.DESTINATION] = 7, [1, 2, 2]
    resolved = substrings.resolve_local_duplicates(hash_records, spare_first=False)
    assert resolved[substrings.SETTLED].tolist() == [0, 1, 2]


def test_window_size_doubles_until_no_repeats_remain(spark):
    texts = [
        random_text(1, 45),
        f"x {random_text(1, 41)}",
        random_text(1, 19),
        random_text(2, 50),
        None,
    ]
    repeats_df = find_longest_repeats(documents(spark, texts), shortest=10)
    assert dict(repeats_df.collect()) == {0: 40, 1: 40, 2: 10}
