import hashlib
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from modelmill.llm.alignment import Aligner, Alignment, count_links, score_links
from modelmill.llm.jobs import (
    PACKING_TOKENIZER,
    PIECE_MODEL,
    tokenizer_alignment,
    resolve_tokenizer_path,
)
from modelmill.llm.token_pairs import TokenizerPair
from tests.llm.texts import documents, edge_case_rows, read_table_as_dict
from tests.support import load

TOKENIZER_FILES = resolve_tokenizer_path(PACKING_TOKENIZER), resolve_tokenizer_path(
    PIECE_MODEL
)
RESULT_COLUMNS = [
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
]


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(TOKENIZER_FILES[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=TOKENIZER_FILES[1])


@cache
def tokenizer_pair():
    return TokenizerPair(*vars(Aligner.load(*TOKENIZER_FILES)).values())


def reference_groups(text) -> list[tuple[list, list]]:
    """Align both libraries' encodings of the full text. Each character of an A token is one byte."""
    tokenizer_a, tokenizer_b = libraries()
    a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    pieces = [tokenizer_b.id_to_piece(token_id).replace("▁", " ") for token_id in b_ids]
    piece_bytes = [
        bytes.fromhex(p[3:5]) if re.fullmatch("<0x..>", p) else p.encode()
        for p in pieces
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return []
    a_ids = a_encoding.ids
    a_ends = accumulate(map(len, a_encoding.tokens), initial=0)
    b_index_by_end = {
        end: idx for idx, end in enumerate(accumulate(map(len, piece_bytes), initial=0))
    }
    boundaries = [
        (idx, b_index_by_end[end])
        for idx, end in enumerate(a_ends)
        if end in b_index_by_end
    ]
    return [(a_ids[i:k], b_ids[j:m]) for (i, j), (k, m) in pairwise(boundaries)]


def reference_digest(groups) -> str:
    serialized = ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )
    return serialized and hashlib.sha256(serialized.encode()).hexdigest()


def reference_results(texts) -> list[tuple]:
    aligned = [reference_groups(text) for text in texts]
    counts = Counter((a[-1], b[-1]) for groups in aligned for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(groups),
            sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            sum(counts[a[-1], b[-1]] for a, b in groups),
            reference_digest(groups),
        )
        for groups in aligned
    ]


@pytest.fixture(scope="module")
def aligner():
    return Aligner.load(*TOKENIZER_FILES)


TEXT_FRAGMENTS = [
    "a",
    "the",
    "ing",
    " ",
    "  ",
    "\n",
    "\t",
    ";\r",
    "'s",
    "12",
    "é",
    "日",
    "🙂",
    "\xa0",
    "　",
]
TEXT_FRAGMENTS += ["▁", "\x00", "\x1c", "\x85", "�", "<s>", "<0x41>", "<|endoftext|>"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_alignment(texts):
    alignment = Alignment.of(tokenizer_pair(), pa.array(texts, pa.string()))
    expected = [reference_digest(reference_groups(text)) for text in texts]
    assert alignment.digests(tokenizer_pair().numerals) == expected


def test_job_matches_brute_force_reference(spark, tiny, tmp_path):
    texts = read_table_as_dict(tiny, "documents", "doc_id", "text")
    result = tokenizer_alignment(spark, tiny, tmp_path)
    assert result.columns == ["doc_id", *RESULT_COLUMNS]
    rows = {row[0]: row[1:] for row in result.collect()}
    assert rows == dict(zip(texts, reference_results(texts.values())))
    assert load(tmp_path, "link_counts")["count"].sum() == sum(
        row[3] for row in rows.values()
    )


def test_handles_edge_case_rows_and_empty_input(aligner, odd_docs, no_docs):
    summary = aligner.summarize(odd_docs)
    rows = score_links(summary, count_links(summary)).select(RESULT_COLUMNS).collect()
    assert sorted(rows) == sorted(reference_results(row[1] for row in edge_case_rows()))
    empty_summary = aligner.summarize(no_docs)
    assert score_links(empty_summary, count_links(empty_summary)).count() == 0


def test_stop_offsets_slice_ids_into_groups_for_any_text_length(spark, aligner):
    texts = ["Straße 2024 🙂", "a▁b", None, "tokenizers disagree " * 120_000]
    for text, row in zip(
        texts, aligner.align(documents(spark, texts)).orderBy("doc_id").collect()
    ):
        sides = ((row.a_ids, row.a_stops), (row.b_ids, row.b_stops))
        slices = (
            [ids[start:stop] for start, stop in pairwise([0, *stops])]
            for ids, stops in sides
        )
        assert list(zip(*slices)) == reference_groups(text)


def test_tied_links_all_count_as_best_and_unseen_links_score_zero(spark):
    def encode_links(*pairs):
        return b"".join(
            token_id.to_bytes(4, "little") for pair in pairs for token_id in pair
        )

    seen_df = spark.createDataFrame(
        [(encode_links((1, 9), (2, 9), (2, 9), (1, 9), (3, 9)),)], "links binary"
    )
    new_df = spark.createDataFrame(
        [(encode_links((1, 9), (2, 9), (3, 9), (9, 1)),)], "links binary"
    )
    assert score_links(new_df, count_links(seen_df)).collect() == [(4, 2, 5)]
