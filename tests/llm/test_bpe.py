import hashlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from modelmill.llm import segments
from modelmill.llm.bpe import SPLIT_PATTERN, BytePairCodec, TreeEncoder
from modelmill.llm.jobs import MERGE_RANKS, token_round_trip, resolve_tokenizer_path
from modelmill.runtime import create_local_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, documents, read_table_as_dict

EDGE_CASE_TEXT = st.text("aabe's1.  \n\t\x1c\x85\xa0   　é€あ🙂", max_size=60)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load(resolve_tokenizer_path(MERGE_RANKS))


def reference_encoder(codec):
    encoding = tiktoken.Encoding(
        "own", pat_str=codec.pattern, mergeable_ranks=codec.ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def encoders(codec):
    return TreeEncoder(codec.ranks, codec.pattern, leaf_bytes=1), reference_encoder(
        codec
    )


@given(text=EDGE_CASE_TEXT | st.text("ab", max_size=200) | st.text("=-.", max_size=300))
@settings(max_examples=300, deadline=None, derandomize=True)
def test_tree_encoder_with_single_byte_leaves_matches_tiktoken(encoders, text):
    encoder, reference_encode = encoders
    texts = [text, text[::-1]]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference_encode(sample) for sample in texts
    ]


def make_toy_codec(tokens):
    byte_tokens = [bytes([byte]) for byte in range(256)]
    return BytePairCodec(
        {token: rank for rank, token in enumerate([*byte_tokens, *tokens])}
    )


@given(
    parts=st.lists(st.text("aeth-", min_size=1, max_size=30), min_size=3, max_size=3)
)
@settings(deadline=None, derandomize=True)
def test_join_is_associative_and_matches_full_text_encoding(encoders, parts):
    encoder = encoders[0]
    data = np.frombuffer("".join(parts).encode(), np.uint8)
    leaves = encoder.merge(data, np.cumsum([0, *map(len, parts)]))
    expected = encoder.merge(data, np.array([0, len(data)])).ids.tolist()
    for first_join_mask in ([True, False], [False, True]):
        intermediate = encoder.join(data, leaves, np.array(first_join_mask))
        assert (
            encoder.join(data, intermediate, np.array([True])).ids.tolist() == expected
        )


def test_boundary_merge_can_cascade_through_entire_span():
    ranks = make_toy_codec(b"gh fg ef de cd bc ab za".split()).ranks
    encoder = TreeEncoder(ranks, SPLIT_PATTERN)
    data = np.frombuffer(b"zabcdefgh", np.uint8)
    spans = encoder.merge(data, np.array([0, 8, 9]))
    joined = encoder.join(data, spans, np.array([True]))
    assert encoder.tokens.take(spans.ids).to_pylist() == b"za bc de fg h".split()
    assert encoder.tokens.take(joined.ids).to_pylist() == b"z ab cd ef gh".split()


@given(
    tokens=st.lists(st.text("ab", min_size=2, max_size=4), min_size=6, unique=True),
    text=st.text("ab", min_size=20, max_size=80),
)
@settings(max_examples=200, deadline=None, derandomize=True)
def test_arbitrary_merge_ranks_match_tiktoken(tokens, text):
    codec = make_toy_codec(map(str.encode, tokens))
    encoded = TreeEncoder(codec.ranks, codec.pattern).encode(pa.array([text]))
    assert encoded.to_pylist() == [reference_encoder(codec)(text)]


@given(text=EDGE_CASE_TEXT)
@settings(max_examples=500, deadline=None, derandomize=True)
def test_regex_matches_do_not_cross_segment_boundaries(text):
    segmented = segments.Segments.of(pa.array([text]))
    parts = [
        part.decode() for part in segmented.distinct.take(segmented.codes).to_pylist()
    ]
    matches = [match for part in parts for match in regex.findall(SPLIT_PATTERN, part)]
    assert matches == regex.findall(SPLIT_PATTERN, text)


def test_full_cache_does_not_change_results(monkeypatch):
    monkeypatch.setattr(segments, "CACHE_BYTES", 100)
    ids_type = pa.large_list(pa.int32())
    encoder = segments.SegmentEncoder(
        lambda uncached: pa.array(map(list, uncached.to_pylist()), ids_type)
    )
    for text in ["a b", "a b c d e f g h i j", "", "j b a"]:
        assert encoder(pa.array([text])).to_pylist() == [list(text.encode())]


def test_round_trip_job_matches_tiktoken(spark, small, encoders):
    expected = []
    for doc_id, text in read_table_as_dict(
        small, "documents", "doc_id", "text"
    ).items():
        ids = encoders[1](text)
        digests = (
            hashlib.sha256(value.encode()) for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert sorted(map(tuple, token_round_trip(spark, small).collect())) == sorted(
        expected
    )


def test_round_trips_edge_case_rows_and_empty_input(codec, encoders, odd_docs, no_docs):
    rows = codec.decode(codec.encode(odd_docs)).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert (row.ids, row.decoded) == (
            encoders[1](row.text or ""),
            (row.text or "").encode(),
        )
    assert codec.decode(codec.encode(no_docs)).count() == 0


def test_supports_custom_pattern_and_vocabulary(spark):
    codec = BytePairCodec.load(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"), r"\S+\s?|\s+"
    )
    rows = codec.encode(documents(spark, EDGE_CASE_TEXTS[1:11])).collect()
    reference_encode = reference_encoder(codec)
    assert [row.ids for row in rows] == [reference_encode(row.text) for row in rows]


def test_unknown_ids_decode_to_null(spark, codec):
    id_lists = [[codec.ranks[b"a"]] * 1000, [1, -1], [10**6], [None], None]
    rows = codec.decode(
        create_local_dataframe(spark, zip(id_lists), "ids array<int>")
    ).collect()
    assert [row.decoded for row in rows] == [b"a" * 1000, None, None, None, b""]
