"""Tests for encoding, token spans and decoding, using the sentencepiece library as the reference."""

from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from lanecost.llm import queries
from lanecost.llm.tokenization.model_file import normalization_rules
from lanecost.llm.tokenization.pieces import (
    SpanEncoder,
    decode_pieces,
    encode_pieces,
    model_path,
)
from lanecost.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.helpers import documents, generate_random_text, sha256, read_table_rows

EDGE_CASE_STRINGS = [
    *"aB z.\n\t\0",
    "  ",
    "\u3000",
    "\u00a0",
    "▁",
    "ﬁ",
    "①",
    "㍿",
    "e\u0301",
]
EDGE_CASE_STRINGS += ["ｶﾞ", "\u200b", "¨", "𓀀", "<s>", "<ﬁx>"]


def encode_length_delimited_field(field_number: int, payload: bytes) -> bytes:
    size, varint_prefix = len(payload), b""
    while size >= 128:
        varint_prefix = varint_prefix + bytes([size % 128 + 128])
        size = size // 128
    return bytes([field_number * 8 + 2]) + varint_prefix + bytes([size]) + payload


@cache
def encoders(variant: str):
    """Return a SpanEncoder and a reference processor for the published model, with normalisation rules set by ``variant``."""
    model = Path(model_path(queries.TOKENIZER)).read_bytes()
    if variant != "as published":
        normalizer = SentencePieceNormalizer(
            rule_name="nmt_nfkc_cf",
            add_dummy_prefix=True,
            escape_whitespaces=True,
            remove_extra_whitespaces=variant == "squeezed",
        )
        user_defined_piece = (
            encode_length_delimited_field(1, "<ﬁx>".encode()) + b"\x18\x04"
        )
        model += encode_length_delimited_field(
            3, normalizer.serialized_normalizer_spec()
        ) + encode_length_delimited_field(1, user_defined_piece)
    return SpanEncoder(
        model, normalization_rules(model), False, False
    ), SentencePieceProcessor(model_proto=model)


@pytest.mark.parametrize("variant", ["as published", "mapped", "squeezed"])
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_STRINGS).map(str.encode)
        | st.text(max_size=2).map(str.encode)
        | st.binary(max_size=1)
    )
)
def test_ids_and_spans_match_sentencepiece(variant, parts):
    encoder, reference = encoders(variant)
    ids, starts, ends = encoder.encode(b"".join(parts))
    expected = reference.encode_as_offset_mapping(b"".join(parts))
    assert ids.tolist() == expected["ids"]
    assert list(zip(starts, ends)) == expected["offsets"]


def test_normalization_uses_longest_match_and_spans_cover_source_bytes():
    encoder, reference = encoders("mapped")
    source = "cafe\u0301 ①".encode()
    ids, starts, ends = encoder.encode(source)
    assert reference.decode(ids) == "café 1"
    assert source[starts[-1] : ends[-1]].decode() == "①"


def test_edge_case_rows_round_trip(spark):
    model = model_path(queries.TOKENIZER)
    reference = encoders("as published")[1]
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "  a  b\r\n",
        "𓀀 <s> ﬁ",
        generate_random_text(1, 60_000),
    ]
    docs_df = documents(spark, [(None, text) for text in texts]).withColumns(
        {"IDS": lit("x"), "pieces": lit(7)}
    )
    decoded_df = decode_pieces(encode_pieces(docs_df, model), model)
    assert decoded_df.columns == [
        "doc_id",
        "text",
        "pieces",
        "ids",
        "starts",
        "ends",
        "decoded",
    ]
    rows = decoded_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row.text or ""
        assert (row.ids, row.decoded, row.pieces) == (
            reference.encode(text, add_eos=True),
            text,
            7,
        )
        source = text.encode()
        assert (
            b"".join(source[start:end] for start, end in zip(row.starts, row.ends))
            == source
        )
    assert encode_pieces(documents(spark, []), model).collect() == []


def test_unknown_ids_decode_to_null(spark):
    ids_df = create_small_dataframe(
        spark, [(None,), ([5, None],), ([10**6],), ([],)], "ids array<int>"
    )
    decoded_df = decode_pieces(ids_df, model_path(queries.TOKENIZER))
    assert [row.decoded for row in decoded_df.collect()] == [None, None, None, ""]


def test_query_returns_expected_digests_for_every_document(spark, tiny_dir):
    reference = encoders("as published")[1]
    encoded = {
        row["doc_id"]: reference.encode(row["text"], add_eos=True)
        for row in read_table_rows(tiny_dir, "documents")
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_same_rows(queries.piece_round_trip(spark, tiny_dir).collect(), expected)
