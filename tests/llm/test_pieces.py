from functools import cache
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from incident_atlas.llm import pieces
from incident_atlas.llm.pieces.tokenizer import Tokenizer
from tests.llm.made_up import (
    counted,
    make_documents_df,
    numbered,
    make_edge_case_rows,
    generate_text,
)

# Inputs that normalisation rewrites: ligatures, full-width and combining forms, control characters and whitespace.
EDGE_CASE_FRAGMENTS = st.lists(
    st.sampled_from([*"aA éﬁＡ¨㍿　\t\n\x00\x01▁😀ｶﾞ�𒐫", "  ", "<s>", "[Ａ]"]),
    max_size=12,
)


def encode_proto_field(field_number, payload):
    """Encode a length-delimited protobuf field of less than 2 MB, padding its length varint to three bytes."""
    size = len(payload)
    return (
        bytes(
            [
                field_number << 3 | 2,
                size & 0x7F | 0x80,
                size >> 7 & 0x7F | 0x80,
                size >> 14,
            ]
        )
        + payload
    )


NFKC = encode_proto_field(
    3,
    SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    + b"\x18\x01\x28\x01",
)
NFKC_COLLAPSE_WHITESPACE = NFKC + encode_proto_field(3, b"\x20\x01")
# Serialised settings that override the model's own when appended to the model file.
VARIANTS = {
    "as it is": b"",
    "character map": NFKC + encode_proto_field(3, b"\x20\x00"),
    "squeezed spaces": NFKC_COLLAPSE_WHITESPACE,
    "space as suffix": NFKC_COLLAPSE_WHITESPACE
    + encode_proto_field(2, b"\xc0\x01\x01"),
    "no dummy space": NFKC_COLLAPSE_WHITESPACE + encode_proto_field(3, b"\x18\x00"),
    "user-defined piece": NFKC
    + encode_proto_field(1, encode_proto_field(1, "[Ａ]".encode()) + b"\x18\x04"),
}
# A synthetic three-piece unigram model for which most characters are out of vocabulary.
TINY_MODEL = encode_proto_field(
    1, encode_proto_field(1, b"<unk>") + b"\x18\x02"
) + b"".join(
    encode_proto_field(1, encode_proto_field(1, p.encode())) for p in ("▁", "a", "▁a")
)


@cache
def tokenizers(variant):
    """Return our tokenizer and the reference SentencePiece processor for a model variant."""
    model = (
        TINY_MODEL + NFKC_COLLAPSE_WHITESPACE
        if variant == "tiny"
        else pieces.read_model() + VARIANTS[variant]
    )
    return Tokenizer(model), SentencePieceProcessor(model_proto=model)


@pytest.mark.parametrize("variant", [*VARIANTS, "tiny"])
@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    st.one_of(
        EDGE_CASE_FRAGMENTS.map("".join).map(str.encode),
        st.text(max_size=20).map(str.encode),
        st.binary(max_size=8),
    )
)
def test_token_ids_and_byte_offsets_match_sentencepiece(variant, data):
    tokenizer, reference = tokenizers(variant)
    ids, offsets = tokenizer.encode(data)
    expected = reference.encode_as_offset_mapping(data)
    assert (ids.tolist(), list(pairwise(offsets.tolist()))) == (
        expected["ids"],
        expected["offsets"],
    )


def test_encode_decode_round_trip(spark):
    rows = (
        numbered(generate_text(seed, 50) for seed in range(30)) + make_edge_case_rows()
    )
    model = pieces.read_model()
    reference = tokenizers("as it is")[1]
    encoded_df = pieces.encode(make_documents_df(spark, rows), model, round_trip=True)
    actual = [
        (row.doc_id, tuple(row.ids), row.offsets[0], row.offsets[-1], row.decoded)
        for row in encoded_df.collect()
    ]
    texts = [(row[0], row[1] or "") for row in rows]
    assert counted(actual) == counted(
        [
            (doc_id, tuple(reference.encode(t)), 0, len(t.encode()), t)
            for doc_id, t in texts
        ]
    )
    assert counted(pieces.decode(encoded_df, model)) == counted(texts)


def test_null_ids_and_empty_tables(spark):
    model = pieces.read_model()
    edge_case_df = spark.createDataFrame(
        [(1, None), (2, []), (None, [None, 264])], "doc_id LONG, ids ARRAY<INT>"
    )
    assert counted(pieces.decode(edge_case_df, model)) == counted(
        [(1, ""), (2, ""), (None, "a")]
    )
    assert (
        pieces.decode(pieces.encode(make_documents_df(spark, []), model), model).count()
        == 0
    )


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        pieces.read_model()
