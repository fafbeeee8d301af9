"""Tests that encoding and decoding match the SentencePiece library."""

import os
import random
import struct
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from saldoflow.llm import piece_normalizer, plans
from saldoflow.llm.piece_model import parse_model
from saldoflow.llm.pieces import DEFAULT_MODEL, PieceTokenizer, load_tokenizer
from tests.llm.corpus import make_documents, table, with_conflicting_columns
from tests.support import collect_rows


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def assert_tokenizers_match(tokenizer, library, texts):
    ids = tokenizer.encode_texts(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert tokenizer.decode_ids(ids).to_pylist() == [
        library.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def make_unigram_model(scores):
    """Serialize a unigram model with default settings: no byte fallback, whitespace collapsed."""

    def serialize_piece(piece, score, piece_type):
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*item, 1) for item in scores.items()
    )


def test_plan_matches_library_ids_and_round_trips(
    spark, sample_dir, sample_sql, library
):
    ids_by_doc = {
        id_: library.encode(text)
        for id_, text in sample_sql("SELECT doc_id, text FROM documents")
    }
    expected = sorted((id_, ids, len(ids), True) for id_, ids in ids_by_doc.items())
    assert sorted(collect_rows(plans.encode_pieces(spark, sample_dir))) == expected


def test_single_pieces_and_random_concatenations(tokenizer, library):
    rng = random.Random(1)
    pieces = library.id_to_piece(list(range(len(library))))
    assert_tokenizers_match(
        tokenizer,
        library,
        pieces + ["".join(rng.choices(pieces, k=5)) for _ in range(20_000)],
    )


def test_tied_merges_and_multi_segment_words(tokenizer, library):
    rng = random.Random(2)
    runs = [
        " " * spaces + "a" * letters
        for spaces in range(0, 130, 3)
        for letters in (0, 1, 9)
    ]
    small_alphabet_texts = [
        "".join(rng.choices(alphabet, k=5000))
        for alphabet in ("acgt", "-=", "ab ", "*")
    ]
    assert_tokenizers_match(
        tokenizer,
        library,
        [*runs, *small_alphabet_texts, "x" * 200_000, "\0\t\n ▁ ﬁ Ａ 📦\U0010ffff "],
    )


def test_unigram_model_selects_highest_scoring_segmentation():
    rng = random.Random(3)
    random_pieces = [
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(60)
    ]
    model = make_unigram_model(
        {piece: -rng.randint(1, 40) / 4 for piece in ["▁", "a", "b", *random_pieces]}
    )
    texts = [
        "".join(rng.choices("aabbcc ż", k=rng.randint(0, 40))) for _ in range(3000)
    ]
    texts.append("".join(rng.choices("abc", k=3000)))
    assert_tokenizers_match(
        PieceTokenizer(parse_model(model)),
        SentencePieceProcessor(model_proto=model),
        texts,
    )


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("kind", ["unigram", "bpe"])
def test_normalization_matches_library(monkeypatch, rule, kind):
    monkeypatch.setattr(piece_normalizer, "_PLACES_PER_STEP", 1000)
    base_models = {
        "unigram": make_unigram_model(
            dict.fromkeys(["▁", "▁a", "fi", *"aAeéfi1각"], -1)
        ),
        "bpe": Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes(),
    }
    # Settings appended to a serialized model override the original ones.
    model = (
        base_models[kind]
        + SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    )
    tokenizer = PieceTokenizer(parse_model(model))
    library = SentencePieceProcessor(model_proto=model)

    rng = random.Random(4)
    alphabet = "aAe  ▁\0\x01\t\n\xa0\u200b\u3000ﬁＡ①¨ｶﾞ㍿📦" + unicodedata.normalize(
        "NFD", "ệ각é"
    )
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(3000)
    ]
    single_chars = [chr(code) for code in (*range(0x3400), *range(0xF900, 0x10000))]
    decomposed = unicodedata.normalize("NFD", "".join(single_chars) + "각 한국어")
    for texts in (
        [*random_texts, *single_chars, decomposed],
        [""],
        ["plain"],
        ["e", "\u0301"],
    ):
        assert_tokenizers_match(tokenizer, library, texts)


def test_rejects_model_with_pieces_spanning_words():
    with pytest.raises(ValueError, match="pieces that span words"):
        parse_model(make_unigram_model({"a▁b": -1}))


def test_edge_case_rows(spark, tokenizer, library):
    texts = [None, "", "same", "same", "word " * 300_000]
    docs = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts])
    )
    ids = tokenizer.encode(F.col("text"))
    expected = [(library.encode(text or ""), text or "") for text in texts]
    assert collect_rows(docs.select(ids, tokenizer.decode(ids))) == expected
    assert collect_rows(docs.limit(0).select(ids)) == []

    # The input is deliberately invalid UTF-8.
    decoded = tokenizer.round_trip(F.lit(b"a\xff").cast("string")).decoded
    assert collect_rows(spark.range(1).select(decoded)) == [("a�",)]


def test_decodes_ids_the_encoder_never_produces(spark, tokenizer, library):
    bos_id, eos_id, space_id, lead_byte_id = library.piece_to_id(
        ["<s>", "</s>", "<0x20>", "<0xC5>"]
    )
    valid_sequences = [
        [bos_id, *library.encode("a b"), eos_id],
        [space_id, *library.encode("a")],
        [lead_byte_id, lead_byte_id],
        [0],
        [],
    ]
    df = table(
        spark,
        "ids array<long>",
        [(ids,) for ids in [*valid_sequences, None, [None, -1, 10**6]]],
    )
    expected = [
        *(library.decode(ids) for ids in valid_sequences),
        "",
        library.decode([0] * 3),
    ]
    assert [
        row[0] for row in df.select(tokenizer.decode(F.col("ids"))).collect()
    ] == expected
