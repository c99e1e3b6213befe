import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkwake.llm import bpe, merges, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, physical_plan, read_table_rows

SINGLE_BYTE_VOCAB = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "t",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@given(
    st.lists(st.text("ab", min_size=1, max_size=80)),
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
)
@settings(deadline=None, database=None, max_examples=200)
def test_merges_leftmost_lowest_rank_pair_first(texts, tokens):
    def naive_merge(piece):
        parts = [bytes([value]) for value in piece]
        while pairs := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ranks
        ]:
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [ranks[part] for part in parts]

    ranks = SINGLE_BYTE_VOCAB | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    pieces = [text.encode() for text in texts]
    assert [merges.merge_pairs(piece, ranks) for piece in pieces] == list(
        map(naive_merge, pieces)
    )
    batch_encoded = merges.PieceEncoder(ranks, merges.build_pair_ranks(ranks)).encode(
        pa.array(pieces, pa.binary())
    )
    expected = [
        [ranks[piece]] if piece in ranks else naive_merge(piece) for piece in pieces
    ]
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in batch_encoded.to_pylist()
    ] == expected


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_texts_round_trip(spark, vocabulary, expected_ids, packed):
    rng = random.Random(0)
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    random_text = "".join(
        rng.choices(
            [*map(chr, range(0x500)), *whitespace * 20, *[" ", " ", "'s"] * 300],
            k=40_000,
        )
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "it's  THEY'LL   go \r\n\n 12345",
        " " * 999,
        random_text,
        "one",
    ]
    encoded = bpe.encode(
        documents(spark, ((None, text) for text in texts)), vocabulary, packed
    )
    rows = bpe.decode(encoded, vocabulary).collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        assert (
            np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        ) == expected_ids(row.text)
        assert row.decoded == (row.text or "").encode()


def test_pretokenization_matches_tiktoken_across_code_points(
    spark, vocabulary, expected_ids
):
    # A symbol is grouped with the following apostrophe; after a letter or number, "'s" is split off as a contraction.
    samples = [
        f"{chr(code)}'s" for code in range(0x40000) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        " ".join(samples[start : start + 4_096])
        for start in range(0, len(samples), 4_096)
    ]
    rows = bpe.encode(
        documents(spark, enumerate(texts)).repartition(8), vocabulary, packed=True
    ).collect()
    assert [
        row.doc_id
        for row in rows
        if np.frombuffer(row.token_ids, "<u4").tolist() != expected_ids(row.text)
    ] == []


def test_decode_handles_null_and_invalid_ids(spark, vocabulary):
    valid_id = vocabulary.ranks[b"a"]
    rows = [(None,), ([valid_id, None],), ([-1],), ([10**8],), ([valid_id, valid_id],)]
    result = bpe.decode(spark.createDataFrame(rows, "token_ids ARRAY<INT>"), vocabulary)
    assert [row.decoded for row in result.collect()] == [b"", None, None, None, b"aa"]


def test_handles_column_name_collisions_and_empty_input(spark, vocabulary):
    docs = documents(spark, [(1, "a")]).withColumns(
        {"TOKEN_IDS": F.lit("old"), "odd.name": F.lit(7)}
    )
    encoded = bpe.encode(docs, vocabulary).filter("size(token_ids) > 0")
    assert encoded.first().asDict() == {
        "doc_id": 1,
        "text": "a",
        "odd.name": 7,
        "token_ids": [vocabulary.ranks[b"a"]],
    }
    assert physical_plan(encoded).count("ArrowEvalPython") == 1
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})


def test_round_trip_report_matches_reference(spark, small_dir, expected_ids):
    def build_expected_row(doc_id, text):
        ids = np.array(expected_ids(text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )

    expected = [
        build_expected_row(*row)
        for row in read_table_rows(small_dir, "documents", "doc_id", "text")
    ]
    assert sorted(queries.token_round_trip(spark, small_dir).collect()) == sorted(
        expected
    )
