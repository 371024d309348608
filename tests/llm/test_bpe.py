"""Test BPE encoding against tiktoken and decoding with round trips."""

import base64
import os
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from accessgov.llm import jobs
from accessgov.llm.bpe import (
    MATRIX_WIDTHS,
    SPLIT_PATTERN,
    Tokenizer,
    decode,
    encode,
    encode_and_verify,
)
from tests.helpers import bag, make_df, get_physical_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    read_document_texts,
    with_conflicting_columns,
    write_corpus,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return jobs.load_default_tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_token_digests_match_tiktoken(spark, sample_dir, expected_ids):
    def make_expected_row(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids),
            *(
                sha256(value.encode()).hexdigest()
                for value in (" ".join(map(str, ids)), text)
            ),
        )

    result_df = jobs.token_digests(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert bag(result_df) == bag(
        make_expected_row(*doc) for doc in read_document_texts(sample_dir).items()
    )


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.text() | st.text("aab '\n\t\x1c\x85\xa0sé1.="), min_size=1, max_size=30
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    tokenizer, expected_ids, texts
):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_pieces_at_and_beyond_matrix_width_boundaries(tokenizer, expected_ids):
    lengths = [width + offset for width in MATRIX_WIDTHS for offset in (-1, 0, 1)] + [
        5_000
    ]
    texts = [
        "".join(Random(n).choices(alphabet, k=n))
        for n in lengths
        for alphabet in ("a", "=-", "etaoin", " ")
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    small_tokenizer = Tokenizer(
        BYTE_VOCAB | {b"aa": 256, b"bc": 257, b"ab": 258, b"xyz": 259}
    )
    assert small_tokenizer.encode(
        pa.array(["aaa", "abc", "xyz", "xyzx"])
    ).to_pylist() == [[256, 97], [97, 257], [259], [*b"xyzx"]]
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})


def test_preserves_edge_case_rows_and_conflicting_columns(spark, tokenizer):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "<|endoftext|>",
        "long text é " * 200_000,
        "z" * 100_000,
    ]
    docs = with_conflicting_columns(
        make_df(spark, "text string, token_ids int", [(text, 0) for text in texts])
    )
    rows = decode(encode(docs, tokenizer), tokenizer).collect()
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert rows[0].token_ids == [] and len(rows[2].token_ids) > 1
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    assert encode_and_verify(docs, tokenizer).columns == [
        *docs.columns,
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ]


def test_unknown_ids_decode_to_null(spark, tokenizer):
    ids_df = make_df(
        spark,
        "token_ids array<int>",
        [([64],), (None,), ([64, None],), ([-1],), ([50_256],), ([],)],
    )
    assert [row.decoded for row in decode(ids_df, tokenizer).collect()] == [
        b"a",
        None,
        None,
        None,
        None,
        b"",
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert jobs.token_digests(spark, write_corpus(tmp_path)).collect() == []
