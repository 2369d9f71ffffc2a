import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from assaylake.llm import queries
from assaylake.llm.pre_tokens import (
    CachingTokenizer,
    PreTokenTable,
    build_cache_keys,
    read_tokenizer,
)
from assaylake.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_id,
    make_corpus,
    reference_token_ids,
    corpus_from_texts,
    generate_prose,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows_of

FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x1c\x1f\x00\x7f\x85\xa0\xad\u1680\u180e\u2003\u200b\u2028\u202f\u3000\ufeff",
    *"a Z 7 ½ é ÿ × ß Ж 漢 あ 。 ， ” 😀 ' 's 'll 'T . , - — _ < | word".split(),
    *["  ", "<|endoftext|>", "<|endoftext|", "\u0301", "long" * 7],
]


@pytest.fixture(scope="module")
def tokenizers():
    return CachingTokenizer(read_tokenizer()), Tokenizer.from_str(read_tokenizer())


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4)
)
def test_splitting_and_caching_preserve_token_ids(tokenizers, texts):
    caching, reference = tokenizers
    ids, offsets = caching.encode(pa.array(texts, pa.string()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


def test_three_byte_characters_split_on_pre_token_boundaries(tokenizers):
    caching, reference = tokenizers
    chars = map(chr, [*range(0x800, 0xD800), *range(0xE000, 0x10000)])
    texts = [f"{char}。{char}\n\nx" for char in chars]
    chunks = caching.split(pa.array(texts))
    lengths = np.array(
        [len(chunk.decode()) for chunk in chunks.vocabulary.to_pylist()]
    )[chunks.codes]
    for text, chunk_lengths in zip(
        texts, np.split(lengths, chunks.bounds[1:-1]), strict=True
    ):
        end_offsets = {
            end for _, (_, end) in reference.pre_tokenizer.pre_tokenize_str(text)
        }
        assert end_offsets.issuperset(chunk_lengths.cumsum().tolist()), ascii(text)


@pytest.mark.parametrize("unit", ["漢字の文、", "他说：“好。”\n", "c0ffee42"])
def test_long_text_without_spaces_is_split_into_small_chunks(tokenizers, unit):
    caching, reference = tokenizers
    texts = pa.array([unit * 5000])
    assert max(map(len, caching.split(texts).vocabulary.to_pylist())) < 30
    ids, _ = caching.encode(texts)
    assert ids.tolist() == reference.encode(unit * 5000, add_special_tokens=False).ids


def test_full_cache_drops_entries_without_returning_wrong_values():
    table = PreTokenTable.empty(64, np.dtype(np.int64))
    keys = build_cache_keys(pa.array([f"key{i}".encode() for i in range(500)]))
    for start in range(0, 500, 100):
        table.put(keys[start : start + 100], np.arange(start, start + 100))
    values, misses = table.get(keys)
    hits = np.setdiff1d(np.arange(500), misses)
    assert len(hits) == 64 and (values[hits] == hits).all()


@pytest.mark.parametrize("frequent", [1, 1000])
def test_counts_match_reference_regardless_of_first_tier_cache_size(spark, frequent):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        generate_prose(1),
        generate_prose(1),
        generate_prose(2, 100_000),
    ]
    counts_df = count_tokens(
        corpus_from_texts(spark, texts), frequent_pre_tokens=frequent
    )
    assert column_by_id(counts_df, "n_tokens") == [
        len(ids) for ids in reference_token_ids(texts)
    ]


def test_other_tokenizer_types_encode_unsplit_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "Hello", "Hello,   World's end", generate_prose(3)]
    counts_df = count_tokens(corpus_from_texts(spark, texts), path)
    assert column_by_id(counts_df, "n_tokens") == [
        len(ids) for ids in reference_token_ids(texts, path)
    ]


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    docs = with_conflicting_columns(
        make_corpus(spark, [(1, "a b"), (1, "a b"), (None, "a")])
    )
    actual = rows_of(count_tokens(docs), "doc_id", "n_tokens", "size")
    assert actual == [(1, 2, "mine"), (1, 2, "mine"), (None, 1, "mine")]
    assert count_tokens(docs.limit(0)).collect() == []


def test_invalid_utf8_counts_as_replacement_character(spark):
    docs = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert rows_of(count_tokens(docs), "n_tokens") == [
        (len(reference_token_ids(["a\ufffdb"])[0]),)
    ]


def test_query_counts_sample_corpus_without_shuffle(spark, data_dir):
    ids, texts = zip(
        *run_corpus_sql(data_dir, "SELECT doc_id, coalesce(text, '') FROM documents")
    )
    counts = [len(tokens) for tokens in reference_token_ids(texts)]
    expected = [
        (i, len(text.encode()), n, n > 1024) for i, text, n in zip(ids, texts, counts)
    ]
    result = queries.token_counts(spark, data_dir)
    assert rows_of(result) == expected
    assert "Exchange" not in get_executed_plan(result)
