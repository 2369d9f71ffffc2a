"""Exact token counts using a two-tier lookup that never shuffles texts or their pre-tokens.

The first tier is a broadcast hash table of token counts for the corpus's frequent pre-tokens.
Misses fall back to a per-worker cache, and only cache misses are tokenized. The tiers affect
performance, never the result. To find the frequent pre-tokens, each task emits one size-bounded
set of partial counts, and these are merged with a tree aggregation.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from assaylake.llm.columns import sanitize_text
from assaylake.llm.pre_tokens import (
    CachingTokenizer,
    PreTokenTable,
    build_cache_keys,
    read_tokenizer,
)
from assaylake.llm.texts import map_texts, sum_segments, slice_text_batches

_PARTIAL_COUNTS_SCHEMA = "tally array<struct<pre_token binary, occurrences bigint>>"
_PARTIAL_COUNTS_PER_MERGE = 8
_MAX_PRE_TOKEN_BYTES = 23
_SLOTS_PER_ENTRY = 2


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    frequent_pre_tokens: int = 1 << 16,
) -> DataFrame:
    """Add an ``n_tokens`` column with the number of tokens in each document's full text.

    No BOS or EOS token is added, and a special token within a text counts as one. Null and empty
    texts have zero tokens. All rows, including duplicates, and all other columns are preserved; an
    existing ``n_tokens`` is replaced. The broadcast uses ``50 * frequent_pre_tokens`` bytes.
    """
    sc = docs.sparkSession.sparkContext
    definition = read_tokenizer(tokenizer_path)
    tokenizer_bc = sc.broadcast({"definition": definition})

    frequent = _find_frequent_pre_tokens(docs, tokenizer_bc, frequent_pre_tokens)
    table = PreTokenTable.empty(
        _SLOTS_PER_ENTRY * frequent_pre_tokens, np.dtype(np.uint8)
    )
    _, _, frequent_lengths = CachingTokenizer(definition).look_up(frequent)
    table.put(build_cache_keys(frequent), frequent_lengths)
    table_bc = sc.broadcast((table.keys, table.values))

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        tokenizer = CachingTokenizer.of_worker(tokenizer_bc.value)
        pre_tokens = tokenizer.split(texts)
        lengths, misses = PreTokenTable(*table_bc.value).get(
            build_cache_keys(pre_tokens.vocabulary)
        )
        lengths = lengths.astype(np.int64)
        _, _, lengths[misses] = tokenizer.look_up(pre_tokens.vocabulary.take(misses))
        return pa.array(sum_segments(lengths[pre_tokens.codes], pre_tokens.bounds))

    return docs.withColumn("n_tokens", map_texts(count_batch_tokens, "bigint"))


def _find_frequent_pre_tokens(
    docs: DataFrame, tokenizer_bc: Broadcast, limit: int
) -> pa.Array:
    """Estimate the most frequent pre-tokens. Each task emits at most ``limit`` partial counts."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = CachingTokenizer.of_worker(tokenizer_bc.value)
        return _merge_partial_counts(
            (
                _count_pre_tokens(tokenizer, batch["text"])
                for batch in slice_text_batches(batches)
            ),
            limit,
        )

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_partial_counts(
            (row.values for batch in batches for row in batch["tally"]), limit
        )

    texts = docs.select(sanitize_text().alias("text"))
    partials = texts.mapInArrow(count_partition, _PARTIAL_COUNTS_SCHEMA)
    num_partitions = texts.rdd.getNumPartitions()
    while num_partitions > _PARTIAL_COUNTS_PER_MERGE:
        num_partitions = math.ceil(num_partitions / _PARTIAL_COUNTS_PER_MERGE)
        partials = partials.repartition(num_partitions).mapInArrow(
            merge, _PARTIAL_COUNTS_SCHEMA
        )
    (merged,) = merge(partials.toArrow().to_batches())
    return merged["tally"].flatten().field("pre_token")


def _count_pre_tokens(tokenizer: CachingTokenizer, texts: pa.Array) -> pa.StructArray:
    pre_tokens = tokenizer.split(texts)
    counts = np.bincount(pre_tokens.codes, minlength=len(pre_tokens.vocabulary))
    is_short = (
        pc.binary_length(pre_tokens.vocabulary).to_numpy() <= _MAX_PRE_TOKEN_BYTES
    )
    return _to_count_structs(pre_tokens.vocabulary.filter(is_short), counts[is_short])


def _merge_partial_counts(
    partials: Iterator[pa.StructArray], limit: int
) -> Iterator[pa.RecordBatch]:
    """Sum partial counts into one row, truncating to the top ``limit`` after each merge."""
    merged = _to_count_structs(pa.array([], pa.binary()), np.zeros(0))
    while chunk := [
        part.cast(merged.type) for part in islice(partials, _PARTIAL_COUNTS_PER_MERGE)
    ]:
        combined = pa.concat_arrays([merged, *chunk])
        encoded = combined.field("pre_token").dictionary_encode()
        counts = np.bincount(
            encoded.indices.to_numpy(), combined.field("occurrences").to_numpy()
        )
        top_indices = np.argsort(-counts)[:limit]
        merged = _to_count_structs(
            encoded.dictionary.take(top_indices), counts[top_indices]
        )
    yield pa.record_batch({"tally": pa.ListArray.from_arrays([0, len(merged)], merged)})


def _to_count_structs(pre_tokens: pa.Array, counts: np.ndarray) -> pa.StructArray:
    fields = [pre_tokens.cast(pa.binary()), pa.array(counts.astype(np.int64))]
    return pa.StructArray.from_arrays(fields, ["pre_token", "occurrences"])
