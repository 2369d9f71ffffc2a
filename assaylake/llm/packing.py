"""Pack documents into fixed-length training sequences with shortest-pack-first histogram packing.

Only the histogram of piece lengths is collected to the driver. Packing it yields patterns, such as
"4,000 sequences of one piece of 700 and two of 150", and each piece is assigned a pattern slot by
its rank among pieces of the same length (Krell et al., "Efficient Sequence Packing", 2021).
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake import settings
from assaylake.llm.columns import sanitize_text
from assaylake.llm.pre_tokens import CachingTokenizer, read_tokenizer
from assaylake.llm.texts import (
    lengths_to_offsets,
    from_bytes,
    concat_ranges,
    slice_text_batches,
)
from assaylake.operators.skew import HotKeyDetector
from assaylake.sources.scratch import materialize
from assaylake.sources.tables import literal_table

SEQUENCE_LENGTH = 1024

_ID_BYTES = 4
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
)
_PLACEMENT_SCHEMA = (
    "length bigint, first_rank bigint, pieces bigint, per_sequence bigint, "
    "first_sequence bigint, first_offset bigint"
)
_SLICES_PER_TASK = 8
_PIECE_KEY_COLUMNS = ["doc_id", "start"]


class Pattern(NamedTuple):
    """A layout shared by ``sequences`` packs of ``tokens`` ids, as runs of (length, piece count)."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, sequences: int) -> "Pattern":
        """Return a pattern for ``sequences`` of these packs with a piece of ``length`` added."""
        runs = Counter(dict(self.runs)) + Counter([length])
        return Pattern(self.tokens + length, tuple(runs.items()), sequences)


def tokenize_and_split(
    docs: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into full-length pieces and a remainder.

    Each piece has a ``doc_id``, a ``start`` offset into the document's ``doc_tokens`` tokens, a
    ``length``, and ``ids`` encoded as little-endian uint32. Null or empty text yields one piece
    containing only ``eos_id``. Duplicate rows yield duplicate pieces, a null ``doc_id`` is
    preserved, and other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast({"definition": read_tokenizer(tokenizer_path)})

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = CachingTokenizer.of_worker(tokenizer_broadcast.value)
        for batch in slice_text_batches(batches):
            ids, offsets = tokenizer.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            doc_tokens = np.diff(offsets) + 1
            piece_counts = -(-doc_tokens // sequence_length)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            starts = (
                concat_ranges(np.zeros_like(piece_counts), piece_counts)
                * sequence_length
            )
            lengths = np.minimum(doc_tokens[doc_indices] - starts, sequence_length)
            piece_token_ids = from_bytes(
                ids.view(np.uint8), lengths_to_offsets(lengths) * _ID_BYTES
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "ids": piece_token_ids.cast(pa.binary()),
                    "doc_tokens": doc_tokens[doc_indices],
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and ``offset``.

    Every row is placed exactly once, including duplicates, and empty input yields empty output.
    Ties on ``length`` are broken by ``doc_id`` and ``start``, so reruns are deterministic. Hot keys
    on those two columns, e.g. from missing ids, are salted by input position to spread them across
    tasks. Other columns pass through. Raises ``ValueError`` if a length is null or out of range.
    """
    spark = pieces.sparkSession
    row_id = F.monotonically_increasing_id().alias("serial")
    stored = materialize(pieces.select("length", F.struct("*").alias("piece"), row_id))
    histogram = dict(stored.groupBy("length").count().collect())
    placements = _iter_placements(shortest_pack_first(histogram, sequence_length))

    rank_in_run = F.col("rank") - F.col("first_rank")
    placed = (
        _rank_within_lengths(stored, histogram)
        .join(
            F.broadcast(literal_table(spark, list(placements), _PLACEMENT_SCHEMA)),
            "length",
        )
        .where((rank_in_run >= 0) & (rank_in_run < F.col("pieces")))
    )
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", rank_in_run, F.col("per_sequence")
    )
    offset = F.col("first_offset") + rank_in_run % F.col("per_sequence") * F.col(
        "length"
    )
    piece = (
        F.col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return placed.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(
    packed: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence with its token ``ids`` and its pieces' ``doc_ids`` and ``lengths``.

    The ids are padded to ``sequence_length`` unless the token count is already a power of two.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(
        sequence_length
    )
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        F.rpad(ids, (padded_length * _ID_BYTES).cast("int"), padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Compute packing patterns for a histogram that maps piece length to piece count.

    Lengths are placed in descending order into the shortest packs they fit, or else into new
    packs. Each length adds at most two patterns, regardless of the piece counts.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    packs: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0].tokens + length <= capacity:
            shortest = heapq.heappop(packs)
            num_placed = min(remaining, shortest.sequences)
            heapq.heappush(packs, shortest.extended(length, num_placed))
            if num_placed < shortest.sequences:
                heapq.heappush(
                    packs, shortest._replace(sequences=shortest.sequences - num_placed)
                )
            remaining -= num_placed
        full_packs, remainder = divmod(remaining, capacity // length)
        for per_sequence, sequences in (capacity // length, full_packs), (remainder, 1):
            if per_sequence and sequences:
                heapq.heappush(
                    packs,
                    Pattern(
                        per_sequence * length, ((length, per_sequence),), sequences
                    ),
                )
    return sorted(packs, reverse=True)


def _iter_placements(patterns: list[Pattern]) -> Iterator[tuple]:
    """Yield the rank range, first sequence and first offset for each run of each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.runs:
            yield length, next_rank[
                length
            ], count * pattern.sequences, count, first_sequence, offset
            next_rank[length] += count * pattern.sequences
            offset += count * length
        first_sequence += pattern.sequences


def _rank_within_lengths(stored: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign zero-based ranks within each length, splitting frequent lengths into parallel slices.

    There is one slice per length plus a few per task, which bounds the size of both broadcasts.
    """
    spark = stored.sparkSession
    rows_per_slice = sum(histogram.values()) / (
        _SLICES_PER_TASK * settings.get_shuffle_partitions(spark)
    )
    counts = [
        (length, math.ceil(count / rows_per_slice))
        for length, count in histogram.items()
    ]
    slice_counts = literal_table(spark, counts, "length bigint, slices bigint")
    keyed = stored.withColumns(
        {name: F.col("piece")[name] for name in _PIECE_KEY_COLUMNS}
    )
    salt = F.when(HotKeyDetector(keyed, _PIECE_KEY_COLUMNS).matches, F.col("serial"))
    sliced = keyed.join(F.broadcast(slice_counts), "length").withColumn(
        "slice", F.pmod(F.xxhash64(*_PIECE_KEY_COLUMNS, salt), F.col("slices"))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    sizes = sliced.groupBy("length", "slice").count()
    offsets = sizes.select(
        "length", "slice", (running_count - F.col("count")).alias("before")
    )
    slice_window = Window.partitionBy("length", "slice").orderBy(
        *_PIECE_KEY_COLUMNS, "serial"
    )
    rank = F.col("before") + F.row_number().over(slice_window) - 1
    return sliced.join(F.broadcast(offsets), ["length", "slice"]).withColumn(
        "rank", rank
    )
