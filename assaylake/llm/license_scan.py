"""Detect license text in documents of any length, using only built-in Spark functions.

MinHash LSH bands are computed for sliding windows of each text and every window of every template.
A shared band makes a template a candidate, which is verified by the exact containment of its word
bigrams in the passage around the window. Bands are probed map-side; only passages are shuffled.

Long templates may match with edits. They use wide windows, with enough bands to retrieve the least
similar window that still qualifies. Short notices must match in full, since one word can change
their meaning. Some text window then equals a template window, so one band is guaranteed to match.
"""

import json
import math
import random
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.columns import extract_words
from assaylake.llm.license_texts import standard_templates
from assaylake.operators.joins import lookup_join
from assaylake.sources.scratch import Staged, stage

_ROWS_PER_BAND = 3
_FACTORS = [f"factor_{row}" for row in range(_ROWS_PER_BAND)]
_HASH_MASK = (1 << 31) - 1
# Maximum number of index entries to broadcast per pass over the texts: about 64 MB.
_ENTRIES_PER_PASS = 1_000_000


class WindowConfig(NamedTuple):
    """A sliding window of ``width`` word bigrams that advances by ``stride`` words."""

    width: int
    stride: int

    @property
    def shortest_template(self) -> int:
        """The minimum template length, in bigrams, that covers a full text window at any offset."""
        return self.width + self.stride - 1


NARROW = WindowConfig(width=2, stride=1)
WIDE = WindowConfig(width=12, stride=8)


def compute_num_bands(containment: float, recall: float) -> int:
    """Return the number of bands needed to reach ``recall`` for windows at this ``containment``."""
    collision_prob = (containment / (2 - containment)) ** _ROWS_PER_BAND
    return (
        math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
        if collision_prob < 1
        else 1
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    containment: float = 0.8,
    recall: float = 0.999,
    entries_per_pass: int = _ENTRIES_PER_PASS,
) -> DataFrame:
    """Return ``containment`` and ``shared_pairs`` for each ``doc_id`` and detected ``license``.

    ``templates`` holds (license, text) pairs, each text at least three words long; case and
    punctuation are ignored. A match is dropped if a better one covers all its bigrams, as the
    three-clause BSD license does for the two-clause one; ties are kept. Null, empty and unmatched
    texts produce no rows. Rows that share an id, including null, are reported together. Extra
    columns are ignored.
    """
    raw_templates = standard_templates() if templates is None else templates
    prepared = _prepare_templates(docs.sparkSession, raw_templates, containment)
    num_wide_bands = compute_num_bands(containment, recall)
    index = stage(
        _band_keys(prepared.frame, num_wide_bands, wide_stride=1)
        .where(F.col("is_wide") == (F.col("length") >= WIDE.shortest_template))
        .select("key", "template", "length")
        .distinct()
    )
    texts = docs.select("doc_id", extract_words().alias("words"))
    probes = _band_keys(texts, num_wide_bands, WIDE.stride)
    num_passes = max(math.ceil(index.rows / entries_per_pass), 1)
    shards = (
        index.frame.where(F.col("template") % num_passes == shard)
        for shard in range(num_passes)
    )
    hits = reduce(
        DataFrame.union, (probes.join(F.broadcast(shard), "key") for shard in shards)
    )

    # Align passages to a grid, so all hits for one occurrence deduplicate to one or two passages.
    grid_size = F.col("length") + F.shiftright("length", 2)
    passage_start = F.greatest(
        F.col("start") - F.col("start") % grid_size - grid_size, F.lit(0)
    )
    passage = F.array_join(F.slice("words", passage_start + 1, 3 * grid_size + 1), " ")
    candidates = hits.select("doc_id", "template", passage.alias("passage")).distinct()

    shared_bigrams = F.array_intersect("pairs", _word_bigrams(F.split("passage", " ")))
    verified = (
        lookup_join(
            candidates,
            prepared.select("template", "license", "pairs", "needed"),
            ["template"],
        )
        .withColumn("shared", shared_bigrams)
        .withColumn("containment", F.size("shared") / F.size("pairs"))
        .where(F.col("containment") >= F.col("needed"))
        .groupBy("doc_id", "template")
        .agg(F.max(F.struct("containment", "shared", "license")).alias("match"))
    )
    return _drop_subsumed_matches(verified)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], containment: float
) -> Staged:
    """Tokenize the templates and stage them with their distinct bigrams and minimum containment."""
    entries = F.from_json(F.lit(json.dumps(list(templates))), "array<array<string>>")
    entries_df = spark.range(0, 1, 1, 1).select(
        F.posexplode(entries).alias("template", "entry")
    )
    name, text = F.col("entry")[0], F.col("entry")[1]
    is_long = F.col("length") >= WIDE.shortest_template
    prepared = stage(
        entries_df.select(
            "template", name.alias("license"), extract_words(text).alias("words")
        )
        .withColumn("pairs", F.array_distinct(_word_bigrams(F.col("words"))))
        .withColumn("length", F.size("words") - 1)
        .withColumn("needed", F.when(is_long, containment).otherwise(1.0))
    )
    if too_short := prepared.frame.where(
        F.col("length") < NARROW.shortest_template
    ).first():
        raise ValueError(
            f"A wording of {too_short.license} has fewer than three words."
        )
    return prepared


def _word_bigrams(words: Column) -> Column:
    num_bigrams = F.greatest(F.size(words) - 1, F.lit(0))
    left_words = F.slice(words, 1, num_bigrams)
    right_words = F.slice(words, 2, num_bigrams)
    return F.zip_with(
        left_words, right_words, lambda left, right: F.concat_ws(" ", left, right)
    )


def _band_keys(texts: DataFrame, num_wide_bands: int, wide_stride: int) -> DataFrame:
    """Return one row per band and window of ``words``, with ``start``, ``is_wide`` and ``key``.

    Rows come from generators and keys from plain arithmetic, so whole-stage codegen fuses it all
    into one loop that never materializes a row or copies the words.
    """
    # Multiplying by an odd number permutes the 31-bit hashes.
    rng = random.Random(0)

    def make_band(is_wide: bool) -> Column:
        factors = (
            F.lit(rng.getrandbits(31) | 1).cast("bigint").alias(name)
            for name in _FACTORS
        )
        return F.struct(F.lit(is_wide).alias("is_wide"), *factors)

    narrow, *wide = (make_band(is_wide=i > 0) for i in range(num_wide_bands + 1))
    start = F.col("start")
    num_bigrams = F.size("words") - 1
    starts_wide = (start % wide_stride == 0) & (start + WIDE.width <= num_bigrams)
    bands = F.when(F.col("starts_wide"), F.array(narrow, *wide)).otherwise(
        F.array(narrow)
    )

    def hash_bigram(offset: int) -> Column:
        bigram = (F.get("words", start + offset + i) for i in (0, 1))
        hashed = F.xxhash64(*bigram).bitwiseAND(_HASH_MASK)
        return (
            hashed
            if offset < NARROW.width
            else F.when(F.col("starts_wide"), hashed).otherwise(0)
        )

    def hash_band(window: WindowConfig) -> Column:
        bigram_hashes = [F.col(f"pair_{offset}") for offset in range(window.width)]
        permuted = (
            [(h * F.col(f)).bitwiseAND(_HASH_MASK) for h in bigram_hashes]
            for f in _FACTORS
        )
        return F.xxhash64(*(F.least(*hashes) for hashes in permuted))

    last_start = F.greatest(num_bigrams - NARROW.width, F.lit(0))
    return (
        texts.withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
        .withColumn("starts_wide", starts_wide)
        .withColumns(
            {f"pair_{offset}": hash_bigram(offset) for offset in range(WIDE.width)}
        )
        .select("*", F.inline(bands))
        .withColumn(
            "key",
            F.when(F.col("is_wide"), hash_band(WIDE)).otherwise(hash_band(NARROW)),
        )
        .select(*texts.columns, "start", "is_wide", "key")
    )


def _drop_subsumed_matches(verified: DataFrame) -> DataFrame:
    """Drop matches subsumed by a better one. A document has at most one match per template."""

    def score_match(match: Column) -> Column:
        return F.array(F.size(match["shared"]), match["containment"])

    def is_subsumed(match: Column) -> Column:
        return F.exists(
            "matches",
            lambda other: (score_match(other) > score_match(match))
            & (F.size(F.array_except(match["shared"], other["shared"])) == 0),
        )

    by_document = verified.groupBy("doc_id").agg(
        F.collect_list("match").alias("matches")
    )
    filtered = by_document.select(
        "doc_id", F.inline(F.filter("matches", lambda m: ~is_subsumed(m)))
    )
    best_match = F.max(
        F.struct(F.size("shared").cast("bigint").alias("shared_pairs"), "containment")
    )
    by_license = filtered.groupBy("doc_id", "license").agg(best_match.alias("best"))
    return by_license.select(
        "doc_id", "license", "best.containment", "best.shared_pairs"
    )
