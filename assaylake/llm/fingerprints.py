"""SpotSigs: fingerprints built from the content words that follow stop words.

Articles, prepositions and auxiliaries are common in prose and rare in menus and lists, so
signatures anchored on them capture page content rather than boilerplate (Theobald et al., 2008).
This module uses only built-in Spark functions.
"""

import math
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.columns import extract_words, sanitize_text
from assaylake.operators.joins import lookup_join
from assaylake.sources.scratch import materialize, stage

# The most common function words in each language.
_STOP_WORDS = {
    "en": "a an and are as at be by for from has have in is it of on that the this to was with",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
}
ANCHORS = frozenset(" ".join(_STOP_WORDS.values()).split())

_SIGNATURE_BITS = 48
# Each signature's posting list is compared in blocks of about this size.
_POSTINGS_PER_BLOCK = 1000
# Prevents floating-point rounding from excluding a pair that meets a bound exactly.
_EPSILON = 1e-9


class SpotMatches(NamedTuple):
    """Near-duplicate matches, with identical fingerprints grouped instead of listed as pairs.

    ``members`` maps each ``doc_id`` to its ``class_id``, the smallest ID with the same fingerprint.
    ``pairs`` has the similarity (``likeness``) of matching classes, with ``class_id < other_id``.
    """

    members: DataFrame
    pairs: DataFrame


def spot_signatures(
    text: Column | str = "text",
    anchors: Collection[str] = ANCHORS,
    chain_length: int = 2,
    distance: int = 1,
) -> Column:
    """Return a text's fingerprint: the sorted, distinct hashes of its spots.

    A spot is an anchor plus a chain of every ``distance``-th content word after it, ignoring case
    and punctuation. The result is never null or empty: without anchors, every word is an anchor,
    and without words, the only signature is the hash of the text. Null is treated as empty text.
    """
    anchor_words = sorted(anchors)

    def build_chain(tokens: Column, start: Column) -> list[Column]:
        return [
            F.get(tokens, start + step * distance - 1)
            for step in range(1, chain_length + 1)
        ]

    def build_signatures(words: Column, content_words: Column) -> Column:
        anchor_positions = F.array_compact(
            F.transform(words, lambda word, pos: F.when(word.isin(anchor_words), pos))
        )
        # Anchor n (zero-based) at position pos is preceded by pos - n content words.
        anchored = F.transform(
            anchor_positions,
            lambda pos, n: _hash_spot(words[pos], *build_chain(content_words, pos - n)),
        )
        fallback = F.transform(
            words, lambda word, pos: _hash_spot(word, *build_chain(words, pos + 1))
        )
        return (
            F.when(F.size(content_words) < F.size(words), anchored)
            .when(F.size(words) > 0, fallback)
            .otherwise(F.array(_hash_spot(sanitize_text(text))))
        )

    def words_to_signatures(words: Column) -> Column:
        content_words = F.filter(words, lambda word: ~word.isin(anchor_words))
        return _evaluate_once(
            content_words, lambda tokens: build_signatures(words, tokens)
        )

    return F.sort_array(
        F.array_distinct(_evaluate_once(extract_words(text), words_to_signatures))
    )


def format_fingerprint(signatures: Column | str) -> Column:
    """Format a fingerprint as space-separated base-36 numbers."""
    encoded = F.transform(
        signatures, lambda signature: F.conv(signature.cast("string"), 10, 36)
    )
    return F.array_join(encoded, " ")


def length_partition(size: Column, threshold: float) -> Column:
    """Bucket set sizes so that similar sets fall in the same or adjacent buckets."""
    return F.floor(F.log(size) / (_EPSILON - math.log(threshold)))


def jaccard_similarity(
    left: Column | str, right: Column | str, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or null if it is below ``threshold``.

    Skips the intersection when the set sizes alone make the threshold unreachable.
    """
    sizes = F.size(left), F.size(right)

    def similarity_from_overlap(overlap: Column) -> Column:
        jaccard = overlap / (sizes[0] + sizes[1] - overlap)
        return F.when(jaccard >= threshold, jaccard)

    passes_length_filter = F.least(*sizes) / F.greatest(*sizes) >= threshold
    return F.when(
        passes_length_filter,
        _evaluate_once(F.size(F.array_intersect(left, right)), similarity_from_overlap),
    )


def match_documents(
    docs_df: DataFrame,
    threshold: float = 0.8,
    holders_per_block: int = _POSTINGS_PER_BLOCK,
) -> SpotMatches:
    """Find all documents whose fingerprints have an exact similarity of at least ``threshold``.

    Null and empty texts are treated as equal. Rows are deduplicated by ID, keeping the maximum
    fingerprint. Rows with a null ID are dropped, and extra columns are ignored.
    """
    signatures_df = docs_df.select("doc_id", spot_signatures().alias("spots")).dropna(
        subset="doc_id"
    )
    fingerprints_df = signatures_df.groupBy("doc_id").agg(F.max("spots").alias("spots"))
    fingerprints_df = materialize(
        fingerprints_df.withColumn("digest", F.md5(format_fingerprint("spots")))
    )
    class_ids = stage(
        fingerprints_df.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    )
    members_df = lookup_join(fingerprints_df, class_ids, ["digest"])
    classes = stage(members_df.where("doc_id = class_id").select("class_id", "spots"))

    candidates_df = materialize(
        _find_candidate_pairs(classes.frame, threshold, holders_per_block)
    )
    other_classes = classes.renamed(class_id="other_id", spots="other_spots")
    joined_df = lookup_join(
        lookup_join(candidates_df, classes, ["class_id"]), other_classes, ["other_id"]
    )
    similarity = jaccard_similarity("spots", "other_spots", threshold).alias("likeness")
    pairs_df = joined_df.select("class_id", "other_id", similarity).dropna()
    return SpotMatches(members_df.select("doc_id", "class_id"), pairs_df)


def _find_candidate_pairs(
    classes_df: DataFrame, threshold: float, holders_per_block: int
) -> DataFrame:
    """Find pairs in the same or adjacent length buckets that pass a rarest-first prefix filter."""
    postings_df = classes_df.select("class_id", F.explode("spots").alias("spot"))
    shared_spots = stage(postings_df.groupBy("spot").count().where("count > 1"))
    postings_by_class = lookup_join(
        postings_df, shared_spots, ["spot"], "left"
    ).groupBy("class_id")
    ranked_df = postings_by_class.agg(
        F.sort_array(F.collect_list(F.struct("count", "spot"))).alias("ranked")
    )

    size = F.size("ranked")
    prefix = F.slice(
        "ranked", 1, (size - F.ceil(size * threshold - _EPSILON) + 1).cast("int")
    )
    index_df = materialize(
        ranked_df.select("class_id", size.alias("size"), F.inline(prefix))
        .dropna(subset="count")
        .withColumn("partition", length_partition(F.col("size"), threshold))
    )
    num_blocks = F.ceil(F.count("*") / holders_per_block).alias("blocks")
    index_df = lookup_join(
        index_df, stage(index_df.groupBy("spot").agg(num_blocks)), ["spot"]
    )
    salted_df = index_df.withColumn(
        "block", F.pmod(F.xxhash64("class_id"), F.col("blocks"))
    )
    probes_df = (
        index_df.withColumnsRenamed({"class_id": "probe_id", "size": "probe_size"})
        .withColumn(
            "partition", F.explode(F.array("partition", F.col("partition") + 1))
        )
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    probe_is_smaller = F.array("probe_size", "probe_id") < F.array("size", "class_id")
    passes_length_filter = F.col("probe_size") / F.col("size") >= threshold
    pairs_df = probes_df.join(salted_df, ["spot", "partition", "block"]).where(
        probe_is_smaller & passes_length_filter
    )
    id_cols = "probe_id", "class_id"
    return (
        pairs_df.select(F.least(*id_cols), F.greatest(*id_cols))
        .toDF("class_id", "other_id")
        .distinct()
    )


def _hash_spot(*words: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*words), 64 - _SIGNATURE_BITS)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, preventing Spark from recomputing ``value`` per array element."""
    return F.transform(F.array(value), func)[0]
