"""Queries that run the corpus operators with production settings on a data directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.grading import fit_grade_model, grade_documents
from assaylake.llm.jaccard_join import jaccard_components
from assaylake.llm.license_scan import scan_licenses
from assaylake.llm.mixing import Mix, assign_cyclic_weights
from assaylake.llm.packing import SEQUENCE_LENGTH, tokenize_and_split, pack_pieces
from assaylake.llm.secret_scan import KINDS, scan_secrets
from assaylake.llm.texts import configure_arrow_batch_size
from assaylake.llm.token_counts import count_tokens
from assaylake.llm.top_k import quantize, top_k
from assaylake.sources.tables import read_table, table_path

_PATTERN_KINDS = ["assign", "access", "hex"]
# Quality grades for labeled documents.
_JUNK, _READABLE, _READABLE_AND_CIVIL = range(3)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configure the session for long texts and read the corpus (``doc_id``, ``text``, ``source``, etc.)."""
    configure_arrow_batch_size(spark)
    return read_table(spark, table_path(data_dir, "documents"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels, excluding the holdout set."""
    return read_table(spark, table_path(data_dir, "labels")).where(~is_held_out())


def is_held_out() -> Column:
    """Flag the 20% of document ids held out from training for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the placement of each document piece, with its token ids replaced by a checksum."""
    pieces = tokenize_and_split(docs).withColumn("ids", F.crc32("ids"))
    return pack_pieces(pieces.withColumnRenamed("ids", "ids_crc32"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, returning one row per piece."""
    return packing_manifest(read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return secret counts, a digest of the pattern matches, and all secret spans per document.

    A pattern's span covers the full match, so an assignment's span starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    def to_span(secret: Column) -> Column:
        start = F.coalesce(secret["match_start"], secret["start"]).alias("start")
        kind_order = F.array_position(F.lit(KINDS), secret["kind"]).alias("place")
        return F.struct(
            start, kind_order, secret["kind"].alias("kind"), secret["end"].alias("end")
        )

    def format_spans(secrets: Column) -> Column:
        ordered = F.sort_array(F.transform(secrets, to_span))
        spans = F.transform(
            ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_secrets, _PATTERN_KINDS),
        F.sha2(format_spans(filter_by_kind(*_PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("weak"),
        count_secrets("strong"),
        F.array_min("secrets.bits").alias("weakest_bits"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 1, 2 and 3."""
    docs = read_documents(spark, data_dir)
    return Mix.plan(docs, assign_cyclic_weights(docs)).decisions().drop("budget")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the top five other vectors by quantized inner product."""
    vectors = quantize(read_table(spark, table_path(data_dir, "embeddings")))
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade: 0 (junk), 1 (readable), 2 (readable and non-toxic).

    ``tail_probability`` is the probability of being at least readable, and ``keep`` thresholds it.
    """
    docs = read_documents(spark, data_dir)
    readable_grade = F.when(F.col("toxic") == 1, _READABLE).when(
        F.col("toxic") == 0, _READABLE_AND_CIVIL
    )
    grade = F.when(F.col("quality") == 0, _JUNK).when(
        F.col("quality") == 1, readable_grade
    )
    labels = read_training_labels(spark, data_dir).select(
        "doc_id", grade.alias("grade")
    )
    graded = grade_documents(
        docs, fit_grade_model(docs, labels, _READABLE_AND_CIVIL), _READABLE
    )
    keep = (F.col("tail_probability") >= 0.5).alias("keep")
    return graded.select(
        "doc_id", is_held_out(), "expected_grade", "tail_probability", keep
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging documents longer than one sequence."""
    return count_tokens(read_documents(spark, data_dir)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit"),
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates (Jaccard >= 0.85 on four-word shingles)."""
    return jaccard_components(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the standard licenses declared in each document."""
    return scan_licenses(read_documents(spark, data_dir))
