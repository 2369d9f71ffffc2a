"""Labelled texts for model training, either in full or as a bounded stratified sample."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake import settings
from assaylake.llm.columns import sanitize_text
from assaylake.operators.joins import fits_broadcast, lookup_join
from assaylake.sources.scratch import materialize, stage


def get_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, classes: Sequence[int]
) -> DataFrame:
    """Return the ``text`` and ``label`` of every labelled document, with a ``weight`` of 1.

    Skips labels that are null, not in ``classes`` or for unknown documents. Deduplicates by ID,
    keeping the maximum label and text. If the labels can be broadcast, texts are re-read from
    ``docs_df`` on each use, and only those with duplicate IDs are shuffled.
    """
    labels_by_id = _filter_valid_labels(labels_df, label_col, classes).groupBy("doc_id")
    id_counts_df = docs_df.groupBy("doc_id").agg(F.count("*").alias("copies"))
    doc_labels = stage(
        labels_by_id.agg(F.max("label").alias("label")).join(id_counts_df, "doc_id")
    )
    labelled_df = lookup_join(
        docs_df.select("doc_id", "text"), doc_labels, ["doc_id"]
    ).withColumn("text", sanitize_text())
    if not fits_broadcast(doc_labels):
        labelled_df = materialize(labelled_df)
    unique_df = labelled_df.where(F.col("copies") == 1).drop("copies")
    duplicates_by_id = labelled_df.where(F.col("copies") > 1).groupBy("doc_id", "label")
    deduplicated_df = unique_df.unionByName(
        duplicates_by_id.agg(F.max("text").alias("text"))
    )
    return deduplicated_df.select("text", "label", F.lit(1.0).alias("weight"))


def sample_labelled_texts(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    classes: Sequence[int],
    max_per_class: int,
) -> DataFrame:
    """Materialize a sample of ``text`` and ``label`` with at most ``max_per_class`` rows per label.

    Selects the documents with the lowest ``draw``, a hash of their ID. ``weight`` is the number of
    labelled documents each row represents. Skips labels that are null, not in ``classes`` or for
    unknown documents. Deduplicates by ID, keeping the maximum label and text.
    """
    valid_df = _filter_valid_labels(labels_df, label_col, classes).join(
        docs_df.select("doc_id"), "doc_id", "semi"
    )
    doc_labels_df = materialize(
        valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    class_counts = dict(doc_labels_df.groupBy("label").count().collect())
    strata = (
        doc_labels_df.where(F.col("label") == label)
        .withColumn("draw", F.xxhash64("doc_id"))
        .withColumn(
            "weight", F.lit(max(class_counts.get(label, 0) / max_per_class, 1.0))
        )
        .orderBy("draw")
        .limit(max_per_class)
        for label in classes
    )
    sample_df = F.broadcast(reduce(DataFrame.union, strata))
    labelled_df = docs_df.select("doc_id", "text").join(sample_df, "doc_id")
    deduplicated_df = labelled_df.groupBy("draw", "label", "weight").agg(
        F.max(sanitize_text()).alias("text")
    )
    num_partitions = settings.get_shuffle_partitions(docs_df.sparkSession)
    return materialize(deduplicated_df.repartition(num_partitions, "draw"))


def _filter_valid_labels(
    labels_df: DataFrame, label_col: str, classes: Sequence[int]
) -> DataFrame:
    int_labels_df = labels_df.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    )
    return int_labels_df.where(F.col("label").isin(*classes))
