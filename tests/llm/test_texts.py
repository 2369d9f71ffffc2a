import pyarrow as pa

from assaylake.llm.texts import (
    SLICE_BYTES,
    Words,
    slice_text_batches,
    configure_arrow_batch_size,
)

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_batch_slicing_does_not_split_or_drop_texts():
    texts = ["a" * (SLICE_BYTES // 3)] * 7 + ["b" * 3 * SLICE_BYTES, "", "c"]
    batches = [
        batch["text"].to_pylist()
        for batch in slice_text_batches([pa.record_batch({"text": texts})])
    ]
    assert [text for batch in batches for text in batch] == texts
    assert all(len("".join(batch[:-1])) < SLICE_BYTES for batch in batches)


def test_blank_texts_have_no_words():
    words = Words.of(pa.array(["", " a\tb ", " ", "a"]))
    assert words.vocabulary.to_pylist() == ["a", "b"]
    assert (words.codes.tolist(), words.bounds.tolist()) == ([0, 1, 0], [0, 0, 2, 2, 3])


def test_arrow_batch_size_respects_user_override(spark):
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(BATCH_BYTES, "9m")
    for session in (default_session, custom_session):
        configure_arrow_batch_size(session)
    assert default_session.conf.get(BATCH_BYTES) == str(3 * SLICE_BYTES)
    assert custom_session.conf.get(BATCH_BYTES) == "9m"
