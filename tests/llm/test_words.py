import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stockroom.llm.sampling import SampleLimit, bounded_sample
from stockroom.llm.words import slices_by_bytes, split_terms, split_words
from tests.llm.support import documents, prose, words_of


def decode_words(words):
    vocabulary = words.vocabulary.to_pylist()
    return [
        [vocabulary[word_id] for word_id in words.ids[start:stop]]
        for start, stop in zip(words.offsets, words.offsets[1:])
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab É\t\n\x0b\x1c\u00a0\u0085"), min_size=1))
def test_splits_words_on_ascii_whitespace_only(texts):
    assert decode_words(split_words(pa.array(["cut off", *texts])[1:])) == [
        words_of(text) for text in texts
    ]


def test_terms_ignore_case_and_punctuation():
    texts = pa.array(["cut off", "«Élan», ÉLAN!! — don't", None, "?!"])[1:]
    assert decode_words(split_terms(texts)) == [["élan", "élan", "don", "t"], [], []]


def test_slicing_by_bytes_never_splits_a_text():
    texts = pa.array(["aa", None, "b" * 50, "cc", "dd", "ee"])
    assert [(chunk.start, chunk.stop) for chunk in slices_by_bytes(texts, 6)] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_sample_respects_limits_regardless_of_partitioning(spark):
    docs_df = documents(spark, [prose(n % 300, 20) for n in range(400)]).select("text")
    assert bounded_sample(docs_df, SampleLimit()).num_rows == 300
    assert 10 < bounded_sample(docs_df, SampleLimit(rows=40)).num_rows <= 40
    sample, repartitioned_sample = (
        bounded_sample(df, SampleLimit(text_bytes=5000))
        for df in (docs_df, docs_df.repartition(7))
    )
    assert 1500 < sum(len(text.encode()) for text in sample["text"].to_pylist()) <= 5000
    assert sample == repartitioned_sample
