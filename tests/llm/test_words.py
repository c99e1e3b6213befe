import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linkwake.llm.batches import chunk_slices, merge_spans, segment_sums
from linkwake.llm.words import ALPHANUMERIC_OR_PUNCTUATION, split_words
from tests.llm.corpora import runs, words_of

TEXTS = st.lists(
    st.none() | st.text("ab é\n\x00", max_size=60) | st.text("a ", max_size=60),
    max_size=6,
)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_fingerprints_and_codes_uniquely_identify_ngrams_and_words(texts, size):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    ngrams = [ngram for text in texts for ngram in runs(words_of(text), size)]
    fingerprints = words.fingerprints(words.windows(size)[0], size).tolist()
    assert (
        len(set(zip(ngrams, fingerprints, strict=True)))
        == len(set(ngrams))
        == len(set(fingerprints))
    )
    all_words = [word for text in texts for word in words_of(text)]
    assert (
        len(set(zip(all_words, words.codes(), strict=True)))
        == len(set(all_words))
        == len(set(words.codes()))
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_spaced_normalizes_whitespace(texts):
    buffer, offsets, _ = split_words(pa.array(texts, pa.string())).spaced(indent=2)
    actual = [
        buffer[start:end].tobytes().decode() for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [
        "  " + "".join(f"{word} " for word in words_of(text)) for text in texts
    ]


def test_tokenizes_punctuation_separately():
    tokens = split_words(pa.array(["Sale!!! now,é"]), ALPHANUMERIC_OR_PUNCTUATION)
    assert [tokens.data[a:b].decode() for a, b in zip(tokens.starts, tokens.ends)] == [
        "Sale",
        "!!!",
        "now",
        ",",
        "é",
    ]


def test_chunks_cover_all_rows_without_splitting_them():
    texts = pa.array(["a" * 400_000] * 7 + [None, "b" * 3_000_000, ""])
    chunks = chunk_slices(texts)
    assert (
        len(chunks) > 2
        and pa.concat_arrays([texts[chunk] for chunk in chunks]) == texts
    )


def test_segment_sums_and_merge_spans():
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
    merged = merge_spans(
        np.array([4, 0, 1, 6, 9]), np.array([6, 4, 2, 8, 10]), np.array([0, 0, 0, 1, 1])
    )
    assert np.array(merged).T.tolist() == [[0, 6, 0], [6, 8, 1], [9, 10, 1]]
