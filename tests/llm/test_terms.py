"""Check that term hashing preserves the number of words and stems shared by any two texts."""

import unicodedata
from itertools import groupby, product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablesync.llm.terms import STEM_LENGTHS, CHUNK_BYTES, extract_term_sets
from tests.llm.support import EDGE_CASE_DOCUMENTS


def plain_terms(text):
    runs = groupby(text or "", lambda char: unicodedata.category(char)[0] in "LMN")
    words = [
        "".join(char.lower()[0] for char in run) for is_word, run in runs if is_word
    ]
    return {(size, word[:size]) for word in words for size in (None, *STEM_LENGTHS)}


def hash_terms(texts):
    return extract_term_sets(pa.array(texts, pa.binary())).to_pylist()


def assert_same_overlaps(texts):
    hashes_and_terms = list(
        zip(hash_terms(texts), map(plain_terms, texts), strict=True)
    )
    assert all(len(hashes) == len(terms) for hashes, terms in hashes_and_terms)
    for (hashes, terms), (other_hashes, other_terms) in product(
        hashes_and_terms, repeat=2
    ):
        assert len(set(hashes) & set(other_hashes)) == len(terms & other_terms)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text("abAÉé1́字 ,\n😀", max_size=40) | st.text(), max_size=6
    )
)
def test_preserves_term_overlap_for_arbitrary_texts(texts):
    assert_same_overlaps(texts)


def test_preserves_term_overlap_for_edge_case_texts():
    assert_same_overlaps([text for _, text, _ in EDGE_CASE_DOCUMENTS])


def test_words_are_not_split_at_chunk_boundaries():
    boundary_text = " " * (CHUNK_BYTES - 3) + "éléphant"
    long_word = "x" * 3 * CHUNK_BYTES
    assert_same_overlaps(
        ["ÉLÉPHANT", boundary_text, long_word, f"{long_word}y", f"a {long_word} a"]
    )


def test_invalid_utf8_bytes_separate_words():
    # The corrupted text is synthetic test data.
    corrupted_hashes, valid_hashes = hash_terms([b"left\xffright", b"right left"])
    assert corrupted_hashes == valid_hashes
