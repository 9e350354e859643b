import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import batches
from starmart.llm.tables import sample_per_label
from starmart.llm.vocabulary import NUM_SHAPES, Vocabulary
from starmart.llm.words import Words, as_written, count_words, letters, shingle_sets

TEXTS = st.lists(st.text("abAÉé😀\x00 \t\n\xa0", max_size=30), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_and_offsets_match_regex(texts):
    words = Words.of(texts, as_written())
    decoded_words = [words.vocabulary[code] for code in words.codes]
    assert list(zip(words.owners, words.starts, words.ends, decoded_words)) == [
        (text_index, *match.span(), match[0])
        for text_index, text in enumerate(texts)
        for match in re.finditer(r"[^ \t-\r]+", text)
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashing_preserves_intersection_sizes(texts, length):
    def build_shingles(text):
        words = re.findall(r"[^ \t-\r]+", text.replace("A", "a"))
        return {
            tuple(words[n : n + length]) for n in range(max(1, len(words) - length + 1))
        } - {()}

    hashed = [set(hashes) for hashes in shingle_sets(texts, length)]
    expected = list(map(build_shingles, texts))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_slices_cover_all_texts_without_splitting_any(monkeypatch):
    monkeypatch.setattr(batches, "_SLICE_BYTES", 5)
    slices = [
        texts
        for _, texts in batches.iter_text_slices(
            pa.array(["abc", None, "x" * 40, "é", "d"])
        )
    ]
    assert len(slices) > 1 and sum(slices, []) == ["abc", "", "x" * 40, "é", "d"]


def test_replaces_invalid_utf8():
    assert next(batches.iter_text_slices(pa.array([b"a\xff"])))[1] == [
        "a\N{REPLACEMENT CHARACTER}"
    ]


def test_distinguishes_oov_words_by_shape():
    known_id, *shape_ids = Vocabulary(["the"]).symbols(
        ["the", "cat", "dog", "Cat", "CAT", "cat.", "c4t"]
    )
    assert (
        known_id == NUM_SHAPES
        and shape_ids[0] == shape_ids[1]
        and len(set(shape_ids)) == 5
    )


def test_word_counts(spark):
    rows = [("x", "A a, b"), ("x", "a"), ("y", "b"), ("y", None)]
    counts_df = count_words(
        spark.createDataFrame(rows, "label string, text string"), letters
    )
    assert sorted(counts_df.collect()) == [
        ("x", "a", 3, 2),
        ("x", "b", 1, 1),
        ("y", "b", 1, 1),
    ]


def test_stratified_sample_is_bounded_per_label_and_keeps_rare_labels(spark):
    label_expr = "CASE WHEN id < 5 THEN 'rare' WHEN id > 9 THEN 'common' END AS label"
    sample_df, counts = sample_per_label(
        spark.range(5000).selectExpr("id AS doc_id", label_expr), 200
    )
    sizes = dict(sample_df.groupBy("label").count().collect())
    assert counts == {"common": 4990, "rare": 5}
    assert sizes.pop("rare") == 5 and 150 < sizes.pop("common") < 250 and not sizes
