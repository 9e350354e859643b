import math
import random
import zlib

import pytest

from starmart.llm import queries
from starmart.llm.language import (
    LanguageProfiles,
    drop_unidentified,
    identify_languages,
)
from tests.llm.corpora import documents, edge_case_rows, generate_words


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(1)
    langs = ["aa", "bb", "cc"] * 10
    texts = [" ".join(generate_words(rng, 50, lang)) for lang in langs]
    return LanguageProfiles.fit(documents(spark, texts, langs), profile_size=200)


def test_backoff_matches_hand_computed_scores(spark):
    docs_df = documents(spark, ["ab ab ab cd", "cd xy"], ["one", "two"])
    scores, is_known = LanguageProfiles.fit(docs_df, longest_gram=2).score_words(
        ["cd", "aq", "qbq", "q"]
    )
    assert is_known.tolist() == [True, True, True, False]
    assert scores[0] == pytest.approx(
        [math.log(1 / 4), math.log(1 / 2)]
    )  # Whole-word match.
    assert scores[1, 0] == pytest.approx(
        math.log(3 / 12)
    )  # Backs off to its only known bigram, " a".
    assert scores[2, 0] == pytest.approx(
        math.log(3 / 8)
    )  # Backs off to its only known unigram.
    assert scores[1, 1] < scores[1, 0] and scores[3].tolist() == [0, 0]


def test_identifies_unseen_words_by_character_ngrams(profiles):
    texts = ["KATIKUNAMURARI!", "schungbereinkeitver", "жиломастоврине", "日本語"]
    languages, scores = profiles.identify(texts)
    assert list(languages) == ["aa", "bb", "cc", "aa"]
    assert min(scores[:3]) > 0.5 and scores[3] == 0


def test_identification_uses_full_text(profiles):
    rng = random.Random(2)
    text = " ".join(generate_words(rng, 3000, "aa") + generate_words(rng, 9000, "cc"))
    assert list(profiles.identify([text])[0]) == ["cc"]


def test_profile_size_is_bounded(profiles):
    assert 500 < len(profiles.words) <= 3 * 200


def test_handles_edge_case_rows(odd_docs):
    rows = identify_languages(odd_docs, LanguageProfiles.fit(odd_docs)).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        has_letters = row.doc_id not in (1, 2, 3, -9)
        assert (row.lang_pred, row.score > 0) == (
            "aa" if has_letters else "und",
            has_letters,
        )


def test_handles_empty_input(spark, no_docs, profiles):
    empty_profiles = LanguageProfiles.fit(no_docs)
    docs_df = documents(spark, ["kata", "12"])
    assert {
        row.lang_pred for row in identify_languages(docs_df, empty_profiles).collect()
    } == {"und"}
    assert [
        row.text for row in drop_unidentified(docs_df, empty_profiles).collect()
    ] == ["kata"]
    assert identify_languages(no_docs, profiles).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, medium_data, duck):
    true_langs = dict(duck("SELECT doc_id, lang FROM documents"))
    rows = queries.document_languages(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_langs) and sum(is_correct) > 0.98 * len(is_correct)
