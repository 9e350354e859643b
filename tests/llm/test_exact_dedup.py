import random
import re
from collections import defaultdict

from starmart.llm import queries
from starmart.llm.definitions import EXACT_DUPLICATES_SQL
from starmart.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpora import documents
from tests.support import assert_same_rows

RESULT = ["doc_id", "keep_id", "group_size", "kept"]


def test_query_matches_reference_sql(spark, medium_data, duck):
    assert_same_rows(
        queries.exact_duplicates(spark, medium_data), duck(EXACT_DUPLICATES_SQL)
    )


def test_distinguishes_texts_that_differ_at_any_offset(spark, cluster_like):
    base = "é" * 6000
    boundaries = [0, 15, 16, 17, 271, 272, 273, 4367, 4368, 5999]
    texts = [base[:offset] + "è" + base[offset + 1 :] for offset in boundaries] * 2
    texts += [base[:offset] for offset in boundaries] * 2 + [base] * 40
    texts += ["a b", "a \t\r\n b", "a\x0bb", " a b", "a b ", "a b\n\n"]
    texts += ["a\xa0b", "A b", "a\x00", "a"]
    random.Random(1).shuffle(texts)
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[ \t-\r]+", " ", text)].append(doc_id)
    expected = [
        (id_, ids[0], len(ids), id_ == ids[0]) for ids in groups.values() for id_ in ids
    ]
    assert_same_rows(
        mark_exact_duplicates(documents(spark, texts)).select(RESULT), expected
    )


def test_handles_edge_case_rows(odd_docs):
    rows = mark_exact_duplicates(odd_docs).collect()
    assert sorted((row.doc_id, row.keep_id) for row in rows) == list(
        {-9: -9, 1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8}.items()
    )
    assert [row.text for row in rows if row.doc_id == 6] == ["kaki two"]
    assert {row["a.b"] for row in rows} == {"mine"}


def test_handles_empty_input(no_docs):
    assert drop_exact_duplicates(no_docs).collect() == []
