from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.agendas import MergeTable


def naive_bpe_merge(word, ranks):
    symbols = list(word)
    while True:
        pairs = [left + right for left, right in zip(symbols, symbols[1:])]
        candidates = [
            (ranks[pair], index) for index, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            return symbols
        _, index = min(candidates)
        symbols[index : index + 2] = [pairs[index]]


@settings(deadline=None, max_examples=300)
@given(
    ranks=st.dictionaries(
        st.text("ab語", min_size=2, max_size=4), st.integers(1, 3), max_size=40
    ),
    words=st.lists(st.text("ab語", min_size=1, max_size=15)),
)
def test_batch_merge_matches_naive_bpe_with_tied_ranks(ranks, words):
    vocab = {token: token_id for token_id, token in enumerate([*"ab語", *ranks])}
    expected = [
        [vocab[token] for token in naive_bpe_merge(word, ranks)] for word in words
    ]
    assert MergeTable(vocab, ranks).merge(words) == expected
