"""Small test corpora. All text is synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni mu ma ra ri".split(),
    "bb": "sch ung ber ein keit ver ö ü pf tz".split(),
    "cc": "жи ло ма ст ов ри не чу ще ды".split(),
}

# Column names that operators use internally or in their output, plus two that need quoting.
CLASHING_COLUMNS = (
    "id row rate score kept label count digest size text_sha256 keep_id group_size n_tokens ids "
    "copies posteriors lang_pred matches license p_value passages host tree own wave a.b c`d"
).split()


def generate_words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(10**9)}"
    return edited


def documents(spark, texts, langs=None, first_id=0):
    langs = langs or ["aa"] * len(texts)
    rows = [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, (text, lang) in enumerate(zip(texts, langs), first_id)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name.replace('`', '``')}`" for name in CLASHING_COLUMNS)
    )


def edge_case_rows() -> list[tuple]:
    """Return document rows that cover edge cases.

    Includes nulls in every column, empty, blank and very long texts, and duplicate rows and ids.
    """
    rng = random.Random(5)
    base_text, other_text, long_text = (
        " ".join(generate_words(rng, n)) for n in (60, 60, 120_000)
    )
    return [
        (1, None, "aa", "web", None),
        (2, "", None, "web", 0),
        (3, " \t\n", "aa", None, 3),
        (4, base_text, "aa", "web", 1),
        (4, base_text, "aa", "web", 1),
        (5, base_text, None, None, None),
        (None, other_text, "aa", "web", 1),
        (6, "kaki one", "aa", "web", 1),
        (6, "kaki two", "aa", "web", 1),
        (7, long_text, "aa", "web", 1),
        (8, long_text + " kata", "aa", "web", 1),
        (-9, "12 + 34 \x00 😀", "aa", "web", 1),
    ]


def brute_force_components(ids, edges) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using label propagation."""
    labels = {node: node for node in ids}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels
