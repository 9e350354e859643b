"""Small input tables covering edge cases. All data is synthetic, including the corrupt text."""

import json
import random
from datetime import date, timedelta

PADDING = [
    "",
    "",
    "",
    "",
    " ",
    "\t",
    "\r\n",
    "\xa0",
    "\u3000",
    "\x1f",
    "\x85",
    "\u2028",
]
NAMES = [
    "Alder Mill",
    "alder  mill",
    'Birch "B", Ltd',
    "Cedar\r\nYard",
    "Dune\rWorks\\",
    "#Elm",
    "\U0001f332 Fir",
    "\uff26ir",
    "Gorse " * 900,
    "Unknown Company",
    "",
    None,
]
CITIES = [
    "Ashby",
    "ashby",
    "\xc5by",
    "Bay, Upper",
    '"Cove"',
    "null",
    "Dale\nEnd",
    " ",
    None,
]
INDUSTRIES = ["Farming", "FARMING", "Caf\xe9s", "NA", "\ufeffMedia", "", None]
CHANNELS = [
    "web",
    "Web",
    "By \xa0Phone",
    "\xc9cran",
    "\U0001f4de",
    "\uff37",
    "x" * 500,
    "",
    None,
]
STATUSES = [
    "active",
    "active",
    "ACTIVE",
    "lapsed",
    "Cancelled",
    "pending",
    "in_review",
    "",
    None,
]
BAD_IDS = [
    "C1",
    "C0000001",
    "X000001",
    "C00000\u0661",
    "C000001\u200b",
    "C000000",
    "",
    None,
]
BAD_NUMBERS = [
    "NaN",
    "Infinity",
    "4d",
    "1,5",
    "1e999",
    "0x1p2",
    "0",
    "-3",
    ".",
    "",
    None,
]
BAD_TIMES = [
    "2025-02-30",
    "9999-12-31",
    "2025-1-1",
    "2025-01-01Z",
    "10:00:00",
    "soon",
    "",
    None,
]
TIME_SUFFIXES = [
    "",
    "T08:00",
    " 12:30:15",
    "T23:30:00-02:00",
    "T00:10+05:45",
    "T17:00:00.25Z",
]

_FIRST_DAY = date(2024, 9, 1)


def generate_edge_case_tables(seed):
    """Generate rows for every input table. A hot company or record id gets a third of each feed."""
    rng = random.Random(seed)

    def pad(text):
        return (
            text if text is None else rng.choice(PADDING) + text + rng.choice(PADDING)
        )

    def maybe_replace(value, replacements, keep_probability=0.9):
        return value if rng.random() < keep_probability else rng.choice(replacements)

    def skewed_id(max_id):
        return 1 if rng.random() < 1 / 3 else rng.randint(1, max_id)

    def random_date(step=1):
        return _FIRST_DAY + timedelta(rng.randrange(0, 300, step))

    def company_id(max_id):
        return pad(
            maybe_replace(f"{rng.choice('CCCc')}{skewed_id(max_id):06d}", BAD_IDS)
        )

    def random_timestamp(step=1):
        return pad(
            maybe_replace(f"{random_date(step)}{rng.choice(TIME_SUFFIXES)}", BAD_TIMES)
        )

    def record_id(prefix, max_id):
        return pad(
            maybe_replace(
                f"{prefix}{skewed_id(max_id)}", ["None", "nan", "", " ", None], 0.98
            )
        )

    def make_feed(size, make_fields):
        seqs = rng.sample(range(-size, 10 * size), size)
        return [(seq, random_date() + timedelta(40), *make_fields()) for seq in seqs]

    def make_company():
        name = maybe_replace(NAMES[0], NAMES, 0.5)
        industry = maybe_replace("Farming", INDUSTRIES, 0.5)
        city = maybe_replace("Ashby", CITIES, 0.4)
        return (
            company_id(40),
            pad(name),
            pad(industry),
            pad(city),
            random_timestamp(step=5),
        )

    def make_review():
        rating = maybe_replace(
            rng.choice(["1", "2.0", "3", "4.7", "5", "+4", ".5e1", "5.5"]), BAD_NUMBERS
        )
        return (
            record_id("R", 3000),
            company_id(44),
            pad(rating),
            random_timestamp(),
            pad(rng.choice(CHANNELS)),
        )

    def make_policy():
        amount = rng.choice(
            [f"{rng.randint(1, 99999) / 100}", "100", "1e2", "0.005", "1.115"]
        )
        premium = pad(maybe_replace(amount, BAD_NUMBERS))
        return (
            record_id("P", 300),
            company_id(44),
            premium,
            random_timestamp(),
            pad(rng.choice(STATUSES)),
        )

    def maybe_null(value):
        return maybe_replace(value, [None])

    def make_archive(size, make_row):
        rows = [make_row() for _ in range(size)]
        return rows + rng.choices(rows[:3], k=size // 3)

    def make_company_version():
        start = random_date(step=3)
        end = maybe_replace(
            start + timedelta(rng.randint(-2, 40)), [None, date(9000, 1, 1)], 0.8
        )
        keys = (rng.randint(1, 150), maybe_replace(f"C{skewed_id(45):06d}", BAD_IDS))
        attributes = (rng.choice(values) for values in (NAMES, CITIES, INDUSTRIES))
        return (
            *keys,
            *attributes,
            maybe_null(start),
            end,
            maybe_null(rng.random() < 0.3),
        )

    def make_foreign_keys():
        return (maybe_null(rng.randint(0, max_key)) for max_key in (30, 160, 6))

    return {
        "company_feed": make_feed(700, make_company),
        "review_feed": make_feed(3000, make_review),
        "policy_feed": make_feed(900, make_policy),
        "review_lines": _generate_file_lines(
            rng, "reviews", lambda: _generate_json_file(rng, make_review)
        ),
        "policy_lines": _generate_file_lines(
            rng, "policies", lambda: _generate_csv_file(rng, make_policy)
        ),
        "archive_company": make_archive(200, make_company_version),
        "archive_review": make_archive(
            200,
            lambda: (
                rng.randint(1, 999),
                record_id("A", 500),
                *make_foreign_keys(),
                maybe_null(3),
            ),
        ),
        "archive_premium": make_archive(
            200,
            lambda: (
                record_id("B", 500),
                *make_foreign_keys(),
                maybe_null(rng.randint(-9000, 9000) / 200),
            ),
        ),
        "archive_date": make_archive(
            30, lambda: (rng.randint(1, 30), maybe_null(random_date()))
        ),
        "archive_channel": make_archive(
            6, lambda: (rng.randint(1, 6), rng.choice(CHANNELS))
        ),
        "archive_status": make_archive(
            6, lambda: (rng.randint(1, 6), rng.choice(STATUSES))
        ),
    }


def _generate_file_lines(rng, path_prefix, make_file):
    """Generate one row per file line, in random order, with ``seq`` interleaved across files."""
    files = [make_file() for _ in range(24)] + [[None, " "]]
    rows = [
        (line_no * len(files) + file_no, f"{path_prefix}/{file_no}", line)
        for file_no, lines in enumerate(files)
        for line_no, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _add_noise(rng, lines, corruptions):
    if rng.random() < 0.5:
        lines = [
            rng.choice(corruptions)(line) if rng.random() < 0.4 else line
            for line in lines
        ]
    for blank in rng.choices([None, "", " \t", "\xa0"], k=2):
        lines.insert(rng.randint(0, len(lines)), blank)
    return lines


def _generate_json_file(rng, make_review):
    def make_line():
        pairs = list(
            zip(
                ["event_id", "company_id", "rating", "review_date", "channel"],
                make_review(),
            )
        )
        extras = [
            ("rating", 4),
            ("rating", True),
            ("Channel", "x"),
            ("channel", {"a": [1, None]}),
        ]
        extras += [("company_id", 12), ("rating", 2.5)]
        pairs = rng.sample(pairs + extras, rng.randint(0, 7))
        escaped = rng.random() < 0.5
        members = (
            f'"{key}": {json.dumps(value, ensure_ascii=escaped)}'
            for key, value in pairs
        )
        return " {" + ", ".join(members) + "}\t"

    corruptions = [
        lambda text: text[: len(text) // 2],
        lambda text: text.replace('"', "'"),
        lambda text: text.replace("}\t", ",}"),
        lambda text: f"[{text}]",
        lambda text: f"{text},{text}",
        lambda text: text + text,
        lambda text: text + "] x",
        lambda text: "null",
        lambda text: '{"rating": NaN}',
    ]
    return _add_noise(
        rng, [make_line() for _ in range(rng.randint(0, 12))], corruptions
    )


def _generate_csv_file(rng, make_policy):
    expected_columns = [
        "policy_id",
        "company_id",
        "premium_amount",
        "start_date",
        "status",
    ]
    header = expected_columns + rng.choice([[], [], ["remark"], ["status"]])
    header = rng.sample(header, len(header) - (rng.random() < 0.1))

    def format_field(text):
        quoted = '"' in text or "," in text or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if quoted else text

    def make_line():
        values = dict(zip(expected_columns, make_policy()))
        edge_cases = ['say "hi"', "N/A", "None", "na", "back\\"]
        fields = [
            values.get(h) or "" if rng.random() < 0.8 else rng.choice(edge_cases)
            for h in header
        ]
        return ",".join(map(format_field, fields[: rng.choice([3, 9, 9, 9])]))

    corruptions = [
        lambda t: t + ",,,,,",
        lambda t: '"' + t,
        lambda t: t + 'x"',
        lambda t: '"a"b,' + t,
    ]
    header_line = rng.choice(["", "\ufeff"]) + ",".join(map(format_field, header))
    return _add_noise(
        rng,
        [header_line, *(make_line() for _ in range(rng.randint(0, 12)))],
        corruptions,
    )
