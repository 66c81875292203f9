"""Small synthetic test data sets with deliberately malformed and edge-case rows."""

import json
import random
from datetime import datetime, timedelta
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

from termselect.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "ARRAY<INT>": pa.list_(pa.int32()),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

START_TIME = datetime(2019, 10, 3)
MAIN_CATEGORIES = ["Audio", "Garden", "apps", "Épicerie"]
EDGE_CASE_CATEGORIES = [
    None,
    "",
    " ",
    "AUDIO",
    "Garden ",
    'it\'s "new" ${x}\\',
    "￮",
    "😀",
]
WORDS = ["".join(letters) for letters in product("bdfgklmnprst", "aeiou", "lmnrs")]
EDGE_CASE_WORDS = [
    "Straße",
    "STRASSE",
    "ΟΔΟΣ",
    "ﬁn",
    "İ",
    "ß",
    "😀😀",
    "𐐀𐐨",
    "ｚｚ",
    "it’s",
    "<br/>",
    "x^y",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "123 ... a",
    "the AND",
    "line\nbreak\ttab\x1fend\xa0it",
]
STOP_WORDS = ["the", "the", "and", "", "Bal", " bam", "ß", "o'", "dil", "x"]

EDGE_CASE_LINES = [
    "",
    " \t",
    "{bad",
    "{'category': 'Audio'}",
    '{"category": "Audio", "reviewText": "cut off',
    '{"category": "Audio"} junk',
    '{"category": "Audio"}]',
    '{"category": "Audio"}{"category": "Garden"}',
    '{"category": "Audio"},{"category": "Garden"}',
    '{"category": "Audio",}',
    '{"category": "Audio", "summary": "raw\ttab"}',
    '[{"category": "Audio"}]',
    "null",
    "7",
    '"text"',
    "{}",
    '{"Category": "Audio", "reviewText": "wrong case"}',
    '{"review": {"category": "Audio", "reviewText": "nested"}}',
    '{"category": 0, "reviewText": "zero", "overall": "five", "unixReviewTime": 1.5}',
    '{"category": false, "reviewText": "false", "overall": NaN, "unixReviewTime": "noon"}',
    '{"category": "0", "reviewText": "quoted zero", "overall": 4, "reviewerID": 12}',
    '{"category": "Audio", "category": "Garden", "reviewText": "doubled key"}',
    '{"category": "Audio", "category": null, "reviewText": "withdrawn"}',
    '{"category": "Audio", "reviewText": ["not", "text"]}',
    '{"category": "Audio", "reviewText": true}',
    ' \t{"category": "\\u00c9picerie", "reviewText": "comma, ] in \\ud83d\\ude00\\ud83d\\ude00"} ',
]


def write_data_set(folder, **rows_by_table):
    """Write each table to Parquet from row dicts. Omitted tables are empty, omitted columns null."""
    for name, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(", ")]
        schema = pa.schema(
            [(column, ARROW_TYPES[sql_type]) for column, sql_type in fields]
        )
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            table_path(folder, name),
        )
    return str(folder)


def make_review(review_id, category, text, **fields):
    """Build a ``reviews`` row whose timestamps default to ``review_id`` days after ``START_TIME``."""
    timestamp = START_TIME + timedelta(days=review_id)
    return {
        "review_id": review_id,
        "category": category,
        "review_text": text,
        "reviewed_at": timestamp,
        "received_at": timestamp,
        **fields,
    }


def _generate_labelled_text(rng):
    category = rng.choice(MAIN_CATEGORIES * 8 + EDGE_CASE_CATEGORIES)
    if rng.random() < 0.08:
        return category, rng.choice(EDGE_CASE_TEXTS)
    category_index = (
        MAIN_CATEGORIES.index(category) if category in MAIN_CATEGORIES else 4
    )
    words = rng.choices(
        WORDS[category_index * 12 : category_index * 12 + 16], k=rng.randint(1, 5)
    )
    words += rng.choices(
        WORDS + EDGE_CASE_WORDS * 3 + ["the", "And"] * 20, k=rng.randint(0, 14)
    )
    if rng.random() < 0.15:
        words += rng.choice([["new", "york"], ["rio", "de", "janeiro"], ["rio", "de"]])
    return category, rng.choice([" ", ", ", "-", "2"]).join(words)


def _reviews(rng):
    delays = [timedelta(hours=hours) for hours in (-5, 0, 0, 0, 24, 168, 900)]
    delays.append(timedelta(hours=168, microseconds=1))
    rows = []
    for review_id in range(-20, 280):
        received_at = START_TIME + timedelta(
            days=rng.choice([*range(0, 160, 4), 830, 860])
        )
        rows.append(
            make_review(
                review_id,
                *_generate_labelled_text(rng),
                product_id=rng.choice([None, 1, 1, 1, *range(2, 12)]),
                reviewer_id=rng.choice([None, 7, 7, 7, *range(40)]),
                summary=rng.choice([None, "", "Fine"]),
                overall=rng.choice(
                    [None, float("nan"), 0, 1, 1, 2, 3, 4, 4.5, 5, 5, 5]
                ),
                helpful=rng.choice([None, [], [None, 2], [0, 0], [3, 1], [3, 9]]),
                reviewed_at=(
                    None if review_id % 31 == 0 else received_at - rng.choice(delays)
                ),
                received_at=received_at,
            )
        )
    rows.append(make_review(301, "Silent", None))
    rows.append(make_review(302, "Garden", " ".join(WORDS * 10) + " lastword"))
    rows.append(make_review(303, "Hermit", "unshared wording"))
    rows += rng.sample(rows, 20)
    # Simulate data skew: duplicates of one review make up a third of the table.
    rows += [
        make_review(304, "apps", "bal spam bem the", overall=1.0, product_id=1)
    ] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_changes(rng):
    rows = []
    for change_id in range(120):
        is_delete = rng.random() < 0.3
        category, text = (None, None) if is_delete else _generate_labelled_text(rng)
        rows.append(
            {
                "change_id": change_id,
                "review_id": rng.choice([*range(30), 301, 303, 304, 900, 901]),
                "change_type": "delete" if is_delete else "upsert",
                "category": (
                    "Fresh" if change_id % 17 == 0 and not is_delete else category
                ),
                "review_text": text,
                "changed_at": START_TIME + timedelta(days=rng.randint(0, 3)),
                "received_at": START_TIME + timedelta(days=rng.randint(3, 30)),
            }
        )
    return rows + rng.sample(rows, 15)


def _make_line_rows(lines, file_names, rng):
    return [
        {"line_id": line_id, "file_name": rng.choice(file_names), "line": line}
        for line_id, line in enumerate(lines)
    ]


def generate_tables():
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(1)
    json_lines = [
        json.dumps(dict(zip(["category", "reviewText"], _generate_labelled_text(rng))))
        for _ in range(90)
    ]
    text_lines = [
        (_generate_labelled_text(rng)[1] or "").replace("\n", " ") for _ in range(40)
    ]
    archive_sizes = {
        "Audio": 90_000_001,
        "Garden": 60_000_007,
        "apps": 10_000_019,
        "Retired": 0,
    }
    statistics = {
        "archive": archive_sizes,
        "previous": {"Audio": 20, "Garden": 0, "Épicerie": 4, "Retired": 9},
        "pilot": {"Silent": 1, "": 2, "Retired": 0},
        "empty": {},
    }
    subtotals = [
        ("everywhere", name, size) for name, size in archive_sizes.items() if size
    ]
    subtotals += [
        ("perfect", "apps", archive_sizes["apps"]),
        *[("twice", "Audio", 5)] * 2,
    ]
    subtotals += [
        (rng.choice(WORDS), rng.choice(MAIN_CATEGORIES), 1 + 10 ** rng.randint(0, 6))
        for _ in range(500)
    ]
    documents = [_generate_labelled_text(rng) for _ in range(80)]
    sources = [None, "", "a", "b", "c"]
    return {
        "reviews": _reviews(rng),
        "review_changes": _generate_changes(rng),
        "review_lines": _make_line_rows(
            json_lines + json_lines[:5] + EDGE_CASE_LINES,
            ["a.json", "_b c.json", ".d=%[1]*.gz"],
            rng,
        ),
        "text_lines": _make_line_rows(
            text_lines + text_lines[:3], ["one.txt", "_two.txt"], rng
        ),
        "archive_counts": [
            dict(zip(["term", "category", "n_docs"], row)) for row in subtotals
        ],
        "stop_words": [{"word": word} for word in STOP_WORDS],
        "category_stats": [
            {"stats_name": name, "stats_json": json.dumps(sizes, indent=1)}
            for name, sizes in statistics.items()
        ],
        "category_families": [
            {"category": "Audio", "family": "Devices"},
            {"category": "apps", "family": "Devices"},
            {"category": "Garden", "family": "Audio"},
            {"category": "Silent", "family": None},
            {"category": "Retired", "family": "Shed"},
        ],
        "documents": [
            {
                "doc_id": doc_id,
                "lang": lang,
                "text": text,
                "source": rng.choice(sources),
            }
            for doc_id, (lang, text) in enumerate(documents)
        ],
        "labels": [
            {"doc_id": doc_id, "quality": rng.choice([None, 0, 1]), "toxic": doc_id % 2}
            for doc_id in range(30, 100)
        ],
    }
