"""Small versions of all input tables, in which nearly every value is an edge case.

All data is synthetic, including the deliberately malformed lines.
"""

import json
import random
from pathlib import Path

from pyspark.sql.types import StructType

from starsift.schema import (
    FEED_SCHEMA,
    LEGACY_COLUMN_NAMES,
    LEGACY_REVIEWS_SCHEMA,
    LINES_SCHEMA,
    RECORD_FIELDS,
    REVIEWS_SCHEMA,
)
from tests.helpers import make_delivery, epoch_ms, make_review, write_table

HOUR_MS = 3_600_000
NEW_YEAR_MS = epoch_ms("2024-01-01")

_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n",
    "null",
    "\\N",
    "!!!",
    '"',
    "\\",
    "\xa0",
    "The",
    "a\r\nb",
]
_WORDS = [
    *[
        "great",
        "Great,",
        '"great"',
        "BROKEN",
        "don't",
        "not",
        "the",
        "refund",
        "5/5",
        "<br />",
    ],
    *["stopped working", "café", "ÉTÉ", "ΟΔΟΣ", "İyi", "😀", "\uff21"],
    *["a\u200bb", "c:\\new", "\x7f"],
]
_SEPARATORS = [" "] * 8 + [
    "  ",
    "\t",
    "\n",
    "\r\n",
    "\x0b",
    "\x1f",
    "\x85",
    "\xa0",
    "\u2028",
    "\u3000",
]
_IMAGE = {"attachment_type": "IMAGE", "large_image_url": "l.jpg", "small_image_url": ""}
_FIELD_VALUES = {
    "asin": ["A1", "A1", "A2", "a1", "", None],
    "helpful_vote": [0, 0, 1, 7, -1, 2**40, None],
    "images": [[], [], None, [_IMAGE], [_IMAGE, _IMAGE], [None], [{}]],
    "parent_asin": ["HOT"] * 8
    + [None] * 3
    + ["hot", "HOT ", "", "é", "😀", "\uff21", *"BCDEFGH"],
    "rating": [5.0, 5.0, 5.0, 4.0, 3.0, 2.0, 1.0, 1.0, 0.0, 4.5, 3.5, None],
    "timestamp": [
        *[
            None,
            0,
            -1,
            1_600_000_000,
            epoch_ms("1996-01-01") - 1,
            epoch_ms("1996-01-01"),
        ],
        *[
            epoch_ms("2022-12-31"),
            epoch_ms("2023-01-31"),
            epoch_ms("2023-12-02"),
            NEW_YEAR_MS - 1,
        ],
        *[
            NEW_YEAR_MS + step * HOUR_MS // 2 + offset_ms
            for step in range(5)
            for offset_ms in (0, 1)
        ],
    ],
    "title": ["Fine", " padded ", "", None, 'a,"b"\n'],
    "user_id": ["BUSY"] * 6 + [None, None, "busy", "", *"UVWXYZ"],
    "verified_purchase": [True, True, False, None],
}

_EDGE_CASE_LINES = [
    *[
        "",
        " \t",
        "\xa0",
        "{}",
        "null",
        "5",
        '"text"',
        '[{"rating": 5.0}]',
        "# export resumed",
    ],
    *[
        '{"rating": 5.0, "text": "cut',
        '{"text": "a"} tail',
        '{"text": "a"}{"text": "b"}',
    ],
    *[
        '{"rating": "five", "text": "kept words"}',
        '{"timestamp": 1.5}',
        '{"helpful_vote": "3"}',
    ],
    *['{"verified_purchase": 1}', '{"images": "[]"}', '{"images": {}}', '{"text": 12}'],
    *[
        '{"timestamp": 99999999999999999999}',
        '{"title": {"a": [1, true]}}',
        '{"Text": "other"}',
    ],
    *[
        '{"rating":5,"text":"a"}],"x":[1',
        '{"rating":5,"text":"a"}],"end_of_line":true} junk',
    ],
    '{"rating":5,"text":"dup","images":[{"attachment_type":"a","attachment_type":"b"}]}',
    '  {"rating": 5, "style": {"size": 2}} \t',
]
_SAVED_COUNTS = [
    *["('great', 5)", "('great', 5)", "('\"great', 3)", "('great,', 3)"],
    *['("don\'t", 4)', "('', 1)"],
    *[
        "('\",', 2)",
        "('late', '7')",
        "('less', -2)",
        "('big', 5000000000)",
        "('Great', 007)",
    ],
    *[
        r"('it\'s-\"so\"', 2)",
        r"('a\\n', 1)",
        r"('a\n\t\x7f\u200b\U0001f600', 1)",
        "(' a ', 1)",
    ],
    *[
        "",
        "not a tuple",
        "('bad', 'x')",
        "(12, 1)",
        "('cut', 1",
        "('sum', 1 + 1)",
        "('none',)",
    ],
    *[
        "('huge', 9223372036854775808)",
        "('a','1')",
        "('a', \"1\")",
        r"('\q', 1)",
        "('a'b', 1)",
    ],
]


def write(folder: Path, empty: bool = False) -> str:
    """Write all input tables to `folder`. If `empty` is set, write their schemas with no rows."""
    rng = random.Random(7)
    reviews = [make_review(3 * i - 50, **_random_record(rng)) for i in range(300)]
    reviews += [{**reviews[i % 3], "review_id": 2**40 + i} for i in range(12)]

    legacy_records = [_random_record(rng) for _ in range(30)] * 2 + reviews[:20]
    legacy_reviews = [
        {LEGACY_COLUMN_NAMES.get(name, name): value for name, value in record.items()}
        | {"legacy_id": i}
        for i, record in enumerate(legacy_records)
    ]

    review_ids = (
        [row["review_id"] for row in reviews[:25]]
        + [5000] * 20
        + list(range(5001, 5030))
    )
    hour_offsets = [0, 0, 1, 23.99, 24, 168, 168.5, 169, 400]
    feed = [
        make_delivery(
            delivery_id,
            rng.choice(review_ids),
            rng.choice(hour_offsets),
            **_random_record(rng),
        )
        for delivery_id in range(150)
    ]
    feed += rng.choices(feed, k=20) + feed[:1] * 40
    rng.shuffle(feed)

    lines = [
        json.dumps(_random_record(rng), ensure_ascii=bool(i % 2)) for i in range(150)
    ] + _EDGE_CASE_LINES
    tables = {
        "reviews": (reviews, REVIEWS_SCHEMA),
        "legacy_reviews": (legacy_reviews, LEGACY_REVIEWS_SCHEMA),
        "review_feed": (feed, FEED_SCHEMA),
        "review_lines": (list(enumerate(lines + lines[:3])), LINES_SCHEMA),
        "saved_counts": (list(enumerate(_SAVED_COUNTS)), LINES_SCHEMA),
        "stop_words": (
            [("the",), ("not",), ("don't",)],
            StructType().add("word", "string"),
        ),
    }
    for name, (rows, schema) in tables.items():
        write_table(folder / f"{name}.parquet", [] if empty else rows, schema)
    return str(folder)


def _random_record(rng: random.Random) -> dict:
    return {
        name: _random_text(rng) if name == "text" else rng.choice(_FIELD_VALUES[name])
        for name in RECORD_FIELDS
    }


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(_EDGE_CASE_TEXTS)
    fragments = (
        rng.choice(_SEPARATORS) + rng.choice(_WORDS) for _ in range(rng.randint(1, 12))
    )
    return "".join(fragments)[rng.randint(0, 1) :] + rng.choice(["", "", "  "])
