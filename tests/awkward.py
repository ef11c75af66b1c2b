"""Small test tables of mostly edge cases: nulls, blanks, boundary values, very large numbers and malformed JSON.

All data here is synthetic, including the corrupted text.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.support import START, at, make_response

ABSENT = object()
INT_MAX = 2**31 - 1

APP_IDS = [-3, 0, *range(1, 700), 2**31 + 5, 2**53 + 1, 2**62]
FLAGS = [True, True, False, None]
PLATFORM_FLAGS = ["platforms_windows", "platforms_mac", "platforms_linux"]
TYPES = ["game"] * 14 + ["GAME", "game ", "dlc", "music", "", None]
TITLES = [
    "Quiet Harbor",
    "Pixel Story",
    "Solo Run",
    "RETRO 🎲",
    "Lantern",
    "工房",
    "Orchard",
    "Small World",
] * 2 + [
    "",
    "  ",
    "\tPadded\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "Demon Hunt",
    "Toadstool",
    "A DLC",
    "!!!a",
    "a!",
    'Quote " and \\ slash\n',
    "é" * 500,
    "🎲" * 501,
]
DESCRIPTIONS = [
    None,
    "",
    "x",
    "🎲" * 9,
    "ten letter",
    "A long enough text.",
    "é" * 1000,
    "d" * 1001,
]
GENRES = ["Indie"] * 8 + ["Action"] * 4 + ["RPG", "Casual", "Puzzle"] * 2
GENRES += [
    "indie",
    "INDIE",
    "Indie ",
    "Indie Arcade",
    "Independent",
    "Other",
    "Unknown",
]
GENRES += ["", " ", None, "ｚ", "𝒜", "a, b"]
CATEGORIES = [
    "Single-player",
    "Co-op",
    "Cloud",
    "puzzle",
    "Puzzle",
    "Indie Spotlight",
    "",
    None,
]
COMPANIES = [f"Studio {number}" for number in range(60)] + ["Hub"] * 12
COMPANIES += ["Team North", "Bivalve", "SONY", "Giant", "giant", "Titan", " Titan "]
COMPANIES += ["", "  ", "\t", None, None, "ｚ", "𝒜"]
PRICES = [
    None,
    None,
    0,
    0,
    1,
    49,
    50,
    499,
    500,
    501,
    999,
    1000,
    1499,
    1500,
    2000,
    2999,
    3000,
    3001,
    5000,
    5001,
]
PRICES += [-1, 10_000, 10_001, 20_000, 20_001, INT_MAX]
REVIEW_COUNT_PAIRS = [
    (90, 10),
    (100, 11),
    (108, 12),
    (50, 12),
    (52, 13),
    (49, 1),
    (21, 9),
    (20, 9),
    (9, 0),
    (5, 5),
    (0, 0),
]
REVIEW_COUNT_PAIRS += [
    (None, None),
    (7, None),
    (None, 12),
    (3, -3),
    (-2, 40),
    (0, -1),
    (1, 15),
    (3, 13),
]
REVIEW_COUNT_PAIRS += [
    (1, 1999),
    (85, 14),
    (170, 29),
    (160, 40),
    (900, 100),
    (1_000_001, 0),
    (INT_MAX, INT_MAX),
]
DATES = [
    "Mar 7, 2018",
    "7 Mar, 2018",
    "2018-03-07",
    "3/7/2018",
    "07 MAR, 2019",
    "dec 31, 2019",
    " 1 May, 2021 ",
] * 2
DATES += [
    "Feb 29, 2020",
    "Feb 29, 2019",
    "31/12/2019",
    "2019-13-01",
    "2019-3-07",
    "\t2018-03-07",
    "2018-03-07\n",
]
DATES += [
    "March 7, 2018",
    "7 Okt, 2018",
    "Feb 2016",
    "2019",
    "Q1 2028",
    "1989",
    "x1985 1991",
    "1985年",
    "_2050",
    "",
]
DATES += [
    "3 Mar, 2021 (preview)",
    "1/1/0000",
    "0001-01-01",
    "10/10/1582",
    "Dec 31, 9999",
    "Mar 0, 2018",
    None,
]
TIMESTAMPS = [
    datetime(2025, *parts, tzinfo=UTC)
    for parts in ((1, 1), (6, 1), (6, 24), (6, 30), (7, 1), (7, 31, 1))
]
TIMESTAMPS += [timestamp - timedelta(microseconds=1) for timestamp in TIMESTAMPS]
TIMESTAMPS += [
    datetime(2024, 2, 29, 12, tzinfo=UTC),
    datetime(2025, 6, 30, 1, tzinfo=UTC),
    None,
]
INVALID_NUMBERS = ["N/A", "1,204", "", " 7", "7\n", "1e3", "NaN", "-", "٣"]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "42",
    '"text"',
    "<html>",
    "{}",
    "[]",
    "{'a': 1}",
    '{"rows": [{"app_id": 1}]}',
]
# Per collector: possible seconds between requests, failure rate and typical response time.
COLLECTOR_PROFILES = [
    ([0, 1, 1, 2], 0.03, 1.0),
    ([20, 60], 0.7, 1.0),
    ([30], 0.0, 5.0),
    ([15, 45], 0.0, 0.5),
    ([300, 86_400], 0.1, 2.5),
]


class _EdgeCaseGenerator(random.Random):
    def several(self, pool, max_size=4):
        return self.choice(
            [None, []]
            + [[self.choice(pool) for _ in range(self.randint(1, max_size))]] * 12
        )

    def companies(self):
        developers = self.several(COMPANIES, 3)
        self_publishers = (
            None if developers is None else developers[::-1] * self.randint(1, 2)
        )
        return developers, (
            self_publishers if self.random() < 0.4 else self.several(COMPANIES, 2)
        )

    def game(self, app_id):
        developers, publishers = self.companies()
        positive, negative = self.choice(REVIEW_COUNT_PAIRS)
        total = min((positive or 0) + (negative or 0), INT_MAX)
        return {
            "app_id": app_id,
            "name": self.choice(TITLES),
            "type": self.choice(TYPES),
            "is_free": self.choice([False, False, False, True, None]),
            "detailed_description": self.choice(
                [*DESCRIPTIONS * 4, "é" * 50_000, "d" * 50_001]
            ),
            "short_description": self.choice(DESCRIPTIONS),
            "developers": developers,
            "publishers": publishers,
            "price_currency": self.choice(["USD", "", None]),
            "price_initial": self.choice(PRICES),
            "price_final": self.choice(PRICES),
            "release_date_text": self.choice(DATES),
            **{flag: self.choice(FLAGS) for flag in PLATFORM_FLAGS},
            "genres": self.several(GENRES),
            "categories": self.several(CATEGORIES),
            "positive_reviews": positive,
            "negative_reviews": negative,
            "total_reviews": self.choice([total] * 8 + [None, 0, -4, 1, 105, 106]),
            "recommendation_score": self.choice(
                [None, 0.0, 100.0, 55.5, -0.5, 100.5, float("nan"), float("inf")]
            ),
            "created_at": self.choice(TIMESTAMPS),
            "updated_at": self.choice(TIMESTAMPS),
        }

    def number(self, value):
        """Return the value or, occasionally, its string form, an invalid string, a 64-bit value, null or ``ABSENT``."""
        edge_cases = [None if value is None else str(value)] * 2 + [
            self.choice(INVALID_NUMBERS),
            None,
            ABSENT,
            2**40,
        ]
        return self.choice([value] * 18 + edge_cases)

    def fields(self, **values):
        """Build a JSON object with a few fields randomly omitted or set to null."""
        sampled_values = {
            key: self.choice([value] * 30 + [None, ABSENT])
            for key, value in values.items()
        }
        return {
            key: value for key, value in sampled_values.items() if value is not ABSENT
        }

    def body(self, document):
        """Serialize to JSON, occasionally truncating it, appending trailing text or substituting a malformed body."""
        text = json.dumps(
            document, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        corrupted = [
            text[:-1],
            text[: len(text) // 2],
            text + "}",
            text + " x",
            text + text,
            self.choice(MALFORMED_BODIES),
        ]
        return self.choice([text] * 30 + [f"\n {text}\n"] * 4 + corrupted)

    def described(self, pool):
        names = self.several(pool)
        return names and [self.fields(id="1", description=name) for name in names]

    def details(self, app_id):
        row = self.game(app_id)
        initial = self.number(row["price_initial"])
        final = self.number(row["price_final"])
        price = self.fields(currency="USD", initial=initial, final=final)
        data = self.fields(
            store_appid=self.number(app_id),
            **{
                key: row[key]
                for key in (
                    "name",
                    "type",
                    "is_free",
                    "short_description",
                    "developers",
                    "publishers",
                )
            },
            price_overview=self.choice([price, price, price, {}, ABSENT]),
            release_date=self.fields(
                coming_soon=self.choice(FLAGS), date=row["release_date_text"]
            ),
            platforms=self.fields(windows=True, mac=self.choice(FLAGS), linux=False),
            genres=self.described(GENRES),
            categories=self.described(CATEGORIES),
            unknown={"nested": [1, {"deep": None}]},
        )
        success = self.choice([True] * 15 + [False])
        entry = self.fields(
            success=success, data=self.choice([data] * 20 + [{}, [], {"x": 1}])
        )
        return self.choice(
            [{str(app_id): entry}] * 30
            + [{"1": entry, "2": entry}, [{str(app_id): entry}]]
        )

    def reviews(self, app_id):
        positive, negative = self.choice(REVIEW_COUNT_PAIRS)
        summary = self.fields(
            total_positive=self.number(positive),
            total_negative=self.number(negative),
            total_reviews=self.number(self.randint(0, 4)),
            review_score=self.randint(0, 9),
            review_score_desc=self.choice(["Liked", ""]),
        )
        review_entries = [
            self.fields(
                review_id=self.number(self.randint(1, 400)),
                review=self.choice(TITLES),
                voted_up=self.choice(FLAGS),
            )
            for _ in range(self.choice([0, 0, 1, 3, 12]))
        ]
        success = self.choice([1] * 15 + ["1", 0, 2, True])
        summary = self.choice([summary] * 15 + [{}, {"x": app_id}])
        return self.fields(
            success=success, query_summary=summary, reviews=review_entries
        )

    def responses(self, make_body, count):
        app_ids = self.sample(APP_IDS, 250) + APP_IDS[-3:] + [APP_IDS[9]] * 60
        rows = []
        for fetch_id in range(count):
            app_id = self.choice(app_ids)
            status = self.choice([200] * 20 + [429, None])
            fetched_at = at(days=self.randint(0, 2), seconds=self.randint(0, 1))
            rows.append(
                make_response(
                    fetch_id, app_id, self.body(make_body(app_id)), fetched_at, status
                )
            )
        return self.with_repeats(rows)

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def entry(self):
        """Build an entry that covers the fields of exports, standalone files and game documents."""
        row = self.game(self.choice(APP_IDS))
        numeric_fields = (
            "app_id",
            "price_initial",
            "price_final",
            "positive_reviews",
            "negative_reviews",
            "total_reviews",
        )
        passthrough_fields = (
            "name",
            "type",
            "is_free",
            "developers",
            "publishers",
            "genres",
            "release_date_text",
        )
        platforms = {
            flag: self.choice([True, False, None, ABSENT]) for flag in PLATFORM_FLAGS
        }
        entry = self.fields(
            **{key: self.number(row[key]) for key in numeric_fields},
            **{key: row[key] for key in passthrough_fields},
            **platforms,
            platforms=self.several(["Windows", "Mac", None], 3),
            price=self.number(
                self.choice(
                    [
                        0,
                        0.0001,
                        0.99,
                        5,
                        5.0,
                        5.01,
                        10,
                        15,
                        20,
                        30,
                        50,
                        100,
                        100.01,
                        -1.5,
                    ]
                )
            ),
            release_date=row["release_date_text"],
            estimated_owners=self.number(self.choice([0, -1, 50, 2000, 90_000])),
            peak_ccu=self.number(self.choice([0, -1, 3, 70])),
            created_at=self.choice(["2024-05-01 10:00:00.123456", "yesterday"]),
        )
        return self.choice([entry] * 40 + [{}, None])

    def entries(self):
        return [self.entry() for _ in range(self.choice([0, 1, 5, 30]))]

    def export(self):
        entries = self.entries()
        return self.choice(
            [entries, {"export_info": {"count": len(entries)}, "games": entries}]
        )

    def page(self):
        apps = [
            self.fields(
                appid=self.number(self.choice(APP_IDS)), name=self.choice(TITLES)
            )
            for _ in range(40)
        ]
        return self.choice(
            [{"applist": {"apps": apps}}] * 10
            + [{"applist": {}}, {"applist": {"apps": [None]}}]
        )

    def snapshot(self, snapshot_id):
        positive, negative = self.choice(REVIEW_COUNT_PAIRS)
        return {
            "id": snapshot_id,
            "app_id": self.choice([*APP_IDS[:40], *APP_IDS[-3:], None]),
            "total_positive": positive,
            "total_negative": negative,
            "total_reviews": self.choice([None, 0, -5, 100, 200, INT_MAX]),
            "created_at": self.choice(TIMESTAMPS),
        }

    def requests(self):
        """Generate request logs spanning midnight for over-quota, failing, slow, healthy and sparse collectors."""
        rows = []
        for collector_id, (intervals, failure_rate, response_time) in enumerate(
            COLLECTOR_PROFILES
        ):
            requested_at = at(minutes=-8)
            for _ in range(
                900 if collector_id == 0 else 40 if collector_id == 4 else 90
            ):
                requested_at += timedelta(
                    seconds=self.choice(intervals),
                    microseconds=self.choice([0] * 30 + [1]),
                )
                rows.append(
                    {
                        "request_id": len(rows),
                        "collector_id": 2**53 + collector_id,
                        "endpoint": self.choice(["details", "reviews", "list"]),
                        "requested_at": requested_at,
                        "success": self.random() >= failure_rate,
                        "response_time": self.choice(
                            [response_time] * 12
                            + [8.0, None, float("nan"), float("-inf")]
                        ),
                    }
                )
        return self.with_repeats(rows)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, deterministically for a given seed."""
    generator = _EdgeCaseGenerator(seed)
    stored_ids = sorted({*generator.sample(APP_IDS, 400), *APP_IDS[:2], APP_IDS[-2]})
    return {
        "games": [generator.game(app_id) for app_id in stored_ids],
        "game_reviews": [generator.snapshot(i * 3) for i in range(400)],
        "app_lists": [
            {
                "list_id": 90 - i,
                "fetched_at": START,
                "body": generator.body(generator.page()),
            }
            for i in range(40)
        ],
        "detail_payloads": generator.responses(generator.details, 800),
        "review_payloads": generator.responses(generator.reviews, 500),
        "collection_batches": [
            {"batch_id": i * 10, "app_ids": generator.sample([*APP_IDS, None], size)}
            for i, size in enumerate([50, 0, 30])
        ],
        "export_files": [
            {
                "file_id": 500 - 7 * i,
                "written_at": START,
                "body": generator.body(generator.export()),
            }
            for i in range(70)
        ],
        "standalone_files": [
            {"file_id": i, "body": generator.body(generator.entries())}
            for i in range(70)
        ],
        "game_documents": [
            {"doc_id": f"game_{i}", "body": generator.body(generator.entry()) or ""}
            for i in range(200)
        ],
        "request_log": generator.requests(),
        "major_companies": [
            {"name": "Giant", "major_developer": True, "major_publisher": False},
            {"name": "Titan", "major_developer": False, "major_publisher": True},
        ],
    }
