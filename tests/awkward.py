"""Small input tables covering many edge cases. All texts, accounts and malformed lines are synthetic."""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from hearsay.dataset import TABLES
from tests.rows import arrow_table, at, post, write

WORD_LISTS = {
    ("en", "stop"): ["the", "is", "not", "up", "the", "a "],
    ("en", "positive"): [
        "good",
        "good",
        "great",
        "love",
        "sick",
        "up",
        "well done",
        "Well-Done",
        "ha ha",
        "Nice",
    ],
    ("en", "negative"): [
        "bad",
        "awful",
        "sick",
        "not so good",
        "httpx",
        "bad\U0001f600",
    ],
    ("fr", "stop"): ["le", "bon"],
    ("fr", "positive"): ["bon", "été", "bad", "great"],
    ("fr", "negative"): ["nul", "good", "l'horreur"],
    ("es", "stop"): ["el", ""],
    ("es", "positive"): ["bueno", "good"],
    ("es", "negative"): ["malo", "bad"],
    ("pt", "stop"): ["o", "é"],
    ("pt", "positive"): ["ótimo", ""],
    ("pt", "negative"): ["ruim", "awful"],
}
LEXICON = [
    (lang, kind, word) for (lang, kind), words in WORD_LISTS.items() for word in words
]

CAMPAIGNS = [
    ("c1", "en", "phone"),
    ("c1", "en", "phone"),
    ("c1", "fr", " PHONE , écran,,"),
    ("C1", "FR", "#screen battery,battery @screen,tablet"),
    ("007", "es", "phone,tablet"),
    ("7", "pt", " , ?!"),
    ("7", "pt", "phone"),
    ("a/b=c: é%20", "", "good phone,shop"),
    ("", "en", "battery"),
    ("unheard", "es", "nothing matches this"),
]

_WORDS = "phone phone Phone #phone screen battery tablet écran shop the is not up le el good good great love sick bad \
bad awful #Bad nul été ótimo bon well done ha ha nice so today #the @bob".split()
_SEPARATORS = [" "] * 12 + [
    ", ",
    "\n",
    "-",
    "\t",
    "\r\n",
    "❤️",
    "” ",
    "\U0001f600",
    "\u00a0",
    " http://x.test/#shop ",
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "?!",
    "\n",
    "http",
    "https://x.test/phone",
    "İ ΟΔΟΣ phone",
    "phone " + "bad ha " * 3000,
]
_LANGUAGE_TAGS = ["en"] * 12 + [
    "fr",
    "fr",
    "es",
    "es",
    "pt",
    "pt",
    "EN",
    "de",
    "und",
    "",
    None,
]
_POST_INTERVALS = [0, 0, 0.001, 0.007, 1, 29.999, 30, 30, 60, 300, 300.000001] * 3 + [
    3600,
    3600,
    40_000,
]
_DELAYS = [0, 0, 0, 1, -2, 30, 60, 60.000001, 90_000]


def tables() -> dict[str, list]:
    """Generate deterministic test rows, keyed by table name."""
    rng = random.Random(1)
    posts = _posts(rng)
    return {
        "posts": posts,
        "feed_lines": _generate_feed_lines(rng),
        "campaigns": CAMPAIGNS,
        "lexicon": LEXICON,
        "lexicon_edits": _generate_edits(rng, posts),
        "post_ratings": _generate_ratings(rng),
        "store_writes": _generate_writes(rng),
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list]) -> str:
    """Write each table to `data_dir` as Parquet and return the directory path."""
    for name, rows in rows_by_table.items():
        pq.write_table(arrow_table(TABLES[name], rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def _random_text(rng: random.Random) -> str:
    return "".join(
        rng.choice(_WORDS) + rng.choice(_SEPARATORS) for _ in range(rng.randint(1, 9))
    )


def _posts(rng: random.Random) -> list[dict]:
    posts, event_time = [], at(-120)
    for post_id in range(600):
        event_time += timedelta(seconds=rng.choice(_POST_INTERVALS))
        parent_ids = [None] * 4 + [
            post_id - 1,
            post_id - 1,
            post_id - 2,
            post_id,
            post_id + 1,
            20,
            -5,
        ]
        fields = {
            "ts": event_time,
            "arrived_at": event_time + timedelta(seconds=rng.choice(_DELAYS)),
            "lang": rng.choice(_LANGUAGE_TAGS),
            "author_id": rng.choice(
                [None, 1, 1, rng.randrange(8), post_id // 30 * 10 + rng.randrange(2)]
            ),
            "followers": rng.choice([None, 0, -3, 10, 10**15]),
            "reply_to_id": rng.choice(parent_ids),
            "repost_of_id": rng.choice([None] * 14 + parent_ids),
        }
        posts.append(
            post(
                post_id,
                (
                    rng.choice(_EDGE_CASE_TEXTS)
                    if post_id % 13 == 0
                    else _random_text(rng)
                ),
                **fields,
            )
        )
    for post_id, gap in enumerate(
        [0, 300, 0, 299, 300, 300.000001, 1, 300, 300, 300, 600, 1, 1, 1], start=600
    ):
        event_time += timedelta(seconds=gap)
        posts.append(
            post(
                post_id,
                "bad phone",
                ts=event_time,
                arrived_at=event_time,
                author_id=rng.choice([None, 1, 2]),
            )
        )
    posts += rng.choices(posts, k=60) + [posts[20]] * 100
    return rng.sample(posts, len(posts))


def _generate_feed_lines(rng: random.Random) -> list[tuple]:
    first_id = 2**60 + 1

    def make_payload(**overrides) -> str:
        fields = {
            "id": first_id + rng.randrange(60),
            "text": _random_text(rng),
            "lang": rng.choice(_LANGUAGE_TAGS + [7]),
            "timestamp_ms": str(1704067200000 + rng.choice([0, 7, 10**8])),
            "user": rng.choice(
                [
                    None,
                    "hidden",
                    {"id": 4, "followers_count": "9"},
                    {"id": 1.0, "followers_count": 2},
                ]
            ),
            "in_reply_to_status_id": rng.choice([None, first_id, 2**63]),
            "reposted_status": rng.choice([None, {"id": first_id}, [{"id": 1}]]),
        }
        return json.dumps(fields | overrides, ensure_ascii=rng.random() < 0.5)

    payloads = [make_payload() for _ in range(120)]
    payloads += [
        make_payload(id=invalid) for invalid in (None, "12", 1.5, 2**63, True, [1])
    ]
    payloads += [make_payload(text=invalid) for invalid in (None, 12, {"a": "b"})]
    payloads += [
        make_payload(timestamp_ms=invalid)
        for invalid in (12, "", "12\n", "-1", "1" * 14, "١٢")
    ]
    payloads += [
        make_payload()[:-1],
        make_payload() + " x",
        make_payload() * 2,
        make_payload() + "]",
    ]
    payloads += [
        f"[{make_payload()}]",
        f" {make_payload()}\r\n",
        make_payload(delete={"status": {"id": first_id}}),
    ]
    payloads += [
        None,
        "",
        " \t\r\n",
        "\u00a0",
        "null",
        "12",
        "{}",
        "{'limit': {'track': 1}}",
        "<html>",
        "{},1",
    ]
    payloads += [
        json.dumps({"delete": {"status": {"id": first_id + rng.randrange(70)}}})
        for _ in range(20)
    ]
    payloads += [json.dumps({"delete": {"status": {"id": str(first_id)}}})]
    payloads += [
        json.dumps({"limit": {"track": track}})
        for track in (5, -1, 2**31 - 1, 2**31 - 1, 2**31, "5", None)
    ]
    rng.shuffle(payloads)
    lines = [
        (line_id, at(rng.randrange(4) * 1800), payload)
        for line_id, payload in enumerate(payloads)
    ]
    return rng.sample(lines, len(lines))


def _generate_edits(rng: random.Random, posts: list[dict]) -> list[tuple]:
    timestamps = [row["ts"] for row in rng.sample(posts, 8)]
    entries = [
        ("en", kind, word)
        for kind in ("stop", "positive", "negative")
        for word in ("good", "shop", "up", "")
    ]
    entries += [("fr", "negative", "phone"), ("fr", "stop", "bon")]
    return [
        (edit_id, rng.choice(timestamps), *rng.choice(entries), rng.random() < 0.5)
        for edit_id in range(60)
    ]


def _generate_ratings(rng: random.Random) -> list[tuple]:
    labels = ["positive", "negative", "neutral"] * 3 + ["unsure", "Positive", None]
    return [
        (rating_id, rng.randrange(-5, 400), rng.randrange(3), rng.choice(labels))
        for rating_id in range(900)
    ]


def _generate_writes(rng: random.Random) -> list[dict]:
    keys = [
        f"{campaign}202312{day}2359{second}{millis}"
        for campaign in ("c1", "C1", "007", "7", "20", "gone\n/é")
        for day in ("19", "28", "29", "31")
        for second in ("00", "59")
        for millis in ("07", "007", "999")
    ]
    keys += [
        "",
        "probe",
        "2023123123590007",
        "c12023023023590007",
        "c12023123124000007",
        "c12023123123596007",
    ] * 2
    words = [
        "good",
        "bad",
        "sick",
        "shop",
        "phone",
        "the",
        "",
        " good",
        "é",
        "\U0001f600",
        "￮",
        'a"b\\',
    ]
    scores = ["50.0", "-33.33", "0.0", "-0.0", "12.5", "300.0"] * 6
    scores += ["999999.99", "1000000.0", "12,5", "NaN", "5", None]
    date_stamps = [
        "2023-12-28-23-59",
        "2023-12-31-23-59",
        "2024-02-30-10-00",
        "2023-2-5-10-00",
        "2020-01-01-00-00\n",
        None,
    ]

    def random_cell() -> str | None:
        return (
            None
            if rng.random() < 0.02
            else ",".join(rng.choices(words, k=rng.randrange(5)))
        )

    writes = []
    for write_id in range(0, 1000, 2):
        cells = {
            "positive_words": random_cell(),
            "negative_words": random_cell(),
            "neutral_words": random_cell(),
        }
        key = rng.choice(keys)
        writes.append(
            write(
                write_id,
                key,
                score=rng.choice(scores),
                date_stamp=rng.choice(date_stamps),
                **cells,
            )
        )
    writes += [
        row | {"write_id": row["write_id"] + 1} for row in rng.sample(writes, 30)
    ]
    return rng.sample(writes, len(writes))
