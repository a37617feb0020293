"""A small archive covering boundary conditions and malformed input.

All data is synthetic, including the deliberately corrupted payloads.
"""

import random
from collections import Counter

from clicktide.functions.time import BATCH_MS, DAY_MS, HOUR_MS, MINUTE_MS
from tests.support import T0, at, logged, make_payload, record

# Similar but distinct IDs, plus two characters that sort in opposite order in UTF-8 and UTF-16.
AD_IDS = [
    "9",
    "10",
    "010",
    "a",
    "A",
    "a ",
    "",
    "null",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
]
USER_IDS = ["0", "00", "listed", "Listed", "listed ", "", *(f"u{n}" for n in range(9))]
DELAYS_MS = [0, 0, 0.7, 30 * MINUTE_MS, 30 * MINUTE_MS + 0.5, -31 * MINUTE_MS, DAY_MS]
LOCATIONS = [
    ("North", "Alba"),
    ("North", "Alba "),
    ("NORTH", "Alba"),
    ("South", "Alba"),
    ("South", "Bre\N{COMBINING ACUTE ACCENT}a"),
    ("North", "Bréa"),
    ("O'Hara, Upper/East", "x" * 255),
    ("South", "\N{GRINNING FACE}" * 255),
    ("South", "y" * 256),
    ("South", ""),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "\t\t\t\t\t",
    f"{T0}\t10.0.0.1\tu",
    make_payload(T0).replace("\t", ","),
    make_payload(T0, city=""),
    make_payload(T0, user=""),
    make_payload("noon"),
    make_payload("2024-01-01T23:04:05.678") + "\textra, field",
    make_payload("2024-02-29T00:00:00.000").replace("\t", ","),
    make_payload(T0, city="A,B").replace("\t", ","),
    make_payload(T0, city="").replace("\t", ","),
    make_payload("2023-02-29T00:00:00.000"),
    make_payload("2024-01-01T24:00:00.000"),
    make_payload("2024-01-01T00:00:60.000"),
    make_payload("2024-01-01T00:00:00.000Z"),
    make_payload("1969-12-31T23:59:59.999"),
    make_payload("2300-01-01T00:00:00.000"),
    make_payload(f"+{T0}"),
    make_payload(f" {T0}"),
    make_payload("123\n"),
    make_payload("\n123"),
    make_payload("1.5"),
    make_payload("١٢٣"),
    make_payload("0" * 14),
    make_payload("9" * 30),
    "\N{BYTE ORDER MARK}" + make_payload(T0),
]
VALID_EDGE_CASE_PAYLOADS = [
    make_payload(0),
    make_payload("0000000000007"),
    make_payload(7),
    make_payload("9" * 13),
    make_payload(T0) + "\textra\t\t" + "z" * 5000,
    make_payload(T0, city="two\nlines"),
    make_payload(T0, user='"quoted"', city="Alba\r"),
]


def _generate_clicks(rng: random.Random) -> list[dict]:
    clicks: list[dict] = []

    def add_click(event_ms, user, ad="7", arrival_ms=None, **fields):
        fields.setdefault("ip", f"home-{user}")
        clicks.append(
            dict(
                ms=event_ms, user=user, ad=ad, arrived=arrival_ms or event_ms, **fields
            )
        )

    def add_burst(user, count, start_ms=T0, interval_ms=BATCH_MS, **fields):
        for n in range(count):
            add_click(start_ms + n * interval_ms, user, **fields)

    for _ in range(500):
        event_ms = (
            T0
            + rng.randrange(3 * 24) * HOUR_MS
            + rng.choice([0, 1, 4999, 5000, 30 * MINUTE_MS])
        )
        delay_ms = rng.choice(DELAYS_MS)
        province, city = rng.choice(LOCATIONS)
        ip = rng.choice(
            ["100.64.0.1", "10.1.2.3", "10.1.2.03", "10.1.2.256", "::1", "u3", ""]
        )
        user = rng.choice(USER_IDS)
        for redelivery_ms in rng.choice(
            [[0], [0], [0], [0, 0], [0, BATCH_MS], [0, 0, DAY_MS]]
        ):
            add_click(
                event_ms,
                user,
                rng.choice(AD_IDS),
                event_ms + delay_ms + redelivery_ms,
                ip=ip,
                province=province,
                city=city,
            )

    # Daily limit cases: at the limit, just over it, across midnight, and inflated by duplicates.
    add_burst("on-limit", 50)
    add_burst("over-limit", 60)
    add_burst("all-at-once", 70, interval_ms=1)
    add_burst("midnight", 60, start_ms=T0 + DAY_MS - 30 * BATCH_MS)
    add_burst("day-apart", 50, start_ms=T0 + HOUR_MS)
    add_click(T0 + HOUR_MS + DAY_MS, "day-apart")
    add_burst("copied-in-batch", 51)
    add_click(T0 + 50 * BATCH_MS, "copied-in-batch", arrival_ms=T0 + 50 * BATCH_MS + 1)
    add_burst("copied-later", 51)
    add_click(T0, "copied-later", arrival_ms=T0 + 20 * BATCH_MS)
    add_burst("known-before", 5)

    # 12 clicks per minute for 15 minutes, and a session that crosses two day boundaries.
    add_burst("unrelenting", 180, start_ms=T0 + 5 * HOUR_MS, ad="9")
    add_burst("sleepless", 110, interval_ms=30 * MINUTE_MS)
    for n, offset_ms in enumerate([0, 0, 10 * MINUTE_MS, 20 * MINUTE_MS + 1]):
        add_click(T0 + 55 * MINUTE_MS + offset_ms, "hopper", province=f"P{n}")

    # A click farm rotating IPs in lockstep, and a shared-IP chain linked to a blacklisted user.
    for hour in range(7):
        for bot_id in range(5 if hour < 5 else 3):
            ip = f"farm-{(bot_id + hour) % 4}"
            add_click(
                T0 + hour * HOUR_MS + bot_id, f"bot{bot_id}", f"target{hour}", ip=ip
            )
    for n in range(7):
        for link in (n, n + 1):
            add_click(T0 + n, f"chain{(n * 5) % 7}", ip=f"link-{link}")
    for n in range(520):
        add_click(T0 + n * MINUTE_MS, "roamer", str(n))

    # Millisecond boundaries of the last 30-minute window, and extreme clock skew.
    end_ms = T0 + 6 * DAY_MS
    for age_ms in (
        0,
        1,
        29 * MINUTE_MS,
        29 * MINUTE_MS + 1,
        1_795_000,
        1_795_001,
        30 * MINUTE_MS,
    ):
        add_click(end_ms - age_ms, "closer")
    add_click(5, "stuck-clock", arrival_ms=end_ms)
    add_click(T0 + 400 * DAY_MS, "fast-clock", arrival_ms=T0)
    return clicks


def _generate_feed(clicks: list[dict], rng: random.Random) -> list[tuple]:
    arrivals = [
        (
            click["arrived"],
            make_payload(**{k: v for k, v in click.items() if k != "arrived"}),
        )
        for click in clicks
    ]
    arrivals += [
        (T0 + rng.randrange(DAY_MS), payload)
        for payload in MALFORMED_PAYLOADS + VALID_EDGE_CASE_PAYLOADS
    ]
    partitions = [
        ("web_clicks", 0),
        ("web_clicks", 1),
        ("app_clicks", 0),
        ("Web_clicks", 0),
    ]
    offsets = Counter({("app_clicks", 0): 5_000_000_000})
    feed = []
    for arrival_ms, payload in sorted(arrivals, key=lambda arrival: arrival[0]):
        partition = rng.choice(partitions)
        offsets[partition] += rng.choice([1] * 30 + [2, 16_384, 100_000])
        feed.append(record(offsets[partition], arrival_ms, payload, *partition))
    return feed


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    clicks = _generate_clicks(rng)
    log = [logged(**click) for click in clicks]
    log += [logged(-0.5, arrived=T0), logged(-DAY_MS - 1, arrived=T0), logged(T0 + 0.9)]
    log += [
        logged(T0, city="a\tb"),
        logged(T0, user="two\nlines"),
        logged(10**13, arrived=T0),
    ]
    log += [
        tuple(None if n == null_index else v for n, v in enumerate(logged(T0)))
        for null_index in range(6)
    ]
    feed = _generate_feed(clicks, rng)
    rng.shuffle(log)
    rng.shuffle(feed)

    day, location = "2024-01-01", ("North", "Alba")
    edge_case_days = [
        str(T0),
        "0",
        "2024-02-30",
        "0000-01-01",
        "2024-1-1",
        f"{day}\n",
        "1" * 14,
        None,
    ]
    return {
        "click_log": log,
        "click_feed": feed,
        "click_backlog": [
            record(n, T0 + n * BATCH_MS, payload, "relay_clicks", n % 2)
            for n, payload in enumerate(
                [None, *(make_payload(T0 + n, "known-before") for n in range(60))]
            )
        ],
        "user_blacklist": [("listed",), ("chain0",), ("never-clicks",)],
        "province_cities": [location, ("South", "Alba"), ("South", "Bréa")],
        "offset_commits": [
            ("stats", "web_clicks", 0, 900_000, at(T0)),
            ("stats", "web_clicks", 0, 40, at(T0 + 1)),
            ("stats", "web_clicks", 0, 30, at(T0 + 1)),
            ("audit", "web_clicks", 1, 7, at(T0)),
            ("stats", "app_clicks", 0, 9_000_000_000, at(T0)),
            ("stats", "retired", 0, 1, at(T0)),
        ],
        "fraud_reviews": [
            (1, "over-limit", True, at(T0 + MINUTE_MS)),
            (2, "over-limit", None, at(T0 + 2 * MINUTE_MS)),
            (4, "on-limit", False, at(T0 + MINUTE_MS)),
            (3, "on-limit", True, at(T0 + MINUTE_MS)),
            (9, "listed", False, at(T0 + DAY_MS)),
            (5, "listed", True, at(T0 + 2 * DAY_MS)),
            (6, "never-clicks", True, at(T0)),
            (7, "chain0", False, at(T0)),
        ],
        "stored_user_clicks": [
            *[(day, "elsewhere", "known-before", "7", *location, 24)] * 2,
            (day, "home-on-limit", "on-limit", "7", *location, None),
            (day, "elsewhere", "silent-now", "7", *location, 99),
            (day, "elsewhere", "listed", "7", *location, 3),
            (day, "elsewhere", "listed", "9", *location, 50),
            (day, None, "listed", None, *location, 1),
            *[
                (raw_day, "elsewhere", "known-before", "7", *location, 1)
                for raw_day in edge_case_days
            ],
        ],
        "stored_ad_counts": [
            *[(day, "7", *location, 5)] * 2,
            *[(day, None, *location, 2)] * 2,
            (day, "9", *location, 4),
            (day, "gone", *location, None),
            (day, "gone ", *location, 0),
            (day, "gone", "South", "y" * 256, 1),
            (str(T0), "7", *location, 1),
        ],
        "stored_ad_trend": [
            *[(day, "00", "00", "7", 5)] * 2,
            (day, "00", "01", "7", None),
            (day, "23", "59", "gone", 3),
            (None, None, None, None, None),
        ],
        "stored_top_ads": [
            (day, "stale", "North", 9999),
            *[(day, "7", "Obsolete", 1)] * 2,
            (None, "7", "North", 1),
            (day, None, None, None),
        ],
    }
