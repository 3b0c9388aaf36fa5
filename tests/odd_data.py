"""Small synthetic grade tables that cover the edge cases allowed in the input data.

The data includes skewed keys (one account and one outlet each have a third of the messages), a message
delivered 100 times, tied and boundary timestamps, and sender clocks that are off by centuries.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.support import START

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

# Synthetic payloads: unusually formatted or out-of-range integers, and deliberately malformed values.
EDGE_CASE_INTEGERS = [
    "+4",
    "003",
    "-0",
    "٣",
    "５",
    "0٤",
    "0",
    "6",
    "7",
    "-1",
    "99",
    str(INT_MIN),
    str(INT_MAX),
]
INVALID_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "-",
        "+-1",
        "abc",
        "4/5",
        "1e1",
        "²",
        "𝟑",
        "👍",
        '{"grade": 4}',
        "x" * 50_000,
    ),
    *(
        " 3",
        "3 ",
        "3\n",
        "\t5\r\n",
        '"2"',
        '" 2"',
        '"',
        '""',
        "4.0",
        "4.00",
        '"1.0"',
        "5.0.0",
        "5.5",
        " 0",
    ),
    *(str(INT_MAX + 1), str(INT_MIN - 1), "9" * 40, "\N{BYTE ORDER MARK}3", "3\x00"),
]

HOT_RESPONDENT, HOT_OUTLET = 7, 3
RESPONDENT_IDS = [*range(1, 25), -5, 0, LONG_MIN, LONG_MAX]
OUTLET_IDS = [*range(1, 10), 2**40]
SEGMENTS = ["regular", "Regular", " new", "", None]
OUTLIER_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 50),
    datetime(1, 1, 3),
    datetime(9999, 12, 29),
]
BOUNDARY_TIMESTAMPS = [datetime(2025, 3, day) for day in (10, 14, 17, 24)] + [
    datetime(2025, 3, 9, 2, 30)
]


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.5:
        offset = timedelta(
            minutes=15 * rng.randint(-12, 12), microseconds=rng.choice([-1, 0, 0, 1])
        )
        return rng.choice(BOUNDARY_TIMESTAMPS) + offset
    return START + timedelta(
        days=rng.choice([0, 1, 12, 20, 27]), minutes=30 * rng.randrange(48)
    )


def make_edge_case_messages(seed: int = 1, count: int = 1200) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for message_id in [LONG_MIN, LONG_MAX, *rng.sample(range(-count, count), count)]:
        publish_time = _random_timestamp(rng)
        payload = rng.choice(
            rng.choices(
                [list("11223345"), EDGE_CASE_INTEGERS, INVALID_PAYLOADS], [8, 1, 1]
            )[0]
        )
        lag = timedelta(
            hours=rng.choice([0, 0, 0, 0, 24, 24, -3]),
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        graded_at = rng.choices(
            [publish_time - lag, None, rng.choice(OUTLIER_TIMESTAMPS)], [20, 1, 1]
        )[0]
        respondent_id = (
            HOT_RESPONDENT
            if rng.random() < 1 / 3
            else rng.choice([*RESPONDENT_IDS, 404, 900, None])
        )
        outlet_id = (
            HOT_OUTLET if rng.random() < 1 / 3 else rng.choice([*OUTLET_IDS, 404, None])
        )
        channel = rng.choice(["app", "App", " web", "", None])
        rows += [
            (
                message_id,
                publish_time,
                payload,
                graded_at,
                respondent_id,
                outlet_id,
                channel,
            )
        ] * rng.choice([1, 1, 1, 2])
    rows += [
        (
            count,
            BOUNDARY_TIMESTAMPS[1],
            "2",
            BOUNDARY_TIMESTAMPS[1],
            HOT_RESPONDENT,
            HOT_OUTLET,
            "app",
        )
    ] * 100
    rng.shuffle(rows)
    return rows


def make_corrupt_routed_rows(seed: int) -> list[tuple]:
    """Simulate the output of a faulty run: misrouted rows, duplicates, wrong dates and unknown message IDs."""
    rng = random.Random(seed)
    rows = [
        (row[0], row[1].date()) for row in rng.choices(make_edge_case_messages(), k=400)
    ]
    rows += [
        (10**9, date(2025, 3, 11)),
        (10**9, date(2024, 1, 1)),
        *((n, date(2025, 3, 17)) for n, _ in rows[:30]),
    ]
    return [(*row, rng.choice(["So-so", "", None])) for row in rows]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(2)
    # The scale has no entry for mark 2, and maps 3 and 9 to the same label.
    scale = {
        -1: "",
        0: "None",
        1: 'Awful "really"',
        3: "So-so",
        4: "100% {} %s",
        5: "Très bien ★",
        9: "So-so",
    }
    labels = [*scale.values(), None, "AWFUL", " So-so", "An older wording"]
    marks = [1, 2, 3, 4, 5, 0, 6, 99, -1, INT_MIN, INT_MAX, None]
    days = [
        date(2025, 3, 2),
        date(2025, 3, 3),
        date(2025, 3, 9),
        date(1999, 12, 31),
        None,
    ]
    contacts = ["nobody@example.org", " ", "", None]
    outlet_ids = [*OUTLET_IDS, 404, None]
    # Account merges: a long chain, a path into a cycle, a self-reference and a dangling reference.
    merges = {
        **{n: n + 1 for n in range(1, 14)},
        15: 16,
        16: 17,
        17: 16,
        18: 18,
        19: 20,
        20: 404,
        LONG_MIN: 0,
    }
    edits = [
        (
            n,
            _random_timestamp(rng),
            rng.choice([HOT_RESPONDENT] * 9 + [*range(1, 18), 900]),
            n % 5 == 0,
            rng.choice(SEGMENTS),
        )
        for n in range(-20, 480)
    ]
    return {
        "grade_messages": make_edge_case_messages(),
        "stored_marks": [
            (
                rng.randrange(40),
                rng.choice(marks),
                rng.choice([3, 4, None]),
                rng.choice(days),
            )
            for _ in range(600)
        ],
        "mark_scale": list(scale.items()),
        "scale_edits": [
            (1, BOUNDARY_TIMESTAMPS[0], 1, "Très bien ★"),
            (2, BOUNDARY_TIMESTAMPS[1], 5, "loses the tie"),
            (3, BOUNDARY_TIMESTAMPS[1], 5, "Superb"),
            (4, BOUNDARY_TIMESTAMPS[1], 3, None),
            (5, BOUNDARY_TIMESTAMPS[2], 2, "Poor"),
            (6, BOUNDARY_TIMESTAMPS[3], 4, ""),
            (7, START, 4, "Backdated"),
            (8, BOUNDARY_TIMESTAMPS[0], 9, "Not the smallest mark of its label"),
            (9, BOUNDARY_TIMESTAMPS[3], 2**32 + 1, "Too wide"),
            (10, BOUNDARY_TIMESTAMPS[4], 7, "Seven"),
        ],
        "low_mark": [(rng.choice(labels),) for _ in range(100)],
        "high_mark": [(rng.choice(labels),) for _ in range(100)],
        "routed_low": make_corrupt_routed_rows(3),
        "routed_high": make_corrupt_routed_rows(4),
        "outlets": [
            (
                n,
                rng.choice(["Corner", None]),
                "North" if n < 8 else [None, "", "north"][n % 3],
                rng.choice(["a", None]),
            )
            for n in OUTLET_IDS
        ],
        "outlet_scales": [
            (
                rng.choice(outlet_ids),
                rng.choice([*marks, 2**32 + 1]),
                rng.choice(["Good", "good", "Good ", "", None]),
            )
            for _ in range(150)
        ]
        + [
            (50, 1, "Usable"),
            (50, 2, ""),
            (51, 1, "Twice"),
            (51, 1, "Twice"),
            (52, None, None),
        ],
        "respondents": [
            (
                n,
                rng.choice(SEGMENTS),
                rng.choice(outlet_ids),
                rng.choice(contacts),
                merges.get(n),
            )
            for n in RESPONDENT_IDS
        ],
        "respondent_edits": edits + rng.choices(edits, k=50),
        "route_rules": [
            (5, "live", 20, "steady", [3, 4, 4, None]),
            (4, "live", 20, "it's/odd", [4, 5, INT_MAX]),
            (3, "live", -1, "escalate", [1]),
            (6, "live", 30, "escalate", [-1, 1]),
            (7, "live", 40, "shadowed", [1, 3]),
            (8, "live", 1, "paused", []),
            (9, "live", 1, "unmatched", [99]),
            (10, "draft", 1, "unfinished", None),
            (11, "draft", 2, "escalate", [1, 2, 0]),
            (12, "draft", 3, "never sent", [12345]),
            (13, "Live", 0, "another set", [1, 2, 3, 4, 5]),
        ],
    }
