"""Generate a small marketplace dataset with frequent edge cases.

All rows are synthetic and the malformed strings are intentional. Low-cardinality values produce many ties, duplicates
and boundary cases. Nullable columns are often null, some foreign keys are orphaned, and activity is skewed so that one
user accounts for a third of it.
"""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

USERS = [-7, 0, *range(1, 56), 2**31, 2**40, 2**63 - 1]
COURSES = [-3, 0, *range(1, 20), 2**35]
CITIES = ["Águas", "Aguas", "Vila Nova", "Zé", "Ｚona", "🏠"]
MALFORMED_CITIES = [
    "",
    " ",
    "águas ",
    "Águas",
    "VILA NOVA",
    "vila\tnova",
    "O'Town\n",
    "x" * 3000,
]
VERSIONS = ["0.0", "0.0", "1.0", "2.0", "3.0", "-1.0", "0.0 ", "1.00", "", "Ü/=x"]
PRICES = [
    Decimal(text)
    for text in ("-1.00", "0.00", "99.99", "100.00", "100.01", "250.50", "99999999.99")
]
PROBABILITIES = [
    0.0,
    0.01,
    0.1,
    0.3,
    0.55,
    0.999,
    1.0,
    1.5,
    -0.2,
    float("nan"),
    float("inf"),
]
HOT_USER_ID = 3

# Cutoffs for the backtest and the incremental job, plus a month that spans the end of daylight saving time.
BOUNDARY_TIMESTAMPS = [
    datetime(2024, 7, 15, tzinfo=UTC),
    datetime(2024, 10, 1, tzinfo=UTC),
    datetime(2024, 10, 31, tzinfo=UTC),
]


def make_messy_tables(seed=1):
    """Return the generated rows, keyed by table name."""
    rng = random.Random(seed)

    def pick(values, null_rate=0.08):
        return None if rng.random() < null_rate else rng.choice(values)

    def pick_user():
        return HOT_USER_ID if rng.random() < 1 / 3 else pick([*USERS, 999])

    def pick_course():
        return pick([*COURSES, *COURSES[:8] * 2, 777])

    def pick_timestamp():
        offset = timedelta(
            hours=rng.choice([-168, -1, 0, 0, 0.5, 168, 720]),
            microseconds=rng.choice([-1, 0, 0, 1]),
        )
        return pick([boundary + offset for boundary in BOUNDARY_TIMESTAMPS])

    def pick_flag(common_value):
        return pick([common_value] * 9 + [not common_value], null_rate=0.05)

    def make_recommendation_row():
        recipient = rng.choice(USERS[:12])
        return (
            *(
                recipient,
                rng.randrange(6),
                pick(CITIES + MALFORMED_CITIES),
                pick_course(),
                rng.choice(["whatsapp", "email", "Email"]),
            ),
            *(
                rng.choice([*range(12), 9999]),
                rng.choice(VERSIONS),
                pick_course(),
                pick(PROBABILITIES),
            ),
            rng.choice(BOUNDARY_TIMESTAMPS),
        )

    identities, states = range(80), ["AA", "BB"]
    checkout_steps = ["paid"] * 8 + ["cart", "Paid", "paid "]
    keyed_tables = {
        "interests": [
            (
                n,
                pick_user(),
                pick_course(),
                pick(CITIES * 6 + MALFORMED_CITIES),
                pick_timestamp(),
                pick(["technical", ""]),
            )
            for n in range(700)
        ],
        "course_orders": [
            (n, pick_user(), pick(checkout_steps), pick_flag(False), pick_timestamp())
            for n in range(160)
        ],
        "offers": [
            (
                n,
                pick(range(155)),
                pick(PRICES, 0.2),
                pick_flag(True),
                pick_flag(True),
                pick_flag(False),
            )
            for n in range(500)
        ],
        "courses": [(n, pick(range(32), 0.03), pick_course()) for n in range(150)],
        "canonical_courses": [(n, pick(["Course", ""])) for n in [*COURSES, 555]],
        "campuses": [
            (n, pick(CITIES * 12 + MALFORMED_CITIES, 0.03), pick(states, 0.03))
            for n in range(30)
        ],
        "cities": [
            (n, *location)
            for n, location in enumerate(
                [
                    (city, state)
                    for city in [*CITIES, "Zé", None]
                    for state in [*states, None]
                ]
            )
        ],
    }
    unkeyed_tables = {
        "users": [
            (rng.choice(identities), account)
            for account in [*USERS, *USERS[:15], *[None] * 10]
        ],
        "leads": [
            (
                rng.randrange(85),
                pick([7] * 20 + [*range(70)], 0.5),
                pick(range(150), 0.3),
            )
            for _ in range(130)
        ],
        "wishes": [
            (
                rng.randrange(85) // rng.choice([1, 3]),
                pick_course(),
                pick([1, 2]),
                pick(range(26)),
            )
            for _ in range(420)
        ],
        "line_items": [
            (rng.randrange(165), pick(range(rng.choice([12, 510])))) for _ in range(260)
        ],
        "past_recommendations": [make_recommendation_row() for _ in range(600)],
    }
    keyed_tables["offer_changes"] = [
        (
            n,
            pick([5, rng.randrange(40), rng.randrange(510)]),
            pick(PRICES, 0.2),
            pick_flag(True),
            pick_flag(True),
            pick_flag(False),
            pick_timestamp(),
        )
        for n in range(900)
    ]
    return {
        **keyed_tables,
        **{name: rows + rows[::7] for name, rows in unkeyed_tables.items()},
    }
