"""A small synthetic dataset that covers edge cases for the jobs."""

import datetime as dt
import math
import random
from pathlib import Path

from starcast.functions.calendar import WEEKDAY_NAMES
from tests.support import write_tables

HOT_USER_ID = 500
HOT_MOVIE_ID = 7

USER_IDS = [None, 0, -3, 2**63 - 1, -(2**63), 6_000_000_001, *range(1, 14)]
MOVIE_IDS = [None, 0, -5, 2**40, 999, *range(1, 16)]
VALID_RATINGS = [step / 2 for step in range(11)]
INVALID_RATINGS = [None, -1.0, 5.5, 45.0, float("nan"), float("inf")]

# Both sides of a Wednesday noon and a year boundary, unset timestamps, and the int32 limits.
BOUNDARY_TIMESTAMPS = [
    None,
    0,
    -1,
    561_599,
    561_600,
    1_577_836_799,
    1_577_836_800,
    2**31 - 1,
    -(2**31),
]

CATALOG = [
    (0, "Zero (2000)", "Drama"),
    (-5, None, "drama"),
    (2**40, 'The "Long" Id::Part 2', "Drama "),
    (1, "No genres", None),
    (2, "Empty genres", ""),
    (3, "Café\t", "Drama|Music"),
    (4, "Cafe\u0301", "Music|Drama"),
    (5000, "Never rated", "Drama"),
    *((movie, f"Movie {movie}", "Comedy") for movie in range(5, 16)),
]

# Synthetic lines for both text files; most are intentionally malformed.
RATING_LINES = [
    "1::2::3.5::1400000000",
    "1::2::3.5::1400000000",
    " 007 :: 2.9 :: 5 :: -0.5 ",
    "9223372036854775807::-9223372036854775808::0::2147483647.9",
    "9223372036854775808::1::3::1",
    "1::99999999999999999999::3::1",
    "1::2::3::2147483648",
    f"1::2::{'9' * 400}::1",
    f"{'0' * 40}5::3::4::{'0' * 40}6",
    "",
    "::::::",
    "user::movie::stars::time",
    "1,2,3,4",
    "1::2::3",
    "1::2::3::4::",
    "1:::2::3::4",
    '"1"::2::3::4',
    *(
        f"1::2::{stars}::4"
        for stars in ("NaN", "3,5", "４", "1e0", ".5", "5.", "+3", "\t3", "5.5")
    ),
    "1::2::3::4\u2028",
    "1::404::-0::4",
]

MOVIE_LINES = [
    '2::"Quoted, Title::Drama',
    "2::Aardvark::Drama",
    "3::Éclair::A|B",
    "3::Zebra::A|B",
    "4::Bad::Colon::D",
    "5::Short",
    "6",
    "",
    "x::No id::G",
    " 07.0 :: spaced ::",
    "8:::Three colons:::G",
]


def _generate_ratings(
    rng: random.Random, count: int, n_extra_ids: int, n_days: int
) -> list[tuple]:
    def generate_row() -> tuple:
        extra_ids = range(100, 100 + n_extra_ids)
        user_id = (
            HOT_USER_ID if rng.random() < 0.3 else rng.choice([*USER_IDS, *extra_ids])
        )
        movie_id = (
            HOT_MOVIE_ID if rng.random() < 0.2 else rng.choice([*MOVIE_IDS, *extra_ids])
        )
        rating = rng.choice(INVALID_RATINGS if rng.random() < 0.08 else VALID_RATINGS)
        timestamp = 1_576_000_000 + rng.randrange(n_days * 86_400)
        return (
            user_id,
            movie_id,
            rating,
            rng.choice(BOUNDARY_TIMESTAMPS) if rng.random() < 0.2 else timestamp,
        )

    rows = [generate_row() for _ in range(count)]
    return (
        rows
        + rng.choices(rows, k=count // 10)
        + [(HOT_USER_ID, HOT_MOVIE_ID, 4.0, 0)] * (count // 5)
    )


def generate_feed_events(rng: random.Random) -> list[tuple]:
    """Generate out-of-order events, including duplicate deliveries."""
    logged_at = dt.datetime(2024, 1, 1)
    ratings = _generate_ratings(rng, 150, n_extra_ids=3, n_days=60)
    event_ids = rng.sample(range(10_000), len(ratings))
    events = [
        (event_id, *rating, logged_at) for event_id, rating in zip(event_ids, ratings)
    ]
    return rng.sample(events + events[:30], len(events) + 30)


def _generate_saved_effects(rng: random.Random) -> list[tuple]:
    """Generate an effects log with corrections, missing keys and slightly malformed keys."""
    sundays = (str(dt.date(2019, 12, 8) + dt.timedelta(weeks=n)) for n in range(7))
    string_keys = {
        "genres": [None, "", "Drama", "drama", "Comedy", "Comedy ", "Drama|Music"],
        "year": [None, "1970", "2019", "2020", "02020", " 2019", "MMXX"],
        "week": [None, *sundays, "2019-12-8", "2019-12-15T00", "soon"],
        "weekday": [None, *WEEKDAY_NAMES[1:], "monday"],
    }
    keys = [
        ("mu", None, None, None),
        *(("user", user_id, 77, None) for user_id in [HOT_USER_ID, *USER_IDS[:-1]]),
        *(("movie", None, movie_id, "unused") for movie_id in MOVIE_IDS[:-1]),
        *(
            (name, None, None, key)
            for name, values in string_keys.items()
            for key in values
        ),
    ]
    keys += [
        ("mu", 1, 2, "unused"),
        ("user", HOT_USER_ID, None, None),
        *rng.sample(keys, 20),
    ]
    entry_ids = rng.sample(range(1000), len(keys))
    return [(i, *key, rng.randrange(-4, 5) / 8) for i, key in zip(entry_ids, keys)]


def _generate_saved_vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    """Generate vectors with few distinct values to force score ties, followed by malformed ones."""
    invalid_suffixes = [], [1.0, 1.0], [None], [math.nan], [-math.inf]
    malformed = [None, [], *([0.5] * 9 + suffix for suffix in invalid_suffixes)]
    vectors = [rng.choices([0.1, 0.7], k=10) for _ in ids[len(malformed) :]]
    return list(zip(ids, vectors + malformed))


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all input tables. Test, holdout and feed data include IDs and weeks unseen in training."""
    rng = random.Random(7)
    return write_tables(
        data_dir,
        ratings=_generate_ratings(rng, 400, n_extra_ids=0, n_days=40),
        test_ratings=_generate_ratings(rng, 400, n_extra_ids=2, n_days=50),
        holdout_ratings=_generate_ratings(rng, 120, n_extra_ids=2, n_days=50),
        movies=CATALOG,
        rating_feed=generate_feed_events(rng),
        rating_lines=enumerate(RATING_LINES),
        movie_lines=enumerate(MOVIE_LINES),
        saved_effects=_generate_saved_effects(rng),
        saved_user_factors=_generate_saved_vectors(
            rng, [HOT_USER_ID, 100, *USER_IDS[1:]]
        ),
        saved_movie_factors=_generate_saved_vectors(
            rng, [5000, *MOVIE_IDS[1:], 100, 101, 102, 103]
        ),
    )
