"""Generate a small dataset of edge-case rows. All names and malformed lines are synthetic."""

import itertools
import random
from pathlib import Path

import pyarrow.parquet as pq

from kithgraph.sources.tables import SCHEMAS
from tests.support import arrow_table, at

IDS = [-(2**63), -7, 0, *range(1, 57), 5_000_000_000, 2**63 - 1]
POPULAR, HUB, OTHER_HUB = 1, 2, 3
MALFORMED_LINES = [
    None,
    "",
    "\t",
    "id\tlist",
    "4\t5,,6",
    "4\t\tmoved",
    "4\t 5",
    "4\t5.0",
    "4\t9223372036854775808",
    "\N{ZERO WIDTH NO-BREAK SPACE}4\t5",
    "4\t\N{ARABIC-INDIC DIGIT FIVE}",
    "4\t5\N{LINE SEPARATOR}",
    "4\t+-5",
]


def write_empty_tables(output_dir: Path) -> str:
    return _write_tables(output_dir, {name: [] for name in SCHEMAS})


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    friend_lists = _friend_lists(rng)
    tables = {
        "friend_lists": friend_lists,
        "adjacency_lines": [
            (_format_line(rng, *row),)
            for row in rng.choices(friend_lists, k=len(friend_lists))
        ],
        "line_updates": _with_duplicates(rng, _line_updates(rng, friend_lists)),
        "link_events": _with_duplicates(rng, _link_events(rng)),
        "suggestion_log": _with_duplicates(rng, _suggestion_log(rng)),
        "members": _members(rng),
        "blocked_pairs": [
            (*_random_pair(rng), rng.choice([None, _random_timestamp(rng)]))
            for _ in range(60)
        ],
        "club_members": [
            (max(0, rng.randint(-3, 8)), rng.choice(IDS), None) for _ in range(90)
        ],
        "featured_accounts": [(POPULAR, "Popular"), (9, "Plain"), (777, "Unknown")],
    }
    return _write_tables(output_dir, tables)


def _write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(arrow_table(rows, name), output_dir / f"{name}.parquet")
    return str(output_dir)


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 8)


def _random_timestamp(rng: random.Random):
    """Sample in six-hour steps so that timestamp ties and exact window boundaries are common."""
    return at(hours=6 * rng.randrange(60), microseconds=rng.choice([0, 0, 0, 1]))


def _random_pair(rng: random.Random) -> list[int]:
    """Sample a pair of ids, skewed so that a third of all pairs are the same two people."""
    return rng.sample([4, 5], 2) if rng.random() < 1 / 3 else rng.choices(IDS[:20], k=2)


def _friend_lists(rng: random.Random) -> list[tuple]:
    adjacency = {person: [] for person in IDS}
    edges = [rng.sample(IDS, 2) for _ in range(90)]
    edges += [(HUB, dst) for dst in rng.sample(IDS, 53)]
    edges += [(OTHER_HUB, dst) for dst in rng.sample(IDS, 25)]
    edges += itertools.combinations(range(100, 105), 2)
    edges += itertools.pairwise([9, *range(200, 205)])
    for src, dst in edges:
        adjacency.setdefault(src, []).append(dst)
        if rng.random() < 0.92 or dst >= 100:
            adjacency.setdefault(dst, []).append(src)
    adjacency[300] = list(range(10, 24))
    adjacency[301] = list(range(10, 24))
    adjacency[302] = list(range(12, 26))
    rows = [
        (6, None),
        (6, None),
        (400, None),
        (401, []),
        (402, [402]),
        (403, [None, 999]),
    ]
    for person, friends in adjacency.items():
        friends += rng.choice(
            [[], [], [POPULAR], [POPULAR], [None], [person], friends[:1]]
        )
        split_at = rng.choice([0, 0, 0, 2])
        rows += (
            [(person, friends[:split_at]), (person, friends[split_at:])]
            if split_at
            else [(person, friends)]
        )
    return _with_duplicates(rng, rows) + [(OTHER_HUB, adjacency[OTHER_HUB])] * 2


def _format_line(rng: random.Random, person: int, friends: list | None) -> str:
    def format_id(value: int) -> str:
        return (
            rng.choice(["", "", "+", "00"]) + str(value) if value >= 0 else str(value)
        )

    if friends is None:
        return format_id(person) + rng.choice(["", "\t", "\t\t"])
    entries = (
        ",".join(format_id(friend) for friend in friends if friend is not None) or ","
    )
    return f"{format_id(person)}\t{entries}" + rng.choice(
        ["", "", ",,", "\t", "\tnote, 1"]
    )


def _line_updates(rng: random.Random, friend_lists: list[tuple]) -> list[tuple]:
    lines = [
        (rng.randrange(6), _format_line(rng, *rng.choice(friend_lists[:25])))
        for _ in range(80)
    ]
    lines += [(rng.randrange(4, 8), line) for line in MALFORMED_LINES]
    return [
        (
            update_id,
            delivery_id,
            at(days=rng.randrange(4)),
            _random_timestamp(rng),
            line,
        )
        for update_id, (delivery_id, line) in enumerate(rng.sample(lines, len(lines)))
    ]


def _link_events(rng: random.Random) -> list[tuple]:
    event_types = ["add", "add", "add", "remove", "remove", "mute", "Add"]
    events = [
        (*_random_pair(rng), rng.choice(event_types), _random_timestamp(rng))
        for _ in range(300)
    ]
    events += [
        (rng.choice(IDS), rng.choice([HUB, None]), "add", _random_timestamp(rng))
        for _ in range(30)
    ]
    events += [(403, 999, "remove", at(days=20)), (888, 889, "add", at(days=2))]
    events += [(7, 10 + n, "add", at(days=3, minutes=5 * n)) for n in range(15)]
    events += [
        (8, 10 + n, "add", at(days=3, minutes=5 * n, microseconds=n > 7))
        for n in range(15)
    ]
    events += [(9, 10 + n % 14, "add", at(days=3, seconds=n)) for n in range(30)]
    shuffled_events = rng.sample(events, len(events))
    return [
        (event_id, *row, _random_timestamp(rng))
        for event_id, row in enumerate(shuffled_events)
    ]


def _suggestion_log(rng: random.Random) -> list[tuple]:
    rows = []
    for impression_id in range(400):
        person, candidate = _random_pair(rng)
        arm = ["control", "compact", "Control"][(person + (rng.random() < 0.02)) % 3]
        rows.append(
            (
                impression_id,
                rng.choices([person, None], [20, 1])[0],
                candidate,
                rng.randint(1, 10),
                rng.choice(["feed", "email", "unknown", None]),
                rng.choice([arm, arm, None]),
                rng.choices(["ignored", "dismissed", "requested", None], [14, 2, 1, 2])[
                    0
                ],
                (
                    _random_timestamp(rng)
                    if impression_id % 20
                    else at(days=50, hours=impression_id // 10)
                ),
                _random_timestamp(rng),
            )
        )
    return rows


def _members(rng: random.Random) -> list[tuple]:
    return [
        (
            person,
            rng.choice(["Åsa Quill", " åsa quill ", "Bo Wren", "", " ", None]),
            rng.choice(["Ölby", " ölby", "Zed", "zed\t", "", None, f"Hamlet {person}"]),
            at(days=-rng.randrange(1, 9)),
            rng.choices(["active", "suspended", "deleted", "Deleted"], [12, 1, 2, 1])[
                0
            ],
            rng.choice([True, True, False, None]),
            rng.choice(["genuine", "fake", None]),
        )
        for person in [*IDS[:50], *IDS[-2:], 100, 200, 300, 301, 302, 400, 401, 555]
    ]
