"""Generators for small edge-case tables. All values, valid or malformed, are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import EVENT_SCHEMA, FEED_SCHEMA, HEADER
from viewlytics.schema import HEADER_MAPPING, VIEW_COLUMNS

SKEWED_KEY = {"user_id": 7, "session_id": "kiosk", "event_type": "Loop"}
# The night of the DST transition (2:00 to 3:00) in the test session's time zone.
BASE_TIME = datetime(2024, 3, 9, 22)

EDGE_CASE_VALUES = {
    "user_id": [
        0,
        -3,
        1_200_000_000,
        1_200_000_001,
        2**31 - 1,
        2**31,
        -(2**31) - 1,
        10**17,
    ],
    "start_watching": [
        *("3/10/2024 2:30", "11/3/2024 1:30:5", "2024-03-10 02:30:00", "2/29/2024 0:0"),
        *(
            "1/1/0001 0:00",
            "12/31/1969 23:59:59",
            "12/30/9999 23:59",
            "10/10/1582 1:00",
        ),
        *(
            "2/30/2024 1:00",
            "3/1/2024 24:00",
            "3/1/2024 1:00:60",
            "1/1/0000 1:00",
            "3/1/24 1:00",
        ),
        *(
            " 3/1/2024 1:00",
            "3/1/2024 1:00 ",
            "2024-3-1 01:00:00",
            "2024-03-01",
            "",
            "soon",
        ),
    ],
    "session_id": ["unknown", "0", "", " ", "D1", "d" * 255, "d" * 256],
    "province": [
        "NORTH",
        "north ",
        "d'ab-3x",
        "ést|ЖЕЛ",
        "a, b",
        "a",
        "",
        "unknown",
        "N/A",
    ],
    "city": [
        "Port",
        "por",
        "pört",
        "p😀rt",
        "sport",
        " port",
        "b, c",
        "c",
        " ",
        "x" * 250,
    ],
    "event_type": [
        "a, b",
        'the "best"',
        "a\\b",
        '"',
        "unknown",
        "",
        "￮",
        "🎬" * 255,
        "é" * 256,
    ],
    "play_time_ms": [
        0,
        -1,
        1,
        1_800_000,
        1_800_001,
        86_400_000,
        86_400_001,
        2**31 - 1,
        2**31,
    ],
    "content_type": ["live", "unknown", "", "null"],
    "device_type": ["tv", "unknown", " "],
}
NUMERIC_STRINGS = [
    *(
        "12.7",
        "-12.7",
        "-.5",
        "5.",
        "1e3",
        "1.5E+1",
        "15e-1",
        "+35",
        " 450 ",
        "007",
        "1e30",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "1,200",
        "12d",
        "inf",
        "0x1F",
        "-",
        "١٢",
    ),
]
DELAYS = [
    *(timedelta(0), timedelta(minutes=3), timedelta(hours=9), timedelta(hours=24)),
    *(
        timedelta(hours=24, microseconds=1),
        timedelta(days=9),
        timedelta(microseconds=-1),
    ),
]


def _generate_view(rng: random.Random, edge_case_share: float = 0.15) -> dict:
    day = rng.choice([0, 0, 1, 6, 7, 28])
    time = BASE_TIME + timedelta(days=day, minutes=10 * rng.randrange(48))
    user_id = rng.randint(1, 40)
    view = {
        "user_id": user_id,
        "start_watching": f"{time.month}/{time.day}/{time.year} {time.hour}:{time.minute:02}",
        "session_id": (
            f"d{user_id // 3}" if user_id % 2 else f"e{user_id}-{rng.randrange(3)}"
        ),
        "province": rng.choice(["north", "south", "isl.west"]),
        "city": rng.choice(["port", "fort", "hill"]),
        "event_type": f"Title {int(rng.paretovariate(0.6)) % 60}",
        "play_time_ms": rng.choice([1500, 600_000, 3_600_000]),
        "content_type": rng.choice(["Live", "Movie", "Clip"]),
        "device_type": rng.choice(["TV", "Phone"]),
    }
    overrides = {
        c: rng.choice([None, *EDGE_CASE_VALUES[c]])
        for c in view
        if rng.random() < edge_case_share
    }
    return view | overrides


def _generate_views(
    rng: random.Random, num_regular: int, num_skewed: int
) -> list[dict]:
    views = [_generate_view(rng) for _ in range(num_regular)] + [
        dict.fromkeys(VIEW_COLUMNS)
    ] * 3
    views += [_generate_view(rng) | SKEWED_KEY for _ in range(num_skewed)]
    return views + rng.sample(views, len(views) // 10)


def _generate_episode_views(rng: random.Random) -> list[dict]:
    titles = [f"Saga Ep {n}" for n in (1, 1, 2, 2, 3, 5, "01", 10**9)] + [
        " Ep 1",
        "A Ep 1 Ep 2",
    ]
    return [
        _generate_view(rng) | {"event_type": rng.choice(titles)} for _ in range(300)
    ]


def _generate_feed(rng: random.Random) -> list[dict]:
    feed = []
    for view in _generate_views(rng, 700, 200):
        time = BASE_TIME + timedelta(
            days=rng.choice([0, 1, 2, 3]), minutes=10 * rng.randrange(48)
        )
        time += timedelta(microseconds=rng.choice([0, 0, 0, 1]))
        if rng.random() < 0.1:
            view = view | {"user_id": rng.randint(100, 110)}
        view = view | {"event_time": None if rng.random() < 0.03 else time}
        for _ in range(rng.randint(1, 2)):
            feed.append(view | {"received_at": time + rng.choice(DELAYS)})
    return feed


def _stringify_view(rng: random.Random, view: dict, dirty_share: float) -> dict:
    fields = {
        name: None if value is None else str(value) for name, value in view.items()
    }
    dirty_columns = [
        name for name in ("user_id", "play_time_ms") if rng.random() < dirty_share
    ]
    return fields | {name: rng.choice(NUMERIC_STRINGS) for name in dirty_columns}


def _quote_field(text: str | None) -> str:
    text = text or ""
    return '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text


def _escape_field(rng: random.Random, text: str | None) -> str:
    text = (text or "").replace("\\", "\\\\")
    return (
        _quote_field(text)
        if rng.random() < 0.5
        else text.replace('"', '\\"').replace(",", "\\,")
    )


def _corrupt_line(rng: random.Random, line: str) -> str:
    if rng.random() > 0.2:
        return line
    pos = rng.randrange(len(line))
    with_insertion = (
        line[:pos] + rng.choice(['"', '""', ",", "\\", "\t", "\r"]) + line[pos:]
    )
    corrupted = [
        with_insertion,
        with_insertion,
        line[:pos],
        line + ",",
        line + "\\",
        f'"{line}',
    ]
    return rng.choice([*corrupted, "", "  ", HEADER])


def _generate_malformed_view(rng: random.Random) -> dict:
    view = _stringify_view(rng, _generate_view(rng), dirty_share=0.25)
    if rng.random() > 0.3:
        return view
    csv_line = _corrupt_line(rng, ",".join(map(_quote_field, view.values())))
    return dict.fromkeys(VIEW_COLUMNS) | {"user_id": csv_line}


def _generate_export_files(rng: random.Random) -> list[list[str | None]]:
    def make_lines(
        headers: list[str], count: int, edge_case_share: float = 0.15
    ) -> list[str]:
        views = [
            _stringify_view(
                rng, _generate_view(rng, edge_case_share), edge_case_share / 3
            )
            for _ in range(count)
        ]
        return [
            ",".join(_quote_field(v.get(HEADER_MAPPING.get(h), "1.5")) for h in headers)
            for v in views
        ]

    columns = list(HEADER_MAPPING)
    layouts = [
        columns,
        columns[::-1],
        [*columns, "", "Build", "Build", "City"],
        columns[:6],
        columns[1:],
    ]
    files = [
        [",".join(h), *[_corrupt_line(rng, line) for line in make_lines(h, 150)]]
        for h in layouts
    ]
    files.append(
        [",".join(f'"{header}"' for header in columns), *make_lines(columns, 20, 0)]
    )
    files.append([HEADER, *make_lines(columns, 5, 0), "1,,,,," + "t" * 256])
    invalid_headers = (None, "", "  ", f'"{HEADER}', HEADER.lower())
    files += [[header, *make_lines(columns, 3)] for header in invalid_headers]
    return [*files, [HEADER], [HEADER, "", " "], ["Iduser"]]


def _build_lines_table(files: list[list[str | None]]) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {"file_id": file_id, "line_no": line_no, "line": line}
            for file_id, lines in enumerate(files, -1)
            for line_no, line in reversed(list(enumerate(lines, 1)))
            if line is not None
        ]
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    malformed_files = [
        [header]
        + [
            _corrupt_line(
                rng,
                ",".join(
                    _escape_field(rng, text)
                    for text in _generate_malformed_view(rng).values()
                ),
            )
            for _ in range(120)
        ]
        for header in (HEADER, "", None, "1,2,3")
    ]
    malformed_rows = [
        {"row_id": 9000 - 3 * i} | _generate_malformed_view(rng) for i in range(3900)
    ]
    events = _generate_views(rng, 2500, 3500) + _generate_episode_views(
        random.Random(seed)
    )
    erasure_user_ids = [3, 3, 7, 104, 999, 0, -3, None, 10**17]
    return {
        "view_events": pa.Table.from_pylist(events, EVENT_SCHEMA),
        "view_feed": pa.Table.from_pylist(_generate_feed(rng), FEED_SCHEMA),
        "damaged_rows": pa.Table.from_pylist(malformed_rows),
        "export_lines": _build_lines_table(_generate_export_files(rng)),
        "damaged_lines": _build_lines_table(malformed_files),
        "erasure_requests": pa.table(
            {"request_id": range(len(erasure_user_ids)), "user_id": erasure_user_ids}
        ),
    }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    for name, table in generate_edge_case_tables(seed).items():
        pq.write_table(table, output_dir / f"{name}.parquet")
