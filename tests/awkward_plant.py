"""A small synthetic plant dataset with a high proportion of edge cases.

Values fall on thresholds, timestamps tie or fall on second, hour and day boundaries, and every kind of
dirty data is frequent. The malformed text and corrupt archives are deliberate.
"""

import json
import math
from collections import defaultdict
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from sojourn.operators.catalog import SIGNAL_NAMES
from sojourn.signals import SIGNALS, STATE_SIGNALS
from tests.builders import (
    make_arrow_table,
    at,
    make_frame_row,
    make_rule_json,
    make_zip,
)

DAY_S = 86_400

EQUIPMENT = [
    ("101", "P03"),
    ("102", "P04"),
    ("103", None),
    ("104", "p04"),
    ("105", "P04"),
    ("201", " P04"),
]
CODES = [code for code, _ in EQUIPMENT] + ["109"]

# Time ranges that contain samples: around the hour that daylight saving skips, and around midnight.
ACTIVE_PERIODS = [(6_600, 8_100), (DAY_S - 400, DAY_S + 400)]

SIGNAL_VALUES = {
    "current_amp": [0, 0, 0, 4.9, 5, 10, 15, 20, 20.1],
    "amp_sum": [0, 50, 99.9, 100, 120],
    "temp1": [55, 60, 70, 86.9, 87, 90, 90.25, 95, 250],
    "temp2": [0, 55, 60, 70, 90, 95, -12.5],
    "cw_cv": [0, 50, 60],
    "dp_level": [40, 44, 45, 46, 50, 51],
    "valve": ["ON", "ON", "ON", "ON", "OFF", "on"],
    "level_l": ["ON", "OFF", "OFF", "ON ", "OPEN"],
    "level_ll": ["ON", "OFF", "OFF", "0"],
}
EDGE_CASE_VALUES = [
    *(None, "", " ", "System.__error", "NaN", "-Infinity", "71,5", "12.5f", "1e999"),
    *(" 95 ", "\t9", "+.5e2", "55.", ".", "0x1p3", "٩٥", "1_0"),
]
EDGE_CASE_NAMES = ["양극 1", None, " ", "Cw_Cv", "Cell", "a.b"]
EDGE_CASE_LINES = [
    "",
    "no comma",
    "2024-03-10 24:00:00,1",
    "2024-03-10T01:55:00,1",
    "2024-03-10 01:55:00",
    "\r",
]
UNEXPECTED_PATHS = [
    "p03/101/20240230/T1.dat",
    "p05/101/20240310/T1.dat",
    "p04/101/20240310/T1.dat",
    "p03/103/20240401/T1.dat",
    "p03/103/20240401/old/T1.dat",
    "p03/103/20240401/T1.dat.bak",
]

# Seconds between consecutive samples, mapped to their sampling weights.
SAMPLE_STEPS = {0: 9, 0.25: 6, 0.5: 9, 1: 30, 5: 60, 20: 60, 60: 30, 600: 1, 600.5: 1}

RULE_IDS = [
    "D_TI-1",
    "D_TI-2",
    "D_TI-1 ",
    "d_ti-1",
    "D_TI-여름",
    "E_TI",
    "B_PLH-1",
    "B_TD-1",
    "-5",
]


def write_edge_case_plant(output_dir: Path, seed: int = 7) -> None:
    """Write all plant tables to ``output_dir`` as Parquet, with rows in random order."""
    rng = Random(seed)
    catalog, logged_tags = _tags(rng)
    readings = _generate_readings(rng, logged_tags)
    runs = _runs(rng)
    tag_files, day_archives = _generate_raw_files(rng, readings)
    stored = _generate_intervals(rng, 500)
    pending = [
        (*row, at(rng.choice([0, 0, DAY_S])))
        for row in _generate_intervals(rng, 300) + stored[:20]
    ]
    tables = {
        "equipment": EQUIPMENT,
        "tag_catalog": catalog,
        "production_runs": runs,
        "rule_files": _build_rule_files(),
        "sensor_readings": readings + rng.sample(readings, 200),
        "tag_files": tag_files,
        "day_archives": day_archives,
        "signal_frames": _generate_frames(rng),
        "stored_intervals": list({row[:3]: row for row in stored}.values()),
        "pending_intervals": pending
        + pending[:30]
        + [(*row[:3], row[2], row[4]) for row in pending[:50]],
        "stored_summaries": [
            (
                run_id,
                rule_id,
                rng.choice([1, 60, 60, 900]),
                rng.choice([None, 0.5, 0.5, 140.0]),
            )
            for run_id in [*(run[0] for run in runs), 999]
            for rule_id in RULE_IDS
            if rng.random() < 0.4
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rng.sample(rows, len(rows))),
            output_dir / f"{name}.parquet",
        )


def _build_rule_files() -> list[tuple]:
    operating = (
        json.loads(make_rule_json())
        | json.loads(make_rule_json("B_PLH-short", "E_PLH-it's", dpl1=0.125, dpl2=4))
        | json.loads(make_rule_json("B_PLH-long", "X_NEW-1", dpl1=40, amp=12))
        | json.loads(make_rule_json("B_TD-여름", "B_LLU-0", pv="0", lv1="0"))
    )
    initial = json.loads(make_rule_json(cw=40, dpl1=0.5)) | json.loads(
        make_rule_json("D_TI-old", tz1=80)
    )
    return [
        ("operating", json.dumps(operating)),
        ("initial", json.dumps(initial)),
        (
            "_draft",
            '{"D_TI-1": {"pv": 1, "amp1": true}, "E_TI": null, "-5": {"cw": 1e2}, "E_TI": []}',
        ),
        ("cut off", make_rule_json()[:50]),
        ("trailing", "{} {}"),
        ("unset", "{}"),
        ("blank", ""),
    ]


def _tags(rng: Random) -> tuple[list[tuple], list[tuple]]:
    """Return the tag catalog rows and a ``(code, tag_id, signal)`` tuple for each tag that logs values."""
    catalog, logged_tags = [], []
    for code in CODES:
        names = [
            (name, signal) for name, signal in SIGNAL_NAMES.items() if code != "104"
        ]
        names += [
            ("액온도1", "temp1"),
            ("액온도2", "temp2"),
            ("차압식", "dp_level"),
        ] * (code in ("101", "102"))
        names += [(name, "cw_cv") for name in ("전압", *rng.sample(EDGE_CASE_NAMES, 3))]
        for index, (name, signal) in enumerate(names):
            tag_id = f"{rng.choice(['T', '_t', 'data', '태그'])}{code}.{index}a"
            catalog.append(
                (
                    code,
                    tag_id,
                    name and rng.choice([name, f"{name} Cell", " ".join(name)]),
                )
            )
            logged_tags.append((code, tag_id, signal))
        logged_tags += [
            (code, "unlisted", "temp1"),
            (code, "twice", "temp1"),
            (code, "lent", "cw_cv"),
        ]
    catalog += [("101", "twice", "전압")] * 2 + [
        ("201", "lent", "전류"),
        ("102", "lent", "예비"),
    ]
    return (
        catalog + [("101", "silent", "col 2"), ("101", "silent too", "Cellcol1")],
        logged_tags,
    )


def _generate_readings(rng: Random, logged_tags: list[tuple]) -> list[tuple]:
    rows = []
    for code, tag_id, signal in logged_tags:
        line_numbers = defaultdict(int)
        is_stuck = rng.random() < 0.25
        for start, end in ACTIVE_PERIODS:
            second = start + rng.choice([0, 0, 0.5, 90])
            raw_value = None
            end = rng.choices([end, end - 200, start], [30, 1, 1])[0]
            while second < end:
                if raw_value is None or rng.random() < (0.01 if is_stuck else 0.5):
                    raw_value = _generate_raw_value(rng, signal)
                day = at(second).date()
                line_numbers[day] += 1
                candidate_times = [
                    at(second),
                    at(second - 9),
                    None,
                    datetime(1970, 1, 1),
                ]
                event_time = rng.choices(candidate_times, [90, 3, 1, 1])[0]
                landed_at = at(
                    second
                    + rng.choices(
                        [60, DAY_S, DAY_S + 0.000001, 3 * DAY_S], [40, 1, 1, 2]
                    )[0]
                )
                rows.append(
                    (
                        code,
                        day,
                        tag_id,
                        event_time,
                        line_numbers[day],
                        raw_value,
                        landed_at,
                    )
                )
                second += rng.choices(list(SAMPLE_STEPS), SAMPLE_STEPS.values())[0]
    return rows


def _generate_raw_value(rng: Random, signal: str) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(EDGE_CASE_VALUES)
    text = str(rng.choice(SIGNAL_VALUES[signal]))
    return {"ON": "OPEN", "OFF": "CLOSE"}.get(text, text) if signal == "valve" else text


def _runs(rng: Random) -> list[tuple]:
    spans = [
        (code, start + 30.5, end - 20.5)
        for code in CODES
        for start, end in ACTIVE_PERIODS
    ]
    spans += [
        ("102", 6_000, 2 * DAY_S),
        ("102", 7_000, 7_000),
        ("102", 7_000.2, 7_000.7),
        (None, 0, 9),
    ]
    spans += [
        ("103", 7_500, 7_400),
        ("103", DAY_S - 0.5, DAY_S + 50),
        ("105", -40 * DAY_S, -39 * DAY_S),
    ]
    for _ in range(45):
        start = rng.randrange(6_600, 8_100, 50)
        spans.append(("101", start, start + rng.choice([0, 50, 50, 130])))
    runs = [(code, at(start), at(end)) for code, start, end in spans]
    runs += [("101", None, at(5)), ("101", at(5), None)]
    booked_hours = [0.25, 0.25, 0.001, 0.0, None]
    return [
        (run_id, *run, rng.choice(booked_hours)) for run_id, run in enumerate(runs, 1)
    ]


def _generate_raw_files(
    rng: Random, readings: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    files_by_folder = defaultdict(lambda: defaultdict(str))
    for code, day, tag_id, event_time, _, raw_value, _ in readings:
        folder = f"p0{4 if code in ('102', '105') else 3}/{code}/{day:%Y%m%d}"
        line = (
            rng.choice(EDGE_CASE_LINES)
            if event_time is None
            else f"{event_time},{raw_value or ''}"
        )
        files_by_folder[folder][f"{tag_id}.dat"] += line + rng.choice(
            ["\r\n", "\r\n", "\n"]
        )

    files, archives = {}, {}
    for index, (folder, members) in enumerate(files_by_folder.items()):
        if index % 3 != 0:
            files |= {f"{folder}/{name}": text for name, text in members.items()}
        if index % 3 != 1:
            num_edits = index % 2
            zip_members = [
                (name, text.replace(",60", ",61", num_edits).rstrip())
                for name, text in members.items()
            ]
            extra_members = [
                (zip_members[-1][0], "replaced"),
                ("old/T1.dat", b"\xff"),
                ("notes.txt", b"\xff"),
            ]
            archives[f"{folder}.zip"] = make_zip(
                extra_members + zip_members[index % 3 :]
            )

    line = "2024-03-12 00:00:00,1"
    files |= dict.fromkeys(UNEXPECTED_PATHS, line)
    files["p04/102/20240312/.keep"] = ""
    archives["p04/102/20240312.zip"] = archives["p04/102/20241312.zip"] = make_zip(
        [("T1.dat", line)]
    )
    archives["p04/105/20240130.zip"] = make_zip([("T1.dat", line)])[:40]
    archives["p04/105/20240131.zip"] = make_zip([("T1.dat", line), ("T2.dat", b"\xff")])
    archives["p04/105/20240201.zip"], archives["p04/105/20240202.zip"] = (
        make_zip([]),
        b"",
    )
    return list(files.items()), list(archives.items())


def _generate_frames(rng: Random) -> list[tuple]:
    rows = []
    for run_id in range(1, 29):
        code = CODES[run_id % len(CODES)]
        second = rng.choice([7_000, DAY_S - 200])
        absent_by_day = [rng.sample(SIGNALS, rng.choice([0, 0, 1])) for _ in range(2)]
        values = {name: rng.choice(SIGNAL_VALUES[name]) for name in SIGNALS}
        change_probability = rng.choice([0.01, 0.03, 0.2])
        for _ in range(rng.choice([1, 3, 300, 400, 400, 400])):
            for name in SIGNALS:
                if rng.random() < (0.3 if name == "dp_level" else change_probability):
                    missing_values = (
                        [None] if name in STATE_SIGNALS else [None, math.nan]
                    )
                    values[name] = rng.choice(SIGNAL_VALUES[name] * 3 + missing_values)
            rows.append(
                make_frame_row(
                    second, run_id, code, absent_by_day[second >= DAY_S], **values
                )
            )
            second += rng.choices(
                [1, 2, 7, 59, 60, 61, 100, 101, 900], [300, 20, 10, 2, 2, 2, 2, 2, 1]
            )[0]
    # One long run whose level oscillates with a 45-second period, with gaps.
    for second in range(700):
        level = {0: 0.0, 1: None, 2: math.nan}.get(
            second % 50, round(50 + math.sin(second * 2 * math.pi / 45), 1)
        )
        rows += [make_frame_row(7_000 + second, 29, CODES[0], dp_level=level)] * (
            second % 40 > 0
        )
    return rows


def _generate_intervals(rng: Random, count: int) -> list[tuple]:
    rows = []
    for _ in range(count):
        start = (
            rng.choice([6 * 3_600, DAY_S])
            + rng.randrange(-900, 900, 50)
            + rng.choice([0, 0, 1])
        )
        end = min(
            start + rng.choice([0, 0, 49, 50, 100, 700]),
            (start // DAY_S + 1) * DAY_S - 1,
        )
        rows.append(
            (
                rng.choice([1, 2, 3, 4, 18, 999]),
                rng.choice(RULE_IDS),
                at(start),
                at(end),
            )
        )
    return rows
