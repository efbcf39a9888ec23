"""Edge-case input tables for a small fleet, covering every kind of irregular row the schemas allow.

All tags, readings and malformed lines are synthetic.
"""

import random
from datetime import datetime, timedelta

from plantseries import schemas

NAN, INF = float("nan"), float("inf")
# The 30-hour range spans two midnights and the North American daylight saving time gap.
START = datetime(2019, 3, 9, 21)
DURATION_SECONDS = 30 * 3600

BASELINE_VALUES = {
    "mill_temp": 80,
    "unit_load": 260,
    **dict.fromkeys(schemas.FEEDS, 40),
    **dict.fromkeys(schemas.CURRENTS, 18),
}
GROUP_SIZES = {"fan_current": 2, "steam_temp": 3, "wall_temp": 5}


def make_edge_case_tables():
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    return {
        "readings": _make_readings(rng),
        "split_lines": _make_split_lines(rng),
        "unit_frames": _make_frames(rng),
        "lab_results": _make_lab_results(rng),
        "feature_catalog": _make_catalog(),
        "point_bounds": _BOUNDS,
        "range_rules": _RULES,
        "sensor_groups": _GROUPS,
        "export_lists": _EXPORT_LISTS,
        "outage_periods": _OUTAGES,
    }


def _time(seconds):
    return START + timedelta(seconds=seconds)


def _inject_missing(rng, value, probability=0.1):
    return rng.choice([None, NAN, INF, -INF]) if rng.random() < probability else value


def _make_readings(rng):
    baselines = {
        f"U{unit}.{name}": baseline
        for unit in (1, 2)
        for name, baseline in BASELINE_VALUES.items()
    }
    baselines |= {
        f"U{unit}.{name}{n}": 100 + n
        for unit in (1, 2)
        for name, size in GROUP_SIZES.items()
        for n in range(size)
    }
    baselines |= {"u1.unit_load": 5, "U1.unit_load ": 6, "试验😀": 7, "": 8}
    rows = []

    def add_reading(point, date, value, delay=600):
        arrived_at = (date or START) + timedelta(seconds=delay)
        rows.append(
            (
                rng.choice([None, 1, 2, 3]),
                date,
                value,
                rng.choice(["Good", "", None, "待核"]),
                point,
                arrived_at,
            )
        )

    for point, baseline in baselines.items():
        for _ in range(60):
            date = _time(rng.randrange(DURATION_SECONDS) + rng.choice([0, 0, 0.25]))
            # Include very late arrivals and readings timestamped in the future due to clock skew.
            delay = rng.choice([600, 600, 600, 7_200, 21_600, 21_601, 150_000, -90_000])
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                value = _inject_missing(rng, baseline * rng.randrange(40, 88) / 64)
                add_reading(point, date, value, delay + rng.choice([0, 60]))
        rows.append(rows[-1])
        add_reading(point, None, baseline)
        add_reading(point, datetime(2000, 1, 1), baseline, delay=604_000_000)
    for step in range(40):
        add_reading(
            "U1.wall_temp0", _time(9_000 + 90 * step), None if step == 25 else 77.0
        )
        add_reading(
            "stuck",
            _time(10_000 + 40 * step),
            0.0 if step % 2 else -0.0,
            delay=3_000 * (40 - step),
        )
        add_reading("burst", _time(5), float(step // 12))
    add_reading("U1.wall_temp1", _time(50_000), 8.8e11)
    add_reading("U1.wall_temp2", _time(50_010), -9999.0)
    for seconds in (-500, 40_000):
        add_reading("blank", _time(seconds), NAN)
    for seconds in (0, 1_800, 3_600.5):
        add_reading("paused", _time(seconds), 1.0)
    for point, boundary in (
        ("first", datetime(2017, 5, 1)),
        ("last", datetime(2019, 12, 20)),
    ):
        for offset in (-1, 0, 1):
            add_reading(point, boundary + timedelta(microseconds=offset), 2.0 + offset)
    add_reading("undated", None, 1.0)
    add_reading("ancient", datetime(1969, 12, 31, 23, 59, 59, 500_000), 1.0)
    rng.shuffle(rows)
    return rows


def _make_catalog():
    entries = []
    for unit in (1, 2):
        entries += [(unit, name, f"U{unit}.{name}") for name in BASELINE_VALUES]
        entries += [
            (unit, name, " ".join(f"U{unit}.{name}{n}" for n in range(size)))
            for name, size in GROUP_SIZES.items()
        ]
        entries += [
            (unit, name, f"Lab.U{unit}.{name}")
            for name in schemas.LAB_COLUMNS[: 7 - unit]
        ]
        entries += [(unit, name, None) for name in ("extra_coal", "ratio_a", "date")]
    entries += [
        (1, "nox", "  U1.fan_current0 U1.fan_current0  blank absent U2.fan_current1 "),
        (1, "air_flow", "paused stuck"),
        (1, "flue_oxygen", "blank"),
        (1, "furnace_pressure", "absent undated"),
        (1, "not a column", "试验😀"),
        (2, "steam_temp", "U1.steam_temp0"),
        (2, "unit_load", "U2.unit_load U1.unit_load"),
        (2, "ash", "Lab.U1.ash"),
        (2, "slag", "lab.U2.slag"),
        (2, "air_flow", ""),
        (3, "mill_temp", "absent"),
        (3, "unit_load", "U1.unit_load"),
        (3, "moisture", "Lab.U3.moisture burst"),
        (4, "other", "blank"),
        (4, "nox", "stuck"),
    ]
    return [
        {
            "feature_id": 10 * n - 30,
            "unit_id": unit,
            "feature": name,
            "caption": ' "温度", (°C)\n',
            "members": members,
        }
        for n, (unit, name, members) in enumerate(entries)
    ]


_BOUNDS = [
    ("U1.unit_load", 0.0, 330.0),
    ("U1.unit_load", 0.0, 330.0),
    ("U1.feed_a", 30.0, 50.0),
    ("U1.feed_a", 28.0, 48.0),
    ("U1.feed_b", NAN, 45.0),
    ("U1.feed_b", None, 45.0),
    ("U1.fan_current0", 110.0, 90.0),
    ("U1.fan_current1", -INF, INF),
    ("U1.steam_temp0", 0.0, 120.0),
    ("U1.steam_temp1", -0.0, 125.0),
    ("U2.wall_temp0", None, 0.0),
    ("Lab.U1.ash", 20.0, 30.0),
    ("U1.wall_temp", 0.0, 1.0),
    ("U2.mill_temp ", 0.0, 1.0),
    ("试验😁", 0.0, 1.0),
    ("U2.unit_laod", 0.0, 1.0),
    ("A_B_C", 0.0, 2.0),
]

_RULES = [
    (5, "U1.mill_temp,,U1.steam_temp1,U1.steam_temp1", 60.0, 105.0, "drop"),
    (-2, "U1.mill_temp,unknown", 0.0, 1.0, "fill"),
    (7, "blank,U1.unit_load ", NAN, INF, None),
    (8, "U2.wall_temp1", 120.0, 80.0, ""),
    (9, "U2.fan_current0,Lab.U2.moisture", 25.0, None, 'a "b" c'),
    (10, "", None, None, None),
]

_GROUPS = [
    (1, "U1.steam_temp0,U1.steam_temp1,U1.steam_temp2", "主汽 温度", 1),
    (2, "U1.unit_load,U1.unit_load", None, 2),
    (3, "U1.unit_load ,,U1.feed_a,U1.feed_b", "", None),
    (4, "alone", "null", None),
    (5, "", None, None),
    (6, 'null,"quoted"\\,tab\there', "a\nb", -1),
    *(
        (10 + n, f"link{n * 7 % 20},link{(n + 1) * 7 % 20}", "chain", 0)
        for n in range(19)
    ),
    (40, "link3,U2.wall_temp4", "bridge", 0),
]

_EXPORT_LISTS = [
    (3, 1, "U1.unit_load"),
    (1, 1, "U1.wall_temp0"),
    (2, 1, "absent"),
    (9, 1, "U1.wall_temp0"),
    (8, 1, "stuck"),
    (4, 2, "absent"),
    (5, 2, "U2.unit_load"),
    (6, 3, "blank"),
]

_OUTAGES = [
    (1, 1, _time(9_000), _time(12_000), "trip"),
    (2, 1, _time(9_000), _time(12_000), None),
    (3, 1, _time(11_000), _time(20_000.25), "消缺"),
    (4, 1, _time(60_000), _time(50_000), "ends before it starts"),
    (5, 2, _time(100_000), None, "a whole day"),
    (6, 3, datetime(1900, 1, 1), _time(2_000), "no real start"),
    (7, 4, _time(10_500), datetime(9999, 12, 31), "no real end"),
    (8, 9, _time(0), _time(0), "empty"),
]


def _make_frames(rng):
    rows = []
    for unit in range(1, 6):
        steps = [
            *range(480, 600),
            *range(880, 1_100, 2),
            *range(1_250, 1_290),
            *range(4_850, 4_870),
        ]
        for step in (step for step in steps if rng.random() < 0.93):
            load = (
                rng.choice([200.0, 150.0])
                if step % 50 < 6
                else round(rng.uniform(210, 600), 1)
            )
            row = {
                "unit_load": 300.1 if unit == 2 else load,
                "flue_oxygen": rng.randrange(96, 192) / 32,
            }
            for feed, current in zip(schemas.FEEDS, schemas.CURRENTS):
                row[feed] = (
                    rng.choice([0.0, 0.6, 1.0, -1.5])
                    if step % 37 < 3
                    else round(load / 9 + rng.gauss(0, 3), 5)
                )
                row[current] = (
                    rng.choice([0.0, 15.0, 14.9])
                    if rng.random() < 0.2
                    else round(rng.uniform(20, 40), 1)
                )
            row |= {
                "steam_temp": 540.1,
                "nox": 100 + load / 2 + 30 * row["flue_oxygen"] + rng.gauss(0, 5),
            }
            if unit == 3:
                row |= {
                    "current_a": rng.choice([0.0, 0.0, 15.0]),
                    "current_b": 0.0,
                    "nox": None,
                }
            if unit == 4:
                row |= {
                    "feed_c": None,
                    "steam_temp": None if step < 1_000 else float(step),
                }
            if unit == 5:
                row |= {"unit_load": 100.0 if step < 1_000 else None}
            row = {
                name: _inject_missing(rng, value, 0.03) for name, value in row.items()
            }
            rows.append(
                {
                    "unit_id": unit,
                    "date": _time(20 * step + (0.5 if step == 500 else 0)),
                    **row,
                }
            )
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    rows.append(
        {"unit_id": -6, "date": before_epoch, "unit_load": 200.0, "feed_f": 1.0}
    )
    rows.append({"unit_id": 7, "date": START})
    rng.shuffle(rows)
    return rows


def _make_lab_results(rng):
    rows = []
    for unit in (1, 2, 4, 8):
        dates = [
            _time(rng.randrange(-100, 4_000) * 20 + rng.choice([0, 0, 7.5]))
            for _ in range(14)
        ]
        for date in [*dates, *dates[:4], _time(9_700), None]:
            values = [
                _inject_missing(rng, round(rng.uniform(18, 32), 2), 0.2)
                for _ in schemas.LAB_COLUMNS
            ]
            rows.append((unit, date, *values))
        rows += [rows[-3], (unit, _time(30_000), 251.0, 2.4)]
    rng.shuffle(rows)
    return [(lab_id, *row) for lab_id, row in enumerate(rows)]


def _make_split_lines(rng):
    def make_valid_lines(baseline):
        timestamps = (
            f"{_time(rng.randrange(DURATION_SECONDS)):%Y-%m-%d %H:%M:%S}"
            for _ in range(40)
        )
        return [
            f"{n},{timestamp},{baseline * rng.randrange(40, 88) / 64},Good"
            for n, timestamp in enumerate(timestamps)
        ]

    edge_case_lines = [
        "row_number,date,value,status",
        "",
        ",,,",
        "007,2019-03-10 02:30:00,+1.5E+1, padded ",
        '999999999999999999,2019-03-10 02:30:00,.5,"quoted"',
        "1,2019-03-10 02:30:01,NaN,待核",
        "1,2019-03-10 02:30:02,1e999,Bad",
        "1,2019-03-10 02:30:03,2.,stray\rreturn",
        "1000000000000000000,2019-03-10 02:30:00,1,Good",
        "-1,2019-03-10 02:30:00,1,Good",
        "1,2019-02-30 00:00:00,1,Good",
        "1,2019-03-10 24:00:00,1,Good",
        "1,2019-03-10 23:59:60,1,Good",
        "1,0000-01-01 00:00:00,1,Good",
        "1,2019-3-10 02:30:00,1,Good",
        "1,2019-03-10 02:30:00,1,5,Good",
        "1,2019-03-10 02:30:00, 1,Good",
        "1,2019-03-10 02:30:00,Infinity,Good",
        "1,2019-03-10 02:30:00,1d,Good",
        "1,2019-03-1",
        " ",
    ]
    start_ts = "20190309210000"
    split_ts = "20190310023000"
    end_ts = "20190311030000"
    files = {
        f"U1.unit_load_{start_ts}-{split_ts}.csv": make_valid_lines(260),
        f"U1.unit_load_{split_ts}-{end_ts}.csv": edge_case_lines
        + make_valid_lines(260),
        f"U1.feed-a_{start_ts}-{end_ts}.csv": make_valid_lines(40),
        f"U1.feed_a_{start_ts}-{split_ts}.csv": make_valid_lines(40),
        f"U1.feed_a_20190312000000-{start_ts}.csv": [""],
        f"U1.feed_a_20190230000000-{split_ts}.csv": ["broken"],
        f"A/B-C_{start_ts}-{split_ts}.csv": edge_case_lines,
        f"tag_2019_x_{start_ts}-{split_ts}.csv": make_valid_lines(1),
        f"paused_{start_ts}-{split_ts}.csv": [
            f"1,{START},1,Good",
            f"2,{_time(1_800)},,Good",
            f"3,{_time(9)},2,Good",
        ],
        f"_{start_ts}-{split_ts}.csv": make_valid_lines(2),
        "undated_2019.csv": [",,1,"],
        ".hidden_name.csv.csv": make_valid_lines(3),
        "试 验+%41:[*]_x._COPYING_": make_valid_lines(4),
        "notes.txt": make_valid_lines(5),
    }
    rows = [
        (file_name, 3 * index + 1, line, _time(3_600 * (len(file_name) % 5) + index))
        for file_name, lines in files.items()
        for index, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows
