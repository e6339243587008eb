"""Small edge-case tables. All data, including the malformed lines, is synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

from clickloom.schema import LEDGER_HEADER
from tests.brute_force import murmur, sigmoid

START = datetime(2025, 3, 1, 22, 30, tzinfo=UTC)
ODD_LABELS = [None, math.nan, 2.0, -1.0]
ODD_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -1.0,
    0.0,
    -0.0,
    0.5,
    1.0,
    2.0**24 - 1,
    2.0**29,
]
ODD_TEXTS = [
    None,
    "",
    " ",
    "null",
    "0A1B2C3D",
    "0a1b2c3d\n",
    "é",
    "e\u0301",
    "～",
    "😀",
    "a=b",
]


def make_impression(
    row_id: int, day: int, label: float | None, **values: object
) -> tuple:
    return row_id, day, label, *(values.get(f"col_{i}") for i in range(1, 40))


def impressions() -> list[tuple]:
    rng, rows = random.Random(1), []
    for i in range(900):
        site = (
            "hot00000" if i % 3 == 0 else rng.choice([None, "", *map(str, range(40))])
        )
        count = float(rng.randrange(8))
        category = rng.choice(["0a1b2c3d", "ffffffff", "x" * 3001])
        p_click = sigmoid(
            0.3 * count - 3 + (site == "hot00000") + 1.5 * (category == "ffffffff")
        )
        label = float(rng.random() < p_click) if i % 20 else rng.choice(ODD_LABELS)
        values = {
            "col_1": count,
            "col_2": rng.choice(ODD_NUMBERS),
            "col_3": 0.0,
            "col_13": rng.choice([None, -1.0, 3.0]),
            "col_14": site,
            "col_15": category,
            "col_16": rng.choice(ODD_TEXTS),
            "col_17": rng.choice(ODD_TEXTS),
            "col_39": f"{rng.randrange(i + 1):08x}",
        }
        day = i // 250 - 1 if i % 50 else -1
        rows.append(make_impression(7 * i - 20, day, label, **values))
    duplicates = [
        (2**62 + row_id, day, 1.0, *values) for row_id, day, _, *values in rows[:20]
    ]
    null_features = [make_impression(10_000 + i, 2, float(i % 2)) for i in range(6)]
    single_class = [
        make_impression(20_000 + i, 7, 0.0, col_14="late") for i in range(30)
    ]
    rows += [
        *duplicates,
        *null_features,
        *single_class,
        make_impression(30_000, 9, None),
    ]
    rng.shuffle(rows)
    return rows


def make_log_line(label: str = "0", number: str = "5", text: str = "0a1b2c3d") -> str:
    return "\t".join([label, number, *["1", ""] * 6, text, *["", "ffffffff"] * 12, ""])


GOOD_LINES = [
    *(make_log_line(label) for label in ("0", "1", "")),
    *(
        make_log_line("1", n)
        for n in ("", "NaN", "+4", "007", "1.5e3", "-.5", "5.", "16777217", "1E-2")
    ),
    *(
        make_log_line(text=t)
        for t in ("", " padded ", "null", "É😀", 'in"side', "back\\slash", "a\rb")
    ),
    make_log_line(text="\0a\uffffb"),
    make_log_line(text='"quoted"'),
    make_log_line(text='"never closed'),
    make_log_line(text='""'),
]
BLANK_LINES = ["", "  ", "\t" * 39, " \t "]
BAD_LINES = [
    *(make_log_line(label) for label in ("2", "1.0", " 1", "true")),
    *(make_log_line("1", n) for n in ("x", " 7", "7f", "0x1p3", ".", "1e", "\u0663")),
    *(make_log_line("1", n) for n in ("Infinity", "nan", "-NaN")),
    make_log_line(number='"3'),
    make_log_line(number='"3"'),
    make_log_line(text='"two\tfields"'),
    make_log_line() + "\tsurplus",
    make_log_line() * 30,
    make_log_line() * 600,
    "1\t2",
    "#comment",
    "\t".join(["label", *(f"col_{i}" for i in range(1, 40))]),
]


def log_files() -> list[tuple]:
    file_specs = [
        (9, "day_0", 0),
        (2, "day_0", 5),
        (3, "day_1", 1),
        (4, "day_1", 2),
        (5, "tie/d name=%", 3),
        (6, "tie/d name=%", 3),
        (7, "emptied", 1),
        (8, "emptied", 4),
        (-1, "DAY_0", 6),
        (10, "only damaged", 0),
        (11, "", 7),
    ]
    return [
        (file_id, name, START + timedelta(hours=hour))
        for file_id, name, hour in file_specs
    ]


def log_lines() -> list[tuple]:
    rng = random.Random(2)
    random_lines = [
        make_log_line(
            str(int(rng.random() < count / 12)), str(count), f"{rng.randrange(60):08x}"
        )
        for count in rng.choices(range(10), k=400)
    ]
    files = {
        9: GOOD_LINES[:3],
        2: [*BLANK_LINES, *GOOD_LINES * 2, *random_lines],
        3: GOOD_LINES,
        4: [*GOOD_LINES, *BLANK_LINES, *BAD_LINES],
        5: GOOD_LINES[:2],
        6: GOOD_LINES[2:5],
        7: GOOD_LINES[:4],
        -1: GOOD_LINES[5:8],
        10: BAD_LINES[-1:],
        11: GOOD_LINES[:1],
        404: [*GOOD_LINES[:2], *BAD_LINES[:2]],
    }
    line_ids = iter(rng.sample(range(-500, 5000), sum(map(len, files.values()))))
    rows = [
        (line_id, file_id, line)
        for file_id, lines in files.items()
        for line_id, line in zip(sorted(next(line_ids) for _ in lines), lines)
    ]
    rng.shuffle(rows)
    return rows


def ledger_lines() -> list[tuple]:
    rng = random.Random(3)
    record = "1024,500,0.7,0.9,10.0,1.0,0.0001,0.0,50"
    records = [
        f"4096,{rng.choice([500, 900])},0.{rng.randrange(60, 72)},0.9,{rng.randrange(1, 30)}"
        ",2.5,0.01,0.5,10"
        for _ in range(150)
    ]
    malformed = [
        "",
        " \t",
        ",,,,,,,,",
        "1024,500",
        f"{record},surplus",
        "1024,500,NaN,,10.0,1.0,0.01,0.0,50",
        "1024.0,5e2, 0.7,Infinity,1d,.5,+1,-0.0,+7",
        "1024,99999999999999999999,0.7,0.9,1.0,1.0,0.01,0.0,50",
        '"1024","500,0.7",0.9',
        "Traceback: the job was stopped",
    ]
    files = {
        "plain.csv": [LEDGER_HEADER, record],
        "copy of/plain.csv": [LEDGER_HEADER, record],
        "_exponent.csv": [LEDGER_HEADER, record.replace("0.0001", "1.0E-4")],
        "no time.csv": [LEDGER_HEADER, "8,7,0.5,0.5,0.0,0.0,1,1,1"],
        "header only.csv": [LEDGER_HEADER],
        "no header.csv": [record, LEDGER_HEADER, record],
        "blank first.csv": ["", LEDGER_HEADER, record],
        "swapped.csv": [LEDGER_HEADER.replace("AUC,accuracy", "accuracy,AUC"), record],
        "merged.csv": [
            LEDGER_HEADER,
            *records[:70],
            LEDGER_HEADER,
            *records[70:],
            *malformed,
        ],
    }
    rows = [
        (name, 2 * n + 3, line)
        for name, lines in files.items()
        for n, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def eval_runs() -> list[tuple]:
    scored_runs = [
        (run_id, 1024, 1e-4, 0.5, 50, 10**12, 12.5, 1e-9) for run_id in range(1, 9)
    ]
    return [
        *scored_runs,
        *((run_id, 7, 0.0, 0.0, 1, None, None, None) for run_id in (20, 21)),
    ]


def holdout_scores() -> list[tuple]:
    rng = random.Random(4)

    def sample_labels(probabilities: list[float]) -> list[tuple]:
        return [
            (float(rng.random() < probability), probability)
            for probability in probabilities
        ]

    scores_by_run = {
        1: sample_labels([rng.random() ** 2 for _ in range(2500)]),
        2: sample_labels(rng.choices([0.0, 0.25, 0.5, 0.55, 1.0], k=300))
        + [(1.0, 0.0), (0.0, 1.0)],
        3: sample_labels([0.3] * 50),
        4: sample_labels([0.2 + 1e-6 * rng.random() for _ in range(400)]),
        5: [(float(step > 10), step / 20) for step in range(21)],
        6: [(0.0, rng.random()) for _ in range(20)],
        7: [(1.0, 0.9), (0.0, 5e-324), (0.0, -0.0), (0.0, 0.0)],
        8: [
            (None, 0.5),
            (math.nan, 0.5),
            (2.0, 0.5),
            (1.0, None),
            (1.0, math.nan),
            (0.0, 1.5),
        ],
        99: [(1.0, 0.6)] * 3,
    }
    rows = []
    for run_id, scores in scores_by_run.items():
        for label, probability in scores:
            scored_at = START + timedelta(minutes=30 * rng.randrange(7))
            delay = timedelta(seconds=rng.choice([0, 5, 3600, 3600.000001, 170_000]))
            rows.append((run_id, label, probability, scored_at, scored_at + delay))
    rng.shuffle(rows)
    return rows


def saved_models() -> list[tuple]:
    next_day = START + timedelta(days=1)
    return [
        (8, START, 1, 0.5, 0.0, 0.0),
        (7, START, 2**18, 0.0, 1.0, 1.0),
        (2, next_day, 2**31 - 1, -1.0, 0.01, 0.0),
        (3, next_day, 37, -1.25, 0.01, 0.5),
    ]


def model_weights() -> list[tuple]:
    rng = random.Random(5)
    term_weights = {
        "col_1": 0.25,
        "col_2": -3.0,
        "col_14=hot00000": 1.0,
        "col_16=😀": 0.5,
        "col_17=": -2.0,
    }
    index_weights = {
        index: rng.randrange(-16, 17) / 16 for index in rng.sample(range(37), 30)
    }
    index_weights[murmur("col_2") % 37] = 2.0**-26
    return [
        (8, 0, -0.125),
        *(
            (2, murmur(term) % (2**31 - 1), weight)
            for term, weight in term_weights.items()
        ),
        *((3, index, weight) for index, weight in index_weights.items()),
    ]


def sweep_settings() -> list[tuple]:
    return [
        (1, None, None, None, None),
        (2, 2**18, 0.01, 0.0, 50),
        (3, 1, 0.1, 0.5, 100),
        (4, 2**31 - 1, 0.1, None, None),
        (5, 64, 0.0, 1.0, 1),
        (6, 2**31, None, None, None),
        (7, 0, None, None, None),
        (8, None, math.nan, None, None),
        (9, None, math.inf, None, None),
        (10, None, -0.01, None, None),
        (11, None, None, math.nan, None),
        (12, None, None, 1.5, 0),
    ]
