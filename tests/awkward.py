"""Small input tables covering edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import datetime
import itertools
import random
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from holdfast.sources.inputs import SCHEMAS

_rng = random.Random(5)
_random_choice = _rng.choice

_TOWNS = [
    *(
        "Alder Bay",
        "ALDER BAY",
        " Alder Bay\u00a0",
        "\tÉlm",
        "Мир",
        "\U0001f600",
        "～",
        "a=b",
    ),
    *('say "hi", twice', "two\nlines", "cr\r\nlf", "lone\rcr", "#1\\"),
    *("nan", "missing", "", " ", None),
]
_CHARGES = [
    *("12.5", "12.50", "-3", "+.5", "7.", "1E3", "0", "-0", "250.75", "999", "", None),
    *(
        " ",
        "_",
        "  ",
        "1,5",
        "12.5 ",
        "12\n",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "٣",
        ".",
    ),
]
_CHURN = ["Yes", "YES", "No", "no", "Yes ", "1", "True", "", None]


def make_date(day: int) -> datetime.date:
    """Return the date for the given day of January 2025."""
    return datetime.date(2025, 1, day)


def make_timestamp(day: int, hour: int = 12) -> datetime.datetime:
    """Return a UTC timestamp on the given day of January 2025."""
    return datetime.datetime(2025, 1, day, hour, tzinfo=datetime.UTC)


def write_input_file(folder: Path, table: str, rows: list[tuple]) -> None:
    """Append ``rows`` as a new Parquet file to an input table in ``folder``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    Path(folder, f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, Path(folder, f"{table}.parquet", f"{uuid.uuid4().hex}.parquet")
    )


def _features() -> tuple:
    return (
        _random_choice(["Home", "home", "Small Office", None]),
        _random_choice(["Fixed 12", "Rolling", ""]),
        "Card",
        _random_choice(_TOWNS),
        _random_choice([0, 1, 5, 12, 40, None]),
        _random_choice([0, 0, 0, 0, 3, None]),
        _random_choice([0.1, -0.0, 0.0, 19.99, 70.5, 1e6, None]),
    )


def _make_raw_customers() -> list[tuple]:
    rows = [
        (
            _random_choice([7, 7, None, *range(12)]),
            *_features(),
            _random_choice(_CHARGES),
            _random_choice(_CHURN),
            make_date(load_day),
        )
        for load_day in [6] * 90 + [13] * 40 + [20] * 40
    ]
    # Add an earliest load that cleaning filters out entirely, and a latest load with only nulls.
    rows.append((1, *_features(), " ", "Yes", make_date(1)))
    rows.append((*[None] * 10, make_date(27)))
    rows += rows[:15]
    return [
        (row_id, *row) for row_id, row in zip(_rng.sample(range(1000), len(rows)), rows)
    ]


def _make_upload_rows() -> list[tuple]:
    job_specs = {
        "big": (70, ["Yes", " yes", "No", None]),
        "BIG": (4, ["Yes", "No"]),
        "y-or-n": (12, ["Y", "N"]),
        "three": (15, ["a", "", "Z z"]),
        "many": (40, [f"class {i}" for i in range(14)]),
        "single": (1, ["Yes"]),
    }
    rows = [
        (
            job_id,
            _random_choice([1, 2, None]),
            *_features(),
            _random_choice([1.5, 20.0, 300.25, None]),
            _random_choice(labels),
        )
        for job_id, (n_rows, labels) in job_specs.items()
        for _ in range(n_rows)
    ]
    rows += [
        ("flat", 1, "Home", None, "Card", town, 5, None, charges, 0.1, label)
        for town, charges, label in itertools.product(
            "ab", [0.1, 0.1, 0.1, None], ["1", "0"]
        )
    ]
    return [(row_id, *row, make_date(6)) for row_id, row in enumerate(rows)]


CSV_DOCUMENTS = [
    "CustomerID,Contract,Tenure,Churn\n1,Fixed 12,3,Yes\n1,Fixed 12,3,Yes\n2,Rolling,x,1\n",
    '\ufeff\r\n"Churn",Town,customerid,Agent Note\r\nno,"a,""b""\r\nc",+5,\r\n\r\nno\r\nno,,,\r\n',
    'customerid,churn,note\n99999999999999999999,YES,a\n99999999999999999999,YES,b\n"",,"x"y"z',
    "customerid,churn,TotalCharges,Support Calls\n 1,No, ,1e2\n2,No,5,-.5",
    "customerid,churn\n",
    "customerid,tenure\n1,2\n",
    'customerid,churn\n1,"open',
    "customerid,churn\n1,No,surplus\n",
    "customerid,churn,A b,a_B\n1,No,1,2",
    "customerid,,churn\n1,2,No",
    "\n\r\n",
    "",
    None,
]


def _make_upload_files() -> list[tuple]:
    files = [("list.csv", text) for text in CSV_DOCUMENTS]
    files += [
        (name, CSV_DOCUMENTS[0])
        for name in (None, "", "list.CSV", "list.csv.txt", ".csv")
    ]
    return [
        (f"job-{i}", name, make_timestamp(9, 23), text)
        for i, (name, text) in enumerate(files)
    ]


def _make_prediction_logs() -> list[tuple]:
    rows = [
        (
            _random_choice([7, 7, 7, None, 99, *range(10)]),
            _random_choice(
                ["Production", "Production", "production", "Staging", ' a,"b"\n', ""]
            ),
            _random_choice([0, 1]),
            _random_choice([0, 1, None]),
            make_timestamp(_random_choice([5, 6, 12, 13, 20]), _random_choice([0, 23])),
            make_date(_random_choice([20, 21, 27])),
        )
        for _ in range(200)
    ]
    actual_by_day = {6: 1, 13: 1, 20: None}
    rows += [
        (1, "Perfect", 1, actual, make_timestamp(day), make_date(day))
        for day, actual in actual_by_day.items()
    ]
    return rows + rows[:20] + [rows[-2]]


def _make_eval_scores() -> list[tuple]:
    scores = [0.0, 0.49, 0.5, 0.59, 0.6, 1.0, None]
    rows = [
        (
            _random_choice(range(4)),
            1,
            _random_choice(_CHURN),
            _random_choice(scores),
            _random_choice(scores),
        )
        for _ in range(80)
    ]
    # Accuracies of 1/32 and 3/32 are exact ties when rounded to four decimal places.
    rows += [(8, i, "Yes", float(i < 1), float(i < 3)) for i in range(32)]
    return [*rows, (9, None, None, None, None)]


def _make_model_runs() -> list[tuple]:
    metrics = [
        None,
        {},
        {"f1_score": None},
        *({"f1_score": f1} for f1 in (0.5, 0.7, 0.7, 0.7)),
    ]
    return [
        (
            f"run-{i:02d}",
            _random_choice(["Churn_models", "Churn_models", *"abcdefg"]),
            _random_choice(["active", "active", "active", "deleted", "Active"]),
            1000,
            _random_choice([2000, 2000, 3500, None]),
            _random_choice(metrics),
            _random_choice([None, {}, {"c": "1", "B": None, "a": ""}]),
            _random_choice([None, {"model_name": None}, {"model_name": "linear"}]),
            _random_choice([None, f"runs/{i}"]),
        )
        for i in range(60)
    ]


def _make_registry_events() -> list[tuple]:
    run_ids = [None, "unknown", *(f"run-{i:02d}" for i in range(20))]
    stages = ["None", "Staging", "Staging", "Production", "Production", "Archived"]
    rows = [
        (
            _random_choice(["churn_models", *"abcdepqrstuvwxyz"]),
            _random_choice([1, 2, 3, 5]),
            _random_choice(run_ids),
            _random_choice(stages),
            _random_choice([None, None, None, "staging", "Production", "production"]),
        )
        for _ in range(110)
    ]
    rows += [
        ("Churn_models", 1, "run-01", "Production", "Production"),
        ("Churn_models", 2, "run-02", "Production", "Production"),
        ("Churn_models", 1, "run-01", "Archived", None),
        ("Churn_models", 3, "run-03", "Staging", "staging"),
    ]
    events = [
        (event_id, *row, make_timestamp(_random_choice([3, 4])))
        for event_id, row in enumerate(rows)
    ]
    return _rng.sample(events, len(events)) + events[-20:]


WEIGHTS = {
    "contract=fixed_12": -1.5,
    "contract=rolling": 1.0,
    "segment=home": None,
    "town=a=b": 2.0,
    "town=мир": -0.25,
    "town": 9.0,
    "intercept": 9.0,
    "tenure=5": 9.0,
    "tenure": -0.05,
    "support_calls": 0.3,
    "monthlycharges": -0.01,
}
INTERCEPT = 0.25
