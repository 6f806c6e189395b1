"""Tests for custom-schema uploads against a reference implementation that processes one file at a time."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product
from holdfast.queries import own_columns
from tests import awkward, by_hand
from tests.comparing import collect_records, fetch_sql_records

# A synthetic CSV with missing values, an empty column, column names the library uses internally,
# and a whitespace-only value that causes a numeric column to be inferred as string.
EDGE_CASE_CSV = """CustomerID,Fee (EUR),text,row_id,Empty,Intercept,Left
007,1.5,B,1,,x,Yes
007,1.5,B,1,,x,Yes
A-1,, a ,2,, ,no
,4,,3,,1,
9,-2e1,"b",,,2,NO
10,8
"""


def session(
    number, csv_data, target="left", options=("mode", "onehot", "none"), **settings
):
    setting_names = (
        "families",
        "holdout_percent",
        "c_values",
        "forest_trials",
        "forest_ranges",
    )
    setting_values = [settings.get(name) for name in setting_names]
    return (
        number,
        awkward.make_timestamp(7),
        "a.csv",
        target,
        *options,
        *setting_values,
        csv_data,
    )


def members(n_rows, random_labels=False):
    """Generate a member CSV with a unique note per row. By default, members under 40 churn."""
    rng = random.Random(n_rows)
    ages = [rng.randint(18, 70) for _ in range(n_rows)]
    labels = [rng.random() < 0.5 if random_labels else age < 40 for age in ages]
    return "age,note,left\n" + "".join(
        f"{ages[n]},n{n},{labels[n]}\n" for n in range(n_rows)
    )


def test_training_applies_per_session_settings(spark, tmp_path):
    ranges = {"min_depth": 3, "max_depth": 4, "min_split": 9, "max_leaf": 2}
    forest_settings = {
        "families": ["random_forest", None, "linear"],
        "forest_trials": 2,
    }
    awkward.write_input_file(
        tmp_path,
        "guided_sessions",
        [
            session(
                1,
                members(90),
                c_values=[5, 0.5, 5],
                forest_ranges=ranges,
                **forest_settings,
            ),
            session(
                2, "left\n" + "no\n" * 99 + "yes", holdout_percent=98, c_values=[1]
            ),
            session(
                3,
                members(600, random_labels=True),
                options=("drop", "target", "standard"),
            ),
            session(4, "left\nyes\nno"),
            session(5, "left\n" + "y\nn\n" * 9),
            session(6, members(9), c_values=[1, None]),
            session(7, members(9), families=["Linear"]),
            session(8, members(9), forest_ranges={"min_depth": 15}),
            session(9, members(9), holdout_percent=100),
            session(10, members(9), target="gone", c_values=[]),
        ],
    )
    session_runs = defaultdict(list)
    for row in (
        own_columns.train_own_columns(spark, str(tmp_path)).orderBy("run_no").collect()
    ):
        session_runs[row.session_id].append(row)

    error_statuses = ["untrainable"] * 2 + ["bad_settings"] * 4 + ["bad_target"]
    assert [session_runs[n] for n in range(4, 11)] == [
        [(n, 0, status, *[None] * 12)]
        for n, status in enumerate(error_statuses, start=4)
    ]
    assert [(run.run_no, run.family, run.c) for run in session_runs[1]] == [
        (1, "linear", 0.5),
        (2, "linear", 5),
        (3, "random_forest", None),
        (4, "random_forest", None),
    ]
    for run in session_runs[1][2:]:
        assert (
            run.max_depth in (3, 4)
            and run.min_samples_split >= 9
            and run.min_samples_leaf <= 2
        )
    assert {(r.n_train, r.tp + r.fp + r.fn + r.tn) for r in session_runs[1]} == {
        (63, 27)
    }
    assert session_runs[1][0].f1_score > 0.9
    # The only positive example stays in the training set.
    assert [(run.n_train, run.tp + run.fn) for run in session_runs[2]] == [(2, 0)]
    # Fitting the target encoding on holdout rows would leak their random labels.
    assert len(session_runs[3]) == 7 and all(
        (run.tp + run.tn) / 180 < 0.62 for run in session_runs[3]
    )


def test_every_sample_batch_is_processed_exactly_once(spark, small_dir):
    batch_results = defaultdict(list)
    for row in (
        own_columns.score_own_columns(spark, small_dir).orderBy("record_no").collect()
    ):
        batch_results[row.batch_id].append(row)

    batches = fetch_sql_records("SELECT DISTINCT * FROM guided_batches", small_dir)
    assert batch_results.keys() == {batch["batch_id"] for batch in batches}
    scored_batches = [
        batch
        for batch in batches
        if batch_results[batch["batch_id"]][0].status == "scored"
    ]
    assert scored_batches
    for batch in scored_batches:
        rows, input_records = (
            batch_results[batch["batch_id"]],
            by_hand.parse_csv(batch["csv_data"])[1],
        )
        assert [row.customerid for row in rows] == [
            record.get("customerid") for record in input_records
        ]
        assert all(row.predicted == (row.probability >= 0.6) for row in rows)
