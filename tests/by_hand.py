"""Unoptimized Python reference implementations of the jobs that cannot be expressed in SQL."""

from __future__ import annotations

import math
import re
import statistics
from collections import Counter
from fractions import Fraction

import numpy as np

from holdfast.columns import DATA_COLUMNS, NUMERIC_FEATURES, TEXT_FEATURES


def parse_csv(text: str | None) -> tuple[list[str], list[dict]] | None:
    """Return the raw header and records keyed by normalized column name, or None if malformed."""
    if text is None:
        return None
    content, lines, fields, field = text.removeprefix("\ufeff"), [], [], None
    pos, in_quotes = 0, False
    while pos < len(content):
        char, step = content[pos], 1
        if in_quotes and content.startswith('""', pos):
            field, step = field + '"', 2
        elif in_quotes:
            in_quotes = char != '"'
            field += char if in_quotes else ""
        elif char == '"' and field is None:
            field, in_quotes = "", True
        elif char == ",":
            fields, field = [*fields, field], None
        elif char == "\n" or content.startswith("\r\n", pos):
            lines.append([*fields, field])
            fields, field = [], None
        else:
            field = (field or "") + char
        pos += step
    lines = [line for line in [*lines, [*fields, field]] if line != [None]]
    if in_quotes or not lines or not all(lines[0]):
        return None
    columns = [name.lower().replace(" ", "_") for name in lines[0]]
    if len(set(columns)) < len(columns) or max(map(len, lines)) > len(columns):
        return None
    padded = [line + [None] * len(columns) for line in lines[1:]]
    return lines[0], [
        {name: value or None for name, value in zip(columns, line)} for line in padded
    ]


def number(text: str | None) -> float | None:
    """Parse ``text`` as a finite float, or return None if invalid."""
    match = text and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    )
    return float(text) if match and math.isfinite(float(text)) else None


def parse_int64(text: str | None) -> int | None:
    """Parse ``text`` as a signed 64-bit integer, or return None if invalid or out of range."""
    match = text and re.fullmatch(r"[+-]?[0-9]+", text)
    return int(text) if match and -(2**63) <= int(text) < 2**63 else None


def score_batch(
    text: str | None, intercept: float, weights: dict
) -> tuple[str, int, list[dict]]:
    """Score a CSV batch and return its status, record count and predictions."""
    parsed = parse_csv(text)
    if parsed is None:
        return "unreadable", 0, []
    if not {"customerid", "churn"} <= {name.lower() for name in parsed[0]}:
        return "missing_column", 0, []
    records, predictions = parsed[1], []
    for i, record in enumerate(records):
        if record in records[:i]:
            continue
        normalized = {
            name: (value or "").lower().replace(" ", "_")
            for name, value in record.items()
        }
        z = intercept + sum(
            weights.get(f"{c}={normalized.get(c)}") or 0 for c in TEXT_FEATURES
        )
        z += sum(
            (weights.get(c) or 0) * (number(normalized.get(c)) or 0)
            for c in NUMERIC_FEATURES
        )
        probability = 1 / (1 + math.exp(-z))
        predictions.append(
            {
                "record_no": i + 1,
                "customerid": parse_int64(record["customerid"]),
                "model_name": "Production",
                "probability": probability,
                "predicted": int(probability >= 0.6),
                "actual": int(normalized["churn"] in ("yes", "1")),
            }
        )
    return "success", len(records), predictions


def process_request(request: dict, upload_rows: list[dict]) -> list[dict]:
    """Return the preprocessed cells for a valid request, computed with exact fractions."""
    columns = [
        name for name in DATA_COLUMNS if name not in (request["drop_cols"] or [])
    ]
    rows = [
        row for row in upload_rows if row["job_id"].lower() == request["job_id"].lower()
    ]
    return [
        {
            "request_id": request["request_id"],
            "row_id": row["row_id"],
            "column_name": name if category is None else f"{name}_{category}",
            "num_value": None if isinstance(value, str) else float(value),
            "text_value": value if isinstance(value, str) else None,
        }
        for row, name, category, value in _process_cells(
            rows, columns, NUMERIC_FEATURES, request
        )
    ]


def _process_cells(
    rows: list[dict], columns, numeric_columns, options: dict
) -> list[tuple]:
    """Return (row, column, one-hot category or None, value) for each non-null preprocessed cell."""
    if options["handling_missing"] == "drop":
        rows = [row for row in rows if all(row[name] is not None for name in columns)]
    table = {
        c: _impute(
            [_to_fraction(row[c]) for row in rows],
            c in numeric_columns,
            options["handling_missing"],
        )
        for c in columns
    }
    target_name = options["target_column"].lower()
    target = _convert_target(table.pop(target_name))

    result = {(target_name, None): target}
    for name, values in table.items():
        method = "none" if name in numeric_columns else options["encoding_method"]
        categories = sorted(set(_drop_nulls(values)))
        if method == "onehot":
            result |= {
                (name, v): [1 if x == v else None for x in values] for v in categories
            }
            continue
        if method == "label":
            values = [
                None if x is None else Fraction(categories.index(x)) for x in values
            ]
        if method == "target":
            targets_by_category = {
                v: _drop_nulls(t for x, t in zip(values, target) if x == v)
                for v in categories
            }
            means = {
                v: statistics.mean(t)
                for v, t in targets_by_category.items()
                if t and not _is_text(t)
            }
            values = [means.get(x) for x in values]
        result[name, None] = _scale(values, options["scaling_method"])
    return [
        (row, *column, value)
        for column, values in result.items()
        for row, value in zip(rows, values)
        if value is not None
    ]


def logistic_objective(rows: list[dict], weights: dict, c: float) -> float:
    """Return ``c`` times the total log loss plus half the squared L2 norm (intercept excluded)."""
    design, labels = _build_design_matrix(rows, list(weights))
    z = design @ np.array(list(weights.values()))
    penalty = (
        sum(weight**2 for term, weight in weights.items() if term != "intercept") / 2
    )
    return c * float(np.sum(np.logaddexp(0, z) - labels * z)) + penalty


def fit_logistic_weights(rows: list[dict], c: float) -> dict:
    """Fit the weights that minimize :func:`logistic_objective` using damped Newton steps."""
    categorical_terms = {
        f"{name}={row[name]}"
        for row in rows
        for name in TEXT_FEATURES
        if row[name] is not None
    }
    terms = ["intercept", *NUMERIC_FEATURES, *sorted(categorical_terms)]
    design, labels = _build_design_matrix(rows, terms)
    weights = np.zeros(len(terms))
    penalty = np.diag([0.0] + [1.0] * (len(terms) - 1))
    for _ in range(80):
        p = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = c * design.T @ (p - labels) + penalty @ weights
        weights -= (
            np.linalg.solve(c * (design.T * p * (1 - p)) @ design + penalty, gradient)
            / 2
        )
    return dict(zip(terms, weights))


def logistic_probabilities(rows: list[dict], weights: dict) -> list[float]:
    """Return the predicted probability for each row, given ``weights``."""
    z = _build_design_matrix(rows, list(weights))[0] @ np.array(list(weights.values()))
    return np.exp(-np.logaddexp(0, -z)).tolist()


def roc_auc(rows: list[dict], label_column: str = "churn") -> float:
    """Compute ROC AUC as the probability that a positive row scores higher than a negative row."""
    positives, negatives = (
        np.array([r["probability"] for r in rows if r[label_column] == y])
        for y in (1, 0)
    )
    return float(np.mean((np.sign(positives[:, None] - negatives) + 1) / 2))


def f1_score(actual: list[int], probabilities: list[float]) -> float:
    """Compute the F1 score for churn at a probability threshold of 0.5."""
    predicted = [p >= 0.5 for p in probabilities]
    true_positives = sum(a and p for a, p in zip(actual, predicted))
    return 2 * true_positives / max(sum(actual) + sum(predicted), 1)


def _build_design_matrix(
    rows: list[dict], terms: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    encoded_rows = [
        {"intercept": 1}
        | {name: row[name] or 0 for name in NUMERIC_FEATURES}
        | {f"{name}={row[name]}": 1 for name in TEXT_FEATURES if row[name] is not None}
        for row in rows
    ]
    design = np.array(
        [[features.get(term, 0) for term in terms] for features in encoded_rows], float
    )
    return design, np.array([row["churn"] for row in rows])


def _to_fraction(value):
    if isinstance(value, str):
        return value.strip().lower().replace(" ", "_")
    return None if value is None else Fraction(value)


def _drop_nulls(values) -> list:
    return [value for value in values if value is not None]


def _is_text(values: list) -> bool:
    return any(isinstance(value, str) for value in values)


def _impute(values: list, is_numeric: bool, strategy: str) -> list:
    non_null, fill_value = _drop_nulls(values), None
    if strategy == "constant":
        fill_value = Fraction(0) if is_numeric else "missing"
    elif strategy == "mode" and non_null:
        fill_value = min(
            Counter(non_null).items(), key=lambda pair: (-pair[1], pair[0])
        )[0]
    elif strategy in ("mean", "median") and non_null and is_numeric:
        fill_value = getattr(statistics, strategy)(non_null)
    return [fill_value if value is None else value for value in values]


def _convert_target(target: list) -> list:
    classes = sorted(set(_drop_nulls(target)))
    if not _is_text(target) or not 2 <= len(classes) <= 10:
        return target
    codes = (
        [c in ("yes", "true", "1") for c in classes] if len(classes) == 2 else range(10)
    )
    return [dict(zip(classes, map(Fraction, codes))).get(value) for value in target]


def _scale(values: list, method: str) -> list:
    non_null = _drop_nulls(values)
    if method == "none" or not non_null or _is_text(non_null):
        return values
    if method == "standard":
        center, scale = statistics.mean(non_null), math.sqrt(
            statistics.pvariance(non_null)
        )
    elif method == "minmax":
        center, scale = min(non_null), max(non_null) - min(non_null)
    else:
        padded = non_null if len(non_null) > 1 else non_null * 2
        q1, center, q3 = statistics.quantiles(padded, method="inclusive")
        scale = q3 - q1
    return [
        None if value is None else (value - center) / (scale or 1) for value in values
    ]
