"""Model families with their default hyperparameters and search spaces.

To add a family, implement a fit method on a learner and register it in ``FAMILIES``.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from holdfast.models.linear import LinearLearner
from holdfast.models.training_set import Fit
from holdfast.models.trees import (
    CRITERIA,
    EARLY_STOPPING_ROUNDS,
    TreeLearner,
    split_choice,
)
from holdfast.operators.splitting import SEED

LINEAR = "linear"
DECISION_TREE = "decisiontree"
RANDOM_FOREST = "randomforest"
BOOSTED_TREES = "boostedtrees"

# Inverse regularization strengths for the logistic regression sweep.
C_VALUES = (1, 3, 5, 7, 9, 11, 13)
SEARCH_TRIALS = 50
# Search space for decision trees and random forests; bounds are inclusive.
TREE_RANGES = {
    "max_depth": (1, 14),
    "min_samples_split": (2, 14),
    "min_samples_leaf": (1, 14),
}
# Every level of every boosted tree is a Spark job, so search trials default to minimal patience.
SEARCH_PATIENCE = 1


@dataclass(frozen=True)
class ModelFamily:
    """A model family's learner, fit methods, defaults and hyperparameter sampler.

    ``learner`` prepares a training set, and ``fit`` is its method for fitting one parameter set.
    ``fit_many`` fits several at once; trials with the same ``batch`` key are passed to it together.
    """

    learner: type
    fit: Callable[..., Fit]
    defaults: Mapping
    draw: Callable[[random.Random], dict]
    fit_many: Callable[..., Iterator[dict[int, Fit]]] | None = None
    batch: Callable[[Mapping], Hashable] = lambda _: None

    def fits(
        self, learner: object, param_sets: Sequence[Mapping]
    ) -> Iterator[dict[int, Fit]]:
        """Yield fit results as they complete, keyed by index in ``param_sets``."""
        if self.fit_many:
            return self.fit_many(learner, param_sets)
        return (
            {index: self.fit(learner, params)}
            for index, params in enumerate(param_sets)
        )


@dataclass(frozen=True)
class Trial:
    """A hyperparameter configuration to fit. ``number`` is 1-based within the family."""

    family: str
    number: int
    params: Mapping


def _sample_logistic_params(rng: random.Random) -> dict:
    return {"c": rng.choice(C_VALUES)}


def _sample_tree_params(rng: random.Random) -> dict:
    limits = {name: rng.randint(*bounds) for name, bounds in TREE_RANGES.items()}
    return limits | {"criterion": rng.choice(CRITERIA)}


def _sample_boosting_params(rng: random.Random) -> dict:
    return {
        "max_depth": rng.choice((3, 6, 9, 12, 15)),
        "learning_rate": math.exp(rng.uniform(-3, 0)),
        "min_child_weight": math.exp(rng.uniform(1, 3)),
        "patience": SEARCH_PATIENCE,
    }


def _tree_params(
    depth: int, leaf: int, split: int = 2, criterion: str = "gini"
) -> dict:
    return {
        "max_depth": depth,
        "min_samples_split": split,
        "min_samples_leaf": leaf,
        "criterion": criterion,
    }


FAMILIES = {
    LINEAR: ModelFamily(
        LinearLearner, LinearLearner.logistic, {"c": 1}, _sample_logistic_params
    ),
    DECISION_TREE: ModelFamily(
        TreeLearner,
        TreeLearner.decision_tree,
        _tree_params(depth=6, leaf=10),
        _sample_tree_params,
        TreeLearner.decision_trees,
    ),
    RANDOM_FOREST: ModelFamily(
        TreeLearner,
        TreeLearner.random_forest,
        _tree_params(depth=8, leaf=5),
        _sample_tree_params,
        TreeLearner.random_forests,
        lambda params: split_choice(params)[1],
    ),
    BOOSTED_TREES: ModelFamily(
        TreeLearner,
        TreeLearner.boosted_trees,
        {
            "max_depth": 3,
            "learning_rate": 0.3,
            "min_child_weight": 1.0,
            "patience": EARLY_STOPPING_ROUNDS,
        },
        _sample_boosting_params,
        TreeLearner.boosted_models,
    ),
}

_FAMILY_ALIASES = {"linearmodel": LINEAR, "logistic": LINEAR, "xgboost": BOOSTED_TREES}


def parse_families(families: str | Iterable[str]) -> list[str]:
    """Parse a list or comma-separated string of families, ignoring case, spaces and underscores."""
    raw_names = families.split(",") if isinstance(families, str) else families
    names = [name.lower().replace("_", "").replace(" ", "") for name in raw_names]
    names = list(
        dict.fromkeys(_FAMILY_ALIASES.get(name, name) for name in names if name)
    )
    if not names or not set(names) <= set(FAMILIES):
        raise ValueError(f"Choose families from {list(FAMILIES)}, not {families!r}")
    return names


def default_trials(families: str | Iterable[str]) -> list[Trial]:
    """Return one trial per family, using its default hyperparameters."""
    return [
        Trial(name, 1, FAMILIES[name].defaults) for name in parse_families(families)
    ]


def sweep_trials(c_values: Iterable[float] = C_VALUES) -> list[Trial]:
    """Return one logistic regression trial for each value of ``c``."""
    return [
        Trial(LINEAR, number, {"c": c}) for number, c in enumerate(c_values, start=1)
    ]


def search_trials(
    family: str, count: int = SEARCH_TRIALS, seed: int = SEED
) -> list[Trial]:
    """Generate random search trials. They are independent, so they can run in parallel."""
    rng = random.Random(seed)
    return [
        Trial(family, number, FAMILIES[family].draw(rng))
        for number in range(1, count + 1)
    ]


def standard_trials(
    families: str | Iterable[str],
    c_values: Iterable[float] = C_VALUES,
    search: int | None = None,
) -> list[Trial]:
    """Build the standard trials for each family.

    The linear family sweeps ``c_values``. Other families get ``search`` random trials if it is
    set, or one trial with their defaults otherwise.
    """
    trials = []
    for name in parse_families(families):
        if name == LINEAR:
            trials += sweep_trials(c_values)
        else:
            trials += search_trials(name, search) if search else default_trials([name])
    return trials


def batch_trials(trials: Iterable[Trial]) -> list[list[Trial]]:
    """Group trials into batches that are fitted in the same passes over the data."""
    batches = {}
    for trial in trials:
        family = FAMILIES[trial.family]
        key = family.batch(trial.params) if family.fit_many else trial.number
        batches.setdefault((trial.family, key), []).append(trial)
    return list(batches.values())


def with_setting(trials: Iterable[Trial], name: str, value: object) -> list[Trial]:
    """Return the trials with hyperparameter ``name`` set to ``value`` wherever it is present."""
    return [
        replace(t, params={**t.params, name: value}) if name in t.params else t
        for t in trials
    ]
