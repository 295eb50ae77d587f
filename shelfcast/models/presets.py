"""Named hyperparameter presets for the learners."""

from __future__ import annotations

from dataclasses import replace

from shelfcast.errors import InputError
from shelfcast.models.base import Learner
from shelfcast.models.boosting import BoostedTrees
from shelfcast.models.forest import RandomForest
from shelfcast.models.ridge import Ridge

GBT = BoostedTrees()
GBT_DEEP = BoostedTrees(name="gbt_deep", depth=8, row_fraction=0.8)
RANDOM_FOREST = RandomForest()
RIDGE = Ridge()

# Lightweight presets for smoke-testing a job. Only used when explicitly requested.
QUICK_GBT = replace(GBT, trees=10, learning_rate=0.5)
QUICK_GBT_DEEP = replace(GBT_DEEP, trees=10, learning_rate=0.3)
QUICK_RANDOM_FOREST = replace(RANDOM_FOREST, trees=12, depth=8)

PRESETS = {
    "full": (GBT, GBT_DEEP, RANDOM_FOREST, RIDGE),
    "quick": (QUICK_GBT, QUICK_GBT_DEEP, QUICK_RANDOM_FOREST, RIDGE),
}
LEARNER_NAMES = [learner.name for learner in PRESETS["full"]]


def get_learner(name: str, size: str = "full") -> Learner:
    """Return the learner called `name` from the `full` or `quick` presets."""
    for learner in PRESETS[size]:
        if learner.name == name:
            return learner
    raise InputError(
        f"Unknown learner {name!r}; choose from {', '.join(LEARNER_NAMES)}."
    )
