"""Hyperparameters and search space for gradient-boosted tree models."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

# Node IDs double at each tree level and must fit in 32 bits.
MAX_DEPTH = 30
MAX_BINS = 256


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for regularised second-order boosting (Chen and Guestrin, KDD 2016).

    Attributes:
        n_estimators: Number of trees.
        max_depth: Maximum number of splits between the root and a leaf.
        learning_rate: Shrinkage factor applied to every leaf value.
        subsample: Fraction of rows sampled for each tree.
        colsample_bytree: Fraction of features sampled for each tree.
        min_child_weight: Minimum hessian sum required in each child of a split.
        gamma: Gain threshold that a split must exceed.
        reg_alpha: L1 penalty on leaf values.
        reg_lambda: L2 penalty on leaf values.
        max_delta_step: Maximum leaf value before shrinkage, or 0 for no limit.
        seed: Random seed for row and feature sampling.
        max_bins: Maximum number of bins per feature. Splits occur at bin boundaries.
    """

    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    min_child_weight: float = 1
    gamma: float = 0.0
    reg_alpha: float = 0.0
    reg_lambda: float = 1.0
    max_delta_step: float = 0
    seed: int = 42
    max_bins: int = MAX_BINS

    def __post_init__(self):
        for name in TUNED_PARAMETERS:
            if not 0 <= getattr(self, name) < math.inf:
                raise ValueError(f"{name} must be finite and not negative")
        for name in ("subsample", "colsample_bytree"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(f"{name} must be above 0 and at most 1")
        if self.n_estimators < 1:
            raise ValueError("n_estimators must be at least 1")
        if self.max_depth > MAX_DEPTH:
            raise ValueError(f"max_depth must be at most {MAX_DEPTH}")
        if not 3 <= self.max_bins < 1 << 15:
            raise ValueError("max_bins must be between 3 and 32,767")

    @classmethod
    def from_trial(cls, trial: Mapping[str, Any], **kwargs: int) -> "BoostingParams":
        """Create an instance from the ten tuned hyperparameters in a trial table row."""
        return cls(**{name: trial[name] for name in TUNED_PARAMETERS}, **kwargs)

    def tuned_values(self) -> tuple:
        """Return the ten tuned hyperparameter values in `TUNED_PARAMETERS` order."""
        return tuple(getattr(self, name) for name in TUNED_PARAMETERS)


class ParamRange(NamedTuple):
    """Inclusive search range for one hyperparameter. `scale` is "whole", "linear" or "log"."""

    low: float
    high: float
    scale: str = "linear"

    def at(self, fraction: float) -> float:
        """Map a fraction in [0, 1) to a value in the range, according to its scale."""
        if self.scale == "whole":
            return self.low + int(fraction * (self.high - self.low + 1))
        if self.scale == "log":
            return min(self.low * (self.high / self.low) ** fraction, self.high)
        return self.low + fraction * (self.high - self.low)


# The ten tuned hyperparameters and their search ranges.
SEARCH_SPACE = {
    "n_estimators": ParamRange(150, 450, "whole"),
    "max_depth": ParamRange(3, 12, "whole"),
    "learning_rate": ParamRange(0.01, 0.3, "log"),
    "subsample": ParamRange(0.5, 1.0),
    "colsample_bytree": ParamRange(0.5, 1.0),
    "min_child_weight": ParamRange(1, 10, "whole"),
    "gamma": ParamRange(0.0, 5.0),
    "reg_alpha": ParamRange(0.0, 1.0),
    "reg_lambda": ParamRange(0.5, 5.0),
    "max_delta_step": ParamRange(0, 10, "whole"),
}
TUNED_PARAMETERS = tuple(SEARCH_SPACE)
TUNED_PARAMETERS_DDL = ", ".join(
    f"{name} {'int' if bounds.scale == 'whole' else 'double'}"
    for name, bounds in SEARCH_SPACE.items()
)

# Untuned baseline, used for model comparison and feature ranking.
BASELINE_PARAMS = BoostingParams(
    n_estimators=200,
    max_depth=6,
    learning_rate=0.1,
    subsample=0.8,
    colsample_bytree=0.8,
)

# A small model for jobs that compare many variants or refit often.
QUICK_PARAMS = BoostingParams(n_estimators=30, max_depth=5, learning_rate=0.25)
