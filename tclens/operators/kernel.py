"""Kernel ridge regression through random Fourier features.

A Gaussian kernel compares every row with every other, which no large table
allows. Cosines of random directions have products that approximate it, so a
linear ridge fit on them approximates the kernel fit, and needs one pass and a
matrix of fixed size, however many rows there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tclens.operators.moments import ColumnStats, FoldMoments
from tclens.operators.regression import LinearFit, fit_linear, heldout_r2

# Kernel widths as multiples of the usual distance of standardized rows, the root of the number of predictors.
# The directions are shared out among them.
WIDTHS = (0.5, 1.0, 2.0)
DIRECTIONS = 500
REG_PARAMS = (0.001, 0.01, 0.1, 1.0, 10.0)


@dataclass(frozen=True)
class FourierFeatures:
    """Standardized predictors, then a cosine along each random direction."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray  # predictors x directions
    phases: np.ndarray

    @classmethod
    def draw(cls, stats: ColumnStats, directions: int = DIRECTIONS, widths: tuple[float, ...] = WIDTHS, seed: int = 7) -> FourierFeatures:
        """Random directions for predictors with the given statistics; constant predictors have no part in them."""
        random = np.random.default_rng(seed)
        varies = np.nan_to_num(stats.std) > 0
        width = np.resize(widths, directions) * max(1.0, float(np.sqrt(varies.sum())))
        drawn = random.normal(size=(len(stats.columns), directions)) / width
        return cls(stats.mean, np.where(varies, stats.std, 1.0), drawn * varies[:, None], random.uniform(0, 2 * np.pi, directions))

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(f"f{i}" for i in range(len(self.centre) + len(self.phases)))

    def __call__(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.centre) / self.scale
        return np.column_stack([z, np.sqrt(2.0) * np.cos(z @ self.directions + self.phases)])


def held_out_fits(moments: FoldMoments, target: str, reg_params: tuple[float, ...] = REG_PARAMS) -> dict[int, LinearFit]:
    """For every fold a ridge fit on the others, its penalty chosen by cross-validation among those alone.

    With fewer than two other folds to compare, the largest penalty is taken.
    """
    folds = moments.folds
    scores: dict[tuple[int, int, float], float | None] = {}
    for i, f in enumerate(folds):
        for g in folds[i + 1 :]:
            others = [h for h in folds if h not in (f, g)]
            for reg_param in reg_params if others else ():
                fit = fit_linear(moments.of(others), target, reg_param, 0.0)
                scores[f, g, reg_param] = heldout_r2(moments, g, fit, target)
                scores[g, f, reg_param] = heldout_r2(moments, f, fit, target)

    def mean(fold: int, reg_param: float) -> float:
        own = [s for (f, _, lam), s in scores.items() if f == fold and lam == reg_param]
        return float(np.mean(own)) if own and None not in own else -np.inf

    fits = {}
    for fold in folds if len(folds) > 1 else ():
        best = max(reversed(reg_params), key=lambda reg_param: mean(fold, reg_param))
        fits[fold] = fit_linear(moments.without(fold), target, best, 0.0)
    return fits
