"""Experiment settings and their defaults."""

import math
from dataclasses import dataclass

DEFAULT_NUM_FEATURES = 2**18
SPLIT_SEED = 12345
TRAIN_FRACTION = 0.9

_MAX_INT = 2**31 - 1
UNTIL_CONVERGED = _MAX_INT

SETTINGS_SCHEMA = (
    "num_features bigint, reg_param double, elastic_net_param double, max_iter bigint"
)


@dataclass(frozen=True)
class Settings:
    """Hash dimension, regularization and iteration limit. Out-of-range values raise ``ValueError``.

    With r = ``reg_param``, a = ``elastic_net_param`` and sd a feature's sample standard
    deviation, the penalty is r * sum(a * |sd * weight| + (1 - a) / 2 * (sd * weight)^2).
    """

    num_features: int = DEFAULT_NUM_FEATURES
    reg_param: float = 0.01
    elastic_net_param: float = 0.0
    max_iter: int = 50

    def __post_init__(self) -> None:
        for name in ("num_features", "max_iter"):
            if not 0 < getattr(self, name) <= _MAX_INT:
                raise ValueError(f"{name} must be a positive 32-bit integer: {self}")
        if not 0 <= self.reg_param < math.inf:
            raise ValueError(f"reg_param must be finite and not negative: {self}")
        if not 0 <= self.elastic_net_param <= 1:
            raise ValueError(f"elastic_net_param must lie within [0, 1]: {self}")
