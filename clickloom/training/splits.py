"""Train/test split definitions."""

from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from clickloom.functions.hashing import is_holdout
from clickloom.functions.values import is_labelled


class SplitRole(IntEnum):
    """The role assigned to a row in a split."""

    TRAIN = 0
    TEST = 1
    UNLABELLED = 2
    LEFT_OUT = 3


@dataclass(frozen=True, eq=False)
class Split:
    """A split of the labelled rows in ``scope`` into test (``held_out``) and training sets."""

    held_out: Column | bool = False
    scope: Column | bool = True

    @classmethod
    def by_row_id(cls, scope: Column | bool = True) -> Self:
        """Return the standard 90/10 split of the impressions in ``scope``, hashed on ``row_id``."""
        return cls(is_holdout("row_id"), scope)

    def role(self) -> Column:
        """Return a column with each row's ``SplitRole``."""
        labelled_role = when(lit(self.held_out), SplitRole.TEST).otherwise(
            SplitRole.TRAIN
        )
        scoped_role = when(is_labelled(), labelled_role).otherwise(SplitRole.UNLABELLED)
        return (
            when(lit(self.scope), scoped_role)
            .otherwise(SplitRole.LEFT_OUT)
            .cast("tinyint")
        )


# Uses every labelled row for training.
NO_HOLDOUT = Split()


class LabelCounts(NamedTuple):
    """Row counts by label for one role in a split."""

    non_clicks: int
    clicks: int

    @property
    def rows(self) -> int:
        """The total row count."""
        return self.non_clicks + self.clicks

    @property
    def has_both_labels(self) -> bool:
        """Whether both classes are present, as required for AUC and a finite optimal intercept."""
        return self.non_clicks > 0 and self.clicks > 0


class SplitSizes(NamedTuple):
    """A split's in-scope row count (including unlabelled rows) and its train and test counts."""

    n_samples: int
    train: LabelCounts
    test: LabelCounts
