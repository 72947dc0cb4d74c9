"""The trained matrix factorization model, its persistence, and tuning results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from offerloom.config import ModelSettings
from offerloom.sources.schemas import ID, VECTOR, columns
from offerloom.sources.tables import Commit, PendingCommit, TableSpec, TableSet

# Number of recommendations served per user, and the default k for precision@k.
DEFAULT_TOP_K = 4

Grid = Sequence[ModelSettings]

VECTOR_SCHEMA = columns(id=ID, factors=VECTOR)
MODEL_TABLES = {
    "user_vectors": TableSpec(VECTOR_SCHEMA, key=["id"]),
    "course_vectors": TableSpec(VECTOR_SCHEMA),
}


@dataclass(frozen=True)
class FactorModel:
    """User and course vectors keyed by their original ids. A score is the dot product of a user and a course vector."""

    users: DataFrame
    courses: DataFrame
    settings: ModelSettings
    rounds: int

    def for_users(self, users: DataFrame) -> FactorModel:
        """Return the model filtered to the given users, so that only they are scored."""
        return replace(
            self,
            users=self.users.join(
                users.selectExpr("base_user_id AS id"), "id", "left_semi"
            ),
        )

    def save(self, tables: TableSet, **metadata: str | float) -> FactorModel:
        """Commit the model and its `metadata` to a table set of `MODEL_TABLES`, and return the stored model."""
        with tables.change() as pending_commit:
            return self.write(pending_commit, **metadata)

    def write(
        self, pending_commit: PendingCommit, **metadata: str | float
    ) -> FactorModel:
        """Write the model as part of a pending commit, and return the stored model."""
        pending_commit.replace_all(
            {"user_vectors": self.users, "course_vectors": self.courses}
        )
        pending_commit.notes["model"] = {
            "settings": asdict(self.settings),
            "rounds": self.rounds,
            **metadata,
        }
        return self.read(pending_commit)

    @classmethod
    def read(cls, commit: Commit) -> FactorModel | None:
        """Load the model as of `commit`, or return None if no model is stored."""
        metadata = commit.notes.get("model")
        if metadata is None:
            return None
        settings = ModelSettings(**metadata["settings"])
        return cls(
            commit.read("user_vectors"),
            commit.read("course_vectors"),
            settings,
            metadata["rounds"],
        )


class CurvePoint(NamedTuple):
    """A learning curve point: train and test metrics after a given number of rounds."""

    settings: ModelSettings
    rounds: int
    train_precision: float
    test_precision: float
    train_mse: float
    test_mse: float


class TuningResult(NamedTuple):
    """The learning curves of a grid search, their best point, and the model refitted on all pairs at that point."""

    points: list[CurvePoint]
    chosen: CurvePoint
    model: FactorModel


def select_best_point(points: Sequence[CurvePoint]) -> CurvePoint:
    """Return the point with the highest test precision. Ties go to fewer factors, lower alpha, then fewer rounds."""
    return min(
        points,
        key=lambda p: (
            -p.test_precision,
            p.settings.num_factors,
            p.settings.alpha,
            p.rounds,
        ),
    )
