"""Configuration for the matching attributes and the random walk that scores player similarity."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, map_from_arrays

PLAYER_KIND = "player"
RESERVED_NAMES = (PLAYER_KIND, "priority", "queue", "signature")
WEIGHT_SUM_TOLERANCE = 1e-9


def _is_positive(value: float | None) -> bool:
    return value is not None and math.isfinite(value) and value > 0


@dataclass(frozen=True)
class Attribute:
    """A numeric column that players are matched on.

    ``width`` is the bucket size and ``weight`` the relative importance. ``fill`` is the default for
    missing values; without one, a player with a missing value cannot be matched.
    """

    name: str
    column: str
    width: float
    weight: float
    fill: float | None = None

    def __post_init__(self) -> None:
        # Vertex labels are a name followed by a number, so a digit would make them ambiguous.
        if not re.fullmatch(r"[a-z][a-z_]*", self.name) or self.name in RESERVED_NAMES:
            raise ValueError(
                f"attribute names are lower-case words other than {RESERVED_NAMES}: {self.name!r}"
            )
        if not _is_positive(self.width):
            raise ValueError(
                f"the width of {self.name} must be finite and positive: {self.width}"
            )
        if not _is_positive(self.weight):
            raise ValueError(
                f"the weight of {self.name} must be finite and positive: {self.weight}"
            )

    @property
    def bucket_column(self) -> str:
        return f"{self.name}_bucket"


# Default attributes: skill, latency and experience, with their bucket widths and weights.
DEFAULT_ATTRIBUTES = (
    Attribute("mmr", "league_index", width=1.0, weight=0.45),
    Attribute("ping", "action_latency", width=25.0, weight=0.45),
    Attribute("hrs", "total_hours", width=500.0, weight=0.1, fill=0.0),
)


@dataclass(frozen=True)
class WalkSettings:
    """Settings for a random walk with restart: exactly ``steps`` steps, with continuation probability ``beta``."""

    attributes: tuple[Attribute, ...] = DEFAULT_ATTRIBUTES
    beta: float = 0.8
    steps: int = 10

    def __post_init__(self) -> None:
        if len(set(self.kinds)) != len(self.kinds):
            raise ValueError(f"attribute names must differ: {self.kinds}")
        if abs(sum(self.weights) - 1) > WEIGHT_SUM_TOLERANCE:
            raise ValueError(f"the weights must sum to 1: {self.weights}")
        if self.beta is None or not 0 < self.beta < 1:
            raise ValueError(f"beta must lie strictly between 0 and 1: {self.beta}")
        if self.steps is None or self.steps < 1:
            raise ValueError(f"a walk takes at least one step: {self.steps}")

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> WalkSettings:
        """Build settings from ``dataclasses.asdict`` output, using defaults for missing keys."""
        kwargs = dict(values)
        if "attributes" in kwargs:
            kwargs["attributes"] = tuple(
                Attribute(**attribute) for attribute in kwargs["attributes"]
            )
        return cls(**kwargs)

    @property
    def kinds(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def weights(self) -> list[float]:
        return [float(attribute.weight) for attribute in self.attributes]

    @property
    def variants(self) -> list[WalkSettings]:
        return [self]

    def run_chance(self, run_length: int, step: int) -> float | None:
        """Return the probability that, after ``step`` steps, the last restart was ``run_length`` steps ago.

        Returns None if ``run_length`` exceeds ``step``.
        """
        if run_length > step:
            return None
        return self.beta**run_length * (1.0 if run_length == step else 1 - self.beta)

    @property
    def player_chances(self) -> list[float]:
        """Final-step ``run_chance`` probabilities for the run lengths that end on a player vertex (2, 4, 6, ...)."""
        return [
            self.run_chance(run_length, self.steps)
            for run_length in range(2, self.steps + 1, 2)
        ]

    def each(self, getter: Callable[[WalkSettings], Any]) -> Callable[[Any], Any]:
        """Return a lookup function, usable on executors, that maps every queue to ``getter(self)``."""
        value = getter(self)
        return lambda queue: value

    def column(self, getter: Callable[[WalkSettings], Any]) -> Column:
        """Return ``getter(self)`` as a literal column."""
        return lit(getter(self))


@dataclass(frozen=True)
class SettingsByQueue:
    """Settings keyed by the ``queue`` column, for running multiple random walks in one job."""

    by_queue: Mapping[Any, WalkSettings]

    def __post_init__(self) -> None:
        if len({tuple(settings.kinds) for settings in self.variants}) != 1:
            raise ValueError("all queues must be matched on the same attributes")

    @property
    def kinds(self) -> list[str]:
        return self.variants[0].kinds

    @property
    def variants(self) -> list[WalkSettings]:
        return list(self.by_queue.values())

    def each(self, getter: Callable[[WalkSettings], Any]) -> Callable[[Any], Any]:
        """Return a lookup function, usable on executors, that maps each queue to its ``getter(settings)``."""
        return {
            queue: getter(settings) for queue, settings in self.by_queue.items()
        }.get

    def column(self, getter: Callable[[WalkSettings], Any]) -> Column:
        """Return a column that looks up ``getter(settings)`` for each row's queue."""
        values = [getter(settings) for settings in self.variants]
        return map_from_arrays(lit(list(self.by_queue)), lit(values))[col("queue")]


Settings = WalkSettings | SettingsByQueue
DEFAULT_SETTINGS = WalkSettings()
