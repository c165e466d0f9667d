"""Feature layout: the column definitions fitted during training and reused for scoring.

The feature matrix has fixed, Spark-safe column names called slots, such as `domain_freq_03`. The layout defines which
slots are used, their order, and their human-readable names, such as `domain_freq_news.example`.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitprint.features.events import drop_null_keys, with_time_columns
from visitprint.features.vocabulary import (
    FIELDS,
    DEFAULT_TOP_N,
    category_levels,
    group_levels_by_field,
    value_counts,
)
from visitprint.operators.frames import create_small_dataframe
from visitprint.sources.folders import read_metadata, write_metadata
from visitprint.sources.schemas import COMPONENTS

BLOCKS = ("activity", *FIELDS, "vector", "time", "hour", "weekday")
VECTOR_STATISTICS = ("mean", "median", "max", "min", "std")
TIME_STATISTICS = ("mean", "min", "max", "range")
CALENDAR_SIZES = {"hour": 24, "weekday": 7}


class FeatureSlot(NamedTuple):
    """A feature matrix column. `feature` is None if unused in training; `level` is the category index in its block."""

    block: str
    name: str
    feature: str | None
    level: int | None = None


@dataclass(frozen=True)
class FeatureLayout:
    """The sorted category `levels` for domain, browser, os, hour and weekday, plus the page-vector `components`."""

    levels: dict[str, list]
    components: list[str]
    top_n: int = DEFAULT_TOP_N

    @property
    def slots(self) -> list[FeatureSlot]:
        """All feature matrix columns (119 with ten components and a `top_n` of ten)."""
        return list(self._slots())

    @property
    def features(self) -> list[FeatureSlot]:
        """The slots in use, in model input order."""
        return [slot for slot in self._slots() if slot.feature is not None]

    @property
    def feature_names(self) -> list[str]:
        return [slot.feature for slot in self.features]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (position, slot.block, slot.feature, slot.name)
            for position, slot in enumerate(self.features)
        ]
        return create_small_dataframe(
            spark, rows, "position int, block string, feature string, slot string"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_metadata(spark, asdict(self), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureLayout":
        return cls(**read_metadata(spark, path))

    def _slots(self) -> Iterator[FeatureSlot]:
        yield FeatureSlot("activity", "requests_count", "requests_count")
        for block in FIELDS:
            names = {
                index: f"{block}_freq_{level}"
                for index, level in enumerate(self.levels[block])
            }
            for index in range(self.top_n + 1):
                yield FeatureSlot(
                    block, f"{block}_freq_{index:02d}", names.get(index), index
                )
        for component in self.components:
            for statistic in VECTOR_STATISTICS:
                yield FeatureSlot(
                    "vector", f"{component}_{statistic}", f"{component}_{statistic}"
                )
        for statistic in TIME_STATISTICS:
            yield FeatureSlot("time", f"ts_{statistic}", statistic)
        for block, size in CALENDAR_SIZES.items():
            for value in range(size):
                name = f"{block}_freq_{value}"
                yield FeatureSlot(
                    block, name, name if value in self.levels[block] else None, value
                )


def fit_calendar(log: DataFrame) -> dict[str, list[int]]:
    """Return the distinct hours and weekdays of requests with a non-null `user_id`."""
    distinct_rows = (
        with_time_columns(drop_null_keys(log))
        .select(*CALENDAR_SIZES)
        .distinct()
        .collect()
    )
    return {
        part: sorted({row[part] for row in distinct_rows} - {None})
        for part in CALENDAR_SIZES
    }


def fit_layout(
    log: DataFrame, components: Sequence[str] = COMPONENTS, top_n: int = DEFAULT_TOP_N
) -> FeatureLayout:
    """Fit the layout in a single scan of all training requests, including those from unlabelled users."""
    calendar_cols = {
        part: F.when(F.col("user_id").isNotNull(), F.col(part))
        for part in CALENDAR_SIZES
    }
    counts = value_counts(with_time_columns(log), **calendar_cols).filter(
        "value IS NOT NULL"
    )
    levels = group_levels_by_field(
        category_levels(counts, top_n, **CALENDAR_SIZES).collect(),
        [*FIELDS, *calendar_cols],
    )
    return FeatureLayout(
        levels | {part: sorted(map(int, levels[part])) for part in calendar_cols},
        list(components),
        top_n,
    )
