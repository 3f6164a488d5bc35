"""Schema of a packed feature row: its columns, their types and the model's slots."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, SparkSession

from adloom.functions.arrays import constant
from adloom.sources.tables import read_table

PACKED_WIDTH = 551
DEFAULT_ARRAY_LENGTH = 50

# A hashed feature encodes its position in 16 bits. This limit also bounds the rows collected to the driver.
_MAX_COLUMNS = 1 << 16
_ELEMENT = "STRING|FLOAT|LONG"
_TYPE = re.compile(
    rf"(?P<scalar>{_ELEMENT})|ARRAY<(?P<element>{_ELEMENT})>(?:\((?P<length>[0-9]+)\))?"
)


@dataclass(frozen=True)
class FeatureType:
    """A ``STRING``, ``FLOAT`` or ``LONG`` element type, with a length for array features."""

    element: str
    length: int | None = None

    @classmethod
    def parse(cls, text: str) -> FeatureType:
        """Parse ``T``, ``ARRAY<T>`` or ``ARRAY<T>(n)``, ignoring case."""
        match = _TYPE.fullmatch(text.strip().upper())
        if not match:
            raise ValueError(
                f"Unknown feature type {text!r}: expected {_ELEMENT} or ARRAY<...>(length)."
            )
        if match["scalar"]:
            return cls(match["scalar"])
        return cls(match["element"], int(match["length"] or DEFAULT_ARRAY_LENGTH))

    def __str__(self) -> str:
        return (
            self.element
            if self.length is None
            else f"ARRAY<{self.element}>({self.length})"
        )


@dataclass(frozen=True)
class Feature:
    """A feature column. Counters have bucket ``edges``; ``tag`` routes the column in a serving request."""

    name: str
    pos: int
    type: FeatureType = FeatureType("STRING")
    tag: str | None = None
    is_slot: bool = True
    edges: tuple[float, ...] | None = None


@dataclass(frozen=True)
class FeatureSchema:
    """All feature columns, ordered by position in the packed row."""

    features: tuple[Feature, ...]

    def __post_init__(self) -> None:
        if [feature.pos for feature in self.features] != list(range(self.width)):
            raise ValueError(
                "Feature positions must run from 0 without gaps or repeats."
            )

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> FeatureSchema:
        rows = read_table(spark, data_dir, "feature_schema").take(_MAX_COLUMNS + 1)
        if len(rows) > _MAX_COLUMNS:
            raise ValueError(f"A feature schema has at most {_MAX_COLUMNS} columns.")
        features = (
            Feature(
                name=row.name,
                pos=row.pos,
                type=FeatureType.parse(row.type_text),
                tag=row.tag,
                is_slot=row.is_slot,
                edges=None if row.edges is None else tuple(row.edges),
            )
            for row in rows
        )
        return cls(tuple(sorted(features, key=lambda feature: feature.pos)))

    @classmethod
    def of_slots(cls, names: Sequence[str]) -> FeatureSchema:
        """Build a schema in which every column is a string slot."""
        return cls(tuple(Feature(name, pos) for pos, name in enumerate(names)))

    @property
    def width(self) -> int:
        return len(self.features)

    @cached_property
    def slots(self) -> tuple[Feature, ...]:
        """The model's input columns; a slot's index is its position in this tuple."""
        return tuple(feature for feature in self.features if feature.is_slot)

    @property
    def slot_names(self) -> list[str]:
        return [slot.name for slot in self.slots]

    @property
    def slot_positions(self) -> list[int]:
        return [slot.pos for slot in self.slots]

    def is_slot(self, pos: Column) -> Column:
        return constant(
            [feature.is_slot for feature in self.features], "array<boolean>"
        )[pos]

    def slot_name(self, slot_index: Column) -> Column:
        return constant(self.slot_names, "array<string>")[slot_index]
