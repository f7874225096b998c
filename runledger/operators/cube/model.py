"""OLAP cube model: a fact table, its dimensions, and named attributes and measures."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from runledger.sources.tables import TableSet


@dataclass(frozen=True)
class Dimension:
    """A dimension table whose unique ``key`` is referenced by ``foreign_key``.

    The foreign key is in the fact table, or in the ``via`` dimension if one is set.
    """

    key: str
    foreign_key: str
    via: str | None = None


@dataclass(frozen=True)
class Attribute:
    """An expression evaluated per fact row, and the dimensions it depends on.

    Filters on a ``costly`` attribute are never pushed down to a scan. ``on_facts`` maps an attribute value to an
    equivalent predicate on a raw fact column, which can be pushed down.
    """

    value: Column
    dimensions: Sequence[str] = ()
    costly: bool = False
    on_facts: Callable[[Any], Column] | None = None


@dataclass(frozen=True)
class Measure:
    """An aggregate of an attribute's non-null values."""

    aggregation: Literal["sum", "mean", "count"]
    attribute: str


@dataclass(frozen=True)
class Hierarchy:
    """Level names mapped to attributes, ordered from coarsest to finest under an implicit All member."""

    dimension: str
    name: str
    levels: Mapping[str, str]

    @property
    def attributes(self) -> list[str]:
        return list(self.levels.values())


@dataclass(frozen=True)
class Cube:
    """An OLAP cube definition. ``facts`` and the keys of ``dimensions`` are table names in ``tables``."""

    tables: TableSet
    facts: str
    dimensions: Mapping[str, Dimension]
    attributes: Mapping[str, Attribute]
    measures: Mapping[str, Measure]

    def select(
        self, attributes: Iterable[str], predicates: Iterable[Column] = ()
    ) -> DataFrame:
        """Select attributes for the fact rows that match all ``predicates``.

        Only the required dimensions are joined. A missing dimension row yields nulls.
        """
        selected = {name: self.attributes[name] for name in attributes}
        required_dims = {
            dim
            for attribute in selected.values()
            for name in attribute.dimensions
            for dim in self._path(name)
        }
        facts = reduce(
            lambda df, predicate: df.where(predicate),
            predicates,
            self.tables.table(self.facts),
        )
        joined = self._with_dimensions(facts, None, required_dims, "left")
        return joined.select(
            *(attribute.value.alias(name) for name, attribute in selected.items())
        )

    def members(self, attributes: Sequence[str]) -> DataFrame:
        """Return the distinct values of attributes from a single dimension branch, including those without facts."""
        paths = [
            self._path(name)
            for attribute in attributes
            for name in self.attributes[attribute].dimensions
        ]
        if not paths:
            return self.select(attributes).distinct()
        base_dim = min(paths, key=len)[0]
        required_dims = {dim for path in paths for dim in path}
        joined = self._with_dimensions(
            self.tables.table(base_dim), base_dim, required_dims, "inner"
        )
        return joined.select(
            *(self.attributes[name].value.alias(name) for name in attributes)
        ).distinct()

    def _path(self, name: str) -> list[str]:
        """Return the dimensions on the join path from ``name`` to the fact table, starting with ``name``."""
        via = self.dimensions[name].via
        return [name] if via is None else [name, *self._path(via)]

    def _with_dimensions(
        self, df: DataFrame, parent_dim: str | None, required_dims: set[str], how: str
    ) -> DataFrame:
        # Join snowflaked dimensions to their parents first, so the fact table is joined only once per branch.
        for name, dimension in self.dimensions.items():
            if name in required_dims and dimension.via == parent_dim:
                branch = self._with_dimensions(
                    self.tables.table(name), name, required_dims, how
                )
                df = df.join(
                    branch, col(dimension.foreign_key) == col(dimension.key), how
                )
        return df
