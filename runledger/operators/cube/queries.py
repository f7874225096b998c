"""Cube queries: slices, totals, member lists, drill-downs and cross products."""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    grouping,
    lit,
    replace,
    sequence,
    try_divide,
    when,
)

from runledger.operators.cube.model import Cube, Hierarchy
from runledger.operators.ordered import number_rows
from runledger.operators.relational import (
    join_group_summary,
    union_all,
    with_columns_once,
)

PAGE_SIZE = 50_000

# Clauses combined with OR. A clause matches when each of its attributes has one of the listed values.
Filter = Sequence[Mapping[str, Collection]]


def _apply_filters(
    facts: DataFrame, where: Sequence[Filter], ignoring: Collection[str] = ()
) -> DataFrame:
    def build_clause_predicate(clause: Mapping[str, Collection]) -> Column:
        predicates = (
            col(name).isin(list(values))
            for name, values in clause.items()
            if name not in ignoring
        )
        return reduce(operator.and_, predicates, lit(True))

    for clauses in where:
        facts = facts.where(
            reduce(operator.or_, map(build_clause_predicate, clauses), lit(False))
        )
    return facts


def _build_fact_predicate(cube: Cube, clauses: Filter) -> Column:
    """Build the pushdown predicate that a filter implies on the raw fact columns."""

    def build_clause_predicate(clause: Mapping[str, Collection]) -> Column:
        predicates = (
            reduce(operator.or_, map(to_predicate, values), lit(False))
            for name, values in clause.items()
            if (to_predicate := cube.attributes[name].on_facts)
        )
        return reduce(operator.and_, predicates, lit(True))

    return reduce(operator.or_, map(build_clause_predicate, clauses), lit(False))


def _aggregate_base_cells(
    cube: Cube, by: Sequence[str], measures: Sequence[str], where: Sequence[Filter] = ()
) -> DataFrame:
    """Compute each measure's sum and count at the finest grain. All totals are rolled up from these cells."""
    measure_attrs = dict.fromkeys(cube.measures[name].attribute for name in measures)
    filter_attrs = sorted(
        {name for clauses in where for clause in clauses for name in clause}
    )
    costly_columns = {
        name: col(name) for name in filter_attrs if cube.attributes[name].costly
    }
    # Cheap predicates are pushed down to the scans, so costly attributes are computed only for matching rows.
    facts = cube.select(
        [*by, *measure_attrs, *filter_attrs],
        [_build_fact_predicate(cube, clauses) for clauses in where],
    )
    facts = _apply_filters(facts, where, ignoring=costly_columns)
    if costly_columns:
        facts = _apply_filters(with_columns_once(facts, **costly_columns), where)
    return facts.groupBy(*by).agg(
        *(F.sum(name).alias(f"_sum_{name}") for name in measure_attrs),
        *(F.count(name).alias(f"_count_{name}") for name in measure_attrs),
    )


def _values(cube: Cube, measures: Sequence[str]) -> list[Column]:
    """Build the measures' aggregate expressions over the output of ``_aggregate_base_cells``.

    A mean is the total sum divided by the total count, never an average of averages.
    """
    agg_exprs = []
    for name in measures:
        measure = cube.measures[name]
        total = F.sum(f"_sum_{measure.attribute}").cast("double")
        count = coalesce(F.sum(f"_count_{measure.attribute}"), lit(0))
        expr_by_aggregation = {
            "sum": total,
            "count": count,
            "mean": try_divide(total, count),
        }
        agg_exprs.append(expr_by_aggregation[measure.aggregation].alias(name))
    return agg_exprs


def slice_measures(
    cube: Cube,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Sequence[Filter] = (),
    limit: int | None = None,
) -> DataFrame:
    """Aggregate measures over the facts that match every filter, per ``by`` group or as one row if ``by`` is empty."""
    result = (
        _aggregate_base_cells(cube, by, measures, where)
        .groupBy(*by)
        .agg(*_values(cube, measures))
    )
    return result if limit is None else result.limit(limit)


def compute_grand_total(cube: Cube, measures: Sequence[str]) -> DataFrame:
    """Aggregate measures over all facts into a single row."""
    return slice_measures(cube, measures)


def _roll_up(
    cube: Cube, dfs: Sequence[DataFrame], levels: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Roll up measures for the members in ``dfs``, their ancestors and the All member (``depth`` 0).

    Each DataFrame contains base cells or just member keys, and its level columns determine its depth. Levels
    below a member's depth are null in the output.
    """
    all_member_row = cube.tables.spark.range(1).drop("id")
    exploded = union_all(
        df.withColumn(
            "depth", explode(sequence(lit(0), lit(len(set(levels) & set(df.columns)))))
        )
        for df in (*dfs, all_member_row)
    )
    group_keys = (
        when(col("depth") > index, col(level)).alias(level)
        for index, level in enumerate(levels)
    )
    return exploded.groupBy("depth", *group_keys).agg(*_values(cube, measures))


def _hierarchy_order(levels: Sequence[str], depth_col: str) -> list[Column]:
    """Build sort keys that order parents before their children, and null members last among their siblings."""
    return [
        key
        for index, level in enumerate(levels)
        for key in (col(depth_col) > index, asc_nulls_last(level))
    ]


def _with_hierarchy_position(members: DataFrame, levels: Sequence[str]) -> DataFrame:
    return number_rows(members, "position", _hierarchy_order(levels, "depth"), start=0)


def get_level_members(
    cube: Cube,
    level: str,
    measures: Sequence[str],
    start: int = 0,
    count: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of a level's member list, which includes All and members without facts."""
    rollup_inputs = [
        _aggregate_base_cells(cube, [level], measures),
        cube.members([level]),
    ]
    return (
        _with_hierarchy_position(
            _roll_up(cube, rollup_inputs, [level], measures), [level]
        )
        .where(col("position").between(start, start + count - 1))
        .select(
            "position",
            (col("depth") == 0).alias("is_all"),
            col(level).alias("member_name"),
            *measures,
        )
    )


def drill_down(
    cube: Cube, hierarchy: Hierarchy, expanded: Collection, measures: Sequence[str]
) -> DataFrame:
    """Return the All member, the first-level members and the children of the ``expanded`` members.

    Members whose measures are all null are dropped.
    """
    levels = hierarchy.attributes[:2]
    members = _roll_up(
        cube, [_aggregate_base_cells(cube, levels, measures)], levels, measures
    )
    visible_members = members.where(
        (col("depth") <= 1) | col(levels[0]).isin(list(expanded))
    )
    numbered = _with_hierarchy_position(
        visible_members.dropna(how="all", subset=list(measures)), levels
    )
    return numbered.select("position", "depth", *levels, *measures)


def cross_hierarchies(
    cube: Cube, hierarchies: Sequence[Hierarchy], measures: Sequence[str]
) -> DataFrame:
    """Return the non-empty cross product of the hierarchies' All and first-level members.

    A ``NAME_all`` flag per hierarchy distinguishes its All member from a null member.
    """
    level_by_flag = {
        f"{hierarchy.name.lower()}_all": hierarchy.attributes[0]
        for hierarchy in hierarchies
    }
    flags = (
        (grouping(level) == 1).alias(flag) for flag, level in level_by_flag.items()
    )
    return (
        _aggregate_base_cells(cube, list(level_by_flag.values()), measures)
        .cube(*level_by_flag.values())
        .agg(*flags, *_values(cube, measures))
        .dropna(how="all", subset=list(measures))
        .select(*(name for pair in level_by_flag.items() for name in pair), *measures)
    )


def pivot(
    cube: Cube, axis: Sequence[tuple[Hierarchy, Collection]], measures: Sequence[str]
) -> DataFrame:
    """Return the non-empty cross product of the ``axis`` hierarchies, expanding the listed first-level members.

    Each tuple has a zero-based ``position`` in axis order, plus ``NAME_depth`` and level columns per hierarchy.
    """
    levels_by_depth_col = {
        depth_column_name(hierarchy): hierarchy.attributes[: 2 if expanded else 1]
        for hierarchy, expanded in axis
    }
    group_keys = [
        name
        for depth_col, levels in levels_by_depth_col.items()
        for name in (depth_col, *levels)
    ]
    cells = _aggregate_base_cells(
        cube, [name for name in group_keys if name not in levels_by_depth_col], measures
    )
    for (depth_col, levels), (_, expanded) in zip(levels_by_depth_col.items(), axis):
        max_depth = when(col(levels[0]).isin(list(expanded)), len(levels)).otherwise(1)
        level_exprs = {
            level: when(col(depth_col) > index, col(level))
            for index, level in enumerate(levels)
        }
        cells = cells.withColumn(
            depth_col, explode(sequence(lit(0), max_depth))
        ).withColumns(level_exprs)
    tuples = (
        cells.groupBy(*group_keys)
        .agg(*_values(cube, measures))
        .dropna(how="all", subset=list(measures))
    )
    sort_keys = [
        key
        for depth_col, levels in levels_by_depth_col.items()
        for key in _hierarchy_order(levels, depth_col)
    ]
    return number_rows(tuples, "position", sort_keys, start=0).select(
        "position", *group_keys, *measures
    )


def depth_column_name(hierarchy: Hierarchy) -> str:
    return f"{hierarchy.name.lower()}_depth"


def build_unique_names(
    hierarchy: Hierarchy, depth: Column, columns: Collection[str]
) -> dict[str, Column]:
    """Build the unique names of the ``member`` at ``depth`` (0 for All), its ``parent`` and its ``hierarchy``.

    Works on any result whose ``columns`` include its visible levels. For a drill-down or pivot, pass its depth
    column as ``depth``. For a cross product, derive a depth of 0 or 1 from ``NAME_all``.
    """
    hierarchy_name = concat_ws(
        ".",
        _quote_identifier(lit(hierarchy.dimension)),
        _quote_identifier(lit(hierarchy.name)),
    )
    names_by_depth = array(
        concat(hierarchy_name, lit(".[All]")),
        *(
            concat(
                hierarchy_name,
                lit("."),
                _quote_identifier(lit(level)),
                lit(".&"),
                _quote_identifier(col(attribute)),
            )
            for level, attribute in hierarchy.levels.items()
            if attribute in columns
        ),
    )
    return {
        "member": get(names_by_depth, depth),
        "parent": get(names_by_depth, depth - 1),
        "hierarchy": hierarchy_name,
    }


def get_member_properties(
    cube: Cube, hierarchy: Hierarchy, measures: Sequence[str]
) -> DataFrame:
    """Return every member of a hierarchy with the unique names that BI clients request.

    Facts that match no leaf member are excluded from all totals.
    """
    levels = hierarchy.attributes
    *ancestor_members, leaf_members = (
        cube.members(levels[:depth]) for depth in range(1, len(levels) + 1)
    )
    cells = join_group_summary(
        leaf_members, _aggregate_base_cells(cube, levels, measures), levels, "left"
    )
    unique_names = build_unique_names(hierarchy, col("depth"), levels)
    return _roll_up(cube, [cells, *ancestor_members], levels, measures).select(
        *(name.alias(f"{kind}_unique_name") for kind, name in unique_names.items()),
        "depth",
        *measures,
    )


def _quote_identifier(name: Column) -> Column:
    escaped = replace(name.cast("string"), lit("]"), lit("]]"))
    return concat_ws("", lit("["), escaped, lit("]"))
