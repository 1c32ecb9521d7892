"""Helpers for comparing Spark results with DuckDB, and brute-force reference implementations of the geometry."""

import math
from collections.abc import Hashable, Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fairweather.sources.inputs import INPUT_SCHEMAS, input_path


class Stopped(Exception):
    """Simulates a job being killed."""


def stop(*_) -> None:
    raise Stopped


def snapshot_files(directory: str) -> dict[Path, tuple[int, bytes]]:
    """Map every file under the directory to its modification time and contents."""
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(input_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def _sort_canonically(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point noise cannot reorder rows with distinct keys."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in table.column_names if name not in float_columns]
    sort_keys = pa.table(
        {name: table[name] for name in exact_columns}
        | {name: pc.round(table[name], 6) for name in float_columns}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within 1e-9."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_canonically(actual), _sort_canonically(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9
            )
        else:
            is_equal = pc.fill_null(pc.equal(left, right), False).to_numpy()
        mismatches = np.flatnonzero(
            ~(is_equal | pc.and_(left.is_null(), right.is_null()).to_numpy())
        )[:3]
        assert not len(
            mismatches
        ), f"{name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(result.toArrow(), run_sql(sql, data_dir))


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_rows(actual.toArrow(), expected.toArrow())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def haversine_metres(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    sin_half_dlat = math.sin(math.radians(lat2 - lat1) / 2)
    sin_half_dlon = math.sin(math.radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat**2
        + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * sin_half_dlon**2
    )
    return 2 * 6_371_008.8 * math.asin(min(1.0, math.sqrt(haversine)))


def group_by_label(
    labelled_items: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    """Group (item, label) pairs by label and return the sets of items, without the labels."""
    groups = {}
    for item, label in labelled_items:
        groups.setdefault(label, set()).add(item)
    return set(map(frozenset, groups.values()))


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple[Hashable, Hashable]]
) -> set[frozenset]:
    """Return the connected components, computed with union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for left, right in edges:
        parent[find_root(left)] = find_root(right)
    return group_by_label((node, find_root(node)) for node in parent)
