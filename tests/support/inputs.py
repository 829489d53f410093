"""Builders for small synthetic test inputs."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulmap.sources.schemas import COLUMNS, get_schema_ddl

NAN, INF = math.nan, math.inf

_OPTIONAL_COLUMNS = {
    "road_edges": ", haul_cost double, travel_min double, length_m double, road_class string",
    "farms": ", harvest_kg bigint, farm_name string, district string, notes string",
}


def arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        arrow_table(rows, get_input_schema(schema) if schema in COLUMNS else schema)
    )


def get_input_schema(table: str) -> str:
    """Return an input table's DDL schema, including optional columns."""
    return get_schema_ddl(table) + _OPTIONAL_COLUMNS.get(table, "")


def write_inputs(data_dir: Path, **tables) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            arrow_table(tables.get(name, ()), get_input_schema(name)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_lattice(
    side: int, seed: int, costs=(0, 1, 1, 2, 3, 5), density: float = 0.8
) -> tuple[list, list]:
    """Return the vertices and edges of a square lattice with shuffled IDs and many cost ties.

    Some edges are dropped at random. Parallel edges, a self-loop, invalid costs, and null or unknown
    endpoints are added to cover edge cases.
    """
    rng = random.Random(seed)
    ids = rng.sample(range(5_000_000_000, 5_000_000_000 + 3 * side * side), side * side)
    vertices = [
        (ids[n], 100.0 * (n % side), 100.0 * (n // side)) for n in range(side * side)
    ]
    pairs = [(n, n + 1) for n in range(side * side) if (n + 1) % side]
    pairs += [(n, n + side) for n in range(side * side - side)]
    endpoints = [
        rng.sample([ids[a], ids[b]], 2) for a, b in pairs if rng.random() < density
    ]
    edges = [
        (a, b, float(rng.choice(costs)))
        for a, b in endpoints + rng.sample(endpoints, side)
    ]
    edges += [
        (*rng.sample(ids, 2), invalid_cost)
        for invalid_cost in (None, -1.0, NAN, INF, -INF)
    ]
    edges += [
        (ids[0], ids[0], 1.0),
        (None, ids[1], 1.0),
        (ids[2], None, 1.0),
        (ids[3], -7, 2.0),
        (-7, -8, 1.0),
    ]
    vertices[5], vertices[6] = (ids[5], None, 0.0), (ids[6], NAN, NAN)
    return vertices, [(edge_id, *edge) for edge_id, edge in enumerate(edges)]


def make_random_sites(
    vertices: list, seed: int, n_farms: int = 150, n_hubs: int = 8
) -> tuple[list, list]:
    """Generate farms (a third of them on one node) and facilities, some on shared, unknown or null nodes."""
    rng = random.Random(seed)
    locations = [vertices[len(vertices) // 2]] * (n_farms // 3) + rng.choices(
        vertices, k=n_farms - n_farms // 3
    )
    farms = [
        (n, node, [(x, y)], rng.choice([None, -9999, 0, 250, 1000]))
        for n, (node, x, y) in enumerate(locations)
    ]
    farms += [
        (n_farms, None, None, 5),
        (n_farms + 1, 42, [], 5),
        (n_farms + 2, -8, [None], 5),
    ]
    stages = (
        ["hub"] * n_hubs
        + ["mill"] * 3
        + ["roaster"] * 2
        + ["exporter"] * 2
        + ["farm", "Hub"]
    )
    facilities = [(n, stage, rng.choice(vertices)[0]) for n, stage in enumerate(stages)]
    facilities += [
        (100, "hub", None),
        (101, "hub", facilities[0][2]),
        (102, "mill", facilities[1][2]),
        (103, "hub", 42),
    ]
    return farms, facilities
