"""Required schemas of the input tables. Jobs pass any additional columns through."""

from pyspark.sql import DataFrame

from haulmap.functions.geometry import POINTS

COLUMNS = {
    "road_vertices": {"vertex_id": "bigint", "x": "double", "y": "double"},
    "road_edges": {
        "edge_id": "bigint",
        "source_node": "bigint",
        "target_node": "bigint",
    },
    "farms": {"farm_id": "bigint", "node": "bigint", "geom": POINTS},
    "facilities": {
        "facility_id": "bigint",
        "stage": "string",
        "node": "bigint",
        "geom": POINTS,
    },
    "site_submissions": {
        "submission_id": "bigint",
        "stage": "string",
        "site_id": "bigint",
        "x": "double",
        "y": "double",
        "submitted_at": "timestamp",
        "received_at": "timestamp",
    },
    "layer_features": {
        "feature_id": "bigint",
        "stage": "string",
        "wkt": "string",
        "srid": "int",
    },
    "edge_cost_updates": {
        "update_id": "bigint",
        "edge_id": "bigint",
        "haul_cost": "double",
        "changed_at": "timestamp",
        "received_at": "timestamp",
    },
    "road_tracks": {"track_id": "bigint", "geom": POINTS, "haul_cost": "double"},
}

# Narrower types that can be cast losslessly to each target type.
_WIDENS_FROM = {
    "bigint": ("int", "smallint"),
    "int": ("smallint",),
    "double": ("float", "int", "smallint"),
}


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[table].items())


def conform_to_schema(
    df: DataFrame, table: str, display_name: str | None = None
) -> DataFrame:
    """Validate ``df`` against the schema of ``table`` and upcast required columns to their declared types.

    Raises:
        ValueError: if any required columns are missing or have incompatible types. The message lists them all.
    """
    actual_types = dict(df.dtypes)
    errors = []
    casts = {}
    for name, expected_type in COLUMNS[table].items():
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name] in _WIDENS_FROM.get(expected_type, ()):
            casts[name] = df[name].cast(expected_type)
        elif actual_types[name] != expected_type:
            errors.append(f"{name} is {actual_types[name]} instead of {expected_type}")
    if errors:
        raise ValueError(f"{display_name or table}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df


def rename_conflicting_column(df: DataFrame, name: str) -> DataFrame:
    """Rename column ``name``, if present, by prepending ``input_`` until the name is unique."""
    existing_names = {column.lower() for column in df.columns}
    new_name = name
    while new_name in existing_names:
        new_name = f"input_{new_name}"
    return df.withColumnRenamed(name, new_name) if new_name != name else df
