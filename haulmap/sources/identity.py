"""Fingerprint input tables to detect stale stored results without scanning any rows."""

import hashlib
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Sources whose rows are immutable for the lifetime of the application.
FIXED_SOURCES = ("LocalRelation", "LogicalRDD", "OneRowRelation", "Range")
FILE_SOURCE = "HadoopFsRelation"


def fingerprint_tables(*tables: DataFrame) -> str:
    """Return a digest that stays the same only as long as ``tables`` produce the same rows.

    File-backed tables are identified across sessions by their query plan and their files' paths, sizes and
    modification times. Self-contained tables, such as checkpoints, are identified only within their application.
    Changes to other sources, such as databases, cannot be detected, so those get a new fingerprint on every call.
    """
    spark = tables[0].sparkSession
    paths = {path for table in tables for path in table.inputFiles()}
    return hashlib.sha256(
        "\n".join(
            [*map(_canonicalize_query, tables), _checksum_file_metadata(spark, paths)]
        ).encode()
    ).hexdigest()


def _canonicalize_query(table: DataFrame) -> str:
    """Serialize the table's schema, source identifiers and logical plan, without session-specific expression IDs."""
    plan = table._jdf.queryExecution().analyzed()
    leaves, source_ids = plan.collectLeaves(), []
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        source = leaf.relation() if leaf.nodeName() == "LogicalRelation" else leaf
        if (source_type := source.getClass().getSimpleName()) == FILE_SOURCE:
            source_ids.append(source.location().rootPaths().mkString(" "))
        elif source_type in FIXED_SOURCES:
            source_ids.append(
                f"{table.sparkSession.sparkContext.applicationId} {table.semanticHash()}"
            )
        else:
            source_ids.append(uuid.uuid4().hex)
    if not plan.deterministic():
        source_ids.append(uuid.uuid4().hex)
    return " ".join([table.schema.json(), *source_ids, *_steps(plan.canonicalized())])


def _steps(plan) -> list[str]:
    """Recursively list each plan node with all its fields, which Spark's default plan string truncates."""
    children = plan.children()
    descendants = (
        node for i in range(children.size()) for node in _steps(children.apply(i))
    )
    return [plan.simpleString(2**31 - 1), "(", *descendants, ")"]


def _checksum_file_metadata(spark: SparkSession, paths: set[str]) -> str:
    """Return a checksum of file paths, sizes and modification times. Spark lists large file sets in parallel."""
    if not paths:
        return ""
    escaped_paths = [
        re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(path)) for path in paths
    ]
    file_metadata = spark.read.format("binaryFile").load(escaped_paths)
    return str(
        file_metadata.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[:]
    )
