"""Read and write small JSON sidecar files through the Hadoop FileSystem API."""

import json
from typing import Any

from pyspark.sql import SparkSession

from haulmap.runtime.scratch import resolve_hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching the glob ``pattern``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def write_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write ``record`` to ``path`` as JSON."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(record, indent=2).encode())
    finally:
        stream.close()


def read_record(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return the JSON record at ``path``, or ``None`` if the file is missing or only partially written."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def write_manifest(
    spark: SparkSession, folder: str, version: int, **content: Any
) -> None:
    """Commit the next manifest ``version``. Two files alternate, so a failed write leaves the previous version intact."""
    write_record(
        spark, f"{folder}/_manifest-{version % 2}.json", {"version": version, **content}
    )


def read_manifest(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """Return the latest fully written manifest, or ``None`` if there is none."""
    manifests = (
        read_record(spark, f"{folder}/_manifest-{slot}.json") for slot in (0, 1)
    )
    return max(
        filter(None, manifests), key=lambda manifest: manifest["version"], default=None
    )
