"""Resumable end-to-end analysis: compute the supply chain's routes, then write the five outputs."""

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame

from haulmap.functions.geometry import DEFAULT_SRID, with_srid
from haulmap.operators.grid import Grid
from haulmap.operators.idw import Weighting, interpolate
from haulmap.plans.catchments import (
    outline_hubs,
    unoutlined_hubs,
    with_area_and_perimeter,
)
from haulmap.plans.chain import SupplyChain
from haulmap.plans.routing import FIRST_LEG
from haulmap.plans.surfaces import build_cost_samples
from haulmap.runtime.scratch import materialize_and_count, materialize
from haulmap.runtime.threads import run_concurrently
from haulmap.sources import files
from haulmap.sources.identity import fingerprint_tables
from haulmap.sources.point_export import read_points, write_points
from haulmap.sources.rasters import pack_tiles, unpack_tiles
from haulmap.sources.schemas import rename_conflicting_column
from haulmap.sources.tables import Outputs

log = logging.getLogger(__name__)

POINT_EXPORT = "cost_points_export"
FARM_COSTS = "farm_cost_table"
ASSIGNMENTS = "farm_hub_assignments"
CATCHMENTS = "catchment_polygons"
SURFACE = "cost_surface"
OUTPUTS = (POINT_EXPORT, FARM_COSTS, ASSIGNMENTS, CATCHMENTS, SURFACE)

# Written to each output's directory after its data, so overwriting the data also removes the marker.
_COMPLETION_MARKER = "_complete.json"


class AnalysisRun:
    """A single analysis run that writes to an output directory.

    A run overwrites the point export, both farm tables and the raster. It appends its catchment polygons to
    those of earlier runs as a ``run_id`` partition. Restarting with the same ``run_id`` is idempotent: it
    reuses the routes and completed outputs and writes only the rest. A restart is rejected if the settings
    or the input files' names, sizes or modification times have changed. A farm column that conflicts with an
    output column (``total_cost``, ``srid`` or ``wkt``) is renamed to ``input_<name>`` in that output.

    Args:
        chain: the input tables and the cost definition.
        out_dir: the output directory; defaults to a new scratch directory.
        run_id: letters, digits, ``-`` and ``_``; defaults to a new id.
        raster_size: the number of columns and rows in the cost surface.
        weighting: the interpolation settings for the cost surface.
        srid: the SRID set on all outputs. Coordinates are not reprojected.
        inputs_version: a caller-supplied version of the inputs, such as a snapshot id. Required to resume
            a run whose input tables are not file-backed.
    """

    def __init__(
        self,
        chain: SupplyChain,
        out_dir: str | None = None,
        run_id: str | None = None,
        raster_size: tuple[int, int] = (256, 256),
        weighting: Weighting = Weighting(),
        srid: int = DEFAULT_SRID,
        inputs_version: str | None = None,
    ):
        self.run_id = run_id or uuid.uuid4().hex
        if not re.fullmatch(r"[\w-]+", self.run_id):
            raise ValueError(
                f"a run id may hold only letters, digits, - and _, not {run_id!r}"
            )
        if tuple(chain.stages[:2]) != FIRST_LEG:
            raise ValueError("the analysis needs a chain that starts with farm and hub")
        self.spark = chain.edges.sparkSession
        self.outputs = Outputs(self.spark, out_dir)
        self._chain = chain
        self._raster_size = raster_size
        self._weighting = weighting
        self._srid = srid
        routing_settings = chain.cost, tuple(chain.stages), chain.same_node_legs
        self._settings = repr((*routing_settings, tuple(raster_size), weighting, srid))
        self._inputs_version = inputs_version

    def write(self, names: Sequence[str] = OUTPUTS) -> "AnalysisRun":
        """Write the requested outputs, skipping any that this run has already completed.

        Outputs written together with a farm table read from it to avoid joining farms and routes again.
        """
        validate_output_names(names)
        srid, overwrite = self._srid, self.outputs.replace
        writers = {
            POINT_EXPORT: lambda farms: write_points(
                farms, self.outputs.path(POINT_EXPORT), srid
            ),
            FARM_COSTS: lambda farms: overwrite(
                FARM_COSTS, with_srid(rename_conflicting_column(farms, "srid"), srid)
            ),
            ASSIGNMENTS: lambda farms: overwrite(ASSIGNMENTS, with_srid(farms, srid)),
            CATCHMENTS: self._write_catchments,
            SURFACE: self._write_surface,
        }
        if self._is_done(self._own_folder):
            return self
        routed_chain = self._chain.with_routes(self.routes)
        pending = {name for name in names if not self._is_done(self._folder(name))}

        def write_output(name: str, farms: DataFrame) -> DataFrame | None:
            stored = writers[name](farms)
            self._sign(self._folder(name))
            return stored

        def write_output_group(
            build_table: Callable[[], DataFrame], table: str, *derived: str
        ) -> None:
            if pending.isdisjoint([table, *derived]):
                return
            farms = build_table()
            if table in pending:
                farms = write_output(table, farms).drop("srid").toDF(*farms.columns)
            run_concurrently(
                self.spark,
                *(
                    partial(write_output, name, farms)
                    for name in derived
                    if name in pending
                ),
            )

        run_concurrently(
            self.spark,
            partial(
                write_output_group,
                lambda: routed_chain.assignments,
                ASSIGNMENTS,
                CATCHMENTS,
            ),
            partial(
                write_output_group,
                lambda: routed_chain.farm_costs,
                FARM_COSTS,
                SURFACE,
                POINT_EXPORT,
            ),
        )
        if all(self._is_done(self._folder(name)) for name in OUTPUTS):
            self._sign(self._own_folder)
        return self

    @cached_property
    def routes(self) -> DataFrame:
        """The run's routes, computed and stored on first access."""
        table = f"{self._own_folder}/routes"
        if self._is_done(table):
            return self.outputs.read(table)
        routes, _ = run_concurrently(
            self.spark, self._chain.find_routes, lambda: self._inputs
        )
        stored = self.outputs.replace(table, routes)
        self._sign(table)
        return stored

    def read(self, name: str) -> DataFrame:
        """Read a stored output. The raster is unpacked into cells; catchments include all completed runs.

        Raises:
            FileNotFoundError: if the output is missing or only partially written.
        """
        path = self.outputs.path(name)
        folders = (
            files.glob_paths(self.spark, f"{path}/run_id=*")
            if name == CATCHMENTS
            else [path]
        )
        completed = [
            folder
            for folder in folders
            if files.read_record(self.spark, f"{folder}/{_COMPLETION_MARKER}")
        ]
        if not completed:
            raise FileNotFoundError(f"{path} has not been completely written")
        if name == POINT_EXPORT:
            return read_points(self.spark, path)
        stored = self.spark.read.option("basePath", path).parquet(*completed)
        return unpack_tiles(stored) if name == SURFACE else stored

    def unoutlined_hubs(self) -> DataFrame:
        """Return ``hub_node, n_points, status`` for hubs whose catchment polygon this run could not build."""
        return self.outputs.read(f"{self._own_folder}/unoutlined_hubs")

    def _write_catchments(self, assignments: DataFrame) -> None:
        outlines = materialize(with_srid(outline_hubs(assignments), self._srid))
        polygons = outlines.where("geom IS NOT NULL").select(
            "hub_node", "n_points", "alpha", "geom", "srid"
        )
        self.outputs.replace(
            self._folder(CATCHMENTS), with_area_and_perimeter(polygons)
        )
        report_table = f"{self._own_folder}/unoutlined_hubs"
        _, n_skipped = materialize_and_count(
            unoutlined_hubs(self.routes, outlines),
            lambda hubs: self.outputs.replace(report_table, hubs),
        )
        if n_skipped:
            log.warning(
                "hubs without an outline: %d, listed in %s",
                n_skipped,
                self.outputs.path(report_table),
            )

    def _write_surface(self, farm_costs: DataFrame) -> None:
        samples = build_cost_samples(farm_costs)
        grid = Grid(samples.extent, *self._raster_size)
        cells = interpolate(samples, grid, self._weighting).select("i", "j", "value")
        origin = (grid.extent.xmin, grid.extent.ymin)
        cell_size = (grid.width / grid.nx, grid.height / grid.ny)
        self.outputs.replace(
            SURFACE,
            pack_tiles(cells, *cell_size, origin, self._srid, self._weighting.nodata),
        )

    @cached_property
    def _inputs(self) -> str:
        return self._inputs_version or fingerprint_tables(
            self._chain.edges, self._chain.farms, self._chain.facilities
        )

    @property
    def _own_folder(self) -> str:
        return f"runs/{self.run_id}"

    def _folder(self, name: str) -> str:
        return f"{name}/run_id={self.run_id}" if name == CATCHMENTS else name

    def _sign(self, folder: str) -> None:
        marker = {
            "run_id": self.run_id,
            "settings": self._settings,
            "inputs": self._inputs,
        }
        files.write_record(
            self.spark, f"{self.outputs.path(folder)}/{_COMPLETION_MARKER}", marker
        )

    def _is_done(self, folder: str) -> bool:
        marker = files.read_record(
            self.spark, f"{self.outputs.path(folder)}/{_COMPLETION_MARKER}"
        )
        if not marker or marker["run_id"] != self.run_id:
            return False
        if marker["settings"] != self._settings:
            raise ValueError(
                f"run {self.run_id} was started with other settings: {marker['settings']}"
            )
        if marker.get("inputs") != self._inputs:
            raise ValueError(
                f"run {self.run_id} was started on other input tables; use a new run id"
            )
        return True


def validate_output_names(names: Sequence[str]) -> None:
    """Raise ``ValueError`` if any of ``names`` is not in ``OUTPUTS``."""
    if unknown := set(names) - set(OUTPUTS):
        raise ValueError(
            f"unknown outputs {sorted(unknown)}; the outputs are {list(OUTPUTS)}"
        )
