"""End-to-end pipeline that builds state, municipality and postal-code regions from downloaded files.

Every stage writes a table tagged with a fingerprint of the inputs and config. With ``resume``, stages whose table
already has the current tag are skipped, so an interrupted run can continue. Without ``resume``, or if an input has
changed, all tables are overwritten.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.folders import escape_glob
from demarc.operators.dissolve import MEASURES
from demarc.operators.joins import (
    lookup_join,
    find_duplicate_key_rows,
    union_by_name,
    materialize_lookup,
)
from demarc.operators.ordering import sort_rows
from demarc.operators.overlay import union_rings_at_levels
from demarc.operators.regions import Outlines, Regions
from demarc.plans import conventions
from demarc.plans.boundaries.enrichment import distinct_code_attributes
from demarc.plans.downloads import loading
from demarc.plans.registers.postal_codes import DISTRICT, link_districts
from demarc.sinks.regions import read_regions, write_regions
from demarc.sinks.store import Store
from demarc.sources.tables import read_named_files, read_table
from demarc.workspace import BackgroundActions, checkpoint, run_concurrently

# The columns that identify a region at each level.
LEVELS = {
    "state": ["state"],
    "municipality": ["state", "municipality"],
    "postal_code": ["postal_code"],
}
_KEYS = ("state", "municipality", "postal_code")
_DOWNLOAD_TABLES = ("postal_workbooks", "register_files", "boundary_archives")


def boundary_build_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layer: str = conventions.LAYER_NAME,
    resume: bool = True,
) -> DataFrame:
    """Run the full build using the workbooks linked from the landing pages, and list the regions written.

    Features with a null state or postal code are excluded from the corresponding level.
    """
    inputs = _inputs_from_dir(spark, data_dir, *_DOWNLOAD_TABLES, "landing_pages")
    return Build(
        Store(spark, output_dir),
        inputs,
        BuildConfig(layer, sheet=None, keep_unassigned=False),
        resume,
    ).run()


def boundary_build_keeping_unassigned(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layer: str = conventions.LAYER_NAME,
    sheet: str = conventions.DIRECTORY_SHEET,
    resume: bool = False,
) -> DataFrame:
    """Run the full build using the named sheet of every workbook, and list the regions written.

    Features with a null state or postal code form their own region, so every level covers the entire area.
    """
    inputs = _inputs_from_dir(spark, data_dir, *_DOWNLOAD_TABLES)
    return Build(
        Store(spark, output_dir),
        inputs,
        BuildConfig(layer, sheet, keep_unassigned=True),
        resume,
    ).run()


def build_country(
    spark: SparkSession,
    archive: str,
    workbooks: str,
    municipalities: str,
    districts: str,
    localities: str,
    output_dir: str | None = None,
    layer: str | None = None,
    sheet: str | None = None,
    resume: bool = True,
) -> DataFrame:
    """Run the full build from a country's raw files, of any size, and write a summary of the output regions.

    Each input is a path or a glob: a zipped shapefile, the postal workbooks and the three registers. By default,
    all layers of the archive and the first sheet of each workbook are read. The summary also includes the number of
    layer records per region and the number of district table rows per postal code.
    """
    store = Store(spark, output_dir, compression="zstd")
    config = BuildConfig(layer, sheet or 0, keep_unassigned=False)
    binary_paths = {
        "boundary_archives": str(archive),
        "postal_workbooks": str(workbooks),
    }
    register_paths = {
        "municipalities": str(municipalities),
        "districts": str(districts),
        "localities": str(localities),
    }

    def read_register(kind: str) -> DataFrame:
        return read_named_files(spark, register_paths[kind], are_text=True).withColumn(
            "register_kind", F.lit(kind)
        )

    def read_input(name: str) -> DataFrame:
        return (
            read_named_files(spark, binary_paths[name])
            if name in binary_paths
            else union_by_name(*map(read_register, register_paths))
        )

    regions = Build(
        store,
        BuildInputs(read_input, [*binary_paths.values(), *register_paths.values()]),
        config,
        resume,
    ).run()
    feature_counts = (
        store.read("enriched_boundaries")
        .selectExpr(
            "file_id", "record_no", f"inline({config.regions_of_feature(LEVELS)})"
        )
        .groupBy("level", *_KEYS)
        .agg(F.count_distinct("file_id", "record_no").alias("n_features"))
    )
    district_row_counts = (
        store.read("district_postal_codes").groupBy("postal_code").count()
    )
    summary = lookup_join(
        lookup_join(regions, feature_counts, ["level", *_KEYS]),
        district_row_counts,
        "postal_code",
    ).selectExpr(
        "level",
        *_KEYS,
        "n_features",
        "if(level = 'postal_code', zeroifnull(count), null) n_district_rows",
        *MEASURES,
    )
    return store.write("region_summary", summary)


class BuildInputs(NamedTuple):
    """A function that reads an input ``table`` by name, and the globs that match all underlying files."""

    table: Callable[[str], DataFrame]
    paths: list[str]


class BuildConfig(NamedTuple):
    """Input selection and filtering options for a build.

    If ``layer`` is None, all layers are read. If ``sheet`` is None, the directory is located via the landing pages.
    """

    layer: str | None
    sheet: int | str | None
    keep_unassigned: bool

    def regions_of_feature(self, levels: Iterable[str]) -> str:
        """Return SQL for the array of a feature's region keys, omitting any ``levels`` it is excluded from."""

        def build_region_expr(level: str) -> str:
            keys = ", ".join(
                key if key in LEVELS[level] else f"string(null) AS {key}"
                for key in _KEYS
            )
            include_condition = (
                "true"
                if level == "municipality" or self.keep_unassigned
                else f"{level} IS NOT NULL"
            )
            return f"if({include_condition}, struct('{level}' AS level, {keys}), null)"

        return f"array_compact(array({', '.join(map(build_region_expr, levels))}))"


class Build:
    """A single pipeline run. Branches run concurrently and do not block on table writes."""

    def __init__(
        self, store: Store, inputs: BuildInputs, config: BuildConfig, resume: bool
    ):
        self.spark = store.spark
        self.store = store
        self.inputs = inputs
        self.recipe = config
        self.resume = resume
        self.tag = self._fingerprint()
        self._background = BackgroundActions(store.spark)

    def run(self) -> DataFrame:
        with self._background:
            self._background.start(self._district_tables)
            regions_by_level = self._regions()
        labelled = (
            regions.measures.withColumn("level", F.lit(level))
            for level, regions in regions_by_level.items()
        )
        return union_by_name(*labelled).select("level", *_KEYS, *MEASURES)

    def _district_tables(self) -> None:
        districts, localities = run_concurrently(
            self.spark,
            partial(self._register, "districts", DISTRICT),
            partial(self._register, "localities"),
        )
        links = self._stage(
            "district_postal_codes",
            lambda: link_districts(localities, districts),
            DISTRICT,
            "postal_code",
        )
        self._stage(
            "shared_postal_codes",
            lambda: find_duplicate_key_rows(links, ["postal_code"]),
            "postal_code",
        )

    def _regions(self) -> dict[str, Regions]:
        features, *lookups = run_concurrently(
            self.spark,
            self._features,
            partial(self._register, "municipalities", "municipality_code"),
            self._directory,
        )
        enrich = partial(loading.enrich_loaded, features, *lookups)
        self._background.start(
            partial(
                self._stage, "enriched_boundaries", enrich, "country", "postal_code"
            )
        )
        regions_by_level = {
            level: self.resume
            and read_regions(self.store, f"{level}_regions", self.tag)
            for level in LEVELS
        }
        if pending_levels := [
            level for level, regions in regions_by_level.items() if not regions
        ]:
            # Don't dissolve from the enriched table: duplicate register rows fan out its geometries.
            keyed_features = lookup_join(
                features,
                materialize_lookup(distinct_code_attributes(features, *lookups)),
                "municipality_code",
            )
            regions_by_level.update(
                zip(pending_levels, self._merge(keyed_features, pending_levels))
            )
        return regions_by_level

    def _merge(self, features: DataFrame, levels: list[str]) -> list[Regions]:
        """Dissolve all ``levels`` in one polygon shuffle. A region's ``crs`` is null unless all its features share it."""
        members = features.selectExpr(
            f"{self.recipe.regions_of_feature(levels)} AS regions", "geometry", "crs"
        )
        common_crs = F.expr(
            "if(count(crs) = count(*) AND min(crs) = max(crs), min(crs), null) AS crs"
        )
        outlines, region_keys = run_concurrently(
            self.spark,
            lambda: Outlines(union_rings_at_levels(members)),
            lambda: checkpoint(
                members.selectExpr("inline(regions)", "crs")
                .groupBy("level", *_KEYS)
                .agg(common_crs)
            ),
        )

        def write_level(level: str) -> Regions:
            by = LEVELS[level]
            level_filter = f"level = '{level}'"
            regions = outlines.regions(
                by,
                region_keys.where(level_filter).select(*by, "crs"),
                where=level_filter,
            )
            return write_regions(self.store, f"{level}_regions", regions, tag=self.tag)

        return run_concurrently(
            self.spark, *(partial(write_level, level) for level in levels)
        )

    def _features(self) -> DataFrame:
        layer = self.recipe.layer
        return self._load(
            "boundary_layer",
            lambda: loading.load_features(self._input("boundary_archives"), layer),
        )

    def _register(self, kind: str, *sort_cols: str) -> DataFrame:
        return self._load(
            kind,
            lambda: loading.load_register(self._input("register_files"), kind),
            *sort_cols,
        )

    def _directory(self) -> DataFrame:
        def load() -> loading.LoadResult:
            if self.recipe.sheet is None:
                return loading.load_linked_directory(
                    self._input("landing_pages"), self._input("postal_workbooks")
                )
            return loading.load_directory(
                self._input("postal_workbooks"), self.recipe.sheet
            )

        return self._load("postal_directory", load, "country", "postal_code")

    def _load(
        self, table: str, load: Callable[[], loading.LoadResult], *sort_cols: str
    ) -> DataFrame:
        """Run an ingestion stage. Diagnostics are written first, so a completed stage always has them."""
        if self._is_finished(table):
            return self.store.read(table)
        df, diagnostics = load()

        def write_outputs() -> None:
            self.store.write_all(**diagnostics)
            self._stage(table, lambda: df, *sort_cols)

        self._background.start(write_outputs)
        return df

    def _is_finished(self, table: str) -> bool:
        return self.resume and self.store.has(table, self.tag)

    def _stage(
        self, table: str, rows: Callable[[], DataFrame], *sort_cols: str
    ) -> DataFrame:
        if self._is_finished(table):
            return self.store.read(table)
        return self.store.write(
            table, sort_rows(rows(), *sort_cols) if sort_cols else rows(), tag=self.tag
        )

    def _input(self, table: str) -> DataFrame:
        return self.inputs.table(table)

    def _fingerprint(self) -> str:
        """Hash the config and the input files' paths, sizes and modification times. File contents are not read."""
        files = self.spark.read.load(
            self.inputs.paths, "binaryFile", recursiveFileLookup=True
        )
        input_hash = files.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
        return hashlib.sha256(repr((input_hash, self.recipe)).encode()).hexdigest()[:16]


def _inputs_from_dir(spark: SparkSession, data_dir: str, *tables: str) -> BuildInputs:
    paths = [
        f"{escape_glob(str(data_dir))}/{{{table}.parquet,{table}}}" for table in tables
    ]
    return BuildInputs(partial(read_table, spark, data_dir), paths)
