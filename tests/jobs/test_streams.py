"""Recovery tests: each stream starts empty, gets three files of randomly ordered rows, fails mid-batch and resumes."""

import hashlib
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from demarc.sinks.journal import Journal
from demarc.sinks.store import Store
from demarc.sources.tables import SCHEMAS, table_path
from demarc.streaming import downloads, geography, registers, sql
from tests.support import plain_readers
from tests.support.compare import assert_same_rows
from tests.support.stored import assert_stored_shapes
from tests.support.world import group_by_key


@pytest.fixture
def interrupted(spark, data_dir, tmp_path, monkeypatch):
    def run_with_restart(job, table):
        input_dir = tmp_path / "in"
        output_dir = tmp_path / "out"
        (input_dir / f"{table}.parquet").mkdir(parents=True)
        for static_table in SCHEMAS.keys() - {table}:
            (input_dir / f"{static_table}.parquet").symlink_to(
                table_path(data_dir, static_table)
            )
        rows = pq.read_table(table_path(data_dir, table))
        row_order = Random(1).sample(range(len(rows)), len(rows))

        def write_input_file(part):
            pq.write_table(
                rows.take(row_order[part::3]),
                input_dir / f"{table}.parquet" / f"{part}.parquet",
            )

        original_add = Journal.add

        def add_then_fail(journal, rows, batch_id):
            added = original_add(journal, rows, batch_id)
            if batch_id == 1:
                raise OSError("made-up outage")
            return added

        initial_df = job(spark, input_dir, output_dir)
        assert initial_df.isEmpty()
        write_input_file(0)
        write_input_file(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up outage"
        ):
            patch.setattr(Journal, "add", add_then_fail)
            job(spark, input_dir, output_dir, files_per_batch=1)
        write_input_file(2)
        result_df = job(spark, input_dir, output_dir)
        assert result_df.dtypes == initial_df.dtypes
        assert not list(
            output_dir.glob("_progress/*/state/**/*.delta")
        ), "State is kept on the heap."
        return result_df

    return run_with_restart


@pytest.mark.parametrize(
    "job, table, statement",
    [
        (
            downloads.stream_latest_workbook_link,
            "landing_pages",
            sql.LATEST_WORKBOOK_LINKS,
        ),
        (
            registers.stream_municipality_register,
            "municipality_changes",
            sql.CURRENT_MUNICIPALITIES,
        ),
        (
            registers.stream_shared_postal_codes,
            "locality_rows",
            sql.SPANNING_POSTAL_CODES,
        ),
        (geography.stream_address_counts, "address_points", sql.DAILY_ADDRESS_COUNTS),
    ],
    ids=["links", "municipalities", "postal codes", "addresses"],
)
def test_stream_result_matches_reference_sql(interrupted, world, job, table, statement):
    assert_same_rows(interrupted(job, table), world.sql(statement))


@pytest.mark.needs_downloads
def test_register_ingest_deduplicates_files_by_content(
    interrupted, spark, world, tmp_path
):
    files_by_content = group_by_key(
        ((file.register_kind, file.content), file)
        for file in world.table("register_files")
    )
    expected, localities = [], []
    for (kind, content), files in files_by_content.items():
        status, rows = plain_readers.parse_register(files[0])
        if status == "ok":
            digest = hashlib.sha256(content).hexdigest()
            expected.append(
                (
                    kind,
                    digest,
                    len(files),
                    min(f.fetched_at for f in files),
                    len(rows) - rows.count(None),
                )
            )
            localities += [
                (digest, record_no, *row)
                for record_no, row in enumerate(rows, 1)
                if row and kind == "localities"
            ]
    assert_same_rows(
        interrupted(downloads.stream_register_ingest, "register_files"), expected
    )
    assert_same_rows(
        Journal(Store(spark, tmp_path / "out"), "ingested_localities").read(),
        localities,
    )


@pytest.mark.needs_downloads
def test_archives_are_enriched_exactly_once(interrupted, world, jts):
    expected = []
    for key, rows in group_by_key(
        ((row[0], row[3]), row) for row in plain_readers.enriched(world)
    ).items():
        areas = {row[1]: jts.shape(row[-1]).area for row in rows}
        expected.append((*key, len(rows), len(areas), sum(areas.values())))
    assert_same_rows(
        interrupted(downloads.stream_archive_enrichment, "boundary_archives"), expected
    )


def test_streamed_state_boundaries_match_batch_result(
    interrupted, spark, world, jts, tmp_path
):
    features_by_state = group_by_key(
        {(row.state, row.feature_id) for row in world.enriched}
    )
    expected = [
        (state, len(features_by_state[state]), *shape.measures)
        for state, shape in world.states.items()
    ]
    assert_same_rows(
        interrupted(geography.stream_state_boundaries, "boundary_features"), expected
    )
    shapes = {(state,): shape for state, shape in world.states.items()}
    assert_stored_shapes(
        Store(spark, tmp_path / "out"), "state_regions", ["state"], shapes, jts
    )
