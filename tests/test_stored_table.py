from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit

from tests.support import collect_sorted_rows
from tillhouse.errors import RowCountMismatch
from tillhouse.incremental.compaction import compact
from tillhouse.incremental.upserts import append_versions
from tillhouse.operators.sieve import sift
from tillhouse.runtime import overridden
from tillhouse.sources.files import overwrite_parquet
from tillhouse.sources.folder import Folder
from tillhouse.sources.table import VersionedTable

ROWS = [(1, None), (2, 1), (3, 1), (4, -2)]


def create_df(spark, rows):
    return spark.createDataFrame(rows, "id long, part int")


def reopen_table(table):
    return VersionedTable(table.spark, table.path)


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "a table"), "part")
    assert not table.exists
    table.overwrite(create_df(spark, ROWS), {"mark": 1})
    return table


def test_rows_and_progress_are_committed_atomically(spark, table):
    staged_write = table.draft(create_df(spark, [(5, 1)]))
    assert (
        collect_sorted_rows(reopen_table(table).read()),
        reopen_table(table).progress,
    ) == (ROWS, {"mark": 1})
    table.append(staged_write, {"mark": 2})
    assert (
        collect_sorted_rows(reopen_table(table).read()),
        reopen_table(table).progress,
    ) == ([*ROWS, (5, 1)], {"mark": 2})


def test_replace_partitions_preserves_other_partitions_and_earlier_snapshots(
    spark, table
):
    snapshot_df = table.read()
    untouched_files = table.read_partitions({-2}).inputFiles()
    table.replace_partitions(create_df(spark, [(9, 1)]), {1, None})
    assert collect_sorted_rows(table.read()) == [(4, -2), (9, 1)]
    assert table.read_partitions({-2}).inputFiles() == untouched_files
    assert collect_sorted_rows(snapshot_df) == ROWS
    assert len(table.unused_folders()) == 2


def test_empty_overwrite_preserves_schema(spark, table):
    table.overwrite(create_df(spark, []))
    assert reopen_table(table).exists
    assert (reopen_table(table).read().columns, reopen_table(table).read().count()) == (
        ["id", "part"],
        0,
    )


def test_merge_moves_rows_between_partitions_and_evolves_schema(spark, table):
    keys_df = spark.createDataFrame([(1,), (4,), (77,)], "id long")
    table.merge(
        keys_df, spark.createDataFrame([(1, "moved")], "id long, note string"), lit(5)
    )
    assert collect_sorted_rows(table.read(), "id", "part", "note") == [
        (1, 5, "moved"),
        (2, 1, None),
        (3, 1, None),
    ]


@pytest.mark.parametrize("slots", [1, 16, 4096])
def test_merge_is_exact_regardless_of_prefilter_saturation_and_key_type(
    spark, table, monkeypatch, slots
):
    monkeypatch.setattr("tillhouse.sources.table.sift", partial(sift, slots=slots))
    table.overwrite(create_df(spark, [(key, 1) for key in (None, *range(400))] * 2))
    keys_df = spark.createDataFrame(
        [(key,) for key in (None, 0, *range(0, 400, 2))], "id int"
    )
    table.merge(keys_df, spark.range(1), lit(2))
    unmatched_rows = [(key, 1) for key in range(1, 400, 2)]
    assert collect_sorted_rows(table.read()) == [
        (None, 1),
        (None, 1),
        (0, 2),
        *sorted(unmatched_rows * 2),
    ]


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, table, tmp_path):
    def write_and_get_codecs():
        table.overwrite(create_df(spark, ROWS))
        unversioned_df = overwrite_parquet(
            create_df(spark, ROWS), str(tmp_path / "plain")
        )
        return {
            file.split(".")[-2]
            for df in (table.read(), unversioned_df)
            for file in df.inputFiles()
        }

    assert write_and_get_codecs() == {"zstd"}
    with overridden(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert write_and_get_codecs() == {"snappy"}


def test_concurrent_writer_fails_on_commit_conflict(spark, table):
    concurrent_writer = reopen_table(table)
    table.overwrite(create_df(spark, [(7, 7)]))
    with pytest.raises(FileExistsError):
        concurrent_writer.overwrite(create_df(spark, [(8, 8)]))
    assert collect_sorted_rows(reopen_table(table).read()) == [(7, 7)]


def test_rejects_changes_that_would_corrupt_table(spark, table, tmp_path):
    with pytest.raises(ValueError, match="partitioned by part"):
        VersionedTable(spark, table.path, "id")
    with pytest.raises(ValueError, match="types"):
        table.append(
            table.draft(spark.createDataFrame([("x", 1)], "id string, part int"))
        )
    create_df(spark, ROWS).write.parquet(str(tmp_path / "plain"))
    unversioned_table = VersionedTable(spark, str(tmp_path / "plain"), "part")
    with pytest.raises(ValueError, match="plain"):
        unversioned_table.append(unversioned_table.draft(create_df(spark, ROWS)))


def test_compaction_bounds_file_count_and_size_even_for_identical_rows(spark, table):
    table.append(
        table.draft(
            create_df(spark, [(0, 1)] * 248 + [(0, None)] * 119), rows_per_file=20
        )
    )
    original_rows = collect_sorted_rows(table.read())
    compact(table, rows_per_file=100)
    assert collect_sorted_rows(reopen_table(table).read()) == original_rows
    file_counts = dict(collect_sorted_rows(table.file_counts()))
    assert (
        3 <= file_counts[1] <= 6
        and 2 <= file_counts[None] <= 4
        and file_counts[-2] == 1
    )
    assert (
        table.read().groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
        <= 100
    )
    assert table.progress == {"mark": 1}


def test_compaction_uses_one_task_per_output_file(spark, tmp_path):
    spark.range(2000).write.parquet(str(tmp_path / "plain"))
    table = VersionedTable(spark, str(tmp_path / "plain"), "part")
    compact(table, (col("id") % 20).cast("int"))
    assert (
        len({file.rpartition("/part-")[2][:5] for file in table.read().inputFiles()})
        == 20
    )


def test_latest_commit_is_found_without_directory_listing(spark, table, monkeypatch):
    empty_write = table.draft(create_df(spark, []))
    monkeypatch.delattr(Folder, "names")
    for version in range(2, 20):
        table.append(empty_write, {"mark": version})
        assert reopen_table(table).progress == {"mark": version}


def test_append_versions_compacts_partition_at_append_limit(spark, table):
    original_files = set(table.read().inputFiles())
    for expected_file_count in (2, 3, 1):
        append_versions(
            table,
            create_df(spark, [(2, 1)]),
            lambda df: df.distinct(),
            {},
            most_appends=3,
        )
        assert dict(collect_sorted_rows(table.file_counts())) == {
            None: 1,
            -2: 1,
            1: expected_file_count,
        }
        assert collect_sorted_rows(table.read().distinct()) == ROWS
        assert len(original_files - set(table.read().inputFiles())) == (
            expected_file_count == 1
        )


def test_compaction_skips_already_compact_partitions(spark, table):
    table.append(table.draft(create_df(spark, [(5, 1)])))
    untouched_files = set(table.read_partitions({None, -2}).inputFiles())
    compact(table)
    compacted_files = set(table.read().inputFiles())
    assert untouched_files < compacted_files and len(compacted_files) == 3
    compact(table)
    assert set(reopen_table(table).read().inputFiles()) == compacted_files


def test_compaction_partitions_unversioned_parquet_directory(spark, tmp_path):
    spark.range(0, 30, numPartitions=10).write.parquet(str(tmp_path / "plain"))
    table = VersionedTable(spark, str(tmp_path / "plain"), "part")
    compact(table, (col("id") % 2).cast("int"))
    assert collect_sorted_rows(reopen_table(table).read()) == [
        (row_id, row_id % 2) for row_id in range(30)
    ]
    assert collect_sorted_rows(table.file_counts()) == [(0, 1), (1, 1)]


def test_compaction_is_not_committed_on_row_count_mismatch(spark, table, monkeypatch):
    table.append(table.draft(create_df(spark, [(0, 1)] * 9), rows_per_file=1))
    original_rows = collect_sorted_rows(table.read())
    original_draft = table.draft
    monkeypatch.setattr(
        table,
        "draft",
        lambda df, rows_per_file: original_draft(df.filter("id <> 2"), rows_per_file),
    )
    with pytest.raises(RowCountMismatch):
        compact(table)
    assert collect_sorted_rows(reopen_table(table).read()) == original_rows
