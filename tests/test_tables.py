from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from tallyhouse.runtime.folders import OwnedFolder
from tallyhouse.runtime.scratch import scratch_folder, get_shared_folder, staged
from tallyhouse.sources import tables, views
from tests.support import (
    assert_same_rows,
    make_df,
    stopping_at_overwrite,
    without_catalog,
)

SCHEMA = "id bigint, note string, part int"
ROWS = [(1, "a", 0), (2, None, 0), (11, "c", 1), (21, "d", 2)]


@pytest.fixture(params=["managed", "partitioned", "external"])
def table(request, spark, database, tmp_path):
    """Create a managed, partitioned or external table without using this library, and return its name."""
    options = {
        "partitioned": {"partitionBy": "part"},
        "external": {"path": f"{tmp_path}/lake/notes"},
    }
    make_df(spark, SCHEMA, ROWS).write.saveAsTable(
        f"{database}.notes", **options.get(request.param, {})
    )
    return f"{database}.notes"


def reopen_table(spark, tmp_path):
    return f"{tables.open_database(spark, without_catalog(tmp_path / 'lake'))}.notes"


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after other tasks have written their output."""
    note_col = F.when(col("id") == 99, raise_error("disk on fire")).otherwise("x")
    return spark.range(100, numPartitions=20).select(
        "id", note_col.alias("note"), lit(0).alias("part")
    )


@pytest.mark.parametrize("write", [tables.append_table, tables.reload_table])
def test_failed_write_raises_and_leaves_table_unchanged(
    spark, tmp_path, database, table, write
):
    with pytest.raises(Exception, match="disk on fire"):
        write(make_failing_df(spark), table)
    assert_same_rows(spark.table(table), ROWS)
    assert_same_rows(spark.table(reopen_table(spark, tmp_path)), ROWS)


@pytest.mark.parametrize("when", ["before", "during", "after"])
def test_append_after_interrupted_overwrite_is_not_lost(
    spark, tmp_path, database, table, when
):
    with stopping_at_overwrite(1, when):
        tables.reload_table(spark.table(table).where("id > 2"), table)
    expected = [*ROWS[2:], (7, "appended", 0)]
    assert_same_rows(
        tables.append_table(make_df(spark, SCHEMA, expected[-1:]), table), expected
    )
    assert tables.list_tables(spark, database) == ["notes"]
    assert_same_rows(spark.table(reopen_table(spark, tmp_path)), expected)


def test_open_database_rejects_partially_written_table_without_catalog(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/notes__staged_1")
    (tmp_path / "notes" / "_temporary").mkdir(parents=True)
    with pytest.raises(RuntimeError, match="put notes__staged_1 in its place"):
        tables.open_database(spark, str(tmp_path))


def test_append_matches_columns_by_name(spark, table):
    result_df = tables.append_table(
        make_df(spark, "part int, note string, id int", [(5, "e", 51), (0, "f", 3)]),
        table,
    )
    assert_same_rows(result_df, [*ROWS, (51, "e", 5), (3, "f", 0)])
    with pytest.raises(ValueError, match="has the columns"):
        tables.append_table(spark.range(1), table)


def test_table_can_be_overwritten_from_itself_and_truncated(spark, table):
    original_df = spark.table(table)
    table_type = spark.catalog.getTable(table).tableType
    assert_same_rows(tables.reload_table(original_df.where("id > 2"), table), ROWS[2:])
    truncated_df = tables.truncate_table(spark, table)
    assert truncated_df.count() == 0 and truncated_df.schema == original_df.schema
    assert tables.reload_table(spark.range(3), table, replace_schema=True).columns == [
        "id"
    ]
    assert (
        spark.catalog.getTable(table).tableType == table_type
        and spark.table(table).count() == 3
    )


def test_added_columns_default_to_null_and_enforce_varchar_length(spark, table):
    for _ in range(2):
        tables.add_columns(spark, table, {"code": "varchar(2)"})
    assert_same_rows(tables.read_table(spark, table, ["code"]).distinct(), [(None,)])
    tables.backfill_columns(spark, table, {"code": lit("😀😀")})
    tables.reload_table(spark.table(table), table)
    for write in (tables.append_table, tables.reload_table):
        with pytest.raises(Exception, match="at most 2 characters"):
            write(spark.table(table).withColumn("code", lit("ab ")), table)
    with pytest.raises(Exception, match="at most 2 characters"):
        tables.backfill_columns(spark, table, {"code": lit("abc")})


def test_backfill_is_idempotent(spark, table):
    for _ in range(2):
        backfilled_df = tables.backfill_columns(spark, table, {"double": col("id") * 2})
        assert_same_rows(
            backfilled_df.select("id", "double"), [(row[0], row[0] * 2) for row in ROWS]
        )


def test_merge_rejects_duplicate_source_keys(spark, table):
    with pytest.raises(ValueError, match="several rows"):
        tables.merge_into(
            spark, table, make_df(spark, SCHEMA, [(1, "x", 0), (1, "y", 0)]), ["id"]
        )
    assert_same_rows(spark.table(table), ROWS)


def test_table_data_and_schema_persist_across_restart(spark, tmp_path, database, table):
    tables.merge_into(
        spark, table, make_df(spark, SCHEMA, [(1, "x", 0), (31, "y", 3)]), ["id"]
    )
    tables.append_table(
        make_df(spark, SCHEMA, [(3, "appended", 0), (41, "appended", 4)]), table
    )
    tables.merge_into(spark, table, make_df(spark, SCHEMA, [(31, "z", 3)]), ["id"])
    tables.merge_into(spark, table, make_df(spark, SCHEMA, []), ["id"])
    tables.add_columns(spark, table, {"code": "varchar(2)"})
    tables.append_table(
        make_df(spark, f"{SCHEMA}, code string", [(5, "coded", 0, "ab")]), table
    )

    reopened_table = reopen_table(spark, tmp_path)
    assert spark.table(reopened_table).dtypes == spark.table(table).dtypes
    expected = [
        (1, "x", 0),
        *ROWS[1:],
        (31, "z", 3),
        (3, "appended", 0),
        (41, "appended", 4),
        (5, "coded", 0),
    ]
    assert_same_rows(spark.table(reopened_table).drop("code"), expected)
    assert (
        tables.reload_table(
            spark.table(reopened_table).where("id = 5"), reopened_table
        ).count()
        == 1
    )


def test_empty_table_can_be_populated_after_restart(spark, tmp_path, database):
    df = make_df(spark, SCHEMA, ROWS)
    tables.create_table(spark, f"{database}.notes", df.schema, ["part"])
    assert_same_rows(
        tables.save_table(df, reopen_table(spark, tmp_path), ["part"]), ROWS
    )


def test_save_table_rejects_location_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "mine.txt").write_text("keep")
    with pytest.raises(Exception, match="LOCATION_ALREADY_EXISTS"):
        tables.save_table(
            spark.range(1), f"{tables.open_database(spark, str(tmp_path))}.notes"
        )
    assert (tmp_path / "notes" / "mine.txt").exists()


def test_merge_rewrites_only_affected_partitions(spark, database):
    name = f"{database}.notes"
    changes = [(11, "x", 1), (90, "y", None)]
    old_files = set(
        tables.save_table(
            make_df(spark, SCHEMA, [*ROWS, (91, "z", None)]), name, ["part"]
        ).inputFiles()
    )
    merged_df = tables.merge_into(
        spark, name, make_df(spark, SCHEMA, changes), ["id"], keyed_partitions=["part"]
    )
    assert {
        Path(file).parent.name for file in old_files & set(merged_df.inputFiles())
    } == {"part=0", "part=2"}
    assert_same_rows(merged_df, [*ROWS[:2], *changes, ROWS[3], (91, "z", None)])


def test_repeated_merges_across_partitions_do_not_accumulate_files(
    spark, tmp_path, table
):
    for partition_value in range(10):
        tables.merge_into(
            spark,
            table,
            make_df(spark, SCHEMA, [(21, "moved", partition_value)]),
            ["id"],
        )
    assert_same_rows(spark.table(table), [*ROWS[:3], (21, "moved", 9)])
    assert (
        len(list(tmp_path.rglob("*.parquet")))
        == len(spark.table(table).inputFiles())
        <= len(ROWS)
    )


def test_column_names_are_not_subject_to_variable_substitution(
    spark, tmp_path, database
):
    name = f"{database}.odd"
    column_names = ["${env:PATH}", "${system:user.name}"]
    tables.save_table(spark.range(1).toDF(column_names[0]), name)
    assert (
        tables.add_columns(spark, name, {column_names[1]: "int"}).columns
        == column_names
    )
    attached_db = tables.attach_database(
        spark, str(tmp_path), {"odd": f"{tmp_path}/lake/odd"}
    )
    assert spark.table(f"{attached_db}.odd").first().asDict() == {column_names[0]: 0}


def test_database_path_can_contain_spaces_and_quotes(spark, tmp_path):
    folder = tmp_path / "it's 100% mine"
    name = f"{tables.open_database(spark, str(folder))}.notes"
    tables.save_table(make_df(spark, SCHEMA, ROWS), name, ["part"])
    assert_same_rows(
        tables.merge_into(spark, name, make_df(spark, SCHEMA, ROWS[:1]), ["id"]), ROWS
    )
    assert list(tmp_path.iterdir()) == [folder]


def test_attached_tables_reflect_overwritten_files(spark, tmp_path):
    for df in (spark.range(1), spark.range(3), make_df(spark, SCHEMA, ROWS)):
        df.write.mode("overwrite").parquet(f"{tmp_path}/data")
        attached_db = tables.attach_database(
            spark, str(tmp_path), {"data": f"{tmp_path}/data"}
        )
        assert_same_rows(spark.table(f"{attached_db}.data"), df)


def test_views_can_be_published_replaced_and_dropped(spark, database):
    view = f"{database}.answer"
    assert views.publish_view(spark, view, "SELECT 1 AS a").columns == ["a"]
    assert views.publish_view(spark, view, "SELECT 2 AS b").columns == ["b"]
    assert tables.list_tables(spark, database) == []
    views.drop_view(spark, view)
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"), views.temporary_view(
        spark.range(1), "passing"
    ):
        spark.sql("SELECT absent FROM passing")
    assert not spark.catalog.tableExists(view) and not spark.catalog.tableExists(
        "passing"
    )


def test_only_owned_folders_are_deleted(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))
    with staged(spark.range(3)) as staged_df:
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_file.exists()
    assert not staged_file.exists()


def test_scratch_folder_uses_shared_storage(spark):
    assert scratch_folder(spark).startswith(get_shared_folder(spark))
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(yarn_session)
