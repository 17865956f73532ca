from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyhouse.filesystem import FileSystem
from tallyhouse.operators.quality import DataQualityError
from tallyhouse.operators.rows import upsert
from tallyhouse.plans.warehouse.upkeep import list_retired
from tallyhouse.sources import publishing
from tallyhouse.sources.bucketed import create_external_table
from tallyhouse.sources.tables import LoadOrderError, TableSpec, Warehouse
from tests.support import assert_same_rows, data_files, get_physical_plan

PETS = TableSpec(
    name="pets",
    columns={"home": "string", "id": "bigint", "kind": "string"},
    key=("id",),
    partition_by=("home",),
    enums={"kind": ("cat", "dog")},
)
STORED_ROWS = [
    ("north", 1, "cat"),
    ("south", 2, "dog"),
    (None, 3, None),
    ("a/b=c %41 [é]*", 4, "cat"),
]


@pytest.fixture
def pets(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "home string, id int, kind string"
    ).coalesce(2)


@pytest.fixture
def reopen(spark, warehouse):
    return lambda: Warehouse(spark, warehouse).table(PETS)


@pytest.fixture
def table(reopen, pets):
    pets_table = reopen()
    pets_table.overwrite(pets(*STORED_ROWS).select("kind", "id", "home"))
    return pets_table


@pytest.fixture
def plain_read(spark, warehouse):
    return lambda: spark.read.parquet(f"{warehouse}/pets").select(*PETS.columns)


def test_new_table_is_empty_with_declared_schema(reopen):
    assert not reopen().partitions
    assert (
        reopen().read().dtypes == list(PETS.columns.items())
        and reopen().read().isEmpty()
    )
    with pytest.raises(LoadOrderError, match="home=north"):
        reopen().partition("north")


def test_partitions_can_be_read_individually(table, reopen):
    for row in STORED_ROWS:
        partition_df = reopen().partition(row[0])
        assert len(partition_df.inputFiles()) == 1
        assert_same_rows(partition_df, [row])


@pytest.mark.parametrize(
    ("rows", "problem"),
    [
        ([("north", 5, "cat"), ("south", 5, "cat")], "repeated_key"),
        ([("north", None, "cat")], "null_key"),
        ([("north", 5, "Cat")], "unknown_kind"),
    ],
)
def test_rejected_load_leaves_no_orphan_files(
    table, pets, warehouse, plain_read, rows, problem
):
    files_before = data_files(warehouse)
    with pytest.raises(DataQualityError, match=problem):
        table.overwrite(pets(*rows))
    assert data_files(warehouse) == files_before
    assert_same_rows(plain_read(), STORED_ROWS)


def test_interrupted_or_unpublished_load_leaves_table_unchanged(
    table, reopen, pets, plain_read
):
    bad_df = table.read().withColumn(
        "kind", F.expr("if(id = 2, raise_error('power cut'), kind)")
    )
    with pytest.raises(Exception, match="power cut"):
        table.replace_partitions(bad_df)
    table.stage(pets(("east", 9, "cat")))

    assert_same_rows(reopen().read(), STORED_ROWS)
    assert_same_rows(plain_read(), STORED_ROWS)


@pytest.mark.parametrize("fatal_move", [2, 3, 4, 5, 6])
def test_restart_completes_interrupted_commit(
    spark, warehouse, table, reopen, pets, plain_read, monkeypatch, fatal_move
):
    original_move, move_calls = FileSystem.move, []

    def crash_or_move(fs, *paths):
        move_calls.append(paths)
        if len(move_calls) == fatal_move:
            raise RuntimeError("power cut")
        original_move(fs, *paths)

    monkeypatch.setattr(FileSystem, "move", crash_or_move)
    with pytest.raises(RuntimeError, match="power cut"):
        table.replace_partitions(pets(("north", 7, "dog")), [["south"]], {"day": 1})
    files_after_crash = data_files(warehouse)
    reader = Warehouse(spark, warehouse).stored(PETS)
    assert_same_rows(reader.read(), [("north", 7, "dog"), *STORED_ROWS[2:]])
    assert reader.partition("south").isEmpty() and len(reader.partitions) == 4
    assert reader.progress["day"] == 1 and data_files(warehouse) == files_after_crash

    assert reopen().progress == {"day": 1, "columns": PETS.columns}
    assert_same_rows(plain_read(), [("north", 7, "dog"), *STORED_ROWS[2:]])


def test_partitions_are_updated_independently(table, reopen, pets, plain_read):
    untouched_files = table.partition(STORED_ROWS[3][0]).inputFiles()

    table.replace_partitions(
        table.partition("north").withColumn("kind", F.lit("dog")), [[None]]
    )
    table.append(pets(("north", 7, "cat")))
    table.drop_partition("south")

    assert_same_rows(
        plain_read(), [("north", 1, "dog"), ("north", 7, "cat"), STORED_ROWS[3]]
    )
    assert reopen().has_partition(None) and not reopen().has_partition("south")
    assert table.partition(STORED_ROWS[3][0]).inputFiles() == untouched_files


def test_merge_rewrites_only_files_with_matching_keys(
    table, pets, warehouse, plain_read
):
    files_before = data_files(warehouse)
    upsert_by_id = partial(upsert, keys=["id"])
    table.merge(pets(("north", 7, "cat")), upsert_by_id)
    table.merge(pets(("north", 7, "dog")), upsert_by_id)
    assert files_before.items() < data_files(warehouse).items()
    assert len(data_files(warehouse)) == len(files_before) + 1

    updated_rows = [(home, pet_id, "dog") for home, pet_id, _ in STORED_ROWS[2:]]
    table.merge(pets(*updated_rows), upsert_by_id)
    table.compact()
    assert len(data_files(warehouse)) == len(files_before)
    assert_same_rows(
        plain_read(), [*STORED_ROWS[:2], *updated_rows, ("north", 7, "dog")]
    )


def test_only_files_from_current_run_are_deleted(
    table, pets, warehouse, plain_read, monkeypatch
):
    table.overwrite(pets(*STORED_ROWS))
    previous_run_files = {file.name for file in data_files(warehouse)}
    assert len(data_files(warehouse)) == len(STORED_ROWS)

    monkeypatch.setattr(publishing, "_own_files", set())
    table.overwrite(pets(*STORED_ROWS))
    assert_same_rows(plain_read(), STORED_ROWS)
    table.drop()
    assert not table.exists and data_files(warehouse) == data_files(
        f"{warehouse}/_retired"
    )
    assert {file.name for file in data_files(warehouse)} == previous_run_files
    size = sum(size for size, _ in data_files(warehouse).values())
    assert_same_rows(
        list_retired(table.spark, warehouse), [("pets", len(STORED_ROWS), size)]
    )


def test_progress_is_committed_atomically_with_rows(table, reopen, pets):
    table.append(pets(("east", 8, "cat")), progress={"day": 1})
    with pytest.raises(DataQualityError):
        table.append(pets(("east", None, "cat")), progress={"day": 2})
    assert reopen().progress == {"day": 1, "columns": PETS.columns}

    table.drop()
    assert reopen().progress == {} and reopen().read().isEmpty()


def test_subsequent_loads_and_reads_use_initial_bucket_count(spark, warehouse, pets):
    tables = Warehouse(spark, warehouse)
    spec = replace(PETS, bucket_by="id")
    tables.table(replace(spec, buckets=2)).overwrite(pets(*STORED_ROWS))
    tables.table(spec).replace_partitions(
        pets(*[("east", 10 + n, "cat") for n in range(30)])
    )

    east_df = tables.stored(spec).partition("east")
    counts_df = east_df.groupBy("id").count()
    assert len(east_df.inputFiles()) == 2 and east_df.dtypes == list(
        PETS.columns.items()
    )
    assert "Exchange" not in get_physical_plan(counts_df) and counts_df.count() == 30


def test_register_does_not_replace_managed_table(spark, table):
    spark.range(1).write.saveAsTable("managed_pets")
    with pytest.raises(ValueError, match="catalog owns"):
        table.register("managed_pets")
    assert spark.table("managed_pets").count() == 1


@pytest.mark.parametrize("load", ["overwrite", "merge"])
def test_reader_sees_consistent_snapshot_during_commit(
    spark, warehouse, table, pets, monkeypatch, load
):
    updated_rows = [(home, pet_id, "dog") for home, pet_id, _ in STORED_ROWS]
    original_move, snapshots = FileSystem.move, []

    def read_and_move(fs, *paths):
        snapshots.append(Warehouse(spark, warehouse).stored(PETS).read().collect())
        original_move(fs, *paths)

    monkeypatch.setattr(FileSystem, "move", read_and_move)
    if load == "merge":
        table.merge(pets(*updated_rows), partial(upsert, keys=["id"]))
    else:
        table.overwrite(pets(*updated_rows))
    assert len(snapshots) > 3
    for index, rows in enumerate(snapshots):
        assert_same_rows(rows, updated_rows if index else STORED_ROWS)


def test_registered_tables_reflect_subsequent_loads(spark, warehouse, table, pets):
    reader_session = spark.newSession()
    Warehouse(reader_session, warehouse).stored(PETS).register("our_pets")
    # Simulate a table registered by another application, discoverable only through the catalog.
    create_external_table(
        spark, "pets", table.folder.path, PETS.columns, PETS.partition_by
    )

    loads = [
        lambda: table.append(pets(("east", 8, "cat"))),
        lambda: table.merge(
            pets(STORED_ROWS[3], (None, 3, "dog")), partial(upsert, keys=["id"])
        ),
        lambda: table.drop_partition("south"),
        lambda: table.overwrite(pets(("west", 9, "cat"))),
    ]
    for load in loads:
        load()
        for catalog_df in (reader_session.table("our_pets"), spark.table("pets")):
            assert_same_rows(catalog_df.select(*PETS.columns), table.read())
    table.drop()
    assert not any(map(spark.catalog.tableExists, ["our_pets", "pets"]))


def test_merge_rejects_schema_missing_existing_column(spark, warehouse, table, pets):
    narrow_spec = replace(PETS, columns={"home": "string", "id": "bigint"}, enums={})
    narrow_table = Warehouse(spark, warehouse).table(narrow_spec)
    with pytest.raises(LoadOrderError, match="lacks its kind"):
        narrow_table.merge(pets(STORED_ROWS[0]), partial(upsert, keys=["id"]))
    assert_same_rows(table.read(), STORED_ROWS)
