"""Tables keep every version whole while others write."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq

from compare import data_dir

from bookwise.plans import reviews, warehouse
from bookwise.sources import schemas, storage
from bookwise.sources.tables import Sources


def test_two_loads_of_one_dimension_at_a_time(spark):
    with ThreadPoolExecutor(2) as pool:
        first, second = pool.map(lambda _: warehouse.run_load_dim_category(spark, data_dir("sf0.001")), range(2))
    assert sorted(first.collect()) == sorted(second.collect())


def test_a_result_outlives_the_next_write(spark, tmp_path):
    table = str(tmp_path / "t")
    old = spark.read.parquet(storage.write_table(spark.range(3), table))
    storage.write_table(spark.range(5), table)
    storage.write_table(spark.range(2), table, mode="append")
    assert (old.count(), storage.read_current(spark, table).count()) == (3, 7)


def test_locations_keep_every_postal_code(spark):
    src = data_dir("sf0.001")
    codes = spark.read.parquet(f"{src}/locations.parquet").select("postal_code").distinct().count()
    assert reviews.run_load_dim_location(spark, src).count() == codes


def test_loads_fill_created_tables(spark, tmp_path):
    root, src = str(tmp_path / "wh"), data_dir("sf0.001")
    schemas.create_warehouse(spark, root)
    empty = storage.read_current(spark, f"{root}/dim_category")
    loaded = warehouse.Warehouse(spark, src, root).dim_category()
    assert empty.schema == loaded.schema
    assert {"dim_category", "dim_event"} <= set(storage.open_tables(spark, root))
    assert spark.sql("SELECT count(*) FROM dim_category").first()[0] == loaded.count() > 0
    assert spark.table("dim_event").columns == ["event_sk", "bk_event", "title", "event_date", "type"]


def test_created_warehouse_counts_every_column(spark):
    src = data_dir("sf0.001")
    found = {(r.table_name, r.column_name): r for r in warehouse.run_create_warehouse(spark, src).collect()}
    services = Sources(spark, src).services
    assert len(found) == 60
    assert found["dim_service", "service_bkey"].rows == services.select("id_service").distinct().count()
    assert found["dim_service", "title"].filled < found["dim_service", "title"].rows
    fact = found["fact_reservations", "new_beneficiaries"]
    assert (fact.position, fact.data_type) == (18, "INT") and fact.rows == fact.filled > 0


def test_reports_share_the_fact_until_a_sheet_changes(spark, tmp_path):
    src = str(tmp_path / "sheets")
    shutil.copytree(data_dir("sf0.001"), src, copy_function=shutil.copyfile)  # the copy stays writable
    first = warehouse.Warehouse.for_reports(spark, src).fact()
    again = warehouse.Warehouse.for_reports(spark, src).fact()
    assert first.inputFiles() == again.inputFiles()
    assert sorted(first.collect(), key=str) == sorted(warehouse.Warehouse(spark, src).fact().collect(), key=str)
    sheet = f"{src}/reservations.parquet"
    pq.write_table(pq.read_table(sheet).slice(0, 1_000), sheet)
    changed = warehouse.Warehouse.for_reports(spark, src).fact()
    assert 0 < changed.count() < first.count()


def test_reports_read_stored_dimensions(spark):
    src = data_dir("sf0.001")
    wh, plain = warehouse.Warehouse.for_reports(spark, src), warehouse.Warehouse(spark, src)
    for found, expected in ((wh.dim_reservation(), plain.dim_reservation()), (wh.dim_event(), plain.dim_event())):
        assert not any(f"{src}/" in file for file in found.inputFiles())
        assert sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)
