import contextlib
import io
import re

from pyspark.sql import functions as F

from bookwise.plans import dimensions as dims


def test_upsert_presence_marker_and_new_keys(spark, tmp_path):
    spec = dims.DimSpec("dim_t", "bk", "sk", ("sk", "bk", "attr"))
    target = str(tmp_path / "wh")
    first = spark.createDataFrame([("A", "old", 1)], "bk string, attr string, _first_seq long")
    dims.store_dimension(spark, first, spec, target)
    second = spark.createDataFrame([("B", "b", 5), ("A", None, 6)], "bk string, attr string, _first_seq long")
    out = dims.store_dimension(spark, second, spec, target)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "A", None), (2, "B", "b")]
    again = dims.store_dimension(spark, second, spec, target)
    assert sorted(tuple(r) for r in again.collect()) == [(1, "A", None), (2, "B", "b")]


def test_frozen_attribute_kept_from_first_load(spark, tmp_path):
    target = str(tmp_path / "wh")
    rows1 = spark.createDataFrame([(1, None, "d1", 1)], "id_service long, title string, description string, load_seq long")
    rows2 = spark.createDataFrame([(1, "late", "d2", 2)], "id_service long, title string, description string, load_seq long")
    dims.store_dimension(spark, dims.service_rows(rows1), dims.SERVICE, target)
    out = dims.store_dimension(spark, dims.service_rows(rows2), dims.SERVICE, target).first()
    assert (out.service_key, out.title, out.description) == (1, None, "d2")


def test_reservation_first_row_null_status_drops_id(spark):
    df = spark.createDataFrame([(1, None, 1), (1, "confirmed", 2), (2, "pending", 3)],
                               "id_reservation long, status string, load_seq long")
    out = dims.number_dimension(dims.reservation_rows(df), dims.RESERVATION).collect()
    assert [(r.reservation_sk, r.bk_reservation, r.status) for r in out] == [(1, 2, "pending")]


def test_category_keeps_last_subcategory(spark):
    cats = spark.createDataFrame([(1, "Catering", 1), (1, "catering", 2), (2, None, 3), (3, "Music", 4)],
                                 "id_category long, category_name string, load_seq long")
    subs = spark.createDataFrame([(10, "Buffet", 1, 1), (11, "Food truck", 1, 2), (12, "X", 99, 3),
                                  (13, None, 3, 4), (10, "Buffet", 1, 5)],
                                 "id_subcategory long, name string, id_category long, load_seq long")
    out = dims.number_dimension(dims.category_rows(cats, subs), dims.CATEGORY).orderBy("category_id").collect()
    assert [tuple(r) for r in out] == [(1, 1, "Catering", "Food truck"), (2, 3, "Music", None)]


def test_dim_date_calendar(spark):
    d = dims.dim_date(spark, "2022-01-01", 1826)
    assert d.count() == 1826
    first = d.orderBy("date_id").first()
    assert (first.date_id, first.month, first.quarter, first.semester, first.day) == (
        20220101, "2022-01", 1, 1, "Saturday")
    assert d.agg(F.max("date_id")).first()[0] == 20261231


def test_a_load_writes_only_what_it_changes(spark, tmp_path):
    spec = dims.DimSpec("dim_t", "bk", "sk", ("sk", "bk", "attr"))
    target = str(tmp_path)

    def load(rows):
        return dims.store_dimension(spark, spark.createDataFrame(rows, "bk string, attr string, _first_seq long"), spec, target)

    def written():
        return {v.name: spark.read.parquet(str(v)).count() for v in (tmp_path / "dim_t").iterdir()}

    want = {f"k{i}": (i + 1, "old") for i in range(1_000)}
    first = load([(k, attr, sk) for k, (sk, attr) in want.items()])
    load([("k5", "new", 1), ("k6", "old", 2), ("n1", "added", 3)])
    last = load([("k5", "newer", 1), ("k7", None, 2), ("n1", "added", 3), ("n2", "added", 4)])
    want |= {"k5": (6, "newer"), "k7": (8, None), "n1": (1_001, "added"), "n2": (1_002, "added")}
    assert {r.bk: (r.sk, r.attr) for r in last.collect()} == want and last.count() == 1_002
    assert first.count() == 1_000 and first.where("attr = 'old'").count() == 1_000
    assert sorted(written().values()) == [2, 4, 1_000]
    load([("k7", None, 1)])
    assert len(written()) == 3
    last = load([(f"k{i}", "all", i) for i in range(300)])
    assert max(written().items())[1] == last.count() == 1_002
    assert last.where("attr = 'all'").count() == 300


def shuffled_inputs(df, column):
    """The columns of each shuffle of the plan that moves ``column``."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", text.getvalue())
    return [columns for columns in inputs if re.search(rf"\b{column}#", columns)]


def test_long_texts_are_not_shuffled_to_number_them(spark):
    rows = spark.createDataFrame([(7, "c", 30), (None, "b", 20), (5, "a", 10), (7, "d", 40)],
                                 "id_evaluation long, comment string, load_seq long")
    once = dims.evaluation_rows(rows)
    stored = dims.number_texts(once, dims.EVALUATION)
    assert sorted(tuple(r) for r in stored.collect()) == [(1, 5, "a"), (2, None, "b"), (3, 7, "d")]
    assert sorted(map(tuple, dims.number_dimension(once, dims.EVALUATION).collect())) == sorted(map(tuple, stored.collect()))
    grouped = spark.createDataFrame([(5, "a", 10)], "id_evaluation long, comment string, _first_seq long")
    assert [c for c in shuffled_inputs(dims.number_dimension(grouped, dims.EVALUATION), "_range") if "comment#" in c]
    assert not [c for c in shuffled_inputs(dims.number_texts(grouped, dims.EVALUATION), "_range") if "comment#" in c]
