"""Tables that grow load by load: the monthly fact and the streamed reservation dimension."""

import random

import pytest

from bookwise.operators import impute
from bookwise.plans.monthly_fact import merge_months, read_months
from bookwise.plans.warehouse import FACT_COLUMNS
from bookwise.sources import storage
from bookwise.streaming.dim_reservation import add_reservations, current_dimension

FACT = ", ".join(f"{c} {'bigint' if i < 8 else 'int'}" for i, c in enumerate(FACT_COLUMNS))


def fact(spark, *rows):
    """Rows of (reservation key, booking day, final price); all other columns are 1, and no category."""
    return spark.createDataFrame([(key, 1, 1, 1, None, 1, 1, 1, day, 20240501, 1, 1, 1, price, 1, 1, 1, 1) for key, day, price in rows], FACT)


def months(spark, table):
    return {(r.reservation_sk, r.final_price, str(r.reservation_month), r.last_load) for r in read_months(spark, table).collect()}


def test_a_load_rewrites_only_its_months(spark, tmp_path):
    table = str(tmp_path / "fact")
    merge_months(fact(spark, (1, 20240105, 10), (2, 20240210, 20)), table, 1)
    january = {f for f in read_months(spark, table).inputFiles() if "2024-01" in f}
    second = fact(spark, (2, 20240210, 15), (3, 20240228, 5), (4, 20240301, 1))
    for _ in range(2):
        merge_months(second, table, 2)
        assert months(spark, table) == {(1, 10, "2024-01-01", 1), (2, 20, "2024-02-01", 2), (3, 5, "2024-02-01", 2), (4, 1, "2024-03-01", 2)}
    assert january <= set(read_months(spark, table).inputFiles())
    merge_months(fact(spark), table, 3)
    assert len(months(spark, table)) == 4


def test_a_stopped_load_is_finished_by_the_next(spark, tmp_path):
    table = str(tmp_path / "fact")
    merge_months(fact(spark, (1, 20240105, 10)), table, 1)
    logged = read_months(spark, table).selectExpr("* EXCEPT (final_price)", "final_price + 1 AS final_price")
    storage.write_table(logged, f"{table}/_loads")  # as if the job had ended before its months were swapped in
    merge_months(fact(spark, (2, 20240210, 20)), table, 3)
    assert months(spark, table) == {(1, 11, "2024-01-01", 1), (2, 20, "2024-02-01", 3)}


def test_reservation_keys_never_change(spark, tmp_path):
    arriving = [(7, None, 1), (5, "confirmed", 2), (9, "Pending ", 3), (7, "confirmed", 4), (5, "cancelled", 5), (2, "", 6), (9, None, 7), (4, "x", 8)]
    for cuts in ([0, 8], [0, 1, 2, 3, 4, 5, 6, 7, 8], [0, 3, 3, 7, 8]):
        table = str(tmp_path / f"dim{len(cuts)}")
        batches = [spark.createDataFrame(arriving[a:b], "id_reservation long, status string, load_seq long") for a, b in zip(cuts, cuts[1:])]
        for number, batch in enumerate(batches):
            add_reservations(batch, number, table)
        add_reservations(batches[-1], len(batches) - 1, table)  # replayed after a stop
        assert {tuple(r) for r in current_dimension(spark, table).collect()} == {(1, 5, "confirmed"), (2, 9, "Pending "), (3, 2, ""), (4, 4, "x")}


@pytest.mark.parametrize("few", [0, 2_000])
def test_nearest_donors_as_by_all_pairs(spark, monkeypatch, few):
    monkeypatch.setattr(impute, "FEW_DONORS", few)
    r = random.Random(8)
    value = lambda: None if r.random() < .2 else round(r.choice([r.gauss(0, 1), r.gauss(50, 1)]), 1)
    asked = [(value(), value()) for _ in range(40)]
    donors = [(value(), value(), n, float(n)) for n in range(300)]
    names = spark.createDataFrame(asked, "x double, y double"), spark.createDataFrame(donors, "_d_x double, _d_y double, _d_order long, _d_target double")
    found = impute.nearest_donors(*names, ["x", "y"], 3)
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
    got = {}
    for row in found.collect():
        got.setdefault((row.x, row.y), set()).add(row._d_order)
    for a in set(asked):
        apart = []
        for d in donors:
            both = [(p, q) for p, q in zip(a, d) if p is not None and q is not None]
            if both:
                apart.append(((3 / len(both) * sum((p - q) ** 2 for p, q in both)) ** .5, d[2]))
        nearest = sorted(apart)[:3]
        assert {n for _, n in nearest} == got.get(a, set()) or abs(nearest[-1][0] - sorted(apart)[3][0]) < 1e-9


def test_donors_are_compared_with_near_rows_only(spark, monkeypatch):
    made, close_pairs = [], impute.close_pairs
    monkeypatch.setattr(impute, "close_pairs", lambda *a: made.append(close_pairs(*a)) or made[-1])
    r = random.Random(3)
    rows = [(n, *[None if r.random() < .02 else r.random() for _ in "xyz"], r.random() if n % 4 else None) for n in range(8_000)]
    impute.knn_impute(spark.createDataFrame(rows, "id long, x double, y double, z double, t double"), "id", "id", "t", ["x", "y", "z"])
    assert sum(pairs.count() for pairs in made) < 2_000 * 6_000 / 10
