"""The streamed reservation fact against a full load."""

import os

from bookwise.plans.warehouse import FACT_COLUMNS, resolve_reservations
from bookwise.plans.warehouse_sql import FACT_RESERVATIONS_SQL


def test_rows_sent_again_become_one_fact_row_with_the_highest_price(spark):
    day = "Sat Jan 01 00:00:00 WAT 2022"
    rows = spark.createDataFrame([(1, 10, 20, day, "5"), (1, 10, 20, day, "9"), (1, 11, 20, day, "7"), (2, 10, 20, day, None)],
                                 "id_reservation long, id_service long, id_event long, reservation_date string, final_price string")
    lookups = {
        "day": spark.sql("SELECT DATE'2022-01-01' _day, 20220101 reservation_date_fk, 3 marketing_spend, 4 new_beneficiaries"),
        "service": spark.sql("SELECT id id_service, id - 9 service_key, 1L sk_provider, 1L category_id, 50 price FROM range(10, 12)"),
        "event": spark.sql("SELECT 20L id_event, 1L event_sk, 1L sk_beneficiary, 1L id_complaint, 20220105 date_event_fk, "
                           "8 budget, 6 visitors, 2 reservations"),
        "evaluation": spark.sql("SELECT id id_reservation, id sk_evaluation, 5 rating FROM range(1, 3)")}
    found = resolve_reservations(rows, lookups)
    assert found.columns == ["id_reservation", *FACT_COLUMNS[1:]]
    assert sorted((r.id_reservation, r.service_key, r.final_price) for r in found.collect()) == [(1, 1, 9), (1, 2, 7), (2, 1, 0)]
