"""A build from delivered files, whose tables can be queried by name."""

import json
import os

from contrail.plans import build


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)


def test_build_from_delivered_files(spark, scratch):
    # Made up for the test: one booking in each feed and one renewal.
    write(f"{scratch}/in/amadeus/a.csv", 'line\n"QQ1,2024-01-01 10:00:00,A,FIR/ANN,OSL,TRD,ZZ1,2024-02-01,HK,F,01"\n')
    write(f"{scratch}/in/sabre/s.csv", 'line\n"QQ2,2024-01-01 10:00:00,FIR/ANN,,TRD,OSL,ZZ2,2024-02-01,HK,Y,"\n')
    leg = {"departure_date": "2024-03-01", "origin": "OSL", "destination": "TRD", "flight_number": "ZZ3"}
    write(f"{scratch}/in/vueling/v.json", json.dumps([{"booking_reference": "QQ3", "created_at": "2024-01-01T00:00:00Z",
                                                       "passengers": [{"name": "Ann", "seat": None, "type": "adult"}], "flights": [leg]}]))
    write(f"{scratch}/in/events/e.jsonl", json.dumps({"eventId": "e1", "success": "true", "clientCode": "TT1", "currency": "EUR", "amount": "5",
                                                      "eventDateTime": "01/Feb/2024:00:00:00 +0000", "quotaFromDate": "2024-02-01"}))
    write(f"{scratch}/in/clients/c.jsonl", json.dumps({"clientCode": "TT1", "client_name": "T", "reporting_timezone": "UTC", "reporting_currency": "EUR"}))
    write(f"{scratch}/in/fx/f.jsonl", json.dumps({"date": "2024-02-29", "currency": "EUR", "eur_per_unit": "1"}))
    summary = build.build_from_files(spark, f"{scratch}/in", f"{scratch}/out", database="built_from_files")
    rows = {r.model: (r.rows, r.failures) for r in summary.collect()}
    assert (rows["stage_bookings"], rows["mrr_fact"], rows["route_summary"]) == ((3, 0), (1, 1), (3, 0))  # the event has no subscription
    names = spark.sql("SELECT booking_id FROM built_from_files.stage_bookings ORDER BY 1").collect()
    assert [r.booking_id for r in names] == ["QQ1", "QQ2", "QQ3"]
    # a file that comes later is in the next build, and its malformed line doesn't stop it
    write(f"{scratch}/in/clients/later/d.jsonl", '{"clientCode": "TT2"}\n{"clientCode": "TT3"\n')
    summary = build.build_from_files(spark, f"{scratch}/in", f"{scratch}/out", database="built_from_files")
    assert {r.model: r.rows for r in summary.collect()}["stage_clients"] == 2
    assert spark.table("built_from_files.stage_clients").count() == 2
