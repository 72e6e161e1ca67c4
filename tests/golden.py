"""A hand-worked week of landed snapshots and a seven-currency catalog.

All values are made up for the tests.  Expected results are worked by hand.
"""

import datetime as dt
import json

from ratehouse import schemas

CODES = ["USD", "EUR", "GBP", "JPY", "CHF", "CAD", "AUD"]

# Catalog records omit ``subunit``; one carries an extra key that must be dropped.
CATALOG_BODY = json.dumps({"response": [
    {"id": i + 1, "name": f"Currency {c}", "short_code": c, "code": str(100 + i), "precision": 2,
     "symbol": "$", "symbol_first": True, "decimal_mark": ".", "thousands_separator": ",",
     **({"unit_name": "made-up"} if c == "AUD" else {})}
    for i, c in enumerate(CODES)]})

D = dt.date.fromisoformat

# (snapshot_id, requested_date, body or None when the transport failed)
WEEK = [
    (1, "2024-02-27", '{"base":"USD","date":"2024-02-27","timestamp":1708992000,"rates":'
                      '{"USD":1,"EUR":0.75,"XXX":9,"GBP":0.5,"JPY":150,"CHF":0.875,"CAD":1.25}}'),
    (2, "2024-02-28", '{"base":"USD","date":"2024-02-28","rates":[]}'),
    (3, "2024-02-29", '{"base":"USD","date":"2024-02-29","timestamp":0,"rates":'
                      '{"GBP":0.625,"EUR":1.25,"JPY":148,"USD":1,"CHF":null,"CAD":1.375}}'),
    (4, "2024-03-01", None),
    (5, "2024-03-02", '{"base":"USD","date":"2024-02-29","rates":{"EUR":7}}'),
    (6, "2024-03-03", '{"base":"USD","date":"2024-03-03","rates":{}}'),
    (7, "2024-03-04", '{"base":"USD","date":"2024-03-04","rates":'
                      '{"EUR":1.0,"GBP":0,"eur":5,"JPY":152,"CHF":0.9375}}'),
]
EXPECTED_STATUS = {1: "loaded", 2: "bad_shape", 3: "loaded", 4: "fetch_error", 5: "duplicate",
                   6: "empty", 7: "loaded"}
AS_OF = D("2024-03-05")
RUN_TS = 1709640000
INITIAL = D("2024-02-27")


def landed_rows():
    rows = []
    for sid, day, body in WEEK:
        fetched = dt.datetime.fromisoformat(day) + dt.timedelta(hours=30)
        rows.append((sid, D(day), "USD", fetched, 200 if body else None, body,
                     None if body else "made-up transport failure"))
    return rows


def landed(spark):
    return spark.createDataFrame(landed_rows(), schemas.RATE_FETCHES)


def catalogs(spark):
    return spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 200, CATALOG_BODY)],
                                 schemas.CATALOG_FETCHES)
