"""Column helpers on made-up odd values."""

import datetime as dt


from versionline.functions import day_first_date


def test_day_first_date_is_strict(spark):
    cases = {
        "15-09-2010": dt.date(2010, 9, 15),
        "29-02-2020": dt.date(2020, 2, 29),
        "29-02-2019": None,
        "31-02-2020": None,
        "16-14-2023": None,
        "1-2-2020": None,
        " 15-09-2010": None,
        "15-09-2010 ": None,
        "2010-09-15": None,
        "Null": None,
        "15/09/2010": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", day_first_date("t").alias("d")).collect()}
    assert got == {**cases, None: None}
