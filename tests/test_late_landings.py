import datetime as dt

from saldo.operators.audits import late_landings


def test_delays_count_to_the_microsecond(spark):
    end, half = dt.datetime(2020, 4, 1), dt.timedelta(milliseconds=500)
    landed = {"a_1T2020": end + dt.timedelta(180) + half, "b_1T2020": end - half, "c_1T2020": end + dt.timedelta(180)}
    got = late_landings(spark.createDataFrame(list(landed.items()), "archive string, landed_at timestamp")).collect()
    assert {r.archive[0]: (r.late_lines, r.max_delay_days) for r in got} == {"a": (1, 180), "b": (0, -1), "c": (0, 180)}
