import random

from pyspark.sql import functions as F

from velostar.functions.geo import haversine_km
from velostar.operators import nearest, weather_join


def test_correlation_constant_is_null(spark):
    rows = [("n1", i, 10.0, 50) for i in range(5)] + [("n2", i, float(i), 60 - i) for i in range(5)] + \
           [("n3", 1, 1.0, None)]
    df = spark.createDataFrame(rows, "network_id string, free_bikes int, temp_c double, humidity long")
    got = {r.network_id: r for r in weather_join.weather_correlation(df).collect()}
    assert got["n1"].corr_temp is None and got["n1"].pairs_temp == 5
    assert abs(got["n2"].corr_temp - 1.0) < 1e-9 and abs(got["n2"].corr_humidity + 1.0) < 1e-9
    assert got["n3"].corr_temp is None and got["n3"].pairs_humidity == 0


def test_nearest_point_matches_brute_force(spark):
    rnd = random.Random(11)
    stations = [(f"s{i}", rnd.uniform(-60, 70), rnd.uniform(-180, 180)) for i in range(150)]
    stations += [("pole", 89.99, 10.0), ("dateline", 0.0, 179.99)]
    points = sorted({(round(rnd.uniform(-60, 70), 2), round(rnd.uniform(-180, 180), 2)) for _ in range(80)})
    points += [(0.0, -179.98), (10.0, 10.0), (10.0, 10.0)]
    sdf = spark.createDataFrame(stations, "station_id string, latitude double, longitude double")
    pdf = spark.createDataFrame(points, "weather_latitude double, weather_longitude double").distinct()
    got = {r.station_id: r for r in nearest.nearest_points(sdf, pdf).collect()}
    dist = (spark.createDataFrame(stations, "station_id string, latitude double, longitude double")
            .crossJoin(pdf).withColumn("d", haversine_km(F.col("latitude"), F.col("longitude"),
                                                          F.col("weather_latitude"), F.col("weather_longitude")))
            .collect())
    best = {}
    for r in dist:
        key = (r.d, r.weather_latitude, r.weather_longitude)
        if r.station_id not in best or key < best[r.station_id]:
            best[r.station_id] = key
    assert set(got) == set(best)
    for sid, (d, lat, lon) in best.items():
        assert (got[sid].weather_latitude, got[sid].weather_longitude) == (lat, lon), sid
        assert abs(got[sid].distance_km - d) < 1e-9
    assert got["dateline"].weather_longitude == -179.98
