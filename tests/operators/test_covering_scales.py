from haulmap.functions.geometry import MULTIPOLYGON
from haulmap.operators import overlay
from haulmap.operators.lookup import salted_lookup
from tests.support.compare import rows
from tests.support.inputs import create_df


def test_rare_polygon_sizes_do_not_reshuffle_points(spark, task_rows, monkeypatch):
    task_rows(20)
    shuffled_row_counts = []

    def salted_lookup_spy(points_df, *args, **kwargs):
        shuffled_row_counts.append(points_df.count())
        return salted_lookup(points_df, *args, **kwargs)

    monkeypatch.setattr(overlay, "salted_lookup", salted_lookup_spy)
    squares = list(
        enumerate(
            [(2.0 * n, 1.0) for n in range(30)] + [(0.0, 5.0), (0.0, 20.0), (0.0, 70.0)]
        )
    )
    polygons = [
        (n, [[[(x, 0.0), (x + side, 0.0), (x + side, side), (x, side), (x, 0.0)]]])
        for n, (x, side) in squares
    ]
    points = [(n / 2, 0.5) for n in range(160)]
    index = overlay.PolygonIndex(
        create_df(spark, polygons, f"id bigint, geom {MULTIPOLYGON}")
    )
    actual = rows(index.covering(create_df(spark, points, "x double, y double")))
    assert actual == [
        (x, y, n)
        for x, y in points
        for n, (left, side) in squares
        if left <= x <= left + side
    ]
    assert shuffled_row_counts == [len(points)]
