"""Slow, exact planar geometry routines for validating outlines. Points are ``(x, y)`` tuples."""

import ast
import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise


def exact(point) -> tuple[Fraction, Fraction]:
    return Fraction(point[0]), Fraction(point[1])


def turn(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def circumcircle(a, b, c):
    """Return the triangle's circumcircle as ``(centre x, centre y, squared radius)``."""
    (ux, uy), (vx, vy), det = (
        (b[0] - a[0], b[1] - a[1]),
        (c[0] - a[0], c[1] - a[1]),
        2 * turn(a, b, c),
    )
    x = (vy * (ux * ux + uy * uy) - uy * (vx * vx + vy * vy)) / det
    y = (ux * (vx * vx + vy * vy) - vx * (ux * ux + uy * uy)) / det
    return a[0] + x, a[1] + y, x * x + y * y


def triangle_sides(triangles) -> list:
    return [side for a, b, c in triangles for side in ((a, b), (b, c), (c, a))]


def boundary_sides(triangles) -> set:
    directed_sides = set(triangle_sides(triangles))
    return {(a, b) for a, b in directed_sides if (b, a) not in directed_sides}


def delaunay(points) -> dict:
    """Triangulate with the Bowyer-Watson algorithm and return ``triangle -> squared circumradius``."""
    super_triangle = [
        exact(point) for point in ((-1e60, -1e60), (1e60, -1e60), (0, 1e60))
    ]
    circles = {tuple(super_triangle): circumcircle(*super_triangle)}
    for p in sorted(set(map(exact, points))):
        bad_triangles = [
            t
            for t, (x, y, radius_sq) in circles.items()
            if (p[0] - x) ** 2 + (p[1] - y) ** 2 < radius_sq
        ]
        for triangle in bad_triangles:
            del circles[triangle]
        circles |= {
            (a, b, p): circumcircle(a, b, p) for a, b in boundary_sides(bad_triangles)
        }
    return {
        triangle: float(circle[2])
        for triangle, circle in circles.items()
        if not set(triangle) & set(super_triangle)
    }


def count_parts(triangles) -> int:
    triangle_by_side = {
        side: triangle for triangle in triangles for side in triangle_sides([triangle])
    }
    unvisited, n_parts = set(triangles), 0
    while unvisited:
        stack, n_parts = [unvisited.pop()], n_parts + 1
        while stack:
            adjacent = {
                triangle_by_side.get((b, a)) for a, b in triangle_sides([stack.pop()])
            } & unvisited
            unvisited -= adjacent
            stack += adjacent
    return n_parts


def alpha_shape(points, alpha=None):
    """Return the alpha value and the alpha shape's triangles, or ``None`` if the points span no area."""
    radii_sq = delaunay(points)
    if radii_sq and alpha is not None:
        return alpha, [
            triangle for triangle, radius_sq in radii_sq.items() if radius_sq <= alpha
        ]
    min_alphas = {
        point: radii_sq[t]
        for t in sorted(radii_sq, key=radii_sq.get, reverse=True)
        for point in t
    }
    for candidate_alpha in sorted(
        radius_sq
        for radius_sq in radii_sq.values()
        if radius_sq >= max(min_alphas.values())
    ):
        triangles = [
            triangle
            for triangle, radius_sq in radii_sq.items()
            if radius_sq <= candidate_alpha * (1 + 1e-9)
        ]
        if count_parts(triangles) == 1:
            return candidate_alpha, triangles
    return None


def parse_multipolygon(wkt: str) -> list:
    """Parse a WKT multipolygon into nested lists of parts, rings and points."""
    bracketed = wkt.removeprefix("MULTIPOLYGON ").replace("(", "[").replace(")", "]")
    body = re.sub(r"(-?[\d.]+) (-?[\d.]+)", r"(\1, \2)", bracketed)
    return [] if body == "EMPTY" else ast.literal_eval(body)


def multipolygon_sides(geom) -> list:
    return [
        side for part in geom for ring in part for side in pairwise(map(exact, ring))
    ]


def signed_area(directed_sides) -> float:
    return float(sum(turn((0, 0), a, b) for a, b in directed_sides) / 2)


def perimeter(directed_sides) -> float:
    return sum(math.dist(a, b) for a, b in directed_sides)


def covers(directed_sides, point) -> bool:
    p = exact(point)
    if any(
        min(a, b) <= p <= max(a, b) and turn(a, b, p) == 0 for a, b in directed_sides
    ):
        return True
    spanning = [(a, b) for a, b in directed_sides if (a[1] > p[1]) != (b[1] > p[1])]
    return sum((turn(a, b, p) > 0) == (b[1] > a[1]) for a, b in spanning) % 2 == 1


def sides_cross(side, other) -> bool:
    """Return whether two sides properly intersect, excluding touching and collinear overlap."""
    if max(side) <= min(other) or max(other) <= min(side):
        return False
    return (
        turn(*side, other[0]) * turn(*side, other[1]) < 0
        and turn(*other, side[0]) * turn(*other, side[1]) < 0
    )


def area_covered(directed_sides, min_depth: int) -> float:
    """Return the area covered by at least ``min_depth`` of the polygons with these sides, using slab decomposition."""
    slab_bounds = {a[0] for a, _ in directed_sides}
    for (a, b), other in combinations(directed_sides, 2):
        if sides_cross((a, b), other):
            slab_bounds.add(
                a[0]
                + (b[0] - a[0]) * turn(*other, a) / (turn(*other, a) - turn(*other, b))
            )
    total = 0.0
    for left, right in pairwise(sorted(slab_bounds)):
        x, depth = (left + right) / 2, 0
        spanning = [(a, b) for a, b in directed_sides if (a[0] < x) != (b[0] < x)]
        crossings = sorted(
            (a[1] + (b[1] - a[1]) * (x - a[0]) / (b[0] - a[0]), 1 if a < b else -1)
            for a, b in spanning
        )
        for (low, delta), (high, _) in pairwise(crossings):
            depth += delta
            total += float((high - low) * (right - left)) * (depth >= min_depth)
    return total


def assert_valid(geom) -> None:
    """Assert that rings are closed and simple, no sides cross, and each hole lies within its shell."""
    for shell, *holes in geom:
        for ring in (shell, *holes):
            assert (
                tuple(ring[0]) == tuple(ring[-1])
                and len(set(map(tuple, ring))) == len(ring) - 1 >= 3
            )
        shell_sides = multipolygon_sides([[shell]])
        assert signed_area(shell_sides) > 0
        for hole in holes:
            assert signed_area(multipolygon_sides([[hole]])) < 0 and all(
                covers(shell_sides, point) for point in hole
            )
        for ring_a, ring_b in combinations((shell, *holes), 2):
            assert len(set(map(tuple, ring_a)) & set(map(tuple, ring_b))) <= 1
    assert (
        max(Counter(map(frozenset, multipolygon_sides(geom))).values(), default=1) == 1
    )
    assert not any(
        sides_cross(*pair) for pair in combinations(multipolygon_sides(geom), 2)
    )


def distance_to_side(point, a, b) -> float:
    p = complex(*point)
    start = complex(*a)
    direction = complex(*b) - complex(*a)
    fraction = min(1, max(0, ((p - start) / direction).real)) if direction else 0
    return abs(p - start - fraction * direction)


def min_simplified_vertices(ring, tolerance: float) -> int:
    """Return the minimum vertex count (at least three) of a closed ring simplified within ``tolerance``."""
    n, doubled = len(ring) - 1, list(ring[:-1]) * 2
    valid_steps = [
        [
            m
            for m in range(1, n)
            if all(
                distance_to_side(p, doubled[i], doubled[i + m]) <= tolerance
                for p in doubled[i : i + m]
            )
        ]
        for i in range(n)
    ]
    frontier, n_vertices = {(start, 0) for start in range(n)}, 0
    while n_vertices < 3 or not any(offset == n for _, offset in frontier):
        frontier = {
            (start, offset + m)
            for start, offset in frontier
            for m in valid_steps[(start + offset) % n]
            if offset + m <= n
        }
        n_vertices += 1
    return n_vertices
