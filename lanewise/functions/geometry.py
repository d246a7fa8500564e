"""Column expressions for bounding boxes, points and speeds in image coordinates."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.conventions import CORNER_COLUMNS
from lanewise.functions.numbers import column, is_finite


def _corners(box: Column | None) -> list[Column]:
    return [F.col(name) if box is None else box[name] for name in CORNER_COLUMNS]


def has_finite_corners(box: Column | None = None) -> Column:
    """Return true if all four corner coordinates of a box struct, or of the row itself, are finite."""
    return reduce(operator.and_, map(is_finite, _corners(box)))


def has_area(box: Column | None = None) -> Column:
    """Return true if the box has finite corners and a positive width and height."""
    x_min, y_min, x_max, y_max = _corners(box)
    return has_finite_corners(box) & (x_max > x_min) & (y_max > y_min)


def centre(axis: str) -> Column:
    """Return the midpoint of the row's box on the x or y axis."""
    return (F.col(f"{axis}_min").cast("double") + F.col(f"{axis}_max")) / 2


def stored_centre(axis: str) -> Column:
    """Return the midpoint used for stored displacements, which sums the corners in 32-bit precision."""
    return (F.col(f"{axis}_min") + F.col(f"{axis}_max")).cast("double") / 2


def vector_length(dx: Column | str, dy: Column | str) -> Column:
    """Return the Euclidean norm of (dx, dy)."""
    return F.sqrt(column(dx) * column(dx) + column(dy) * column(dy))


def stored_speed() -> Column:
    """Return the magnitude of the row's stored velocity; null unless both components are finite."""
    return F.when(
        is_finite("x_velocity") & is_finite("y_velocity"),
        vector_length("x_velocity", "y_velocity"),
    )


def intersection_over_union(a: Column, b: Column) -> Column:
    """Compute the intersection over union (IoU) of two box structs. Both must have a positive area."""
    a_left, a_top, a_right, a_bottom = _corners(a)
    b_left, b_top, b_right, b_bottom = _corners(b)
    width = F.least(a_right, b_right) - F.greatest(a_left, b_left)
    height = F.least(a_bottom, b_bottom) - F.greatest(a_top, b_top)
    area_sum = (a_right - a_left) * (a_bottom - a_top) + (b_right - b_left) * (
        b_bottom - b_top
    )
    return F.when(
        (width > 0) & (height > 0), width * height / (area_sum - width * height)
    ).otherwise(0.0)


def grid_cell(coordinate: Column | str, cell_size: float) -> Column:
    """Return the index of the grid cell containing a coordinate."""
    return F.floor(column(coordinate) / cell_size)


def clamped_grid_cell(
    coordinate: Column | str, cell_size: float, num_cells: int
) -> Column:
    """Like `grid_cell`, but clamp out-of-range coordinates to the first or last cell."""
    return F.least(
        F.greatest(grid_cell(coordinate, cell_size), F.lit(0)), F.lit(num_cells - 1)
    ).cast("int")


def explode_grid_cells(low: Column, high: Column, cell_size: float) -> Column:
    """Explode the range from `low` to `high` into one row per overlapping grid cell."""
    return F.explode(F.sequence(grid_cell(low, cell_size), grid_cell(high, cell_size)))
