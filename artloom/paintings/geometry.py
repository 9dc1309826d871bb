"""Spatial joins between the boxes of an image: duplicate detections of one figure, and objects within person boxes.

Boxes are assigned to grid cells so that only nearby boxes are compared. Each task receives a tile of bounded size,
containing many sparse cells or part of a dense one, and processes all its cells at once. The per-tile results are then
merged. The result is exact, and candidate box pairs are never materialized as rows.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.functions.numbers import coalesce_zero, percent
from artloom.operators.components import connected_components
from artloom.operators.skew import salted_cogroup, skew_join
from artloom.operators.summaries import with_global_stats, with_group_stats
from artloom.paintings.detection import BOX_COLUMNS, PERSON, deduplicate_boxes
from artloom.sources.tables import materialize

TILE_BOXES = 4096

_CELL_KEYS = ("image_id", "x_scale", "x_cell", "y_scale", "y_cell")


def group_overlapping_boxes(
    detections: DataFrame, class_name: str = PERSON, tile_boxes: int = TILE_BOXES
) -> DataFrame:
    """Group likely duplicate detections of a class and flag each group's highest-confidence box with ``keep``.

    Two boxes overlap if their intersection over union (IoU) exceeds 0.5. A group is a connected component of the
    overlap graph, and ``group_idx`` is its smallest ``box_idx``.
    """
    boxes = deduplicate_boxes(
        detections.where(F.col("class_name") == class_name), "confidence", *BOX_COLUMNS
    )
    boxes = materialize(
        boxes.withColumn("node", F.monotonically_increasing_id()), "boxes"
    )
    box_cells = _assign_grid_cells(
        _assign_grid_cells(boxes.where("x2 > x1 AND y2 > y1"), "x"), "y"
    ).drop("box_idx", "confidence")
    edges = _cogroup_by_cell(
        box_cells, box_cells, _spanning_edges, "a bigint, b bigint", tile_boxes
    )
    labelled = boxes.join(connected_components(edges), "node", "left")
    grouped = with_group_stats(
        materialize(
            labelled.withColumn("component", F.coalesce("component", "node")).drop(
                *BOX_COLUMNS
            ),
            "groups",
        ),
        ["component"],
        F.expr("min(box_idx) AS group_idx"),
        F.expr("count(*) AS group_size"),
        F.expr("min_by(box_idx, (-confidence, box_idx)) AS best"),
    )
    return grouped.selectExpr(
        "image_id", "box_idx", "group_idx", "group_size", "box_idx = best AS keep"
    )


def people_with_objects(
    detections: DataFrame, classes: DataFrame, tile_boxes: int = TILE_BOXES
) -> DataFrame:
    """Return, per class, the number and percentage of ``people`` whose box contains the centre of such an object."""
    people = materialize(
        deduplicate_boxes(detections.where(f"class_name = '{PERSON}'"), *BOX_COLUMNS),
        "people",
    )
    things = detections.where(f"class_name != '{PERSON}'")
    things = things.selectExpr(
        "image_id", "class_name", "(x1 + x2) / 2 AS x", "(y1 + y2) / 2 AS y"
    )
    schema = "image_id bigint, box_idx int, class_name string"
    matches = _cogroup_by_cell(
        *_assign_shared_grid_cells(people, things),
        _find_contained_objects,
        schema,
        tile_boxes,
    )
    counts = matches.distinct().groupBy("class_name").count()
    report = classes.where(f"class_name != '{PERSON}'").join(
        counts, "class_name", "left"
    )
    report = with_global_stats(report, people.selectExpr("count(*) AS everyone"))
    num_people = coalesce_zero("count")
    return report.select(
        "class_name",
        num_people.alias("people"),
        percent(num_people, "everyone").alias("pct"),
    )


def _cogroup_by_cell(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_boxes: int,
) -> DataFrame:
    """Hash cells into buckets and cogroup by bucket. A typical bucket fills half a tile."""
    num_buckets = 1 + math.ceil(
        2 * left.select("image_id").union(right.select("image_id")).count() / tile_boxes
    )
    bucket = F.pmod(F.xxhash64(*_CELL_KEYS), F.lit(num_buckets))
    # Re-alias the columns: Spark requires distinct column references on the two sides of a cogroup.
    left, right = (
        df.toDF(*df.columns).withColumn("pool", bucket) for df in (left, right)
    )
    return salted_cogroup(left, right, ["pool"], func, schema, tile_boxes)


def _factorize_cells(*tables: pa.Table) -> list[np.ndarray]:
    """Encode each row's cell key as an integer id, consistent across tables. Returns one array per table."""
    cells = pa.concat_tables(
        [table.select(_CELL_KEYS) for table in tables], promote_options="permissive"
    ).to_pandas()
    return np.split(
        cells.groupby(list(_CELL_KEYS)).ngroup().to_numpy(),
        np.cumsum([len(table) for table in tables])[:-1],
    )


def _assign_grid_cells(boxes: DataFrame, axis: str) -> DataFrame:
    """Assign each box to up to four cells along an axis, such that any two overlapping boxes share a cell.

    Boxes with IoU > 0.5 differ in length by less than a factor of two, and their middle halves intersect. Each box is
    therefore assigned to the cells its middle half touches, at every power-of-four scale within 1.5x of its length.
    """
    length = f"({axis}2 - {axis}1)"
    cell_size = f"pow(4, {axis}_scale + 1)"
    scales = f"sequence(floor(log(4, {length} / 1.5D)), floor(log(4, {length} * 1.5D)))"
    cells = f"sequence(floor(({axis}1 + {length} / 4) / {cell_size}), floor(({axis}2 - {length} / 4) / {cell_size}))"
    box_scales = boxes.selectExpr("*", f"explode({scales}) AS {axis}_scale")
    return box_scales.selectExpr("*", f"explode({cells}) AS {axis}_cell")


def _spanning_edges(left: pa.Table, right: pa.Table) -> pa.Table:
    """Traverse each cell's overlap graph and return an edge from every non-root box to its component's root.

    Each iteration pops one box per cell, from the frontier if possible, and compares it with the cell's unvisited boxes.
    """
    tile = pa.concat_tables([left, right])
    cells = np.concatenate(_factorize_cells(left, right))
    _, rows = np.unique(
        np.rec.fromarrays([cells, tile["node"].to_numpy()]), return_index=True
    )
    cells, (nodes, x1, y1, x2, y2) = cells[rows], (
        tile[name].to_numpy()[rows] for name in ("node", *BOX_COLUMNS)
    )
    area = (x2 - x1) * (y2 - y1)
    roots = np.arange(len(rows))
    active = np.arange(len(rows))
    while len(active):
        starts = np.flatnonzero(np.diff(cells[active], prepend=-1))
        sizes = np.diff(starts, append=len(active))
        is_unvisited = roots[active] == active
        current = np.repeat(
            np.minimum.reduceat(active + is_unvisited * len(rows), starts) % len(rows),
            sizes,
        )
        a, b = current[is_unvisited], active[is_unvisited]
        width = np.minimum(x2[a], x2[b]) - np.maximum(x1[a], x1[b])
        height = np.minimum(y2[a], y2[b]) - np.maximum(y1[a], y1[b])
        overlaps = (
            (width > 0)
            & (height > 0)
            & (2 * width * height > area[a] + area[b] - width * height)
        )
        roots[b[overlaps]] = roots[a[overlaps]]
        active = active[
            (active != current)
            & np.repeat(np.logical_or.reduceat(is_unvisited, starts), sizes)
        ]
    non_roots = np.flatnonzero(roots != np.arange(len(rows)))
    return pa.table({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def _assign_shared_grid_cells(
    people: DataFrame, things: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each person up to four cells of the finest grid whose cell size fits the box, and each centre one per grid."""
    scale = F.expr(
        "ceil(log(4, greatest(x2 - x1, y2 - y1, greatest(abs(x1), abs(y1)) / 1e15D, 1)))"
    )
    person_cells = people.where("x2 >= x1 AND y2 >= y1").withColumns(
        {"x_scale": scale, "y_scale": scale}
    )
    centres = skew_join(
        things,
        person_cells.select("image_id", "x_scale", "y_scale").distinct(),
        "image_id",
    )
    for axis in "xy":
        first_cell, last_cell, centre_cell = (
            f"floor({axis}{suffix} / pow(4, {axis}_scale))" for suffix in ("1", "2", "")
        )
        person_cells = person_cells.withColumn(
            f"{axis}_cell", F.expr(f"explode(sequence({first_cell}, {last_cell}))")
        )
        centres = centres.withColumn(f"{axis}_cell", F.expr(centre_cell))
    return person_cells, materialize(centres.distinct(), "centres")


def _find_contained_objects(people: pa.Table, things: pa.Table) -> pa.Table:
    """For each person and class in a cell, scan the object centres in the box's x range until one is inside the box."""
    (person_cells, cells), (x1, y1, x2, y2) = _factorize_cells(people, things), (
        people[c].to_numpy() for c in BOX_COLUMNS
    )
    classes = things["class_name"].combine_chunks().dictionary_encode()
    group_keys, group_ids = np.unique(
        cells * len(classes.dictionary) + classes.indices.to_numpy(),
        return_inverse=True,
    )
    xs, x_ranks = np.unique(things["x"].to_numpy(), return_inverse=True)
    order = np.argsort(group_ids * len(xs) + x_ranks)
    sorted_keys = (group_ids * len(xs) + x_ranks)[order]
    y = things["y"].to_numpy()[order]

    group_start, group_end = (
        np.searchsorted(group_keys, (person_cells + i) * len(classes.dictionary))
        for i in (0, 1)
    )
    person_idx = np.repeat(np.arange(len(people)), group_end - group_start)
    group_idx = (
        np.arange(len(person_idx))
        + (group_end - np.cumsum(group_end - group_start))[person_idx]
    )
    cursor = np.searchsorted(
        sorted_keys, group_idx * len(xs) + np.searchsorted(xs, x1)[person_idx]
    )
    end = np.searchsorted(
        sorted_keys,
        group_idx * len(xs) + np.searchsorted(xs, x2, side="right")[person_idx],
    )
    active = np.flatnonzero(cursor < end)
    while len(active):
        active = active[
            (y[cursor[active]] < y1[person_idx[active]])
            | (y[cursor[active]] > y2[person_idx[active]])
        ]
        cursor[active] += 1
        active = active[cursor[active] < end[active]]
    matches = people.select(["image_id", "box_idx"]).take(person_idx[cursor < end])
    return matches.append_column(
        "class_name", things["class_name"].take(order[cursor[cursor < end]])
    )
