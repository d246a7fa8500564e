"""Non-maximum suppression (NMS) of duplicate boxes within a frame, to avoid double-counting vehicles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lanewise.conventions import CORNER_COLUMNS, FRAME_KEY
from lanewise.functions.geometry import has_area, intersection_over_union
from lanewise.functions.numbers import is_number
from lanewise.operators.frames import distinct_frames
from lanewise.schemas import DOUBLE, INT, record

MAX_IOU = 0.5

_NMS_BOX = record(
    doubt=DOUBLE, box_no=INT, **dict.fromkeys(CORNER_COLUMNS, DOUBLE), suppressed_by=INT
)


def _apply_nms(boxes: Column, max_iou: float) -> Column:
    """Return a frame's positive-area boxes by descending confidence, each with its `suppressed_by` box, if any."""

    def to_sortable_box(box: Column, box_no: Column) -> Column:
        sort_key = F.when(is_number(box["conf"]), -box["conf"]).otherwise(float("nan"))
        corners = (box[name].cast("double").alias(name) for name in CORNER_COLUMNS)
        return F.struct(sort_key.alias("doubt"), box_no.alias("box_no"), *corners)

    def nms_step(acc: Column, box: Column) -> Column:
        unsuppressed = F.filter(acc, lambda other: other["suppressed_by"].isNull())
        overlapping = F.filter(
            unsuppressed, lambda other: intersection_over_union(other, box) > max_iou
        )
        return F.concat(
            acc,
            F.array(box.withField("suppressed_by", F.get(overlapping, 0)["box_no"])),
        )

    sorted_boxes = F.sort_array(
        F.filter(F.transform(boxes, to_sortable_box), lambda box: has_area(box))
    )
    return F.aggregate(sorted_boxes, F.array().cast(ArrayType(_NMS_BOX)), nms_step)


def suppress_duplicates(frames: DataFrame, max_iou: float = MAX_IOU) -> DataFrame:
    """Apply NMS to nested frames and return one row per positive-area box, flagged as kept or suppressed."""
    nms_boxes = distinct_frames(frames).select(
        *FRAME_KEY, F.inline(_apply_nms(F.col("detections"), max_iou))
    )
    return nms_boxes.select(
        *FRAME_KEY,
        "box_no",
        F.col("suppressed_by").isNull().alias("kept"),
        "suppressed_by"
    )
