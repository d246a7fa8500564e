"""Builders for small test tables. Rows are dicts, and omitted fields get sensible defaults."""

import datetime
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lanewise.conventions import PERIODS, READY_STATUS
from lanewise.schemas import DETECTION_FILE
from lanewise.sources.datasets import INPUT_SCHEMAS
from lanewise.sources.lake import Lake

NAN, INF = float("nan"), float("inf")
NINE, TEN = PERIODS
DAY = datetime.date(2026, 3, 2)
DATE = "02-03-2026"
VIDEO_ID = f"camera1_{DATE}_{NINE}"
NOON = datetime.datetime(2026, 3, 2, 12, tzinfo=datetime.UTC)
EXPECTED_FIELDS = [
    {"name": f.name, "type": f.dataType.simpleString(), "nullable": True}
    for f in DETECTION_FILE
]


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def store_detections(lake: Lake, detections: list[dict]) -> None:
    lake.detections.replace_partitions(table(lake.spark, "detections", detections))


def add_file(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to an input table under `data_dir`."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
    )


CORRUPTION_TYPES = ["string", "double", "uint32", "no footer", "garbled footer"]


def add_corrupt_file(partition_dir: Path, corruption_type: str) -> Path:
    """Write a file with either the wrong track_id type or a missing or invalid Parquet footer."""
    path = partition_dir / "part-damaged.parquet"
    detections = arrow_table("detections", [make_detection()]).select(
        DETECTION_FILE.names
    )
    if corruption_type.endswith("footer"):
        path.write_bytes(
            b"not a Parquet file"
            if corruption_type == "no footer"
            else b"PAR1" + b"\xff" * 9 + b"\x09\0\0\0PAR1"
        )
    else:
        pq.write_table(
            detections.set_column(
                7, "track_id", detections["track_id"].cast(corruption_type)
            ),
            path,
        )
    return path


def cameras(*names: str) -> list[dict]:
    return [{"camera": name, "topic": f"{name}_data"} for name in names]


def classes(*names: str) -> list[dict]:
    return [
        {"class_id": class_id, "class_name": name}
        for class_id, name in enumerate(names)
    ]


def recording(camera="camera1", date=DATE, period=NINE, **overrides) -> dict:
    path = f"/footage/{camera}/Video_{date}/vid_{period}.mp4"
    return {
        "path": path,
        "modified_at": NOON,
        "size_bytes": 1000,
        "fps": 30.0,
        "frame_total": 300,
        **overrides,
    }


def message(camera="camera1", date=DATE, period=NINE, **overrides) -> bytes:
    fields = {
        "video_path": recording(camera, date, period)["path"],
        "period": period,
        "camera": camera,
        "date": date,
    }
    return json.dumps(
        {**fields, "timestamp": f"{date} 09:00", "status": READY_STATUS, **overrides}
    ).encode()


def log_records(*values: bytes | None, topic="camera1_data", start=0) -> list[dict]:
    return [
        {
            "topic": topic,
            "log_partition": 0,
            "log_offset": offset,
            "logged_at": NOON,
            "value": value,
        }
        for offset, value in enumerate(values, start)
    ]


def box(x=100.0, y=100.0, width=40.0, height=20.0, **overrides) -> dict:
    corners = {
        "x_min": x - width / 2,
        "y_min": y - height / 2,
        "x_max": x + width / 2,
        "y_max": y + height / 2,
    }
    return {**corners, "track_id": 1.0, "conf": 0.75, "class_name": "car", **overrides}


def frame(
    frame_id: int,
    boxes: list | None,
    video_id=VIDEO_ID,
    timestamp="2026-03-02T12:00:01",
) -> dict:
    return {
        "video_id": video_id,
        "timestamp": timestamp,
        "frame_id": frame_id,
        "detections": boxes,
    }


def clip(frames: np.ndarray, video_id=VIDEO_ID) -> dict:
    _, height, width = frames.shape
    return {
        "video_id": video_id,
        "width": width,
        "height": height,
        "content": frames.astype(np.uint8).tobytes(),
    }


def make_moving_square_frames(frame_count: int) -> np.ndarray:
    """Return 48 x 48 pixel frames in which a bright square moves right by one pixel per frame."""
    frames = np.zeros((frame_count, 48, 48), np.uint8)
    for frame_id, image in enumerate(frames):
        image[20:28, frame_id : frame_id + 8] = 255
    return frames


def make_raw_box(x=100.0, track_id=1.0, class_id=0.0) -> list[float]:
    return [x - 20, 90.0, x + 20, 110.0, track_id, 0.75, class_id]


def make_raw_frame(
    frame_id: int, *raw_boxes: list[float], camera="camera1", date=DATE, period=NINE
) -> dict:
    return {
        "video_id": f"{camera}_{date}_{period}",
        "frame_id": frame_id,
        "raw": list(raw_boxes),
    }


def make_detection(
    frame_id=0, x=100.0, y=100.0, camera="camera1", date=DATE, period=NINE, **overrides
) -> dict:
    return {
        **frame(frame_id, None, f"{camera}_{date}_{period}"),
        **box(x, y),
        **dict.fromkeys(["x_delta", "y_delta", "x_velocity", "y_velocity"], 0.0),
        **{"confiance": 0.75, "date": date, "camera": camera, "period": period},
        **overrides,
    }


def make_stored_file(
    path: str,
    fields=EXPECTED_FIELDS,
    camera="camera1",
    date=DATE,
    period=NINE,
    written_at=NOON,
) -> dict:
    partition_values = {"date": date, "camera": camera, "period": period}
    return {
        "path": path,
        **partition_values,
        "written_at": written_at,
        "size_bytes": 1,
        "fields": fields,
    }


def summary(
    camera="camera1",
    date=DATE,
    period=NINE,
    class_name="car",
    timestamp=NOON,
    **overrides,
) -> dict:
    key = {"date": date, "camera": camera, "period": period, "class_name": class_name}
    metrics = {
        "vehicle_count": 5,
        "avg_x_velocity": 0.5,
        "avg_y_velocity": 0.0,
        "frame_count": 50,
    }
    return {
        **key,
        **metrics,
        "density_score": 0.1,
        "congestion_score": 10.0,
        "timestamp": timestamp,
        **overrides,
    }
