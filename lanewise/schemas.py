"""Explicit schemas for the messages, frames and tables shared between jobs.

Inputs are always read with these schemas. This avoids a schema inference pass and prevents
partition values such as camera=001 from being parsed as numbers.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `bases` followed by the given nullable fields."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, data_type) for name, data_type in fields.items()]
    )


CAMERAS = record(camera=STRING, topic=STRING)
OBJECT_CLASSES = record(class_id=LONG, class_name=STRING)
RECORDINGS = record(
    path=STRING, modified_at=TIMESTAMP, size_bytes=LONG, fps=DOUBLE, frame_total=INT
)

MESSAGE = record(
    video_path=STRING,
    period=STRING,
    camera=STRING,
    date=STRING,
    timestamp=STRING,
    status=STRING,
)
MANIFEST = record(video_path=STRING, period=STRING, camera=STRING, date=STRING)
LOG_RECORDS = record(
    topic=STRING, log_partition=INT, log_offset=LONG, logged_at=TIMESTAMP, value=BINARY
)

VIDEO_CLIPS = record(video_id=STRING, width=INT, height=INT, content=BINARY)
TRACKER_FRAMES = record(video_id=STRING, frame_id=INT, raw=ArrayType(ArrayType(FLOAT)))

_CORNERS = record(x_min=FLOAT, y_min=FLOAT, x_max=FLOAT, y_max=FLOAT)
_FRAME = record(video_id=STRING, timestamp=STRING, frame_id=INT)
_PARTITION = record(date=STRING, camera=STRING, period=STRING)

BOX = record(_CORNERS, track_id=FLOAT, conf=FLOAT, class_name=STRING)
NESTED_FRAMES = record(_FRAME, detections=ArrayType(BOX))
MOTION = record(x_delta=DOUBLE, y_delta=DOUBLE, x_velocity=DOUBLE, y_velocity=DOUBLE)

# Columns stored in each detection data file; partition columns come from the directory path.
DETECTION_FILE = record(
    _FRAME, _CORNERS, record(track_id=FLOAT, confiance=FLOAT, class_name=STRING), MOTION
)
DETECTIONS = record(DETECTION_FILE, _PARTITION)

FILE_FIELDS = ArrayType(record(name=STRING, type=STRING, nullable=BOOLEAN))
STORED_FILES = record(
    record(path=STRING),
    _PARTITION,
    written_at=TIMESTAMP,
    size_bytes=LONG,
    fields=FILE_FIELDS,
)

TRAFFIC = record(
    _PARTITION,
    class_name=STRING,
    vehicle_count=LONG,
    avg_x_velocity=DOUBLE,
    avg_y_velocity=DOUBLE,
    frame_count=LONG,
    density_score=DOUBLE,
    congestion_score=DOUBLE,
)
SUMMARY = record(TRAFFIC, timestamp=TIMESTAMP)

STEP_LOGS = record(
    run_id=LONG,
    ds=STRING,
    step=STRING,
    attempt=INT,
    started_at=TIMESTAMP,
    return_code=INT,
    stdout=STRING,
    stderr=STRING,
)
