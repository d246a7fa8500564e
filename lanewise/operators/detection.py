"""Distributed object detection over footage. The output has one BATCH_SCHEMA row per batch of frames.

Footage is split into short frame ranges before inference, so a long recording is distributed
across many tasks and no task holds more than one batch of frames at a time. Read and detection
errors are captured as rows, so a corrupt video does not fail the job.
"""

import resource
import sys
import time
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from lanewise.conventions import DETECTOR_BATCH_SIZE, FRAME_RATE
from lanewise.operators.sequences import BLOCK_SIZE
from lanewise.schemas import DOUBLE, INT, LONG, STRING, TRACKER_FRAMES, record
from lanewise.session import spread, task_count
from lanewise.vision.detectors import Detector
from lanewise.vision.matching import non_max_suppression
from lanewise.vision.video import VideoReader

# Spark config for jobs that scan clips. The default batch of 4096 rows could be gigabytes of pixels.
CLIP_READ_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "32"}

# Header frame counts are approximate, so a recording may end this many frames early and still be complete.
HEADER_TOLERANCE = FRAME_RATE

COMPLETE = "complete"
CUT_OFF = "cut_off"
UNREADABLE = "unreadable"
FAILED = "failed"

# Inference, box decoding and total time in seconds, and the process's peak RSS.
METRICS_SCHEMA = record(detect_s=DOUBLE, decode_s=DOUBLE, total_s=DOUBLE, rss_mb=DOUBLE)
_BATCH_STATS_SCHEMA = record(
    record(video_id=STRING, start=INT, frame_count=INT, box_count=LONG),
    METRICS_SCHEMA,
    error=STRING,
)
BATCH_SCHEMA = record(
    _BATCH_STATS_SCHEMA, matrices=ArrayType(TRACKER_FRAMES["raw"].dataType)
)


def _frame_bytes() -> Column:
    return F.when(
        (F.col("width") > 0) & (F.col("height") > 0),
        F.col("width").cast("long") * F.col("height"),
    )


def complete_frame_count() -> Column:
    """Return the number of complete frames in a clip, or 0 if it is unreadable."""
    return F.coalesce(
        F.floor(F.octet_length("content") / _frame_bytes()), F.lit(0)
    ).cast("int")


def _split_frame_ranges(videos: DataFrame, size: int) -> DataFrame:
    """Split each video with a positive `frame_total` into one row per range of up to `size` frames."""
    starts = F.explode(F.sequence(F.lit(0), F.col("frame_total") - 1, F.lit(size)))
    ranges = videos.where(F.col("frame_total") > 0).withColumn("start", starts)
    return ranges.withColumn(
        "count", F.least(F.lit(size), F.col("frame_total") - F.col("start"))
    )


def _to_nested_array(matrices: Sequence[np.ndarray]) -> pa.Array:
    """Pack the matrices into one nested Arrow value, built from offsets instead of Python lists."""
    box_counts = np.array([len(matrix) for matrix in matrices], int)
    widths = np.array([matrix.shape[-1] for matrix in matrices], int)
    nested = pa.array(
        np.concatenate(
            [np.zeros(0, np.float32), *(matrix.ravel() for matrix in matrices)]
        )
    )
    for lengths in np.repeat(widths, box_counts), box_counts, [len(matrices)]:
        nested = pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), nested)
    return nested


def _peak_memory_mb() -> float:
    return resource.getrusage(resource.RUSAGE_SELF).ru_maxrss / (
        2**20 if sys.platform == "darwin" else 2**10
    )


def _detect_range(
    video_id: str,
    start: int,
    frame_batches: Iterable[np.ndarray],
    detector: Detector,
    max_overlap: float | None,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch of frames. On the first error, yield an error row and stop."""

    def build_row(matrices: pa.Array, **stats) -> pa.RecordBatch:
        stats_batch = pa.RecordBatch.from_pylist(
            [{"video_id": video_id, **stats}], to_arrow_schema(_BATCH_STATS_SCHEMA)
        )
        return stats_batch.append_column("matrices", matrices)

    started_at = time.perf_counter()
    try:
        for frames in frame_batches:
            read_at = time.perf_counter()
            output = detector(frames)
            detected_at = time.perf_counter()
            matrices = [np.asarray(matrix, np.float32) for matrix in output]
            if max_overlap is not None:
                matrices = [
                    non_max_suppression(matrix, max_overlap) for matrix in matrices
                ]
            nested, decoded_at = _to_nested_array(matrices), time.perf_counter()
            yield build_row(
                nested,
                start=start,
                frame_count=len(frames),
                box_count=sum(map(len, matrices)),
                detect_s=detected_at - read_at,
                decode_s=decoded_at - detected_at,
                total_s=decoded_at - started_at,
                rss_mb=_peak_memory_mb(),
            )
            start, started_at = start + len(frames), time.perf_counter()
    except (ImportError, MemoryError):
        # These indicate a problem with the executor, not the video.
        raise
    except Exception as error:
        yield build_row(
            _to_nested_array([]),
            start=start,
            frame_count=0,
            box_count=0,
            error=f"{type(error).__name__}: {error}",
        )


def detect_in_clips(
    clips: DataFrame,
    detector: Detector,
    max_overlap: float | None = None,
    batch_size: int = DETECTOR_BATCH_SIZE,
) -> DataFrame:
    """Run the detector on decoded greyscale clips, applying non-maximum suppression if `max_overlap` is set."""

    def detect_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for chunk, pixels in zip(
                batch.drop_columns("pixels").to_pylist(), batch["pixels"]
            ):
                frames = np.frombuffer(pixels.as_buffer(), np.uint8).reshape(
                    -1, chunk["height"], chunk["width"]
                )
                rows += _detect_range(
                    chunk["video_id"], chunk["start"], [frames], detector, max_overlap
                )
            yield pa.concat_batches(rows)

    frame_bytes = F.col("width") * F.col("height")
    pixels = F.substring(
        "content", F.col("start") * frame_bytes + 1, F.col("count") * frame_bytes
    )
    chunks = _split_frame_ranges(
        clips.withColumn("frame_total", complete_frame_count()), batch_size
    ).select("video_id", "start", "width", "height", pixels.alias("pixels"))
    # Shuffle pixel data only if there are too few input files for full parallelism.
    if len(clips.inputFiles()) < task_count(clips.sparkSession):
        chunks = spread(chunks, "video_id", "start")
    return chunks.mapInArrow(detect_partition, BATCH_SCHEMA)


def with_frame_total(videos: DataFrame, reader: VideoReader) -> DataFrame:
    """Add `frame_total` from the header of each `video_path`, or 0 if the file cannot be opened."""

    def read_frame_total(path: str | None) -> int:
        try:
            return reader.frame_total(path) if path else 0
        except (ImportError, MemoryError):
            raise
        except Exception:
            return 0

    def read_frame_totals(paths: pa.Array) -> pa.Array:
        return pa.array(map(read_frame_total, paths.to_pylist()), pa.int32())

    # Mark the UDF nondeterministic so that filters on its result don't open every file a second time.
    frame_total_udf = F.arrow_udf(read_frame_totals, "int").asNondeterministic()
    return spread(videos, "video_path").withColumn(
        "frame_total", frame_total_udf("video_path")
    )


def detect_in_recordings(
    videos: DataFrame,
    reader: VideoReader,
    detector: Detector,
    max_overlap: float | None = None,
    batch_size: int = DETECTOR_BATCH_SIZE,
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Run the detector on the video files returned by `with_frame_total`. Each task decodes its own frame ranges."""

    def read_frame_batches(chunk: dict) -> Iterator[np.ndarray]:
        # A header may understate the frame count, so the last range reads to the end of the file.
        is_last = chunk["start"] + chunk["count"] == chunk["frame_total"]
        frames = islice(
            reader.frames(chunk["video_path"], chunk["start"]),
            None if is_last else chunk["count"],
        )
        yield from map(np.stack, batched(frames, batch_size))

    def detect_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                yield from _detect_range(
                    chunk["video_id"],
                    chunk["start"],
                    read_frame_batches(chunk),
                    detector,
                    max_overlap,
                )

    chunks = _split_frame_ranges(
        videos.select("video_id", "video_path", "frame_total"), block
    )
    return spread(chunks, "video_id", "start").mapInArrow(
        detect_partition, BATCH_SCHEMA
    )


def raw_frames(batches: DataFrame) -> DataFrame:
    """Explode batches into TRACKER_FRAMES rows, dropping frames with no detections."""
    frames = batches.select(
        "video_id", "start", F.posexplode("matrices").alias("place", "raw")
    )
    frame_id = (F.col("start") + F.col("place")).alias("frame_id")
    return frames.where(F.size("raw") > 0).select("video_id", frame_id, "raw")


def _summarise_outcomes(
    videos: DataFrame, batches: DataFrame, is_truncated: Column
) -> DataFrame:
    totals = batches.groupBy("video_id").agg(
        F.sum("frame_count").alias("frames_read"),
        F.sum("box_count").alias("boxes"),
        F.min("error").alias("error"),
    )
    outcome = (
        F.when(F.col("error").isNotNull(), FAILED)
        .when(F.col("frames_read") == 0, UNREADABLE)
        .when(is_truncated, CUT_OFF)
        .otherwise(COMPLETE)
    )
    video_stats = videos.join(totals, "video_id", "left").fillna(
        0, ["frames_read", "boxes"]
    )
    return video_stats.select(
        "video_id",
        outcome.alias("outcome"),
        "frame_total",
        "frames_read",
        "boxes",
        "error",
    )


def clip_outcomes(clips: DataFrame, batches: DataFrame) -> DataFrame:
    """Return each clip's outcome, counts and error. CUT_OFF means it ends with a partial frame."""
    trailing_bytes = F.octet_length("content") % _frame_bytes()
    sizes = clips.select(
        "video_id",
        complete_frame_count().alias("frame_total"),
        trailing_bytes.alias("spare"),
    )
    return _summarise_outcomes(sizes, batches, F.col("spare") > 0)


def recording_outcomes(videos: DataFrame, batches: DataFrame) -> DataFrame:
    """Return each recording's outcome, counts and error. CUT_OFF means over HEADER_TOLERANCE frames are missing."""
    return _summarise_outcomes(
        videos, batches, F.col("frames_read") < F.col("frame_total") - HEADER_TOLERANCE
    )
