"""Distributed assignment of track ids to boxes, for videos of any length.

A tracker must process frames in order, but only looks back a few frames. Videos are therefore split
into blocks that are tracked in parallel, each prefixed with a lookback window of preceding frames. The
part of a track within one block is a fragment. A fragment that includes a lookback box continues the
fragment containing that box in the previous block, and these chains are resolved with joins.

A stateful tracker can only estimate the active tracks and their motion from the lookback window. Each
estimate is compared with the previous block's actual final state, and mismatched blocks are retracked
from that state until none remain. The result is the same as tracking the whole video sequentially.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lanewise.conventions import CORNER_COLUMNS
from lanewise.functions.geometry import has_area
from lanewise.functions.numbers import is_number
from lanewise.operators.components import connected_components
from lanewise.operators.frames import box_key
from lanewise.operators.sequences import (
    BLOCK_SIZE,
    block_index,
    explode_overlapping_blocks,
    with_row_number,
)
from lanewise.schemas import DOUBLE, LONG, record
from lanewise.session import spread
from lanewise.sources.storage import materialise, materialise_as_table
from lanewise.vision.trackers import NO_TRACK, StatefulTracker, Tracker

# Blocks are batched into tracker calls of roughly this many boxes.
BOXES_PER_CALL = 250_000

# A stateful tracker's lookback is this multiple of its memory, so its filter converges regardless of initial state.
WARM_UP_FACTOR = 5
# State differences below this tolerance are treated as rounding error.
STATE_TOLERANCE = 1e-9

_VIDEO_BLOCK = ["video_id", "block"]
_STATE = ArrayType(DOUBLE)


def assign_tracks(
    boxes: DataFrame,
    tracker: Tracker,
    block: int = BLOCK_SIZE,
    boxes_per_call: int = BOXES_PER_CALL,
) -> DataFrame:
    """Return positive-area boxes with `new_track_id`, numbering each video's tracks in order of first appearance.

    The id is null for boxes that the tracker does not assign to a track.
    """
    if tracker.memory > block:
        raise ValueError("A block must be at least as long as the tracker's memory.")
    keyed = boxes.filter(has_area()).withColumn("key", box_key())
    fragments = _assign_fragments(keyed, tracker, block, boxes_per_call)
    roots = connected_components(
        _link_fragments(fragments, tracker.memory, block)
    ).withColumnRenamed("node", "fragment")

    first_boxes = fragments.filter(F.col("key") == F.col("fragment")).select(
        "video_id", "fragment", "frame_id"
    )
    first_boxes = materialise(first_boxes.join(roots, ["video_id", "fragment"], "left"))
    starts = first_boxes.filter(F.col("root").isNull()).select(
        "video_id", F.col("fragment").alias("root"), "frame_id"
    )
    root_ids = with_row_number(
        starts, ["video_id"], "frame_id", "new_track_id", tiebreak=["root"], block=block
    )
    # Join ids to boxes by fragment rather than by track, so no join key spans more than one block.
    track_ids = first_boxes.select(
        "video_id", "fragment", F.coalesce("root", "fragment").alias("root")
    ).join(root_ids.drop("frame_id"), ["video_id", "root"])
    return fragments.join(track_ids, ["video_id", "fragment"], "left").select(
        *boxes.columns, "new_track_id"
    )


def measure_track_agreement(retracked: DataFrame) -> DataFrame:
    """Measure per-video agreement between `new_track_id` and the stored `track_id`, over boxes that have both.

    `purity` is the fraction of boxes that belong to their new track's most frequent stored track; it drops
    when objects are merged. `completeness` is the converse, and drops when objects are split.
    """
    pair_counts = materialise(
        retracked.filter(is_number("track_id") & F.col("new_track_id").isNotNull())
        .groupBy("video_id", "track_id", "new_track_id")
        .count()
    )

    def compute_agreement(id_col: str, count_name: str, metric_name: str) -> DataFrame:
        tracks = pair_counts.groupBy("video_id", id_col).agg(
            F.max("count").alias("main"), F.sum("count").alias("boxes")
        )
        return tracks.groupBy("video_id").agg(
            F.sum("boxes").alias("box_count"),
            F.count("*").alias(count_name),
            (F.sum("main") / F.sum("boxes")).alias(metric_name),
        )

    completeness = compute_agreement("track_id", "stored_tracks", "completeness")
    purity = compute_agreement("new_track_id", "new_tracks", "purity").drop("box_count")
    metrics = completeness.join(purity, "video_id")
    return metrics.select(
        "video_id", "box_count", "stored_tracks", "new_tracks", "purity", "completeness"
    )


def _link_fragments(fragments: DataFrame, memory: int, block: int) -> DataFrame:
    """Return edges from each fragment `a` to the fragment `b` that continues it in the next block."""
    in_overlap = block_index(
        F.col("frame_id").cast("long") + memory, block
    ) > block_index("frame_id", block)
    predecessors = fragments.filter(in_overlap & F.col("fragment").isNotNull()).select(
        "video_id", F.col("key").alias("continues"), F.col("fragment").alias("a")
    )
    # If several fragments share a predecessor, choose the one that continues from its latest box.
    return (
        fragments.join(predecessors, ["video_id", "continues"])
        .groupBy("video_id", "a")
        .agg(F.max_by("fragment", "continues").alias("b"))
    )


def _is_in_own_block(block: int) -> Column:
    """Check whether a box is in its original block rather than copied into a later block's lookback window."""
    return F.col("block") == block_index("frame_id", block)


def _assign_fragments(
    boxes: DataFrame, tracker: Tracker, block: int, boxes_per_call: int
) -> DataFrame:
    """Add `fragment`, the key of the first box in each box's fragment.

    That first box also gets `continues`, the key of the fragment's last lookback box, if it has one.
    """
    is_stateful = isinstance(tracker, StatefulTracker)
    lookback = (
        min(WARM_UP_FACTOR * tracker.memory, block) if is_stateful else tracker.memory
    )
    blocked = boxes.withColumn(
        "block", explode_overlapping_blocks("frame_id", lookback, block)
    )
    blocked = blocked.withColumn("state", F.lit(None).cast(_STATE))

    def run_tracker(df: DataFrame, warm_up: bool) -> DataFrame:
        def track_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for blocks in _rebatch_by_block(batches, boxes_per_call):
                blocks = (
                    _with_estimated_states(blocks, tracker, block)
                    if warm_up
                    else blocks
                )
                if len(blocks):
                    yield from _track_blocks(blocks, tracker, block).to_batches()

        sorted_boxes = spread(df, *_VIDEO_BLOCK).sortWithinPartitions(
            *_VIDEO_BLOCK, "key"
        )
        tracked = sorted_boxes.mapInArrow(
            track_partition, record(df.schema, fragment=LONG, continues=LONG)
        )
        return materialise_as_table(tracked, "fragments")

    first_pass = run_tracker(blocked, warm_up=is_stateful)
    if not is_stateful:
        return first_pass.filter(_is_in_own_block(block))
    return _retrack_mismatched_blocks(
        first_pass,
        lambda df: run_tracker(df.select(*blocked.columns), warm_up=False),
        block,
    )


def _retrack_mismatched_blocks(
    first_pass: DataFrame, retrack: Callable[[DataFrame], DataFrame], block: int
) -> DataFrame:
    """Retrack blocks with a mismatched initial state and return all boxes except lookback copies.

    Each iteration finalises at least one block per affected video.
    """
    has_state = F.col("state").isNotNull()
    in_own_block = _is_in_own_block(block)
    boxes = first_pass.filter(in_own_block).withColumn(
        "state", F.lit(None).cast(_STATE)
    )
    boundary_states = first_pass.filter(has_state)
    corrections = boxes.limit(0)

    def replace_blocks(
        df: DataFrame, block_keys: DataFrame, updates: DataFrame
    ) -> DataFrame:
        return df.join(block_keys, _VIDEO_BLOCK, "left_anti").unionByName(updates)

    while True:
        actual = boundary_states.filter(in_own_block).withColumn(
            "block", F.col("block") + 1
        )
        mismatched = materialise_as_table(
            _find_state_mismatches(actual, boundary_states.filter(~in_own_block)),
            "wrong-starts",
        )
        if mismatched.isEmpty():
            return replace_blocks(
                boxes, corrections.select(*_VIDEO_BLOCK).distinct(), corrections
            )
        retracked = retrack(
            boxes.unionByName(actual).join(mismatched, _VIDEO_BLOCK, "left_semi")
        )
        boundary_states = materialise(
            replace_blocks(boundary_states, mismatched, retracked.filter(has_state))
        )
        corrections = materialise(
            replace_blocks(corrections, mismatched, retracked.filter(in_own_block))
        )


def _find_state_mismatches(actual: DataFrame, assumed: DataFrame) -> DataFrame:
    """Return blocks whose initial active tracks and states differ from the previous block's final ones."""
    join_keys = [*_VIDEO_BLOCK, "key"]
    joined = actual.select(*join_keys, "state").join(
        assumed.select(*join_keys, F.col("state").alias("assumed")), join_keys, "full"
    )
    deviation = F.array_max(F.zip_with("state", "assumed", lambda x, y: F.abs(x - y)))
    return (
        joined.filter(deviation.isNull() | (deviation > STATE_TOLERANCE))
        .select(*_VIDEO_BLOCK)
        .distinct()
    )


def _block_numbers(boxes: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return each box's zero-based (video, block) group index. The input must be sorted."""
    video_ids = boxes["video_id"]
    is_new_block = np.asarray(pc.not_equal(video_ids[1:], video_ids[:-1])) | (
        np.diff(boxes["block"].to_numpy()) != 0
    )
    return np.concatenate([[0], np.cumsum(is_new_block)])


def _rebatch_by_block(
    batches: Iterator[pa.RecordBatch], min_boxes: int
) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables aligned to block boundaries."""
    buffer = []
    for batch in batches:
        if sum(map(len, buffer)) + len(batch) >= min_boxes and (
            split_index := int(_block_numbers(batch).argmax())
        ):
            yield pa.Table.from_batches([*buffer, batch[:split_index]])
            buffer = [batch[split_index:]]
        else:
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _offset_in_block(boxes: pa.Table, block: int) -> np.ndarray:
    return boxes["frame_id"].to_numpy() - boxes["block"].to_numpy() * block


def _concatenate_blocks(
    boxes: pa.Table, block: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build tracker inputs for several blocks on one timeline, separated by gaps that no track can span."""
    timeline = _block_numbers(boxes) * 3 * block + _offset_in_block(boxes, block)
    corners = np.column_stack(
        [boxes[name].to_numpy() for name in CORNER_COLUMNS]
    ).astype(np.float64)
    return (
        timeline,
        corners,
        (
            boxes["conf"].to_numpy()
            if "conf" in boxes.column_names
            else np.ones(len(boxes))
        ),
    )


def _extract_states(boxes: pa.Table, state_size: int) -> np.ndarray:
    states = np.full((len(boxes), state_size), np.nan)
    states[boxes["state"].is_valid().to_numpy()] = (
        pc.list_flatten(boxes["state"]).to_numpy().reshape(-1, state_size)
    )
    return states


def _with_states(
    boxes: pa.Table, states: np.ndarray, keep_mask: np.ndarray
) -> pa.Table:
    offsets = np.arange(0, states.size + 1, states.shape[1])
    state_array = pa.ListArray.from_arrays(
        offsets, states.ravel(), mask=pa.array(~keep_mask | np.isnan(states[:, 0]))
    )
    return boxes.set_column(boxes.column_names.index("state"), "state", state_array)


def _with_estimated_states(
    boxes: pa.Table, tracker: StatefulTracker, block: int
) -> pa.Table:
    """Estimate initial states from the lookback boxes, dropping all but the last lookback box of each active track."""
    offsets = _offset_in_block(boxes, block)
    states = _extract_states(boxes, tracker.state_size)
    if (is_lookback := offsets < 0).any():
        _, states[is_lookback] = tracker.resume(
            *_concatenate_blocks(boxes.filter(is_lookback), block), states[is_lookback]
        )
    estimated = _with_states(boxes, states, offsets >= -tracker.memory)
    return estimated.filter(~is_lookback | estimated["state"].is_valid().to_numpy())


def _track_blocks(boxes: pa.Table, tracker: Tracker, block: int) -> pa.Table:
    """Track several blocks in one call.

    Lookback boxes keep their initial state, and tracks still active at the end of a block get their final state.
    """
    offsets = _offset_in_block(boxes, block)
    in_own_block = offsets >= 0
    if isinstance(tracker, StatefulTracker):
        initial_states = _extract_states(boxes, tracker.state_size)
        labels, final_states = tracker.resume(
            *_concatenate_blocks(boxes, block), initial_states
        )
        at_boundary = ~in_own_block | (offsets >= block - tracker.memory)
        boxes = _with_states(
            boxes,
            np.where(in_own_block[:, None], final_states, initial_states),
            at_boundary,
        )
    else:
        labels = tracker(*_concatenate_blocks(boxes, block))

    keys = boxes["key"].to_numpy()
    is_tracked = labels != NO_TRACK
    first_keys = np.full(len(keys), np.iinfo(np.int64).max)
    last_lookback_keys = np.full(len(keys), -1)
    np.minimum.at(
        first_keys, labels[is_tracked & in_own_block], keys[is_tracked & in_own_block]
    )
    np.maximum.at(
        last_lookback_keys,
        labels[is_tracked & ~in_own_block],
        keys[is_tracked & ~in_own_block],
    )
    fragment = first_keys[labels]
    continues = last_lookback_keys[labels]
    labelled = boxes.append_column("fragment", pa.array(fragment, mask=~is_tracked))
    return labelled.append_column(
        "continues", pa.array(continues, mask=(fragment != keys) | (continues < 0))
    )
