"""Following objects through short blocks of frames."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol, runtime_checkable

import numpy as np

from lanewise.vision.labelling import label_connected_components
from lanewise.vision.matching import Boxes, match_by_iou

NO_TRACK = -1

# Takes the corners of an earlier and a later frame's boxes and returns (earlier index, later index)
# pairs in which no box occurs twice.
MatchingRule = Callable[[np.ndarray, np.ndarray], Iterable[tuple[int, int]]]


class Tracker(Protocol):
    """Runs inside a task. How it continues tracks depends only on the boxes of the last `memory` frames."""

    memory: int

    def __call__(
        self, frames: np.ndarray, corners: np.ndarray, confidences: np.ndarray
    ) -> np.ndarray:
        """For boxes in frame order, the index of the first box of each one's track, or NO_TRACK."""


@runtime_checkable
class StatefulTracker(Tracker, Protocol):
    """A tracker that also knows something of each track's whole past, as `state_size` numbers on its latest box."""

    state_size: int

    def resume(
        self,
        frames: np.ndarray,
        corners: np.ndarray,
        confidences: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Go on from the boxes that have `states`, each the end of a track so far; all other rows are NaN.

        Returns the labels, and the states of the boxes that then end their tracks.
        """


@dataclass(frozen=True)
class OverlapTracker:
    """Continues a box into the very next frame, where the best overlaps choose first."""

    min_overlap: float = 0.25
    memory = 1

    def __call__(
        self, frames: np.ndarray, corners: np.ndarray, confidences: np.ndarray
    ) -> np.ndarray:
        earlier, later = match_by_iou(
            Boxes(corners, frames + 1), Boxes(corners, frames), self.min_overlap
        )
        return label_connected_components(len(frames), earlier, later)


@dataclass(frozen=True)
class RuleTracker:
    """Continues a box into the very next frame by a matching rule of the user's own."""

    match: MatchingRule
    memory = 1

    def __call__(
        self, frames: np.ndarray, corners: np.ndarray, confidences: np.ndarray
    ) -> np.ndarray:
        labels = np.arange(len(frames))
        by_frame = np.split(np.arange(len(frames)), np.flatnonzero(np.diff(frames)) + 1)
        for earlier, later in pairwise(by_frame):
            if frames[later[0]] == frames[earlier[0]] + 1:
                for i, j in self.match(corners[earlier], corners[later]):
                    labels[later[j]] = labels[earlier[i]]
        return labels


@dataclass(frozen=True)
class PredictiveTracker:
    """Predicts where each object will be, and keeps its track through occlusions and weak boxes.

    Confident boxes are matched first and may start a track; weak ones may only continue a track
    that is left over (Zhang et al., 2022). Stretches of frames that are further apart than `memory`
    don't affect each other, so they all advance together, one frame per pass of the loop.
    """

    confident: float = 0.5
    min_overlap: float = 0.2
    min_weak_overlap: float = 0.3
    memory: int = 30
    state_size = 7

    def __call__(
        self, frames: np.ndarray, corners: np.ndarray, confidences: np.ndarray
    ) -> np.ndarray:
        return self.resume(
            frames,
            corners,
            confidences,
            np.full((len(frames), self.state_size), np.nan),
        )[0]

    def resume(
        self,
        frames: np.ndarray,
        corners: np.ndarray,
        confidences: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        is_new = np.isnan(states[:, 0])
        is_confident = confidences >= self.confident
        motion = _ConstantVelocityFilter(corners)
        motion.states[~is_new] = states[~is_new]
        labels = np.where(is_confident | ~is_new, np.arange(len(frames)), NO_TRACK)
        is_continued = np.zeros(len(frames), bool)
        stretch = np.cumsum(np.diff(frames, prepend=frames[0]) > self.memory)
        live = np.empty(0, dtype=int)
        for boxes in _iter_frames_in_lockstep(frames, stretch):
            now = np.full(stretch[-1] + 1, np.inf)
            now[stretch[boxes]] = frames[boxes]
            live = live[now[stretch[live]] - frames[live] <= self.memory]
            new = boxes[is_new[boxes]]
            strong = is_confident[new]
            for waiting, min_overlap in (new[strong], self.min_overlap), (
                new[~strong],
                self.min_weak_overlap,
            ):
                if len(live) and len(waiting):
                    elapsed = now[stretch[live]] - frames[live]
                    expected = Boxes(motion.predict(live, elapsed), stretch[live])
                    found, chosen = match_by_iou(
                        expected, Boxes(corners[waiting], stretch[waiting]), min_overlap
                    )
                    motion.correct(live[found], waiting[chosen], elapsed[found])
                    labels[waiting[chosen]] = labels[live[found]]
                    is_continued[live[found]] = True
                    live = np.delete(live, found)
            live = np.concatenate([live, boxes[labels[boxes] != NO_TRACK]])
        motion.states[is_continued | (labels == NO_TRACK)] = np.nan
        return labels, motion.states


def _iter_frames_in_lockstep(
    frames: np.ndarray, stretch: np.ndarray
) -> Iterator[np.ndarray]:
    """The boxes of every stretch's first frame, then those of every second frame, and so on."""
    frame_no = np.cumsum(np.diff(frames, prepend=frames[0]) > 0)
    step = frame_no - frame_no[np.searchsorted(stretch, stretch)]
    yield from np.split(
        np.argsort(step, kind="stable"), np.cumsum(np.bincount(step))[:-1]
    )


class _ConstantVelocityFilter:
    """A Kalman filter for box centres. A track's state is kept under the index of its latest box."""

    # Variances relative to that of a measured centre: of a new track's velocity, and of the
    # change in velocity per frame.
    INITIAL_VARIANCE = 100.0
    DRIFT_VARIANCE = 0.05

    def __init__(self, corners: np.ndarray) -> None:
        self.half_size = (corners[:, 2:] - corners[:, :2]) / 2
        self.states = np.tile(
            [0.0, 0.0, 0.0, 0.0, 1.0, 0.0, self.INITIAL_VARIANCE], (len(corners), 1)
        )
        self.centre, self.velocity, self.covariance = np.split(
            self.states, [2, 4], axis=1
        )
        self.centre[:] = (corners[:, :2] + corners[:, 2:]) / 2

    def predict(self, boxes: np.ndarray, elapsed: np.ndarray) -> np.ndarray:
        """The corners that the objects of `boxes` should have after `elapsed` frames."""
        centre = self._expected_centre(boxes, elapsed)
        return np.hstack(
            [centre - self.half_size[boxes], centre + self.half_size[boxes]]
        )

    def correct(self, old: np.ndarray, new: np.ndarray, elapsed: np.ndarray) -> None:
        """Carry the state of the `old` boxes over to the `new` ones that continue them."""
        of_centre, of_both, of_velocity = self.covariance[old].T
        drift = self.DRIFT_VARIANCE * elapsed
        of_centre = of_centre + elapsed * (
            2 * of_both + elapsed * (of_velocity + drift / 3)
        )
        of_both = of_both + elapsed * (of_velocity + drift / 2)
        centre_gain = of_centre / (of_centre + 1)
        velocity_gain = of_both / (of_centre + 1)
        of_velocity = of_velocity + drift - velocity_gain * of_both

        expected = self._expected_centre(old, elapsed)
        surprise = self.centre[new] - expected
        self.centre[new] = expected + centre_gain[:, None] * surprise
        self.velocity[new] = self.velocity[old] + velocity_gain[:, None] * surprise
        self.covariance[new] = np.column_stack(
            [centre_gain, velocity_gain, of_velocity]
        )

    def _expected_centre(self, boxes: np.ndarray, elapsed: np.ndarray) -> np.ndarray:
        return self.centre[boxes] + self.velocity[boxes] * elapsed[:, None]
