"""Object detectors: a simple brightness-threshold detector and a wrapper for user-supplied ONNX models."""

import ast
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from lanewise.conventions import IMAGE_SIZE
from lanewise.errors import ModelNotFoundError
from lanewise.sources.listings import open_location
from lanewise.vision.labelling import label_connected_components

# Takes uint8 images of shape (frames, height, width) or (frames, height, width, 3) and returns one
# matrix per image, with rows of x_min, y_min, x_max, y_max, confidence and class id. Coordinates are
# scaled to IMAGE_SIZE. Detectors are pickled and sent to executors, so they should load weights lazily.
Detector = Callable[[np.ndarray], Sequence[np.ndarray]]


def _split_by_frame(
    frames: np.ndarray, rows: np.ndarray, frame_count: int
) -> list[np.ndarray]:
    return np.split(rows, np.searchsorted(frames, np.arange(1, frame_count)))


def bright_regions(
    pictures: np.ndarray, threshold: int = 128, min_pixels: int = 4, class_id: int = 0
) -> list[np.ndarray]:
    """Return single-class bounding boxes for the 4-connected bright regions of greyscale images.

    Confidence is the region's mean brightness, scaled to [0, 1].
    """
    frame_count, height, width = pictures.shape
    is_bright = pictures >= threshold
    is_run_start = is_bright.copy()
    is_run_start[:, :, 1:] &= ~is_bright[:, :, :-1]
    run_ids = np.cumsum(is_run_start).reshape(pictures.shape) - 1
    adjacent = is_bright[:, 1:] & is_bright[:, :-1]
    labels = label_connected_components(
        int(is_run_start.sum()), run_ids[:, 1:][adjacent], run_ids[:, :-1][adjacent]
    )

    region_ids = labels[run_ids[is_bright]]
    order = np.argsort(region_ids, kind="stable")
    _, starts, pixel_counts = np.unique(
        region_ids[order], return_index=True, return_counts=True
    )
    frame, row, column = (axis[order] for axis in np.nonzero(is_bright))
    boxes = np.column_stack(
        [
            np.minimum.reduceat(column, starts) * IMAGE_SIZE / width,
            row[starts] * IMAGE_SIZE / height,
            (np.maximum.reduceat(column, starts) + 1) * IMAGE_SIZE / width,
            (np.maximum.reduceat(row, starts) + 1) * IMAGE_SIZE / height,
            np.add.reduceat(pictures[is_bright][order].astype(np.int64), starts)
            / pixel_counts
            / 255,
            np.full(len(starts), class_id),
        ]
    )
    is_large_enough = pixel_counts >= min_pixels
    return _split_by_frame(
        frame[starts][is_large_enough], boxes[is_large_enough], frame_count
    )


def resize(planes: np.ndarray, size: int = IMAGE_SIZE) -> np.ndarray:
    """Resize the last two axes to size x size with bilinear interpolation, returning float32."""
    planes = planes.astype(np.float32)
    for axis in (-1, -2):
        last_index = planes.shape[axis] - 1
        source_coords = np.clip(
            (np.arange(size) + 0.5) * (last_index + 1) / size - 0.5, 0, last_index
        )
        lower_indices = source_coords.astype(int)
        weight = (
            (source_coords - lower_indices)
            .astype(np.float32)
            .reshape(-1, *[1] * (-1 - axis))
        )
        slope = np.diff(planes, axis=axis, append=planes.take([last_index], axis)).take(
            lower_indices, axis
        )
        slope *= weight
        slope += planes.take(lower_indices, axis)
        planes = slope
    return planes


def decode_head(output: np.ndarray, min_confidence: float) -> list[np.ndarray]:
    """Decode boxes from model output of shape (frames, 4 + classes, anchors): centre, size and class scores."""
    confidence = output[:, 4:].max(axis=1)
    frame, anchor = np.nonzero(confidence >= min_confidence)
    preds = output[frame, :, anchor]
    corners = np.hstack(
        [preds[:, :2] - preds[:, 2:4] / 2, preds[:, :2] + preds[:, 2:4] / 2]
    ).clip(0, IMAGE_SIZE)
    boxes = np.column_stack(
        [corners, confidence[frame, anchor], preds[:, 4:].argmax(axis=1)]
    )
    return _split_by_frame(frame, boxes, len(output))


@dataclass(frozen=True)
class OnnxDetector:
    """Detector backed by a pretrained ONNX model on shared storage, loaded once per task.

    The model takes values in [0, 1] with shape (frames, 1 or 3 channels, 480, 480) and returns the format
    `decode_head` expects. A missing model file raises on construction, before any video is read.
    """

    model_path: str
    min_confidence: float = 0.1
    providers: Sequence[str] = ("CPUExecutionProvider",)

    def __post_init__(self) -> None:
        file_system, path = open_location(self.model_path)
        if not file_system.get_file_info(path).is_file:
            raise ModelNotFoundError(f"No model at {self.model_path}")

    def class_names(self) -> dict[int, str]:
        """Return class names by id from the model's `names` metadata (list or dict), or an empty dict if absent."""
        names = ast.literal_eval(
            self._load().get_modelmeta().custom_metadata_map.get("names", "{}")
        )
        return {
            int(index): name
            for index, name in (
                names.items() if isinstance(names, dict) else enumerate(names)
            )
        }

    def _load(self):
        import onnxruntime

        file_system, path = open_location(self.model_path)
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        with file_system.open_input_stream(path) as model_file:
            return onnxruntime.InferenceSession(
                model_file.read(), options, providers=list(self.providers)
            )

    @cached_property
    def _session(self):
        return self._load()

    def __call__(self, pictures: np.ndarray) -> list[np.ndarray]:
        model_input = self._session.get_inputs()[0]
        batch_size, channels = model_input.shape[:2]
        planes = (
            pictures[:, None] if pictures.ndim == 3 else pictures.transpose(0, 3, 1, 2)
        )
        if planes.shape[1] > channels:
            planes = planes.mean(axis=1, keepdims=True)
        # Zero-pad the last batch if the model has a fixed batch size.
        batch_size = batch_size if isinstance(batch_size, int) else len(pictures)
        padded = np.zeros(
            (
                len(pictures) + -len(pictures) % batch_size,
                channels,
                IMAGE_SIZE,
                IMAGE_SIZE,
            ),
            np.float32,
        )
        padded[: len(pictures)] = resize(planes / 255)
        batches = np.split(padded, len(padded) // batch_size)
        outputs = [
            self._session.run(None, {model_input.name: batch})[0] for batch in batches
        ]
        return decode_head(
            np.concatenate(outputs)[: len(pictures)], self.min_confidence
        )
