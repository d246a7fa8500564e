"""Access to the frames of recording files."""

from collections.abc import Iterator
from typing import Protocol

import numpy as np


class VideoReader(Protocol):
    """Opens recordings inside a task. Implement it for codecs or stores of your own."""

    def frame_total(self, path: str) -> int:
        """About how many frames there are, to share them out; 0 only if the file cannot be opened."""

    def frames(self, path: str, start: int) -> Iterator[np.ndarray]:
        """The pictures from frame `start` to the end, each decoded only when it is asked for."""


class OpenCvReader:
    """Reads whatever OpenCV can open, as RGB. Needs the cv2 package on the executors."""

    def frame_total(self, path: str) -> int:
        import cv2

        video = cv2.VideoCapture(path)
        try:
            return (
                max(int(video.get(cv2.CAP_PROP_FRAME_COUNT)), 1)
                if video.isOpened()
                else 0
            )
        finally:
            video.release()

    def frames(self, path: str, start: int) -> Iterator[np.ndarray]:
        import cv2

        video = cv2.VideoCapture(path)
        try:
            video.set(cv2.CAP_PROP_POS_FRAMES, start)
            while True:
                was_read, picture = video.read()
                if not was_read:
                    return
                yield picture[:, :, ::-1]
        finally:
            video.release()
