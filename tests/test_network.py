"""Test the ONNX detector using a fake session that validates input shapes like the real runtime."""

import sys
from types import SimpleNamespace

import numpy as np
import pytest

from lanewise import cli
from lanewise.errors import ModelNotFoundError
from lanewise.vision.detectors import OnnxDetector


@pytest.fixture
def network(tmp_path, monkeypatch):
    """Return a factory for fake model files that detect one box per image, with channel means as class scores."""

    def make_model(batch="frames", channels=3, **metadata) -> str:
        def run(output_names, input_feed):
            images = input_feed["images"]
            assert images.shape == (
                len(images) if batch == "frames" else batch,
                channels,
                480,
                480,
            )
            assert images.dtype == np.float32
            return [
                np.hstack([np.full((len(images), 4), 100), images.mean(axis=(2, 3))])[
                    :, :, None
                ]
            ]

        session = SimpleNamespace(
            run=run,
            get_inputs=lambda: [
                SimpleNamespace(name="images", shape=[batch, channels, 480, 480])
            ],
            get_modelmeta=lambda: SimpleNamespace(custom_metadata_map=metadata),
        )
        runtime = SimpleNamespace(
            SessionOptions=SimpleNamespace, InferenceSession=lambda *_, **__: session
        )
        monkeypatch.setitem(sys.modules, "onnxruntime", runtime)
        (tmp_path / "model.onnx").touch()
        return str(tmp_path / "model.onnx")

    return make_model


@pytest.mark.parametrize("batch", ["frames", 1, 2, 16])
def test_detector_handles_rgb_images_with_any_model_batch_size(network, batch):
    rgb_images = np.broadcast_to(
        np.diag([255, 204, 153]).astype(np.uint8)[:, None, None], (3, 4, 6, 3)
    )
    detections = OnnxDetector(network(batch))(rgb_images)
    expected = [
        [[50, 50, 150, 150, confidence, class_id]]
        for class_id, confidence in enumerate([1, 0.8, 0.6])
    ]
    np.testing.assert_allclose(detections, expected, rtol=1e-4)


@pytest.mark.parametrize(
    "channels, picture",
    [(3, np.full((2, 2), 102)), (1, np.full((2, 2, 3), [0, 51, 255]))],
)
def test_images_are_converted_to_model_channel_count(network, channels, picture):
    [[box]] = OnnxDetector(network(channels=channels))(picture.astype(np.uint8)[None])
    assert box[4] == pytest.approx(0.4, rel=1e-4)


@pytest.mark.parametrize(
    "names",
    ["{0: 'tram', 1: 'vélo'}", '{"0": "tram", "1": "vélo"}', '["tram", "vélo"]'],
)
def test_class_names_are_read_from_model_metadata(network, names):
    assert OnnxDetector(network(names=names)).class_names() == {0: "tram", 1: "vélo"}
    assert OnnxDetector(network()).class_names() == {}


def test_cli_prefers_model_class_names(spark, network, monkeypatch):
    monkeypatch.setattr(
        cli,
        "detector_output",
        lambda reader, detector, classes, **_: (detector, classes.collect()),
    )
    detector, classes = cli.JobContext(
        spark, SimpleNamespace(model=network(names="['tram']"), keep_cut_off=False)
    ).boxes
    assert detector.model_path.startswith("file:") and classes == [(0, "tram")]


def test_missing_model_raises_on_init(tmp_path):
    with pytest.raises(ModelNotFoundError, match="absent.onnx"):
        OnnxDetector(str(tmp_path / "absent.onnx"))
