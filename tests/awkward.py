"""Generate a small, fully synthetic dataset of edge cases and malformed records."""

import datetime
import random
from pathlib import Path

import numpy as np

from lanewise.conventions import CORNER_COLUMNS
from tests import building
from tests.building import DATE, EXPECTED_FIELDS, INF, NAN, NINE, NOON, TEN

MAX_FRAME_ID = 2**31 - 1
CLEAN_DATE = "05-03-2026"
VIDEOS = [
    ("camera1", DATE, NINE),
    ("camera1", DATE, TEN),
    ("caméra 2", DATE, NINE),
    ("camera1", "27-02-2026", NINE),
    ("001", "27-02-2026", TEN),
    ("camera1", "31-02-2026", NINE),
    ("camera1", "01-03-2026", "11:00_12:00"),
    ("a=b%20", "01-03-2026", NINE),
]

# Synthetic message payloads that are intentionally malformed.
MALFORMED_MESSAGES = [
    None,
    b"",
    b"null",
    b"ping",
    b"\xff\xfe{}",
    b'"text"',
    building.message()[:-1],
    building.message()[:40],
    building.message() + b" trailing",
    building.message() + building.message(),
    building.message() + b"," + building.message(),
    building.message() + b'],"complete":false}',
    b"[" + building.message() + b"]",
    building.message().replace(b'"', b"'"),
    building.message(note="x").replace(b'"x"', b'"\xc3\x28"'),
    building.message(note="x").replace(b'"x"', b'"\\q"'),
]


def _random_trajectories(rng: random.Random, start: int) -> list[tuple[int, dict]]:
    """Generate (frame id, box) pairs near `start` for moving and parked objects, with gaps and id switches."""
    boxes = []
    for track in range(1, 15):
        frame_id = start + rng.randrange(60)
        lane = rng.choice([90, 100, 110, 300])
        speed = rng.choice([-9, 9]) if lane == 300 else (-9 if track == 3 else 9)
        x = 240 - speed * 24
        true_class = rng.choice(["car", "car", "van", "vélo"])
        for step in range(rng.choice([1, 9, 50, 50, 50])):
            x += 0 if track % 7 == 0 else speed + rng.choice([-0.25, 0, 0.25])
            frame_id += rng.choice([1] * 40 + [2, 5, 6, 30, 31])
            track_id = float(track + 100 * (step > 25 and track % 4 == 0))
            class_name = (
                true_class
                if rng.random() < 0.9
                else rng.choice(["Car", "car ", "", None])
            )
            conf = rng.choice([0.25, 0.5, 0.75, 0.875, 0.9375, 0.125])
            boxes.append(
                (
                    frame_id,
                    building.box(
                        x, lane, track_id=track_id, class_name=class_name, conf=conf
                    ),
                )
            )
    return boxes


def _corrupt_box(rng: random.Random, box: dict) -> dict:
    edge_cases = {
        "x_min": [None, NAN, -INF, -4.0, 470.0],
        "y_max": [None, NAN, INF, 960.0],
        "track_id": [None, NAN, NAN, 0.0, -0.0, 2.0],
        "conf": [None, NAN, INF, 1.5, 0.0, 1.0],
    }
    return {
        **box,
        **{
            name: rng.choice(values)
            for name, values in edge_cases.items()
            if rng.random() < 0.02
        },
    }


def _random_boxes(rng: random.Random, video_index: int) -> list[tuple[int, dict]]:
    start = [1750, 8950, 0, MAX_FRAME_ID - 400][video_index % 4]
    boxes = _random_trajectories(rng, start)
    if video_index == 0:
        parked_frames = [*range(0, 5500, 5), *range(5531, 7300, 30)]
        boxes += [
            (f, building.box(400 + rng.choice([0, 0.25]), 400, track_id=50.0))
            for f in parked_frames
        ]
    if video_index == 3:
        boxes += [
            (MAX_FRAME_ID - offset, building.box(238 + offset, track_id=60.0))
            for offset in range(5)
        ]
    boxes += [
        (frame_id, {**box, "x_max": box["x_max"] + 2})
        for frame_id, box in rng.sample(boxes, 12)
    ]
    return [(frame_id, _corrupt_box(rng, box)) for frame_id, box in boxes]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 20) + rows[:1] * 30
    return rng.sample(rows, len(rows))


def _group_by_frame(boxes: list[tuple[int, dict]]) -> dict[int, list]:
    frames = {}
    for frame_id, box in boxes:
        frames.setdefault(frame_id, []).append(box)
    return frames


def detections(rng: random.Random) -> list[dict]:
    rows = []
    for video_index, (camera, date, period) in enumerate(VIDEOS):
        for frame_id, box in _random_boxes(rng, video_index):
            velocity = rng.choice(
                [0.0, -0.0, 0.3, -0.3, 0.3, None] + [NAN, INF] * (video_index == 2)
            )
            motion = {
                "x_delta": rng.choice([9.0, 0.0, None]),
                "x_velocity": velocity,
                "confiance": box["conf"],
            }
            row = building.make_detection(
                frame_id, camera=camera, date=date, period=period, **box, **motion
            )
            if rng.random() < 0.02:
                unknown_video = {"video_id": f"stray{frame_id // 10**6}"}
                row |= rng.choice(
                    [{"camera": None}, {"camera": ""}, {"period": None}, unknown_video]
                )
            rows.append(row)
    clean_videos = [("camera1", NINE), ("caméra 2", TEN), ("silent", TEN)]
    rows += [
        building.make_detection(camera=camera, date=CLEAN_DATE, period=period)
        for camera, period in clean_videos
    ]
    rows += [
        building.make_detection(date="06-03-2026", track_id=None),
        building.make_detection(date="07-03-2026", class_name=None),
        building.make_detection(date="08-03-2026", video_id="a__b_"),
        building.make_detection(date="2026-03-09", video_id=""),
    ]
    return _with_duplicates(rng, rows)


def nested_frames(rng: random.Random) -> list[dict]:
    rows = []
    for video_index, video in enumerate([*VIDEOS[:4], ("camera1", "04-03-2026", TEN)]):
        for frame_id, boxes in _group_by_frame(_random_boxes(rng, video_index)).items():
            boxes = rng.choice([boxes] * 30 + [None, [], [None], [None, *boxes]])
            timestamp = datetime.datetime(2026, 3, 2, 23, 50) + datetime.timedelta(
                seconds=frame_id % 9000 / 4
            )
            rows.append(
                building.frame(frame_id, boxes, "_".join(video), timestamp.isoformat())
            )
    rows.append(
        building.frame(
            7, [building.box(track_id=None)], f"camera1_{CLEAN_DATE}_{NINE}", "soon"
        )
    )
    return _with_duplicates(rng, rows)


def tracker_frames(rng: random.Random) -> list[dict]:
    rows = []
    for video_index, (camera, date, period) in enumerate(
        [*VIDEOS[:3], ("camera1", "04-03-2026", TEN), VIDEOS[4]]
    ):
        for frame_id, boxes in _group_by_frame(
            _random_trajectories(rng, [1750, 0][video_index % 2])
        ).items():
            fields = [*CORNER_COLUMNS, "track_id", "conf"]
            matrix = [
                [*(box[name] for name in fields), rng.choice([0, 1.9, -0.5, 99])]
                for box in boxes
            ]
            untracked = [row[:4] + row[5:] for row in matrix]
            raw = rng.choice(
                [matrix] * 20
                + [untracked] * 3
                + [None, [], [[]], [[1.0] * 5], [[1.0] * 8]]
            )
            rows.append(
                {
                    **building.make_raw_frame(
                        frame_id, camera=camera, date=date, period=period
                    ),
                    "raw": raw,
                }
            )
    rows.append(building.make_raw_frame(3, date="03-03-2026"))
    return _with_duplicates(rng, rows)


def manifest_log(rng: random.Random) -> list[dict]:
    videos = [
        *VIDEOS,
        ("camera1", "04-03-2026", TEN),
        ("camera1", "03-03-2026", NINE),
        ("camera1", "03-03-2026", TEN),
    ]
    messages = [
        (f"{camera}_data", building.message(camera, date, period))
        for camera, date, period in videos * 3
    ]
    edge_cases = [
        b"{}",
        b" \n" + building.message().replace(b"/", b"\\/") + b"\t",
        building.message(status="READY_FOR_PROCESSING"),
        building.message(status=None),
        building.message(video_path=None),
        building.message(video_path="/elsewhere/é☂.mp4", extra={"status": ["nested"]}),
        building.message(camera=None),
        building.message(camera="CAMERA1"),
        building.message(period="24:00_25:00"),
        building.message(period=NINE + "\n"),
        building.message(date="2-3-2026"),
        building.message().replace(b'"date"', b'"Date"'),
    ]
    messages += [
        ("camera1_data", value) for value in [*MALFORMED_MESSAGES, *edge_cases]
    ]
    offsets = rng.sample(
        [*range(99_980, 100_020), *range(300_000, 300_060)], len(messages)
    )
    return [
        {
            **building.log_records(value, topic=topic, start=offset)[0],
            "log_partition": offset % 7 // 6,
            "logged_at": NOON
            + datetime.timedelta(seconds=rng.randrange(4), microseconds=250),
        }
        for offset, (topic, value) in zip(offsets, messages)
    ]


def recordings(rng: random.Random) -> list[dict]:
    videos = [
        *VIDEOS,
        ("camera1", "04-03-2026", TEN),
        ("gate_2", DATE, NINE),
        ("camera1", DATE, "23:00_24:00"),
    ]
    rows = [
        building.recording(
            *video,
            fps=fps,
            frame_total=rng.choice([None, 900]),
            size_bytes=rng.choice([0, 7]),
        )
        for video, fps in zip(
            videos, [25.0, 0.0, NAN, INF, None, -1.0, 29.97, 30.0, 15.0, 30.0, 30.0]
        )
    ]
    path = building.recording()["path"]
    invalid_paths = [
        path + "\n",
        path + ".part",
        path.upper(),
        "/old" + path,
        path.replace("/V", "/x/V"),
    ]
    unrelated_files = [
        "index.txt",
        "silent/Video_06-03-2026/notes.txt",
        "/Video_09-03-2026/vid.mp4",
    ]
    invalid_paths += [f"/footage/{name}" for name in unrelated_files]
    return rows + [
        building.recording(path=invalid_path) for invalid_path in invalid_paths
    ]


def stored_files() -> list[dict]:
    first, second, *rest = EXPECTED_FIELDS
    drifted = [
        None,
        [],
        [second, first, *rest],
        [{**second, "type": "bigint", "nullable": False}, *rest],
        [{**first, "name": "Video_ID"}, second, *rest, {**first, "name": "extra"}],
    ]
    rows = [
        building.make_stored_file(f"/drifted/{i}", fields, date="08-03-2026")
        for i, fields in enumerate(drifted)
    ]
    rows += [
        building.make_stored_file(f"/fine/{i}", camera=c, date=d, period=p)
        for i, (c, d, p) in enumerate(VIDEOS)
    ]
    late_timestamp = NOON + datetime.timedelta(microseconds=1)
    rows.append(
        building.make_stored_file("/late", period=TEN, written_at=late_timestamp)
    )
    return [
        *rows,
        building.make_stored_file("/no-camera", camera=None),
        building.make_stored_file("/rowless", date="04-03-2026"),
    ]


def summary_history(rng: random.Random) -> list[dict]:
    rows = []
    for days_ago in range(45):
        date = (NOON - datetime.timedelta(days=days_ago)).strftime("%d-%m-%Y")
        for camera in ["camera1", "caméra 2", "001", "Camera1", None]:
            if (
                camera == "caméra 2"
                and (days_ago < 2 or days_ago > 41 or days_ago % 9 in (4, 5))
            ) or rng.random() < 0.05:
                continue
            for class_name, hours_ago in [("car", 0), ("car", 1), (None, 0)][
                : rng.randint(1, 3)
            ]:
                metrics = {
                    "vehicle_count": rng.choice([0, 5, 6, 6, 7, 8, 90]),
                    "frame_count": rng.choice([0, 40, 50]),
                    "avg_x_velocity": rng.choice([0.5, -0.25, None, NAN, INF]),
                    "congestion_score": rng.choice(
                        [10.0, -10.0, 3.0, 3.0, None, NAN, -INF]
                    ),
                }
                timestamp = NOON - datetime.timedelta(hours=hours_ago)
                rows.append(
                    building.summary(
                        camera, date, NINE, class_name, timestamp, **metrics
                    )
                )
    rows += [
        building.summary(date="31-04-2026"),
        building.summary(date="2026-05-01"),
        building.summary(period=TEN),
    ]
    return _with_duplicates(rng, rows)


def video_clips(seed: int) -> list[dict]:
    noise = np.random.default_rng(seed).choice(
        np.uint8([0, 127, 128, 255]), (37, 9, 11), p=[0.3, 0.2, 0.3, 0.2]
    )
    valid_clip = building.clip(noise)
    return [
        valid_clip,
        building.clip(building.make_moving_square_frames(20), f"camera1_{DATE}_{TEN}"),
        building.clip(np.full((2, 1, 4), 200), "all bright"),
        building.clip(np.zeros((3, 5, 5)), "all dark"),
        {**valid_clip, "video_id": "cut off", "content": valid_clip["content"][:250]},
        {**valid_clip, "video_id": "too short", "content": valid_clip["content"][:98]},
        {**valid_clip, "video_id": "no content", "content": None},
        {**valid_clip, "video_id": "no width", "width": None},
        {**valid_clip, "video_id": "no height", "height": 0},
        {**valid_clip, "video_id": "negative", "width": -11, "height": -9},
        {**valid_clip, "video_id": "huge", "width": 2**20, "height": 2**20},
    ]


def _batch_line(rng: random.Random) -> str:
    metrics = f"detect_s={rng.randrange(40) / 100:.2f} decode_s=0.010 rss_mb={rng.randrange(900)}.5"
    return f"batch frame=16 {metrics}" + rng.choice([""] * 8 + [" ", "\r"])


def step_logs(rng: random.Random) -> list[dict]:
    # Synthetic log output, some of it intentionally truncated or misspelt.
    count_lines = [None, "", "12 345 lignes", "0\tLIGNES, 9 lignes", "7lignes"]
    count_lines += ["9" * 25 + " lignes", "٣ lignes", "42 \n Lignes"]
    error_lines = [None, "", "NoERRORs", "an exception", "IOException", "8 lignes"]
    rows = []
    for run_id in range(60):
        ds = ["2026-03-01", "2026-03-02", "2026-02-30"][run_id % 3]
        for step in ("presence", "preprocess"):
            for attempt in rng.sample([1, 2, 3], rng.randint(0, 3)):
                lines = [_batch_line(rng) for _ in range(rng.randrange(4))]
                lines += [
                    "batch frame=1 detect_s=1 decode_s=0.1 rss_mb=1.0",
                    rng.choice(error_lines) or "",
                ]
                stderr = (
                    rng.choice(error_lines) if step == "presence" else "\n".join(lines)
                )
                output = {"stdout": rng.choice(count_lines), "stderr": stderr}
                metadata = {
                    "run_id": run_id,
                    "ds": ds,
                    "step": step,
                    "attempt": attempt,
                    "started_at": NOON,
                }
                rows.append(
                    {
                        **metadata,
                        "return_code": rng.choice([0] * 6 + [1, None]),
                        **output,
                    }
                )
    return _with_duplicates(rng, rows)


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "cameras": building.cameras("camera1", "caméra 2", "silent"),
        "object_classes": building.classes("car", "vélo cargo"),
        "recordings": recordings(rng),
        "manifest_log": manifest_log(rng),
        "tracker_frames": tracker_frames(rng),
        "nested_frames": nested_frames(rng),
        "detections": detections(rng),
        "video_clips": video_clips(seed),
        "stored_files": stored_files(),
        "summary_history": summary_history(rng),
        "step_logs": step_logs(rng),
    }


def write_data_dir(folder: Path, seed: int = 7) -> str:
    for name, rows in generate_tables(seed).items():
        building.add_file(folder, name, rows[::2])
        building.add_file(folder, name, rows[1::2])
    return str(folder)
