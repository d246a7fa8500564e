"""Formatting and parsing of dates, periods, topics, video ids and recording paths."""

import datetime
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.conventions import FOOTAGE_ROOT
from lanewise.functions.numbers import column

_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"


def format_folder_date(day: datetime.date) -> str:
    """Format a date as dd-MM-yyyy, as used in directory names and messages."""
    return f"{day.day:02}-{day.month:02}-{day.year:04}"


def format_day(day: Column | str) -> Column:
    """Format a date column as dd-MM-yyyy."""
    return F.date_format(day, "dd-MM-yyyy")


def parse_day(text: Column | str) -> Column:
    """Parse a dd-MM-yyyy string as a date; null for any other format or an invalid date."""
    iso_date = F.concat_ws(
        "-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)
    )
    return F.when(
        column(text).rlike(r"\A\d{2}-\d{2}-(?!0000)\d{4}\z"), iso_date.try_cast("date")
    )


def parse_iso_day(text: Column | str) -> Column:
    """Parse a yyyy-MM-dd string as a date; null if invalid."""
    return F.when(
        column(text).rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"),
        column(text).try_cast("date"),
    )


def parse_iso_time(text: Column | str) -> Column:
    """Parse a timezone-naive ISO timestamp as UTC, regardless of the session time zone; null if invalid."""
    is_iso = column(text).rlike(r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?\z")
    return F.when(is_iso, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def format_iso_time(timestamp: datetime.datetime) -> Column:
    """Format a timestamp as a UTC ISO string without an offset, as used for frame processing times."""
    return F.lit(timestamp.astimezone(datetime.UTC).replace(tzinfo=None).isoformat())


def is_period(text: Column | str) -> Column:
    """Return true if the string is two valid times in HH:mm_HH:mm format."""
    return column(text).rlike(rf"\A{_TIME_PATTERN}_{_TIME_PATTERN}\z")


def first_segment(text: Column | str) -> Column:
    """Return the prefix before the first underscore: the camera of a topic or video id, or a period's start."""
    return F.substring_index(text, "_", 1)


def video_id() -> Column:
    """Build the camera_date_period id from those three columns; null if any of them is null."""
    return F.concat("camera", F.lit("_"), "date", F.lit("_"), "period")


def parse_video_id() -> dict[str, Column]:
    """Parse the video_id column into date, camera and period; missing parts are null."""
    parts = F.split("video_id", "_", 3)
    return {
        "date": F.get(parts, 1),
        "camera": F.get(parts, 0),
        "period": F.get(parts, 2),
    }


def recording_path(root: str = FOOTAGE_ROOT) -> Column:
    """Build the expected recording path from the camera, date and period columns."""
    return F.concat(
        F.lit(f"{root}/"),
        "camera",
        F.lit("/Video_"),
        "date",
        F.lit("/vid_"),
        "period",
        F.lit(".mp4"),
    )


def parse_recording_path(root: str = FOOTAGE_ROOT) -> dict[str, Column]:
    """Parse the path column into camera, date and period; all null unless it matches the recording path pattern."""
    pattern = rf"\A{re.escape(root)}/([^/]+)/Video_([^/]+)/vid_([^/]+)\.mp4\z"
    return _extract_path_groups(pattern, "camera", "date", "period")


def parse_folder_path(root: str = FOOTAGE_ROOT) -> dict[str, Column]:
    """Extract camera and date from any file's parent directories; null where the path has no such directory."""
    return _extract_path_groups(
        rf"\A{re.escape(root)}/([^/]+)/(?:Video_([^/]+)/)?", "camera", "date"
    )


def _extract_path_groups(pattern: str, *names: str) -> dict[str, Column]:
    return {
        name: F.nullif(F.regexp_extract("path", pattern, i), F.lit(""))
        for i, name in enumerate(names, 1)
    }
