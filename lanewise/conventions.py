"""Constants shared by cameras, message producers and consumers of the stored tables."""

# The hours of the day that are analysed.
PERIODS = ("09:00_10:00", "10:00_11:00")

# Recordings are stored at FOOTAGE_ROOT/<camera>/Video_<dd-MM-yyyy>/vid_<HH:mm_HH:mm>.mp4.
FOOTAGE_ROOT = "/footage"

# Each camera publishes to the topic <camera>_data; READY_STATUS marks a usable recording.
TOPIC_SUFFIX = "_data"
READY_STATUS = "ready_for_processing"

# Side length of the square image in pixels, nominal frames per second, frames per detector call.
IMAGE_SIZE = 480
FRAME_RATE = 30
DETECTOR_BATCH_SIZE = 16

# Column groups. PARTITION_KEY identifies a stored video's partition; SUMMARY_KEY identifies a summary row.
CORNER_COLUMNS = ("x_min", "y_min", "x_max", "y_max")
PARTITION_KEY = ("date", "camera", "period")
SUMMARY_KEY = (*PARTITION_KEY, "class_name")
FRAME_KEY = ("video_id", "frame_id")
TRACK_KEY = ("video_id", "track_id")
