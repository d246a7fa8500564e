SELECT DISTINCT video_path, period, camera, date FROM subscribed_messages
