SELECT * FROM raw_boxes
