"""Jobs that combine operators with reading, writing and reporting."""
