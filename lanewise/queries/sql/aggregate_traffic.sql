SELECT * FROM traffic
