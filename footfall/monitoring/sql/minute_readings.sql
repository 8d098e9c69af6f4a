SELECT * FROM series_readings WHERE step = 60 AND window_seconds = 300
