SELECT DISTINCT report_id, latitude, longitude FROM crime_reports
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
