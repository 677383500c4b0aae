WITH s AS (SELECT DISTINCT ON (journey_id, seq) * FROM journey_steps),
t AS (SELECT s.journey_id, s.seq, j.deviceId, j.start_time, j.target_lat, j.target_lon, j.heading,
        j.start_time + to_seconds(sum(coalesce(s.step_seconds, 0)) OVER w) AS "timestamp",
        j.origin_lat + sum(coalesce(s.dlat, 0.0)) OVER w AS latitude,
        j.origin_lon + sum(coalesce(s.dlon, 0.0)) OVER w AS longitude
      FROM s JOIN journeys j USING (journey_id)
      WINDOW w AS (PARTITION BY s.journey_id ORDER BY s.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
a AS (SELECT *, CASE upper(heading) WHEN 'NE' THEN latitude >= target_lat AND longitude >= target_lon
                     WHEN 'NW' THEN latitude >= target_lat AND longitude <= target_lon
                     WHEN 'SE' THEN latitude <= target_lat AND longitude >= target_lon
                     WHEN 'SW' THEN latitude <= target_lat AND longitude <= target_lon END AS arrived FROM t)
SELECT journey_id, seq, latitude, longitude FROM a
