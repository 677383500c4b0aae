WITH RECURSIVE r AS (SELECT DISTINCT ON (id) id, deviceId, incidentId, lower(trim(type)) AS kind, "timestamp" AS t, radians(location[1]) AS lat, radians(location[2]) AS lon
  FROM incident_reports WHERE id IS NOT NULL AND deviceId IS NOT NULL AND "timestamp" IS NOT NULL AND lower(trim(type)) <> 'none'),
matches AS (SELECT a.id AS a, b.id AS b FROM r a JOIN r b ON a.incidentId = b.incidentId
  UNION SELECT a.id, b.id FROM r a JOIN r b ON a.kind = b.kind AND abs(epoch_us(a.t) - epoch_us(b.t)) <= 600000000
    AND 2 * 6371.0 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 1),
reached AS (SELECT id, id AS other FROM r UNION SELECT reached.id, matches.b FROM reached JOIN matches ON reached.other = matches.a),
event AS (SELECT id, min(other) AS event_id FROM reached GROUP BY id)
SELECT event_id, count(*) AS reports, count(DISTINCT deviceId) AS vehicles, min(t) AS first_reported, max(t) AS last_reported
FROM event JOIN r USING (id) GROUP BY event_id
