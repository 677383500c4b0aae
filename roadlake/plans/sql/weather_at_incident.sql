WITH i AS (SELECT DISTINCT ON (id) * FROM incident_reports WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL), w AS (SELECT DISTINCT ON (id) * FROM weather_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
inc AS (SELECT * FROM i WHERE type IS NOT NULL AND lower(trim(type)) <> 'none'),
c AS (SELECT inc.id, max(w."timestamp") AS wt FROM inc JOIN w ON w.deviceId = inc.deviceId AND w."timestamp" <= inc."timestamp" GROUP BY inc.id),
b AS (SELECT c.id, arg_min(w, w.id) AS x FROM c JOIN inc ON inc.id = c.id JOIN w ON w.deviceId = inc.deviceId AND w."timestamp" = c.wt GROUP BY c.id)
SELECT inc.id, inc.incidentId, inc.deviceId, inc."timestamp", b.x.id AS weather_id, b.x."timestamp" AS weather_time,
  b.x.temperature AS temperature,
  CASE WHEN b.x.weatherCondition IS NULL THEN NULL ELSE upper(substr(trim(b.x.weatherCondition), 1, 1)) || lower(substr(trim(b.x.weatherCondition), 2)) END AS weatherCondition,
  b.x.precipitation AS precipitation, b.x.windSpeed AS windSpeed
FROM inc LEFT JOIN b USING (id)
