WITH v AS (SELECT DISTINCT ON (id) * FROM vehicle_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL), i AS (SELECT DISTINCT ON (id) * FROM incident_reports WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
vd AS (SELECT deviceId, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(DISTINCT id) AS readings,
              avg(speed) FILTER (WHERE speed >= 0) AS avg_speed, max(speed) FILTER (WHERE speed >= 0) AS max_speed
       FROM v GROUP BY 1, 2),
id AS (SELECT deviceId, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(DISTINCT incidentId) AS incidents
       FROM i WHERE type IS NOT NULL AND lower(trim(type)) <> 'none' GROUP BY 1, 2)
SELECT coalesce(vd.deviceId, id.deviceId) AS deviceId, coalesce(vd.day, id.day) AS day,
       coalesce(vd.readings, 0) AS readings, vd.avg_speed, vd.max_speed, coalesce(id.incidents, 0) AS incidents
FROM vd FULL OUTER JOIN id ON vd.deviceId = id.deviceId AND vd.day = id.day
