WITH i AS (SELECT DISTINCT ON (id) * FROM incident_reports WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (SELECT id, deviceId, incidentId, "timestamp", CASE lower(trim(type)) WHEN 'accident' THEN 'Accident' WHEN 'fire' THEN 'Fire' WHEN 'medical' THEN 'Medical' WHEN 'none' THEN 'None' ELSE trim(type) END AS type, CASE lower(trim(status)) WHEN 'active' THEN 'Active' WHEN 'resolved' THEN 'Resolved' ELSE trim(status) END AS status FROM i WHERE incidentId IS NOT NULL),
agg AS (SELECT incidentId, min("timestamp") AS first_reported, max("timestamp") AS last_reported, count(DISTINCT id) AS reports,
               arg_max(struct_pack(deviceId := deviceId, type := type, status := status), struct_pack(h := status IS NOT NULL, t := "timestamp", i := id)) AS l
        FROM c GROUP BY incidentId),
cur AS (SELECT incidentId, l.deviceId AS deviceId, l.type AS type, l.status AS status, first_reported, last_reported, reports FROM agg)
SELECT incidentId, deviceId, type, first_reported AS since, last_reported FROM cur
WHERE status = 'Active' AND type IS NOT NULL AND lower(trim(type)) <> 'none'
