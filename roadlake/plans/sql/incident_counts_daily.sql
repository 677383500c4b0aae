WITH i AS (SELECT DISTINCT ON (id) * FROM incident_reports WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, CASE lower(trim(type)) WHEN 'accident' THEN 'Accident' WHEN 'fire' THEN 'Fire' WHEN 'medical' THEN 'Medical' WHEN 'none' THEN 'None' ELSE trim(type) END AS type, CASE lower(trim(status)) WHEN 'active' THEN 'Active' WHEN 'resolved' THEN 'Resolved' ELSE trim(status) END AS status, count(DISTINCT id) AS reports,
       count(DISTINCT incidentId) AS incidents
FROM i GROUP BY 1, 2, 3
