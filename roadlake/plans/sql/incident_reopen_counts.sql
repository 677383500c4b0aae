WITH r AS (SELECT DISTINCT ON (id) id, incidentId, "timestamp",
             CASE lower(trim(status)) WHEN 'active' THEN 'Active' WHEN 'resolved' THEN 'Resolved' ELSE trim(status) END AS status
           FROM incident_reports WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL AND incidentId IS NOT NULL AND status IS NOT NULL),
p AS (SELECT *, lag(status) OVER (PARTITION BY incidentId ORDER BY "timestamp", id) AS prev FROM r)
SELECT incidentId, count(*) AS reports, count(*) FILTER (WHERE prev = 'Resolved' AND status = 'Active') AS reopened
FROM p GROUP BY incidentId
