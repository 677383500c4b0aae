WITH i AS (SELECT DISTINCT ON (id) * FROM incident_reports WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (SELECT deviceId, "timestamp", arg_min(struct_pack(id := id, cameraId := cameraId), id) AS x FROM camera_snapshots
      WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT i.id, i.incidentId, i.type, i.deviceId, i."timestamp", c.x.id AS snapshot_id, c.x.cameraId AS cameraId
FROM i LEFT JOIN c USING (deviceId, "timestamp") WHERE i.type IS NOT NULL AND lower(trim(i.type)) <> 'none'
