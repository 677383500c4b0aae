WITH r AS (SELECT DISTINCT ON (id) * FROM incident_reports
              WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL AND incidentId IS NOT NULL AND status IS NOT NULL),
op AS (SELECT incidentId, arg_min(struct_pack(t := "timestamp", d := deviceId), struct_pack(t := "timestamp", i := id)) AS o
       FROM r WHERE lower(trim(status)) = 'active' GROUP BY incidentId),
res AS (SELECT op.incidentId, op.o.d AS deviceId, op.o.t AS opened, min(r."timestamp") AS resolved
        FROM op JOIN r ON r.incidentId = op.incidentId AND lower(trim(r.status)) = 'resolved' AND r."timestamp" >= op.o.t
        GROUP BY 1, 2, 3)
SELECT incidentId, deviceId, opened, resolved, (epoch_us(resolved) - epoch_us(opened)) / 60000000.0 AS minutes_to_resolve FROM res
