WITH v AS (SELECT DISTINCT ON (id) * FROM vehicle_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
s AS (SELECT * FROM v WHERE speed IS NOT NULL),
st AS (SELECT deviceId, avg(speed) AS m, stddev_samp(speed) AS sd, count(*) AS n FROM s GROUP BY deviceId)
SELECT s.id, s.deviceId, s."timestamp", s.speed, (s.speed - st.m) / st.sd AS z
FROM s JOIN st USING (deviceId) WHERE st.n >= 2 AND st.sd > 0 AND abs(s.speed - st.m) > 3 * st.sd
