SELECT obs_id, md5('vehicle:' || CAST(obs_id AS VARCHAR)) AS id FROM observations
