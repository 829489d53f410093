SELECT make_timestamp(epoch_us(submitted_at))::DATE AS submitted_on,
       if(stage IN ('farm', 'hub', 'mill', 'roaster', 'exporter'), stage, 'invalid') AS stage,
       count(*) AS n_submissions,
       count(*) FILTER (NOT coalesce(isfinite(x) AND isfinite(y), false)) AS n_no_position,
       count(*) FILTER (epoch_us(received_at) - epoch_us(submitted_at) > 86400e6) AS n_late
FROM (SELECT DISTINCT * FROM site_submissions WHERE submitted_at IS NOT NULL)
GROUP BY 1, 2
