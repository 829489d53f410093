-- uses: cost_surface, extent
WITH placed AS (
    SELECT DISTINCT submission_id, x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax AS inside,
           greatest(0, least(255, (x - xmin) / (xmax - xmin) * 256 - 0.5)) AS u,
           greatest(0, least(255, (y - ymin) / (ymax - ymin) * 256 - 0.5)) AS v
    FROM site_submissions, extent
    WHERE isfinite(x) AND isfinite(y)
)
SELECT submission_id, sum(value * (1 - abs(i - u)) * (1 - abs(j - v))) FILTER (inside) AS estimated_cost
FROM placed JOIN cost_surface ON i > u - 1 AND i < u + 1 AND j > v - 1 AND j < v + 1
GROUP BY ALL
