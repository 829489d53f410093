-- uses: edges_by_cost_then_time AS priced_edges, routed_farms, hub_status
SELECT hub_node, coalesce(n_farms, 0) AS n_farms, coalesce(minutes, 0) AS total_minutes,
       coalesce(n_outlines, 0)::INT AS n_outlines
FROM (SELECT hub_node, count(*) AS n_farms, sum(total_cost) AS minutes
      FROM routed_farms WHERE scenario = 1 GROUP BY ALL)
FULL JOIN (SELECT hub_node, count(*) AS n_outlines FROM hub_status WHERE status = 'ok' GROUP BY ALL) USING (hub_node)
