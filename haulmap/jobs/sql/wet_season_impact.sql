-- uses: wet_edges AS priced_edges, routes
SELECT farm_node, a.hub_node AS base_hub_node, b.hub_node AS wet_hub_node,
       a.total_cost AS base_total, b.total_cost AS wet_total,
       CASE WHEN b.hub_node IS NULL THEN 'lost'
            WHEN a.hub_node IS NULL THEN 'gained'
            WHEN [a.hub_node, a.mill_node, a.roaster_node, a.exporter_node]
               = [b.hub_node, b.mill_node, b.roaster_node, b.exporter_node] THEN 'same_chain'
            ELSE 'rerouted' END AS outcome
FROM (FROM routes WHERE scenario = 0) a FULL JOIN (FROM routes WHERE scenario = 1) b USING (farm_node)
