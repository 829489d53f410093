-- uses: fine_cells
SELECT i, j, n_used, value FROM fine_cells
