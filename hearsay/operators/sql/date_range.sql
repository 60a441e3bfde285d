-- uses: readable_cells
SELECT strftime(timezone('UTC', min(ts)), '%Y-%m-%d-%H-%M') AS start_date,
       strftime(timezone('UTC', max(ts)), '%Y-%m-%d-%H-%M') AS stop_date
FROM readable_cells
