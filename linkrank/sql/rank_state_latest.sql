-- Newest save of each page at each variant's highest saved step.
WITH top AS (SELECT variant, max(step) AS step FROM rank_state GROUP BY variant)
SELECT variant, step, id, arg_max(rank, (saved_at, rank)) AS rank, max(saved_at) AS saved_at
FROM rank_state JOIN top USING (variant, step) GROUP BY variant, step, id
