-- uses: judged_lines
SELECT landed_at::DATE AS landed_date, outcome, count(*) AS line_count,
       count(*) / sum(count(*)) OVER (PARTITION BY landed_date) AS share
FROM judged_lines GROUP BY landed_date, outcome
