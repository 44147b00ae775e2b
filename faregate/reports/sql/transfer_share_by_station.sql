-- uses: standing_counts
SELECT *, transfers / nullif(total_ridership, 0) AS transfer_share
FROM (SELECT station_complex_id, strftime(transit_timestamp, '%Y-%m') AS "month",
             sum(if(transfers BETWEEN 0 AND ridership, ridership, 0))::BIGINT AS total_ridership,
             sum(if(transfers BETWEEN 0 AND ridership, transfers, 0))::BIGINT AS transfers,
             sum(if(transfers BETWEEN 0 AND ridership, 0, 1))::BIGINT AS unusable_counts
      FROM standing_counts GROUP BY 1, 2)
