-- late_runs: runs first fetched seven or more days after their requested day.
SELECT run_id, day, first_fetched_at, lateness_days FROM (
  SELECT run_id, min(day) AS day, min(fetched_at) AS first_fetched_at,
         CAST(date_diff('day', min(day), CAST(min(fetched_at) AS DATE)) AS INTEGER) AS lateness_days
  FROM game_pages GROUP BY run_id)
WHERE lateness_days >= 7
