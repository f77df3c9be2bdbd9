SELECT snapshot_date, site, count(*) AS loom_count,
       count(*) FILTER (allocated_seconds < free_seconds) AS uncovered_looms,
       count(*) FILTER (program_count = 0) AS empty_looms, sum(free_seconds) / 3600 AS free_hours,
       sum(allocated_seconds) / 3600 AS allocated_hours,
       sum(greatest(free_seconds - allocated_seconds, 0)) / 3600 AS idle_hours,
       sum(greatest(allocated_seconds - free_seconds, 0)) / 3600 AS overshoot_hours,
       100 * (free_hours - idle_hours) / free_hours AS occupancy_pct
FROM loom_loads JOIN planning_files USING (file_path, site, snapshot_date) WHERE is_current
GROUP BY snapshot_date, ROLLUP (site)
