SELECT season, unnest(['total_runs', 'season_run_rate', 'total_fours', 'total_sixes']) AS metric,
       unnest([total_runs, season_run_rate, total_fours, total_sixes]::DOUBLE[]) AS value
FROM {{season_trends}}
