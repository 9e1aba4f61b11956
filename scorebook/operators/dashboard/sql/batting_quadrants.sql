SELECT batter, total_runs, strike_rate,
       if(total_runs >= median(total_runs) OVER (), 'high_runs', 'low_runs') || '_'
           || if(strike_rate >= median(strike_rate) OVER (), 'high_rate', 'low_rate') AS quadrant
FROM {{orange_cap}}
