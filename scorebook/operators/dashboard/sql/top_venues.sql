SELECT venue, city, total_matches, rank() OVER (ORDER BY total_matches DESC) AS venue_rank FROM {{ground_results}}
