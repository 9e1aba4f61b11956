SELECT match_id, venue, stated_city,
       CASE WHEN coalesce(stated_city, '') = '' AND venue <> ''
            THEN coalesce((SELECT arg_min(city, rule_no) FROM city_rules WHERE contains(venue, venue_text)), 'Unknown')
            ELSE stated_city END AS city
FROM {{stated_matches}}
