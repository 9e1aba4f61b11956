SELECT match_id,
       coalesce(json_array_length(info, '$.dates'), 0)::INT AS date_count,
       coalesce(json_array_length(info, '$.teams'), 0)::INT AS team_count,
       coalesce(json_array_length(innings), 0)::INT AS innings_count,
       coalesce(len(innings -> '$[*].overs[*].deliveries[*]'), 0)::INT AS delivery_count
FROM {{accepted_documents}}
