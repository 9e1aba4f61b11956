WITH deliveries AS (
    SELECT d.* FROM main.deliveries d JOIN cricket_matches USING (match_id)
    WHERE season IN ('2020', '2021', '2022', '2023', '2024', '2025', '2026'))
SELECT * FROM {{orange_cap}}
