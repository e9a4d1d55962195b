WITH tops AS (
    SELECT j_mass AS threshold, row_number() OVER (ORDER BY j_mass DESC) AS place,
        count(*) OVER () AS n
    FROM sound WHERE split = 'train' AND label = 4 AND isfinite(j_mass)
)
SELECT efficiency_pct, label, threshold, count(*) AS jets,
    count(*) FILTER (j_mass >= threshold) AS passed, passed / jets AS pass_rate
FROM sound, tops, (VALUES (30), (50), (80)) points(efficiency_pct)
WHERE split = 'test' AND isfinite(j_mass) AND place = ceil(efficiency_pct * n / 100)
GROUP BY efficiency_pct, label, threshold
