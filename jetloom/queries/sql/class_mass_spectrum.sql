SELECT split, label,
    CASE WHEN j_mass < 0 THEN -1 WHEN j_mass >= 300 THEN 60 ELSE floor(j_mass::DOUBLE / 5) END::INT
        AS mass_bin,
    count(*) AS jets, count(*) / sum(count(*)) OVER (PARTITION BY split, label) AS share
FROM sound
WHERE isfinite(j_mass)
GROUP BY split, label, mass_bin
