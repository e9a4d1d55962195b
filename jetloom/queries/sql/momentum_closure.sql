WITH sums AS (
    SELECT *, coalesce(list_sum(j1_px), 0) AS px, coalesce(list_sum(j1_py), 0) AS py,
        coalesce(list_sum(j1_pz), 0) AS pz, coalesce(list_sum(j1_e), 0) AS e
    FROM sound
)
SELECT shard_file, shard_row, sqrt(px * px + py * py) AS summed_pt,
    sqrt(greatest(e * e - px * px - py * py - pz * pz, 0)) AS summed_mass,
    if(isfinite(j_pt) AND j_pt > 0, summed_pt / j_pt, NULL) AS pt_ratio,
    if(isfinite(j_mass) AND j_mass > 0, summed_mass / j_mass, NULL) AS mass_ratio
FROM sums
