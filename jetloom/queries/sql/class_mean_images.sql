WITH hits AS (
    SELECT split, label, pos, unnest(j1_pt)::DOUBLE AS pt,
        least(greatest(floor(62.5 * unnest(j1_etarot)::DOUBLE) + 50, 0), 99)::INT AS eta_bin,
        least(greatest(floor(62.5 * unnest(j1_phirot)::DOUBLE) + 50, 0), 99)::INT AS phi_bin
    FROM sound
)
SELECT split, label, eta_bin, phi_bin, count(DISTINCT pos) AS hit_jets, sum(pt) / jets AS mean_pt
FROM hits JOIN (SELECT split, label, count(*) AS jets FROM sound GROUP BY ALL) USING (split, label)
GROUP BY split, label, eta_bin, phi_bin, jets
