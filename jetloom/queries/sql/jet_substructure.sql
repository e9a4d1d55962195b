WITH points AS (
    SELECT split, pos, generate_subscripts(j1_pt, 1) AS slot,
        unnest(j1_pt)::DOUBLE / list_sum(j1_pt::DOUBLE[]) AS share,
        unnest(j1_etarel)::DOUBLE AS eta, unnest(j1_phirel)::DOUBLE AS phi
    FROM sound
),
pairs AS (
    SELECT split, pos, a, b,
        a.share * b.share * sqrt((a.eta - b.eta) ** 2 + (a.phi - b.phi) ** 2) AS term
    FROM points a JOIN points b USING (split, pos)
    WHERE a.slot < b.slot
),
triples AS (
    SELECT split, pos, term * c.share * sqrt((a.eta - c.eta) ** 2 + (a.phi - c.phi) ** 2)
        * sqrt((b.eta - c.eta) ** 2 + (b.phi - c.phi) ** 2) AS term
    FROM pairs JOIN points c USING (split, pos)
    WHERE b.slot < c.slot
)
SELECT shard_file, shard_row, split, label, coalesce(two, 0) AS e2, coalesce(three, 0) AS e3,
    e3 / nullif(e2, 0) ** 2 AS c2, e3 / nullif(e2, 0) ** 3 AS d2
FROM sound
LEFT JOIN (SELECT split, pos, sum(term) AS two FROM pairs GROUP BY ALL) USING (split, pos)
LEFT JOIN (SELECT split, pos, sum(term) AS three FROM triples GROUP BY ALL) USING (split, pos)
