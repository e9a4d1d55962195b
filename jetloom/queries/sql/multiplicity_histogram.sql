WITH counts AS (
    SELECT split, len(j1_pt)::INT AS multiplicity, count(*) AS jets
    FROM split_rows WHERE j1_pt IS NOT NULL GROUP BY ALL
)
SELECT a.split, a.multiplicity, a.jets,
    sum(if(b.multiplicity > a.multiplicity, b.jets, 0))::BIGINT AS wider_jets,
    sum(if(b.multiplicity <= a.multiplicity, b.jets, 0)) / sum(b.jets) AS covered_share
FROM counts a JOIN counts b USING (split)
GROUP BY ALL
